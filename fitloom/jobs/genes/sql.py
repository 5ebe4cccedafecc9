"""DuckDB reference queries for the transpose and pairwise distance jobs."""

from fitloom.jobs.genes.counts import SAMPLE_COLUMNS

_COUNTS_CTE = f"""
WITH counted AS (
    SELECT DISTINCT study_id, plate_id, gene, unnest({SAMPLE_COLUMNS}) AS name, unnest([{", ".join(SAMPLE_COLUMNS)}]) AS reads
    FROM gene_counts
), slots AS (
    SELECT *, unnest((SELECT list(DISTINCT gene) FROM gene_counts)) AS gene
    FROM (SELECT DISTINCT study_id, plate_id, name FROM counted WHERE reads IS NOT NULL)
), cells AS (
    SELECT * FROM slots LEFT JOIN counted USING (study_id, plate_id, name, gene)
)"""

_PAIRWISE_DISTANCES = """
    SELECT a.study_id, a.plate_id AS plate_a, a.name AS sample_a, b.plate_id AS plate_b, b.name AS sample_b,
        list_transform(list_zip(a.vector, b.vector), lambda pair: abs(pair[1] - pair[2])) AS gaps
    FROM vectors AS a JOIN vectors AS b ON a.study_id = b.study_id AND (a.plate_id, a.name) > (b.plate_id, b.name)
"""

_LOG2_COUNTS = "list(log2(if(reads > 0, reads, NULL)) ORDER BY gene)"

GENE_TRANSPOSE = f"""{_COUNTS_CTE}
SELECT plate_id, name AS sample, name[:2] AS genotype, list(reads ORDER BY gene) AS counts, {_LOG2_COUNTS} AS log2_counts
FROM cells GROUP BY plate_id, name
"""

EUCLIDEAN_DISTANCES = f"""{_COUNTS_CTE}, scores AS (
    SELECT *, coalesce(coalesce(reads, 0) / nullif(stddev_samp(coalesce(reads, 0)) OVER study_gene, 0), 0) AS scaled
    FROM cells WINDOW study_gene AS (PARTITION BY study_id, gene)
), vectors AS (
    SELECT study_id, plate_id, name, list(scaled ORDER BY gene) AS vector FROM scores GROUP BY ALL
)
SELECT * EXCLUDE (gaps), sqrt(list_dot_product(gaps, gaps)) AS distance FROM ({_PAIRWISE_DISTANCES})
"""

LOGFC_DISTANCES = f"""{_COUNTS_CTE}, vectors AS (
    SELECT study_id, plate_id, name, {_LOG2_COUNTS} AS vector FROM cells GROUP BY ALL
)
SELECT * EXCLUDE (gaps), list_count(gaps)::INTEGER AS genes, list_avg(gaps) AS distance FROM ({_PAIRWISE_DISTANCES})
"""
