"""Principal component analysis (PCA) of gene expression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
)

from fitloom.jobs.genes import counts
from fitloom.operators.ordering import sort_rows
from fitloom.operators.pca import PrincipalComponents, matrix_pca
from fitloom.operators.prepare import log2_transform, filter_by_ids
from fitloom.plans.lineage import stage_table
from fitloom.sources.outputs import OutputFolder


def gene_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the genes-by-samples matrix to one row per sample, with raw and log2 counts ordered by gene name."""
    samples_df, _ = counts.read_samples(spark, data_dir)
    vector_cols = [
        col("values").alias("counts"),
        log2_transform("values").alias("log2_counts"),
    ]
    return samples_df.select(
        *counts.SAMPLE_KEY, counts.extract_genotype(), *vector_cols
    )


def pca_scree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance in standardised expression explained by each principal component."""
    samples_df, _ = counts.read_samples(spark, data_dir)
    return PrincipalComponents.fit(samples_df, counts.zero_filled_counts()).scree(spark)


def pca_top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed loadings of the top ten genes by absolute loading on the first principal component."""
    samples_df, genes = counts.read_samples(spark, data_dir)
    return _get_top_genes(
        spark, PrincipalComponents.fit(samples_df, counts.zero_filled_counts()), genes
    )


def top_gene_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-plate counts for the first principal component's top ten genes, sorted by gene and plate."""
    top_counts_df = filter_by_ids(
        counts.COUNTS.read(spark, data_dir), pca_top_loadings(spark, data_dir), "gene"
    )
    return sort_rows(top_counts_df.distinct(), ["gene"], "plate_id")


def gene_pca_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project all samples onto the first two principal components.

    Writes ``coordinates``, the ``scree`` table for all components and the ``top_loadings`` of the first component.
    """
    samples_df, genes = counts.read_samples(spark, data_dir)
    samples_df = stage_table(samples_df)
    components = PrincipalComponents.fit(samples_df, counts.zero_filled_counts())
    coordinates_df = samples_df.withColumn(
        "scores", components.scores(counts.zero_filled_counts())
    ).select(
        *counts.SAMPLE_KEY,
        *(col("scores")[pc - 1].alias(f"pc{pc}") for pc in (1, 2)),
        *(lit(components.percent(pc)).alias(f"pc{pc}_percent") for pc in (1, 2)),
    )
    return OutputFolder(spark, output_dir).write_all(
        coordinates=coordinates_df,
        scree=components.scree(spark),
        top_loadings=_get_top_genes(spark, components, genes),
    )["coordinates"]


def pca_per_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a separate PCA for each plate (at most ten samples) to check whether the two genotypes separate."""
    samples_df, _ = counts.read_samples(spark, data_dir)
    sorted_samples = sort_array(
        collect_list(struct("sample", counts.zero_filled_counts().alias("counts")))
    )
    plates_df = samples_df.groupBy("plate_id").agg(sorted_samples.alias("samples"))
    projections = arrays_zip(
        col("samples.sample").alias("sample"),
        matrix_pca("samples.counts").alias("place"),
    )
    return plates_df.select("plate_id", inline(projections)).select(
        *counts.SAMPLE_KEY, "place.*"
    )


def _get_top_genes(
    spark: SparkSession, components: PrincipalComponents, genes: list[str]
) -> DataFrame:
    return components.top_loadings(spark, genes).withColumnRenamed("feature", "gene")
