"""DuckDB reference queries for the credit cleaning jobs."""

from fitloom.jobs.credit.accounts import FIELDS, NUMERIC_COLUMNS, TARGET_COLUMN

_COMPLETE_CONDITION = f"{' AND '.join(f'isfinite({name}::DOUBLE)' for name in FIELDS)} AND education <> 0 AND marriage <> 0"

CREDIT_INGEST = f"""
SELECT account_id, {", ".join(FIELDS)} AS defaulted FROM credit_accounts WHERE {_COMPLETE_CONDITION} AND {TARGET_COLUMN} IN (0, 1)
"""

CREDIT_FEATURE_VECTORS = f"""
SELECT account_id, defaulted AS label, [{", ".join(FIELDS[:-1])}]::DOUBLE[] AS features FROM ({CREDIT_INGEST})
"""

COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT unnest({FIELDS}) AS column_name, unnest([{", ".join(FIELDS)}]::DOUBLE[]) AS raw,
        ({_COMPLETE_CONDITION}) IS NOT TRUE AS incomplete
    FROM credit_accounts
), known AS (
    SELECT *, if(isfinite(raw) AND NOT (raw = 0 AND column_name IN ('education', 'marriage')), raw, NULL) AS value
    FROM cells
)
SELECT column_name, if(column_name IN {tuple(NUMERIC_COLUMNS)}, 'double', 'int') AS data_type, count(*) AS n_rows,
    count(*) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct, min(value) AS min_value,
    max(value) AS max_value, count(*) FILTER (incomplete) AS n_incomplete
FROM known GROUP BY column_name
"""

CREDIT_STANDARDIZE = f"""
SELECT account_id, measure,
    coalesce((value - avg(value) OVER same) / nullif(stddev_pop(value) OVER same, 0), 0) AS z_population,
    coalesce((value - avg(value) OVER same) / nullif(stddev_samp(value) OVER same, 0), 0) AS z_sample
FROM (SELECT account_id, unnest({NUMERIC_COLUMNS}) AS measure, unnest([{", ".join(NUMERIC_COLUMNS)}]) AS value FROM credit_accounts)
WHERE isfinite(value)
WINDOW same AS (PARTITION BY measure)
"""

TRAIN_TEST_SPLIT = """
SELECT account_id, place <= n_test AS is_test, n - n_test AS n_train, n_test
FROM (
    SELECT account_id, row_number() OVER (ORDER BY md5('42:' || account_id)) AS place, count(*) OVER () AS n,
        (count(*) OVER () + 3) // 4 AS n_test
    FROM credit_accounts
)
"""

BALANCED_DOWNSAMPLE = f"""
SELECT account_id, defaulted AS label, limit_bal, age, count(*) OVER (PARTITION BY defaulted) AS class_size
FROM ({CREDIT_INGEST})
QUALIFY row_number() OVER (PARTITION BY defaulted ORDER BY md5('42:' || account_id)) <= 1000
"""
