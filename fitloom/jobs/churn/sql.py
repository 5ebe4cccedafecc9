"""DuckDB reference queries for the churn cleaning jobs."""

from fitloom.jobs.churn.customers import CATEGORIES, NUMBERS

CHURN_INGEST = rf"""
SELECT customer_id,
    CASE WHEN label IS NULL THEN 'bad_label'
        WHEN amount IS NULL AND total_charges IS NOT NULL THEN 'bad_amount'
        ELSE 'accepted' END AS status,
    label, senior_citizen, tenure, monthly_charges, amount AS total_charges,
    {", ".join(f"replace({name}, ' ', '_') AS {name}" for name in CATEGORIES)}
FROM (
    SELECT DISTINCT *, CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label,
        CASE WHEN regexp_full_match(total_charges, ' *') THEN 0
            WHEN regexp_full_match(total_charges, ' *-?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(total_charges AS DOUBLE)
        END AS amount
    FROM churn_accounts
)
"""

DISTINCT_VALUES = f"""
SELECT column_name, level, count(DISTINCT customer_id) AS customers
FROM (
    SELECT customer_id, unnest({[*CATEGORIES, "churn"]}) AS column_name,
        unnest([{", ".join(CATEGORIES)}, churn]) AS level
    FROM churn_accounts
)
GROUP BY column_name, level
"""

CHURN_ONE_HOT = f"""
WITH customers AS (
    SELECT *, [{", ".join(f"'{name}_' || {name}" for name in CATEGORIES)}] AS named
    FROM ({CHURN_INGEST}) WHERE status = 'accepted'
), indicators AS (
    SELECT list(name ORDER BY place, name) AS names
    FROM (SELECT DISTINCT unnest(named) AS name, generate_subscripts(named, 1) AS place FROM customers)
    WHERE name IS NOT NULL
)
SELECT customer_id, label,
    [{", ".join(NUMBERS)}]::DOUBLE[] || list_transform(names, lambda x: list_contains(named, x)::DOUBLE) AS features,
    list_filter(named, lambda x: x IS NOT NULL) AS active
FROM (SELECT *, (SELECT names FROM indicators) AS names FROM customers)
"""

STRATIFIED_SPLIT = """
SELECT *, avg(label) FILTER (NOT is_test) OVER () AS train_rate, avg(label) FILTER (is_test) OVER () AS test_rate
FROM (
    SELECT customer_id, label,
        row_number() OVER (class ORDER BY md5('42:' || customer_id)) <= ceil(count(*) OVER class / 4) AS is_test,
        count(*) OVER class AS class_size
    FROM (SELECT DISTINCT customer_id, (churn = 'Yes')::INT AS label FROM churn_accounts WHERE churn IN ('Yes', 'No'))
    WINDOW class AS (PARTITION BY label)
)
"""

CHURN_CSV_EXPORT = "SELECT * FROM churn_accounts"

CHURN_DELIMITED_ROUND_TRIP = CHURN_CSV_EXPORT
