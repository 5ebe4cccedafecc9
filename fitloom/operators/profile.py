"""Data profiling summaries. Each uses a single scan with partial aggregation before the shuffle."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    avg,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fitloom.functions.columns import any_of, is_finite
from fitloom.operators.prepare import recode, to_long
from fitloom.plans.bounded import create_small_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
QUANTILE_ACCURACY = 2_500
DISTINCT_SKETCH_BITS = 14


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each numeric column's type, null count, exact distinct count, min and max.

    Also reports the total row count and the number of rows with a null in any of ``columns``.
    """
    flagged = df.withColumn("_incomplete", any_of(map(isnull, columns)))
    long_df = to_long(
        flagged, ["_incomplete"], columns, "column_name", "value", "double"
    )
    value_counts = long_df.groupBy("column_name", "value").agg(
        count("*").alias("rows"), count_if("_incomplete").alias("incomplete")
    )
    # Zero-count placeholder rows keep every column in the report when the input is empty.
    placeholders = [(name, None, 0, 0) for name in columns]
    schema = "column_name string, value double, rows bigint, incomplete bigint"
    return (
        value_counts.unionByName(
            create_small_dataframe(df.sparkSession, placeholders, schema)
        )
        .groupBy("column_name")
        .agg(
            recode("column_name", dict(df.select(*columns).dtypes)).alias("data_type"),
            F.sum("rows").alias("n_rows"),
            F.sum(when(isnull("value"), col("rows"))).alias("n_missing"),
            count("value").alias("n_distinct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("incomplete").alias("n_incomplete"),
        )
    )


def approximate_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report the count, approximate distinct count and approximate quartiles of each column's finite values.

    Only sketches are shuffled. Distinct counts have about 1% relative error and quartiles about 0.04% rank error.
    """

    def build_aggregates(name: str) -> list:
        # Adding 0.0 normalises -0.0 to 0.0 before hashing.
        value = when(is_finite(name), col(name) + 0.0)
        hashed = when(is_finite(name), xxhash64(value))
        return [
            lit(name).alias("column_name"),
            count(value).alias("n"),
            hll_sketch_estimate(hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)).alias(
                "n_distinct"
            ),
            approx_percentile(value, list(QUARTILES.values()), QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
        ]

    summary = df.agg(
        array(*(struct(*build_aggregates(name)) for name in columns)).alias("columns")
    )
    quartiles = [
        get("quartiles", idx).alias(name) for idx, name in enumerate(QUARTILES)
    ]
    return summary.select(inline("columns")).select(
        "column_name", "n", "n_distinct", *quartiles
    )


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct value of each column, including null, as (``column_name``, ``level``, ``n``)."""
    long_df = to_long(df, [], columns, "column_name", "level", "string")
    return long_df.groupBy("column_name", "level").agg(count("*").alias("n"))


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls per column (``n_missing``), total rows (``n_rows``) and rows with any null (``n_incomplete``)."""
    totals = df.agg(
        count("*").alias("n_rows"),
        count_if(any_of(map(isnull, columns))).alias("n_incomplete"),
        *(count_if(isnull(name)).alias(name) for name in columns),
    )
    counts = to_long(
        totals,
        ["n_rows", "n_incomplete"],
        columns,
        "column_name",
        "n_missing",
        "bigint",
    )
    return counts.select("column_name", "n_missing", "n_rows", "n_incomplete")


def label_balance(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's positive rate and the positive class weight that balances it, plus the overall rate."""
    n, positives = count(label), F.sum(label)
    group_stats = df.groupBy(*by).agg(
        n.alias("n"),
        positives.alias("positives"),
        try_divide(positives, n).alias("rate"),
        try_divide(n - positives, positives).alias("positive_weight"),
    )
    return group_stats.withColumn("overall_rate", df.agg(avg(label)).scalar())


def contingency(
    df: DataFrame, outcome: str, outcomes: Sequence[Any], factors: Sequence[str]
) -> DataFrame:
    """Build a contingency table of counts ``n`` per observed ``factor``, ``level`` and outcome, including zeros."""
    long_df = to_long(df, [outcome], factors, "factor", "level", "string")
    outcome_counts = [
        struct(lit(value).alias(outcome), count_if(col(outcome) == value).alias("n"))
        for value in outcomes
    ]
    counts_by_level = long_df.groupBy("factor", "level").agg(
        array(*outcome_counts).alias("counts")
    )
    return counts_by_level.select("factor", "level", inline("counts"))
