"""Z-score standardisation with statistics that are fitted on one DataFrame and can be applied to any other."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
    zip_with,
)

from fitloom.functions.columns import finite_or_null
from fitloom.plans.joins import join_summary


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that stores the count, mean and population variance of each column's finite values."""

    statistics: Mapping[str, tuple[int, float | None, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        finite_df = df.select(*(finite_or_null(name).alias(name) for name in columns))
        stats_df = finite_df.agg(
            *(
                struct(count(name), avg(name), _variance(name, var_pop))
                for name in columns
            )
        )
        return cls(dict(zip(columns, map(tuple, stats_df.first()), strict=True)))

    def z_score(self, column: str, ddof: int = 0) -> Column:
        """Return the standardised column, using n - ``ddof`` as the variance divisor. A constant column maps to 0."""
        n, mean, variance = self.statistics[column]
        if not variance:
            return when(isnotnull(column), 0.0)
        return (col(column) - mean) / math.sqrt(variance * n / (n - ddof))


def standardize_within(df: DataFrame, vector_col: str, by: Sequence[str]) -> DataFrame:
    """Replace a vector column with per-group z-scores, using the sample variance. Constant elements map to 0."""
    exploded_df = df.select(*by, posexplode(vector_col).alias("place", "value"))
    element_stats_df = exploded_df.groupBy(*by, "place").agg(
        count("*").alias("rows"),
        avg("value").alias("mean"),
        sqrt(_variance("value", var_samp)).alias("deviation"),
    )
    group_stats_df = element_stats_df.groupBy(*by).agg(
        F.max("rows").alias("_rows"),
        sort_array(collect_list(struct("place", "mean", "deviation"))).alias(
            "_entries"
        ),
    )

    def z_score(value: Column, stats: Column) -> Column:
        return coalesce(try_divide(value - stats["mean"], stats["deviation"]), lit(0.0))

    joined_df = join_summary(df, group_stats_df, by, "_rows")
    return joined_df.withColumn(
        vector_col, zip_with(vector_col, "_entries", z_score)
    ).select(*df.columns)


def _variance(column: str, variance_fn: Callable[[str], Column]) -> Column:
    return when(F.min(column) < F.max(column), variance_fn(column)).otherwise(0.0)
