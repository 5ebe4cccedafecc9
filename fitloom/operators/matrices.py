"""Transpose a features-by-samples matrix into one vector per sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    concat,
    exists,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from fitloom.functions.columns import nested_literal
from fitloom.plans.bounded import collect_at_most

MAX_FEATURES = 100_000


def feature_names(df: DataFrame, feature_col: str) -> list[str]:
    """Return the distinct row names of the matrix, sorted by code point."""
    return sorted(
        name
        for (name,) in collect_at_most(
            df.select(feature_col).distinct(), MAX_FEATURES, "features"
        )
    )


def transpose(
    df: DataFrame,
    block_col: str,
    feature_col: str,
    features: Sequence[str],
    samples: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return a row of ``sample`` and ``values`` for each block and sample column with at least one non-null value.

    ``values`` is aligned with the sorted ``features``, with nulls for features missing from the block. Rows are
    deduplicated before the shuffle, so a task collects at most one row per feature and block. ``keep`` lists
    block-level metadata columns to carry through.
    """
    feature_row = struct(
        col(feature_col).alias("feature"), array(*samples).alias("values")
    )
    metadata_aggs = [F.min(name).alias(name) for name in keep]
    blocks_df = df.groupBy(block_col).agg(
        *metadata_aggs, collect_set(feature_row).alias("cells")
    )
    missing_features = array_except(
        nested_literal(list(features), "array<string>"), col("cells.feature")
    )
    null_rows = transform(
        missing_features,
        lambda name: struct(name.alias("feature"), lit(None).alias("values")),
    )
    aligned_df = blocks_df.select(
        *keep, block_col, sort_array(concat("cells", null_rows))["values"].alias("rows")
    )

    def build_sample(index: int, name: str) -> Column:
        return struct(
            lit(name).alias("sample"),
            transform("rows", lambda row: row[index]).alias("values"),
        )

    samples_df = aligned_df.select(
        *keep,
        block_col,
        inline(array(*(build_sample(*pair) for pair in enumerate(samples)))),
    )
    return samples_df.filter(exists("values", lambda value: value.isNotNull()))
