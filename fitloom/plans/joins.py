"""Skew-aware joins between rows and their per-group aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, octet_length, struct, to_json

from fitloom.functions.columns import ColumnOrName, as_column
from fitloom.plans.lineage import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20


def estimate_row_bytes() -> Column:
    """Estimate a row's size in bytes from its JSON encoding, erring on the high side."""
    return octet_length(to_json(struct("*")))


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    by: Sequence[str],
    size: ColumnOrName,
    how: str = "inner",
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``summary``, which has one row per group and provides the group's ``size``.

    The summary is broadcast if its estimated size fits. If only ``capacity`` groups fit, the hot keys with more
    than ``1 / capacity`` of the total size use a broadcast join, and the remaining small groups use a shuffle join.
    """
    by = list(by)
    if not by:
        (totals,) = summary.collect()
        return rows.withColumns(
            {name: lit(totals[name]).cast(dtype) for name, dtype in summary.dtypes}
        )
    summary = checkpoint(summary, eager=False)
    num_groups, max_row_bytes, total_size = summary.agg(
        count("*"), F.max(estimate_row_bytes()), F.sum(size)
    ).first()
    capacity = max(1, broadcast_bytes // (max_row_bytes or 1))
    if num_groups <= capacity:
        return rows.join(broadcast(summary), by, how)
    hot_keys_df = summary.filter(as_column(size) > (total_size or 0) / capacity)
    remaining_df = rows.join(broadcast(hot_keys_df.select(*by)), by, "left_anti").join(
        summary, by, how
    )
    return rows.join(broadcast(hot_keys_df), by).unionByName(remaining_df)


def with_group_size(rows: DataFrame, by: Sequence[str], output_col: str) -> DataFrame:
    """Add a column with the number of rows in each row's group."""
    return join_summary(
        rows, rows.groupBy(*by).agg(count("*").alias(output_col)), by, output_col
    )
