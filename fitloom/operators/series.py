"""Feature engineering for ordered series. Handles skewed data, where one series may hold most of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    isnotnull,
    max_by,
    sort_array,
    struct,
    unix_micros,
)

from fitloom.plans.joins import join_summary
from fitloom.plans.lineage import stage_table
from fitloom.plans.ranges import RangePartitionedWindow

MICROS_PER_DAY = 86_400_000_000


def with_lag_features(
    df: DataFrame, series_col: str, order_by: Sequence[str], value_col: str, length: int
) -> DataFrame:
    """Add lag columns x1 (oldest), x2, ... and keep the rows with at least ``length`` preceding rows in their series.

    A long series is range-partitioned, and each range receives only the trailing values of the preceding ranges.
    """
    window = RangePartitionedWindow(stage_table(df), order_by, [series_col])
    lags = reversed(window.lags(value_col, length))
    lagged_df = window.with_columns(
        **{f"x{index}": lag for index, lag in enumerate(lags, start=1)}
    )
    return lagged_df.filter(isnotnull("x1"))


def with_latest_flag(
    df: DataFrame,
    series_col: str,
    order_by: Sequence[str],
    fraction: float,
    flag_col: str,
) -> DataFrame:
    """Flag the last ``fraction`` of each series' rows (rounded down) in ``flag_col``, e.g. for a temporal holdout."""
    staged_df = stage_table(df)
    window = RangePartitionedWindow(staged_df, order_by, [series_col])
    counts_df = staged_df.groupBy(series_col).agg(count("*").alias("_rows"))
    numbered_df = join_summary(
        window.with_columns(_place=window.row_number()),
        counts_df,
        [series_col],
        "_rows",
    )
    is_latest = col("_place") > col("_rows") - floor(col("_rows") * fraction)
    return numbered_df.select(*df.columns, is_latest.alias(flag_col))


def daily_closes(
    df: DataFrame, series_col: str, time_col: str, tiebreaker_col: str, value_col: str
) -> DataFrame:
    """Return a ``closes`` array per series, holding the last value of each UTC day, oldest first.

    Rows are aggregated by day before the shuffle, so each series collects one value per day regardless of row count.
    """
    day = floor(unix_micros(time_col) / MICROS_PER_DAY).alias("day")
    daily_df = df.groupBy(series_col, day).agg(
        max_by(value_col, struct(time_col, tiebreaker_col)).alias("close")
    )
    return daily_df.groupBy(series_col).agg(
        sort_array(collect_list(struct("day", "close")))["close"].alias("closes")
    )
