"""Global ranks, top-k rows and exact quantiles without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    floor,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from fitloom.functions.columns import ColumnOrName, as_column
from fitloom.operators.prepare import recode, to_long
from fitloom.plans.joins import join_summary
from fitloom.plans.lineage import stage_table
from fitloom.plans.ranges import RangePartitionedWindow


def sort_rows(
    df: DataFrame, columns: Sequence[str], row_id: str, descending: bool = False
) -> DataFrame:
    """Sort globally by ``columns`` with nulls last, breaking ties by ``row_id``."""
    direction = desc_nulls_last if descending else asc_nulls_last
    return df.orderBy(*map(direction, columns), row_id)


def with_rank(df: DataFrame, order_by: Sequence[str], name: str = "rank") -> DataFrame:
    """Add a 1-based row number in ascending order of ``order_by``, which must end with a unique column."""
    window = RangePartitionedWindow(df, order_by)
    return window.with_columns(**{name: window.row_number()})


def with_scaled_rank(df: DataFrame, column: str) -> DataFrame:
    """Add ``avg_rank`` (averaged over ties) and ``scaled_rank`` = ``avg_rank`` / n, dropping null values."""
    counts = _with_cumulative_count(_value_counts(df, column), column)
    ranks = counts.select(
        column, "_ties", (col("_up_to") - (col("_ties") - 1) / 2).alias("avg_rank")
    )
    ranked = join_summary(df, ranks, [column], "_ties").select(*df.columns, "avg_rank")
    return ranked.withColumn(
        "scaled_rank", col("avg_rank") / df.agg(count(column)).scalar()
    )


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute quantiles of each column's non-null values, interpolating linearly at sorted position q(n - 1)."""
    quantiles = {name: [None] * len(probabilities) for name in columns}
    if not columns:
        return quantiles
    counts = _value_counts(
        to_long(df, [], columns, "_column", "_value", "double"), "_value", ["_column"]
    )
    last_index = recode(
        "_column", dict(counts.groupBy("_column").agg(F.sum("_ties") - 1).collect())
    ).cast("bigint")

    def quantile(probability: float) -> Column:
        position = last_index * float(probability)
        lower, upper = (
            F.min(when(col("_up_to") > round_fn(position), col("_value")))
            for round_fn in (floor, ceil)
        )
        return lower + position % 1 * (upper - lower)

    quantiles_df = (
        _with_cumulative_count(counts, "_value", ["_column"])
        .groupBy("_column")
        .agg(array(*map(quantile, probabilities)))
    )
    return quantiles | dict(quantiles_df.collect())


def head_and_tail(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first and last ``n`` rows with their ``side`` (head or tail) and 1-based global ``position``."""
    row_count = df.agg(count("*")).scalar()
    head = _top_rows(df, order_by, n, ascending=True)
    tail = _top_rows(df, order_by, n, ascending=False)
    head = head.withColumns({"side": lit("head"), "position": col("_pos") + 1})
    tail = tail.withColumns({"side": lit("tail"), "position": row_count - col("_pos")})
    return head.unionByName(tail).select("side", "position", *df.columns)


def top_by_magnitude(df: DataFrame, column: str, row_id: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by absolute value, with signs preserved and a 1-based ``rank``.

    Ties are broken by ascending ``row_id``.
    """
    with_sort_key = df.filter(isnotnull(column)).withColumn(
        "_magnitude", -F.abs(column)
    )
    top_df = _top_rows(with_sort_key, ["_magnitude", row_id], k, ascending=True)
    return top_df.select((col("_pos") + 1).alias("rank"), *df.columns)


def mark_best(
    df: DataFrame,
    metric: ColumnOrName,
    tolerance: float = 0.0,
    prefer: Sequence[Column] = (),
) -> DataFrame:
    """Add an ``is_best`` flag for rows within ``tolerance`` of the maximum metric.

    ``prefer`` gives tie-breaking expressions: only the candidate row that sorts first by them is flagged.
    """
    is_near_best = as_column(metric) >= df.agg(F.max(metric)).scalar() - tolerance
    flagged = df.withColumn("is_best", coalesce(is_near_best, lit(False)))
    if not prefer:
        return flagged
    sort_key = struct(*(column.alias(f"_{idx}") for idx, column in enumerate(prefer)))
    min_sort_key = flagged.filter("is_best").agg(F.min(sort_key)).scalar()
    return flagged.withColumn("is_best", col("is_best") & (sort_key == min_sort_key))


def _top_rows(
    df: DataFrame, order_by: Sequence[str], n: int, ascending: bool
) -> DataFrame:
    """Return the first ``n`` rows in sort order with a 0-based ``_pos``. Each task emits at most ``n`` rows."""
    top_df = df.orderBy(*order_by, ascending=ascending).limit(n)
    row = struct(*order_by, *(name for name in df.columns if name not in order_by))
    collected = top_df.agg(sort_array(collect_list(row), ascending).alias("rows"))
    return collected.select(posexplode("rows").alias("_pos", "row")).select(
        "_pos", "row.*"
    )


def _value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct non-null value with its row count in ``_ties``."""
    return stage_table(
        df.filter(isnotnull(column)).groupBy(*by, column).agg(count("*").alias("_ties"))
    )


def _with_cumulative_count(
    counts: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``_up_to``, the number of rows with a value less than or equal to the current one."""
    window = RangePartitionedWindow(counts, [column], by)
    return window.with_columns(_up_to=window.running_sums("_ties")[0])
