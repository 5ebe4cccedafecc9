"""ROC and precision-recall analysis at every threshold.

Rows are first aggregated by distinct score, so ties add no cost. Cumulative sums over the scores are range
partitioned, so the work stays distributed even when one model has most of the rows.

The full ROC AUC does not need a row per score. Instead, each task packs its score counts for a range into a single
binary value before the shuffle.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from fitloom.operators.prepare import strictly_between, to_long
from fitloom.plans.arrays import to_numpy
from fitloom.plans.joins import join_summary
from fitloom.plans.lineage import checkpoint, stage_table
from fitloom.plans.parallel import group_with_fixed_partitions
from fitloom.plans.ranges import RangePartitionedWindow

MAX_CHUNK_ROWS = 2**19
# A negated score with its counts of positive (label 1) and negative (label 0) rows.
SCORE_COUNTS_DTYPE = np.dtype(
    [("_falling", float), ("pos", np.int32), ("neg", np.int32)]
)


class RocAnalysis:
    """ROC and PR metrics for finite scores against 0/1 labels, grouped by ``by``. Higher scores predict label 1."""

    def __init__(self, df: DataFrame, label: str, score: str, by: Sequence[str] = ()):
        self._by = list(by)
        self._cases = df.select(
            *by, (0.0 - col(score)).alias("_falling"), col(label).alias("_label")
        )

    @classmethod
    def of_columns(cls, df: DataFrame, label: str, scores: Sequence[str]) -> Self:
        """Compare several score columns, grouped by a ``model`` column that holds each column's name."""
        return cls(
            to_long(df, [label], scores, "model", "score", "double"),
            label,
            "score",
            ["model"],
        )

    def auc(self) -> DataFrame:
        """Return ``positives``, ``negatives`` and the exact ROC ``auc``.

        The AUC is the probability that a positive scores higher than a negative, with ties counted as half.
        """
        class_flags = {
            name: col("_label").eqNullSafe(label).cast("int")
            for name, label in (("pos", 1), ("neg", 0))
        }
        flagged_df = self._cases.withColumns(
            class_flags | {"_falling": coalesce("_falling", lit(-math.inf))}
        )
        range_window = RangePartitionedWindow(flagged_df, ["_falling"], self._by)
        ranged_df = range_window.with_columns(_range=range_window.number).drop("_label")
        keys = [*self._by, "_range"]
        key_schema = ranged_df.select(*keys).schema.toNullable().toDDL()
        packed_df = ranged_df.mapInArrow(
            partial(_pack_score_counts, keys), f"{key_schema}, _ties binary"
        )
        schema = f"{key_schema}, pos bigint, neg bigint, _wins double"
        counts_df = group_with_fixed_partitions(packed_df, *keys).applyInArrow(
            lambda table: _count_concordant_pairs(table), schema
        )
        window = Window.partitionBy(*self._by).orderBy("_range")
        counts_df = counts_df.withColumn(
            "_above", F.sum("pos").over(window) - col("pos")
        )
        concordant_pairs = F.sum(
            col("_wins") + col("neg").cast("double") * col("_above")
        )
        return counts_df.groupBy(*self._by).agg(
            *_class_totals(), _divide_by_pair_count(concordant_pairs).alias("auc")
        )

    def partial_auc(self, specificity: tuple[float, float] = (0.9, 1.0)) -> DataFrame:
        """Return ``n`` and the ``partial_auc`` over a specificity range, without rescaling."""
        min_fp, max_fp = (
            round(1 - bound, 15) * col("negatives")
            for bound in sorted(specificity, reverse=True)
        )
        previous_fp = col("fp") - col("neg")
        left = greatest(previous_fp, min_fp)
        right = least("fp", max_fp)
        height = (
            col("tp")
            - col("pos")
            + col("pos") * try_divide((left + right) / 2 - previous_fp, "neg")
        )
        area = F.sum(when(right > left, (right - left) * height).otherwise(0.0))
        grouped = self._with_totals(self._steps).groupBy(*self._by)
        return grouped.agg(
            F.sum(col("pos") + col("neg")).alias("n"),
            _divide_by_pair_count(area).alias("partial_auc"),
        )

    def pr_auc(self) -> DataFrame:
        """Return ``n``, ``positives`` and ``pr_auc``, the exact area under the precision-recall curve.

        Between thresholds, false positives are interpolated linearly in true positives (Davis and Goadrich, 2006).
        """
        step_count = col("pos") + col("neg")
        previous_count = col("tp") + col("fp") - step_count
        precision = col("pos") / step_count
        log_ratio = coalesce(log1p(try_divide(step_count, previous_count)), lit(0.0))
        area = precision * (
            col("pos")
            + (col("tp") - col("pos") - precision * previous_count) * log_ratio
        )
        return self._steps.groupBy(*self._by).agg(
            F.sum(step_count).alias("n"),
            F.sum("pos").alias("positives"),
            try_divide(F.sum(area), F.sum("pos")).alias("pr_auc"),
        )

    def medians(self) -> DataFrame:
        """Return ``n`` and the exact median score of each label, as ``median_0`` and ``median_1``."""

        def median(cumulative_col: str, total_col: str) -> Column:
            middle_rank = (col(total_col) + 1) / 2
            halves = [
                F.min(
                    when(col(cumulative_col) >= round_fn(middle_rank), col("_falling"))
                )
                / 2
                for round_fn in (floor, ceil)
            ]
            return when(F.max(total_col) > 0, 0.0 - sum(halves))

        grouped = self._with_totals(self._steps).groupBy(*self._by)
        return grouped.agg(
            F.sum(col("pos") + col("neg")).alias("n"),
            median("fp", "negatives").alias("median_0"),
            median("tp", "positives").alias("median_1"),
        )

    def curve(self, tpp_between: tuple[int, int] | None = None) -> DataFrame:
        """Return the ROC curve as a zero-based ``point`` index, its ``threshold``, ``tpp`` and ``fpp``.

        ``tpp`` and ``fpp`` are the percentages of positives and negatives that score above the threshold. Thresholds
        are the midpoints of adjacent scores, plus both infinities. Groups missing either class are omitted.
        ``tpp_between`` keeps only the points strictly inside a range of true-positive percentages.
        """
        points_df = self._points
        if tpp_between:
            low, high = (percent * col("positives") for percent in tpp_between)
            points_df = points_df.filter(strictly_between(100 * col("tp"), low, high))
        return points_df.select(
            *self._by,
            "point",
            "threshold",
            try_divide(100 * col("tp"), "positives").alias("tpp"),
            try_divide(100 * col("fp"), "negatives").alias("fpp"),
        )

    @cached_property
    def _counts(self) -> DataFrame:
        return stage_table(
            self._cases.groupBy(*self._by, "_falling").agg(*_class_counts("_label"))
        )

    @cached_property
    def _ranges(self) -> RangePartitionedWindow:
        return RangePartitionedWindow(self._counts, ["_falling"], self._by)

    @cached_property
    def _running(self) -> dict[str, Column]:
        return dict(
            zip(
                ("tp", "fp", "accepted"),
                self._ranges.running_sums("pos", "neg", lit(1)),
                strict=True,
            )
        )

    @property
    def _steps(self) -> DataFrame:
        """Cumulative true and false positive counts at or above each distinct score."""
        return self._ranges.with_columns(**self._running)

    @cached_property
    def _points(self) -> DataFrame:
        (previous_score,) = self._ranges.lags("_falling", 1)
        steps_df = self._with_totals(
            self._ranges.with_columns(**self._running, _higher=previous_score)
        )
        midpoint = 0.0 - (col("_falling") / 2 + col("_higher") / 2)
        point_above = struct(
            (col("scores") - col("accepted") + 1).alias("point"),
            coalesce(midpoint, lit(math.inf)).alias("threshold"),
            (col("tp") - col("pos")).alias("tp"),
            (col("fp") - col("neg")).alias("fp"),
        )
        endpoint = struct(
            lit(0).cast("bigint").alias("point"),
            lit(-math.inf).alias("threshold"),
            "tp",
            "fp",
        )
        is_lowest = col("accepted") == col("scores")
        points = when(is_lowest, array(point_above, endpoint)).otherwise(
            array(point_above)
        )
        valid_df = steps_df.filter((col("positives") > 0) & (col("negatives") > 0))
        return valid_df.select(*self._by, "positives", "negatives", inline(points))

    def _with_totals(self, steps_df: DataFrame) -> DataFrame:
        totals_df = self._counts.groupBy(*self._by).agg(
            *_class_totals(), count("*").alias("scores")
        )
        return join_summary(steps_df, totals_df, self._by, "scores")


def orient_scores(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Negate the scores of groups whose median is higher for label 0 than for label 1, and mark them ``flipped``.

    Use this for scores of unknown direction. It inflates the AUC of an uninformative model, so it is never applied
    automatically.
    """
    flipped = coalesce(col("median_0") > col("median_1"), lit(False)).alias("flipped")
    directions_df = (
        RocAnalysis(df, label, score, by)
        .medians()
        .select(*by, flipped, col("n").alias("_cases"))
    )
    flagged_df = join_summary(df, directions_df, by, "_cases").drop("_cases")
    return flagged_df.withColumn(
        score, when(col("flipped"), -col(score)).otherwise(col(score))
    )


def bounded_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    width: float = 0.004,
    buckets: int = 4_096,
) -> DataFrame:
    """Approximate ``auc`` from a score histogram, with bounds ``auc_low`` and ``auc_high`` at most ``width`` apart.

    Only pairs within a bucket that has several distinct scores contribute error. The buckets span 0 to 1; groups
    whose scores are too concentrated to meet ``width`` fall back to the exact AUC.
    """
    bucket = floor(least(greatest(score, lit(0.0)), lit(1.0)) * buckets).alias("bucket")
    histogram_df = df.groupBy(*by, bucket).agg(
        *_class_counts(label), (F.min(score) < F.max(score)).alias("mixed")
    )
    tp = F.sum("pos").over(Window.partitionBy(*by).orderBy(desc("bucket")))
    auc = _divide_by_pair_count(F.sum(col("neg") * (col("tp") - col("pos") / 2)))
    max_error = _divide_by_pair_count(
        F.sum(when(col("mixed"), col("pos") / 2 * col("neg")).otherwise(0.0))
    )
    low = auc - least(max_error, auc)
    high = auc + least(max_error, 1 - auc)
    grouped = histogram_df.withColumn("tp", tp).groupBy(*by)
    approx_df = checkpoint(
        grouped.agg(
            *_class_totals(),
            auc.alias("auc"),
            low.alias("auc_low"),
            high.alias("auc_high"),
        )
    )
    too_wide = coalesce(col("auc_high") - col("auc_low") > width, lit(False))
    if approx_df.filter(too_wide).isEmpty():
        return approx_df
    fallback_df = join_summary(
        df, approx_df.filter(too_wide), by, col("positives") + col("negatives")
    )
    exact_df = RocAnalysis(fallback_df, label, score, by).auc()
    return approx_df.filter(~too_wide).unionByName(
        exact_df.withColumns({"auc_low": col("auc"), "auc_high": col("auc")})
    )


def _pack_score_counts(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group bounded chunks of rows by ``keys`` and serialise each group's score counts as ``SCORE_COUNTS_DTYPE``."""

    def pack(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk)
        columns = [to_numpy(table[name]) for name in SCORE_COUNTS_DTYPE.names]
        row_indices = pa.array(np.arange(len(table)))
        groups = (
            table.append_column("_row", row_indices)
            .group_by(keys, use_threads=False)
            .aggregate([("_row", "list")])
        )
        score_counts = (
            _count_by_score(*(column[rows.values.to_numpy()] for column in columns))
            for rows in groups["_row_list"]
        )
        packed = pa.array(
            [
                np.rec.fromarrays(fields, SCORE_COUNTS_DTYPE).tobytes()
                for fields in score_counts
            ]
        )
        return groups.select(keys).append_column("_ties", packed).to_batches()

    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_CHUNK_ROWS:
            yield from pack(buffer)
            buffer = []
    if buffer:
        yield from pack(buffer)


def _count_by_score(
    negated_scores: np.ndarray, *counts: np.ndarray
) -> list[np.ndarray]:
    distinct_scores, inverse = np.unique(negated_scores, return_inverse=True)
    return [
        distinct_scores,
        *(np.bincount(inverse, class_counts) for class_counts in counts),
    ]


def _count_concordant_pairs(packed_table: pa.Table) -> pa.Table:
    """Count the positives, negatives and concordant pairs for one group and range. Tied pairs count as half."""
    score_counts = np.frombuffer(
        b"".join(packed_table["_ties"].to_pylist()), SCORE_COUNTS_DTYPE
    )
    _, pos, neg = _count_by_score(
        *(score_counts[name] for name in SCORE_COUNTS_DTYPE.names)
    )
    totals = {
        "pos": [int(pos.sum())],
        "neg": [int(neg.sum())],
        "_wins": [neg @ (pos.cumsum() - pos / 2)],
    }
    keys = packed_table.drop_columns("_ties").slice(0, 1)
    return pa.table(dict(zip(keys.column_names, keys.columns)) | totals)


def _class_counts(label: str) -> list[Column]:
    return [
        count_if(col(label) == 1).alias("pos"),
        count_if(col(label) == 0).alias("neg"),
    ]


def _class_totals() -> list[Column]:
    return [F.sum("pos").alias("positives"), F.sum("neg").alias("negatives")]


def _divide_by_pair_count(total: Column) -> Column:
    return try_divide(total, F.sum("pos").cast("double") * F.sum("neg"))
