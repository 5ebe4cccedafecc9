"""Ranks, running sums and lags over groups of any size.

A standard window sends an entire group to one task. This module splits the sort order into ranges of roughly
equal row counts and windows each range independently. Only the group that spans a boundary carries state into
the next range. A row's range depends only on its key, so a retried task sees the same rows.
"""

import json
import math
import uuid
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from fitloom.functions.columns import ColumnOrName, all_of, nested_literal
from fitloom.functions.randomness import random_uniform
from fitloom.plans.parallel import estimate_input_splits, get_shuffle_partitions

MIN_RANGE_ROWS = 250_000
MAX_RANGE_ROWS = 8_000_000
MIN_RANGES = 32
SAMPLE_ROWS_PER_RANGE = 32
LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

State = TypeVar("State")


class RangePartitionedWindow:
    """Builds window expressions over ``df``, grouped on ``by`` and sorted by ascending ``order``.

    Select the expressions from ``rows``. ``by`` and ``order`` together must uniquely identify a row. ``df`` is
    scanned several times to compute the boundaries and the state carried across them, so stage it first if it
    is expensive to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = (),
        ranges: int | None = None,
    ):
        self._by, self._order = list(by), list(order)
        self._keys = self._by + self._order
        self._name = f"_range_{uuid.uuid4().hex[:8]}"
        self.number = col(self._name)
        self._window = Window.partitionBy(self._name, *by).orderBy(*order)
        self._boundaries = self._place_boundaries(df, ranges)
        key_type = StructType(
            [StructField(name, df.schema[name].dataType) for name in self._keys]
        )
        self._bounds = nested_literal(self._boundaries, ArrayType(key_type))
        self.rows = self.tag(df)

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the range ID column (``number``) to any DataFrame with the same rows.

        The binary search uses one projection per step so that it stays in generated code. Do not filter on the
        result: predicate pushdown through the projections would multiply the expression size at every step.
        """
        tagged = df.withColumn("_key", struct(*self._keys))
        low = lit(0)
        for power in reversed(range(max(len(self._boundaries).bit_length(), 1))):
            is_past = get(self._bounds, low + (2**power - 1)) <= col("_key")
            tagged = tagged.withColumn(
                self._name, when(is_past, low + 2**power).otherwise(low)
            )
            low = self.number
        return tagged.drop("_key")

    def with_columns(self, **columns: Column) -> DataFrame:
        """Return the input with the given window expressions added as columns."""
        return self.rows.withColumns(columns).drop(self._name)

    def row_number(self) -> Column:
        """Return the 1-based row number within each group as a ``bigint``."""
        return self.running_sums(lit(1))[0]

    def running_sums(self, *values: ColumnOrName) -> list[Column]:
        """Return the running sum of each value within its group, including the current row. Nulls count as 0."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        values = [coalesce(value, lit(0)) for value in values]
        local_sums = [F.sum(value).over(running_window) for value in values]
        if not self._boundaries:
            return local_sums
        totals_df = self._cut_groups().groupBy("_cut").agg(*map(F.sum, values))
        range_totals = totals_df.collect()
        continues_group = self._shares_group_with(self.number - 1)
        sums = []
        for index, local_sum in enumerate(local_sums, start=1):
            carryover = self._carry(
                {row[0]: row[index] for row in range_totals}, 0, lambda acc, x: acc + x
            )
            offsets = nested_literal(
                carryover, ArrayType(totals_df.schema[index].dataType)
            )
            sums.append(
                local_sum
                + when(continues_group, get(offsets, self.number)).otherwise(0)
            )
        return sums

    def lags(self, value_col: str, max_lag: int) -> list[Column]:
        """Return lags 1 to ``max_lag`` of a numeric or string column. Lags before the start of the group are null."""
        offsets = range(1, max_lag + 1)
        local_lags = [F.lag(value_col, lag).over(self._window) for lag in offsets]
        if not self._boundaries:
            return local_lags
        carryover = self._carry(
            self._last_values(value_col, max_lag),
            [],
            lambda acc, tail: (tail + acc)[:max_lag],
        )
        tails = nested_literal(
            carryover, ArrayType(ArrayType(self.rows.schema[value_col].dataType))
        )
        prev_tail = when(
            self._shares_group_with(self.number - 1), get(tails, self.number)
        )
        row_num = F.row_number().over(self._window)
        return [
            when(row_num > lag, local_lags[lag - 1]).otherwise(
                get(prev_tail, lag - row_num)
            )
            for lag in offsets
        ]

    def _place_boundaries(self, df: DataFrame, ranges: int | None) -> list[dict]:
        """Pick evenly spaced boundary keys from a sample. Input with few splits is small, so its count is skipped."""
        sample_key = random_uniform(*self._keys, seed="ranges")
        if estimate_input_splits(df) <= MIN_RANGES:
            ranges = ranges or MIN_RANGES
            sample_df = (
                df.withColumn(self._name, sample_key)
                .orderBy(self._name)
                .limit(SAMPLE_ROWS_PER_RANGE * ranges)
            )
        else:
            num_rows = max(df.count(), 1)
            target_parallelism = min(
                4 * get_shuffle_partitions(df.sparkSession), num_rows // MIN_RANGE_ROWS
            )
            ranges = ranges or max(
                MIN_RANGES, target_parallelism, math.ceil(num_rows / MAX_RANGE_ROWS)
            )
            sample_df = df.filter(
                sample_key < SAMPLE_ROWS_PER_RANGE * ranges / num_rows
            )
        sorted_keys = sort_array(collect_set(struct(*self._keys)))
        keys = json.loads(
            sample_df.agg(to_json(sorted_keys, LOSSLESS_JSON_OPTIONS)).first()[0]
        )
        indices = (
            {len(keys) * range_id // ranges for range_id in range(1, ranges)}
            if keys
            else set()
        )
        return [keys[index] for index in sorted(indices)]

    def _shares_group_with(self, boundary_index: Column) -> Column:
        return all_of(
            get(self._bounds, boundary_index)[name].eqNullSafe(col(name))
            for name in self._by
        )

    def _cut_groups(self) -> DataFrame:
        """Return the rows of the group that may span each range's upper boundary, with the range ID as ``_cut``."""
        in_boundary_group = self._shares_group_with(self.number)
        return self.rows.withColumn(
            "_cut", explode(when(in_boundary_group, array(self.number)))
        )

    def _last_values(self, value_col: str, max_lag: int) -> dict[int, list]:
        """Return the last ``max_lag`` values of each range's boundary group, latest first."""
        latest_first = Window.partitionBy("_cut").orderBy(*map(desc, self._order))
        ranked_df = self._cut_groups().select(
            "_cut", F.row_number().over(latest_first).alias("_place"), value_col
        )
        tails: dict[int, list] = {}
        for range_id, _, value in sorted(
            ranked_df.filter(col("_place") <= max_lag).collect()
        ):
            tails.setdefault(range_id, []).append(value)
        return tails

    def _carry(
        self, partials: dict[int, State], zero_value: State, merge: Callable
    ) -> list[State]:
        """Compute the state carried into each range from the partial results of the preceding boundary groups."""
        groups = [
            [boundary.get(name) for name in self._by] for boundary in self._boundaries
        ]
        carryover = [zero_value]
        for range_id, group in enumerate(groups):
            spans_range = range_id > 0 and groups[range_id - 1] == group
            carryover.append(
                merge(
                    carryover[-1] if spans_range else zero_value,
                    partials.get(range_id, zero_value),
                )
            )
        return carryover
