"""Sparse one-hot encoding for high-cardinality categorical columns (factors).

A sparse row lists the ``positions`` and ``values`` of its non-zero features, so its size is independent of the
number of levels. The levels stay in a DataFrame that is indexed, saved and joined but never collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType, NumericType

from fitloom.functions.columns import nested_literal, finite_or_null
from fitloom.plans.arrays import to_numpy
from fitloom.plans.bounded import create_small_dataframe
from fitloom.plans.joins import MAX_BROADCAST_BYTES, join_summary
from fitloom.plans.lineage import stage_table
from fitloom.plans.ranges import RangePartitionedWindow

SPARSE_ROW_TYPE = "struct<positions: array<bigint>, values: array<double>>"
FEATURES_SCHEMA = "position bigint, feature string, column_name string, level string, occurrences bigint"


@dataclass(frozen=True)
class SparseEncoder:
    """Stores the ``FeatureEncoder`` layout in the ``features`` table: ``numbers``, then each factor's sorted levels."""

    numbers: Sequence[str]
    factors: Sequence[str]
    features: DataFrame
    width: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        factors: Sequence[str],
        numeric_cols: Sequence[str] = (),
        min_occurrences: int = 1,
    ) -> Self:
        """Index the non-null levels of all factors in one scan. Levels rarer than ``min_occurrences`` are dropped."""
        numeric_features = [
            (index, name, name, None, None) for index, name in enumerate(numeric_cols)
        ]
        features_df = create_small_dataframe(
            df.sparkSession, numeric_features, FEATURES_SCHEMA
        )
        if factors:
            counts_df = stage_table(
                _count_levels(df, factors).filter(col("occurrences") >= min_occurrences)
            )
            window = RangePartitionedWindow(
                counts_df, ["place", "number", "whole", "level"]
            )
            levels_df = window.with_columns(
                position=window.row_number() + len(numeric_cols) - 1,
                feature=concat_ws("_", "column_name", "level"),
            )
            features_df = stage_table(
                features_df.unionByName(levels_df.select(*features_df.columns))
            )
        return cls.from_table(features_df)

    @classmethod
    def from_table(cls, features_df: DataFrame) -> Self:
        """Load an encoder from its saved ``features`` table. Only one row per input column is collected."""
        summary_df = features_df.groupBy("column_name").agg(
            F.max("position").alias("last"), count("level").alias("levels")
        )
        columns = sorted(summary_df.collect(), key=lambda column: column.last)
        numeric_cols = [column.column_name for column in columns if not column.levels]
        factors = [column.column_name for column in columns if column.levels]
        return cls(
            numeric_cols, factors, features_df, columns[-1].last + 1 if columns else 0
        )

    def unseen_levels(self, df: DataFrame, factors: Sequence[str]) -> DataFrame:
        """Count the ``occurrences`` of each ``column_name`` and ``level`` in ``factors`` that has no indicator."""
        unseen_df = _count_levels(df, factors).join(
            self.features, ["column_name", "level"], "left_anti"
        )
        return unseen_df.select("column_name", "level", "occurrences")

    def transform(
        self,
        df: DataFrame,
        output_col: str = "features",
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Add a sparse feature vector with ascending positions to each row. Null numeric values stay null.

        A null or unseen level sets no indicator. ``broadcast_bytes`` is the total broadcast budget for all factors.
        A factor that exceeds its share broadcasts only its most frequent levels, and the remaining rows fall back
        to a shuffle join.
        """
        return self._encode(df, output_col, broadcast_bytes)

    def with_weighted_sums(
        self,
        df: DataFrame,
        weight_col: str,
        total_col: str,
        output_col: str = "features",
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Like ``transform``, but also add ``total_col``: each row's dot product with ``weight_col`` of ``features``.

        A level's weight is fetched by the same join that looks up its position, so a linear model of any width can be
        applied without collecting it. Non-finite totals become null.
        """
        numeric_weights = dict(
            self.features.filter("level is null")
            .select("column_name", weight_col)
            .collect()
        )
        level_weight_cols = [
            f"_{weight_col}{index}" for index in range(len(self.factors))
        ]
        numeric_terms = [col(name) * numeric_weights[name] for name in self.numbers]
        weighted_sum = sum(
            [*numeric_terms, *(coalesce(name, lit(0.0)) for name in level_weight_cols)],
            lit(0.0),
        )
        encoded_df = self._encode(df, output_col, broadcast_bytes, weight_col)
        return encoded_df.withColumn(total_col, finite_or_null(weighted_sum)).drop(
            *level_weight_cols
        )

    def _encode(
        self, df: DataFrame, output_col: str, broadcast_bytes: int, *extra_cols: str
    ) -> DataFrame:
        """Encode ``df`` and join in ``extra_cols`` from ``features`` for each factor, suffixed with its index."""
        encoded_df, joined_cols = df, []
        entries = [
            _entry(lit(index), col(name)) for index, name in enumerate(self.numbers)
        ]
        # Salt null levels with a row-dependent join key that matches no level, so they do not all land in one task.
        null_salt = xxhash64(lit(0), *self.numbers, *self.factors).cast("string")
        for index, factor in enumerate(self.factors):
            position_col, *extra_aliases = (
                f"_{name}{index}" for name in ("position", *extra_cols)
            )
            levels_df = self.features.filter(col("column_name") == factor)
            levels_df = levels_df.select(
                _key(col("level")), "position", "occurrences", *extra_cols
            )
            levels_df = levels_df.toDF("_key", position_col, "_size", *extra_aliases)
            keyed_df = encoded_df.withColumn(
                "_key", coalesce(_key(_level(factor)), null_salt)
            )
            encoded_df = join_summary(
                keyed_df,
                levels_df,
                ["_key"],
                "_size",
                "left",
                broadcast_bytes // len(self.factors),
            )
            encoded_df = encoded_df.drop("_key", "_size")
            entries.append(_entry(col(position_col), isnotnull(position_col)))
            joined_cols += extra_aliases
        entry_array = array(*entries).cast(
            "array<struct<position: bigint, value: double>>"
        )
        encoded_df = encoded_df.withColumn(
            "_entries",
            F.filter(entry_array, lambda entry: ~entry["value"].eqNullSafe(0.0)),
        )
        sparse_vector = struct("_entries.position", "_entries.value").cast(
            SPARSE_ROW_TYPE
        )
        return (
            encoded_df.select(*df.columns, *joined_cols, "_entries")
            .withColumn(output_col, sparse_vector)
            .drop("_entries")
        )


def to_coo_arrays(
    rows: pa.StructArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert Arrow sparse rows within a task to COO format: arrays of row indices, positions and values."""
    positions, values = (
        rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    ).flatten()
    row_indices = np.repeat(
        np.arange(len(rows)), positions.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, to_numpy(positions.flatten()), to_numpy(values.flatten())


def _count_levels(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Count each factor's non-null levels. Numeric levels sort by ``number``; ``whole`` breaks integer rounding ties."""

    def build_level_struct(index: int, factor: str) -> Column:
        def cast_or_null(source_type: type, target_type: str) -> Column:
            return (
                col(factor)
                if isinstance(df.schema[factor].dataType, source_type)
                else lit(None)
            ).cast(target_type)

        sort_keys = cast_or_null(NumericType, "double").alias("number"), cast_or_null(
            IntegralType, "bigint"
        ).alias("whole")
        return struct(lit(index).alias("place"), *sort_keys, _level(factor))

    unpivoted_df = df.select(
        inline(array(*(build_level_struct(*pair) for pair in enumerate(factors))))
    )
    counts_df = (
        unpivoted_df.filter("level is not null")
        .groupBy(*unpivoted_df.columns)
        .agg(count("*").alias("occurrences"))
    )
    return counts_df.withColumn(
        "column_name", get(nested_literal(list(factors), "array<string>"), col("place"))
    )


def _level(factor: str) -> Column:
    return col(factor).cast("string").alias("level")


def _key(level: Column) -> Column:
    return concat(lit("="), level)


def _entry(position: Column, value: Column) -> Column:
    return struct(
        position.cast("bigint").alias("position"), value.cast("double").alias("value")
    )
