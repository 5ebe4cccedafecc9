"""Categorical feature encoding, with levels that are fitted once and reused on new data."""

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    lit,
    transform,
    when,
)

from fitloom.functions.columns import nested_literal, vector
from fitloom.plans.bounded import collect_at_most, create_small_dataframe

MAX_LEVELS = 10_000
LEVEL_TYPES = {"str": str, "int": int, "float": float, "bool": "True".__eq__}
LEVELS_SCHEMA = (
    "position int, feature string, column_name string, level string, level_type string"
)

Level = str | int | float | bool


@dataclass(frozen=True)
class FeatureEncoder:
    """One-hot encoder: passes through the ``numbers`` columns, then adds a 0/1 indicator per level of each factor."""

    numbers: Sequence[str]
    levels: Mapping[str, Sequence[Level]]

    @classmethod
    def fit(
        cls, df: DataFrame, factors: Sequence[str], numbers: Sequence[str] = ()
    ) -> Self:
        """Learn the sorted non-null levels of all factors in one pass."""
        if not factors:
            return cls(numbers, {})
        level_counts_df = df.groupingSets([[name] for name in factors], *factors).agg(
            count("*")
        )
        rows = collect_at_most(level_counts_df, MAX_LEVELS, "category levels")
        return cls(
            numbers,
            {name: sorted({row[name] for row in rows} - {None}) for name in factors},
        )

    @classmethod
    def from_table(cls, levels_df: DataFrame) -> Self:
        """Load an encoder from the output of ``to_table``."""
        rows = sorted(
            collect_at_most(levels_df, 2 * MAX_LEVELS, "features"),
            key=lambda row: row.position,
        )
        indicators = itertools.groupby(
            (row for row in rows if row.level_type), lambda row: row.column_name
        )
        levels = {
            name: [LEVEL_TYPES[row.level_type](row.level) for row in group]
            for name, group in indicators
        }
        return cls([row.column_name for row in rows if not row.level_type], levels)

    def to_table(self, spark: SparkSession) -> DataFrame:
        sources = [(name, None, None) for name in self.numbers]
        sources += [
            (name, str(level), type(level).__name__) for name, level in self._pairs()
        ]
        rows = [
            (position, self.names[position], *source)
            for position, source in enumerate(sources)
        ]
        return create_small_dataframe(spark, rows, LEVELS_SCHEMA)

    def against_baseline(self) -> Self:
        """Return an encoder that drops each factor's first level (treatment coding for regression)."""
        return type(self)(
            self.numbers, {name: levels[1:] for name, levels in self.levels.items()}
        )

    @property
    def names(self) -> list[str]:
        return [*self.numbers, *(f"{name}_{level}" for name, level in self._pairs())]

    def columns(self) -> list[Column]:
        """Return one column per feature. A null or unseen value leaves all of its factor's indicators at 0."""
        indicators = [
            col(name).eqNullSafe(level).cast("int").alias(f"{name}_{level}")
            for name, level in self._pairs()
        ]
        return [*map(col, self.numbers), *indicators]

    def vector(self) -> Column:
        """Return all features as a single ``array<double>`` column."""

        def one_hot(factor: str) -> Column:
            return transform(
                lit(list(self.levels[factor])),
                lambda level: level.eqNullSafe(col(factor)),
            )

        return concat(
            vector(self.numbers),
            *(one_hot(name).cast("array<double>") for name in self.levels),
        )

    def compact(self) -> Column:
        """Return the numeric values, then each factor's ``code``. Much cheaper to shuffle and cache than ``vector``."""
        return vector([*self.numbers, *map(self.code, self.levels)])

    @property
    def expand(self) -> Callable[[np.ndarray], np.ndarray]:
        """An executor-side function that expands ``compact`` rows into full feature vectors."""
        return partial(
            _expand_features,
            len(self.numbers),
            [len(levels) for levels in self.levels.values()],
        )

    def active_names(self) -> Column:
        """Return the names of the indicators that are set to 1."""
        names = [
            when(self.is_known(name), concat(lit(f"{name}_"), name))
            for name in self.levels
        ]
        return array_compact(array(*names))

    def code(self, factor: str) -> Column:
        """Return the zero-based index of a factor's value in its levels, or null if it is not a known level."""
        position = array_position(lit(list(self.levels[factor])), col(factor))
        return get(
            nested_literal([None, *range(len(self.levels[factor]))], "array<int>"),
            position.try_cast("int"),
        )

    def is_known(self, factor: str) -> Column:
        return coalesce(col(factor).isin(*self.levels[factor]), lit(False))

    def count_unseen(self) -> Column:
        """Count the non-null factor values in each row that have no indicator."""
        return sum(
            (
                (isnotnull(name) & ~self.is_known(name)).cast("int")
                for name in self.levels
            ),
            lit(0),
        )

    def unseen_levels(self, df: DataFrame) -> DataFrame:
        """Return the values in ``df`` that have no indicator, as ``column_name``, ``level`` and count ``n``."""
        unseen_cols = [
            when(~self.is_known(name), col(name).cast("string")).alias(name)
            for name in self.levels
        ]
        long_df = df.select(*unseen_cols).unpivot(
            [], list(self.levels), "column_name", "level"
        )
        return (
            long_df.filter(isnotnull("level"))
            .groupBy("column_name", "level")
            .agg(count("*").alias("n"))
        )

    def _pairs(self) -> list[tuple[str, Level]]:
        return [
            (name, level) for name, levels in self.levels.items() for level in levels
        ]


def _expand_features(
    numbers: int, levels: list[int], compact: np.ndarray
) -> np.ndarray:
    features = np.zeros((len(compact), numbers + sum(levels)))
    features[:, :numbers] = compact[:, :numbers]
    indicator_indices = compact[:, numbers:] + np.cumsum([numbers, *levels])[:-1]
    is_known = ~np.isnan(indicator_indices)
    features[is_known.nonzero()[0], indicator_indices[is_known].astype(int)] = 1
    return features
