"""Means and centred cross-products: the sufficient statistics for least squares, regularisation paths and PCA.

They are computed in a single pass and their size is independent of the row count. Per-fold moments can be
merged, so cross-validation does not need a second scan.
"""

import itertools
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, lit

from fitloom.functions.columns import ColumnOrName, as_column, vector
from fitloom.operators.errors import FitError
from fitloom.plans.arrays import Arrays
from fitloom.plans.blocks import aggregate_single_pass
from fitloom.plans.bounded import collect_at_most, require_at_most

MAX_FOLDS = 1_000
# At this size, the cross-products from 16 tasks fit within the default spark.driver.maxResultSize.
MAX_CROSS_PRODUCTS = 8_000_000
TOO_WIDE_MESSAGE = (
    "cross-products; use fewer columns or folds, or the screened penalty paths"
)


class Moments(NamedTuple):
    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """A mask of the non-constant columns, based on min and max to avoid rounding error."""
        return self.high > self.low

    def deviation(self, ddof: int = 0) -> np.ndarray:
        return np.sqrt(np.diag(self.scatter) / max(self.n - ddof, 1)) * self.varies

    def inverse_deviation(self, ddof: int = 0) -> np.ndarray:
        """Return the scale factors that standardise the columns, with 0 for constant columns."""
        std = self.deviation(ddof)
        return np.divide(1, std, out=np.zeros_like(std), where=std > 0)

    def take(self, columns: Sequence[int]) -> Self:
        idx = np.asarray(columns, dtype=int)
        return Moments(
            self.n,
            self.mean[idx],
            self.scatter[np.ix_(idx, idx)],
            self.low[idx],
            self.high[idx],
        )

    def squared_error(
        self, intercept: np.ndarray | float, slopes: np.ndarray
    ) -> np.ndarray:
        """Return the sum of squared errors of one or more linear models predicting the last column from the rest."""
        weights = np.concatenate([-slopes, np.ones((*slopes.shape[:-1], 1))], axis=-1)
        centred_sse = np.maximum((weights @ self.scatter * weights).sum(axis=-1), 0)
        return centred_sse + self.n * (weights @ self.mean - intercept) ** 2


def compute_moments(values: np.ndarray) -> tuple:
    """Compute the ``Moments`` fields over the rows of a matrix."""
    mean = values.mean(axis=0)
    centred = values - mean
    return (
        len(values),
        mean,
        centred.T @ centred,
        values.min(axis=0),
        values.max(axis=0),
    )


def merge(left: tuple, right: tuple) -> tuple:
    """Merge the ``Moments`` fields of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    (n_a, mean_a, scatter_a, low_a, high_a), (n_b, mean_b, scatter_b, low_b, high_b) = (
        left,
        right,
    )
    n, delta = n_a + n_b, mean_b - mean_a
    scatter = scatter_a + scatter_b + np.outer(delta, delta) * (n_a * n_b / n)
    return (
        n,
        mean_a + delta * (n_b / n),
        scatter,
        np.minimum(low_a, low_b),
        np.maximum(high_a, high_b),
    )


def pool_moments(parts: Iterable[Moments]) -> Moments | None:
    parts = list(parts)
    return Moments(*reduce(merge, parts)) if parts else None


def pool_training_folds(
    moments_by_fold: dict[Any, Moments], held_out_fold: Any
) -> Moments | None:
    """Pool the moments of all folds except ``held_out_fold``."""
    return pool_moments(
        moments for fold, moments in moments_by_fold.items() if fold != held_out_fold
    )


def column_moments(
    df: DataFrame, columns: Sequence[str], fold_col: str | None = None
) -> dict[Any, Moments]:
    """Compute the moments of a few finite-valued columns per non-empty fold, using built-in aggregates.

    Without ``fold_col``, the result is stored under the key 0.
    """
    n_cols = len(columns)
    fold_stats_df = df.groupBy(
        (col(fold_col) if fold_col else lit(0)).alias("_fold")
    ).agg(
        count("*"),
        vector(map(avg, columns)),
        vector(
            covar_pop(*sorted(pair)) for pair in itertools.product(columns, repeat=2)
        ),
        vector(map(F.min, columns)),
        vector(map(F.max, columns)),
    )
    return {
        key: Moments(
            n,
            np.array(mean),
            n * np.reshape(covariance, (n_cols, n_cols)),
            np.array(low),
            np.array(high),
        )
        for key, n, mean, covariance, low, high in sorted(
            collect_at_most(fold_stats_df, MAX_FOLDS, "folds")
        )
    }


def fold_moments(
    df: DataFrame, vector_col: ColumnOrName, fold_col: ColumnOrName
) -> dict[int, Moments]:
    """Compute the moments of a finite-valued vector column per integer fold, using executor-side matrix products."""
    input_df = df.select(
        as_column(fold_col).alias("fold"), as_column(vector_col).alias("values")
    )
    fold_stats = aggregate_single_pass(
        input_df,
        partial(_compute_block_moments, MAX_CROSS_PRODUCTS),
        _merge_fold_moments,
    )
    if fold_stats is None:
        raise FitError("there are no usable rows")
    require_at_most(
        sum(fields[2].size for fields in fold_stats.values()),
        MAX_CROSS_PRODUCTS,
        TOO_WIDE_MESSAGE,
    )
    return {key: Moments(*fold_stats[key]) for key in sorted(fold_stats)}


def vector_moments(df: DataFrame, vector_col: ColumnOrName) -> Moments:
    """Compute the moments of a finite-valued vector column."""
    return fold_moments(df, vector_col, lit(0))[0]


def _compute_block_moments(limit: int, block: Arrays) -> dict[int, tuple]:
    folds = np.unique(block["fold"]).tolist()
    require_at_most(len(folds) * block["values"].shape[1] ** 2, limit, TOO_WIDE_MESSAGE)
    return {
        fold: compute_moments(block["values"][block["fold"] == fold]) for fold in folds
    }


def _merge_fold_moments(
    left: dict[int, tuple], right: dict[int, tuple]
) -> dict[int, tuple]:
    return (
        left
        | right
        | {fold: merge(left[fold], right[fold]) for fold in left.keys() & right.keys()}
    )
