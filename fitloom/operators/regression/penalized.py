"""Ridge, lasso and elastic net, with cross-validated penalty paths.

A fit minimises half the mean squared error plus ``penalty * (alpha * sum|b| + (1 - alpha) * sum(b^2) / 2)``
over standardised predictors, with an unpenalised intercept. The rows are scanned once to compute per-fold moments;
after that, every combination of alpha, fold and penalty is solved from the moments alone.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat, lit

from fitloom.functions.columns import ColumnOrName, as_column, nested_literal
from fitloom.functions.vectors import dot
from fitloom.operators.errors import FitError
from fitloom.operators.moments import (
    Moments,
    fold_moments,
    pool_moments,
    pool_training_folds,
)
from fitloom.plans.arrays import numpy_udf, to_numpy
from fitloom.plans.bounded import create_small_dataframe

PATH_STEPS = 100
# Ridge never shrinks all coefficients to zero, so its path starts at the penalty that would for this alpha.
MIN_ALPHA = 0.001
# Keeps the lasso's linear systems nonsingular when predictors outnumber rows or are collinear.
JITTER = 1e-12
PATH_SCHEMA = "alpha double, step int, lambda double, cv_mse double, cv_se double, is_min boolean, is_1se boolean"


@dataclass(frozen=True)
class PenalizedModel:
    """A penalised fit, with coefficients on the original scale of the predictors."""

    intercept: float
    slopes: np.ndarray

    @property
    def coefficients(self) -> np.ndarray:
        return np.r_[self.intercept, self.slopes]

    def predict(self, predictors: ColumnOrName) -> Column:
        return self.intercept + dot(
            predictors, nested_literal(self.slopes, "array<double>")
        )

    def mean_squared_error(self, moments: Moments) -> float:
        return float(moments.squared_error(self.intercept, self.slopes)) / moments.n


@dataclass(frozen=True)
class CrossValidatedPath:
    """Mean held-out error and its standard error along a path of decreasing penalties."""

    alpha: float
    penalties: np.ndarray
    error: np.ndarray
    standard_error: np.ndarray

    @classmethod
    def of_folds(cls, alpha: float, penalties: np.ndarray, errors: np.ndarray) -> Self:
        """Build a path from held-out errors indexed by fold and penalty."""
        return cls(
            alpha,
            penalties,
            errors.mean(axis=0),
            errors.std(axis=0, ddof=1) / np.sqrt(len(errors)),
        )

    @property
    def best_step(self) -> int:
        return int(np.argmin(self.error))

    @property
    def one_se_step(self) -> int:
        """The index of the largest penalty whose error is within one standard error of the minimum."""
        return int(
            np.argmax(
                self.error
                <= self.error[self.best_step] + self.standard_error[self.best_step]
            )
        )


def regression_moments(
    df: DataFrame,
    predictors: ColumnOrName,
    response: ColumnOrName,
    fold: ColumnOrName | None = None,
) -> dict[int, Moments]:
    """Compute per-fold moments of the predictor vector followed by the response. Without folds, the key is 0."""
    return fold_moments(
        df,
        concat(predictors, array(as_column(response))),
        lit(0) if fold is None else fold,
    )


def fit_elastic_net(moments: Moments, alpha: float, penalty: float) -> PenalizedModel:
    """Fit one model: ``alpha`` 0 is ridge and 1 is the lasso. Unselected predictors get a coefficient of exactly 0."""
    path = penalty_path(moments, alpha)
    intercepts, slopes = _solve_path(
        moments, alpha, np.r_[path[path > penalty][::4], penalty]
    )
    return PenalizedModel(float(intercepts[-1]), slopes[-1])


def penalty_path(moments: Moments, alpha: float) -> np.ndarray:
    """Return log-spaced penalties, decreasing from the smallest one that sets every slope to zero."""
    _, covariances = _standardized_problem(moments)
    min_ratio = 0.01 if moments.n < len(covariances) else 0.0001
    return (
        np.abs(covariances).max()
        / max(alpha, MIN_ALPHA)
        * min_ratio ** np.linspace(0, 1, PATH_STEPS)
    )


def cross_validate_paths(
    spark: SparkSession, folds: dict[int, Moments], alphas: Sequence[float]
) -> list[CrossValidatedPath]:
    """Cross-validate each alpha's penalty path. The (fold, alpha) combinations are solved in parallel tasks."""
    if len(folds) < 2:
        raise FitError("cross-validation needs rows in at least two folds")
    pooled = pool_moments(folds.values())
    paths = [penalty_path(pooled, alpha) for alpha in alphas]
    grid = list(itertools.product(folds, range(len(alphas))))

    def held_out_errors(grid_ids: np.ndarray) -> np.ndarray:
        errors = []
        for fold, alpha_index in (grid[grid_id] for grid_id in grid_ids):
            coefficients = _solve_path(
                pool_training_folds(folds, fold),
                alphas[alpha_index],
                paths[alpha_index],
            )
            errors.append(folds[fold].squared_error(*coefficients) / folds[fold].n)
        return np.array(errors)

    errors_df = spark.range(len(grid)).select(
        "id", numpy_udf(held_out_errors, "array<double>")("id").alias("mse")
    )
    errors = to_numpy(errors_df.toArrow().sort_by("id")["mse"]).reshape(
        len(folds), len(alphas), PATH_STEPS
    )
    return list(map(CrossValidatedPath.of_folds, alphas, paths, errors.swapaxes(0, 1)))


def paths_to_dataframe(
    spark: SparkSession, paths: Sequence[CrossValidatedPath]
) -> DataFrame:
    rows = [
        (path.alpha, step, *point, step == path.best_step, step == path.one_se_step)
        for path in paths
        for step, point in enumerate(
            zip(path.penalties, path.error, path.standard_error, strict=True)
        )
    ]
    return create_small_dataframe(spark, rows, PATH_SCHEMA)


def _standardized_problem(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the correlation matrix of the standardised predictors and their covariances with the response."""
    scale = moments.inverse_deviation()[:-1]
    covariance = moments.scatter / moments.n
    return (
        covariance[:-1, :-1] * np.outer(scale, scale),
        covariance[:-1, -1] * scale * moments.varies[-1],
    )


def _solve_path(
    moments: Moments, alpha: float, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return intercepts and slopes on the original scale for decreasing penalties, using warm starts."""
    gram, target = _standardized_problem(moments)
    if alpha == 0:
        eigvals, eigvecs = np.linalg.eigh(gram)
        weights = (
            (target @ eigvecs)
            / (np.maximum(eigvals, JITTER) + penalties[:, None])
            @ eigvecs.T
        )
    else:
        weights = np.zeros((len(penalties), len(target)))
        for step, penalty in enumerate(penalties):
            weights[step] = solve_quadratic(
                gram, target, penalty * alpha, penalty * (1 - alpha), weights[step - 1]
            )
    slopes = weights * moments.inverse_deviation()[:-1] + 0.0
    return moments.mean[-1] - slopes @ moments.mean[:-1], slopes


def solve_quadratic(
    gram: np.ndarray, target: np.ndarray, l1: float, l2: float, start: np.ndarray
) -> np.ndarray:
    """Minimise a penalised quadratic exactly, using an active-set search over the signs of the weights.

    With the signs fixed, the optimum solves a linear system. Step towards it, removing any weight that reaches 0
    from the active set. Once at the optimum, add the predictors whose absolute gradient exceeds ``l1``.
    """
    weights = start.copy()
    signs = np.sign(start)
    solved = False
    tolerance = 1e-11 * np.abs(target).max()
    for _ in range(10 * len(target) + 100):
        gradient = target - gram @ weights
        entering = (signs == 0) & (np.abs(gradient) > l1 + tolerance)
        if solved and not entering.any():
            return weights
        signs[entering] = np.sign(gradient[entering])
        solved = False
        while not solved:
            active = np.flatnonzero(signs)
            active_gram = gram[active][:, active]
            active_gram[np.diag_indices(len(active))] += max(l2, JITTER)
            current = weights[active]
            optimum = np.linalg.solve(active_gram, target[active] - l1 * signs[active])
            crosses_zero = optimum * signs[active] < 0
            step_sizes = np.divide(
                current, current - optimum, out=np.ones(len(active)), where=crosses_zero
            )
            weights[active] = current + step_sizes.min(initial=1.0) * (
                optimum - current
            )
            dropped = active[crosses_zero & (step_sizes <= step_sizes.min(initial=1.0))]
            weights[dropped] = signs[dropped] = 0
            solved = not crosses_zero.any()
    raise FitError("the elastic net did not settle on a set of predictors")
