"""Unpenalised logistic regression by Fisher scoring, with one pass over the cached rows per iteration.

Unlike a general-purpose optimiser, it distinguishes convergence from data that has no unique finite fit: if the
terms are collinear or the classes are linearly separable, the model is returned without coefficients.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp

from fitloom.functions import tails
from fitloom.functions.activations import sigmoid
from fitloom.functions.columns import vector
from fitloom.operators.errors import FitError
from fitloom.operators.moments import Moments, compute_moments, merge
from fitloom.operators.regression.linear import (
    INTERCEPT,
    is_full_rank,
    linear_predictor,
)
from fitloom.plans.arrays import Arrays
from fitloom.plans.blocks import Blocks
from fitloom.plans.bounded import (
    collect_at_most,
    require_at_most,
    create_small_dataframe,
)
from fitloom.plans.parallel import run_concurrently

MAX_TERMS = 2_048
MAX_ITERATIONS = 60
STEP_TOLERANCE = 1e-9
# Under separation, the Fisher information per row decays towards 0 in some direction instead of converging.
SINGULARITY_TOLERANCE = 1e-11
MODEL_SCHEMA = (
    "terms array<string>, n bigint, positives bigint, "
    "coefficients array<double>, std_errors array<double>, deviance double"
)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression fit.

    ``coefficients`` and ``std_errors`` start with the intercept and are None if there is no unique finite fit.
    """

    terms: Sequence[str]
    n: int
    positives: int
    coefficients: Sequence[float] | None = None
    std_errors: Sequence[float] | None = None
    deviance: float | None = None

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        (row,) = collect_at_most(table, 1, "models in the table")
        return cls(**row.asDict())

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(spark, [vars(self)], MODEL_SCHEMA)

    def required(self) -> Self:
        """Return this model, or raise ``FitError`` if it has no coefficients."""
        if self.coefficients is None:
            raise FitError(
                "no unique finite logistic fit exists: terms are collinear or the classes are separable"
            )
        return self

    def probability(self, columns: Sequence[Column] | None = None) -> Column:
        """Return the probability of label 1, given one expression per term (default: the columns named by the terms)."""
        values = [col(term) for term in self.terms] if columns is None else columns
        return 1 / (1 + exp(-linear_predictor(self.required().coefficients, values)))

    def wald_tests(self) -> list[dict[str, Any]]:
        """Return each term's log odds ratio, standard error, z-value and two-sided p-value."""
        terms = [INTERCEPT, *self.terms]
        if self.coefficients is None:
            return [{"term": term} for term in terms]
        return [
            {
                "term": term,
                "estimate": estimate,
                "std_error": std_error,
                "z_value": estimate / std_error,
                "p_value": tails.zero_small_p_value(
                    tails.normal_two_sided_p_value(estimate / std_error)
                ),
            }
            for term, estimate, std_error in zip(
                terms, self.coefficients, self.std_errors, strict=True
            )
        ]

    def fit_quality(self) -> dict[str, Any]:
        """Return the deviances, AIC, McFadden's R-squared and the likelihood-ratio test against the null model."""
        k = len(self.terms) + 1
        class_counts = (self.positives, self.n - self.positives)
        null_deviance = sum(
            (2 * count * math.log(self.n / count) for count in class_counts if count),
            0.0,
        )
        base_stats = {
            "n": self.n,
            "k": k,
            "null_deviance": null_deviance,
            "df_residual": self.n - k,
        }
        if self.deviance is None:
            return base_stats
        chi2 = max(null_deviance - self.deviance, 0.0) if self.terms else 0.0
        return base_stats | {
            "deviance": self.deviance,
            "aic": self.deviance + 2 * k,
            "pseudo_r2": chi2 / null_deviance,
            "chi2": chi2,
            "p_value": tails.zero_small_p_value(tails.chi_squared_sf(chi2, k - 1)),
        }


def fit_logistic(df: DataFrame, label: str, terms: Sequence[str]) -> LogisticModel:
    """Fit a logistic regression of a 0/1 label on an intercept and finite numeric columns."""
    return fit_logistic_models(df, label, {"model": terms})["model"]


def fit_logistic_models(
    df: DataFrame, label: str, models: Mapping[str, Sequence[str]]
) -> dict[str, LogisticModel]:
    """Fit several sets of terms concurrently on one cached copy of the rows."""
    columns = list(dict.fromkeys(term for terms in models.values() for term in terms))
    require_at_most(len(columns), MAX_TERMS, "terms")
    with Blocks(df.select(vector([*columns, label]).alias("values"))) as blocks:
        totals = blocks.total(lambda block: compute_moments(block["values"]), merge)
        if totals is None:
            return {
                name: LogisticModel(list(terms), 0, 0) for name, terms in models.items()
            }
        fit = partial(_fisher_scoring, blocks, Moments(*totals), columns)
        return dict(
            zip(
                models,
                run_concurrently(df.sparkSession, fit, models.values()),
                strict=True,
            )
        )


def _fisher_scoring(
    blocks: Blocks, moments: Moments, columns: list[str], terms: Sequence[str]
) -> LogisticModel:
    n = moments.n
    positives = round(moments.n * moments.mean[-1])
    indices = [columns.index(term) for term in terms]
    predictors = moments.take(indices)
    unfitted_model = LogisticModel(list(terms), n, positives)
    if positives in (0, n) or not is_full_rank(predictors):
        return unfitted_model

    mean = predictors.mean
    scale = predictors.inverse_deviation()
    weights = np.r_[math.log(positives / (n - positives)), np.zeros(len(terms))]
    step = np.zeros_like(weights)
    best_deviance = math.inf
    for _ in range(MAX_ITERATIONS):
        deviance, score, information = blocks.total(
            partial(_likelihood_statistics, indices, mean, scale, weights + step)
        )
        if deviance > best_deviance * (1 + 1e-10):
            step /= 2
            continue
        if np.linalg.eigvalsh(information)[0] < SINGULARITY_TOLERANCE * n:
            break
        weights = weights + step
        best_deviance = deviance
        step = np.linalg.solve(information, score)
        if np.abs(step).max() < STEP_TOLERANCE * max(1.0, np.abs(weights).max()):
            to_original = np.diag(np.r_[1.0, scale])
            to_original[0, 1:] = -mean * scale
            std_errors = np.sqrt(
                np.diag(to_original @ np.linalg.inv(information) @ to_original.T)
            )
            coefficients = to_original @ (weights + step)
            return LogisticModel(
                list(terms),
                n,
                positives,
                coefficients.tolist(),
                std_errors.tolist(),
                float(deviance),
            )
    return unfitted_model


def _likelihood_statistics(
    places: list[int],
    mean: np.ndarray,
    scale: np.ndarray,
    weights: np.ndarray,
    block: Arrays,
) -> tuple:
    """Compute a block's deviance, score vector and information matrix on the standardised terms."""
    values = block["values"]
    design = np.column_stack([np.ones(len(values)), (values[:, places] - mean) * scale])
    signs = 2 * values[:, -1] - 1
    margins = signs * (design @ weights)
    error_probs = sigmoid(-margins)
    weighted = design * np.sqrt(error_probs * sigmoid(margins))[:, None]
    return (
        2 * np.logaddexp(0, -margins).sum(),
        design.T @ (signs * error_probs),
        weighted.T @ weighted,
    )
