"""Ordinary least squares with standard summary statistics, solved from a single aggregation over the rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, least, lit, regr_r2, regr_slope, when

from fitloom.functions import tails
from fitloom.functions.columns import finite_or_null, is_finite
from fitloom.operators.moments import Moments, column_moments, pool_training_folds
from fitloom.plans.bounded import create_small_dataframe

COLLINEARITY_TOLERANCE = 1e-12
INTERCEPT = "intercept"


def linear_predictor(
    coefficients: Sequence[float], columns: Sequence[Column]
) -> Column:
    """Return the intercept (the first coefficient) plus the sum of each slope times its column."""
    intercept, *slopes = map(float, coefficients)
    return sum(
        (slope * column for slope, column in zip(slopes, columns, strict=True)),
        lit(intercept),
    )


def is_full_rank(predictors: Moments) -> bool:
    """Return whether no predictor is constant or a linear function of the others."""
    scale = predictors.inverse_deviation()
    correlation = predictors.scatter / predictors.n * np.outer(scale, scale)
    return bool(
        np.linalg.eigvalsh(correlation).min(initial=1.0) > COLLINEARITY_TOLERANCE
    )


@dataclass(frozen=True)
class LinearModel:
    """A least-squares fit. ``coefficients`` start with the intercept and are None if there is no unique solution."""

    response: str
    predictors: Sequence[str]
    moments: Moments | None
    coefficients: np.ndarray | None

    @classmethod
    def solve(
        cls, response: str, predictors: Sequence[str], moments: Moments | None
    ) -> Self:
        """Fit from the moments of the predictors followed by the response."""
        if moments is None or not is_full_rank(moments.take(range(len(predictors)))):
            return cls(response, predictors, moments, None)
        slopes = (
            np.linalg.solve(moments.scatter[:-1, :-1], moments.scatter[:-1, -1])
            * moments.varies[-1]
        )
        return cls(
            response,
            predictors,
            moments,
            np.r_[moments.mean[-1] - slopes @ moments.mean[:-1], slopes],
        )

    @property
    def n(self) -> int:
        return self.moments.n if self.moments else 0

    @property
    def is_testable(self) -> bool:
        """Whether the fit is unique and has residual degrees of freedom for standard errors."""
        return self.coefficients is not None and self.n > len(self.coefficients)

    def fitted(self) -> Column:
        """Return the fitted value, which is null unless all predictors are finite."""
        if self.coefficients is None:
            return lit(None).cast("double")
        return linear_predictor(
            self.coefficients, [finite_or_null(name) for name in self.predictors]
        )

    def residual(self) -> Column:
        return finite_or_null(self.response) - self.fitted()

    def squared_error(self, moments: Moments) -> float | None:
        """Return the sum of squared errors on the rows summarised by ``moments``."""
        if self.coefficients is None:
            return None
        return float(moments.squared_error(self.coefficients[0], self.coefficients[1:]))

    def summary(self) -> list[dict[str, Any]]:
        """Return one record per term with its estimate, its t-test and the model-level statistics."""
        terms = [INTERCEPT, *self.predictors]
        if not self.is_testable:
            return [{"term": term, "n": self.n} for term in terms]
        n, mean, scatter = self.moments[:3]
        model_dof = len(self.predictors)
        residual_dof = n - len(terms)
        total_ss = scatter[-1, -1] * self.moments.varies[-1]
        residual_ss = np.minimum(self.squared_error(self.moments), total_ss)
        variance = residual_ss / residual_dof
        inverse = np.linalg.inv(scatter[:-1, :-1])
        std_errors = np.sqrt(
            variance * np.r_[1 / n + mean[:-1] @ inverse @ mean[:-1], np.diag(inverse)]
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            t_values = self.coefficients / std_errors
            r2 = 1 - residual_ss / total_ss
            f_stat = (total_ss - residual_ss) / model_dof / variance
        model_stats = {
            "n": n,
            "sigma": np.sqrt(variance),
            "r2": r2,
            "adj_r2": 1 - (1 - r2) * (n - 1) / residual_dof,
            "f_stat": f_stat,
            "f_p": tails.zero_small_p_value(
                tails.f_sf(f_stat, model_dof, residual_dof)
            ),
        }
        return [
            {
                "term": term,
                "estimate": estimate,
                "std_error": std_error,
                "t_value": t_value,
                "p_value": tails.zero_small_p_value(
                    tails.t_two_sided_p_value(t_value, residual_dof)
                ),
                **model_stats,
            }
            for term, estimate, std_error, t_value in zip(
                terms, self.coefficients, std_errors, t_values, strict=True
            )
        ]


def fit_linear(df: DataFrame, response: str, predictors: Sequence[str]) -> LinearModel:
    """Fit least squares on the rows where the response and all predictors are finite."""
    return fit_linear_models(df, response, {"model": predictors})["model"]


def fit_linear_models(
    df: DataFrame, response: str, models: Mapping[str, Sequence[str]]
) -> dict[str, LinearModel]:
    """Fit several predictor sets in one scan, using only the rows that are finite for every model."""
    columns = _all_columns(response, models)
    moments = column_moments(df.filter(is_finite(*columns)), columns).get(0)
    return {
        name: LinearModel.solve(
            response, predictors, _select_model_moments(moments, columns, predictors)
        )
        for name, predictors in models.items()
    }


def cross_validate_linear(
    df: DataFrame, response: str, models: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute each model's squared error on each ``fold`` when trained on the other folds, in a single scan."""
    columns = _all_columns(response, models)
    folds = column_moments(df.filter(is_finite(*columns)), columns, "fold")
    rows = []
    for name, predictors in models.items():
        for fold, held_out in folds.items():
            model = LinearModel.solve(
                response,
                predictors,
                _select_model_moments(
                    pool_training_folds(folds, fold), columns, predictors
                ),
            )
            sse = model.squared_error(
                _select_model_moments(held_out, columns, predictors)
            )
            rows.append(
                (
                    name,
                    fold,
                    model.n,
                    held_out.n,
                    sse,
                    None if sse is None else sse / held_out.n,
                )
            )
    schema = (
        "model string, fold int, n_train bigint, n_test bigint, sse double, mse double"
    )
    return create_small_dataframe(df.sparkSession, rows, schema)


def fit_linear_by_group(
    df: DataFrame, response: str, predictor: str, by: Sequence[str]
) -> DataFrame:
    """Fit a simple linear regression per group, returning ``n``, ``intercept``, ``slope`` and ``r2``.

    The estimates are null where the predictor is constant.
    """
    x_varies, y_varies = (F.min(name) < F.max(name) for name in (predictor, response))
    slope = when(
        x_varies, when(y_varies, regr_slope(response, predictor)).otherwise(0.0)
    )
    return (
        df.filter(is_finite(response, predictor))
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            (avg(response) - slope * avg(predictor)).alias("intercept"),
            slope.alias("slope"),
            when(
                x_varies & y_varies, least(regr_r2(response, predictor), lit(1.0))
            ).alias("r2"),
        )
    )


def _all_columns(response: str, models: Mapping[str, Sequence[str]]) -> list[str]:
    return [
        *dict.fromkeys(name for predictors in models.values() for name in predictors),
        response,
    ]


def _select_model_moments(
    moments: Moments | None, columns: list[str], predictors: Sequence[str]
) -> Moments | None:
    return moments.take([*map(columns.index, predictors), -1]) if moments else None
