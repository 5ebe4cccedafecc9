"""Least-squares regression models of mouse size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from fitloom.functions.columns import is_finite
from fitloom.jobs.mice.table import MICE
from fitloom.operators.grids import build_scoring_grid, build_axes_by_count
from fitloom.operators.ordering import compute_exact_quantiles, top_by_magnitude
from fitloom.operators.regression.linear import (
    LinearModel,
    cross_validate_linear,
    fit_linear,
    fit_linear_models,
    fit_linear_by_group,
)
from fitloom.operators.regression.sparse import fit_sparse
from fitloom.operators.sampling import with_ordered_folds
from fitloom.operators.sparse import SparseEncoder
from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.outputs import OutputFolder

MODEL_PREDICTORS = {"simple": ["weight"], "multiple": ["weight", "tail"]}
RESIDUAL_QUANTILES = {
    "residual_min": 0.0,
    "residual_q1": 0.25,
    "residual_median": 0.5,
    "residual_q3": 0.75,
    "residual_max": 1.0,
}
RESIDUALS_SCHEMA = ", ".join(f"{name} double" for name in RESIDUAL_QUANTILES)
SIMPLE_REGRESSION_SCHEMA = (
    "n bigint, intercept double, slope double, intercept_se double, slope_se double, slope_t double, "
    f"slope_p double, sigma double, r2 double, adj_r2 double, {RESIDUALS_SCHEMA}"
)
TERMS_SCHEMA = (
    "model string, term string, estimate double, std_error double, t_value double, p_value double, "
    "n bigint, sigma double, r2 double, adj_r2 double, f_stat double, f_p double"
)


def mouse_simple_regression_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress size on weight and write the coefficients and fit statistics as a single-row ``summary``."""
    mice_df = MICE.read(spark, data_dir)
    model = fit_linear(mice_df, "size", MODEL_PREDICTORS["simple"])
    row = {"n": model.n}
    if model.is_testable:
        intercept, slope = model.summary()
        row = slope | _compute_residual_quantiles(mice_df, {"simple": model})[0]
        row |= {
            "intercept": intercept["estimate"],
            "intercept_se": intercept["std_error"],
        }
        row |= {"slope": slope["estimate"], "slope_se": slope["std_error"]}
        row |= {"slope_t": slope["t_value"], "slope_p": slope["p_value"]}
    return OutputFolder(spark, output_dir).write(
        "summary", create_small_dataframe(spark, [row], SIMPLE_REGRESSION_SCHEMA)
    )


def mouse_multiple_regression_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare regressions of size on weight alone and on weight and tail, fitted to the same rows.

    Writes ``summaries`` and ``residual_quartiles``.
    """
    complete_df = MICE.read(spark, data_dir).filter(is_finite("size", "weight", "tail"))
    models = fit_linear_models(complete_df, "size", MODEL_PREDICTORS)
    terms = [
        {"model": name, **term}
        for name, model in models.items()
        for term in model.summary()
    ]
    quartiles = _compute_residual_quantiles(complete_df, models)
    return OutputFolder(spark, output_dir).write_all(
        summaries=create_small_dataframe(spark, terms, TERMS_SCHEMA),
        residual_quartiles=create_small_dataframe(
            spark, quartiles, f"model string, {RESIDUALS_SCHEMA}"
        ),
    )["summaries"]


def ols_by_colony(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate linear regression of size on weight for each colony."""
    return fit_linear_by_group(
        MICE.read(spark, data_dir).filter(isnotnull("colony_id")),
        "size",
        "weight",
        ["colony_id"],
    )


def ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each mouse's size from weight and tail, and compute the residual where the size is known."""
    mice_df = MICE.read(spark, data_dir)
    model = fit_linear(mice_df, "size", MODEL_PREDICTORS["multiple"])
    return mice_df.select(
        "mouse_id", model.fitted().alias("fitted"), model.residual().alias("residual")
    )


def ols_largest_residuals(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` mice with the largest absolute residuals, which are likely measurement errors."""
    return top_by_magnitude(ols_residuals(spark, data_dir), "residual", "mouse_id", k)


def ols_fitted_surface(
    spark: SparkSession, data_dir: str, points: int = 101
) -> DataFrame:
    """Predict size on a grid of weight and tail, with ``points`` values per axis spanning the observed range."""
    complete_df = MICE.read(spark, data_dir).filter(is_finite("size", "weight", "tail"))
    model = fit_linear(complete_df, "size", MODEL_PREDICTORS["multiple"])
    grid_df = build_scoring_grid(
        spark, build_axes_by_count(complete_df, model.predictors, points)
    )
    return grid_df.withColumn("fitted", model.fitted())


def ols_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two models by held-out squared error over five contiguous folds ordered by ``mouse_id``."""
    complete_df = MICE.read(spark, data_dir).filter(is_finite("size", "weight", "tail"))
    return cross_validate_linear(
        with_ordered_folds(complete_df, "mouse_id", {"fold": 5}),
        "size",
        MODEL_PREDICTORS,
    )


def colony_effects(
    spark: SparkSession, data_dir: str, penalty: float = 1.0
) -> DataFrame:
    """Regress size on weight, tail and one-hot encoded colony, with ``penalty`` shrinking small colonies' ``effect``."""
    complete_df = MICE.read(spark, data_dir).filter(is_finite("size", "weight", "tail"))
    encoder = SparseEncoder.fit(complete_df, ["colony_id"], ["weight", "tail"])
    return fit_sparse(
        encoder.transform(complete_df),
        "features",
        "size",
        encoder.width,
        penalty=penalty,
    ).effects(encoder)


def _compute_residual_quantiles(
    mice_df: DataFrame, models: dict[str, LinearModel]
) -> list[dict]:
    residuals_df = mice_df.select(
        *(model.residual().alias(name) for name, model in models.items())
    )
    quantiles = compute_exact_quantiles(
        residuals_df, list(models), list(RESIDUAL_QUANTILES.values())
    )
    return [
        dict(zip(RESIDUAL_QUANTILES, values, strict=True), model=name)
        for name, values in quantiles.items()
    ]
