"""Penalised regression on 200 or 5,000 predictors, of which only a few are informative."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, when

from fitloom.functions.columns import is_finite
from fitloom.jobs.wide.samples import (
    NUM_PREDICTORS,
    SAMPLES,
    has_all_predictors,
    add_interaction_terms,
)
from fitloom.operators.metrics import squared_error
from fitloom.operators.moments import pool_moments
from fitloom.operators.prepare import row_sum
from fitloom.operators.regression.penalized import (
    PenalizedModel,
    cross_validate_paths,
    fit_elastic_net,
    paths_to_dataframe,
    regression_moments,
)
from fitloom.operators.regression.screened import cross_validate_screened
from fitloom.operators.sampling import (
    random_folds,
    training_folds,
    with_round_robin_folds,
)
from fitloom.operators.selection import grid_search
from fitloom.plans.arrays import expanding_udf
from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.outputs import OutputFolder

NUM_SUMMED_PREDICTORS = 15
DEFAULT_PENALTY = 0.1
RIDGE_PENALTIES = [0.01, 0.1, 1.0]
NUM_FOLDS = 10
TRAIN_PERCENT = 66
SWEEP_ALPHAS = [tenths / 10 for tenths in range(11)]
SWEEP_SCHEMA = "fit_name string, alpha double, n_train bigint, n_test bigint, lambda_1se double, nonzero int, mse double"
SELECTION_SCHEMA = (
    "fit_name string, alpha double, n_train bigint, n_test bigint, lambda_min double, lambda_1se double, "
    "selected array<int>, mse double"
)
COEFFICIENTS_SCHEMA = "fit_name string, position int, coefficient double"


def feature_row_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the first 15 predictors of each sample. Sums within floating-point error of 0 are reported as 0."""
    sums = SAMPLES.read(spark, data_dir).select(
        "sample_id", row_sum("x", 1, NUM_SUMMED_PREDICTORS).alias("row_sum")
    )
    return sums.withColumn(
        "row_sum", when(F.abs("row_sum") <= 1e-9, 0.0).otherwise(col("row_sum"))
    )


def ridge_fit(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit ridge regression, which shrinks all coefficients."""
    return elastic_net_fit(spark, data_dir, 0.0, penalty)


def lasso_fit(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit lasso regression, which shrinks the coefficients of the least informative predictors to zero."""
    return elastic_net_fit(spark, data_dir, 1.0, penalty)


def elastic_net_fit(
    spark: SparkSession,
    data_dir: str,
    alpha: float = 0.5,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit an elastic net. Position 0 is the intercept; coefficients are on the original scale."""
    model = fit_elastic_net(
        regression_moments(_read_complete_samples(spark, data_dir), "x", "y")[0],
        alpha,
        penalty,
    )
    return create_small_dataframe(
        spark, enumerate(model.coefficients), "position int, coefficient double"
    )


def lasso_predictions(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit a lasso model and score every sample with complete predictors, including those with a missing response."""
    model = fit_elastic_net(
        regression_moments(_read_complete_samples(spark, data_dir), "x", "y")[0],
        1.0,
        penalty,
    )
    scorable_df = SAMPLES.read(spark, data_dir).filter(has_all_predictors())
    return scorable_df.select("sample_id", "y", model.predict("x").alias("predicted"))


def cv_lambda_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the regularisation paths for alpha 0, 0.5 and 1, and flag each one-standard-error penalty."""
    fold_moments = regression_moments(
        with_round_robin_folds(
            _read_complete_samples(spark, data_dir), "sample_id", NUM_FOLDS
        ),
        "x",
        "y",
        "fold",
    )
    return paths_to_dataframe(
        spark, cross_validate_paths(spark, fold_moments, [0.0, 0.5, 1.0])
    )


def ridge_grid_search(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Grid-search ridge penalties with random k-fold cross-validation, scored by negative mean squared error.

    Like any model-agnostic search, this scans the table for every fit; ``cv_lambda_path`` is faster.
    """

    def fit(train_df: DataFrame, penalty: float) -> PenalizedModel:
        return fit_elastic_net(regression_moments(train_df, "x", "y")[0], 0.0, penalty)

    def score(model: PenalizedModel, validation_df: DataFrame) -> float | None:
        return (
            squared_error(validation_df, "y", model.predict("x"))
            .select(-col("mse"))
            .first()[0]
        )

    complete_df = _read_complete_samples(spark, data_dir)
    folds_df = complete_df.withColumn(
        "fold", random_folds(complete_df, "sample_id", folds)
    )
    return grid_search(
        folds_df, folds, {"penalty": RIDGE_PENALTIES}, fit, score
    ).to_table(spark, "penalty double")


def elastic_net_sweep_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sweep the elastic net alpha, tuning each model's penalty on 66% of the samples and testing on the rest.

    Writes incomplete samples as ``set_aside``, plus ``counts``, ``cv_curves``, ``coefficients`` and ``test_errors``.
    """
    complete_df = _read_complete_samples(spark, data_dir)
    fold_moments = regression_moments(
        complete_df,
        "x",
        "y",
        training_folds(complete_df, "sample_id", TRAIN_PERCENT, NUM_FOLDS),
    )
    test_moments = fold_moments.pop(NUM_FOLDS)
    paths = cross_validate_paths(spark, fold_moments, SWEEP_ALPHAS)
    train_moments = pool_moments(fold_moments.values())
    results, coefficients = [], []
    for path in paths:
        fit_name, penalty = f"alpha{path.alpha:g}", path.penalties[path.one_se_step]
        model = fit_elastic_net(train_moments, path.alpha, penalty)
        n_nonzero = np.count_nonzero(model.slopes)
        mse = model.mean_squared_error(test_moments)
        results.append(
            (
                fit_name,
                path.alpha,
                train_moments.n,
                test_moments.n,
                penalty,
                n_nonzero,
                mse,
            )
        )
        coefficients += [(fit_name, *pair) for pair in enumerate(model.coefficients)]

    incomplete_df = SAMPLES.read(spark, data_dir).filter(
        ~(is_finite("y") & has_all_predictors()).eqNullSafe(True)
    )
    return OutputFolder(spark, output_dir).write_all(
        set_aside=incomplete_df,
        counts=incomplete_df.agg(
            lit(train_moments.n + test_moments.n).cast("bigint").alias("kept"),
            count("*").alias("set_aside"),
        ),
        cv_curves=paths_to_dataframe(spark, paths),
        coefficients=create_small_dataframe(spark, coefficients, COEFFICIENTS_SCHEMA),
        test_errors=create_small_dataframe(spark, results, SWEEP_SCHEMA),
    )["test_errors"]


def wide_selection_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_predictors: int = NUM_PREDICTORS,
) -> DataFrame:
    """Run feature selection on 5,000 predictors for each elastic net alpha, testing on a third of the samples.

    A complete sample has ``stored_predictors`` values. If that is 200, interaction terms are added; any other number,
    such as 5,000, is fitted as is. ``selected`` lists the 1-based positions with nonzero coefficients at the
    one-standard-error penalty. Writes incomplete samples as ``set_aside``, plus ``counts``, ``cv_curves``,
    ``coefficients`` and ``test_errors``.
    """
    samples = SAMPLES.read(spark, data_dir)
    is_complete = is_finite("y") & has_all_predictors(stored_predictors)
    complete_df = samples.filter(is_complete)
    expand = (
        add_interaction_terms if stored_predictors == NUM_PREDICTORS else np.asarray
    )
    folds_df = complete_df.withColumn(
        "fold", training_folds(complete_df, "sample_id", TRAIN_PERCENT, NUM_FOLDS)
    )
    train_df = folds_df.filter(col("fold") < NUM_FOLDS)
    test_df = folds_df.filter(col("fold") == NUM_FOLDS)
    paths = cross_validate_screened(
        train_df, "sample_id", "x", "y", NUM_FOLDS, SWEEP_ALPHAS, expand
    )

    coef_matrix = np.array([path.model.coefficients for path in paths])
    predict_udf = expanding_udf(
        lambda features: coef_matrix[:, 0] + features @ coef_matrix[:, 1:].T,
        expand,
        "array<double>",
    )
    predictions = test_df.select(
        "y", posexplode(predict_udf("x")).alias("place", "predicted")
    )
    errors = sorted(squared_error(predictions, "y", "predicted", ["place"]).collect())
    n_train = train_df.count()
    results, coefficients = [], []
    for path, error in zip(paths, errors, strict=True):
        cv_curve, fit_name = path.validated, f"alpha{path.validated.alpha:g}"
        chosen_penalties = cv_curve.penalties[
            [cv_curve.best_step, cv_curve.one_se_step]
        ]
        selected_positions = np.flatnonzero(path.model.slopes) + 1
        results.append(
            (
                fit_name,
                cv_curve.alpha,
                n_train,
                error.n,
                *chosen_penalties,
                selected_positions,
                error.mse,
            )
        )
        coefficients += [
            (fit_name, *pair) for pair in enumerate(path.model.coefficients.tolist())
        ]

    incomplete_df = samples.filter(~is_complete.eqNullSafe(True))
    n_complete = n_train + errors[0].n
    return OutputFolder(spark, output_dir).write_all(
        set_aside=incomplete_df,
        counts=incomplete_df.agg(
            lit(n_complete).cast("bigint").alias("kept"), count("*").alias("set_aside")
        ),
        cv_curves=paths_to_dataframe(spark, [path.validated for path in paths]),
        coefficients=create_small_dataframe(spark, coefficients, COEFFICIENTS_SCHEMA),
        test_errors=create_small_dataframe(spark, results, SELECTION_SCHEMA),
    )["test_errors"]


def _read_complete_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return SAMPLES.read(spark, data_dir).filter(is_finite("y") & has_all_predictors())
