"""Mouse weight jobs: ranking, regression and ROC analysis of weight as a predictor of obesity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnotnull, lit, try_divide, var_pop

from fitloom.functions.columns import finite_or_null, is_finite
from fitloom.jobs.mice.table import MICE
from fitloom.operators.ordering import head_and_tail, with_scaled_rank
from fitloom.operators.regression.logistic import fit_logistic
from fitloom.operators.roc import RocAnalysis
from fitloom.operators.trees.forest import (
    DEFAULT_DEPTH,
    MAX_BINS,
    ForestTrainer,
    Predictors,
)
from fitloom.operators.trees.regression_forest import fit_regression_forest
from fitloom.plans.bounded import create_small_dataframe
from fitloom.plans.lineage import stage_table
from fitloom.plans.parallel import run_concurrently, repartition_small_input
from fitloom.sources.outputs import OutputFolder

SUMMARY_SCHEMA = (
    "n bigint, positives bigint, intercept double, slope double, "
    "logistic_auc double, logistic_partial_auc double, forest_auc double, forest_partial_auc double"
)


def scaled_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank mice by weight, assigning ties their average rank, and scale the ranks to (0, 1]."""
    return with_scaled_rank(
        _read_mice_with_weight(spark, data_dir).select("mouse_id", "weight"), "weight"
    )


def head_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` lightest and ``n`` heaviest mice with their positions in the sort order."""
    return head_and_tail(
        _read_mice_with_weight(spark, data_dir).select("mouse_id", "weight"),
        ["weight", "mouse_id"],
        n,
    )


def obesity_roc_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Compare logistic regression and a random forest's out-of-bag votes as classifiers of obesity from weight.

    Writes ``scores``, ``roc_curves``, the logistic ``operating_points`` with a true positive rate of 60% to 80%,
    and the single-row ``summary``. Raises ``FitError`` if the logistic regression has no finite solution.
    """
    output_folder = OutputFolder(spark, output_dir)
    mice_df = (
        _read_mice_with_weight(spark, data_dir)
        .filter(col("obese").isin(0, 1))
        .select("mouse_id", "weight", "obese")
    )
    logistic_model = fit_logistic(mice_df, "obese", ["weight"]).required()
    predictors = Predictors.fit(mice_df, "obese", ["weight"], max_bins=MAX_BINS)
    with ForestTrainer(mice_df, "mouse_id", "obese", predictors) as trainer:
        forest = trainer.grow(trees=500, depth=depth)

    votes_df = forest.with_out_of_bag_votes(
        repartition_small_input(mice_df, "mouse_id"), "mouse_id"
    )
    scores_df = votes_df.select(
        *mice_df.columns,
        logistic_model.probability().alias("logistic"),
        col("vote").alias("forest"),
    )
    roc = RocAnalysis.of_columns(
        output_folder.write("scores", scores_df), "obese", ["logistic", "forest"]
    )
    summary = {"n": logistic_model.n, "positives": logistic_model.positives}
    summary["intercept"], summary["slope"] = logistic_model.coefficients
    auc_rows, partial_auc_rows = run_concurrently(
        spark, lambda df: df.collect(), [roc.auc(), roc.partial_auc()]
    )
    summary |= {f"{row.model}_auc": row.auc for row in auc_rows}
    summary |= {f"{row.model}_partial_auc": row.partial_auc for row in partial_auc_rows}
    return output_folder.write_all(
        roc_curves=roc.curve(),
        operating_points=roc.curve(tpp_between=(60, 80)).filter(
            col("model") == "logistic"
        ),
        summary=create_small_dataframe(spark, [summary], SUMMARY_SCHEMA),
    )["summary"]


def forest_regression(
    spark: SparkSession,
    data_dir: str,
    trees: int = 500,
    depth: int = 7,
    max_bins: int = 32,
) -> DataFrame:
    """Predict weight from size, tail and obesity with a regression forest, including mice with a missing weight.

    Each mouse is scored only by trees that were not trained on it, so ``mse`` and ``r2`` are out-of-bag metrics.
    """
    feature_cols = ["size", "tail", "obese"]
    valid_df = MICE.read(spark, data_dir).filter(
        is_finite("size", "tail") & col("obese").isin(0, 1)
    )
    mice_df = valid_df.select(
        "mouse_id", finite_or_null("weight").alias("weight"), *feature_cols
    )
    train_df = mice_df.filter(isnotnull("weight"))
    predictors = Predictors.fit(train_df, "weight", feature_cols, max_bins=max_bins)
    forest = fit_regression_forest(
        train_df, "mouse_id", "weight", predictors, trees, depth=depth
    )
    scored_df = stage_table(
        forest.with_predictions(
            repartition_small_input(mice_df, "mouse_id"),
            "mouse_id",
            isnotnull("weight"),
        ).drop(*feature_cols)
    )
    mse = avg((col("predicted") - col("weight")) ** 2)
    metrics = scored_df.agg(
        mse.alias("mse"), (1 - try_divide(mse, var_pop("weight"))).alias("r2")
    ).first()
    return scored_df.withColumns(
        {name: lit(value).cast("double") for name, value in metrics.asDict().items()}
    )


def _read_mice_with_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return MICE.read(spark, data_dir).filter(is_finite("weight"))
