"""Confusion matrices, ROC curves and AUC metrics for each model in the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from fitloom.jobs.scores.log import SCORES, read_scored_cases, prepare_valid_scores
from fitloom.operators.metrics import (
    CONFUSION_MATRIX_CELLS,
    binary_scores,
    confusion_counts,
    summarize_fold_scores,
)
from fitloom.operators.ordering import mark_best
from fitloom.operators.roc import RocAnalysis, bounded_auc, orient_scores
from fitloom.operators.selection import TIE_TOLERANCE
from fitloom.plans.lineage import checkpoint
from fitloom.sources.outputs import OutputFolder
from fitloom.streaming.keyed import compute_running_confusion_matrix
from fitloom.streaming.publish import get_current_rows, publish_stream

MODEL_KEY = ["model"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix; a score above 0.5 predicts class 1."""
    return confusion_counts(
        read_scored_cases(spark, data_dir, "predicted"), "label", "predicted", MODEL_KEY
    )


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, per-class error rate, balanced accuracy and F1 variants."""
    return binary_scores(
        read_scored_cases(spark, data_dir, "predicted"), "label", "predicted", MODEL_KEY
    )


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's accuracy across its cross-validation folds and flag the best models."""
    cases = read_scored_cases(spark, data_dir, "predicted", "fold").filter(
        isnotnull("fold")
    )
    summary = summarize_fold_scores(
        binary_scores(cases, "label", "predicted", [*MODEL_KEY, "fold"]),
        "accuracy",
        MODEL_KEY,
    )
    return mark_best(checkpoint(summary), "mean_accuracy", TIE_TOLERANCE)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with a point for every threshold."""
    return _build_roc_analysis(spark, data_dir).curve()


def roc_operating_points(
    spark: SparkSession, data_dir: str, above: int = 60, below: int = 80
) -> DataFrame:
    """List each model's thresholds with a true positive rate between ``above`` and ``below`` percent."""
    return _build_roc_analysis(spark, data_dir).curve(tpp_between=(above, below))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return _build_roc_analysis(spark, data_dir).auc()


def roc_auc_oriented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC, flipping its scores if negatives have a higher median score than positives."""
    oriented_df = orient_scores(
        read_scored_cases(spark, data_dir, "score"), "label", "score", MODEL_KEY
    )
    return RocAnalysis(oriented_df, "label", "score", [*MODEL_KEY, "flipped"]).auc()


def partial_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's partial ROC AUC for specificity between 90 and 100 percent."""
    return _build_roc_analysis(spark, data_dir).partial_auc(specificity=(0.9, 1.0))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's area under the precision-recall curve, which suits imbalanced classes."""
    return _build_roc_analysis(spark, data_dir).pr_auc()


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC from a histogram, with guaranteed bounds at most 0.004 apart."""
    return bounded_auc(
        read_scored_cases(spark, data_dir, "score"), "label", "score", MODEL_KEY
    )


def confusion_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, every: str = ""
) -> DataFrame:
    """Update each model's confusion matrix and accuracy from a stream of scored cases.

    Publishes each update to ``confusion_changes``, resumes from the previous run and returns the current totals.
    """
    counts = compute_running_confusion_matrix(
        prepare_valid_scores(SCORES.read_stream(spark, data_dir)),
        "model",
        ["case_id"],
        "label",
        "predicted",
    )
    counts = counts.withColumn(
        "accuracy", (col("tp") + col("tn")) / sum(map(col, CONFUSION_MATRIX_CELLS))
    )
    return get_current_rows(
        publish_stream(
            counts, OutputFolder(spark, output_dir), "confusion_changes", every
        ),
        "model",
    )


def _build_roc_analysis(spark: SparkSession, data_dir: str) -> RocAnalysis:
    return RocAnalysis(
        read_scored_cases(spark, data_dir, "score"), "label", "score", MODEL_KEY
    )
