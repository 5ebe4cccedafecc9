"""Evaluation metrics for predictions, computed overall or per group."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
)

from fitloom.functions.columns import ColumnOrName, as_column

# The (actual, predicted) classes of each cell of a binary confusion matrix.
CONFUSION_MATRIX_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


def confusion_counts(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    by: Sequence[str] = (),
    classes: Sequence[Any] = (0, 1),
) -> DataFrame:
    """Return the count ``n`` and ``share`` of the actual class for each (``actual``, ``predicted``) class pair."""
    cells = [
        struct(
            lit(label).alias("actual"),
            lit(prediction).alias("predicted"),
            _count_cell(label_col, prediction_col, label, prediction).alias("n"),
            count_if(col(label_col) == label).alias("class_size"),
        )
        for label in classes
        for prediction in classes
    ]
    counts_df = (
        df.groupBy(*by).agg(array(*cells).alias("cells")).select(*by, inline("cells"))
    )
    return counts_df.withColumn("share", try_divide("n", "class_size")).drop(
        "class_size"
    )


def binary_scores(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    by: Sequence[str] = (),
    with_cells: bool = False,
) -> DataFrame:
    """Compute accuracy, per-class error, balanced accuracy and F1 variants for 0/1 predictions.

    Set ``with_cells`` to include the confusion matrix counts.
    """
    counts_df = df.groupBy(*by).agg(
        *(
            _count_cell(label_col, prediction_col, *cell).alias(name)
            for name, cell in CONFUSION_MATRIX_CELLS.items()
        )
    )
    tp, fp, tn, fn = map(col, CONFUSION_MATRIX_CELLS)
    negatives, positives = tn + fp, tp + fn
    n = negatives + positives
    recall_0 = try_divide(tn, negatives)
    recall_1 = try_divide(tp, positives)
    f1_0, f1_1 = (
        coalesce(try_divide(2 * correct, 2 * correct + fp + fn), lit(0.0))
        for correct in (tn, tp)
    )
    return counts_df.select(
        *by,
        n.alias("n"),
        *(CONFUSION_MATRIX_CELLS if with_cells else ()),
        try_divide(tp + tn, n).alias("accuracy"),
        try_divide(fp, negatives).alias("error_0"),
        try_divide(fn, positives).alias("error_1"),
        coalesce((recall_0 + recall_1) / 2, recall_0, recall_1).alias(
            "balanced_accuracy"
        ),
        f1_1.alias("f1_binary"),
        ((f1_0 + f1_1) / 2).alias("f1_macro"),
        try_divide(f1_0 * negatives + f1_1 * positives, n).alias("f1_weighted"),
        try_divide(tp + tn, n).alias("f1_micro"),
    )


def squared_error(
    df: DataFrame, label_col: str, prediction_col: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the prediction count ``n``, sum of squared errors ``sse`` and mean squared error ``mse``."""
    error = (col(label_col) - as_column(prediction_col)) ** 2
    return df.groupBy(*by).agg(
        count(error).alias("n"), F.sum(error).alias("sse"), avg(error).alias("mse")
    )


def summarize_fold_scores(
    fold_scores_df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the number of ``folds`` and the mean and population standard deviation of their scores."""
    return fold_scores_df.groupBy(*by).agg(
        count(score_col).cast("int").alias("folds"),
        avg(score_col).alias(f"mean_{score_col}"),
        stddev_pop(score_col).alias(f"std_{score_col}"),
    )


def _count_cell(
    label_col: str, prediction_col: str, label: Any, prediction: Any
) -> Column:
    return count_if((col(label_col) == label) & (col(prediction_col) == prediction))
