"""ROC AUC computed from batches of distinct scores."""

import numpy as np
from pytest import approx

from fitloom.operators.roc import RocAnalysis
from tests.helpers import create_df_from_arrays, track_data_transfer


def test_auc_is_exact_without_shuffling_one_row_per_score(spark):
    rng = np.random.default_rng(0)
    label, group = rng.integers(0, 2, (2, 20_000))
    score = np.where(rng.random(20_000) < 0.3, 0.0, rng.normal(label))
    df = create_df_from_arrays(
        spark, label=label, score=score, group=np.where(group, 1.0, np.nan)
    ).coalesce(1)
    with track_data_transfer(spark) as transfer_metrics:
        auc_rows = RocAnalysis(df, "label", "score", ["group"]).auc().collect()
    assert {row.group for row in auc_rows} == {1, None} and transfer_metrics[
        "shuffled_rows"
    ] < 2_000
    for row in auc_rows:
        negatives, positives = (
            np.sort(score[(group == bool(row.group)) & (label == class_label)])
            for class_label in (0, 1)
        )
        u_statistic = (
            negatives.searchsorted(positives)
            + negatives.searchsorted(positives, "right")
        ).sum() / 2
        assert row[1:] == (
            len(positives),
            len(negatives),
            approx(u_statistic / len(negatives) / len(positives), rel=1e-14),
        )


def test_auc_is_undefined_for_empty_input(spark):
    empty_df = create_df_from_arrays(spark, label=[1], score=[0.5], group=[0]).filter(
        "score > 1"
    )
    assert RocAnalysis(empty_df, "label", "score").auc().collect() == [
        (None, None, None)
    ]
    assert RocAnalysis(empty_df, "label", "score", ["group"]).auc().collect() == []
