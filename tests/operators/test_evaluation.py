"""Metrics, ROC analysis and model selection."""

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pytest import approx

from fitloom.operators.metrics import binary_scores, confusion_counts, squared_error
from fitloom.operators.roc import RocAnalysis, bounded_auc
from fitloom.operators.selection import best_candidate_index, grid_search
from tests import brute_force
from tests.helpers import create_df_from_arrays


def test_confusion_counts_include_empty_cells(spark):
    counts = confusion_counts(
        create_df_from_arrays(spark, y=["a", "a"], p=["a", "c"]),
        "y",
        "p",
        classes="abc",
    ).collect()
    assert len(counts) == 9 and {
        ("a", "c", 1, 0.5),
        ("a", "b", 0, 0.0),
        ("b", "b", 0, None),
    } < set(counts)


def test_binary_scores_with_missing_class(spark):
    scores = binary_scores(
        create_df_from_arrays(spark, y=[0, 0, 0, 0], p=[0, 0, 0, 1]), "y", "p"
    ).first()
    assert scores[:6] == (4, 0.75, 0.25, None, 0.75, 0.0)


def test_roc_curve_with_tied_scores(spark):
    roc = RocAnalysis(
        create_df_from_arrays(spark, y=[0, 0, 1, 1], s=[1.0, 2.0, 2.0, 4.0]), "y", "s"
    )
    points = sorted(roc.curve().collect())
    assert points == [
        (0, -math.inf, 100, 100),
        (1, 1.5, 100, 50),
        (2, 3, 50, 0),
        (3, math.inf, 0, 0),
    ]
    assert roc.curve(tpp_between=(50, 100)).isEmpty()
    assert roc.auc().first().auc == roc.partial_auc((0, 1)).first().partial_auc == 0.875
    assert roc.partial_auc((0.25, 0.75)).first().partial_auc == 0.25 * 0.875 + 0.25


def test_constant_score_gives_chance_level_auc(spark):
    roc = RocAnalysis(
        create_df_from_arrays(spark, y=[0, 0, 0, 1], s=[0.3] * 4), "y", "s"
    )
    assert [
        df.first()[-1] for df in (roc.auc(), roc.partial_auc(), roc.pr_auc())
    ] == approx([0.5, 0.005, 0.25])


def test_roc_and_pr_auc_match_reference_across_score_ranges(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(30_000) < 0.02).astype(int)
    scores = np.where(rng.random(30_000) < 0.33, 0.5, rng.normal(labels))
    roc = RocAnalysis(create_df_from_arrays(spark, y=labels, s=scores), "y", "s")
    assert roc.auc().first().auc == approx(brute_force.auc(labels, scores), rel=1e-12)

    midpoints = (np.arange(2_000) + 0.5) / 2_000
    area = 0.0
    for score in np.unique(scores[labels == 1]):
        above = labels[scores > score]
        tied = labels[scores == score]
        area += tied.sum() * np.mean(
            (above.sum() + midpoints * tied.sum())
            / (len(above) + midpoints * len(tied))
        )
    assert roc.pr_auc().first().pr_auc == approx(area / labels.sum(), rel=1e-6)


def test_auc_bounds_hold_for_tightly_clustered_scores(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 4_000)
    group = np.arange(4_000) % 2
    scores = 0.5 + rng.normal(labels) * np.where(group, 0.1, 1e-7)
    for row in bounded_auc(
        create_df_from_arrays(spark, y=labels, s=scores, g=group), "y", "s", ["g"]
    ).collect():
        exact_auc = brute_force.auc(labels[group == row.g], scores[group == row.g])
        assert (
            row.auc_low - 1e-15 <= exact_auc <= row.auc_high + 1e-15
            and row.auc_high - row.auc_low <= 0.004
        )


def test_best_candidate_index_returns_first_on_tie():
    assert best_candidate_index([[None], [0.3, 0.3], [0.1 + 0.2, None]]) == 1


def test_grid_search_tunes_an_mllib_estimator(spark):
    x = np.random.default_rng(2).normal(size=(60, 2))
    df = create_df_from_arrays(
        spark, x=x, label=x @ [2, -1], fold=np.arange(60) % 3
    ).withColumn("features", array_to_vector("x"))
    search = grid_search(
        df,
        3,
        {"regParam": [5.0, 0.0]},
        fit=lambda train_df, **params: LinearRegression(**params).fit(train_df),
        score=lambda model, validation_df: -squared_error(
            model.transform(validation_df), "label", "prediction"
        )
        .first()
        .mse,
    )
    assert search.best == {"regParam": 0.0} and list(
        search.model.coefficients
    ) == approx([2, -1])
    assert [
        row.is_best for row in search.to_table(spark, "regParam double").collect()
    ] == [False, True]
