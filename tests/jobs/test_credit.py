import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pytest import approx

from fitloom.jobs.credit import accounts, cleaning, logistic, sql, svm
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import SchemaError
from tests import brute_force
from tests.helpers import to_pandas, run_sql


@pytest.fixture(scope="module")
def usable(data_dir):
    return run_sql(data_dir, sql.CREDIT_INGEST).to_pandas().set_index("account_id")


def test_ingest_raises_on_schema_mismatch(spark, tiny_dir, tmp_path):
    table = pq.read_table(f"{tiny_dir}/credit_accounts.parquet")
    pq.write_table(
        table.rename_columns({"age": "years"}), tmp_path / "credit_accounts.parquet"
    )
    with pytest.raises(SchemaError, match="age.*years"):
        cleaning.credit_ingest(spark, tmp_path)


def test_valid_and_rejected_accounts_reconcile_with_input(spark, odd_dir, tmp_path):
    valid_df = cleaning.credit_ingest(spark, odd_dir, tmp_path).select("account_id")
    combined_df = valid_df.union(
        OutputFolder(spark, tmp_path).read("set_aside").select("account_id")
    )
    assert sorted(combined_df.collect()) == sorted(
        accounts.ACCOUNTS.read(spark, odd_dir).select("account_id").collect()
    )


def test_approximate_column_profile_is_within_tolerance(spark, odd_dir):
    table = pd.read_parquet(f"{odd_dir}/credit_accounts.parquet")
    rows = cleaning.column_profile_approx(spark, odd_dir).collect()
    assert [row.column_name for row in rows] == accounts.NUMERIC_COLUMNS
    for row in rows:
        values = table[row.column_name][np.isfinite(table[row.column_name])]
        assert (row.n, row.n_distinct) == (
            len(values),
            approx(values.nunique(), rel=0.03),
        )
        for quantile, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (
                (values < value).mean() - 0.001
                <= quantile
                <= (values <= value).mean() + 0.001
            )


@pytest.fixture(scope="module")
def classified(spark, data_dir):
    return to_pandas(svm.svm_all_accounts(spark, data_dir))


@pytest.fixture(scope="module")
def grid(spark, data_dir):
    return to_pandas(svm.svm_grid_search(spark, data_dir))


def test_classifier_on_all_accounts(classified, usable):
    test = classified[classified.is_test]
    assert (len(classified), len(test)) == (len(usable), math.ceil(len(usable) / 4))
    assert brute_force.auc(test.label, test.margin) >= 0.66
    assert (test.label == test.predicted).groupby(test.label).mean().mean() >= 0.6


def test_saved_classifier_reproduces_training_margins(
    spark, data_dir, odd_dir, classified, tmp_path
):
    result = to_pandas(svm.credit_scoring_job(spark, data_dir, tmp_path)).set_index(
        "account_id"
    )
    train_test = result.loc[classified.account_id]
    assert list(train_test.margin) == approx(list(classified.margin), abs=1e-6)
    assert list(train_test.part) == list(np.where(classified.is_test, "test", "train"))
    assert not train_test.unseen[train_test.part == "train"].any()
    remaining = result.drop(train_test.index)
    assert set(zip(remaining.status, remaining.part.fillna(""))) == {
        ("scored", "new"),
        ("rejected", ""),
    }
    rescored = to_pandas(
        svm.credit_scoring_job(spark, odd_dir, model_dir=tmp_path)
    ).set_index("account_id")
    assert rescored.margin[result.index].equals(result.margin) and len(rescored) > len(
        result
    )


def test_each_scorer_selects_its_best_grid_search_candidate(
    spark, data_dir, grid, usable, tmp_path
):
    best_by_scorer = to_pandas(
        svm.svm_scorer_choice(spark, data_dir, tmp_path)
    ).set_index("scorer")
    assert all(
        best_by_scorer[name][name] >= best_by_scorer[name].max() - 1e-12
        for name in svm.SCORERS
    )
    assert (
        set(best_by_scorer[["tp", "fp", "tn", "fn"]].sum(axis=1))
        == set(best_by_scorer.n)
        == {len(usable)}
    )
    best = grid[grid.is_best].iloc[0]
    by_accuracy = best_by_scorer.loc["accuracy"]
    assert (best.cost, best.gamma, approx(best.mean_accuracy)) == tuple(
        by_accuracy[["cost", "gamma", "accuracy"]]
    )
    assert (
        best_by_scorer.balanced_accuracy.max() >= 0.6
        and 0.7 <= best_by_scorer.roc_auc.max() <= 0.88
    )
    assert OutputFolder(spark, tmp_path).read("fold_scores").count() == 24 * 5


def test_penalized_logistic_fit_satisfies_optimality_conditions(
    spark, data_dir, usable, tmp_path
):
    result = to_pandas(
        logistic.credit_penalized_logistic_job(spark, data_dir, tmp_path)
    ).set_index("account_id")
    train = result[~result.is_test]
    test = result[result.is_test]
    folder = OutputFolder(spark, tmp_path)
    assert (
        len(train) == len(usable) * 66 // 100
        and brute_force.auc(test.label, test.probability) >= 0.71
    )
    features = pd.get_dummies(
        usable.loc[train.index].drop(columns="defaulted"),
        columns=accounts.CATEGORICAL_COLUMNS,
    )
    coefs = (
        to_pandas(folder.read("coefficients"))
        .set_index("feature")
        .coefficient[features.columns]
        .to_numpy()
    )
    x = features.to_numpy(float)
    penalty = result.lambda_1se.iloc[0]
    weights = coefs * x.std(axis=0)
    scaled = brute_force.compute_z_scores(x, 0)
    neg_gradient = (
        scaled.T @ (train.label - train.probability) / len(x) - penalty * weights / 2
    )
    assert neg_gradient[weights != 0] == approx(
        penalty * np.sign(weights[weights != 0]) / 2, abs=1e-7
    )
    assert np.abs(
        neg_gradient
    ).max() <= penalty / 2 + 1e-7 and train.probability.mean() == approx(
        train.label.mean()
    )
    curve = to_pandas(folder.read("cv_curve"), "step")
    lambda_max = 2 * np.abs(scaled.T @ train.label).max() / len(x)
    best_step = curve.loc[curve.cv_deviance.idxmin()]
    assert list(curve["lambda"]) == approx(
        list(np.geomspace(lambda_max, lambda_max / 10_000, 100))
    )
    assert (
        penalty
        == curve["lambda"][
            curve.cv_deviance <= best_step.cv_deviance + best_step.cv_se
        ].max()
    )


def test_grid_search_beats_majority_class_baseline(grid, usable):
    assert len(grid) == 24 and set(grid.n) == {len(usable)}
    assert list(grid.index[grid.is_best]) == [grid.mean_accuracy.idxmax()]
    assert 1 - usable.defaulted.mean() + 0.015 <= grid.mean_accuracy.max() < 0.9


def test_decision_surface_covers_accounts_and_beats_majority_class_baseline(
    spark, data_dir, usable
):
    features = pd.get_dummies(
        usable.drop(columns="defaulted"), columns=accounts.CATEGORICAL_COLUMNS
    ).to_numpy(float)
    scaled = brute_force.compute_z_scores(features, 0)
    pca_scores = scaled @ brute_force.normalize_column_signs(
        np.linalg.svd(scaled, full_matrices=False)[2][:2].T
    )
    surface = to_pandas(svm.svm_decision_surface(spark, data_dir))
    assert [surface.pc1.min(), surface.pc2.min()] == approx(pca_scores.min(axis=0) - 1)
    classes = surface.pivot(index="i", columns="j", values="predicted").to_numpy()
    assert classes.shape == tuple(np.ceil((np.ptp(pca_scores, axis=0) + 2) / 0.1))
    i, j = np.rint((pca_scores - pca_scores.min(axis=0) + 1) / 0.1).astype(int).T
    assert (classes[i, j] == usable.defaulted).mean() > 1 - usable.defaulted.mean()


def test_svm_job_on_balanced_sample(spark, data_dir, tmp_path):
    result = to_pandas(svm.credit_svm_job(spark, data_dir, tmp_path))
    folder = OutputFolder(spark, tmp_path)
    test = result[result.is_test]
    assert (list(result.label.value_counts()), len(test)) == ([1000, 1000], 500)
    assert (test.label == test.predicted).mean() >= 0.64
    best = folder.read("grid_scores").where("is_best").first()
    assert (set(result.cost), set(result.gamma), best.n) == (
        {best.cost},
        {best.gamma},
        1500,
    )
    assert folder.read("decision_surface").select("predicted").distinct().count() == 2
