import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from fitloom.jobs.heart import exams, logistic, sql, trees
from fitloom.operators.errors import FitError
from fitloom.sources.outputs import OutputFolder
from tests import brute_force
from tests.helpers import to_pandas, run_sql


@pytest.fixture(scope="module")
def design(odd_dir):
    return (
        run_sql(odd_dir, sql.HEART_DESIGN_MATRIX)
        .to_pandas()
        .set_index("exam_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def full_fit(design):
    return brute_force.fit_logistic_regression(
        design.drop(columns="label").to_numpy(float), design.label.to_numpy()
    )


@pytest.fixture(scope="module")
def cases(tiny_dir):
    """Return the exam IDs, decision tree features and labels of the complete cases."""
    rows = (
        run_sql(tiny_dir, sql.HEART_COMPLETE_CASES).to_pandas().sort_values("exam_id")
    )
    rows["sex"] = rows.sex == "M"
    columns = [
        rows[name]
        for name in "age sex restbp chol fbs thalach exang oldpeak ca".split()
    ]
    columns += [
        rows[name] == code
        for name in ("cp", "restecg", "slope", "thal")
        for code in exams.VALID_CODES[name]
    ]
    return (
        rows.exam_id.to_numpy(),
        np.array(columns, float).T,
        (rows.status == "Unhealthy").to_numpy(int),
    )


def test_coefficients_match_reference_newton_fit(spark, odd_dir, design, full_fit):
    result = to_pandas(logistic.logistic_coefficients(spark, odd_dir)).set_index(
        ["model", "term"]
    )
    full_model = result.loc["full"].loc[design.columns[1:]]
    assert full_model.estimate.to_numpy() == approx(full_fit[0], rel=1e-8)
    assert full_model.std_error.to_numpy() == approx(full_fit[1], rel=1e-8)
    assert list(result.loc["sex"].index) == ["intercept", "sex_m"]


def test_logistic_job_ranks_probabilities_and_row_counts_reconcile(
    spark, odd_dir, design, full_fit, tmp_path
):
    ranked = to_pandas(logistic.heart_logistic_job(spark, odd_dir, tmp_path), "exam_id")
    assert ranked.probability.to_numpy() == approx(full_fit[2], rel=1e-8)
    assert list(ranked.sort_values(["probability", "exam_id"])["rank"]) == list(
        range(1, len(design) + 1)
    )
    folder = OutputFolder(spark, tmp_path)
    assert (
        len(ranked) + folder.read("set_aside").count()
        == exams.EXAMS.read(spark, odd_dir).count()
    )
    quality = folder.read("fit_quality").where("model = 'full'").first()
    deviance = -2 * np.log(np.where(design.label, full_fit[2], 1 - full_fit[2])).sum()
    assert (quality.k, quality.deviance, quality.aic) == (
        21,
        approx(deviance),
        approx(deviance + 42),
    )
    null_deviance = (
        -2
        * np.log(
            np.where(design.label, design.label.mean(), 1 - design.label.mean())
        ).sum()
    )
    assert (quality.pseudo_r2, quality.chi2) == approx(
        (1 - deviance / null_deviance, null_deviance - deviance)
    )


def test_sex_model_likelihood_ratio_test_matches_g_test(spark, tiny_dir):
    rows = run_sql(tiny_dir, sql.HEART_DESIGN_MATRIX).to_pandas()
    rates = rows.groupby("sex_m").label.transform("mean"), rows.label.mean()
    fitted_loglik, null_loglik = (
        np.log(np.where(rows.label, rate, 1 - rate)).sum() for rate in rates
    )
    p_value = (
        logistic.logistic_fit_quality(spark, tiny_dir)
        .where("model = 'sex'")
        .first()
        .p_value
    )
    assert p_value == approx(
        math.erfc(math.sqrt(fitted_loglik - null_loglik)), rel=1e-6, abs=0
    )


def test_logistic_job_raises_without_finite_solution(spark, tiny_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{tiny_dir}/heart_exams.parquet").slice(0, 25),
        tmp_path / "heart_exams.parquet",
    )
    with pytest.raises(FitError, match="no unique finite"):
        logistic.heart_logistic_job(spark, tmp_path)
    quality = to_pandas(logistic.logistic_fit_quality(spark, tmp_path)).set_index(
        "model"
    )
    assert math.isnan(quality.deviance["full"]) and quality.deviance["sex"] > 0


def test_risk_stream_scores_valid_lines_and_rejects_malformed_lines(
    spark, odd_dir, design, full_fit
):
    scored = to_pandas(logistic.heart_risk_stream(spark, odd_dir)).set_index("line_id")
    lines = run_sql(odd_dir, sql.HEART_FILE_INGEST).to_pandas().set_index("line_id")
    assert sorted(scored.index) == sorted(lines.index)
    valid_lines = lines.dropna(subset=exams.PREDICTORS).assign(
        intercept=1, sex_m=lambda pdf: pdf.sex
    )
    names = design.columns[1:]
    terms = [
        (
            valid_lines[name]
            if name in valid_lines
            else valid_lines[name[:-2]] == int(name[-1])
        )
        for name in names
    ]
    expected = 1 / (1 + np.exp(-full_fit[0] @ np.array(terms, float)))
    assert scored.probability[valid_lines.index].to_numpy() == approx(
        expected, rel=1e-8
    )
    assert (scored.status[lines.index[lines.status == "malformed"]] == "rejected").all()
    assert (scored.probability.isna() == (scored.status == "rejected")).all()


def test_tree_nodes_match_exhaustive_search(spark, tiny_dir, cases):
    expected = brute_force.fit_gini_tree(*cases[1:])
    feature_names = dict(enumerate(trees.FEATURE_ENCODER.names))
    assert {
        row.path: row[1:5] for row in trees.tree_nodes(spark, tiny_dir).collect()
    } == {
        path: (
            feature_names.get(node["feature"]),
            node["threshold"],
            node["n"],
            node["positives"],
        )
        for path, node in expected.items()
    }


def test_pruning_path_lists_every_step_of_weakest_link_pruning(spark, tiny_dir, cases):
    tree = brute_force.fit_gini_tree(*cases[1:])
    expected = [
        (
            step,
            alpha,
            len(leaves),
            sum(brute_force.compute_node_risk(tree, leaf) for leaf in leaves),
        )
        for step, (alpha, leaves) in enumerate(brute_force.compute_pruning_path(tree))
    ]
    assert to_pandas(
        trees.tree_pruning_path(spark, tiny_dir), "step"
    ).to_numpy() == approx(np.array(expected, float))


def test_feature_importance_sums_impurity_decrease_per_feature(spark, tiny_dir, cases):
    tree = brute_force.fit_gini_tree(*cases[1:])
    result = to_pandas(trees.tree_feature_importance(spark, tiny_dir)).set_index(
        ["tree", "feature"]
    )
    for name, leaves in (
        ("full", tree),
        ("pruned", brute_force.get_pruned_leaves(tree, 0.014225)),
    ):
        split_counts, gains = np.zeros((2, 22))
        for path in {leaf[:depth] for leaf in leaves for depth in range(len(leaf))}:
            parent, left, right = (
                brute_force.compute_node_risk(tree, path + side)
                for side in ("", "L", "R")
            )
            split_counts[tree[path]["feature"]] += 1
            gains[tree[path]["feature"]] += parent - left - right
        expected = np.c_[
            split_counts,
            gains,
            gains / gains.sum(),
            [1 + sum(gains > gain + 1e-12) for gain in gains],
        ]
        assert result.loc[name].loc[trees.FEATURE_ENCODER.names].to_numpy() == approx(
            expected
        )


def test_saved_models_score_new_lines_without_training_data(
    spark, tiny_dir, data_dir, cases, tmp_path
):
    trees.heart_scoring_job(spark, tiny_dir, tmp_path / "models")
    (tmp_path / "heart_lines.parquet").symlink_to(f"{data_dir}/heart_lines.parquet")
    result = to_pandas(
        trees.heart_scoring_job(spark, tmp_path, model_dir=tmp_path / "models")
    ).set_index("line_id")
    lines = run_sql(data_dir, sql.HEART_FILE_INGEST).to_pandas().set_index("line_id")
    assert sorted(result.index) == sorted(lines.index)
    assert result[result.status == "rejected"].iloc[:, 1:].isna().all(axis=None)
    rows = lines.dropna(subset=exams.PREDICTORS)
    tree = brute_force.fit_gini_tree(*cases[1:])
    x = np.array(
        [
            rows[n] if n in rows else rows[n[:-2]] == int(n[-1])
            for n in trees.FEATURE_ENCODER.names
        ],
        float,
    ).T
    leaves = brute_force.get_pruned_leaves(tree, 0.014225)
    labelled = result[result.label.notna()]
    assert list(result.leaf[rows.index]) == [
        brute_force.find_leaf(tree, leaves, row) for row in x
    ]
    assert (labelled.forest_predicted == labelled.label).mean() >= 0.77


def test_pruned_predictions(spark, tiny_dir, cases):
    ids, x, y = cases
    tree = brute_force.fit_gini_tree(x, y)
    leaves = brute_force.get_pruned_leaves(tree, 0.014225)
    result = to_pandas(trees.tree_pruned_predict(spark, tiny_dir)).set_index("exam_id")
    assert list(result.leaf[ids]) == [
        brute_force.find_leaf(tree, leaves, row) for row in x
    ]


def test_pruning_curve_holds_out_rows_with_lowest_hashes(spark, tiny_dir, cases):
    ids, x, y = cases
    digests = np.array(
        [hashlib.md5(f"42:{exam_id}".encode()).hexdigest() for exam_id in ids]
    )
    is_test = digests.argsort().argsort() < math.ceil(len(ids) / 4)
    tree = brute_force.fit_gini_tree(x[~is_test], y[~is_test])
    expected = [
        (step, alpha, len(leaves))
        + tuple(
            brute_force.compute_tree_accuracy(tree, leaves, x[mask], y[mask])
            for mask in (~is_test, is_test)
        )
        for step, (alpha, leaves) in enumerate(brute_force.compute_pruning_path(tree))
    ]
    assert to_pandas(
        trees.tree_pruning_curve(spark, tiny_dir), "step"
    ).to_numpy() == approx(np.array(expected, float))


def test_pruning_cross_validation(spark, tiny_dir, cases):
    _, x, y = cases
    fold_ids = np.where(
        y,
        5 * (np.cumsum(y) - 1) // y.sum(),
        5 * (np.cumsum(1 - y) - 1) // (1 - y).sum(),
    )
    alphas = [
        float(alpha)
        for alpha, _ in brute_force.compute_pruning_path(
            brute_force.fit_gini_tree(x, y)
        )
    ]
    accuracies = []
    for is_test in (fold_ids == fold_id for fold_id in range(5)):
        tree = brute_force.fit_gini_tree(x[~is_test], y[~is_test])
        leaf_sets = (
            brute_force.get_pruned_leaves(tree, alpha * (1 + 1e-9)) for alpha in alphas
        )
        accuracies.append(
            [
                brute_force.compute_tree_accuracy(tree, leaves, x[is_test], y[is_test])
                for leaves in leaf_sets
            ]
        )
    result = to_pandas(trees.tree_pruning_cv(spark, tiny_dir), "step")
    means = np.mean(accuracies, axis=0)
    assert list(result.alpha) == approx(alphas)
    assert result.mean_accuracy.to_numpy() == approx(means)
    assert result.std_accuracy.to_numpy() == approx(np.std(accuracies, axis=0))
    assert list(result.step[result.is_best]) == [
        np.flatnonzero(means >= means.max() - 1e-12)[-1]
    ]


def test_tree_job_is_accurate_on_held_out_exams(spark, data_dir, tmp_path):
    result = to_pandas(trees.heart_tree_job(spark, data_dir, tmp_path))
    test = result[result.is_test]
    train = result[~result.is_test]
    assert len(test) == math.ceil(len(result) / 4)
    assert (test.label == test.predicted).mean() >= 0.73
    assert (
        train.predicted == (train.groupby("leaf").label.transform("mean") > 0.5)
    ).all()
    nodes = to_pandas(OutputFolder(spark, tmp_path).read("pruned_nodes"))
    assert dict(nodes[nodes.feature.isna()][["path", "n"]].to_numpy()) == dict(
        train.leaf.value_counts()
    )
