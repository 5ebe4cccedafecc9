"""Test jobs whose models have many categorical levels, steps, nodes or tokens."""

import re

import numpy as np
import pandas as pd
from pytest import approx

from fitloom.functions.activations import sigmoid
from fitloom.jobs.mice import dose, size
from fitloom.jobs.quotes import forecasts
from fitloom.jobs.scores import difficulty
from fitloom.jobs.wide import components
from fitloom.sources.outputs import OutputFolder
from tests.helpers import to_pandas, run_sql, create_df_from_arrays


def test_minibatch_training_converges_faster_than_full_batch(spark, data_dir):
    full_batch = to_pandas(dose.dose_network_refit(spark, data_dir), "epoch")
    minibatch = to_pandas(dose.dose_batch_refit(spark, data_dir), "epoch")
    assert (
        minibatch.train_loss[0] == approx(full_batch.loss[0])
        and minibatch.train_loss[3] < full_batch.next_loss[29]
    )


def test_dose_curve_is_learned_from_random_initialization(spark, data_dir, tmp_path):
    holdout = to_pandas(dose.dose_curve_job(spark, data_dir, tmp_path)).query(
        "held_out"
    )
    calibrated_mse = (
        to_pandas(dose.dose_predict(spark, data_dir))
        .merge(holdout[["mouse_id"]])
        .squared_error.mean()
    )
    mse = ((holdout.predicted - holdout.effectiveness) ** 2).mean()
    assert mse < 1.2 * calibrated_mse and mse < 0.1 * holdout.effectiveness.var()
    assert to_pandas(OutputFolder(spark, tmp_path).read("errors"), "held_out").mse[
        1
    ] == approx(mse)


def test_lstm_network_forecasts_holdout_period_and_resumes_exactly(
    spark, data_dir, tmp_path
):
    full_run = to_pandas(forecasts.lstm_network_job(spark, data_dir), "quote_id")
    forecasts.lstm_network_job(spark, data_dir, tmp_path, epochs=4)
    resumed = to_pandas(
        forecasts.lstm_network_job(spark, data_dir, tmp_path), "quote_id"
    )
    assert np.abs(resumed.predicted - full_run.predicted).max() < 1e-12
    assert list(resumed.last_price) == list(
        to_pandas(forecasts.series_windows(spark, data_dir), "quote_id").x4
    )
    mse_by_method = (
        to_pandas(OutputFolder(spark, tmp_path).read("errors"))
        .query("held_out")
        .set_index("method")
        .mse
    )
    assert (
        0.1 < resumed.held_out.mean() < 0.3
        and mse_by_method["predicted"] < 1.1 * mse_by_method["last_price"]
    )


def test_case_and_model_effects_satisfy_optimality_conditions(spark, data_dir):
    effects = (
        to_pandas(difficulty.case_difficulty_job(spark, data_dir))
        .set_index("feature")
        .effect
    )
    rows = to_pandas(difficulty.score_one_hot(spark, data_dir))
    feature_names = ["model_" + rows.model, "case_id_" + rows.case_id.astype(str)]
    residuals = rows.correct - sigmoid(
        effects["(Intercept)"] + sum(effects[name].to_numpy() for name in feature_names)
    )
    gradient = pd.concat(residuals.groupby(name).sum() for name in feature_names)
    assert (
        len(gradient) == len(effects) - 1 > 2_900
        and np.abs(gradient - effects[gradient.index]).max() < 0.01
    )


def test_colony_effects_match_dense_ridge_solution(spark, data_dir):
    mice = run_sql(
        data_dir, "SELECT * FROM mice WHERE isfinite(size + weight + tail)"
    ).to_pandas()
    design = np.c_[
        np.ones(len(mice)), mice.weight, mice["tail"], pd.get_dummies(mice.colony_id)
    ]
    penalty = np.diag([0] + [1] * (design.shape[1] - 1))
    expected = np.linalg.solve(design.T @ design + penalty, design.T @ mice["size"])
    assert list(
        to_pandas(size.colony_effects(spark, data_dir), "position").effect
    ) == approx(expected, abs=1e-4)


def test_pca_with_5000_predictors_matches_dense_svd(spark, tmp_path):
    x = np.random.default_rng(0).normal(size=(80, 5_000))
    create_df_from_arrays(spark, x=x).toDF("sample_id", "x").write.parquet(
        f"{tmp_path}/wide_samples.parquet"
    )
    scores = to_pandas(
        components.wide_pca_scores(spark, tmp_path, tmp_path / "out", 3, 5_000),
        "sample_id",
        "component",
    )
    u, singular_values, vt = np.linalg.svd(
        (x - x.mean(axis=0)) / x.std(axis=0, ddof=1), full_matrices=False
    )
    assert scores.score.abs().to_numpy() == approx(
        np.abs(u * singular_values)[:, :3].ravel(), abs=1e-3
    )
    assert list(scores.percent[:3]) == list(
        (100 * singular_values**2 / (singular_values**2).sum()).round(1)[:3]
    )
    top_loadings = to_pandas(
        OutputFolder(spark, tmp_path / "out").read("top_loadings").where("rank = 1"),
        "component",
    )
    assert list(top_loadings.feature) == [
        f"x{index + 1}" for index in np.abs(vt[:3]).argmax(axis=1)
    ]


def test_wide_loadings_are_orthonormal_decorrelate_scores_and_exclude_constant_features(
    spark, tmp_path
):
    x = np.random.default_rng(0).normal(size=(301, 2_000))
    x[:, 5], x[300, 7] = 0.1, np.inf
    create_df_from_arrays(spark, x=x).toDF("sample_id", "x").write.parquet(
        f"{tmp_path}/wide_samples.parquet"
    )
    folder = OutputFolder(spark, tmp_path / "out")
    x_valid = np.delete(x[:300], 5, axis=1)
    result = to_pandas(
        components.wide_loadings_job(spark, tmp_path, folder.path, 4, 2_000),
        "component",
        "position",
    )
    loadings = result.loading.to_numpy().reshape(4, -1)
    component_stats = result.groupby("component").first()
    z_scores = (x_valid - x_valid.mean(axis=0)) / x_valid.std(axis=0, ddof=1)
    assert loadings @ loadings.T == approx(np.eye(4), abs=1e-9) and 6 not in set(
        result.position
    )
    assert np.cov(loadings @ z_scores.T) == approx(
        np.diag(component_stats.sdev**2), abs=1e-9
    )
    assert list(component_stats.sdev**2) == approx(
        np.linalg.svd(z_scores, compute_uv=False)[:4] ** 2 / 299, rel=0.002
    )
    assert list(component_stats.percent) == approx(
        list(100 * component_stats.sdev**2 / 1_999)
    )
    assert list(loadings.max(axis=1)) == list(np.abs(loadings).max(axis=1))
    assert np.stack(
        to_pandas(folder.read("coordinates"), "sample_id").coordinates
    ) == approx(z_scores @ loadings.T)
    assert folder.read("counts").first() == (300, 1)
    assert components.wide_loadings_job(spark, tmp_path, predictors=3).count() == 0
