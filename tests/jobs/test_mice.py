from itertools import product

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from fitloom.jobs.mice import dose, size, weight
from fitloom.jobs.mice.table import MICE
from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.outputs import OutputFolder
from tests import brute_force
from tests.helpers import to_pandas


def read_finite_columns(folder: str, *columns: str) -> np.ndarray:
    values = pd.read_parquet(f"{folder}/mice.parquet", columns=list(columns)).to_numpy(
        float
    )
    return values[np.isfinite(values).all(axis=1)].T


def write_mice(spark, folder, rows: list[dict]) -> str:
    rows_with_ids = [{"mouse_id": mouse_id, **row} for mouse_id, row in enumerate(rows)]
    create_small_dataframe(spark, rows_with_ids, MICE.schema).write.parquet(
        f"{folder}/mice.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def loss_and_slope(odd_dir):
    doses, effects = read_finite_columns(odd_dir, "dose", "effectiveness")

    def evaluate(bias: float) -> tuple[float, float]:
        output = np.maximum(
            -40.8 * np.maximum(1.7 * doses - 0.85, 0)
            + 2.7 * np.maximum(12.6 * doses, 0)
            + bias,
            0,
        )
        return np.mean((output - effects) ** 2), np.mean(
            2 * (output - effects) * (output > 0)
        )

    return evaluate


def test_simple_regression_summary(spark, odd_dir):
    x, y = read_finite_columns(odd_dir, "weight", "size")
    (slope, intercept), covariance = np.polyfit(x, y, 1, cov=True)
    row = size.mouse_simple_regression_job(spark, odd_dir).first()
    assert row[:5] == approx(
        (len(x), intercept, slope, *np.sqrt(np.diag(covariance))[::-1]), rel=1e-9
    )
    assert row.r2 == approx(np.corrcoef(x, y)[0, 1] ** 2)
    assert row[-5:] == approx(
        np.quantile(y - intercept - slope * x, [0, 0.25, 0.5, 0.75, 1]), abs=1e-9
    )


def test_multiple_regression_summary(spark, odd_dir):
    *predictors, y = read_finite_columns(odd_dir, "weight", "tail", "size")
    result = to_pandas(size.mouse_multiple_regression_job(spark, odd_dir)).set_index(
        ["model", "term"]
    )
    expected = np.linalg.lstsq(np.column_stack([np.ones(len(y)), *predictors]), y)[0]
    assert result.estimate["multiple"][
        ["intercept", "weight", "tail"]
    ].to_numpy() == approx(expected, rel=1e-9)
    assert (
        set(result.n) == {len(y)}
        and result.r2["multiple"].min() >= result.r2["simple"].max()
    )


def test_insufficient_data_returns_only_row_count(spark, tmp_path):
    folder = write_mice(
        spark,
        tmp_path,
        [{"weight": w, "size": w * w, "tail": 2 * w} for w in (1.0, 2.0)],
    )
    assert tuple(size.mouse_simple_regression_job(spark, folder).first()) == (
        2,
        *[None] * 14,
    )
    assert {
        row[2:] for row in size.mouse_multiple_regression_job(spark, folder).collect()
    } == {(*[None] * 4, 2, *[None] * 5)}
    assert {row[1:] for row in size.ols_residuals(spark, folder).collect()} == {
        (None, None)
    }
    assert (
        dose.dose_network_job(spark, folder).isEmpty()
        and dose.dose_rate_search_job(spark, folder).isEmpty()
    )


def test_fitted_surface_matches_ols_plane_over_predictor_range(spark, tiny_dir):
    weights, tails, sizes = read_finite_columns(tiny_dir, "weight", "tail", "size")
    surface = to_pandas(
        size.ols_fitted_surface(spark, tiny_dir, points=7), "weight", "tail"
    )
    points = np.array(
        [
            *product(
                *(
                    np.linspace(values.min(), values.max(), 7)
                    for values in (weights, tails)
                )
            )
        ]
    )
    coefs = np.linalg.lstsq(np.c_[np.ones(len(sizes)), weights, tails], sizes)[0]
    assert surface[["weight", "tail", "fitted"]].to_numpy() == approx(
        np.c_[points, coefs[0] + points @ coefs[1:]]
    )


def test_ols_by_colony_fits_expected_line(spark, tmp_path):
    mice = [
        {"colony_id": 7, "weight": x, "size": y}
        for x, y in ((1.0, 1.0), (2.0, 3.0), (3.0, 2.0))
    ]
    row = size.ols_by_colony(spark, write_mice(spark, tmp_path, mice)).first()
    assert (row.n, row.intercept, row.slope, row.r2) == approx((3, 1, 0.5, 0.25))


def test_forest_predicts_weight_from_out_of_bag_trees(spark, data_dir):
    result = to_pandas(weight.forest_regression(spark, data_dir))
    labeled = result[result.weight.notna()]
    assert 175 < labeled.oob_trees.mean() < 193 and set(
        result.oob_trees[result.weight.isna()]
    ) == {500}
    assert result.predicted.between(labeled.weight.min(), labeled.weight.max()).all()
    mse = ((labeled.predicted - labeled.weight) ** 2).mean()
    assert (result.mse[0], result.r2[0]) == approx(
        (mse, 1 - mse / labeled.weight.var(ddof=0))
    )
    assert 0.6 < result.r2[0] < 0.85


def test_obesity_roc_auc_and_partial_auc(spark, odd_dir, tmp_path):
    row = weight.obesity_roc_job(spark, odd_dir, tmp_path).first()
    scores = to_pandas(OutputFolder(spark, tmp_path).read("scores"))
    design = np.column_stack([np.ones(len(scores)), scores.weight])
    assert (row.intercept, row.slope) == approx(
        brute_force.fit_logistic_regression(design, scores.obese.to_numpy())[0]
    )
    assert row.logistic_auc == approx(brute_force.auc(scores.obese, scores.weight))
    assert row.forest_auc == approx(brute_force.auc(scores.obese, scores.forest))
    assert row.logistic_auc - 0.15 < row.forest_auc < row.logistic_auc + 0.02
    for name in ("logistic", "forest"):
        roc = pd.crosstab(-scores[name], scores.obese, normalize="columns").cumsum()
        tpr = np.interp(
            np.linspace(0, 0.1, 100_001), np.r_[0, roc[0]], np.r_[0, roc[1]]
        )
        assert row[f"{name}_partial_auc"] == approx(tpr.mean() / 10, abs=1e-6)


def test_bias_gradient_descent_matches_per_epoch_reference(
    spark, odd_dir, loss_and_slope
):
    expected, bias = [], 0.0
    for epoch in range(100):
        loss, gradient = loss_and_slope(bias)
        expected.append((epoch, bias, loss, bias := bias - 0.1 * gradient))
    assert to_pandas(
        dose.dose_network_job(spark, odd_dir), "epoch"
    ).to_numpy() == approx(np.array(expected), rel=1e-9)


def test_gradient_descent_stops_when_mean_loss_is_below_tolerance(spark, tmp_path):
    rows = [
        {"dose": dosage, "effectiveness": effect}
        for dosage, effect in ((0.0, 0.0), (0.5, 1.0), (1.0, 0.0))
    ]
    last = max(
        dose.dose_network_job(
            spark, write_mice(spark, tmp_path, rows), rate=0.3
        ).collect()
    )
    epoch = next(
        steps for steps in range(100) if (16.01 * 0.8**steps) ** 2 / 3 < 0.0001
    )
    assert (last.epoch, last.bias, last.next_bias) == (
        epoch,
        approx(-16.01 * (1 - 0.8**epoch)),
        last.bias,
    )


def test_learning_rate_search_matches_per_step_reference(
    spark, odd_dir, loss_and_slope
):
    def run_descent(rates):
        bias = 0.0
        return np.array(
            [
                (r, bias := bias - r * loss_and_slope(bias)[1], loss_and_slope(bias)[0])
                for r in rates
            ]
        )

    search = run_descent(0.001 * 1000 ** (np.arange(100) / 99))
    best_rate = search[
        np.argmin(np.diff(search[:, 2], prepend=loss_and_slope(0.0)[0])), 0
    ]
    result = to_pandas(dose.dose_rate_search_job(spark, odd_dir), "phase", "step")
    assert result[["rate", "bias", "loss"]].to_numpy() == approx(
        np.vstack([search, run_descent([best_rate] * 34)])
    )


def test_refit_reduces_loss(spark, tiny_dir):
    log = to_pandas(dose.dose_network_refit(spark, tiny_dir, epochs=10), "epoch")
    assert (log.next_loss < log.loss).all()
