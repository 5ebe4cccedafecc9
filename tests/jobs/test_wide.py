import numpy as np
import pytest
from pytest import approx

from fitloom.jobs.wide import penalties
from fitloom.jobs.wide.samples import SAMPLES
from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.outputs import OutputFolder
from tests import brute_force
from tests.helpers import to_pandas, run_sql

COMPLETE_SAMPLES_QUERY = """
SELECT * FROM wide_samples
WHERE isfinite(y) AND len(x) = 200 AND len(list_filter(x, lambda value: isfinite(value))) = 200
"""


def read_complete_samples(
    folder: str, order: str = "sample_id"
) -> tuple[np.ndarray, np.ndarray]:
    table = run_sql(folder, f"{COMPLETE_SAMPLES_QUERY} ORDER BY {order}")
    return np.array(table["x"].to_pylist()), table["y"].to_numpy()


@pytest.mark.parametrize("folder", ["odd_dir", "tiny_dir"])
@pytest.mark.parametrize(
    ("fit", "alpha"),
    [
        (penalties.ridge_fit, 0),
        (penalties.elastic_net_fit, 0.5),
        (penalties.lasso_fit, 1),
    ],
)
def test_fits_match_coordinate_descent(spark, request, folder, fit, alpha):
    folder = request.getfixturevalue(folder)
    expected = brute_force.fit_elastic_net(*read_complete_samples(folder), alpha, 0.1)
    result = to_pandas(fit(spark, folder), "position").coefficient.to_numpy()
    assert result == approx(expected, abs=1e-7)
    assert list(result == 0) == list(expected == 0)


def test_lasso_predictions(spark, tiny_dir):
    x, y = read_complete_samples(tiny_dir)
    intercept, *slopes = brute_force.fit_elastic_net(x, y, 1, 0.1)
    result = to_pandas(
        penalties.lasso_predictions(spark, tiny_dir), "sample_id"
    ).dropna()
    assert result.predicted.to_numpy() == approx(intercept + x @ slopes, abs=1e-6)


def test_regularization_path_matches_per_fold_refit(spark, odd_dir):
    x, y = read_complete_samples(odd_dir)
    path = to_pandas(penalties.cv_lambda_path(spark, odd_dir)).set_index(
        ["alpha", "step"]
    )
    lambda_max = np.abs(brute_force.compute_z_scores(x, 0).T @ y).max() / len(y)
    for alpha, step in ((0, 80), (0.5, 0), (1, 45)):
        penalty = lambda_max / max(alpha, 0.001) * 0.0001 ** (step / 99)
        fold_errors = []
        for test_mask in (np.arange(len(y)) % 10 == fold for fold in range(10)):
            intercept, *slopes = brute_force.fit_elastic_net(
                x[~test_mask], y[~test_mask], alpha, penalty
            )
            fold_errors.append(
                np.mean((y[test_mask] - intercept - x[test_mask] @ slopes) ** 2)
            )
        expected = [
            penalty,
            np.mean(fold_errors),
            np.std(fold_errors, ddof=1) / np.sqrt(10),
        ]
        assert list(path.loc[(alpha, step)][["lambda", "cv_mse", "cv_se"]]) == approx(
            expected, rel=1e-8
        )
        curve = path.loc[alpha]
        best = curve.cv_mse.idxmin()
        assert list(curve.index[curve.is_min]) == [best]
        assert list(curve.index[curve.is_1se]) == [
            (curve.cv_mse <= curve.cv_mse[best] + curve.cv_se[best]).idxmax()
        ]


def test_grid_search_fold_score_matches_refit(spark, tiny_dir):
    x, y = read_complete_samples(tiny_dir, order="md5('42:folds:' || sample_id)")
    test_mask = 3 * np.arange(len(y)) // len(y) == 1
    intercept, *slopes = brute_force.fit_elastic_net(
        x[~test_mask], y[~test_mask], 0, 1.0
    )
    grid = to_pandas(penalties.ridge_grid_search(spark, tiny_dir)).set_index("penalty")
    assert grid.fold_scores[1.0][1] == approx(
        -np.mean((y[test_mask] - intercept - x[test_mask] @ slopes) ** 2)
    )
    assert list(grid.index[grid.is_best]) == [grid.mean_score.idxmax()]


def test_sweep_prefers_lasso_for_sparse_signal(spark, odd_dir):
    _, y = read_complete_samples(odd_dir)
    result = to_pandas(penalties.elastic_net_sweep_job(spark, odd_dir)).set_index(
        "fit_name"
    )
    ridge = result.loc["alpha0"]
    lasso = result.loc["alpha1"]
    assert len(result) == 11 and (lasso.n_train, lasso.n_test) == (
        len(y) * 66 // 100,
        len(y) - len(y) * 66 // 100,
    )
    assert lasso.nonzero < ridge.nonzero and lasso.mse < min(
        1.02 * ridge.mse, y.var() / 5
    )


def test_lasso_selects_true_predictors_among_interaction_terms(spark, data_dir):
    result, (_, y) = to_pandas(
        penalties.wide_selection_job(spark, data_dir), "alpha"
    ), read_complete_samples(data_dir)
    assert len(result) == 11 and (result.lambda_1se >= result.lambda_min).all()
    assert (result.n_train[0], result.n_train[0] + result.n_test[0]) == (
        len(y) * 66 // 100,
        len(y),
    )
    ridge, lasso = result.iloc[0], result.iloc[-1]
    assert (
        set(range(1, 16)) <= set(lasso.selected)
        and len(lasso.selected) < 300
        and len(ridge.selected) == 4_999
    )
    assert lasso.mse < y.var() / 5


def test_fits_rows_with_5000_predictors_as_is_even_when_most_rows_are_narrower(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    wide = rng.normal(size=(50, 5_000))
    narrow = rng.normal(size=(60, 200))
    rows = [
        (sample_id, x, 5 * x[-1] + rng.normal())
        for sample_id, x in enumerate([*wide, *narrow])
    ]
    create_small_dataframe(spark, rows, SAMPLES.schema).write.parquet(
        f"{tmp_path}/wide_samples.parquet"
    )
    lasso = to_pandas(
        penalties.wide_selection_job(
            spark, tmp_path, tmp_path, stored_predictors=5_000
        ),
        "alpha",
    ).iloc[-1]
    assert 5_000 in lasso.selected and lasso.mse < 10
    assert OutputFolder(spark, tmp_path).read("counts").first() == (50, 60)
