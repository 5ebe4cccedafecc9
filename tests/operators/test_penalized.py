"""Regularization paths fitted by repeated passes over the data."""

import numpy as np
from pytest import approx

from fitloom.operators.encode import FeatureEncoder
from fitloom.operators.regression.penalized_logistic import cross_validate_logistic
from fitloom.operators.regression.screened import cross_validate_screened
from tests import brute_force
from tests.helpers import create_df_from_arrays


def test_screened_paths_match_fits_on_all_predictors(spark):
    rng = np.random.default_rng(0)
    fold = np.arange(60) % 3
    x = np.c_[
        rng.normal(5, rng.uniform(0.1, 9, 70), (60, 70)), np.full(60, 0.1), fold == 0
    ]
    y = x[:, 0] / x[:, 0].std() - x[:, 1] / x[:, 1].std() + rng.normal(0, 0.5, 60)
    for path in cross_validate_screened(
        create_df_from_arrays(spark, x=x, y=y, fold=fold),
        "id",
        "x",
        "y",
        3,
        [0, 0.4, 1],
    ):
        cv_curve, step = path.validated, path.validated.one_se_step
        train_masks = [fold != held_out for held_out in (0, 1, 2, None)]
        expected_coefs = [
            brute_force.fit_elastic_net(
                x[mask], y[mask], cv_curve.alpha, cv_curve.penalties[step]
            )
            for mask in train_masks
        ]
        errors = [
            np.mean((y - coefs[0] - x @ coefs[1:])[fold == f] ** 2)
            for f, coefs in enumerate(expected_coefs[:3])
        ]
        assert cv_curve.error[step] == approx(np.mean(errors), rel=1e-3)
        assert path.model.slopes * x.std(axis=0) == approx(
            expected_coefs[3][1:] * x.std(axis=0), abs=1e-3
        )
        assert path.model.slopes[70] == 0


def test_lasso_recovers_15_of_5000_predictors_from_1000_rows(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1_000, 5_000))
    df = create_df_from_arrays(
        spark,
        x=x,
        y=x[:, :15].sum(axis=1) + rng.normal(size=1_000),
        fold=np.arange(1_000) % 3,
    )
    (path,) = cross_validate_screened(df, "id", "x", "y", 3, [1])
    assert (
        path.model.slopes[:15].min() > 0.7 and np.count_nonzero(path.model.slopes) < 100
    )


def test_logistic_path_runs_from_intercept_only_to_unpenalized_fit(spark):
    rng = np.random.default_rng(0)
    fold = np.arange(600) % 3
    x = rng.normal([0, 50], [1, 20], (600, 2))
    y = (rng.logistic(x[:, 0] - x[:, 1] / 40) > 0).astype(int)
    design = np.c_[np.ones(600), x]
    df = create_df_from_arrays(
        spark, a=x[:, 0], b=x[:, 1], c=np.ones(600), y=y, fold=fold
    )
    path = cross_validate_logistic(
        df, "id", "y", FeatureEncoder(["a", "b", "c"], {}), alpha=0.5
    )
    assert path.models[0].coefficients == approx(
        [np.log(y.mean() / (1 - y.mean())), 0, 0, 0], abs=1e-9
    )
    assert path.models[1].slopes.any()
    assert path.models[-1].coefficients == approx(
        [*brute_force.fit_logistic_regression(design, y)[0], 0], abs=1e-3
    )
    logits = sum(
        design
        @ brute_force.fit_logistic_regression(design[fold != f], y[fold != f])[0]
        * (fold == f)
        for f in range(3)
    )
    assert path.validated.error[-1] == approx(
        2 * np.mean(np.logaddexp(0, logits) - y * logits), rel=1e-4
    )


def test_on_the_fly_expansion_gives_same_path_as_precomputed_features(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(90, 3))
    fold = np.arange(90) % 3
    df = create_df_from_arrays(
        spark,
        x=x,
        wide=np.c_[x, x**2],
        y=x[:, 0] ** 2 + 0.1 * rng.normal(size=90),
        fold=fold,
    )
    (precomputed_path,) = cross_validate_screened(df, "id", "wide", "y", 3, [1])
    (expanded_path,) = cross_validate_screened(
        df, "id", "x", "y", 3, [1], lambda features: np.c_[features, features**2]
    )
    assert (
        np.allclose(
            expanded_path.model.slopes, precomputed_path.model.slopes, atol=1e-9
        )
        and expanded_path.model.slopes[3] > 0.9
    )
