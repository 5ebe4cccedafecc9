"""Folds of a penalized logistic path share Hessians but still converge to their own optima."""

import numpy as np
from pytest import approx

from fitloom.operators.encode import FeatureEncoder
from fitloom.operators.regression import penalized_logistic
from fitloom.plans.blocks import Blocks
from tests.helpers import create_df_from_arrays


def test_path_computes_fewer_hessians_than_fits_without_changing_deviance(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    hessian_counts = []
    original_total = Blocks.total
    a, b = rng.normal(size=(2, 1_000))
    labels = (rng.logistic(a - b) > 0).astype(int)
    rare = 1.0 * (np.arange(1_000) < 2)
    df = create_df_from_arrays(
        spark, a=a, b=b, rare=rare, y=labels, fold=np.arange(1_000) % 10
    )
    cv_args = df, "id", "y", FeatureEncoder(["a", "b", "rare"], {}), 0.5

    def spy_total(*args, **kwargs):
        aggregates = original_total(*args, **kwargs)
        hessian_counts.extend(
            len(aggregate) for aggregate in aggregates if aggregate.ndim == 3
        )
        return aggregates

    monkeypatch.setattr(Blocks, "total", spy_total)
    shared_path = penalized_logistic.cross_validate_logistic(*cv_args)
    assert 0 < sum(hessian_counts) < 11 * 100
    monkeypatch.setattr(penalized_logistic, "SLOW", -1)
    unshared_path = penalized_logistic.cross_validate_logistic(*cv_args)
    assert shared_path.validated.error == approx(
        unshared_path.validated.error, rel=1e-5
    )
    assert shared_path.models[-1].coefficients == approx(
        unshared_path.models[-1].coefficients, abs=1e-9
    )
