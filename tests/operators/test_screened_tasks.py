"""Per-task memory usage of a wide regression must not grow with the number of folds."""

import numpy as np
from pytest import approx

from fitloom.operators.regression import screened
from fitloom.plans.blocks import Blocks
from tests.helpers import create_df_from_arrays


def test_folds_share_a_task_only_within_cross_product_limit(spark, monkeypatch):
    rng = np.random.default_rng(0)
    cell_counts = []
    original_solve = screened._solve
    x = rng.normal(size=(60, 8))
    df = create_df_from_arrays(
        spark, x=x, y=x.sum(axis=1) + rng.normal(size=60), fold=np.arange(60) % 3
    )

    def spy_solve(blocks, l1, l2, requests):
        cell_counts.append(sum(len(request.columns) ** 2 for request in requests))
        return original_solve(blocks, l1, l2, requests)

    monkeypatch.setattr(screened, "STEPS_AT_ONCE", 50)
    (baseline_path,) = screened.cross_validate_screened(df, "id", "x", "y", 3, [1])
    monkeypatch.setattr(screened, "TASK_CROSS_PRODUCTS", 2 * 8**2)
    monkeypatch.setattr(screened, "_solve", spy_solve)
    (split_path,) = screened.cross_validate_screened(df, "id", "x", "y", 3, [1])
    assert max(cell_counts) == 2 * 8**2 and np.array_equal(
        split_path.model.slopes, baseline_path.model.slopes
    )
    assert np.array_equal(split_path.validated.error, baseline_path.validated.error)


def test_pooled_fold_scales_match_training_data(spark):
    fold = np.arange(30) % 3
    x = np.c_[np.random.default_rng(1).normal(1e6, 1, 30), np.full(30, 0.1), fold == 0]
    with Blocks(
        create_df_from_arrays(spark, values=x, response=x[:, 0], fold=fold), tasks=2
    ) as blocks:
        fold_stats = screened._compute_fold_stats(blocks, 4)
    assert [stats.n for stats in fold_stats] == [20, 20, 20, 30]
    for stats in fold_stats:
        x_train = x[fold != stats.left_out]
        assert stats.scale * x_train.std(axis=0) == approx(
            1.0 * (np.ptp(x_train, axis=0) > 0)
        )
