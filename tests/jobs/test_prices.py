"""All line items written by these tests are synthetic."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from fitloom.jobs.sales import prices
from fitloom.sources.outputs import OutputFolder
from tests.helpers import to_pandas

PART_KEYS = [-(2**60) - 1, -(2**60), 3, 20, 100, 2**60, 2**60 + 1]


def write_line_items(spark, folder, items: list[tuple]) -> str:
    """Write (part key, supplier key, quantity, price) tuples as line items and return the folder path."""
    rows = [(order_key, 1, *item) for order_key, item in enumerate(items)]
    spark.createDataFrame(rows, prices.LINE_ITEMS.schema).write.parquet(
        f"{folder}/lineitem.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    """Fit on data with a skewed part key (over a third of rows), a single-row part, null parts and one supplier."""
    rng = np.random.default_rng(0)
    folder = tmp_path_factory.mktemp("prices")
    parts = [PART_KEYS[0], *PART_KEYS[1:] * 9, *[None] * 5, *[20] * 30]
    items = [
        (part, 7, float(rng.integers(0, 9)), 1e4 * float(rng.random()))
        for part in parts
    ]
    write_line_items(
        spark,
        folder,
        [
            *items,
            (5, 8, float("nan"), 1.0),
            (6, 8, 1.0, None),
            (6, 8, 1.0, float("inf")),
        ],
    )
    return (
        items,
        to_pandas(
            prices.sparse_factor_ridge_job(spark, folder, folder / "out"), "position"
        ),
        folder / "out",
    )


def test_coefficients_match_dense_ridge_on_standardized_features(fitted):
    items, model, _ = fitted
    design = np.array(
        [
            [quantity, *(part == level for level in PART_KEYS)]
            for part, _, quantity, _ in items
        ]
    )
    target = np.array([item[3] for item in items])
    z_scores = (design - design.mean(axis=0)) / design.std(axis=0)
    regularized_gram = z_scores.T @ z_scores + 0.1 * len(items) * np.eye(
        design.shape[1]
    )
    weights = np.linalg.solve(regularized_gram, z_scores.T @ target) / design.std(
        axis=0
    )
    assert list(model.coefficient) == approx(
        [target.mean() - design.mean(axis=0) @ weights, *weights, 0], abs=1e-6
    )
    assert list(model.column_name) == [
        "intercept",
        "l_quantity",
        *["l_partkey"] * 7,
        "l_suppkey",
    ]
    assert list(model.n_rows) == [90, 90, 1, 9, 9, 39, 9, 9, 9, 90] and list(
        model.position
    ) == list(range(10))


def test_scores_new_line_items_using_only_saved_model(spark, fitted, tmp_path):
    _, model, model_dir = fitted
    input_dir = write_line_items(
        spark, tmp_path, [(3, 7, 2.0, None), (4, 9, 0.0, None), (4, None, None, 1.0)]
    )
    scored = to_pandas(
        prices.price_scoring_job(spark, input_dir, tmp_path / "out", str(model_dir)),
        "l_orderkey",
    )
    weights = model.coefficient
    assert list(scored.predicted[:2]) == approx(
        [weights[0] + 2 * weights[1] + weights[4], weights[0]]
    )
    assert [list(row["positions"]) for row in scored.features[:2]] == [
        [0, 1, 4, 9],
        [0],
    ]
    assert pd.isna(scored.predicted[2])
    unseen_levels = sorted(
        OutputFolder(spark, tmp_path / "out").read("unseen_levels").collect()
    )
    assert unseen_levels == [("l_partkey", "4", 2), ("l_suppkey", "9", 1)]


def test_returns_empty_model_without_valid_line_items(spark, tmp_path):
    assert (
        prices.sparse_factor_ridge_job(
            spark, write_line_items(spark, tmp_path, [(1, 1, None, 1.0)])
        ).count()
        == 0
    )
