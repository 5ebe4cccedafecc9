import numpy as np
import pytest
from pyspark.sql.functions import lit
from pytest import approx

from fitloom.functions.activations import sigmoid
from fitloom.operators.encode import FeatureEncoder
from fitloom.operators.errors import FitError
from fitloom.operators.regression.sparse import (
    MAX_FEATURES,
    SparseModel,
    fit_sparse,
    fit_standardized_ridge,
)
from fitloom.operators.sparse import SparseEncoder
from fitloom.plans import slices
from fitloom.plans.bounded import TooLargeError, create_small_dataframe
from fitloom.sources.outputs import OutputFolder
from tests.helpers import to_pandas, get_physical_plan, create_df_from_arrays


def spelled_out(sparse_vector, width: int) -> list:
    values = dict(zip(sparse_vector["positions"], sparse_vector["values"]))
    return [values.get(position, 0.0) for position in range(width)]


@pytest.fixture(scope="module")
def small(spark):
    rng = np.random.default_rng(0)
    town = rng.choice(["b", "a", "é", "C", ""], 300)
    size = rng.choice([2, 10, -1], 300)
    x = rng.normal(size=300)
    y = x + (town == "a") + size / 10 + rng.normal(size=300)
    df = create_df_from_arrays(
        spark, town=town, size=size, x=50 + 10 * x, y=y, label=(y > 0.5).astype(int)
    )
    return (
        df,
        SparseEncoder.fit(df, ["town", "size"], ["x"]),
        FeatureEncoder.fit(df, ["town", "size"], ["x"]),
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 200])
def test_sparse_encoding_matches_dense_including_nulls_and_unseen_levels(
    spark, small, broadcast_bytes
):
    _, sparse_encoder, dense_encoder = small
    rows = [
        (0, "a", 10, 1.5),
        (1, None, None, 0.0),
        (2, "new", 3, None),
        (3, "", -1, -2.0),
        (3, "", -1, -2.0),
    ]
    test_df = create_small_dataframe(
        spark, rows, "id int, town string, size bigint, x double"
    ).withColumn("dense", dense_encoder.vector())
    encoded_df = sparse_encoder.transform(test_df, broadcast_bytes=broadcast_bytes)
    assert (
        list(to_pandas(sparse_encoder.features, "position").feature)
        == dense_encoder.names
        and sparse_encoder.width == 9
    )
    assert encoded_df.columns == [*test_df.columns, "features"]
    assert ("Union" in get_physical_plan(encoded_df)) == (broadcast_bytes < 999)
    encoded_rows = sorted(encoded_df.collect())
    assert [spelled_out(row.features, 9) for row in encoded_rows] == [
        row.dense for row in encoded_rows
    ]
    assert [row.features.positions for row in encoded_rows] == [
        [0, 3, 8],
        [],
        [0],
        [0, 1, 6],
        [0, 1, 6],
    ]


def test_encoder_drops_rare_levels_and_handles_empty_input(spark):
    df = create_df_from_arrays(spark, kind=["x", "y", "x", "z", "z"])
    assert list(
        to_pandas(
            SparseEncoder.fit(df, ["kind"], min_occurrences=2).features, "position"
        ).level
    ) == ["x", "z"]
    empty_encoder = SparseEncoder.fit(df.limit(0), ["kind"])
    assert empty_encoder.width == 0 and {
        len(row.features.positions) for row in empty_encoder.transform(df).collect()
    } == {0}


@pytest.mark.parametrize(
    ("family", "target"), [("gaussian", "y"), ("binomial", "label")]
)
def test_sparse_fit_matches_newtons_method_on_dense_matrix(small, family, target):
    df, sparse_encoder, dense_encoder = small
    encoded_df = sparse_encoder.transform(df)
    model = fit_sparse(
        encoded_df, "features", target, sparse_encoder.width, family, penalty=2.0
    )
    scored_pdf = to_pandas(
        encoded_df.select(
            target,
            dense_encoder.vector().alias("dense"),
            model.predict("features").alias("predicted"),
        )
    )
    design = np.c_[np.ones(300), np.stack(scored_pdf.dense)]
    penalty = np.diag([0] + [2.0] * 9)
    weights = np.zeros(10)
    for _ in range(20):
        fitted = sigmoid(design @ weights) if family == "binomial" else design @ weights
        hessian = (
            design.T * (fitted * (1 - fitted) if family == "binomial" else 1)
        ) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (fitted - scored_pdf[target]) + penalty @ weights
        )
    assert [model.intercept, *model.weights] == approx(weights, abs=1e-4)
    assert list(scored_pdf.predicted) == approx(fitted, abs=1e-4)


def test_encodes_saves_and_fits_categorical_above_dense_cardinality_limit(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    shop = np.r_[np.arange(15_000).repeat(4), np.zeros(30_000, int)]
    y = rng.normal(size=15_000)[shop] + rng.normal(size=len(shop))
    df = create_df_from_arrays(spark, shop=shop, y=y)
    folder = OutputFolder(spark, tmp_path)
    with pytest.raises(TooLargeError):
        FeatureEncoder.fit(df, ["shop"])
    encoder = SparseEncoder.from_table(
        folder.write("features", SparseEncoder.fit(df, ["shop"]).features)
    )
    model = fit_sparse(
        encoder.transform(df, broadcast_bytes=4_096), "features", "y", encoder.width
    )
    reloaded = SparseModel.from_table(folder.write("model", model.to_table(spark)))

    # With one categorical feature, ridge regression shrinks each level's mean towards a weighted mean of those means.
    counts = np.bincount(shop)
    means = np.bincount(shop, y) / counts
    shrinkage_factors = counts / (counts + 1)
    assert (
        reloaded.intercept
        == approx(np.average(means, weights=shrinkage_factors), abs=1e-4)
        and len(model.objectives) < 30
    )
    assert (
        np.abs(
            reloaded.weights - shrinkage_factors * (means - reloaded.intercept)
        ).max()
        < 1e-4
    )


def test_fit_skips_non_finite_rows_and_rejects_single_class_or_empty_input(spark):
    df = create_df_from_arrays(
        spark, x=[1.0, 2.0, np.nan, np.inf, 3.0], y=[1.0, 1.0, 0.0, 0.0, np.nan]
    )
    encoded_df = SparseEncoder.fit(df, [], ["x"]).transform(df)
    model = fit_sparse(encoded_df, "features", "y", 1)
    predictions = sorted(encoded_df.select("id", model.predict("features")).collect())
    assert [predicted for _, predicted in predictions] == [1, 1, None, None, 1]
    for invalid_df, message in (encoded_df, "both labels"), (
        encoded_df.where(lit(False)),
        "no training rows",
    ):
        with pytest.raises(FitError, match=message):
            fit_sparse(invalid_df, "features", "y", 1, "binomial")


def test_sharded_weights_take_same_steps_as_driver_local_weights(small, monkeypatch):
    df, sparse_encoder, _ = small
    fit_args = (
        sparse_encoder.transform(df),
        "features",
        "label",
        sparse_encoder.width + 7,
        "binomial",
        2.0,
        1e-3,
    )
    local_model = fit_sparse(*fit_args)
    monkeypatch.setattr(slices, "LOCAL_FEATURES", 0)
    monkeypatch.setattr(slices, "MAX_SLICE", 5)
    sharded_model = fit_sparse(*fit_args)
    assert (
        sharded_model.coefficients.inputFiles()
        and sharded_model.objectives == approx(local_model.objectives, rel=1e-9)
    )
    assert [sharded_model.intercept, *sharded_model.weights] == approx(
        [local_model.intercept, *local_model.weights], abs=1e-7
    )


def test_model_can_exceed_driver_weight_limit(spark):
    rows = [
        ({"positions": [position], "values": [1.0]}, y)
        for position, y in [(0, 1.0), (MAX_FEATURES, 5.0)] * 2
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "features struct<positions: array<bigint>, values: array<double>>, y double",
    )
    model = fit_standardized_ridge(df, "features", "y", MAX_FEATURES + 1, 2.0)
    assert dict(model.coefficients.where("coefficient != 0").collect()) == approx(
        {-1: 3, 0: -1, MAX_FEATURES: 1}
    )
