"""The data a training pass sends to the driver must not grow with the number of tasks."""

import numpy as np

from fitloom.operators.encode import FeatureEncoder
from fitloom.operators.svm import landmarks
from tests.helpers import create_df_from_arrays, track_data_transfer


def test_kernel_grid_search_aggregates_gradients_before_collecting(spark, monkeypatch):
    x = np.random.default_rng(1).normal(size=400)
    df = create_df_from_arrays(
        spark, x=x, label=(x > 0).astype(int), fold=np.arange(400) % 3
    )
    args = (
        df,
        "id",
        "label",
        FeatureEncoder(["x"], {}),
        {"cost": [0.01] * 50, "gamma": ["1"]},
        3,
        400,
    )
    with track_data_transfer(spark) as aggregated:
        search = landmarks.kernel_grid_search(*args)
    monkeypatch.setattr(landmarks, "COLLECTED_CELLS", np.inf)
    with track_data_transfer(spark) as per_task:
        assert np.array_equal(
            landmarks.kernel_grid_search(*args).model.weights, search.model.weights
        )
    assert aggregated["collected"] < 2 * per_task["collected"] / min(
        spark.sparkContext.defaultParallelism, 8
    )
