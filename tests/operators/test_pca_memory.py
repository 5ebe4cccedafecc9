"""Memory usage of truncated PCA must not grow with the row count."""

import math
from collections import Counter

import numpy as np
from pytest import approx

from fitloom.operators.pca import PrincipalComponents
from fitloom.plans.blocks import PACKED_CELLS, Blocks, PackedVectors
from tests.helpers import create_df_from_arrays


def test_rows_are_persisted_to_disk_and_unpersisted_after_fit(spark, monkeypatch):
    def get_cached_rdd_sizes() -> dict[int, tuple[int, int]]:
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id(): (info.memSize(), info.diskSize()) for info in storage_info}

    def spy_total(*args):
        result = original_total(*args)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        sizes.extend(
            size
            for rdd_id, size in get_cached_rdd_sizes().items()
            if rdd_id not in cached_before
        )
        return result

    original_total = Blocks.total
    cached_before = get_cached_rdd_sizes()
    sizes = []
    monkeypatch.setattr(Blocks, "total", spy_total)
    values = np.random.default_rng(0).normal(size=(4_000, 20)).round(1)
    PrincipalComponents.fit(create_df_from_arrays(spark, values=values), "values", k=2)
    assert sizes and all(
        memory_bytes == 0 < disk_bytes < values.nbytes / 2
        for memory_bytes, disk_bytes in sizes
    )
    assert get_cached_rdd_sizes().keys() <= cached_before.keys()


def test_large_batch_is_split_into_bounded_blocks_without_data_loss(spark):
    values = np.random.default_rng(1).normal(size=(3_000, 200))
    skewed_df = create_df_from_arrays(
        spark, values=values, site=np.zeros(len(values), int)
    )
    with PackedVectors(skewed_df, "values", ["site"]) as blocks:
        arrays = blocks.total(
            lambda block: [block["values"]], lambda left, right: left + right
        )
    assert len(arrays) > 1 and max(array.size for array in arrays) <= PACKED_CELLS
    assert sorted(np.vstack(arrays).tolist()) == sorted(values.tolist())


def test_blocks_from_one_task_are_rebalanced_for_aggregation(spark):
    def compute_partial_sums(blocks) -> list:
        sums = [block["values"].sum(axis=0) for block in blocks]
        return [sum(sums), Counter([len(sums)])]

    values = np.random.default_rng(4).normal(size=(6_000, 200))
    skewed_df = create_df_from_arrays(
        spark, values=values, site=np.zeros(len(values), int)
    )
    with PackedVectors(skewed_df, "values", ["site"]) as blocks, blocks.summed(
        compute_partial_sums, 2
    ) as totals:
        result = totals.total(
            lambda indexed_total: dict([indexed_total]),
            lambda left, right: left | right,
        )
    blocks_per_task = list(result[1].elements())
    assert result[0] == approx(values.sum(axis=0))
    assert sum(blocks_per_task) > 1 and max(blocks_per_task) == math.ceil(
        sum(blocks_per_task) / spark.sparkContext.defaultParallelism
    )


def test_low_variance_components_stay_uncorrelated_across_many_blocks(spark):
    rng = np.random.default_rng(2)
    directions = np.linalg.qr(rng.normal(size=(300, 3))).Q.T
    values = rng.normal(size=(3_000, 3)) * [1, 1e-5, 3e-6] @ directions + 5
    df = create_df_from_arrays(spark, values=values, site=np.arange(len(values)) % 2)
    model = PrincipalComponents.fit(
        df, "values", standardize=False, k=3, identity=["site"]
    )
    centered = values - values.mean(axis=0)
    assert model.variances == approx(
        np.linalg.svd(centered, compute_uv=False)[:3] ** 2 / 2_999, rel=1e-6, abs=0
    )
    assert np.corrcoef((centered @ model.loadings).T) == approx(np.eye(3), abs=1e-8)


def test_tall_matrix_is_expanded_in_three_passes_regardless_of_iteration_count(spark):
    def add_squared_terms(features: np.ndarray) -> np.ndarray:
        expanded_row_count.add(len(features))
        return np.c_[features, features**2]

    expanded_row_count = spark.sparkContext.accumulator(0)
    values = np.random.default_rng(3).normal(size=(1_000, 150))
    model = PrincipalComponents.fit(
        create_df_from_arrays(spark, values=values),
        "values",
        k=3,
        expand=add_squared_terms,
    )
    assert expanded_row_count.value // len(values) == 3
    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(np.c_[values, values**2].T))
    assert model.variances == approx(eigenvalues[:-4:-1], rel=1e-10)
    assert np.abs(eigenvectors[:, :-4:-1].T @ model.loadings) == approx(
        np.eye(3), abs=1e-6
    )
