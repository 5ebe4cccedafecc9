from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from fitloom.plans import blocks, parallel
from fitloom.plans.arrays import to_arrow, to_numpy
from fitloom.plans.blocks import Blocks
from fitloom.plans.bounded import (
    TooLargeError,
    collect_at_most,
    take_pilot_sample,
    create_small_dataframe,
)
from fitloom.plans.joins import join_summary
from fitloom.plans.lineage import drop_staged_tables, get_shared_dir, stage_table
from fitloom.plans.parallel import estimate_input_splits, repartition_small_input
from tests.helpers import assert_same_rows, get_physical_plan


def test_arrays_round_trip_through_arrow():
    values = np.arange(24.0).reshape(4, 3, 2)
    assert np.array_equal(to_numpy(to_arrow(values).slice(1, 2)), values[1:3])
    with pytest.raises(ValueError, match="equal length"):
        to_numpy(pa.array([[1.0], [1.0, 2.0, 3.0]]))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooLargeError, match="more than 4 rows"):
        collect_at_most(spark.range(5), 4, "rows")


def test_create_small_dataframe_converts_missing_values_to_null(spark):
    rows = [(np.int64(1), np.nan), {"b": np.float64(2), "ignored": 0}]
    assert create_small_dataframe(spark, rows, "a int, b double").collect() == [
        (1, None),
        (None, 2.0),
    ]


def test_pilot_sample_is_independent_of_partitioning(spark):
    first, second = (
        take_pilot_sample(
            spark.range(5_000, numPartitions=n), ["id"], 50, 5_000, 1
        ).collect()
        for n in (1, 9)
    )
    assert first == second and len(first) == 50


def test_repartitions_only_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_input(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == cores
    )
    assert (
        repartition_small_input(
            spark.range(100, numPartitions=cores + 5), "id"
        ).rdd.getNumPartitions()
        == cores + 5
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [100, 2**20])
def test_join_summary_matches_plain_join_for_any_broadcast_limit(
    spark, how, broadcast_bytes
):
    df = spark.range(300).withColumn("key", expr("if(id % 3 = 0, 0, id % 50)"))
    summary_df = df.filter("key <> 7").groupBy("key").count()
    joined_df = join_summary(df, summary_df, ["key"], "count", how, broadcast_bytes)
    assert_same_rows(joined_df, df.join(summary_df, "key", how).toArrow())
    assert "TakeOrdered" not in get_physical_plan(
        joined_df
    ) and "SinglePartition" not in get_physical_plan(joined_df)


def test_small_first_file_does_not_skew_size_estimate(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parallel, "ROW_GROUP_BYTES", 1_000)
    pq.write_table(pa.table({"x": [0]}), tmp_path / "a.parquet")
    pq.write_table(pa.table({"x": np.arange(50_000)}), tmp_path / "b.parquet")
    total_bytes = sum(file.stat().st_size for file in tmp_path.iterdir())
    assert (
        estimate_input_splits(spark.read.parquet(str(tmp_path)))
        == -(-total_bytes // 1_000)
        > 100
    )


def test_blocks_total_tree_aggregates_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    with Blocks(
        spark.range(1_000, numPartitions=spark.sparkContext.defaultParallelism + 12)
    ) as cached_blocks:
        assert cached_blocks.total(
            lambda block: (len(block["id"]), block["id"].sum())
        ) == [1_000, 499_500]
        assert list(cached_blocks.total(lambda block: block["id"], np.append)) == list(
            range(1_000)
        )
    assert Blocks(spark.range(0)).total(len) is None


def test_updated_blocks_are_recomputed_after_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 2)
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    with Blocks(spark.range(100), ["id"]) as cached_blocks:
        for num_updates in range(1, 4):
            cached_blocks.update(lambda block: {"id": block["id"] + 1})
            assert (
                cached_blocks.total(lambda block: block["id"].sum())
                == 4_950 + 100 * num_updates
            )
            for rdd in get_persistent_rdds().values():
                rdd.unpersist(True)
    assert not get_persistent_rdds()


def test_staged_tables_remain_in_shared_dir_until_dropped(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    staged_file = Path(urlparse(stage_table(spark.range(3)).inputFiles()[0]).path)
    assert staged_file.exists() and shared_dir in staged_file.parents
    drop_staged_tables(spark)
    assert (
        not staged_file.exists()
        and shared_dir.exists()
        and shared_dir == Path(urlparse(get_shared_dir(spark)).path)
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
