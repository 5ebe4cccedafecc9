"""Parallelism helpers for small but compute-heavy inputs and for running many short jobs."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession

from fitloom.functions.columns import ColumnOrName

MAX_CONCURRENT_JOBS = 8
ROW_GROUP_BYTES = 128 * 2**20

Item = TypeVar("Item")
Result = TypeVar("Result")


def estimate_input_splits(df: DataFrame) -> int:
    """Estimate how many tasks can read the input in parallel. A row group cannot be split across tasks."""
    if not (files := df.inputFiles()):
        return df.rdd.getNumPartitions()
    return max(len(files), math.ceil(get_input_bytes(df) / ROW_GROUP_BYTES))


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the files that ``df`` reads, using Spark's cached file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )


def repartition_small_input(
    df: DataFrame, *keys: ColumnOrName, tasks: int | None = None
) -> DataFrame:
    """Repartition to one partition per core, unless the input already has more splits than there are cores.

    If ``tasks`` is below the core count, always repartition to that many partitions instead.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if tasks and tasks < cores:
        return df.repartition(tasks, *keys)
    return df if estimate_input_splits(df) > cores else df.repartition(cores, *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def group_with_fixed_partitions(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, so AQE does not coalesce partitions based on size alone."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item as concurrent Spark jobs that inherit the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
