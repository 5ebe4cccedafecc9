"""Checkpointing and staging of intermediate results so they survive executor loss."""

import atexit
import shutil
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Parquet options for large tables of sequential IDs and small counts.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_staged_paths: list[str] = []


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's directory under ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It then uses a new directory in its warehouse, deleted when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        file_system, path = resolve_hadoop_path(spark, configured_dir)
        if not (
            current_dir
            and current_dir.startswith(f"{file_system.makeQualified(path)}/")
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch")
        scratch_uri = resolve_hadoop_path(spark, sc.getCheckpointDir())[1].toUri()
        if scratch_uri.getScheme() == "file":
            atexit.register(shutil.rmtree, scratch_uri.getPath(), ignore_errors=True)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, eager: bool = True) -> DataFrame:
    """Checkpoint a summary to the shared directory, eagerly or with the next job, so later jobs can reuse it."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint(eager)


def stage_table(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Use instead of ``checkpoint`` for tables that grow with the input, since later scans read only what they need.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.options(**options).parquet(path)
    _staged_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_and_clean_shuffle(
    shuffled_df: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Stage ``shuffled_df.mapInArrow(func, schema)`` as compact Parquet and delete the upstream shuffle files.

    Spark would otherwise keep them until the next driver garbage collection, so they would accumulate across steps.
    """
    rdd = shuffled_df.rdd
    input_df = shuffled_df.sparkSession.createDataFrame(
        rdd, shuffled_df.schema, verifySchema=False
    )
    staged_df = stage_table(
        input_df.mapInArrow(func, schema), **COMPACT_PARQUET_OPTIONS
    )
    rdd.cleanShuffleDependencies(blocking=True)
    return staged_df


def stage_partitioned(df: DataFrame, partition_col: str) -> Callable[[int], DataFrame]:
    """Stage ``df`` partitioned by the integer column ``partition_col``. Return a function that reads one partition."""
    path = new_scratch_path(df.sparkSession)
    spark = df.sparkSession
    schema = df.drop(partition_col).schema
    df.hint("rebalance", partition_col).write.parquet(path, partitionBy=partition_col)
    _staged_paths.append(path)

    def read_partition(value: int) -> DataFrame:
        file_system, partition_dir = resolve_hadoop_path(
            spark, f"{path}/{partition_col}={value}"
        )
        return spark.read.schema(schema).parquet(
            *[str(partition_dir)] * file_system.exists(partition_dir)
        )

    return read_partition


def drop_staged_tables(spark: SparkSession) -> None:
    """Delete the tables staged by this process. DataFrames that still read from them become invalid."""
    while _staged_paths:
        file_system, path = resolve_hadoop_path(spark, _staged_paths.pop())
        file_system.delete(path, True)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
