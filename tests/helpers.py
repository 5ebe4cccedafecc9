"""Test helpers for building DataFrames, comparing results and measuring resource usage."""

import math
import tracemalloc
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fitloom.plans.arrays import to_arrow


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        assert actual_row == expected_row or is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def is_close(actual: Any, expected: Any, tolerance: float = 1e-9) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and is_close(
            list(actual.values()), list(expected.values()), tolerance
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def create_df_from_arrays(spark: SparkSession, **columns: Any) -> DataFrame:
    """Create a DataFrame from NumPy arrays, adding a unique zero-based ``id``.

    Matrices become array columns, and NaN in scalar columns becomes null.
    """
    arrays = {name: np.asarray(values) for name, values in columns.items()}
    fields = {
        name: to_arrow(x) if x.ndim > 1 else pa.array(x, from_pandas=True)
        for name, x in arrays.items()
    }
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(next(iter(arrays.values())))), **fields})
    )


@contextmanager
def track_data_transfer(spark: SparkSession) -> Iterator[Counter]:
    """Track data transfer metrics for the Spark jobs run inside the block.

    The yielded counter is populated on exit with ``shuffled`` (shuffle write bytes), ``shuffled_rows``
    (shuffle write records) and ``collected`` (result bytes sent to the driver).
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteBytes(),
                shuffled_rows=stage.shuffleWriteRecords(),
            )
            metrics.update(collected=stage.resultSize())


def measure_peak_memory(func: Callable[[], Any]) -> int:
    """Call ``func`` and return its peak traced memory usage in this process, in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
