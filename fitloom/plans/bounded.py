"""Size-checked transfers of model-sized data between the executors and the driver."""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.functions.randomness import Seed, random_uniform


class TooLargeError(ValueError):
    """Raised when data that must fit in a single process exceeds its size limit."""


def require_at_most(size: int, limit: int, description: str) -> None:
    if size > limit:
        raise TooLargeError(f"more than {limit:,} {description}")


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``. Raise ``TooLargeError`` rather than truncate if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    require_at_most(len(rows), limit, description)
    return rows


def take_pilot_sample(
    df: DataFrame, id_cols: Sequence[str], size: int, total_rows: int, seed: Seed
) -> DataFrame:
    """Return a reproducible random sample of ``size`` out of ``total_rows`` rows, for choosing boundaries or landmarks.

    Rows are prefiltered with a margin of ten standard deviations, so only about ``size`` rows are sorted.
    """
    sample_key = random_uniform(*id_cols, seed=seed)
    fraction = (size + 10 * math.sqrt(size) + 50) / max(total_rows, 1)
    return df.where(sample_key < fraction).orderBy(sample_key, *id_cols).limit(size)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts on the driver. Missing fields and NaN become null."""
    struct = StructType.fromDDL(schema)
    row_dicts = (
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    )
    records = [
        {name: _to_python_value(value) for name, value in row.items()}
        for row in row_dicts
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _to_python_value(value: Any) -> Any:
    if isinstance(value, np.generic | np.ndarray):
        value = value.tolist()
    return None if isinstance(value, float) and math.isnan(value) else value
