"""Helpers for processing texts and token lists in Spark tasks as flat Arrow buffers with offsets."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from fitloom.functions.columns import ColumnOrName
from fitloom.llm.text import null_to_empty

TARGET_SLICE_SIZE = 2 * 2**20
ROWS_PER_CONVERSION = 1_024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``TARGET_SLICE_SIZE`` bytes, unless a limit is already configured.

    Spark's default suits short rows. Batches of whole documents use several hundred MB of off-heap executor memory.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, TARGET_SLICE_SIZE)


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, so Python can decode the text."""
    return make_valid_utf8(null_to_empty(text))


def get_offsets(column: pa.Array) -> np.ndarray:
    """Return the start offset of each element of a string, binary or list array, followed by the final end offset."""
    is_large = column.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        column.buffers()[1],
        np.int64 if is_large else np.int32,
        column.offset + len(column) + 1,
    )
    return offsets[column.offset :].astype(np.int64)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its offsets rebased to 0."""
    offsets = get_offsets(column)
    return (
        np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(
    values: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build a binary or string array from the bytes of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to offsets: 0 followed by their cumulative sum."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def iter_slices(offsets: np.ndarray) -> Iterator[slice]:
    """Yield row slices of about ``TARGET_SLICE_SIZE`` values each, to keep a task's temporary arrays small."""
    starts = np.flatnonzero(
        np.diff((offsets[:-1] - offsets[0]) // TARGET_SLICE_SIZE, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(offsets) - 1]))


def make_sliced_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to slices of each batch, sized by the first argument."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(get_offsets(columns[0])):
                yield function(*(column[row_slice] for column in columns))
            pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting at most ``ROWS_PER_CONVERSION`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_CONVERSION):
            yield from batch[start : start + ROWS_PER_CONVERSION].to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_field: str
) -> Iterator[pa.RecordBatch]:
    """Group dicts into record batches.

    A batch is flushed at ``TARGET_SLICE_SIZE`` bytes of ``payload_field`` or at ``ROWS_PER_CONVERSION`` rows.
    """
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[payload_field])
        if size >= TARGET_SLICE_SIZE or len(buffer) >= ROWS_PER_CONVERSION:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
