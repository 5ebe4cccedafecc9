"""Conversions between Arrow columns and NumPy arrays for use inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MAX_CHUNK_CELLS = 2**21

Arrays = dict[str, np.ndarray]
# Row-wise feature expansion. The output can be much larger than the stored rows, so it is recomputed on each pass.
Expansion = Callable[[np.ndarray], np.ndarray]


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. Equal-length lists add an axis, and numeric nulls become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not (pa.types.is_list(column.type) or pa.types.is_large_list(column.type)):
        return column.to_numpy(zero_copy_only=False)
    values, lengths = to_ragged(column)
    width = lengths.max(initial=0)
    if (lengths != width).any():
        raise ValueError("vectors must be non-null and of equal length")
    return values.reshape(len(column), width, *values.shape[1:])


def to_ragged(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and per-row lengths of a variable-length list column."""
    return to_numpy(column.flatten()), column.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.intp)


def to_arrays(table: pa.Table | pa.RecordBatch) -> Arrays:
    return {name: to_numpy(table[name]) for name in table.schema.names}


def to_arrow(values: np.ndarray | Mapping[str, np.ndarray] | pa.Array) -> pa.Array:
    """Convert a NumPy array to an Arrow column. Extra axes become lists, and a mapping becomes a struct."""
    if isinstance(values, pa.Array):
        return values
    if isinstance(values, Mapping):
        return pa.StructArray.from_arrays(
            [to_arrow(field) for field in values.values()], list(values)
        )
    if values.ndim == 1:
        return pa.array(values)
    num_rows, width = values.shape[:2]
    return from_ragged(
        values.reshape(num_rows * width, *values.shape[2:]), np.full(num_rows, width)
    )


def from_ragged(
    values: np.ndarray | Mapping[str, np.ndarray], lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), to_arrow(values)
    )


def pack_columns(columns: Arrays, delta_cols: Sequence[str] = ()) -> bytes:
    """Serialize equal-length columns to a Parquet blob, which is much smaller to shuffle than individual rows.

    The integer columns named in ``delta_cols`` are delta-encoded.
    """
    sink = pa.BufferOutputStream()
    dictionary_cols = [name for name in columns if name not in delta_cols]
    encodings = {
        "use_dictionary": dictionary_cols,
        "column_encoding": dict.fromkeys(delta_cols, "DELTA_BINARY_PACKED"),
    }
    pq.write_table(
        pa.table(columns),
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
        **encodings
    )
    return sink.getvalue().to_pybytes()


def unpack_columns(blob: pa.BinaryScalar) -> Arrays:
    return to_arrays(
        pq.ParquetFile(pa.BufferReader(blob.as_buffer())).read(use_threads=False)
    )


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each value of the integer column ``key`` with its batches. The input must be sorted by ``key``."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.unique(to_numpy(batch[key]), return_index=True)[1].tolist()
        return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))

    return groupby(
        (chunk for batch in batches for chunk in split_by_key(batch)),
        lambda chunk: chunk[key][0].as_py(),
    )


def numpy_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create a vectorized UDF that calls ``func`` on each batch with one NumPy array per input column."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return to_arrow(func(*map(to_numpy, columns)))

    return arrow_udf(process_batch, return_type)


def iter_expanded_chunks(
    expand: Expansion, block: Arrays, cells: int = MAX_CHUNK_CELLS
) -> Iterator[Arrays]:
    """Yield row chunks of ``block`` with ``values`` expanded, sized to hold at most ``cells`` feature values each."""
    chunk_size = max(1, cells // max(1, expand(block["values"][:1]).size))
    for start in range(0, len(block["values"]), chunk_size):
        chunk = {
            name: column[start : start + chunk_size] for name, column in block.items()
        }
        yield chunk | {"values": expand(chunk["values"])}


def expanding_udf(
    func: Callable, expand: Expansion, return_type: str
) -> Callable[..., Column]:
    """Create a ``numpy_udf`` that expands a single vector column and applies ``func`` one chunk at a time."""

    def process_batch(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                func(chunk["values"])
                for chunk in iter_expanded_chunks(expand, {"values": values})
            ]
        )

    return numpy_udf(process_batch, return_type)
