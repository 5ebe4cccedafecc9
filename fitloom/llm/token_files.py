"""Store a tokenized corpus as flat files that a training data loader can memory-map.

The corpus is split into shards ordered by document id. Each shard consists of three files in ``<path>/shards``:

- ``<name>.bin``: the concatenated token ids, as little-endian uint16 or uint32
- ``<name>.idx``: each document's starting token offset, followed by the end offset, as little-endian uint64
- ``<name>.keys``: the document ids, as an Arrow IPC file

The ``<path>/manifest`` table lists the shards. Their global offsets, ``first_doc`` and ``first_token``, are prefix
sums of the shard sizes, so tasks can write in parallel without knowing the sizes of earlier shards.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from fitloom.llm.batches import (
    build_binary_array,
    build_list_array,
    get_offsets,
    iter_slices,
    sanitize_utf8,
)
from fitloom.llm.files import Folder, generate_file_name
from fitloom.llm.tokenizing import TextEncoder
from fitloom.plans.lineage import stage_table
from fitloom.plans.parallel import get_shuffle_partitions
from fitloom.plans.ranges import RangePartitionedWindow
from fitloom.sources.outputs import OutputFolder

SHARD_TOKENS = 2**28
OFFSET_TYPE = np.dtype("<u8")

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


class TokenFiles:
    """Read and write token files under ``path``, which defaults to a new path in the shared folder.

    Reads return the data from the most recent write.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._tables = OutputFolder(spark, path)
        self._shards = Folder.at(spark, f"{self._tables.path}/shards")

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        end_id: int,
        doc_id: str = "doc_id",
        text: str = "text",
        shard_tokens: int = SHARD_TOKENS,
    ) -> DataFrame:
        """Tokenize each document in full, append ``end_id``, write the shards and return the manifest.

        ``shard_tokens`` is a soft limit: a shard is closed shortly after reaching it, always on a document boundary.
        Null or empty text is encoded as just ``end_id``. Null document ids sort first, rows with duplicate ids are
        all kept and ordered by text hash, and other columns are ignored. Empty input returns an empty manifest.
        """
        texts_df = docs.select(
            col(doc_id).alias("id"), sanitize_utf8(text).alias("text")
        )
        sort_keys = ("id", xxhash64("text"))
        key_type = texts_df.schema["id"].dataType.simpleString()
        sorted_df = texts_df.repartitionByRange(
            get_shuffle_partitions(docs.sparkSession), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        id_type = encoder.id_type(end_id)
        encoder = encoder.for_workers(docs.sparkSession)
        write_partition = partial(
            _write_partition, self._shards, encoder, end_id, id_type, shard_tokens
        )
        fields = f"name string, id_bytes bigint, first_id {key_type}, n_docs bigint, n_tokens bigint"
        shards_df = stage_table(
            sorted_df.mapInArrow(
                write_partition, f"part bigint, number bigint, {fields}"
            )
        )

        window = RangePartitionedWindow(shards_df, ["part", "number"])
        sizes = {
            "shard": lit(1),
            "first_doc": col("n_docs"),
            "first_token": col("n_tokens"),
        }
        base_offsets = {
            name: total - sizes[name]
            for name, total in zip(sizes, window.running_sums(*sizes.values()))
        }
        return self._tables.write(
            "manifest", window.with_columns(**base_offsets).drop("part", "number")
        )

    def manifest(self) -> DataFrame:
        return self._tables.read("manifest")

    def read(self, packed: bool = False) -> DataFrame:
        """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        ``ids`` is an integer array, or a binary column of little-endian uint32 values if ``packed`` is true.
        """
        manifest = self.manifest()
        key_type = dict(manifest.dtypes)["first_id"]
        ids_type = "binary" if packed else "array<int>"
        partitioned_df = manifest.repartitionById(
            get_shuffle_partitions(manifest.sparkSession), col("shard").cast("int")
        )
        schema = f"doc_id {key_type}, start bigint, n_tokens bigint, ids {ids_type}"
        return partitioned_df.mapInArrow(
            partial(_read_partition, self._shards, packed), schema
        )


def _write_partition(
    folder: Folder,
    encoder: TextEncoder,
    end_id: int,
    id_type: np.dtype,
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoded_batches = (
        (
            batch["id"][rows],
            *encoder.encode_documents(batch["text"][rows], end_id, id_type),
        )
        for batch in batches
        for rows in iter_slices(get_offsets(batch["text"]))
    )
    for shard_idx, first_batch in enumerate(encoded_batches):
        name = generate_file_name()
        n_docs, n_tokens = _write_shard(
            folder,
            name,
            first_batch[0].type,
            chain([first_batch], encoded_batches),
            limit,
        )
        shard_location = {
            "part": [TaskContext.get().partitionId()],
            "number": [shard_idx],
            "name": [name],
        }
        shard_metadata = {
            "id_bytes": [id_type.itemsize],
            "first_id": first_batch[0][:1],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
        yield pa.record_batch(shard_location | shard_metadata)


def _write_shard(
    folder: Folder,
    name: str,
    key_type: pa.DataType,
    encoded_batches: Iterable[EncodedBatch],
    limit: int,
) -> tuple[int, int]:
    """Write batches until the shard reaches ``limit`` tokens or the input ends. Return (n_docs, n_tokens)."""
    n_docs = n_tokens = 0
    with (
        folder.create(f"{name}.bin") as token_file,
        folder.create(f"{name}.idx") as index_file,
        folder.create(f"{name}.keys") as key_file,
        pa.ipc.new_file(key_file, pa.schema({"doc_id": key_type})) as key_writer,
    ):
        index_file.write(np.zeros(1, OFFSET_TYPE))
        for keys, ids, offsets in encoded_batches:
            token_file.write(ids)
            index_file.write((n_tokens + offsets[1:]).astype(OFFSET_TYPE))
            key_writer.write(pa.record_batch({"doc_id": keys}))
            n_docs, n_tokens = n_docs + len(keys), n_tokens + len(ids)
            if n_tokens >= limit:
                break
    return n_docs, n_tokens


def _read_partition(
    folder: Folder, packed: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        for keys, ids, offsets in _read_shard(
            folder, shard["name"], np.dtype(f"<u{shard['id_bytes']}")
        ):
            batch_offsets = offsets - offsets[0]
            ids_array = (
                build_binary_array(ids.astype("<u4"), batch_offsets)
                if packed
                else build_list_array(ids.astype(np.int32), batch_offsets)
            )
            starts = shard["first_token"] + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": keys,
                    "start": starts,
                    "n_tokens": np.diff(offsets),
                    "ids": ids_array,
                }
            )


def _read_shard(folder: Folder, name: str, id_type: np.dtype) -> Iterator[EncodedBatch]:
    """Yield (document ids, concatenated token ids, offsets within the shard) for each batch of documents."""
    with (
        folder.open(f"{name}.bin") as token_file,
        folder.open(f"{name}.idx") as index_file,
        folder.open(f"{name}.keys") as key_file,
    ):
        key_reader, n_docs_read = pa.ipc.open_file(key_file), 0
        for batch_idx in range(key_reader.num_record_batches):
            keys = key_reader.get_batch(batch_idx)["doc_id"]
            offsets = _read_array_slice(
                index_file, OFFSET_TYPE, n_docs_read, n_docs_read + len(keys) + 1
            ).astype(np.int64)
            yield keys, _read_array_slice(
                token_file, id_type, offsets[0], offsets[-1]
            ), offsets
            n_docs_read += len(keys)


def _read_array_slice(
    file: pa.NativeFile, dtype: np.dtype, start: int, end: int
) -> np.ndarray:
    """Read elements ``[start, end)`` of a flat file, zero-copy if it is memory-mapped. Raises if it is truncated."""
    file.seek(start * dtype.itemsize)
    return np.frombuffer(
        file.read_buffer((end - start) * dtype.itemsize), dtype, end - start
    )
