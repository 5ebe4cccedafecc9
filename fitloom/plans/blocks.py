"""Training passes that compute model-sized aggregates over rows cached on the executors as NumPy blocks.

Every iterative fit follows this pattern: the current parameters are shipped with the task, each block computes
its gradient or histogram, and the partial results are tree-aggregated. Rows are never reshuffled and never
leave the executors. As in ``slices``, the passes use RDDs: a pass over cached blocks has no query to
optimise, and skipping the planner halves its fixed overhead.
"""

import copy
import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import Any, Self

import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.columns import ColumnOrName, as_column
from fitloom.plans.arrays import (
    MAX_CHUNK_CELLS,
    Arrays,
    Expansion,
    iter_expanded_chunks,
    pack_columns,
    to_arrays,
    to_numpy,
    unpack_columns,
)
from fitloom.plans.lineage import get_shared_dir
from fitloom.plans.parallel import repartition_small_input
from fitloom.session import GC_FREEZE_CONFIG_KEY

BLOCK_ROWS = 20_000
BLOCK_BYTES = 4 * 2**20
PACKED_CELLS = 2**18
MIN_PACKED_ROWS = 16
FAN_IN = 32
MAX_COLLECTED_PARTS = 16
UPDATES_PER_CHECKPOINT = 8


def add(left: Any, right: Any) -> Any:
    """Add numbers or arrays, recursing into tuples and lists with matching structure."""
    if isinstance(left, tuple | list):
        return [add(*pair) for pair in zip(left, right, strict=True)]
    return left + right


def aggregate_in_chunks(
    measure: Callable[[Arrays], Any], rows: int, block: Arrays, merge: Callable = add
) -> Any:
    """Aggregate ``measure`` over a block in chunks of size ``rows``, so temporary arrays stay in the CPU cache."""
    starts = range(0, len(next(iter(block.values()))), rows)
    return reduce(
        merge,
        (
            measure({name: block[name][start : start + rows] for name in block})
            for start in starts
        ),
    )


class Blocks:
    """The rows of ``df`` split into bounded-size blocks, each converted to arrays by ``prepare``.

    Use as a context manager to cache the blocks; lost blocks are recomputed from lineage. Rows are sorted by
    the ``key`` columns within each partition, which makes floating-point sums deterministic. ``tasks``
    caps the parallelism for small inputs.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str] = (),
        prepare: Callable[[pa.Table], Arrays] = to_arrays,
        tasks: int | None = None,
    ):
        input_df = repartition_small_input(df, *key, tasks=tasks)
        self._hold(
            df.sparkSession,
            _map_blocks(
                input_df.sortWithinPartitions(*key) if key else input_df, prepare
            ),
        )

    def _hold(self, spark: SparkSession, blocks: RDD) -> None:
        self.spark, self._blocks = spark, blocks
        self._superseded: list[RDD] = []
        self._updates = 0

    def __enter__(self) -> Self:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_: object) -> None:
        self._superseded.append(self._blocks)
        self._release()

    def total(
        self,
        measure: Callable[[Arrays], Any],
        merge: Callable[[Any, Any], Any] = add,
        finish: Callable[[Any], Any] | None = None,
    ) -> Any:
        """Apply ``measure`` to each block in one pass and merge in a fixed order. Return None if there are no rows.

        If ``finish`` is given, the final merge also runs on an executor and only ``finish(total)`` is collected.
        """
        result = _tree_aggregate(self._blocks, measure, merge, finish)
        self._release()
        return result

    def per_key(
        self,
        measure: Callable[[Arrays], Iterable[Any]],
        finish: Callable[[int, Any], Any],
        num_keys: int,
        merge: Callable[[Any, Any], Any] = add,
    ) -> list:
        """Aggregate by key in one pass, for totals that are too large to collect.

        ``measure`` yields one partial result per key, starting at key 0. Each key is reduced on an executor, and
        only ``finish(key, total)`` is collected.
        """
        partials = self._blocks.flatMap(lambda block: enumerate(measure(block)))
        totals = partials.reduceByKey(
            merge, min(num_keys, self.spark.sparkContext.defaultParallelism), int
        )
        results = totals.map(lambda item: (item[0], finish(*item))).collectAsMap()
        return [results.get(key) for key in range(num_keys)]

    def expanded(self, expand: Expansion, cells: int = MAX_CHUNK_CELLS) -> Self:
        """Return a view that expands each block's ``values`` in chunks on every pass, without caching them."""
        view = copy.copy(self)
        view._hold(
            self.spark,
            self._blocks.flatMap(partial(iter_expanded_chunks, expand, cells=cells)),
        )
        return view

    def update(self, update_fn: Callable[[Arrays], Arrays]) -> None:
        """Replace each block with ``update_fn(block)``. The update runs lazily as part of the next pass."""
        self._replace(self._blocks.map(update_fn))

    def to_table(
        self, rows: Callable[[Arrays], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Build a DataFrame by applying ``rows`` to each block. Write it out before the blocks are unpersisted."""

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pickle.loads(blob.as_py())
                for batch in batches
                for blob in batch["block"]
            )

        serialized = self._blocks.map(lambda block: (pickle.dumps(rows(block)),))
        return self.spark.createDataFrame(serialized, "block binary").mapInArrow(
            deserialize, schema
        )

    def _replace(self, blocks: RDD) -> None:
        self._superseded.append(self._blocks)
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            get_shared_dir(self.spark)
            self._blocks.checkpoint()

    def _release(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()


class PackedVectors(Blocks):
    """Blocks of a single vector column, ``values``, for wide rows that cost far more to process than to read.

    Small compressed blocks are cached on executor disks, so memory use per pass does not grow with the row count.
    Input with few splits is repartitioned by the ``identity`` columns; without them, Spark sorts the rows for
    round-robin partitioning.
    """

    def __init__(
        self, df: DataFrame, values: ColumnOrName, identity: Sequence[str] = ()
    ):
        self._packed = _map_partitions(
            repartition_small_input(df, *identity).select(
                as_column(values).alias("values")
            ),
            _pack_vectors,
        )
        self._hold(df.sparkSession, self._packed.map(_unpack_vectors))

    def __enter__(self) -> Self:
        # Recreate the mapped RDD: it only reads the cache if it is created after ``persist``.
        self._hold(
            self.spark,
            self._packed.persist(StorageLevel.DISK_ONLY).map(_unpack_vectors),
        )
        return self

    def __exit__(self, *_: object) -> None:
        self._packed.unpersist()
        super().__exit__()

    def summed(
        self, partition_fn: Callable[[Iterable[Arrays]], Iterable[Any]], count: int
    ) -> Blocks:
        """Sum the ``count`` partial results ``partition_fn`` yields per partition into ``(index, total)`` blocks.

        The totals stay on the executors. There is one partition per core, so the number of partial results does not
        grow with the row count. The compressed blocks are distributed round-robin, regardless of input skew.
        """
        cores = self.spark.sparkContext.defaultParallelism
        shuffled = self._packed.mapPartitionsWithIndex(
            lambda i, blocks: enumerate(blocks, i)
        ).partitionBy(cores, int)
        partials = (
            shuffled.values()
            .map(_unpack_vectors)
            .mapPartitions(lambda blocks: enumerate(partition_fn(blocks)))
        )
        return _BlockAggregator(
            self.spark, partials.reduceByKey(add, min(count, cores), int)
        )


class _BlockAggregator(Blocks):
    def __init__(self, spark: SparkSession, totals: RDD):
        self._hold(spark, totals)

    def __enter__(self) -> Self:
        self._blocks.persist(StorageLevel.DISK_ONLY)
        return self


class Shards(Blocks):
    """Blocks that can exchange messages, one per value of the ``shard`` column, from 0 to ``count`` - 1.

    Intended for models whose weights are also sharded. Each shard must be non-empty and fit in a single task.
    """

    def __init__(
        self,
        df: DataFrame,
        shard: str,
        count: int,
        prepare: Callable[[pa.Table], Arrays],
    ):
        sharded = df.repartitionById(count, shard)
        self._hold(
            df.sparkSession,
            _map_partitions(
                sharded, lambda batches: [prepare(pa.Table.from_batches(batches))]
            ),
        )

    def exchange(
        self,
        send: Callable[[Arrays], Iterable[tuple]],
        receive: Callable[[Arrays, dict], Arrays],
    ) -> None:
        """Update the blocks lazily, like ``update``, with message passing between shards.

        ``send`` yields ``(recipient, message)`` pairs. ``receive`` gets a block and its messages, keyed by sender in
        ascending order.
        """

        def emit_messages(sender: int, blocks: Iterable[Arrays]) -> Iterator[tuple]:
            return (
                (recipient, (sender, message))
                for block in blocks
                for recipient, message in send(block)
            )

        def apply_messages(pair: tuple) -> Arrays:
            block, messages = pair
            return receive(block, dict(sorted(messages, key=lambda item: item[0])))

        shuffled = self._blocks.mapPartitionsWithIndex(emit_messages).partitionBy(
            self._blocks.getNumPartitions(), int
        )
        self._replace(self._blocks.zip(shuffled.values().glom()).map(apply_messages))


def aggregate_single_pass(
    df: DataFrame,
    measure: Callable[[Arrays], Any],
    merge: Callable[[Any, Any], Any] = add,
) -> Any:
    """Aggregate like ``Blocks.total``, but apply ``measure`` during the scan, for input that is read only once."""
    return _tree_aggregate(
        _map_blocks(df, lambda table: measure(to_arrays(table))),
        lambda result: result,
        merge,
    )


def aggregate_streaming(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Any]],
    merge: Callable[[Any, Any], Any] = add,
) -> Any:
    """Apply ``func`` to each partition and merge the results it yields.

    Like ``aggregate_single_pass``, but ``func`` can keep state across the batches of a partition.
    """
    return _tree_aggregate(_map_partitions(df, func), lambda result: result, merge)


def _map_blocks(df: DataFrame, func: Callable[[pa.Table], Any]) -> RDD:
    return _map_partitions(df, lambda batches: map(func, _coalesce_batches(batches)))


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable[Any]]
) -> RDD:
    def serialize_results(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.record_batch({"block": [cloudpickle.dumps(result)]})

    return df.mapInArrow(serialize_results, "block binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )


def _tree_aggregate(
    blocks: RDD, measure: Callable, merge: Callable, finish: Callable | None = None
) -> Any:
    freeze = blocks.context._conf.get(GC_FREEZE_CONFIG_KEY) == "true"
    partials = blocks.mapPartitionsWithIndex(
        partial(_aggregate_partition, measure, merge, freeze)
    )
    num_partitions = blocks.getNumPartitions()
    while num_partitions > (1 if finish else MAX_COLLECTED_PARTS):
        num_partitions = math.ceil(num_partitions / FAN_IN)
        grouped = partials.keyBy(lambda item: item[0] // FAN_IN).groupByKey(
            num_partitions, int
        )
        partials = grouped.map(
            lambda group: (group[0], _merge_in_order(merge, group[1]))
        )
    return _merge_in_order(
        merge, (partials.mapValues(finish) if finish else partials).collect()
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows = num_rows + batch.num_rows
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= BLOCK_ROWS or num_bytes >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _pack_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        vectors = to_numpy(batch["values"])
        rows_per_block = max(MIN_PACKED_ROWS, PACKED_CELLS // max(1, vectors.shape[1]))
        for start in range(0, len(vectors), rows_per_block):
            block = vectors[start : start + rows_per_block]
            yield block.shape, pack_columns({"values": block.ravel()})


def _unpack_vectors(packed: tuple) -> Arrays:
    shape, blob = packed
    return {
        "values": unpack_columns(pa.scalar(blob, pa.binary()))["values"].reshape(shape)
    }


def _aggregate_partition(
    measure: Callable,
    merge: Callable,
    freeze: bool,
    index: int,
    blocks: Iterable[Arrays],
) -> Iterator[tuple]:
    if freeze and not gc.get_freeze_count():
        gc.freeze()
    partials = map(measure, blocks)
    first = next(partials, None)
    if first is not None:
        yield index, reduce(merge, partials, first)


def _merge_in_order(merge: Callable, indexed_partials: Iterable[tuple]) -> Any:
    partials = [
        result for _, result in sorted(indexed_partials, key=lambda item: item[0])
    ]
    return reduce(merge, partials) if partials else None
