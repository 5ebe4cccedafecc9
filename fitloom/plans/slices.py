"""Solver vectors with one entry per feature, stored alongside cached blocks of sparse rows.

Large vectors are partitioned into slices that stay on the executors. On each pass, every data partition receives the
entries for the features it contains and sends partial sums back to their slices. Only inner products reach the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, nullcontext
from functools import partial, reduce
from itertools import chain, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, CPickleSerializer, StorageLevel
from pyspark.sql import DataFrame

from fitloom.plans.arrays import Arrays
from fitloom.plans.blocks import Blocks
from fitloom.plans.lineage import stage_table

# Vectors stay on the driver only while the feature count times the partition count is within this limit.
LOCAL_FEATURES = 2**18
MIN_SLICE, MAX_SLICE = 2**15, 2**18
MAX_SLICE_SHUFFLE_SIZE = 2**22

# Takes ``point`` at a block's sorted ``positions`` and the block; returns a loss and rows of sums at those positions.
LossFunction = Callable[[np.ndarray, Arrays], tuple[float, np.ndarray]]


class LocalVectors:
    """Small vectors held as a single slice on the driver, with the same interface as ``DistributedVectors``."""

    def __init__(self, rows: Blocks, width: int):
        self._rows = rows
        self._slice = {"positions": np.arange(width)}

    def update(self, update_fn: Callable[[Arrays], Arrays]) -> None:
        self._slice = _apply_updates([update_fn], self._slice)

    def total(self, measure: Callable[[Arrays], Any]) -> Any:
        return measure(self._slice)

    def sweep(self, measure: LossFunction, count: int) -> None:
        point = self._slice["point"]
        total = self._rows.total(
            lambda block: _Sums.of(measure, point, block["positions"], block),
            _Sums.plus,
        )
        self._slice |= {
            "loss": total.loss,
            "sums": total.spelled_out().sums.reshape(count, -1),
        }

    def to_table(
        self, rows: Callable[[Arrays], pa.RecordBatch], schema: str
    ) -> DataFrame:
        return self._rows.spark.createDataFrame(pa.table(rows(self._slice)), schema)


class DistributedVectors(Blocks):
    """Named vectors stored in cached slices that initially hold only ``positions``. Use as a context manager."""

    def __init__(self, rows: Blocks, width: int):
        self._rows, self._changes = rows._blocks, []
        self._wanted = _disable_batching(
            self._rows.mapPartitions(_collect_required_positions)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        partition_sizes = (
            self._wanted.glom()
            .map(lambda items: (len(items), len(items[0]) if items else 0))
            .collect()
        )
        self._block_counts, feature_counts = zip(*partition_sizes)
        target_parallelism = min(
            rows.spark.sparkContext.defaultParallelism, width / MIN_SLICE
        )
        num_slices = math.ceil(
            max(
                width / MAX_SLICE,
                sum(feature_counts) / MAX_SLICE_SHUFFLE_SIZE,
                target_parallelism,
            )
        )
        self._size = size = math.ceil(width / num_slices)
        requests = self._wanted.mapPartitionsWithIndex(
            partial(_emit_position_requests, size)
        )
        slices = requests.partitionBy(
            math.ceil(width / size), int
        ).mapPartitionsWithIndex(partial(_slice, size, width))
        self._hold(rows.spark, _disable_batching(slices))

    def __exit__(self, *exc_info: object) -> None:
        self._wanted.unpersist()
        super().__exit__(*exc_info)

    def update(self, update_fn: Callable[[Arrays], Arrays]) -> None:
        """Add or replace the vectors that ``update_fn`` returns for each slice. The next ``sweep`` caches them."""
        self._changes = [*self._changes, update_fn]

    def total(self, measure: Callable[[Arrays], Any]) -> Any:
        """Sum ``measure`` over all slices."""
        apply_pending = partial(_apply_updates, self._changes)
        return super().total(lambda part: measure(apply_pending(part)))

    def sweep(self, measure: LossFunction, count: int) -> None:
        """Evaluate ``measure`` at the ``point`` vector in one pass over the rows.

        Each slice receives ``count`` rows of ``sums`` and a partial ``loss``.
        """
        apply_pending = partial(_apply_updates, self._changes)
        slices = self._blocks
        routed = (
            slices.map(apply_pending)
            .mapPartitionsWithIndex(_emit_point_slices)
            .partitionBy(len(self._block_counts), int)
        )
        points = _disable_batching(
            routed.mapPartitionsWithIndex(partial(_assemble_points, self._block_counts))
        )
        sums = (
            self._rows.zip(self._wanted)
            .zip(points)
            .mapPartitionsWithIndex(partial(_emit_partial_sums, measure, self._size))
        )
        messages = _disable_batching(
            sums.partitionBy(slices.getNumPartitions(), int).glom()
        )
        self._replace(
            _disable_batching(
                slices.zip(messages).map(
                    lambda pair: _merge_partial_sums(
                        count, apply_pending(pair[0]), pair[1]
                    )
                )
            )
        )
        self._changes = []

    def to_table(
        self, rows: Callable[[Arrays], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Build a DataFrame by applying ``rows`` to each slice, and stage it so it outlives the cached slices."""
        apply_pending = partial(_apply_updates, self._changes)
        return stage_table(
            super().to_table(lambda part: rows(apply_pending(part)), schema)
        )


Vectors = LocalVectors | DistributedVectors


class SparseBlocks(Blocks):
    """Blocks that list the sorted ``positions`` of the features they contain. The input must not be empty."""

    def __init__(
        self,
        df: DataFrame,
        prepare: Callable[[pa.Table], Arrays],
        tasks: int | None = None,
    ):
        super().__init__(df, prepare=prepare, tasks=tasks)
        self._blocks = _disable_batching(self._blocks)

    def vectors(self, last: int) -> AbstractContextManager[Vectors]:
        """Return a context manager for local or distributed vectors over positions 0 to ``last``, inclusive."""
        if last * self._blocks.getNumPartitions() <= LOCAL_FEATURES:
            return nullcontext(LocalVectors(self, last + 1))
        return DistributedVectors(self, last + 1)


class _Sums(NamedTuple):
    """A loss and rows of per-feature sums, such as its derivatives.

    ``places`` holds the indices of the sums in a vector of length ``width``, or None if the sums are dense.
    """

    loss: float
    sums: np.ndarray
    places: np.ndarray | None
    width: int

    @staticmethod
    def of(
        measure: LossFunction, point: np.ndarray, places: np.ndarray, block: Arrays
    ) -> "_Sums":
        return _Sums(*measure(point[places], block), places, len(point))

    def spelled_out(self) -> "_Sums":
        if self.places is None:
            return self
        sums = np.zeros((len(self.sums), self.width))
        sums[:, self.places] = self.sums
        return self._replace(sums=sums, places=None)

    def plus(self, other: "_Sums") -> "_Sums":
        total = self.spelled_out()
        total.sums[
            :, slice(None) if other.places is None else other.places
        ] += other.sums
        return total._replace(loss=total.loss + other.loss)


def _disable_batching(rdd: RDD) -> RDD:
    """Pickle items individually so ``zip`` pairs them directly instead of reserializing them in batches of 100."""
    return rdd._reserialize(CPickleSerializer())


def _apply_updates(
    changes: Iterable[Callable[[Arrays], Arrays]], part: Arrays
) -> Arrays:
    return reduce(lambda acc, update_fn: acc | update_fn(acc), changes, part)


def _sort_by_sender(mail: Iterable[tuple]) -> list[tuple]:
    return sorted((message for _, message in mail), key=lambda message: message[0])


def _spans(size: int, positions: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each vector slice's ID and its index range within the sorted ``positions``, skipping empty ranges."""
    offsets = positions.searchsorted(
        np.arange(positions[-1] // size + 2) * size
    ).tolist()
    return (
        (slice_id, slice(start, end))
        for slice_id, (start, end) in enumerate(pairwise(offsets))
        if start < end
    )


def _collect_required_positions(blocks: Iterable[Arrays]) -> list[np.ndarray | None]:
    """Return a partition's sorted distinct positions, then None for each remaining block to align with ``zip``."""
    block_positions = [block["positions"] for block in blocks]
    if not block_positions:
        return []
    positions = np.sort(np.concatenate(block_positions))
    return [
        positions[np.r_[True, positions[1:] > positions[:-1]]],
        *[None] * (len(block_positions) - 1),
    ]


def _emit_position_requests(
    size: int, task: int, wanted: Iterable[np.ndarray | None]
) -> Iterator[tuple]:
    for positions in list(wanted)[:1]:
        for slice_id, span in _spans(size, positions):
            yield slice_id, (task, (positions[span] % size).astype(np.int32))


def _slice(
    size: int, width: int, number: int, requests: Iterable[tuple]
) -> list[Arrays]:
    """Build a vector slice. ``readers`` maps each data partition to the offsets it reads within the slice."""
    positions = np.arange(number * size, min((number + 1) * size, width))
    return [{"positions": positions, "readers": dict(_sort_by_sender(requests))}]


def _emit_point_slices(number: int, parts: Iterable[Arrays]) -> Iterator[tuple]:
    return (
        (task, (number, part["point"][offsets]))
        for part in parts
        for task, offsets in part["readers"].items()
    )


def _assemble_points(
    block_counts: tuple[int, ...], task: int, mail: Iterable[tuple]
) -> list[np.ndarray | None]:
    chunks = [chunk for _, chunk in _sort_by_sender(mail)]
    return (
        [np.concatenate(chunks), *[None] * (block_counts[task] - 1)] if chunks else []
    )


def _emit_partial_sums(
    measure: LossFunction, size: int, task: int, zipped: Iterable[tuple]
) -> Iterator[tuple]:
    zipped = iter(zipped)
    if (first := next(zipped, None)) is None:
        return
    (_, positions), point = first
    blocks = (block for (block, _), _ in chain([first], zipped))
    partials = (
        _Sums.of(measure, point, positions.searchsorted(block["positions"]), block)
        for block in blocks
    )
    total = reduce(_Sums.plus, partials).spelled_out()
    for slice_id, span in _spans(size, positions):
        yield slice_id, (task, 0.0 if span.start else total.loss, total.sums[:, span])


def _merge_partial_sums(count: int, part: Arrays, mail: Iterable[tuple]) -> Arrays:
    total_loss = 0.0
    sums = np.zeros((count, len(part["positions"])))
    for task, loss, partial_sums in _sort_by_sender(mail):
        total_loss += loss
        sums[:, part["readers"][task]] += partial_sums
    return part | {"loss": total_loss, "sums": sums}
