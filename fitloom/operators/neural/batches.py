"""Distributed mini-batch training with local SGD: many steps per task, with periodic weight averaging (Stich 2019).

Examples are hash-partitioned by ID into shards ("lanes") once and cached. In each round, every lane starts from the
same optimiser state, streams its examples in that epoch's order and takes one step per batch. The lane states are then
averaged, weighted by example count. A single scan therefore covers thousands of steps, with no per-epoch Spark shuffle.

Lane assignment and ordering are derived from the IDs, so input partitioning and task retries do not affect the result.
With a single lane, the batches match those from ``sampling.with_batches`` exactly.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, astuple, dataclass
from functools import partial
from typing import NamedTuple, Protocol, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from fitloom.functions.randomness import DEFAULT_SEED, Seed, random_long
from fitloom.operators.errors import FitError
from fitloom.operators.neural.descent import Adam, PlainDescent
from fitloom.operators.sampling import epoch_shuffle_key
from fitloom.plans.arrays import Arrays, group_sorted_batches, to_arrays
from fitloom.plans.blocks import aggregate_streaming
from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.outputs import OutputFolder

OPTIMIZERS = {"adam": Adam, "plain": PlainDescent}
MIN_LANES = 8
LANE_ROWS = 4_000_000
CHECKPOINTS_TABLE = "checkpoints"
LOG_SCHEMA = "epoch int, steps bigint, train_loss double, held_out_loss double"
CHECKPOINT_SCHEMA = (
    "weights array<double>, first_moment array<double>, second_moment array<double>, steps bigint, "
    f"log array<struct<{LOG_SCHEMA}>>"
)


class Network(Protocol):
    """The model interface required by the trainer. A batch holds one array per input column."""

    @property
    def parameters(self) -> np.ndarray: ...

    def with_parameters(self, parameters: np.ndarray) -> Self: ...

    def losses(self, batch: Arrays) -> np.ndarray:
        """Return the loss for each example."""

    def gradient(self, batch: Arrays) -> np.ndarray:
        """Return the gradient of the summed loss."""


Model = TypeVar("Model", bound=Network)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch training.

    ``optimizer`` minimises the mean loss of each batch. The learning ``rate`` is multiplied by ``decay`` every epoch.
    More ``lanes`` use more cores, but each takes fewer steps; the default is derived from the number of examples.
    Lanes drift apart between averaging steps, which a higher ``rounds_per_epoch`` limits. If ``shuffle`` is false,
    examples are ordered by ID.
    """

    rate: float
    batch_size: int = 32
    optimizer: str = "adam"
    decay: float = 1.0
    lanes: int | None = None
    rounds_per_epoch: int = 1
    shuffle: bool = True
    seed: Seed = DEFAULT_SEED


def choose_lane_count(examples: int) -> int:
    return max(MIN_LANES, math.ceil(examples / LANE_ROWS))


class EpochMetrics(NamedTuple):
    """The step count and exact mean losses at the start of an epoch."""

    epoch: int
    steps: int
    train_loss: float
    held_out_loss: float | None


class EpochResult(NamedTuple):
    """An epoch's final optimiser state, training row count, batch count across all lanes and initial mean losses."""

    state: Adam
    rows: int
    batches: int
    train_loss: float
    held_out_loss: float | None


class BatchTrainer:
    """Context manager that trains networks on one cached copy of ``examples``. ``id_col`` must be unique.

    Examples where ``held_out`` is true are evaluated but never trained on.
    """

    def __init__(
        self,
        examples: DataFrame,
        id_col: str,
        plan: TrainingConfig,
        held_out: Column | None = None,
    ):
        n_lanes = plan.lanes or choose_lane_count(examples.count())
        lane_id = pmod(
            random_long(id_col, seed=f"{plan.seed}:lanes"), lit(n_lanes)
        ).cast("int")
        assigned_df = examples.withColumns(
            {"_lane": lane_id, "_held_out": lit(held_out).eqNullSafe(True)}
        )
        self._examples = assigned_df.repartitionById(n_lanes, "_lane")
        self._row_id, self._plan = id_col, plan

    def __enter__(self) -> Self:
        self._examples.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._examples.unpersist()

    def train(
        self,
        network: Model,
        epochs: int,
        trainable: np.ndarray | bool = True,
        folder: OutputFolder | None = None,
    ) -> tuple[Model, list[EpochMetrics]]:
        """Train up to a total of ``epochs`` and return the network and metrics log. ``trainable`` masks the parameters.

        If ``folder`` is given, each epoch checkpoints the optimiser state and log there as one table version, and
        training resumes from the latest checkpoint. A resumed run gives the same result as an uninterrupted one.
        """
        state, log = self._resume(network, folder)
        for epoch in range(len(log), epochs):
            result = self.run_epoch(network, state, epoch, trainable)
            log.append(
                EpochMetrics(
                    epoch, state.steps, result.train_loss, result.held_out_loss
                )
            )
            state = result.state
            if folder:
                folder.write(
                    CHECKPOINTS_TABLE,
                    create_small_dataframe(
                        folder.spark, [asdict(state) | {"log": log}], CHECKPOINT_SCHEMA
                    ),
                )
        return network.with_parameters(state.weights), log

    def start(self, network: Network) -> Adam:
        """Return the initial optimiser state."""
        return OPTIMIZERS[self._plan.optimizer].start(network.parameters)

    def run_epoch(
        self,
        network: Network,
        state: Adam,
        epoch: int,
        trainable: np.ndarray | bool = True,
    ) -> EpochResult:
        """Run one pass over the examples in the order for ``epoch``, starting from ``state``."""
        eval_network = network.with_parameters(state.weights)
        loss_stats = np.zeros((2, 2))
        n_batches = 0
        for round_index in range(self._plan.rounds_per_epoch):
            train_fn = partial(
                _train_lanes, eval_network, state, self._plan, epoch, trainable
            )
            if totals := aggregate_streaming(
                self._in_order(epoch, round_index), train_fn
            ):
                state = _average_optimizer_states(state, *totals[:2])
                loss_stats = loss_stats + totals[1]
                n_batches = n_batches + totals[2]
        counts, loss_sums = loss_stats
        if not counts[0]:
            raise FitError("there are no training rows")
        if not np.isfinite(state.weights).all():
            raise FitError("the weights diverged; lower the rate")
        return EpochResult(
            state,
            int(counts[0]),
            n_batches,
            *(float(loss / n) if n else None for loss, n in zip(loss_sums, counts)),
        )

    def _in_order(self, epoch: int, round_index: int) -> DataFrame:
        """Return one round's examples in training order.

        Each task holds a single lane, so the first sort key alone resolves nearly every comparison.
        """
        plan = self._plan
        shuffle_key = epoch_shuffle_key(lit(epoch), self._row_id, plan.seed)
        round_df = self._examples.filter(
            pmod(shuffle_key, lit(plan.rounds_per_epoch)) == round_index
        )
        return round_df.sortWithinPartitions(
            *[shuffle_key] * plan.shuffle, self._row_id
        ).drop(self._row_id)

    def _resume(
        self, network: Network, folder: OutputFolder | None
    ) -> tuple[Adam, list[EpochMetrics]]:
        optimizer_cls = OPTIMIZERS[self._plan.optimizer]
        if not (folder and folder.versions(CHECKPOINTS_TABLE)):
            return self.start(network), []
        *vectors, steps, log = folder.read(CHECKPOINTS_TABLE).first()
        if len(vectors[0]) != len(network.parameters):
            raise ValueError(
                f"the checkpoints in {folder.path} are those of a network of another size"
            )
        return optimizer_cls(*map(np.array, vectors), steps), [
            EpochMetrics(*entry) for entry in log
        ]


def _train_lanes(
    network: Network,
    start: Adam,
    plan: TrainingConfig,
    epoch: int,
    trainable: np.ndarray | bool,
    arriving: Iterable[pa.RecordBatch],
) -> Iterator[tuple]:
    """Train each lane from ``start`` and yield its state deltas, loss statistics and step count.

    The deltas are weighted by the lane's training row count. The loss statistics are the row counts and summed
    losses of ``network``, split into training and held-out examples.
    """
    learning_rate = plan.rate * plan.decay**epoch

    def evaluate_and_drop_held_out(block: Arrays) -> Arrays:
        held_out = block.pop("_held_out")
        loss_stats[:] += [
            np.bincount(held_out, weights, 2)
            for weights in (None, network.losses(block))
        ]
        return {name: values[~held_out] for name, values in block.items()}

    for _, lane_batches in group_sorted_batches(arriving, "_lane"):
        state, loss_stats = start, np.zeros((2, 2))
        for batch in _rebatch(
            map(evaluate_and_drop_held_out, map(to_arrays, lane_batches)),
            plan.batch_size,
        ):
            gradient = network.with_parameters(state.weights).gradient(batch)
            state = state.stepped(
                gradient / len(batch["_lane"]) * trainable, learning_rate
            )
        weighted_deltas = [
            loss_stats[0, 0] * (new - old)
            for old, new in zip(astuple(start), astuple(state))
        ]
        yield weighted_deltas, loss_stats, state.steps - start.steps


def _average_optimizer_states(
    start: Adam, weighted_deltas: list, loss_stats: np.ndarray
) -> Adam:
    *vectors, second_moment, steps = (
        old + delta / max(loss_stats[0, 0], 1)
        for old, delta in zip(astuple(start), weighted_deltas)
    )
    # If a second moment decays to zero over a long round, its delta cancels it and rounding can make it negative.
    return type(start)(*vectors, np.maximum(second_moment, 0), round(steps))


def _rebatch(blocks: Iterable[Arrays], size: int) -> Iterator[Arrays]:
    """Regroup variable-sized blocks into batches of ``size`` rows. Only the last batch may be smaller."""
    remainder: Arrays = {}
    for block in blocks:
        rows = {
            name: np.concatenate([remainder[name], block[name]]) for name in remainder
        } or block
        n_batched = len(rows["_lane"]) // size * size
        for offset in range(0, n_batched, size):
            yield {
                name: values[offset : offset + size] for name, values in rows.items()
            }
        remainder = {
            name: values[n_batched:]
            for name, values in rows.items()
            if n_batched < len(values)
        }
    if remainder:
        yield remainder
