"""Mini-batch training that checkpoints the weights, optimiser state and exact losses after every epoch.

Each epoch's scan also evaluates the weights it starts from, so exact losses need only one extra scan in total.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from fitloom.operators.neural.batches import BatchTrainer, Model, Network
from fitloom.operators.neural.descent import Adam
from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.outputs import OutputFolder

CHECKPOINTS, LOG = "checkpoints", "training_log"
LOG_COLUMNS = ("epoch", "n", "batches", "loss", "held_out_loss")
JOURNAL_SCHEMA = (
    "epoch int, n bigint, batches bigint, loss double, held_out_loss double, "
    "weights array<double>, first_moment array<double>, second_moment array<double>, steps bigint"
)
NO_EPOCH = -1


@dataclass(frozen=True)
class TrainingJournal:
    """Manages the ``checkpoints`` and ``training_log`` tables. Each save appends one row per new epoch to both.

    Epoch 0 is the untrained network. An interrupted run repeats at most ``epochs_per_save`` epochs when resumed.
    """

    folder: OutputFolder
    epochs_per_save: int = 10

    def train(
        self,
        trainer: BatchTrainer,
        network: Model,
        epochs: int,
        trainable: np.ndarray | bool = True,
    ) -> Model:
        """Resume from the latest checkpoint and return the network after ``epochs`` total epochs.

        The result is the same as that of an uninterrupted run.
        """
        last_saved_epoch, state = self._resume(trainer, network, epochs)
        pending_rows, num_batches = [], 0
        for epoch in (
            range(max(last_saved_epoch, 0), epochs + 1)
            if last_saved_epoch < epochs
            else ()
        ):
            result = trainer.run_epoch(
                network, state, epoch, trainable if epoch < epochs else False
            )
            if epoch > last_saved_epoch:
                metrics = (
                    epoch,
                    result.rows,
                    num_batches,
                    result.train_loss,
                    result.held_out_loss,
                )
                pending_rows.append(
                    dict(zip(LOG_COLUMNS, metrics, strict=True)) | asdict(state)
                )
            if len(pending_rows) == self.epochs_per_save or epoch == epochs:
                self._append(
                    create_small_dataframe(
                        self.folder.spark, pending_rows, JOURNAL_SCHEMA
                    )
                )
                pending_rows = []
            if epoch < epochs:
                state, num_batches = result.state, result.batches
        return network.with_parameters(state.weights)

    def epochs(self) -> DataFrame:
        """Return each saved ``epoch`` with its example count ``n``, ``batches``, and end-of-epoch losses and state."""
        if not self.folder.versions(CHECKPOINTS):
            return create_small_dataframe(self.folder.spark, [], JOURNAL_SCHEMA)
        return self.folder.read_log(CHECKPOINTS, JOURNAL_SCHEMA)

    def _append(self, epochs: DataFrame) -> None:
        self.folder.write(CHECKPOINTS, epochs)
        self.folder.write(LOG, epochs.select(*LOG_COLUMNS).coalesce(1))

    def _resume(
        self, trainer: BatchTrainer, network: Network, epochs: int
    ) -> tuple[int, Adam]:
        """Return the latest saved epoch up to ``epochs`` and its optimiser state.

        Also backfills the log if an interrupted run wrote a checkpoint without its log entries.
        """
        initial_state = trainer.start(network)
        if not (versions := self.folder.versions(CHECKPOINTS)):
            return NO_EPOCH, initial_state
        for version in versions[len(self.folder.versions(LOG)) :]:
            self.folder.write(
                LOG,
                self.folder.read_versions(
                    CHECKPOINTS, [version], JOURNAL_SCHEMA
                ).select(*LOG_COLUMNS),
            )
        latest = (
            self.epochs().filter(col("epoch") <= epochs).orderBy(desc("epoch")).first()
        )
        if latest is None or len(latest.weights) != len(initial_state.weights):
            raise ValueError(
                f"the checkpoints in {self.folder.path} are those of another network"
            )
        state_arrays = map(
            np.array, (latest.weights, latest.first_moment, latest.second_moment)
        )
        return latest.epoch, type(initial_state)(*state_arrays, latest.steps)
