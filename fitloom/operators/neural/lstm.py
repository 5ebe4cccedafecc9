"""A single-unit LSTM, with scoring as a native Spark expression and resumable training in one pass per epoch.

The weights are a 4 x 3 matrix with one row per gate, holding the recurrent weight, the input weight and the bias.
The cell state and hidden state both start at 0; the output is the final hidden state.
"""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, exp, inline, lit, struct, tanh

from fitloom.functions.activations import sigmoid
from fitloom.functions.columns import ColumnOrName
from fitloom.operators.neural.descent import Adam
from fitloom.plans.arrays import Arrays, numpy_udf
from fitloom.plans.blocks import Blocks, aggregate_in_chunks
from fitloom.plans.bounded import create_small_dataframe
from fitloom.sources.outputs import OutputFolder

GATES = ("forget", "input", "candidate", "output")
LABEL_THRESHOLD = 0.5
LOG_SCHEMA = (
    "epoch int, step int, stage int, train_loss double, out_0 double, out_1 double"
)
CHECKPOINT_SCHEMA = (
    "weights array<double>, first_moment array<double>, second_moment array<double>, steps int, "
    f"log array<struct<{LOG_SCHEMA}>>"
)
CHECKPOINTS_TABLE = "checkpoints"
PLATEAU_MIN_IMPROVEMENT = 0.01
ROWS_PER_BATCH = 4_000


def lstm_final_state(inputs: ColumnOrName, weights: np.ndarray) -> Column:
    """Return the final cell state (``long``) and hidden state (``short``) for an array of any length, read in order."""

    def step(state: Column, value: Column) -> Column:
        z_forget, z_input, z_candidate, z_output = (
            w_hidden * state["short"] + w_input * value + bias
            for w_hidden, w_input, bias in np.reshape(weights, (4, 3)).tolist()
        )
        cell = state["long"] / (1 + exp(-z_forget)) + tanh(z_candidate) / (
            1 + exp(-z_input)
        )
        return struct(
            cell.alias("long"), (tanh(cell) / (1 + exp(-z_output))).alias("short")
        )

    return aggregate(
        inputs, struct(lit(0.0).alias("long"), lit(0.0).alias("short")), step
    )


def lstm_output(inputs: ColumnOrName, weights: np.ndarray) -> Column:
    """Compute the output for equal-length windows with a vectorised UDF, much faster than ``lstm_final_state``."""
    return numpy_udf(lambda windows: _forward(weights, windows)[0], "double")(inputs)


def squared_error_gradient(weights: np.ndarray, block: Arrays) -> tuple:
    """Return a block's sum of squared errors, its gradient, and the row count and output sum for each class.

    Labels below ``LABEL_THRESHOLD`` are class 0 and the rest are class 1.
    """
    weights = weights.reshape(4, 3)
    labels = block["label"]
    outputs, cache = _forward(weights, block["inputs"])
    errors = outputs - labels
    gradient = np.zeros((4, 3))
    grad_hidden, grad_cell = 2 * errors, 0.0
    for (
        gate_inputs,
        retained_cell,
        forget_gate,
        input_gate,
        candidate,
        output_gate,
        tanh_cell,
    ) in reversed(cache):
        grad_cell = grad_cell + grad_hidden * output_gate * (1 - tanh_cell**2)
        grad_z = np.array(
            [
                grad_cell * retained_cell * (1 - forget_gate),
                grad_cell * candidate * input_gate * (1 - input_gate),
                grad_cell * input_gate * (1 - candidate**2),
                grad_hidden * tanh_cell * output_gate * (1 - output_gate),
            ]
        )
        gradient += grad_z @ gate_inputs.T
        grad_hidden = weights[:, 0] @ grad_z
        grad_cell = grad_cell * forget_gate
    classes = (labels >= LABEL_THRESHOLD).astype(int)
    return (
        errors @ errors,
        gradient.ravel(),
        np.bincount(classes, minlength=2),
        np.bincount(classes, outputs, 2),
    )


class LstmTraining:
    """Full-batch Adam training on examples of ``inputs`` and ``label``, checkpointed to an output folder.

    A checkpoint holds the weights, the optimiser state and the log entries since the previous checkpoint. They are
    written as a single table version, so every epoch is logged exactly once even if a run is interrupted.
    """

    def __init__(
        self,
        folder: OutputFolder,
        start: np.ndarray,
        rate: float = 0.1,
        epochs_per_checkpoint: int = 50,
    ):
        self._folder = folder
        self._start = np.ravel(start).astype(float)
        self._rate = rate
        self._epochs_per_checkpoint = epochs_per_checkpoint

    def train(
        self,
        examples: Blocks,
        total_epochs: int,
        stage: int = 1,
        patience: int | None = None,
    ) -> np.ndarray:
        """Resume from the latest checkpoint, train until ``total_epochs`` is reached, and return the weights.

        If ``patience`` is set, stop early once the loss has improved by less than 1% over that many epochs.
        """
        state, losses = self._resume()
        log_entries = []
        while state.steps < total_epochs and not (
            patience and _has_plateaued(losses, patience)
        ):
            totals = examples.total(
                partial(
                    aggregate_in_chunks,
                    partial(squared_error_gradient, state.weights),
                    ROWS_PER_BATCH,
                )
            )
            if totals is None:
                break
            squared_error_sum, gradient, class_counts, output_sums = totals
            losses.append(float(squared_error_sum / class_counts.sum()))
            mean_outputs = [
                float(total / n) if n else None
                for total, n in zip(output_sums, class_counts, strict=True)
            ]
            log_entries.append(
                (state.steps, state.steps, stage, losses[-1], *mean_outputs)
            )
            state = state.stepped(gradient / class_counts.sum(), self._rate)
            if len(log_entries) == self._epochs_per_checkpoint:
                self._save(state, log_entries)
                log_entries = []
        if log_entries:
            self._save(state, log_entries)
        return state.weights.reshape(4, 3)

    def log(self) -> DataFrame:
        """Return the loss and per-class mean output for each saved epoch, measured before its weight update."""
        if not self._folder.versions(CHECKPOINTS_TABLE):
            return create_small_dataframe(self._folder.spark, [], LOG_SCHEMA)
        return self._folder.read_log(CHECKPOINTS_TABLE, CHECKPOINT_SCHEMA).select(
            inline("log")
        )

    def _resume(self) -> tuple[Adam, list[float]]:
        if not self._folder.versions(CHECKPOINTS_TABLE):
            return Adam.start(self._start), []
        checkpoints = sorted(
            self._folder.read_log(CHECKPOINTS_TABLE, CHECKPOINT_SCHEMA).collect(),
            key=lambda row: row.steps,
        )
        latest = checkpoints[-1]
        state = Adam(
            np.array(latest.weights),
            np.array(latest.first_moment),
            np.array(latest.second_moment),
            latest.steps,
        )
        return state, [
            entry.train_loss for checkpoint in checkpoints for entry in checkpoint.log
        ]

    def _save(self, state: Adam, log_entries: list[tuple]) -> None:
        row = {**asdict(state), "log": log_entries}
        self._folder.write(
            CHECKPOINTS_TABLE,
            create_small_dataframe(self._folder.spark, [row], CHECKPOINT_SCHEMA),
        )


def _forward(
    weights: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, list[tuple]]:
    """Run the forward pass and return the outputs and the per-step values cached for backpropagation."""
    cell = np.zeros(len(windows))
    hidden = np.zeros(len(windows))
    cache = []
    for step_inputs in windows.T:
        gate_inputs = np.array([hidden, step_inputs, np.ones(len(windows))])
        # Computed element-wise because a matrix product may round identical windows differently across batches.
        z = weights[:, :1] * hidden + weights[:, 1:2] * gate_inputs[1] + weights[:, 2:]
        (forget_gate, input_gate, output_gate), candidate = sigmoid(
            z[[0, 1, 3]]
        ), np.tanh(z[2])
        retained_cell = cell * forget_gate
        cell = retained_cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        hidden = tanh_cell * output_gate
        cache.append(
            (
                gate_inputs,
                retained_cell,
                forget_gate,
                input_gate,
                candidate,
                output_gate,
                tanh_cell,
            )
        )
    return hidden, cache


def _has_plateaued(losses: Sequence[float], patience: int) -> bool:
    return len(losses) > patience and max(losses[-patience - 1 :]) < min(losses) * (
        1 + PLATEAU_MIN_IMPROVEMENT
    )
