"""An LSTM with configurable input and hidden sizes, whose final hidden state feeds a linear readout layer."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from fitloom.functions.activations import MAX_EXPONENT
from fitloom.functions.columns import ColumnOrName, as_column
from fitloom.functions.randomness import DEFAULT_SEED
from fitloom.operators.neural.lstm import GATES
from fitloom.plans.arrays import Arrays, numpy_udf
from fitloom.plans.blocks import aggregate_in_chunks
from fitloom.sources.weights import read_tensors, build_tensors_table

MODEL_NAME = "lstm_network"
# Limit on examples times hidden units per chunk, so that the states fit in the CPU cache.
MAX_BATCH_CELLS = 2**12
# Sigmoid (s = 1) and tanh (s = 2) can both be written as s / (1 + exp(-s * x)) - (s - 1). This holds s per gate.
GATE_SCALES = np.array([1.0, 1.0, 2.0, 1.0])[:, None, None]


@dataclass(frozen=True)
class LstmNetwork:
    """An LSTM regression network, trained with a ``BatchTrainer``.

    ``gates`` has one matrix per gate and one row per unit, holding the recurrent weights, input weights and bias.
    ``readout`` has one weight per unit followed by a bias. An example's ``inputs`` hold one vector per time step,
    oldest first, and its ``target`` is a scalar.
    """

    gates: np.ndarray
    readout: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, seed: int = DEFAULT_SEED
    ) -> Self:
        """Initialise all weights uniformly within +/- 1 / sqrt(``hidden_size``)."""
        rng = np.random.default_rng(seed)
        bound = hidden_size**-0.5
        shapes = (
            len(GATES),
            hidden_size,
            hidden_size + input_size + 1,
        ), hidden_size + 1
        return cls(*(rng.uniform(-bound, bound, shape) for shape in shapes))

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a network from a table produced by ``to_table``."""
        tensors, _ = read_tensors(table, MODEL_NAME)
        return cls(np.array([tensors[gate] for gate in GATES]), tensors["readout"][0])

    def to_table(self, spark: SparkSession) -> DataFrame:
        return build_tensors_table(
            spark,
            MODEL_NAME,
            dict(zip(GATES, self.gates)) | {"readout": self.readout[None]},
            {},
        )

    @property
    def parameters(self) -> np.ndarray:
        return np.r_[self.gates.ravel(), self.readout]

    def with_parameters(self, parameters: np.ndarray) -> Self:
        return type(self)(
            parameters[: self.gates.size].reshape(self.gates.shape),
            parameters[self.gates.size :],
        )

    def predict(self, inputs: ColumnOrName) -> Column:
        """Predict the output for equal-length sequences, starting from zero cell and hidden states."""
        return numpy_udf(lambda sequences: self._forward(sequences)[0], "double")(
            inputs
        )

    def memory(self, inputs: ColumnOrName) -> Column:
        """Return the hidden state vector after the last time step."""
        return numpy_udf(
            lambda sequences: self._forward(sequences)[1].T, "array<double>"
        )(inputs)

    def read_out(self, hidden_state: ColumnOrName) -> Column:
        """Apply the readout layer to ``hidden_state`` as a native Spark expression."""
        *weights, bias = self.readout.tolist()
        return (
            sum(
                weight * as_column(hidden_state)[unit]
                for unit, weight in enumerate(weights)
            )
            + bias
        )

    def losses(self, batch: Arrays) -> np.ndarray:
        """Return the per-example squared error."""
        return (self._forward(batch["inputs"])[0] - batch["target"]) ** 2

    def gradient(self, batch: Arrays) -> np.ndarray:
        """Compute the gradient of the sum of squared errors by backpropagation through time."""
        return aggregate_in_chunks(self._gradient, self._rows_at_once, batch)

    @property
    def _rows_at_once(self) -> int:
        return max(1, MAX_BATCH_CELLS // self.gates.shape[1])

    def _gradient(self, batch: Arrays) -> np.ndarray:
        gate_inputs, gates, cell_states, tanh_cells = self._trace(batch["inputs"])
        hidden_size, (forget_gate, input_gate, candidate, output_gate) = (
            self.gates.shape[1],
            gates.swapaxes(0, 1),
        )
        final_hidden = gate_inputs[-1, :hidden_size]
        grad_outputs = 2 * (
            self.readout[:-1] @ final_hidden + self.readout[-1] - batch["target"]
        )

        # Derivative of the cell or hidden state with respect to each gate's pre-activation z, for all steps at once.
        grad_z = 1 - gates
        cell_update = input_gate * candidate
        factors = (
            forget_gate * cell_states[:-1],
            cell_update,
            cell_update + input_gate,
            gate_inputs[1:, :hidden_size],
        )
        for grad_gate, factor in zip(grad_z.swapaxes(0, 1), factors):
            grad_gate *= factor
        recurrent_weights = self.gates[:, :, :hidden_size].reshape(-1, hidden_size).T
        dh_dc = output_gate * (1 - tanh_cells**2)
        grad_z_flat = grad_z.reshape(len(gates), -1, len(grad_outputs))
        grad_hidden = self.readout[:-1, None] * grad_outputs
        grad_cell = 0.0
        for step in reversed(range(len(gates))):
            grad_cell = grad_cell + grad_hidden * dh_dc[step]
            grad_z[step, :3] *= grad_cell
            grad_z[step, 3] *= grad_hidden
            if step:
                grad_hidden = recurrent_weights @ grad_z_flat[step]
                grad_cell = grad_cell * forget_gate[step]
        grad_weights = (grad_z_flat @ gate_inputs[:-1].swapaxes(1, 2)).sum(axis=0)
        return np.concatenate(
            [
                grad_weights.ravel(),
                final_hidden @ grad_outputs,
                grad_outputs.sum(keepdims=True),
            ]
        )

    def _forward(self, sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outputs and the final hidden states, which have one column per example."""
        final_hidden = np.empty((self.gates.shape[1], len(sequences)))
        chunk_size = self._rows_at_once
        for start in range(0, len(sequences), chunk_size):
            final_hidden[:, start : start + chunk_size] = self._trace(
                sequences[start : start + chunk_size]
            )[0][-1, : len(final_hidden)]
        return self.readout[:-1] @ final_hidden + self.readout[-1], final_hidden

    def _trace(self, sequences: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each step's gate inputs, gate activations, previous cell state and tanh of the updated cell state.

        The gate inputs and cell states have one extra entry, holding the final hidden and cell state respectively.
        All arrays have one column per example.
        """
        (batch_size, num_steps, _), (_, hidden_size, fan_in) = (
            sequences.shape,
            self.gates.shape,
        )
        gate_inputs = np.ones((num_steps + 1, fan_in, batch_size))
        cell_states = np.zeros((num_steps + 1, hidden_size, batch_size))
        gate_inputs[0, :hidden_size], gate_inputs[:-1, hidden_size:-1] = (
            0,
            sequences.transpose(1, 2, 0),
        )
        gates = np.empty((num_steps, len(GATES), hidden_size, batch_size))
        tanh_cells = np.empty((num_steps, hidden_size, batch_size))
        scaled_weights = (self.gates * -GATE_SCALES).reshape(-1, fan_in)
        for step, (step_gates, flat_gates) in enumerate(
            zip(gates, gates.reshape(num_steps, -1, batch_size))
        ):
            np.exp(
                np.minimum(
                    scaled_weights.dot(gate_inputs[step]), MAX_EXPONENT, out=flat_gates
                ),
                out=flat_gates,
            )
            forget_gate, input_gate, candidate, output_gate = np.divide(
                GATE_SCALES, step_gates + 1, out=step_gates
            )
            candidate -= 1
            cell = np.add(
                cell_states[step] * forget_gate,
                input_gate * candidate,
                out=cell_states[step + 1],
            )
            np.multiply(
                np.tanh(cell, out=tanh_cells[step]),
                output_gate,
                out=gate_inputs[step + 1, :hidden_size],
            )
        return gate_inputs, gates, cell_states, tanh_cells
