"""Feed-forward regression networks in which every layer, the last included, passes through ReLU."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from fitloom.functions.columns import ColumnOrName, is_finite, vector
from fitloom.functions.randomness import DEFAULT_SEED
from fitloom.operators.errors import FitError
from fitloom.operators.neural.descent import Objective, DescentStep, gradient_descent
from fitloom.plans.arrays import Arrays, numpy_udf
from fitloom.plans.blocks import Blocks

NEW_CELLS_PER_PASS = 16_384
MIN_BIN_SPLITS = 16

Result = TypeVar("Result")


@dataclass(frozen=True)
class DenseNetwork:
    """Each layer is a matrix with a row per unit: its weights, then its bias. The last layer has one unit."""

    layers: Sequence[np.ndarray]

    @classmethod
    def random(
        cls,
        inputs: int,
        hidden: Sequence[int],
        output_bias: float,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """A start for training (He et al. 2015). Its output is ``output_bias``, which must be positive to learn."""
        random = np.random.default_rng(seed)
        sizes = [inputs, *hidden]
        layers = [
            random.normal(0, (2 / (below + 1)) ** 0.5, (units, below + 1))
            for below, units in pairwise(sizes)
        ]
        return cls([*layers, np.r_[np.zeros(sizes[-1]), output_bias][None]])

    @property
    def parameters(self) -> np.ndarray:
        """All layers' entries in one vector, which ends with the output bias."""
        return np.concatenate([np.ravel(layer) for layer in self.layers])

    def with_parameters(self, parameters: np.ndarray) -> Self:
        parts = np.split(
            parameters, np.cumsum([np.size(layer) for layer in self.layers])[:-1]
        )
        return type(self)(
            [
                part.reshape(np.shape(layer))
                for part, layer in zip(parts, self.layers, strict=True)
            ]
        )

    def with_output_bias(self, bias: float) -> Self:
        return self.with_parameters(np.r_[self.parameters[:-1], bias])

    def on_raw_inputs(self, mean: np.ndarray, deviation: np.ndarray) -> Self:
        """The network that gives for raw inputs what this one gives for their z-scores."""
        weights = self.layers[0][:, :-1] / deviation
        biases = self.layers[0][:, -1]
        return type(self)(
            [np.column_stack([weights, biases - weights @ mean]), *self.layers[1:]]
        )

    def losses(self, batch: Arrays) -> np.ndarray:
        """The squared error of each example of ``inputs`` and ``target``."""
        return (
            _compute_activations(self.layers, batch["inputs"])[-1][:, 0]
            - batch["target"]
        ) ** 2

    def gradient(self, batch: Arrays) -> np.ndarray:
        return squared_error_gradient(self.layers, batch)[2]

    def predict(self, inputs: ColumnOrName) -> Column:
        """The prediction for finite vectors by matrix products, for networks too large for ``output``."""
        return numpy_udf(
            lambda rows: _compute_activations(self.layers, rows)[-1][:, 0], "double"
        )(inputs)

    def output(self, inputs: Sequence[str]) -> Column:
        """The prediction as a built-in expression; null unless the inputs are finite."""
        return when(is_finite(*inputs), _relu(self.pre_activation(inputs)))

    def pre_activation(self, inputs: Sequence[str]) -> Column:
        """The output before its ReLU."""
        values = [col(name) for name in inputs]
        for layer in self.layers:
            sums = [
                sum(
                    float(weight) * value
                    for weight, value in zip(weights, values, strict=True)
                )
                + float(bias)
                for *weights, bias in layer
            ]
            values = [_relu(total) for total in sums]
        return sums[0]


def fit_dense(
    df: DataFrame,
    inputs: Sequence[str],
    target: str,
    network: DenseNetwork,
    rate: float,
    epochs: int,
    trainable: np.ndarray | bool = True,
    stop_below: float = 0.0,
) -> tuple[DenseNetwork, list[DescentStep]]:
    """Gradient descent on the mean squared error, one pass per epoch. ``trainable`` masks the parameters."""
    rows = df.filter(is_finite(*inputs, target)).select(
        vector(inputs).alias("inputs"), col(target).alias("target")
    )
    with Blocks(rows) as blocks:

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            totals = blocks.total(
                partial(
                    squared_error_gradient, network.with_parameters(parameters).layers
                )
            )
            if totals is None:
                raise FitError("there are no training rows")
            n, loss, gradient = totals
            return loss / n, gradient / n * trainable

        steps = gradient_descent(
            objective, network.parameters, [rate] * epochs, stop_below
        )
    return network.with_parameters(steps[-1].next_weights), steps


def squared_error_gradient(layers: Sequence[np.ndarray], block: Arrays) -> tuple:
    """A block's rows, summed squared error and its gradient. ReLU has slope 0 at 0."""
    values = _compute_activations(layers, block["inputs"])
    errors = values[-1] - block["target"][:, None]
    slopes, gradients = 2 * errors, []
    for layer in reversed(layers):
        slopes = slopes * (values.pop() > 0)
        gradients.insert(
            0, np.column_stack([slopes.T @ values[-1], slopes.sum(axis=0)]).ravel()
        )
        slopes = slopes @ layer[:, :-1]
    return len(errors), (errors**2).sum(), np.concatenate(gradients)


def tune_output_bias(
    df: DataFrame,
    inputs: Sequence[str],
    target: str,
    network: DenseNetwork,
    procedure: Callable[[Objective], Result],
) -> Result | None:
    """Run ``procedure`` on the exact mean squared error as a function of the output bias; None without rows.

    With all else frozen, a row contributes one quadratic while its output is switched on and a constant while it
    is off. A pass sums both in cells of the pre-activation. The procedure is rehearsed on those sums, the cells
    that its biases would switch only in part are divided, and this repeats until there are none. A hundred
    epochs thus cost a few passes instead of a hundred.
    """
    unbiased = network.with_output_bias(0.0).pre_activation(inputs).alias("z")
    with Blocks(
        df.filter(is_finite(*inputs, target)).select(unbiased, col(target).alias("y"))
    ) as blocks:
        edges = np.empty(0)
        while (
            cells := blocks.total(partial(_compute_bin_stats, edges), _merge_bin_stats)
        ) is not None:
            torn: set[tuple[float, float]] = set()
            result = procedure(partial(_compute_binned_loss, *cells, torn))
            if not torn:
                return result
            parts = max(MIN_BIN_SPLITS, NEW_CELLS_PER_PASS // len(torn))
            edges = np.union1d(
                edges, [np.linspace(low, high, parts) for low, high in torn]
            )
    return None


def _compute_activations(
    layers: Sequence[np.ndarray], inputs: np.ndarray
) -> list[np.ndarray]:
    values = [inputs]
    for layer in layers:
        values.append(np.maximum(values[-1] @ layer[:, :-1].T + layer[:, -1], 0))
    return values


def _compute_binned_loss(
    bounds: np.ndarray, sums: np.ndarray, torn: set, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """The loss and its slope. A cell that is partly switched on is interpolated, and noted in ``torn``."""
    (bias,), low, high = weights, bounds[0], -bounds[1]
    share_on = (high + bias > 0).astype(float)
    for cell in np.flatnonzero((low + bias <= 0) & (high + bias > 0)):
        share_on[cell] = (high[cell] + bias) / (high[cell] - low[cell])
        torn.add((low[cell], high[cell]))
    (rows, errors, squared_errors), n = sums[:3] @ share_on, sums[0].sum()
    loss = squared_errors + bias * (2 * errors + bias * rows) + sums[3] @ (1 - share_on)
    return max(loss, 0.0) / n, np.array([2 * (errors + bias * rows) / n])


def _compute_bin_stats(
    edges: np.ndarray, block: Arrays
) -> tuple[np.ndarray, np.ndarray]:
    """Per cell, its least and negated greatest pre-activation, and the sums that the loss is made of."""
    z = block["z"]
    y = block["y"]
    cells = len(edges) + 1
    cell = edges.searchsorted(z, "right")
    bounds = np.full((2, cells), np.inf)
    np.minimum.at(bounds[0], cell, z)
    np.minimum.at(bounds[1], cell, -z)
    return bounds, np.array(
        [np.bincount(cell, terms, cells) for terms in (None, z - y, (z - y) ** 2, y**2)]
    )


def _merge_bin_stats(left: tuple, right: tuple) -> tuple:
    return np.minimum(left[0], right[0]), left[1] + right[1]


def _relu(value: Column) -> Column:
    return greatest(value, lit(0.0))
