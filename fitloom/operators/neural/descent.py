"""Optimisers that update weights from gradients aggregated across the cluster."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np

# Maps weights to the mean loss over all rows and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
EPSILON = 1e-8


@dataclass(frozen=True)
class Adam:
    """Weights and optimiser state for Adam with bias correction (Kingma and Ba, 2015)."""

    weights: np.ndarray
    first_moment: np.ndarray
    second_moment: np.ndarray
    steps: int

    @classmethod
    def start(cls, weights: np.ndarray) -> Self:
        return cls(weights, np.zeros_like(weights), np.zeros_like(weights), 0)

    def stepped(self, gradient: np.ndarray, learning_rate: float) -> Self:
        steps = self.steps + 1
        first_moment = ADAM_BETA1 * self.first_moment + (1 - ADAM_BETA1) * gradient
        second_moment = ADAM_BETA2 * self.second_moment + (1 - ADAM_BETA2) * gradient**2
        update = (
            first_moment
            / (1 - ADAM_BETA1**steps)
            / (np.sqrt(second_moment / (1 - ADAM_BETA2**steps)) + EPSILON)
        )
        return type(self)(
            self.weights - learning_rate * update, first_moment, second_moment, steps
        )


class PlainDescent(Adam):
    """Plain gradient descent, using the same state fields as ``Adam``."""

    def stepped(self, gradient: np.ndarray, learning_rate: float) -> Self:
        return replace(
            self, weights=self.weights - learning_rate * gradient, steps=self.steps + 1
        )


class DescentStep(NamedTuple):
    rate: float
    weights: np.ndarray
    loss: float
    next_weights: np.ndarray
    next_loss: float


def gradient_descent(
    objective: Objective,
    start: np.ndarray,
    rates: Iterable[float],
    stop_below: float = 0.0,
) -> list[DescentStep]:
    """Take one gradient descent step per learning rate in ``rates``.

    If a step starts with a loss below ``stop_below``, record it without updating the weights and stop early.
    """
    steps, weights = [], start
    loss, gradient = objective(weights)
    for rate in rates:
        if loss < stop_below:
            return [*steps, DescentStep(rate, weights, loss, weights, loss)]
        next_weights = weights - rate * gradient
        next_loss, gradient = objective(next_weights)
        steps.append(DescentStep(rate, weights, loss, next_weights, next_loss))
        weights, loss = next_weights, next_loss
    return steps


def search_learning_rate(
    objective: Objective,
    start: np.ndarray,
    min_rate: float = 0.001,
    max_rate: float = 1.0,
    num_steps: int = 100,
) -> tuple[float, list[DescentStep]]:
    """Run a learning rate range test, taking successive steps at increasing log-spaced rates.

    Return the rate with the largest loss reduction (the first, if tied) and all the steps.
    """
    steps = gradient_descent(
        objective,
        start,
        [
            min_rate * (max_rate / min_rate) ** (i / (num_steps - 1))
            for i in range(num_steps)
        ],
    )
    return max(steps, key=lambda step: step.loss - step.next_loss).rate, steps
