"""Solvers for smooth convex objectives where each evaluation is a distributed pass over the data.

The solvers are vector-free: they work only with inner products, and send each slice the coefficients for updating its
part of the vectors (Chen, Wang and Zhou, 2014).
"""

from collections.abc import Callable
from functools import partial

import numpy as np

from fitloom.operators.errors import FitError
from fitloom.plans.arrays import Arrays
from fitloom.plans.slices import Vectors

HISTORY_SIZE = 10
MAX_PASSES = 500
SUFFICIENT_DECREASE = 1e-4


def minimize(
    vectors: Vectors, evaluate: Callable[[], None], tolerance: float
) -> list[float]:
    """Optimise ``weights`` with L-BFGS, starting from the vector ``point``. Return the objective value at each pass.

    ``evaluate`` must store in each slice its part of the objective ``value`` at ``point``, of the gradient as ``slope``
    and of the positive Hessian diagonal as ``curvature``. Steps are preconditioned by that diagonal, so rare and
    frequent features converge at similar rates. Iteration stops when the next step's predicted decrease is at most
    ``tolerance`` times the objective value.
    """
    vectors.update(_init_history)
    values, value, predicted_decrease = [], 0.0, 0.0
    while not values or predicted_decrease > tolerance * value:
        if len(values) >= MAX_PASSES:
            raise FitError(f"the weights did not settle in {MAX_PASSES} passes")
        evaluate()
        trial_value, sy, yy = vectors.total(_inner_products)
        if (
            not values
            or trial_value <= value - SUFFICIENT_DECREASE * predicted_decrease
        ):
            history_indices = np.flatnonzero(sy.diagonal() > 0)[-HISTORY_SIZE:]
            s_coeffs, y_coeffs = _two_loop_recursion(sy, yy, history_indices)
            value = trial_value
            predicted_decrease = s_coeffs @ sy[:, -1] + y_coeffs @ yy[:, -1]
            vectors.update(partial(_take_step, history_indices, s_coeffs, y_coeffs))
        else:
            # Backtrack to the minimum of the quadratic that interpolates both values and the initial slope.
            shrink_factor = np.fmax(
                predicted_decrease / 2 / (trial_value - value + predicted_decrease),
                0.05,
            )
            predicted_decrease *= shrink_factor
            vectors.update(partial(_backtrack, shrink_factor))
        values.append(trial_value)
    return values


def conjugate_gradients(
    vectors: Vectors, multiply: Callable[[], None], tolerance: float
) -> None:
    """Solve a positive definite system whose right-hand side is the vector ``residual``, storing it as ``solution``.

    ``tolerance`` is relative to the norm of the right-hand side. ``multiply`` must store in each slice its part of the
    system matrix times ``direction``, as ``image``.
    """
    vectors.update(
        lambda part: {
            "solution": np.zeros_like(part["residual"]),
            "direction": part["residual"],
        }
    )
    initial_sq_norm = sq_norm = vectors.total(_squared_residual)
    for _ in range(MAX_PASSES):
        if not np.isfinite(sq_norm):
            raise FitError("the values are too large to be squared")
        if sq_norm <= tolerance**2 * initial_sq_norm:
            return
        multiply()
        vectors.update(
            partial(
                _update_solution,
                sq_norm / vectors.total(lambda part: part["direction"] @ part["image"]),
            )
        )
        prev_sq_norm = sq_norm
        sq_norm = vectors.total(_squared_residual)
        vectors.update(partial(_update_direction, sq_norm / prev_sq_norm))
    raise FitError(f"the weights did not settle in {MAX_PASSES} passes")


def _init_history(part: Arrays) -> Arrays:
    zeros = np.zeros_like(part["point"])
    empty_history = np.empty((0, len(part["point"])))
    return {
        "step": zeros,
        "gradient": zeros,
        "steps": empty_history,
        "changes": empty_history,
    }


def _updated_history(part: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Return the recent steps including the trial step, and their gradient changes followed by the new gradient."""
    gradient_changes = np.vstack(
        [part["changes"], part["slope"] - part["gradient"], part["slope"]]
    )
    return np.vstack([part["steps"], part["step"]]), gradient_changes


def _inner_products(part: Arrays) -> tuple[float, np.ndarray, np.ndarray]:
    """Return a slice's objective value and its inner products ``sy`` and ``yy``.

    In L-BFGS notation, ``s`` are the steps and ``y`` the gradient changes. ``yy`` is weighted by the inverse of the
    Hessian diagonal.
    """
    steps, gradient_changes = _updated_history(part)
    return (
        part["value"],
        steps @ gradient_changes.T,
        gradient_changes / part["curvature"] @ gradient_changes.T,
    )


def _two_loop_recursion(
    sy: np.ndarray, yy: np.ndarray, kept: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the inverse Hessian times the gradient, using the history entries indexed by ``kept``.

    Return it as coefficients of the steps and of the preconditioned gradient changes.
    """
    (alphas, s_coeffs), y_coeffs = np.zeros((2, len(sy))), np.eye(len(yy))[-1]
    for i in kept[::-1]:
        alphas[i] = sy[i] @ y_coeffs / sy[i, i]
        y_coeffs[i] -= alphas[i]
    for i in kept[-1:]:
        y_coeffs *= sy[i, i] / yy[i, i]
    for i in kept:
        s_coeffs[i] = alphas[i] - (yy[i] @ y_coeffs + s_coeffs @ sy[:, i]) / sy[i, i]
    return s_coeffs, y_coeffs


def _take_step(
    kept: np.ndarray, of_steps: np.ndarray, of_changes: np.ndarray, part: Arrays
) -> Arrays:
    steps, gradient_changes = _updated_history(part)
    step = -(of_steps @ steps + of_changes @ gradient_changes / part["curvature"])
    state = {
        "weights": part["point"],
        "gradient": part["slope"],
        "steps": steps[kept],
        "changes": gradient_changes[kept],
    }
    return state | {"step": step, "point": part["point"] + step}


def _backtrack(share: float, part: Arrays) -> Arrays:
    return {
        "step": share * part["step"],
        "point": part["weights"] + share * part["step"],
    }


def _squared_residual(part: Arrays) -> float:
    return part["residual"] @ part["residual"]


def _update_solution(length: float, part: Arrays) -> Arrays:
    solution = part["solution"] + length * part["direction"]
    return {"solution": solution, "residual": part["residual"] - length * part["image"]}


def _update_direction(share: float, part: Arrays) -> Arrays:
    return {"direction": part["residual"] + share * part["direction"]}
