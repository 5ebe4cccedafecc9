"""Scalable kernel classifiers based on the Nystroem approximation.

The decision function is a sum of kernels centred on a few hundred randomly sampled landmark rows (Williams and
Seeger, 2001), with weights fitted on all rows. The hinge loss is smoothed (Chapelle, 2007) so that a
quasi-Newton method converges in a few dozen passes. All costs, gammas and folds of a grid share those passes,
including the computation of distances to the landmarks.

The kernel is exact when there are at least as many ``landmarks`` as rows, and the loss approaches the exact hinge
as the smoothing width ``rounding`` approaches 0.
"""

import math
from collections import deque
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from contextlib import suppress
from functools import partial
from operator import attrgetter
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from fitloom.functions.randomness import DEFAULT_SEED, random_long
from fitloom.operators.encode import FeatureEncoder
from fitloom.operators.errors import FitError
from fitloom.operators.moments import Moments, compute_moments, merge
from fitloom.operators.selection import (
    NO_FOLD,
    GridSearch,
    best_candidate_index,
    expand_grid,
)
from fitloom.operators.svm.model import (
    CHUNK_ROWS,
    Gamma,
    KernelClassifier,
    resolve_gamma,
    squared_distances,
    standardize,
)
from fitloom.plans.arrays import Arrays, numpy_udf
from fitloom.plans.blocks import Blocks, aggregate_in_chunks
from fitloom.plans.bounded import require_at_most
from fitloom.plans.parallel import repartition_small_input

DEFAULT_LANDMARKS = 256
MAX_LANDMARKS = 5_000
# The loss is quadratic for margins within 1 +- rounding and equals the hinge elsewhere. Optimisation starts with this
# smoothing width and reduces it after each convergence until it reaches the requested value.
HINGE_SMOOTHING = 0.25
SMOOTHING_REDUCTION = 5
MIN_CURVATURE = 0.05
MAX_PASSES = 2_000
CONVERGENCE_TOLERANCE = 1e-5
HISTORY_SIZE = 20
# Gradients with more elements than this are summed on an executor, so the driver gets one copy, not one per task.
COLLECTED_CELLS = 2**14
MIN_EXPONENT = -100
# Up to this power, repeated multiplication of a kernel is cheaper than computing a new exponential.
MAX_POWER = 16

Solver = Generator[np.ndarray, tuple[float, np.ndarray]]


def fit_kernel_classifier(
    df: DataFrame,
    row_id: str,
    label: str,
    encoder: FeatureEncoder,
    cost: float,
    gamma: Gamma,
    landmarks: int = DEFAULT_LANDMARKS,
    rounding: float = HINGE_SMOOTHING,
) -> KernelClassifier:
    """Fit a classifier for a 0/1 label on the encoder's features, which must be finite."""
    train_df = _select_training_columns(
        df.withColumn("fold", lit(0)), row_id, label, encoder
    )
    return _fit_candidates(
        train_df,
        encoder,
        [{"cost": cost, "gamma": gamma}],
        [NO_FOLD],
        landmarks,
        rounding,
    )[0][0]


def kernel_grid_search(
    df: DataFrame,
    row_id: str,
    label: str,
    encoder: FeatureEncoder,
    grid: Mapping[str, Sequence[Any]],
    k: int,
    landmarks: int = DEFAULT_LANDMARKS,
    rounding: float = HINGE_SMOOTHING,
) -> GridSearch[KernelClassifier]:
    """Cross-validate a ``cost`` and ``gamma`` grid by accuracy on each ``fold`` from 0 to k - 1, and refit the best."""
    train_df = _select_training_columns(df, row_id, label, encoder)
    candidates = expand_grid(grid)
    models, accuracies = _fit_candidates(
        train_df, encoder, candidates, [*range(k), NO_FOLD], landmarks, rounding
    )
    fold_scores = [
        accuracies[offset : offset + k] for offset in range(0, len(models), k + 1)
    ]
    return GridSearch(
        candidates, fold_scores, models[k :: k + 1][best_candidate_index(fold_scores)]
    )


def held_out_margins(
    df: DataFrame,
    row_id: str,
    label: str,
    encoder: FeatureEncoder,
    candidates: Sequence[Mapping[str, Any]],
    k: int,
    landmarks: int = DEFAULT_LANDMARKS,
) -> DataFrame:
    """Return the label, ``fold`` and out-of-fold ``margin`` for each row and zero-based ``candidate`` index."""
    models, _ = _fit_candidates(
        _select_training_columns(df, row_id, label, encoder),
        encoder,
        candidates,
        range(k),
        landmarks,
    )
    scale_features = partial(
        standardize, encoder.expand, models[0].mean, models[0].scale
    )
    centres = models[0].centres
    gammas = np.array([model.gamma for model in models])
    weights = np.array([model.weights for model in models])
    biases = np.array([model.bias for model in models])

    def predict_out_of_fold(compact: np.ndarray, folds: np.ndarray) -> np.ndarray:
        sq_distances = squared_distances(scale_features(compact), centres)
        margins = np.tile(biases, (len(folds), 1))
        for gamma in np.unique(gammas):
            margins[:, gammas == gamma] += (
                _kernel(gamma, sq_distances) @ weights[gammas == gamma].T
            )
        return margins.reshape(len(folds), -1, k)[np.arange(len(folds)), :, folds]

    candidate_margins = posexplode(
        numpy_udf(predict_out_of_fold, "array<double>")(encoder.compact(), "fold")
    )
    return repartition_small_input(df, row_id).select(
        label, "fold", candidate_margins.alias("candidate", "margin")
    )


def _select_training_columns(
    df: DataFrame, row_id: str, label: str, encoder: FeatureEncoder
) -> DataFrame:
    columns = [random_long(row_id, seed=DEFAULT_SEED), encoder.compact(), label, "fold"]
    return df.select(*columns).toDF("key", "values", "label", "fold")


def _fit_candidates(
    rows: DataFrame,
    encoder: FeatureEncoder,
    candidates: Sequence[Mapping[str, Any]],
    held_out: Sequence[int],
    landmarks: int,
    rounding: float = HINGE_SMOOTHING,
) -> tuple[list[KernelClassifier], list[float | None]]:
    """Fit one model per candidate and held-out fold. Return the models and their held-out accuracies."""
    require_at_most(landmarks, MAX_LANDMARKS, "landmarks")
    expand = encoder.expand
    sample_landmarks = partial(_merge_smallest_keys, landmarks)
    with Blocks(rows, ["key"]) as blocks:
        totals = blocks.total(
            lambda block: compute_moments(expand(block["values"])), merge
        )
        if totals is None:
            raise FitError("there are no training rows")
        moments = Moments(*totals)
        scale_features = partial(
            standardize, expand, moments.mean, moments.inverse_deviation()
        )
        centres = scale_features(
            blocks.total(
                lambda block: sample_landmarks((block["key"], block["values"])),
                sample_landmarks,
            )[1]
        )

        def compute_distances(block: Arrays) -> np.ndarray:
            return squared_distances(scale_features(block["values"]), centres)

        gammas = [
            resolve_gamma(candidate["gamma"], moments) for candidate in candidates
        ]
        if len(centres) == moments.n:
            bases = {gamma: _centred_basis(gamma, centres) for gamma in set(gammas)}
        else:
            bases = _kernel_bases(
                blocks, compute_distances, centres, sorted(set(gammas))
            )
        fits = [
            _FitState(
                gamma, candidate["cost"], fold, bases[gamma][1], moments.n, rounding
            )
            for gamma, candidate in zip(gammas, candidates, strict=True)
            for fold in held_out
        ]
        for _ in range(MAX_PASSES):
            if not (active_fits := [fit for fit in fits if fit.position is not None]):
                break
            _advance(blocks, compute_distances, active_fits, bases)
        else:
            raise FitError(
                f"a kernel classifier did not converge in {MAX_PASSES} passes"
            )
    solutions = [(fit.gamma, bases[fit.gamma][0] @ fit.best) for fit in fits]
    models = [
        KernelClassifier.of(encoder, moments, centres, gamma, coefs[:-1], coefs[-1])
        for gamma, coefs in solutions
    ]
    return models, [fit.accuracy for fit in fits]


class _Evaluation(NamedTuple):
    """Result of one pass at a ``position``. ``curvature`` is the mean second derivative of the training loss."""

    position: np.ndarray
    objective: float
    gradient: np.ndarray
    curvature: float
    accuracy: float | None


class _FitState:
    """One model's optimiser state. ``position`` is the next point to evaluate in the kernel basis, or None if done."""

    def __init__(
        self,
        gamma: float,
        cost: float,
        held_out: int,
        scatter: np.ndarray,
        rows: int,
        rounding: float,
    ):
        self.gamma = gamma
        self.held_out = held_out
        self._cost = cost
        self._rows = rows
        self._penalised = np.r_[np.ones(len(scatter)), 0.0]
        self._scatter = np.r_[scatter, rows]
        self.rounding, self.best, self.accuracy = (
            max(HINGE_SMOOTHING, rounding),
            np.zeros(len(self._scatter)),
            None,
        )
        self._search = self._sharpen(rounding)
        self.position = next(self._search)

    def advance(
        self,
        loss: float,
        gradient: np.ndarray,
        num_quadratic: int,
        correct: int,
        unseen: int,
    ) -> None:
        evaluation = _Evaluation(
            self.position,
            objective=self._penalised @ self.position**2 / 2 + self._cost * loss,
            gradient=self._penalised * self.position + self._cost * gradient,
            curvature=num_quadratic / max(self._rows - unseen, 1) / (2 * self.rounding),
            accuracy=float(correct / unseen) if unseen else None,
        )
        try:
            self.position = self._search.send(evaluation)
        except StopIteration:
            self.position = None

    def _sharpen(self, target_rounding: float) -> Generator[np.ndarray, _Evaluation]:
        """Optimise with decreasing smoothing widths, warm-starting each stage at its predicted optimum.

        The optimum is piecewise linear in the smoothing width, so the next one is extrapolated from the last two.
        With only one, it is assumed to scale with 1 + rounding, the outer edge of the quadratic region, where the
        support vectors of separable classes lie.
        """
        yield from self._descend((yield self.best), 1 / (4 * HINGE_SMOOTHING))
        slope = None
        while self.rounding > target_rounding:
            prev_rounding, optimum = self.rounding, self.best
            self.rounding = max(prev_rounding / SMOOTHING_REDUCTION, target_rounding)
            if slope is None:
                warm_starts = (yield optimum), (
                    yield optimum * (1 + self.rounding) / (1 + prev_rounding)
                )
                start = min(warm_starts, key=attrgetter("objective"))
            else:
                start = yield optimum + slope * (self.rounding - prev_rounding)
            yield from self._descend(start, max(start.curvature, MIN_CURVATURE))
            slope = (self.best - optimum) / (self.rounding - prev_rounding)

    def _descend(
        self, start: _Evaluation, curvature: float
    ) -> Generator[np.ndarray, _Evaluation]:
        """Run L-BFGS from ``start``, preconditioned by the expected curvature along each axis."""
        scale = (self._penalised + self._cost * self._scatter * curvature) ** -0.5
        solver = _lbfgs_solver(len(scale))
        evaluation = start
        best = start
        next(solver)
        with suppress(StopIteration):
            while True:
                evaluation = (
                    yield start.position
                    + solver.send((evaluation.objective, scale * evaluation.gradient))
                    * scale
                )
                best = min(best, evaluation, key=attrgetter("objective"))
        self.best, self.accuracy = best.position, best.accuracy


def _advance(
    blocks: Blocks,
    distances: Callable,
    fits: list[_FitState],
    bases: dict[float, tuple],
) -> None:
    """Advance all fits by one pass. Fits sharing a gamma map to and from landmark weights in one matmul each way."""
    fits_by_gamma = {
        gamma: group
        for gamma in sorted(bases)
        if (group := [fit for fit in fits if fit.gamma == gamma])
    }
    eval_requests = []
    for gamma, group in fits_by_gamma.items():
        held_out, roundings, positions = map(
            np.array, zip(*((f.held_out, f.rounding, f.position) for f in group))
        )
        eval_requests.append(
            (
                gamma,
                held_out[:, None],
                roundings[:, None],
                positions @ bases[gamma][0].T,
            )
        )
    finish = (
        list
        if sum(coefs.size for *_, coefs in eval_requests) > COLLECTED_CELLS
        else None
    )
    totals = blocks.total(
        partial(
            aggregate_in_chunks,
            partial(_evaluate_block, distances, eval_requests),
            CHUNK_ROWS,
        ),
        finish=finish,
    )
    for (gamma, group), (losses, gradients, *counts) in zip(
        fits_by_gamma.items(), totals, strict=True
    ):
        for fit, *metrics in zip(
            group, losses, gradients @ bases[gamma][0], *counts, strict=True
        ):
            fit.advance(*metrics)


def _lbfgs_solver(size: int) -> Solver:
    """Run L-BFGS with backtracking line search. Yields points and receives their objective and gradient via send()."""
    point = np.zeros(size)
    history = deque(maxlen=HISTORY_SIZE)
    value, gradient = yield point
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = direction * (history[-1][2] / (history[-1][1] @ history[-1][1]))
        for step, grad_diff, curvature in history:
            direction = (
                direction + (alphas.pop() - grad_diff @ direction / curvature) * step
            )
        expected_decrease = -(gradient @ direction)
        if expected_decrease <= CONVERGENCE_TOLERANCE * max(
            value, CONVERGENCE_TOLERANCE
        ):
            return
        new_value, new_gradient = yield point + direction
        while new_value > value - 1e-4 * expected_decrease:
            step_scale = np.clip(
                expected_decrease / (2 * (new_value - value + expected_decrease)),
                0.1,
                0.5,
            )
            direction = direction * step_scale
            expected_decrease = expected_decrease * step_scale
            new_value, new_gradient = yield point + direction
        grad_diff = new_gradient - gradient
        if direction @ grad_diff > 1e-10 * expected_decrease:
            history.append((direction, grad_diff, direction @ grad_diff))
        point = point + direction
        value = new_value
        gradient = new_gradient


def _kernel_bases(
    blocks: Blocks, distances: Callable, centres: np.ndarray, gammas: list[float]
) -> dict[float, tuple]:
    """Return, per gamma, an orthonormal basis of the landmarks' span, decorrelated over the rows, and its scatter.

    The basis maps coordinates along its axes, followed by the bias at the data mean, to landmark weights and bias.
    """
    whitening_matrices = []
    for gamma in gammas:
        eigenvalues, eigenvectors = np.linalg.eigh(
            _kernel(gamma, squared_distances(centres, centres))
        )
        rank_mask = eigenvalues > 1e-12 * eigenvalues[-1]
        whitening_matrices.append(
            eigenvectors[:, rank_mask] / np.sqrt(eigenvalues[rank_mask])
        )

    def compute_kernel_moments(block: Arrays) -> list[tuple]:
        sq_distances = distances(block)
        return [
            compute_moments(_kernel(gamma, sq_distances) @ axes)
            for gamma, axes in zip(gammas, whitening_matrices, strict=True)
        ]

    def merge_kernel_moments(left: list[tuple], right: list[tuple]) -> list[tuple]:
        return list(map(merge, left, right))

    bases = {}
    kernel_moments = blocks.total(
        partial(
            aggregate_in_chunks,
            compute_kernel_moments,
            4 * CHUNK_ROWS,
            merge=merge_kernel_moments,
        ),
        merge_kernel_moments,
    )
    for gamma, whitening, (_, mean, scatter, *_) in zip(
        gammas, whitening_matrices, kernel_moments, strict=True
    ):
        eigenvalues, rotation = np.linalg.eigh(scatter)
        basis = np.block(
            [
                [whitening @ rotation, np.zeros((len(centres), 1))],
                [-mean @ rotation, 1.0],
            ]
        )
        bases[gamma] = basis, np.maximum(eigenvalues, 0)
    return bases


def _centred_basis(gamma: float, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the basis and scatter when every row is a landmark. Uses the centred kernel, so needs no data pass."""
    kernel = _kernel(gamma, squared_distances(centres, centres))
    mean = kernel.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel - mean - mean[:, None] + mean.mean()
    )
    rank_mask = eigenvalues > 1e-12 * len(centres)
    axes = (eigenvectors - eigenvectors.mean(axis=0))[:, rank_mask] / np.sqrt(
        eigenvalues[rank_mask]
    )
    return (
        np.block([[axes, np.zeros((len(centres), 1))], [-mean @ axes, 1.0]]),
        eigenvalues[rank_mask],
    )


def _kernel(gamma: float, squared: np.ndarray) -> np.ndarray:
    """Compute the RBF kernel. Negligible values are clipped to a floor, because subnormal floats are very slow."""
    exponents = -gamma * squared
    return np.exp(_clip_min_inplace(exponents, MIN_EXPONENT), out=exponents)


def _kernels(gammas: Sequence[float], squared: np.ndarray) -> Iterator[np.ndarray]:
    """Yield kernels for ascending ``gammas``, each valid until the next. Integer multiples are computed as powers."""
    kernel_cache: dict[float, np.ndarray] = {}
    for gamma in gammas:
        ratios = (
            (base, gamma / base)
            for base in kernel_cache
            if base < gamma <= MAX_POWER * base
        )
        integer_ratios = (
            (base, round(ratio))
            for base, ratio in ratios
            if math.isclose(ratio, round(ratio), rel_tol=1e-14)
        )
        base, power = next(integer_ratios, (None, 0))
        kernel_cache[gamma] = (
            _integer_power(kernel_cache.pop(base), power)
            if power
            else _kernel(gamma, squared)
        )
        yield kernel_cache[gamma]


def _integer_power(kernel: np.ndarray, power: int) -> np.ndarray:
    result = _clip_min_inplace(kernel, math.exp(MIN_EXPONENT / power))
    for bit in f"{power:b}"[1:]:
        result = np.square(result, out=None if result is kernel else result)
        if bit == "1":
            result *= kernel
    return result


def _clip_min_inplace(values: np.ndarray, floor: float) -> np.ndarray:
    """Clip ``values`` to at least ``floor`` in place. Checking the minimum first is cheaper than always rewriting."""
    return (
        np.clip(values, floor, np.inf, out=values)
        if values.min(initial=floor) < floor
        else values
    )


def _merge_smallest_keys(count: int, *parts: tuple) -> tuple:
    keys, rows = map(np.concatenate, zip(*parts, strict=True))
    smallest_indices = np.argsort(keys)[:count]
    return keys[smallest_indices], rows[smallest_indices]


def _evaluate_block(
    distances: Callable, orders: list[tuple], block: Arrays
) -> list[list[np.ndarray]]:
    """Return per gamma and model the training loss, gradient and row counts (quadratic, correct held-out, held-out)."""
    signs, results = 2.0 * block["label"] - 1, []
    kernels = _kernels([gamma for gamma, *_ in orders], distances(block))
    for (_, held_out, rounding, coefs), kernel in zip(orders, kernels, strict=True):
        margins = coefs[:, :-1] @ kernel.T + coefs[:, -1:]
        is_held_out = held_out == block["fold"]
        slack = 1 + rounding - signs * margins
        loss_slope = np.clip(slack / (2 * rounding), 0.0, 1.0) * ~is_held_out
        loss = np.vecdot(loss_slope, slack) - rounding[:, 0] * np.vecdot(
            loss_slope, loss_slope
        )
        gradient = -np.column_stack([(loss_slope * signs) @ kernel, loss_slope @ signs])
        masks = [
            (loss_slope > 0) & (loss_slope < 1),
            ((margins > 0) == (signs > 0)) & is_held_out,
            is_held_out,
        ]
        results.append(
            [
                loss,
                gradient,
                *np.bitwise_count(np.packbits(masks, axis=2)).sum(axis=2, dtype=int),
            ]
        )
    return results
