"""Cross-validated regularisation paths for data with too many predictors to form the full Gram matrix.

The objective is the same as in ``penalized``. Paths with an L1 term are solved one segment at a time. Each fit
computes a Gram matrix only for a working set of predictors, which is aggregated and solved on an executor. A second
pass computes the gradient for all predictors; any that violate the KKT conditions are added to the working set and
the segment is solved again (Tibshirani et al. 2012), so screening does not change the solution.

Ridge uses every predictor. Its whole path is solved in a single Krylov subspace, with one pass per dimension.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fitloom.functions.columns import ColumnOrName
from fitloom.operators.errors import FitError
from fitloom.operators.regression.penalized import (
    PATH_STEPS,
    MIN_ALPHA,
    PenalizedModel,
    CrossValidatedPath,
)
from fitloom.operators.selection import NO_FOLD
from fitloom.plans.arrays import Arrays, Expansion
from fitloom.plans.blocks import Blocks, aggregate_in_chunks
from fitloom.plans.bounded import require_at_most
from fitloom.plans.parallel import run_concurrently

MIN_PENALTY_RATIO = 0.01
STEPS_AT_ONCE = 10
# Predictors whose gradient reaches this fraction of the L1 penalty are kept in the working set.
SCREENING_THRESHOLD = 0.7
MAX_WORKING_SET = 8_000
MAX_KRYLOV_PASSES = 500
MAX_ITERATIONS = 100_000
TOLERANCE = 1e-4
ROWS_PER_TASK = 2_048
CHUNK_ROWS = 256
# Gram matrices are expensive to sum, so they are computed over larger chunks of rows.
CROSS_PRODUCT_CELLS = 2**23
# Fits are batched into one task only if their Gram matrices have at most this many cells in total.
TASK_CROSS_PRODUCTS = 2**25


@dataclass(frozen=True)
class ScreenedPath:
    """A cross-validated path and the model fitted on all rows at its one-standard-error penalty."""

    validated: CrossValidatedPath
    model: PenalizedModel


class _FoldStats(NamedTuple):
    """Statistics of the ``n`` training rows for one fold: predictor and response means, and predictor scale factors."""

    left_out: int
    n: int
    mean: np.ndarray
    response: float
    scale: np.ndarray

    def standardized(self, block: Arrays, columns: np.ndarray) -> np.ndarray:
        values = block["values"].take(columns, axis=1).astype(float, copy=False)
        values -= self.mean[columns]
        values *= self.scale[columns]
        return values


class _Weights(NamedTuple):
    """Standardised weights for one fit, with one row of ``values`` per model over the same ``columns``."""

    columns: np.ndarray
    values: np.ndarray

    def over(self, columns: np.ndarray) -> np.ndarray:
        """Reindex the values to ``columns``, which must be sorted and include every column with a nonzero weight."""
        _, old_idx, new_idx = np.intersect1d(
            self.columns, columns, assume_unique=True, return_indices=True
        )
        values = np.zeros((len(self.values), len(columns)))
        values[:, new_idx] = self.values[:, old_idx]
        return values


class _Subproblem(NamedTuple):
    """A fit restricted to ``columns``, with all predictors' covariances with the response and warm-start weights."""

    fit: _FoldStats
    columns: np.ndarray
    target: np.ndarray
    start: _Weights


def cross_validate_screened(
    df: DataFrame,
    row_id: str,
    predictors: ColumnOrName,
    response: str,
    k: int,
    alphas: Sequence[float],
    expand: Expansion = np.asarray,
) -> list[ScreenedPath]:
    """Cross-validate the regularisation path of each alpha, using the ``fold`` column (0 to k - 1).

    The penalty decreases by a factor of 100 along each path. All values must be finite. ``expand`` transforms the
    ``predictors`` into the model features one chunk of rows at a time; the expanded features are never stored.
    """
    rows = df.select(row_id, predictors, response, "fold").toDF(
        "key", "values", "response", "fold"
    )
    with Blocks(
        rows, ["key"], tasks=math.ceil(df.count() / ROWS_PER_TASK)
    ) as raw_blocks:
        blocks = raw_blocks.expanded(expand)
        gram_blocks = raw_blocks.expanded(expand, CROSS_PRODUCT_CELLS)
        fits = _compute_fold_stats(blocks, k)
        all_columns = np.arange(len(fits[0].mean))
        null_models = [_Weights(all_columns[:0], np.zeros((1, 0)))] * len(fits)
        targets = np.array(
            [
                gradient[0]
                for gradient, _ in blocks.total(
                    lambda b: [*_gradients(fits, null_models, b)]
                )
            ]
        )
        l1_path = np.abs(targets[-1]).max() * MIN_PENALTY_RATIO ** np.linspace(
            0, 1, PATH_STEPS
        )
        l1_alphas = np.array([alpha for alpha in alphas if alpha])
        l1_results = (
            _sparse_paths(blocks, gram_blocks, fits, targets, l1_alphas, l1_path)
            if len(l1_alphas)
            else ()
        )
        results_by_alpha = dict(zip(l1_alphas.tolist(), l1_results))
        if 0 in alphas:
            results_by_alpha[0] = _ridge_path(
                blocks, fits, targets, l1_path / MIN_ALPHA
            )

    full_fit, paths = fits[-1], []
    for alpha in alphas:
        errors, weights = results_by_alpha[alpha]
        fold_mse = errors[:-1] / np.array([[full_fit.n - fit.n] for fit in fits[:-1]])
        cv_path = CrossValidatedPath.of_folds(
            alpha, l1_path / max(alpha, MIN_ALPHA), fold_mse
        )
        slopes = weights[cv_path.one_se_step] * full_fit.scale + 0.0
        paths.append(
            ScreenedPath(
                cv_path,
                PenalizedModel(
                    float(full_fit.response - slopes @ full_fit.mean), slopes
                ),
            )
        )
    return paths


def _compute_fold_stats(blocks: Blocks, k: int) -> list[_FoldStats]:
    """Return training statistics with each non-empty fold held out, followed by the statistics of all rows."""

    def split_by_fold(block: Arrays) -> Iterator[np.ndarray]:
        rows = np.c_[block["values"], block["response"]]
        return (rows[block["fold"] == fold] for fold in range(k))

    def sums_and_bounds(block: Arrays) -> list[np.ndarray]:
        stats = [
            (len(x), x.sum(0), x.min(0, initial=np.inf), x.max(0, initial=-np.inf))
            for x in split_by_fold(block)
        ]
        return [np.array(field) for field in zip(*stats)]

    def merge(left: list, right: list) -> list:
        return [
            combine(*pair)
            for combine, *pair in zip(
                (np.add, np.add, np.minimum, np.maximum), left, right
            )
        ]

    def sum_squared_deviations(block: Arrays) -> np.ndarray:
        return np.array(
            [
                ((x - mean) ** 2).sum(axis=0)
                for x, mean in zip(split_by_fold(block), fold_means)
            ]
        )

    folds = [*range(k), NO_FOLD]
    train_masks = np.array(folds)[:, None] != np.arange(k)
    totals = blocks.total(
        partial(aggregate_in_chunks, sums_and_bounds, CHUNK_ROWS, merge=merge), merge
    )
    if totals is None or np.count_nonzero(totals[0]) < 2:
        raise FitError("cross-validation needs rows in at least two folds")
    sizes, sums, mins, maxs = totals
    counts = train_masks @ sizes
    fold_means = np.where(mins == maxs, mins, sums / np.maximum(sizes, 1)[:, None])
    mins, maxs = np.swapaxes(
        [(mins[mask].min(axis=0), maxs[mask].max(axis=0)) for mask in train_masks], 0, 1
    )
    means = np.where(mins < maxs, train_masks @ sums / counts[:, None], mins)
    ss_within = train_masks @ blocks.total(
        partial(aggregate_in_chunks, sum_squared_deviations, CHUNK_ROWS)
    )
    ss_between = [
        sizes[mask] @ (fold_means[mask] - mean) ** 2
        for mask, mean in zip(train_masks, means)
    ]
    stddevs = np.sqrt((ss_within + ss_between) / counts[:, None])
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    fits = map(
        _FoldStats, folds, counts.tolist(), means[:, :-1], means[:, -1], scales[:, :-1]
    )
    return [fit for fit in fits if fit.n < counts[-1] or fit.left_out == NO_FOLD]


def _sparse_paths(
    blocks: Blocks,
    gram_blocks: Blocks,
    fits: list[_FoldStats],
    targets: np.ndarray,
    alphas: np.ndarray,
    l1_path: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each alpha, return the held-out squared errors by fit and step, and the last fit's weights by step."""
    penalties = l1_path[:, None] / np.maximum(alphas, MIN_ALPHA)
    all_columns = np.arange(targets.shape[1])
    warm_starts = [_Weights(all_columns[:0], np.zeros((len(alphas), 0)))] * len(fits)
    working_sets = [
        np.flatnonzero(np.abs(target) >= l1_path[STEPS_AT_ONCE]) for target in targets
    ]
    errors, weights = [], []
    for segment in np.split(penalties, range(STEPS_AT_ONCE, PATH_STEPS, STEPS_AT_ONCE)):
        l1, l2, pending = (
            segment * alphas,
            segment * (1 - alphas),
            list(range(len(fits))),
        )
        solutions, segment_errors = list(warm_starts), [None] * len(fits)
        while pending:
            require_at_most(
                max(map(len, working_sets)),
                MAX_WORKING_SET,
                "predictors in use at once",
            )
            subproblems = [
                _Subproblem(fits[i], working_sets[i], targets[i], solutions[i])
                for i in pending
            ]
            batch_results = run_concurrently(
                blocks.spark,
                partial(_solve, gram_blocks, l1, l2),
                _batch_subproblems(subproblems),
            )
            solved_weights = [values for batch in batch_results for values in batch]
            trials = [
                _Weights(working_sets[i], values)
                for i, values in zip(pending, solved_weights, strict=True)
            ]
            gradient_fn = partial(_gradients, [fits[i] for i in pending], trials)
            kkt_results = blocks.per_key(
                gradient_fn, lambda _, total: _kkt_ratios(l1, *total), len(pending)
            )
            for i, trial, (ratios, error) in zip(
                list(pending), trials, kkt_results, strict=True
            ):
                solutions[i], segment_errors[i], working_sets[i] = (
                    trial,
                    error,
                    np.flatnonzero(ratios >= SCREENING_THRESHOLD),
                )
                if np.delete(ratios, trial.columns).max(initial=0) <= 1 + TOLERANCE:
                    pending.remove(i)
                else:
                    working_sets[i] = np.union1d(working_sets[i], trial.columns)
        warm_starts = [
            _Weights(columns, values[-len(alphas) :]) for columns, values in solutions
        ]
        errors.append(np.reshape(segment_errors, (len(fits), -1, len(alphas))))
        weights.append(
            solutions[-1].over(all_columns).reshape(len(segment), len(alphas), -1)
        )
    return zip(
        np.moveaxis(np.hstack(errors), 2, 0),
        np.vstack(weights).swapaxes(0, 1),
        strict=True,
    )


def _batch_subproblems(orders: list[_Subproblem]) -> list[list[_Subproblem]]:
    batch_size = max(
        1,
        TASK_CROSS_PRODUCTS
        // max(1, *(len(subproblem.columns) ** 2 for subproblem in orders)),
    )
    return [
        orders[start : start + batch_size]
        for start in range(0, len(orders), batch_size)
    ]


def _solve(
    blocks: Blocks, l1: np.ndarray, l2: np.ndarray, orders: list[_Subproblem]
) -> list[np.ndarray]:
    """Solve the subproblems in one pass over the data, returning each one's weights by step and alpha."""
    gram_fn = partial(
        _cross_products, [(subproblem.fit, subproblem.columns) for subproblem in orders]
    )
    solver_args = [
        (target[columns], start.over(columns)) for _, columns, target, start in orders
    ]
    return blocks.per_key(
        gram_fn, lambda i, gram: _descend(gram, *solver_args[i], l1, l2), len(orders)
    )


def _cross_products(
    orders: list[tuple[_FoldStats, np.ndarray]], block: Arrays
) -> Iterator[np.ndarray]:
    """Yield a block's contribution to each fit's correlation matrix. Float32 error is well within ``TOLERANCE``."""
    for fit, columns in orders:
        rows = fit.standardized(block, columns)[block["fold"] != fit.left_out].astype(
            np.float32
        )
        yield rows.T @ rows / np.float32(fit.n)


def _gradients(
    fits: list[_FoldStats], trials: list[_Weights], block: Arrays
) -> Iterator[list[np.ndarray]]:
    """Yield, per fit and model, each predictor's covariance with the residuals and the held-out squared error."""
    centred = block["values"] - fits[-1].mean
    for fit, (columns, values) in zip(fits, trials, strict=True):
        slopes = values * fit.scale[columns]
        shift = fit.mean - fits[-1].mean
        selected = (
            centred if len(columns) == len(shift) else centred.take(columns, axis=1)
        )
        residuals = (
            block["response"]
            - fit.response
            - slopes @ selected.T
            + slopes @ shift[columns, None]
        )
        train_residuals = residuals * (block["fold"] != fit.left_out)
        covariances = train_residuals @ centred
        covariances -= np.outer(train_residuals.sum(axis=1), shift)
        covariances *= fit.scale / fit.n
        yield [covariances, ((residuals - train_residuals) ** 2).sum(axis=1)]


def _kkt_ratios(
    l1: np.ndarray, gradients: np.ndarray, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each predictor's largest ratio of absolute gradient to L1 penalty, and ``errors`` unchanged."""
    return (
        np.abs(gradients) / np.maximum(l1.reshape(-1, 1), np.finfo(float).tiny)
    ).max(axis=0), errors


def _descend(
    gram: np.ndarray,
    target: np.ndarray,
    warm_starts: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
) -> np.ndarray:
    """Solve for the weights by step and alpha. ``warm_starts`` has one row per alpha, or one per step and alpha."""
    n_steps, n_alphas = l1.shape
    warm_starts = warm_starts.reshape(
        len(warm_starts) // n_alphas, n_alphas, len(target)
    ).astype(np.float32)
    solutions = []
    target, l1, l2 = (
        array.astype(np.float32) for array in (target, l1[..., None], l2[..., None])
    )
    for step in range(n_steps):
        start = warm_starts[step] if len(warm_starts) > step else solutions[-1]
        solutions.append(
            _accelerated_proximal_gradient(gram, target, start, l1[step], l2[step])
        )
    return np.vstack(solutions)


def _accelerated_proximal_gradient(
    gram: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
) -> np.ndarray:
    """Run proximal gradient descent with momentum, restarts and adaptive step sizes, vectorised over rows of weights.

    Stops when no weight violates its KKT condition by more than ``TOLERANCE`` times the largest absolute covariance.
    """
    abs_tol = TOLERANCE * np.abs(target).max(initial=0)
    lipschitz = np.ones_like(l1)
    momentum_steps = np.zeros_like(l1)
    gradient = weights @ gram - target
    lookahead, lookahead_gradient = weights, gradient
    for _ in range(MAX_ITERATIONS):
        if (
            np.abs(gradient + l2 * weights + l1 * np.sign(weights))
            <= abs_tol + l1 * (weights == 0)
        ).all():
            return weights
        prox_input = lipschitz * lookahead - lookahead_gradient
        trial = (prox_input - np.clip(prox_input, -l1, l1)) / (lipschitz + l2)
        trial_gradient = trial @ gram - target
        step = trial - lookahead
        accepted = (
            np.vecdot(step, trial_gradient - lookahead_gradient - lipschitz * step)[
                :, None
            ]
            <= 0
        )
        # A correlation matrix has no eigenvalue above its dimension, so accept even if rounding fails the check above.
        accepted |= lipschitz >= len(target)
        trial = np.where(accepted, trial, weights)
        trial_gradient = np.where(accepted, trial_gradient, gradient)
        momentum_steps = (momentum_steps + accepted) * (
            np.vecdot(step, trial - weights)[:, None] >= 0
        )
        momentum = momentum_steps / (momentum_steps + 3)
        lookahead = np.where(accepted, trial + momentum * (trial - weights), lookahead)
        lookahead_gradient = np.where(
            accepted,
            trial_gradient + momentum * (trial_gradient - gradient),
            lookahead_gradient,
        )
        lipschitz = np.clip(
            np.where(accepted, 0.97 * lipschitz, 2 * lipschitz), 1, len(target)
        )
        weights, gradient = trial, trial_gradient
    raise FitError("the elastic net did not converge")


def _ridge_path(
    blocks: Blocks, fits: list[_FoldStats], targets: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the ridge path, returning errors and weights as ``_sparse_paths`` does for one alpha.

    Each pass extends a fit's Krylov basis with its residual at the smallest penalty, which is the worst conditioned.
    """
    all_columns = np.arange(targets.shape[1])
    bases, gram_products = (
        [np.zeros((0, len(all_columns)))] * len(fits) for _ in range(2)
    )
    residuals = list(targets)
    tolerances = 1e-3 * TOLERANCE * np.linalg.norm(targets, axis=1)

    def solve_in_subspace(i: int, lambdas: np.ndarray) -> np.ndarray:
        eigenvalues, eigenvectors = np.linalg.eigh(bases[i] @ gram_products[i].T)
        return (
            (bases[i] @ targets[i] @ eigenvectors)
            / (eigenvalues + lambdas[:, None])
            @ eigenvectors.T
        )

    for _ in range(MAX_KRYLOV_PASSES):
        if not (
            pending := np.flatnonzero(
                np.linalg.norm(residuals, axis=1) > tolerances
            ).tolist()
        ):
            paths = [
                _Weights(all_columns, solve_in_subspace(i, penalties) @ bases[i])
                for i in range(len(fits))
            ]
            return (
                blocks.total(
                    lambda b: np.array([e for _, e in _gradients(fits, paths, b)])
                ),
                paths[-1].values,
            )
        directions = [
            residuals[i] - bases[i] @ residuals[i] @ bases[i] for i in pending
        ]
        trials = [
            _Weights(all_columns, direction[None] / np.linalg.norm(direction))
            for direction in directions
        ]
        totals = blocks.total(
            lambda block: [*_gradients([fits[i] for i in pending], trials, block)]
        )
        for i, trial, (gradient, _) in zip(pending, trials, totals, strict=True):
            bases[i] = np.vstack([bases[i], trial.values])
            gram_products[i] = np.vstack([gram_products[i], targets[i] - gradient])
            residuals[i] = targets[i] - solve_in_subspace(i, penalties[-1:])[0] @ (
                gram_products[i] + penalties[-1] * bases[i]
            )
    raise FitError("the ridge path did not converge")
