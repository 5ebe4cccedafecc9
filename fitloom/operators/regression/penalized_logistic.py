"""Elastic-net logistic regression, with a cross-validated penalty path.

A fit minimises the mean logistic loss plus ``penalty * (alpha * sum|b| + (1 - alpha) * sum(b^2) / 2)`` over
features standardised on its training rows, with an unpenalised intercept. It takes proximal Newton steps (Lee, Sun
and Saunders, 2014). Each pass over the cached rows evaluates all folds for a batch of penalties, and each batch is
warm-started from the end of the previous one.

A Hessian costs far more than a gradient and barely differs between folds at the same penalty. The folds therefore
share one Hessian, computed over all rows, and rescale it to match their own diagonal. Losses and gradients are still
computed per fold, so the optimum is unaffected. A fold that converges slowly switches to its own Hessian.
"""

import math
from collections.abc import Callable, Generator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitloom.functions.activations import MAX_EXPONENT, sigmoid
from fitloom.operators.encode import FeatureEncoder
from fitloom.operators.errors import FitError
from fitloom.operators.moments import Moments, pool_training_folds
from fitloom.operators.regression.penalized import (
    PATH_STEPS,
    PenalizedModel,
    CrossValidatedPath,
    penalty_path,
    regression_moments,
    solve_quadratic,
)
from fitloom.operators.selection import NO_FOLD
from fitloom.plans.arrays import Arrays
from fitloom.plans.blocks import Blocks, aggregate_in_chunks

MIN_PENALTY_RATIO = 0.0001
HESSIAN_CELLS = 2**20
CHUNK_ROWS = 2_048
ROWS_PER_TASK = 1_024
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-10
# Convergence is slow if a step's predicted decrease exceeds this fraction of the previous step's.
SLOW = 0.3

# A solver yields trial coefficients and whether it uses the shared Hessian. It is sent the training loss, gradient and
# held-out loss at those coefficients, and a Hessian.
Solver = Generator[tuple[np.ndarray, bool], tuple, tuple[np.ndarray, float]]


@dataclass(frozen=True)
class LogisticPath:
    """The mean held-out deviance at each penalty, and the corresponding log-odds models fitted on all rows."""

    validated: CrossValidatedPath
    models: list[PenalizedModel]


def cross_validate_logistic(
    df: DataFrame, row_id: str, label: str, encoder: FeatureEncoder, alpha: float
) -> LogisticPath:
    """Cross-validate a 0/1 label's penalty path by ``fold``, from the smallest penalty that zeroes every slope."""
    folds = regression_moments(df, encoder.vector(), col(label).cast("double"), "fold")
    train_moments = {
        fold: pool_training_folds(folds, fold) for fold in [*folds, NO_FOLD]
    }
    if len(folds) < 2 or not all(
        moments.varies[-1] for moments in train_moments.values()
    ):
        raise FitError(
            "cross-validation needs both labels outside each of at least two folds"
        )
    pooled = train_moments[NO_FOLD]
    expand = encoder.expand
    centre = pooled.mean[:-1]
    scale = pooled.inverse_deviation()[:-1]
    penalties = penalty_path(pooled, alpha)[0] * MIN_PENALTY_RATIO ** np.linspace(
        0, 1, PATH_STEPS
    )

    def build_design_matrix(compact: np.ndarray) -> np.ndarray:
        return np.c_[np.ones(len(compact)), (expand(compact) - centre) * scale]

    warm_starts = {
        fold: np.r_[np.log(m.mean[-1] / (1 - m.mean[-1])), 0 * scale]
        for fold, m in train_moments.items()
    }
    batch_size, results = (
        max(1, HESSIAN_CELLS // (len(train_moments) * len(pooled.mean) ** 2)),
        {},
    )
    encoded_df = df.select(row_id, label, "fold", encoder.compact()).toDF(
        "key", "label", "fold", "values"
    )
    with Blocks(
        encoded_df, ["key"], tasks=math.ceil(pooled.n / ROWS_PER_TASK)
    ) as blocks:
        for steps in np.split(
            np.arange(PATH_STEPS), range(batch_size, PATH_STEPS, batch_size)
        ):
            solvers = {
                (fold, step): _newton_solver(
                    moments, scale, alpha, penalties[step], warm_starts[fold]
                )
                for fold, moments in train_moments.items()
                for step in steps
            }
            results |= _run_solvers(blocks, build_design_matrix, solvers)
            warm_starts = {fold: results[fold, steps[-1]][0] for fold in train_moments}

    deviances = np.array(
        [
            [2 * results[fold, step][1] / folds[fold].n for step in range(PATH_STEPS)]
            for fold in folds
        ]
    )
    coefficients = (results[NO_FOLD, step][0] for step in range(PATH_STEPS))
    models = [
        PenalizedModel(float(b[0] - b[1:] * scale @ centre), b[1:] * scale + 0.0)
        for b in coefficients
    ]
    return LogisticPath(
        CrossValidatedPath.of_folds(alpha, penalties, deviances), models
    )


def _run_solvers(
    blocks: Blocks, design: Callable, solvers: dict[tuple, Solver]
) -> dict[tuple, tuple]:
    """Run the solvers to completion and return their results, keyed by held-out fold and path step.

    Each step's shared Hessian is evaluated at the coefficients of the last solver that requests it.
    """
    pending = {key: next(solver) for key, solver in solvers.items()}
    results = {}
    while pending:
        shared = {
            step: np.r_[NO_FOLD, point]
            for (_, step), (point, use_shared) in pending.items()
            if use_shared
        }
        per_fold = {
            (fold, step): np.r_[fold, point]
            for (fold, step), (point, _) in pending.items()
        }
        requested = [
            shared[key[1]] if use_shared else per_fold[key]
            for key, (_, use_shared) in pending.items()
        ]
        points, point_indices = np.unique(
            [*per_fold.values()], axis=0, return_inverse=True
        )
        hessian_points, hessian_indices = np.unique(
            requested, axis=0, return_inverse=True
        )
        evaluate = partial(
            aggregate_in_chunks,
            partial(_evaluate_block, design, points, hessian_points),
            CHUNK_ROWS,
        )
        losses, gradients, held_out_losses, diagonals, hessians = blocks.total(
            evaluate, finish=list
        )
        for key, i, hessian_index in zip(
            per_fold, point_indices.ravel(), hessian_indices.ravel(), strict=True
        ):
            source_diag = hessians[hessian_index].diagonal()
            scaling = np.sqrt(
                np.divide(
                    diagonals[i],
                    source_diag,
                    out=np.zeros_like(source_diag),
                    where=source_diag > 0,
                )
            )
            hessian = hessians[hessian_index] * np.outer(scaling, scaling)
            try:
                pending[key] = solvers[key].send(
                    (losses[i], gradients[i], held_out_losses[i], hessian)
                )
            except StopIteration as stop:
                results[key] = stop.value
                del pending[key]
    return results


def _newton_solver(
    fit: Moments, scale: np.ndarray, alpha: float, penalty: float, point: np.ndarray
) -> Solver:
    """Run proximal Newton iterations for one fold and penalty, starting from ``point``.

    Coefficients use the ``scale`` of all rows; ``to_fold`` converts them to the scale of this fit's training rows.
    """
    to_fold = fit.deviation()[:-1] * scale
    l1 = penalty * alpha
    l2 = penalty * (1 - alpha)
    to_global = np.divide(1, to_fold, out=np.zeros_like(to_fold), where=to_fold > 0)

    def penalty_term(weights: np.ndarray) -> float:
        return (
            l1 * np.abs(weights[1:] * to_fold).sum()
            + l2 * ((weights[1:] * to_fold) ** 2).sum() / 2
        )

    use_shared, prev_decrease = True, np.inf
    loss, gradient, held_out_loss, hessian = yield point, use_shared
    for _ in range(MAX_ITERATIONS):
        # Eliminate the unpenalised intercept (Schur complement), leaving a penalised quadratic in the slopes.
        gradient = gradient / fit.n
        hessian = hessian / fit.n
        weighted_means = hessian[0, 1:] / hessian[0, 0]
        schur = hessian[1:, 1:] - np.outer(weighted_means, hessian[0, 1:])
        target = schur @ point[1:] - gradient[1:] + weighted_means * gradient[0]
        slopes = to_global * solve_quadratic(
            schur * np.outer(to_global, to_global),
            target * to_global,
            l1,
            l2,
            point[1:] * to_fold,
        )
        candidate = np.r_[
            point[0]
            - gradient[0] / hessian[0, 0]
            - weighted_means @ (slopes - point[1:]),
            slopes,
        ]
        if (
            decrease := penalty_term(point)
            - penalty_term(candidate)
            - gradient @ (candidate - point)
        ) < CONVERGENCE_TOLERANCE:
            return candidate, held_out_loss
        prev_objective = loss / fit.n + penalty_term(point)
        use_shared = use_shared and decrease < SLOW * prev_decrease
        loss, gradient, held_out_loss, hessian = yield candidate, use_shared
        while (
            loss / fit.n + penalty_term(candidate)
            > prev_objective + CONVERGENCE_TOLERANCE
        ):
            candidate = (candidate + point) / 2
            use_shared = False
            loss, gradient, held_out_loss, hessian = yield candidate, use_shared
        point, prev_decrease = candidate, decrease
    raise FitError("a penalised logistic fit did not converge")


def _evaluate_block(
    design: Callable, points: np.ndarray, curved: np.ndarray, block: Arrays
) -> list[np.ndarray]:
    """Compute losses, gradients and Hessian diagonals at ``points``, and full Hessians at the points in ``curved``.

    Each point is a held-out fold ID followed by the coefficients.
    """
    # Negate the rows with label 1, so that each logit is the log odds against the row's true label.
    signed = design(block["values"]) * (1.0 - 2 * block["label"])[:, None]
    is_train = points[:, :1] != block["fold"]
    logits = points[:, 1:] @ signed.T
    error_probs = np.exp(np.minimum(logits, MAX_EXPONENT))
    denominators = error_probs + 1
    error_probs /= denominators
    error_probs *= is_train
    gradients = error_probs @ signed
    diagonals = error_probs / denominators @ signed**2
    losses = np.maximum(
        np.log(denominators, out=denominators), logits, out=denominators
    )
    train_losses = np.einsum("pr,pr->p", losses, is_train)
    probs = sigmoid(curved[:, 1:] @ signed.T)
    weighted = (
        signed * sqrt_w[:, None]
        for sqrt_w in np.sqrt(probs * (1 - probs) * (curved[:, :1] != block["fold"]))
    )
    hessians = np.array([rows.T @ rows for rows in weighted])
    return [
        train_losses,
        gradients,
        losses.sum(axis=1) - train_losses,
        diagonals,
        hessians,
    ]
