"""Model-agnostic cross-validation and grid search.

``cross_val_score`` and ``grid_search`` take a fit function, so they also work with MLlib estimators. The
library's own model families fit all folds and candidates in shared passes over the data and only use
``GridSearch`` to report their results.
"""

import itertools
import math
import statistics
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.plans.bounded import create_small_dataframe
from fitloom.plans.parallel import run_concurrently

TIE_TOLERANCE = 1e-12
NO_FOLD = -1

Model = TypeVar("Model")


def expand_grid(grid: Mapping[str, Sequence[Any]]) -> list[dict[str, Any]]:
    """Return every combination of parameter values, with the first parameter varying slowest."""
    return [
        dict(zip(grid, values, strict=True))
        for values in itertools.product(*grid.values())
    ]


def mean_score(scores: Sequence[float | None]) -> float | None:
    """Return the mean score, ignoring folds that could not be scored."""
    valid_scores = [score for score in scores if score is not None]
    return statistics.fmean(valid_scores) if valid_scores else None


def best_candidate_index(fold_scores: Sequence[Sequence[float | None]]) -> int:
    """Return the index of the candidate with the highest mean score. Ties go to the first candidate."""
    means = [
        -math.inf if mean is None else mean for mean in map(mean_score, fold_scores)
    ]
    return next(
        index for index, mean in enumerate(means) if mean >= max(means) - TIE_TOLERANCE
    )


@dataclass(frozen=True)
class GridSearch(Generic[Model]):
    """Grid search result: each candidate's held-out scores and the best candidate's ``model``, refitted on all rows."""

    candidates: Sequence[Mapping[str, Any]]
    fold_scores: Sequence[Sequence[float | None]]
    model: Model

    @property
    def best(self) -> Mapping[str, Any]:
        return self.candidates[best_candidate_index(self.fold_scores)]

    def to_table(self, spark: SparkSession, param_schema: str) -> DataFrame:
        """Return a row per candidate: the ``param_schema`` columns, ``fold_scores``, ``mean_score`` and ``is_best``."""
        best_index = best_candidate_index(self.fold_scores)
        rows = [
            {
                **candidate,
                "fold_scores": list(scores),
                "mean_score": mean_score(scores),
                "is_best": index == best_index,
            }
            for index, (candidate, scores) in enumerate(
                zip(self.candidates, self.fold_scores, strict=True)
            )
        ]
        return create_small_dataframe(
            spark,
            rows,
            f"{param_schema}, fold_scores array<double>, mean_score double, is_best boolean",
        )


def cross_val_score(
    df: DataFrame,
    k: int,
    fit: Callable[[DataFrame], Model],
    score: Callable[[Model, DataFrame], float | None],
) -> list[float | None]:
    """Score each ``fold`` from 0 to k - 1 with a model fitted on the other folds. Folds run concurrently."""

    def score_fold(fold: int) -> float | None:
        return score(
            fit(df.filter(col("fold") != fold)), df.filter(col("fold") == fold)
        )

    return run_concurrently(df.sparkSession, score_fold, range(k))


def grid_search(
    df: DataFrame,
    k: int,
    grid: Mapping[str, Sequence[Any]],
    fit: Callable[..., Model],
    score: Callable[[Model, DataFrame], float | None],
) -> GridSearch[Model]:
    """Cross-validate ``fit(df, **params)`` over the grid and refit the best candidate. Higher scores are better."""
    candidates = expand_grid(grid)
    fold_scores = [
        cross_val_score(df, k, partial(fit, **candidate), score)
        for candidate in candidates
    ]
    return GridSearch(
        candidates,
        fold_scores,
        fit(df, **candidates[best_candidate_index(fold_scores)]),
    )
