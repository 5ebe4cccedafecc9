"""Random forest regression with squared-error splits and leaves that predict the mean response."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from fitloom.functions.randomness import DEFAULT_SEED
from fitloom.operators.trees.binned import leaf_values
from fitloom.operators.trees.forest import (
    LAST_OUT_OF_BAG_DRAW,
    POISSON_QUANTILES,
    BaggedTrees,
    ForestTrainer,
    Predictors,
    SplitRule,
    bag_draws,
    bag_key,
    bin_codes,
    binned_block,
    leaves_by_chunk,
)
from fitloom.plans.arrays import Arrays, numpy_udf

DEFAULT_DEPTH = 7


@dataclass(frozen=True)
class RegressionForest:
    """A fitted regression forest. ``means`` holds the mean in-bag response for each tree and leaf."""

    predictors: Predictors
    trees: BaggedTrees
    means: np.ndarray

    def with_predictions(
        self, df: DataFrame, row_id: str, is_training_row: Column
    ) -> DataFrame:
        """Add the out-of-bag tree count ``oob_trees`` and those trees' mean prediction ``predicted`` (null if none)."""
        trees, means = self.trees, self.means

        def sum_oob_predictions(
            keys: np.ndarray, is_training: np.ndarray, features: np.ndarray
        ) -> Arrays:
            oob_counts = np.zeros(len(keys), np.int32)
            total = np.zeros(len(keys))
            for chunk, leaves in leaves_by_chunk(
                trees, bin_codes(trees.thresholds, features)
            ):
                is_oob = ~is_training | (
                    bag_draws(trees, chunk, keys) <= LAST_OUT_OF_BAG_DRAW
                )
                oob_counts += is_oob.sum(axis=0, dtype=np.int32)
                total += sum(leaf_values(means[chunk], leaves) * is_oob)
            return {"voters": oob_counts, "total": total}

        oob_udf = numpy_udf(sum_oob_predictions, "struct<voters:int,total:double>")
        scored_df = df.withColumn(
            "_tally",
            oob_udf(bag_key(row_id), is_training_row, self.predictors.vector()),
        )
        output_cols = {
            "oob_trees": col("_tally.voters"),
            "predicted": try_divide("_tally.total", "_tally.voters"),
        }
        return scored_df.withColumns(output_cols).drop("_tally")


def fit_regression_forest(
    df: DataFrame,
    row_id: str,
    response: str,
    predictors: Predictors,
    trees: int = 500,
    mtry: int | None = None,
    depth: int = DEFAULT_DEPTH,
    seed: int = DEFAULT_SEED,
) -> RegressionForest:
    """Fit a forest to a finite response, sampling ``mtry`` predictors per split (default: one third of them)."""
    mtry = mtry or max(len(predictors.names) // 3, 1)
    prepare_block = partial(binned_block, predictors.thresholds, float)
    with ForestTrainer(df, row_id, response, predictors, prepare_block) as trainer:
        fitted_trees, (counts, sums) = trainer.grow_by(
            SplitRule(_histograms, np.add, _squared_error_reduction),
            trees,
            mtry,
            depth,
            seed,
        )
    global_mean = sums.sum() / max(counts.sum(), 1)
    return RegressionForest(
        predictors,
        fitted_trees,
        np.where(counts > 0, sums / np.maximum(counts, 1), global_mean),
    )


def _histograms(trees: BaggedTrees, tried: np.ndarray, block: Arrays) -> np.ndarray:
    """Return bootstrap-weighted row counts and response sums by tree, node, candidate predictor and bin."""
    (_, num_nodes, mtry), num_bins = tried.shape, max(map(len, trees.thresholds)) + 1
    weight_by_draw = POISSON_QUANTILES.searchsorted(np.arange(2**16)).astype(float)
    rows = np.arange(len(block["key"]))
    sums = np.empty((2, len(tried), num_nodes, mtry, num_bins))
    for chunk, leaves in leaves_by_chunk(trees, block["codes"]):
        bag_weights = weight_by_draw[bag_draws(trees, chunk, block["key"])]
        for tree, (node, sample_weights) in enumerate(
            zip(leaves.astype(np.intp), bag_weights, strict=True), chunk.start
        ):
            for candidate_idx in range(mtry):
                flat_idx = (
                    node * num_bins
                    + block["codes"][tried[tree, node, candidate_idx], rows]
                )
                for stat_idx, weights in enumerate(
                    (sample_weights, sample_weights * block["label"])
                ):
                    sums[stat_idx, tree, :, candidate_idx] = np.bincount(
                        flat_idx, weights, num_nodes * num_bins
                    ).reshape(num_nodes, num_bins)
    return sums


def _squared_error_reduction(
    left: np.ndarray, left_sum: np.ndarray, right: np.ndarray, right_sum: np.ndarray
) -> np.ndarray:
    """Return the reduction in the sum of squared errors, which is exactly 0 for a one-sided split."""
    mean_diff = left_sum / np.maximum(left, 1) - right_sum / np.maximum(right, 1)
    return mean_diff**2 * left * right / np.maximum(left + right, 1)
