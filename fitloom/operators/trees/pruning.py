"""Cost-complexity pruning implemented as queries over a node table.

Pruning at ``alpha`` keeps the smallest subtree that minimises impurity + alpha * leaves. Each node stores the
alpha at which its split is pruned, so all pruned trees and their accuracies can be derived from running sums
over the nodes. A tree is grown once and never refitted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    col,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fitloom.functions.columns import nested_literal, vector
from fitloom.functions.vectors import array_sum
from fitloom.operators.errors import FitError
from fitloom.operators.ordering import mark_best
from fitloom.operators.selection import TIE_TOLERANCE
from fitloom.operators.trees.exact_splits import RoutingTable, route_to_leaves
from fitloom.plans.arrays import numpy_udf, to_numpy
from fitloom.plans.bounded import create_small_dataframe
from fitloom.plans.lineage import checkpoint, stage_table
from fitloom.plans.ranges import RangePartitionedWindow

ALPHA_TIE_RATIO = 1 + 1e-9
MAX_BROADCAST_NODES = 250_000
SLICE_ROWS = 200_000
IMPORTANCE_TIE_TOLERANCE = 1e-12
NODE_TYPE = "struct<path:string,n:bigint,positives:bigint>"
IMPORTANCE_SCHEMA = (
    "feature string, splits bigint, gini_drop double, importance double, rank int"
)


@dataclass(frozen=True)
class GiniTrees:
    """Fully grown trees with their training and held-out row counts.

    ``nodes`` has one row per ``tree`` and ``path``, holding the split (``feature``, ``threshold``), the training
    counts (``n``, ``positives``), the penalty ``alpha`` at which the node becomes a leaf and the ``parent_alpha``
    at which it is removed. The ``_change`` columns hold the change in the tree's impurity and in its correctly
    classified training and held-out row counts when the node becomes a leaf.
    """

    nodes: DataFrame
    feature_names: Sequence[str]
    train_rows: Sequence[int]
    held_out_rows: Sequence[int]

    def node_table(self, tree: int = 0, alpha: float | None = None) -> DataFrame:
        """Return one tree's nodes, pruned at ``alpha`` if given, with feature names, ``gini`` and the majority class."""
        nodes_df = self.nodes.filter(col("tree") == tree)
        positive_rate = col("positives") / col("n")
        if alpha is not None:
            split_cols = {
                name: when(col("alpha") > alpha, col(name))
                for name in ("feature", "threshold")
            }
            nodes_df = nodes_df.filter(col("parent_alpha") > alpha).withColumns(
                split_cols
            )
        return nodes_df.select(
            "path",
            get(
                nested_literal(self.feature_names, "array<string>"), col("feature")
            ).alias("feature"),
            "threshold",
            "n",
            "positives",
            (2 * positive_rate * (1 - positive_rate)).alias("gini"),
            _majority_class().alias("predicted"),
        )

    def feature_importance(
        self, tree: int = 0, alpha: float | None = None
    ) -> DataFrame:
        """Return each feature's split count and Gini importance in one tree, pruned at ``alpha`` if given.

        Unused features are included. ``gini_drop`` weights each split by its fraction of the rows, ``importance`` is
        the feature's fraction of the total impurity decrease, and ``rank`` starts at 1, with ties sharing a rank.
        """
        splits_df = self.nodes.filter((col("tree") == tree) & isnotnull("feature"))
        retained_df = (
            splits_df if alpha is None else splits_df.filter(col("alpha") > alpha)
        )
        counts = np.zeros(len(self.feature_names), int)
        gains = np.zeros(len(self.feature_names))
        for feature, count, gain in (
            retained_df.groupBy("feature")
            .agg(F.count("*"), F.sum("impurity_change"))
            .collect()
        ):
            counts[feature], gains[feature] = count, gain
        ranks = 1 + (gains > gains[:, None] + IMPORTANCE_TIE_TOLERANCE).sum(axis=1)
        rows = zip(
            self.feature_names,
            counts,
            gains,
            gains / (gains.sum() or 1),
            ranks,
            strict=True,
        )
        return create_small_dataframe(self.nodes.sparkSession, rows, IMPORTANCE_SCHEMA)

    def pruning_path(self, tree: int = 0) -> DataFrame:
        """Return ``alpha``, ``leaves``, ``impurity`` and the train and test accuracy for each pruning ``step``.

        The first step has alpha 0. The final step, where only the root remains, is excluded.
        """
        changes = {
            "leaves": when(isnull("feature"), 1).otherwise(-1),
            "impurity": col("impurity_change"),
            "train": col("train_change"),
            "held_out": col("held_out_change"),
        }
        per_alpha = self.nodes.filter(col("tree") == tree).groupBy("alpha")
        per_alpha = per_alpha.agg(
            *(F.sum(change).alias(name) for name, change in changes.items())
        )
        alpha_window = RangePartitionedWindow(checkpoint(per_alpha), ["alpha"])
        totals = zip(changes, alpha_window.running_sums(*changes), strict=True)
        previous_totals = {name: total - col(name) for name, total in totals}
        # A step ends when the next alpha exceeds the previous one by more than the tie tolerance.
        lagged_df = alpha_window.with_columns(
            previous=alpha_window.lags("alpha", 1)[0], **previous_totals
        )
        boundaries_df = lagged_df.filter(
            col("alpha") > col("previous") * ALPHA_TIE_RATIO
        )
        step_window = RangePartitionedWindow(
            checkpoint(boundaries_df.select(col("previous").alias("alpha"), *changes)),
            ["alpha"],
        )
        return step_window.with_columns(step=step_window.row_number() - 1).select(
            col("step").cast("int"),
            "alpha",
            "leaves",
            "impurity",
            try_divide("train", lit(self.train_rows[tree])).alias("train_accuracy"),
            try_divide("held_out", lit(self.held_out_rows[tree])).alias(
                "test_accuracy"
            ),
        )

    def cross_validate(self, steps: DataFrame, fold_trees: Sequence[int]) -> DataFrame:
        """Return the mean and standard deviation of held-out accuracy for the fold trees pruned at each step's alpha.

        ``is_best`` marks the highest mean; ties go to the larger alpha.
        """
        folds = {
            f"fold_{tree}": tree
            for tree in fold_trees
            if self.train_rows[tree] and self.held_out_rows[tree]
        }
        changes = [
            F.sum(when(col("tree") == tree, col("held_out_change"))).alias(name)
            for name, tree in folds.items()
        ]
        events = self.nodes.filter(col("tree").isin(*fold_trees)).groupBy(
            col("alpha").alias("at")
        )
        events = events.agg(lit(-1).alias("step"), *changes)
        eval_points_df = steps.select(
            "step", "alpha", (col("alpha") * ALPHA_TIE_RATIO).alias("at")
        )
        window = RangePartitionedWindow(
            checkpoint(events.unionByName(eval_points_df, allowMissingColumns=True)),
            ["at", "step"],
        )
        correct_counts = zip(
            window.running_sums(*folds) if folds else [], folds.values(), strict=True
        )
        accuracies = vector(
            num_correct / self.held_out_rows[tree]
            for num_correct, tree in correct_counts
        )
        scored_df = window.with_columns(accuracies=accuracies).filter(col("step") >= 0)
        scored_df = scored_df.withColumn("mean_accuracy", _mean(col("accuracies")))
        stddev = sqrt(
            _mean(
                transform(
                    "accuracies", lambda value: (value - col("mean_accuracy")) ** 2
                )
            )
        )
        summary_df = checkpoint(
            scored_df.select(
                "step", "alpha", "mean_accuracy", stddev.alias("std_accuracy")
            )
        )
        return mark_best(
            summary_df, "mean_accuracy", TIE_TOLERANCE, prefer=[-col("step")]
        )


def predict_with_tree(
    df: DataFrame,
    nodes_df: DataFrame,
    feature_names: Sequence[str],
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Score ``features`` with a ``node_table``, adding the ``leaf``, its label 1 probability and its majority class.

    Up to ``max_broadcast_nodes`` of the largest nodes, selected from a histogram of node sizes, are sent to every task.
    For larger trees, rows that continue past those nodes are cogrouped with their remaining subtree in one shuffle.
    """
    feature_idx = (
        array_position(
            nested_literal(list(feature_names), "array<string>"), col("feature")
        ).cast("int")
        - 1
    )
    nodes_df = nodes_df.select(
        "path", feature_idx.alias("feature"), "threshold", "n", "positives"
    )
    size_bucket = floor(8 * log2("n"))
    if not (
        histogram := sorted(
            nodes_df.groupBy(size_bucket).count().collect(), reverse=True
        )
    ):
        raise FitError("the tree has no training rows")
    buckets, counts = np.array(histogram).T
    is_broadcast = size_bucket > int(
        buckets[counts.cumsum() > max_broadcast_nodes].max(initial=-1)
    )
    top_nodes = nodes_df.filter(is_broadcast).toArrow()
    routed_df = df.withColumn(
        "_node", numpy_udf(_make_tree_router(top_nodes), NODE_TYPE)("features")
    )
    if counts.sum() > max_broadcast_nodes:
        routed_df = _predict_in_subtrees(
            stage_table(routed_df),
            nodes_df.filter(~is_broadcast),
            set(top_nodes["path"].to_pylist()),
        )
    return routed_df.select(*df.columns, "_node.*").select(
        *df.columns,
        col("path").alias("leaf"),
        (col("positives") / col("n")).alias("probability"),
        _majority_class().alias("predicted"),
    )


def _majority_class() -> Column:
    return (2 * col("positives") > col("n")).cast("int")


def _mean(values: Column) -> Column:
    return try_divide(array_sum(values), size(values))


def _make_tree_router(
    nodes: pa.Table, root_path: str = ""
) -> Callable[[np.ndarray], pa.Array]:
    """Return a function mapping features to the last node reached, with null counts if it is not in ``nodes``."""
    index_by_path = {path: i for i, path in enumerate(nodes["path"].to_pylist())}
    internal_paths = nodes.filter(nodes["feature"].is_valid())["path"].to_pylist()
    paths = [root_path, *(path + side for path in internal_paths for side in "LR")]
    left_by_path = dict(zip(internal_paths, range(1, len(paths), 2), strict=True))
    ordered_nodes = nodes.take(
        pa.array([index_by_path.get(path) for path in paths], pa.int64())
    ).combine_chunks()
    routes = RoutingTable(
        feature=to_numpy(ordered_nodes["feature"].fill_null(-1)),
        threshold=to_numpy(ordered_nodes["threshold"]),
        missing_right=np.zeros(len(paths), bool),
        left=np.array([left_by_path.get(path, -1) for path in paths]),
    )
    counts = [ordered_nodes[name].chunk(0) for name in ("n", "positives")]
    node_structs = pa.StructArray.from_arrays(
        [pa.array(paths), *counts], ["path", "n", "positives"]
    )
    return lambda features: node_structs.take(route_to_leaves(routes, features))


def _predict_in_subtrees(
    rows: DataFrame, nodes_df: DataFrame, top: set[str]
) -> DataFrame:
    """Route rows that stopped just below the ``top`` paths to their leaves, salting subtrees that have many rows."""

    def find_subtree_roots(paths: np.ndarray) -> pa.Array:
        prefixes_per_path = (
            (path[:end] for end in range(len(path) + 1)) for path in paths
        )
        return pa.array(
            [
                next(prefix for prefix in prefixes if prefix not in top)
                for prefixes in prefixes_per_path
            ],
            pa.string(),
        )

    def predict_group(pending_rows: pa.Table, subtree: pa.Table) -> pa.Table:
        router = _make_tree_router(subtree, subtree["_root"][0].as_py())
        leaves = (
            router(to_numpy(pending_rows["features"]))
            if len(pending_rows)
            else pending_rows["_node"]
        )
        return pending_rows.drop_columns(["_node", "_root", "_slice"]).append_column(
            "_node", leaves
        )

    is_pending = isnull("_node.n")
    num_slices = ceil(F.count("*") / SLICE_ROWS).alias("_slices")
    pending_df = rows.filter(is_pending).withColumn("_root", col("_node.path"))
    # Safe to broadcast: there are at most len(top) + 1 subtree roots.
    slice_counts_df = broadcast(checkpoint(pending_df.groupBy("_root").agg(num_slices)))
    salted_df = pending_df.join(slice_counts_df, "_root").withColumn(
        "_slice", pmod(xxhash64(*rows.columns), "_slices")
    )
    replicated_df = nodes_df.withColumn(
        "_root", numpy_udf(find_subtree_roots, "string")("path")
    ).join(slice_counts_df, "_root")
    replicated_df = replicated_df.withColumn(
        "_slice", explode(sequence(lit(0), col("_slices") - 1))
    )
    cogrouped = (
        salted_df.drop("_slices")
        .groupBy("_root", "_slice")
        .cogroup(replicated_df.groupBy("_root", "_slice"))
    )
    return rows.filter(~is_pending).unionByName(
        cogrouped.applyInArrow(predict_group, rows.schema)
    )
