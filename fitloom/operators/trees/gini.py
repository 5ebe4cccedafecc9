"""Exact Gini trees, grown until their leaves are pure.

Tree size scales with the data, so nodes are stored in a DataFrame. Large nodes are split using distributed passes.
When a level has more large nodes than fit in one pass, the rows are partitioned by node and each group of nodes
scans only its own partition. A level therefore costs a few scans of the data regardless of its width.
Once a node fits in a single task, its rows are shuffled to that task, which grows the subtree locally. Multiple
trees, such as one per fold, share the same passes.
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, least

from fitloom.functions.columns import nested_literal
from fitloom.operators.trees.exact_splits import (
    ABSENT,
    HELD_OUT,
    TRAINING,
    TreeBuilder,
    RoutingTable,
    midpoint,
    nodes_per_pass,
    leaf_assignments,
)
from fitloom.operators.trees.pruning import GiniTrees
from fitloom.plans.arrays import to_arrays, to_arrow
from fitloom.plans.blocks import Blocks
from fitloom.plans.bounded import require_at_most
from fitloom.plans.lineage import stage_table, stage_partitioned
from fitloom.plans.parallel import run_concurrently, group_with_fixed_partitions

MIN_SUBTREE_ROWS = 16_384
# A task needs several times the memory of its input cells to hold ranks, candidate splits and node paths.
MAX_SUBTREE_CELLS = 2**22
MAX_TOP_NODES = 4_000_000
LEVELS_PER_SHUFFLE = 4
GAIN_TIE_TOLERANCE = 1e-12
PARTITIONED_ROWS_SCHEMA = (
    "part bigint, features array<double>, label bigint, roles array<bigint>"
)
NODE_SCHEMA = (
    "top int, tree int, path string, feature int, threshold double, n bigint, positives bigint, "
    "alpha double, parent_alpha double, impurity_change double, train_change bigint, held_out_change bigint"
)


class GiniGain:
    """Split criterion: a node's Gini impurity minus the size-weighted mean impurity of its children."""

    def gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return gini_gain(left[..., 0], left[..., 1], right[..., 0], right[..., 1])

    def allows(self, left: np.ndarray, right: np.ndarray) -> bool:
        return True

    def tie_floor(self, best_gain: np.ndarray) -> np.ndarray:
        return best_gain - GAIN_TIE_TOLERANCE


def gini_gain(
    left_0: np.ndarray, left_1: np.ndarray, right_0: np.ndarray, right_1: np.ndarray
) -> np.ndarray:
    """Compute the Gini gain, using a form that is exactly 0 for an uninformative or one-sided split."""
    left = 0.0 + left_0 + left_1
    right = 0.0 + right_0 + right_1
    return (
        2
        * (left_1 * right - right_1 * left) ** 2
        / np.maximum(left * right * (left + right) ** 2, 1)
    )


def grow_gini_trees(
    df: DataFrame,
    feature_names: Sequence[str],
    trees: int = 1,
    subtree_rows: int | None = None,
) -> GiniTrees:
    """Grow trees 0 to ``trees`` - 1 from rows with finite ``features``, a ``label`` and per-tree ``roles``.

    Thresholds are midpoints of adjacent values; ties go to the earlier feature, then the lower threshold.
    No task receives more than ``subtree_rows`` rows (default: a fraction of the rows per core, within fixed limits).
    """
    df = df.select("features", "label", "roles")
    builder, row_limit = _grow_top_levels(df, trees, len(feature_names), subtree_rows)
    train_rows, held_out_rows = (
        builder.counts[:trees].reshape(trees, 2, 2).sum(axis=2).T
    )
    is_subtree_root = builder.counts[:, :2].all(axis=1) & (
        builder.counts.sum(axis=1) <= row_limit
    )
    routed_df = df.mapInArrow(
        partial(_route_to_subtrees, builder.routes, is_subtree_root),
        "top bigint, rows binary",
    )
    paths = builder.paths
    tree_ids = builder.tree
    row_width = len(feature_names) + 2

    def build_subtree(chunks: pa.Table) -> pa.Table:
        node = chunks["top"][0].as_py()
        samples = np.frombuffer(b"".join(chunk.as_buffer() for chunk in chunks["rows"]))
        return _subtree_table(
            samples.reshape(-1, row_width),
            node,
            tree_ids[node],
            paths[node],
            train_rows[tree_ids[node]],
        )

    subtrees_df = stage_table(
        group_with_fixed_partitions(routed_df, "top").applyInArrow(
            build_subtree, NODE_SCHEMA
        )
    )
    nodes_df = _merge_top_and_subtrees(
        builder, subtrees_df, is_subtree_root, train_rows
    )
    return GiniTrees(
        nodes_df, list(feature_names), train_rows.tolist(), held_out_rows.tolist()
    )


def subtree_row_limit(
    row_count: int, features: int, cores: int, cells: int = MAX_SUBTREE_CELLS
) -> int:
    """Return the row limit per subtree task: a fraction of the rows per core, capped at ``cells`` feature values."""
    return min(max(row_count // (4 * cores), MIN_SUBTREE_ROWS), cells // features)


def compute_pruning_alphas(
    parent: np.ndarray, gains: np.ndarray, split_counts: np.ndarray
) -> np.ndarray:
    """Compute the per-leaf penalty at which weakest-link pruning removes each split. Parents must precede children.

    Node i represents ``split_counts[i]`` splits with total gain ``gains[i]``. Working bottom-up, each split is merged
    with its highest-gain descendant groups while that raises its mean gain. A merged group is pruned as a unit.
    """
    alphas = np.zeros(len(parent))
    heaps: dict[int, list] = {}
    internal_nodes = np.flatnonzero(split_counts).tolist()
    for node in reversed(internal_nodes):
        heap = heaps.pop(node, [])
        gain = float(gains[node])
        count = int(split_counts[node])
        while heap and -heap[0][0] >= gain / count:
            _, group_gain, group_count = heapq.heappop(heap)
            gain = gain + group_gain
            count = count + group_count
        alphas[node] = gain / count
        heapq.heappush(heap, (-gain / count, gain, count))
        smaller, larger = sorted((heap, heaps.get(parent[node], [])), key=len)
        for group in smaller:
            heapq.heappush(larger, group)
        heaps[parent[node]] = larger
    for node in internal_nodes:
        if parent[node] >= 0:
            alphas[node] = min(alphas[node], alphas[parent[node]])
    return alphas


def _grow_top_levels(
    df: DataFrame, trees: int, features: int, row_limit: int | None
) -> tuple[TreeBuilder, int]:
    """Split impure nodes with more than ``row_limit`` rows; return the builder and the effective limit."""

    def filter_large_nodes(nodes: np.ndarray) -> np.ndarray:
        return nodes[
            builder.counts[nodes, :2].all(axis=1)
            & (builder.counts[nodes].sum(axis=1) > row_limit)
        ]

    with Blocks(df) as blocks:
        builder = TreeBuilder(blocks, trees, GiniGain())
        max_nodes = nodes_per_pass(features)
        cores = df.sparkSession.sparkContext.defaultParallelism
        row_limit = row_limit or subtree_row_limit(
            int(builder.counts.sum()), features, cores
        )
        level = filter_large_nodes(np.arange(trees))
        while 0 < len(level) <= max_nodes:
            level = filter_large_nodes(builder.split(level))
    if len(level):
        group_size = max(1, max_nodes >> LEVELS_PER_SHUFFLE)
        groups = np.split(level, range(group_size, len(level), group_size))
        read_partition = stage_partitioned(
            df.mapInArrow(
                partial(_partition_by_node, builder.routes, level, group_size),
                PARTITIONED_ROWS_SCHEMA,
            ),
            "part",
        )

        def grow_group(group_idx: int) -> TreeBuilder:
            return _grow_top_levels(
                read_partition(group_idx), len(groups[group_idx]), features, row_limit
            )[0]

        for group, subtrees in zip(
            groups,
            run_concurrently(df.sparkSession, grow_group, range(len(groups))),
            strict=True,
        ):
            builder.graft(group, subtrees)
            require_at_most(
                len(builder.tree), MAX_TOP_NODES, "nodes too large for a task"
            )
    return builder, row_limit


def _partition_by_node(
    routes: RoutingTable,
    level: np.ndarray,
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign the rows of the ``level`` nodes to partitions of ``size`` nodes, treating each node as a separate tree."""
    for block in map(to_arrays, batches):
        rows, nodes, held_out = leaf_assignments(routes, block)
        in_level = np.isin(nodes, level)
        partition_ids, tree_ids = np.divmod(level.searchsorted(nodes[in_level]), size)
        roles = np.where(
            tree_ids[:, None] == np.arange(size),
            np.where(held_out[in_level, None], HELD_OUT, TRAINING),
            ABSENT,
        )
        columns = (
            partition_ids,
            block["features"][rows[in_level]],
            block["label"][rows[in_level]].astype(int),
            roles,
        )
        yield pa.record_batch(
            [*map(to_arrow, columns)], ["part", "features", "label", "roles"]
        )


def _merge_top_and_subtrees(
    builder: TreeBuilder,
    subtrees_df: DataFrame,
    is_subtree_root: np.ndarray,
    train_rows: np.ndarray,
) -> DataFrame:
    """Union the top-level and subtree nodes, with pruning alphas computed over the whole tree rather than per subtree.

    A top-level split is merged with the subtree splits that have a higher alpha. Aggregating those raises its own
    alpha, which leaves fewer splits above it, so a few iterations converge to the exact fixed point.
    """
    parent = _parent_indices(builder.routes.left)
    tree_rows = np.maximum(train_rows[builder.tree], 1)
    gains = builder.gains * builder.counts[:, :2].sum(axis=1) / tree_rows
    split_counts = (builder.routes.left >= 0).astype(int)
    alpha = np.zeros(len(parent))
    while True:
        alpha = np.maximum(alpha, compute_pruning_alphas(parent, gains, split_counts))
        max_alpha = get(
            nested_literal(np.append(alpha, np.inf)[parent], "array<double>"),
            col("top"),
        )
        high_alpha_df = (
            subtrees_df.filter(col("alpha") > max_alpha)
            .groupBy("top")
            .agg(F.sum("alpha"), F.count("*"))
        )
        previous_counts = split_counts.copy()
        split_counts[is_subtree_root] = 0
        for node, gain, count in high_alpha_df.collect():
            gains[node], split_counts[node] = gain, count
        if np.array_equal(previous_counts, split_counts):
            break

    columns = _node_columns(
        builder.routes.feature,
        builder.routes.threshold,
        builder.routes.left,
        builder.counts,
        tree_rows,
        alpha,
    )
    table = _node_table(np.arange(len(parent)), builder.tree, builder.paths, columns)
    top_nodes = table.filter(~is_subtree_root & builder.counts[:, :2].any(axis=1))
    capped_df = subtrees_df.withColumns(
        {name: least(name, max_alpha) for name in ("alpha", "parent_alpha")}
    )
    return capped_df.unionByName(
        subtrees_df.sparkSession.createDataFrame(top_nodes, NODE_SCHEMA)
    ).drop("top")


def _route_to_subtrees(
    routes: RoutingTable, wanted: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize rows (features, label and held-out flag) into one binary chunk per batch and subtree."""
    for block in map(to_arrays, batches):
        rows, nodes, held_out = leaf_assignments(routes, block)
        order = np.argsort(nodes, kind="stable")
        order = order[wanted[nodes[order]]]
        samples = np.column_stack(
            [
                block["features"][rows[order]],
                block["label"][rows[order]],
                held_out[order],
            ]
        )
        roots, starts = np.unique(nodes[order], return_index=True)
        chunks = [chunk.tobytes() for chunk in np.split(samples, starts)[1:]]
        yield pa.record_batch({"top": roots, "rows": pa.array(chunks, pa.binary())})


def _subtree_table(
    samples: np.ndarray, root_id: int, tree_id: int, root_path: str, tree_rows: int
) -> pa.Table:
    feature, threshold, left, counts = _grow_subtree(
        samples[:, :-2], samples[:, -2].astype(int), samples[:, -1] > 0
    )
    paths = [root_path]
    for node in np.flatnonzero(left >= 0):
        paths += [paths[node] + "L", paths[node] + "R"]
    columns = _node_columns(feature, threshold, left, counts, tree_rows)
    return _node_table(
        np.full(len(left), root_id), np.full(len(left), tree_id), paths, columns
    )


def _grow_subtree(
    features: np.ndarray, labels: np.ndarray, held_out: np.ndarray
) -> list[np.ndarray]:
    """Grow a subtree breadth-first and return each node's feature, threshold, left child and four class counts."""
    distinct_values, ranks = zip(
        *(np.unique(column, return_inverse=True) for column in features.T), strict=True
    )
    levels, width, first_child = [], 1, 1
    rows = np.arange(len(labels))
    node = np.zeros(len(labels), int)
    while width:
        counts = np.bincount(
            4 * node + 2 * held_out[rows] + labels[rows], minlength=4 * width
        ).reshape(width, 4)
        split_mask = counts[:, :2].all(axis=1)[node] & ~held_out[rows]
        feature, threshold = _split_level(
            distinct_values,
            ranks,
            rows[split_mask],
            node[split_mask],
            labels,
            counts[:, :2],
        )
        left = np.where(feature >= 0, 2 * np.cumsum(feature >= 0) - 2, -1)
        levels.append(
            (feature, threshold, np.where(feature >= 0, first_child + left, -1), counts)
        )
        rows = rows[feature[node] >= 0]
        node = node[feature[node] >= 0]
        node = left[node] + (features[rows, feature[node]] > threshold[node])
        width = 2 * int((feature >= 0).sum())
        first_child += width
    return [np.concatenate(field) for field in zip(*levels, strict=True)]


def _split_level(
    distinct_values: Sequence[np.ndarray],
    ranks: Sequence[np.ndarray],
    rows: np.ndarray,
    node: np.ndarray,
    labels: np.ndarray,
    totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the best feature (-1 if none) and threshold for each node in a level, using one sort per feature."""
    totals = totals * totals.all(axis=1, keepdims=True)
    offsets = np.cumsum(totals, axis=0) - totals
    # Pack node, value rank and label into one integer, so a plain sort orders the rows along with their labels.
    node_and_label = (node << 32) + labels[rows]
    candidates = []
    for feature_idx, (values, rank) in enumerate(
        zip(distinct_values, ranks, strict=True)
    ):
        keys = np.sort(node_and_label + (rank[rows] << 1))
        sorted_nodes = keys >> 32
        sorted_ranks = (keys & 0xFFFFFFFF) >> 1
        boundaries = np.flatnonzero(
            (sorted_nodes[:-1] == sorted_nodes[1:])
            & (sorted_ranks[:-1] != sorted_ranks[1:])
        )
        node_ids = sorted_nodes[boundaries]
        cum_positives = np.cumsum(keys & 1)[boundaries]
        left_0 = boundaries + 1 - cum_positives - offsets[node_ids, 0]
        left_1 = cum_positives - offsets[node_ids, 1]
        gain = gini_gain(
            left_0, left_1, totals[node_ids, 0] - left_0, totals[node_ids, 1] - left_1
        )
        candidates.append(
            (
                node_ids,
                gain,
                np.full(len(node_ids), feature_idx),
                midpoint(
                    values[sorted_ranks[boundaries]],
                    values[sorted_ranks[boundaries + 1]],
                ),
            )
        )
    node_ids, gain, candidate_features, candidate_thresholds = (
        np.concatenate(field) for field in zip(*candidates, strict=True)
    )
    best_gain = np.zeros(len(totals))
    np.maximum.at(best_gain, node_ids, gain)
    tied = np.flatnonzero(gain >= best_gain[node_ids] - GAIN_TIE_TOLERANCE)
    split_nodes, first = np.unique(node_ids[tied], return_index=True)
    feature = np.full(len(totals), -1)
    threshold = np.zeros(len(totals))
    feature[split_nodes], threshold[split_nodes] = (
        candidate_features[tied[first]],
        candidate_thresholds[tied[first]],
    )
    return feature, threshold


def _parent_indices(left: np.ndarray) -> np.ndarray:
    parent = np.full(len(left), -1)
    internal_nodes = np.flatnonzero(left >= 0)
    parent[left[internal_nodes]] = parent[left[internal_nodes] + 1] = internal_nodes
    return parent


def _node_columns(
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
    counts: np.ndarray,
    tree_rows: np.ndarray | int,
    alpha: np.ndarray | None = None,
) -> dict[str, np.ndarray | pa.Array]:
    """Build the node columns described in ``GiniTrees``. If omitted, ``alpha`` is computed as for a standalone tree."""
    is_leaf, parent = left < 0, _parent_indices(left)
    negatives, positives = counts[:, 0], counts[:, 1]
    n = negatives + positives
    gain = (
        gini_gain(
            negatives[left], positives[left], negatives[left + 1], positives[left + 1]
        )
        * n
        / tree_rows
    )
    if alpha is None:
        alpha = compute_pruning_alphas(parent, gain, ~is_leaf)
    correct = np.where(
        (positives > negatives)[:, None], counts[:, 1::2], counts[:, ::2]
    )
    change = np.where(
        is_leaf[:, None], correct, correct - correct[left] - correct[left + 1]
    )
    return {
        "feature": pa.array(feature, pa.int32(), mask=is_leaf),
        "threshold": pa.array(threshold, mask=is_leaf),
        "n": n,
        "positives": positives,
        "alpha": np.where(is_leaf, 0.0, alpha),
        "parent_alpha": np.append(alpha, np.inf)[parent],
        "impurity_change": np.where(
            is_leaf, 2.0 * negatives * positives / np.maximum(n, 1) / tree_rows, gain
        ),
        "train_change": change[:, 0],
        "held_out_change": change[:, 1],
    }


def _node_table(
    top_node_ids: np.ndarray, tree_ids: np.ndarray, paths: list[str], columns: dict
) -> pa.Table:
    return pa.table(
        {
            "top": top_node_ids.astype(np.int32),
            "tree": tree_ids.astype(np.int32),
            "path": paths,
            **columns,
        }
    )
