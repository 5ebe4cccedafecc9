"""Subtree totals over a forest of parent edges, using centroid decomposition.

A component's centroid is its deepest node whose subtree holds more than half of the component's weight. The nodes
with that property are exactly those on the path from the centroid to the root. The values in the centroid's subtree
are summed and added along that path, and the centroid is removed. Each remaining component has at most half the
weight, so a tree of any depth needs only a logarithmic number of splits.

Components too large for one task are split with distributed joins and aggregations. The rest are hash-partitioned
across tasks, and each task continues the decomposition locally for all of its components at once.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from fitloom.plans.arrays import to_numpy
from fitloom.plans.joins import join_summary
from fitloom.plans.lineage import checkpoint, stage_table
from fitloom.plans.parallel import group_with_fixed_partitions, get_shuffle_partitions

MIN_TASK_NODES = 512
MAX_TASK_NODES = 250_000


def compute_subtree_totals(
    nodes: DataFrame,
    paths: DataFrame,
    values: Sequence[str],
    task_nodes: int | None = None,
) -> DataFrame:
    """Return ``nodes`` with each integer column in ``values`` replaced by its sum over the node's subtree.

    Each row of ``nodes`` has the ids ``node``, ``parent`` and ``top`` (the root), its ``depth``, a ``path`` through
    the node, and its subtree ``weight``, to which every node contributes at least 1. A tree is rooted at its ``top``
    even if that node has a parent. ``paths`` lists the ``node`` and ``parent`` at each step of each ``path`` from the
    root down, with the number of remaining steps in ``left``. ``task_nodes`` is the maximum size of a component
    processed in one task and defaults to one task's share of all nodes. It does not affect the result.
    """
    num_nodes, columns = nodes.count(), nodes.columns
    nodes_per_partition = math.ceil(
        num_nodes / get_shuffle_partitions(nodes.sparkSession)
    )
    size_limit = task_nodes or min(
        max(nodes_per_partition, MIN_TASK_NODES), MAX_TASK_NODES
    )
    nodes = nodes.withColumns({f"cut_{name}": lit(0).cast("bigint") for name in values})
    small_components = []
    while not (
        large_components := checkpoint(
            _summarize_components(nodes).filter(col("members") > size_limit)
        )
    ).isEmpty():
        sized_nodes = join_summary(nodes, large_components, ["top"], "members", "left")
        small_components.append(
            sized_nodes.filter("members is null").select(*nodes.columns)
        )
        nodes = stage_table(
            _split_at_centroids(
                sized_nodes.filter("members is not null"), paths, values
            ).select(*nodes.columns)
        )
    all_nodes = reduce(DataFrame.unionByName, small_components, nodes)
    all_nodes = all_nodes.withColumn(
        "task", pmod(xxhash64("top"), lit(max(1, math.ceil(num_nodes / size_limit))))
    )
    schema = nodes.select(*columns).drop("top", "weight").schema
    return group_with_fixed_partitions(all_nodes, "task").applyInArrow(
        lambda rows: _aggregate_local_subtrees(rows, values).select(schema.names),
        schema,
    )


def compute_local_subtree_sums(
    parents: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the subtree sums of each column of ``values`` for an in-memory forest. Roots have parent -1."""
    totals = np.zeros_like(values)
    nodes = np.arange(len(parents))
    weights = weights.copy()
    while len(nodes):
        roots = _tops(parents)
        on_path = 2 * weights > weights[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents >= 0)]] = False
        is_cut = is_centroid[_tops(np.where(is_centroid, -1, parents))]

        cut_values = np.zeros((len(nodes), values.shape[1]), values.dtype)
        cut_weights = np.zeros_like(weights)
        np.add.at(cut_values, roots[is_cut], values[nodes[is_cut]])
        cut_weights[roots[is_centroid]] = weights[is_centroid]
        totals[nodes[on_path]] += cut_values[roots[on_path]]
        weights[on_path] -= cut_weights[roots[on_path]]

        keep_mask = ~is_centroid
        new_indices = np.append(np.where(keep_mask, np.cumsum(keep_mask) - 1, -1), -1)
        nodes = nodes[keep_mask]
        parents = new_indices[parents[keep_mask]]
        weights = weights[keep_mask]
    return totals


def _summarize_components(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("top").agg(
        count("*").alias("members"), F.max("weight").alias("whole")
    )


def _split_at_centroids(
    nodes: DataFrame, paths: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Split each component at its centroid. The ``cut_`` columns accumulate the values cut from a node's subtree."""
    on_path = 2 * col("weight") > col("whole")
    is_centroid = col("node") == col("centroid.node")
    deepest_node = F.max(struct("depth", "node", "weight")).alias("centroid")
    centroids = checkpoint(
        nodes.filter(on_path).groupBy("top", "members").agg(deepest_node)
    )
    join_on_root = partial(join_summary, by=["top"], size="members")

    # A node descends from the centroid if its path passes through the centroid before reaching it. The centroid's
    # child on that path becomes its new root.
    centroid_keys = centroids.select(
        col("centroid.node").alias("parent"), "top", "members"
    )
    child_edges = join_summary(
        paths.select("path", "node", "parent", "left"),
        centroid_keys,
        ["parent"],
        "members",
    )
    child_edges = child_edges.select(
        "top", "path", col("node").alias("exit"), (col("left") + 1).alias("steps")
    )
    assigned_nodes = join_summary(
        join_on_root(nodes.drop("members"), centroids),
        child_edges,
        ["top", "path"],
        "steps",
        "left",
    )
    new_root = when(is_centroid, col("node")).when(
        col("depth") > col("centroid.depth"), col("exit")
    )
    assigned_nodes = stage_table(
        assigned_nodes.withColumn("new_top", new_root).drop("exit", "steps")
    )

    sums = (F.sum(name).alias(f"total_{name}") for name in values)
    totals = (
        assigned_nodes.filter("new_top is not null")
        .groupBy("top", "members")
        .agg(*sums)
    )
    updates = {
        "top": coalesce("new_top", "top"),
        "weight": col("weight")
        - when(on_path & ~is_centroid, col("centroid.weight")).otherwise(0),
    }
    for name in values:
        # The centroid remains as a single-node component that counts its own value, so exclude that value here.
        cut_total = col(f"total_{name}") - when(is_centroid, col(name)).otherwise(0)
        updates[f"cut_{name}"] = col(f"cut_{name}") + when(
            on_path, cut_total
        ).otherwise(0)
    return join_on_root(assigned_nodes.drop("members"), totals).withColumns(updates)


def _aggregate_local_subtrees(rows: pa.Table, values: Sequence[str]) -> pa.Table:
    parents = pc.index_in(rows["parent"], rows["node"].combine_chunks())
    parents = pc.if_else(
        pc.equal(rows["top"].take(parents), rows["top"]), parents, -1
    ).fill_null(-1)
    node_values = np.column_stack([to_numpy(rows[name]) for name in values])
    for name, totals in zip(
        values,
        compute_local_subtree_sums(
            to_numpy(parents), to_numpy(rows["weight"]), node_values
        ).T,
    ):
        rows = rows.drop_columns(name).append_column(
            name, pa.array(totals + to_numpy(rows[f"cut_{name}"]))
        )
    return rows


def _tops(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node's component by pointer jumping."""
    ancestors = np.where(parents < 0, np.arange(len(parents)), parents)
    while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
        ancestors = next_ancestors
    return ancestors
