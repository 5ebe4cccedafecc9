import numpy as np
import pytest
from pytest import approx

from fitloom.operators.trees import exact_splits, pruning
from fitloom.operators.trees.gini import grow_gini_trees, subtree_row_limit
from fitloom.operators.trees.pruning import predict_with_tree
from fitloom.plans.blocks import Blocks
from tests import brute_force
from tests.helpers import to_pandas, create_df_from_arrays


def generate_edge_case_rows(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate heavy tails, ties, duplicate and constant columns, and one-third duplicate rows with mixed labels."""
    rng = np.random.default_rng(seed)
    x = np.c_[rng.standard_cauchy(360) ** 3, rng.integers(0, 4, (360, 2)), np.ones(360)]
    x[:, 2], x[::3] = x[:, 1], x[0]
    return x, (rng.random(360) < 0.25 + 0.3 * (x[:, 0] > 0) + 0.1 * x[:, 1]).astype(int)


def grow(spark, x, y, held_out=False, subtree_rows=None):
    roles = np.where(
        np.broadcast_to(held_out, len(y)), exact_splits.HELD_OUT, exact_splits.TRAINING
    )
    df = create_df_from_arrays(spark, features=x, label=y, roles=roles[:, None])
    return grow_gini_trees(
        df, [str(index) for index in range(x.shape[1])], subtree_rows=subtree_rows
    )


@pytest.mark.parametrize(("seed", "subtree_rows"), [(0, 1_000), (1, 60)])
def test_tree_and_pruning_path_are_independent_of_subtree_row_limit(
    spark, monkeypatch, seed, subtree_rows
):
    monkeypatch.setattr(exact_splits, "SPANS_PER_PASS", 5)
    (x, y), held_out = generate_edge_case_rows(seed), np.arange(360) % 5 == 0
    trees = grow(spark, x, y, held_out, subtree_rows)
    expected = brute_force.fit_gini_tree(x[~held_out], y[~held_out])
    nodes = trees.nodes.select(
        "path", "feature", "threshold", "n", "positives"
    ).collect()
    assert {row.path: row[1:] for row in nodes} == {
        path: tuple(node.values()) for path, node in expected.items()
    }

    expected_steps = [
        (
            step,
            alpha,
            len(leaves),
            sum(brute_force.compute_node_risk(expected, leaf) for leaf in leaves),
        )
        + tuple(
            brute_force.compute_tree_accuracy(expected, leaves, x[mask], y[mask])
            for mask in (~held_out, held_out)
        )
        for step, (alpha, leaves) in enumerate(
            brute_force.compute_pruning_path(expected)
        )
    ]
    assert to_pandas(trees.pruning_path(), "step").to_numpy() == approx(
        np.array(expected_steps, float), rel=1e-10
    )


def test_rows_scanned_per_level_scale_linearly_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(exact_splits, "SPANS_PER_PASS", 2)
    row_counts = {}
    rows_scanned = []
    original_total = Blocks.total

    def spy_total(blocks, *args):
        if blocks not in row_counts:
            row_counts[blocks] = original_total(
                blocks, lambda block: len(block["label"])
            )
        rows_scanned.append(row_counts[blocks])
        return original_total(blocks, *args)

    def measure_scans_per_level(depth: int) -> float:
        """Return full scans per level of a balanced tree, built from 64-row groups with a linearly rising positive rate."""
        group_ids, offsets = np.divmod(np.arange(64 << depth), 64)
        rows_scanned.clear()
        trees = grow(
            spark,
            group_ids[:, None] * 1.0,
            (offsets <= group_ids * (64 >> depth)).astype(int),
            subtree_rows=64,
        )
        assert trees.nodes.count() == 2 ** (depth + 1) - 1
        return sum(rows_scanned) / len(group_ids) / depth

    monkeypatch.setattr(Blocks, "total", spy_total)
    assert measure_scans_per_level(4) <= measure_scans_per_level(3) <= 4


def test_zero_gain_split_is_taken_and_pruned_with_its_subtree(spark):
    x = np.tile([[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]], (5, 1))
    trees = grow(spark, x, (x[:, 0] != x[:, 1]).astype(int), subtree_rows=10)
    assert {
        row.alpha for row in trees.nodes.where("feature is not null").collect()
    } == {0.5 / 3}
    assert [row[:4] for row in trees.pruning_path().collect()] == [(0, 0.0, 4, 0.0)]


def test_single_class_produces_root_only_tree(spark):
    trees = grow(spark, np.arange(4.0)[:, None], np.ones(4, int))
    assert (
        trees.node_table().collect() == [("", None, None, 4, 4, 0.0, 1)]
        and trees.pruning_path().isEmpty()
    )


@pytest.mark.parametrize("broadcast_nodes", [6, 10_000])
def test_prediction_above_and_below_broadcast_limit(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(pruning, "SLICE_ROWS", 4)
    x, y = (array[:60] for array in generate_edge_case_rows(2))
    expected = brute_force.fit_gini_tree(x, y)
    leaves = brute_force.get_pruned_leaves(expected, 0.01)
    nodes_df = grow(spark, x, y).node_table(alpha=0.01)
    predictions_df = predict_with_tree(
        create_df_from_arrays(spark, features=x), nodes_df, "0123", broadcast_nodes
    )
    assert len(leaves) > 6
    assert list(to_pandas(predictions_df, "id").leaf) == [
        brute_force.find_leaf(expected, leaves, row) for row in x
    ]


def test_subtree_row_limit_caps_task_data_at_32_mib():
    limits = [
        subtree_row_limit(num_rows, features=13, cores=12)
        for num_rows in (20_000_000, 80_000_000, 10**10)
    ]
    assert len(set(limits)) == 1 and limits[0] * 13 * 8 <= 32 * 2**20
