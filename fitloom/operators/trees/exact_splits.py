"""Exact best-split search over distributed rows, without a global sort or shuffle.

Each pass builds an equal-width histogram of class counts over a span (a range of feature values), which scores
every threshold between bins. Because gain is convex in the left-side class counts, evaluating it at the extremes
of a bin's counts gives an upper bound for every threshold inside that bin. Only bins whose bound reaches the best
gain so far are refined, so a few passes resolve a whole tree level regardless of feature cardinality.
"""

from functools import partial
from typing import NamedTuple, Protocol, Self

import numpy as np

from fitloom.plans.arrays import Arrays
from fitloom.plans.blocks import Blocks

# The role of a row in a given tree.
TRAINING, HELD_OUT, ABSENT = range(3)

HISTOGRAM_BINS = 128
SPANS_PER_PASS = 2_048
# The value range ``low`` to ``high`` of a feature in a node, with an upper bound on the gain of any split in it
# (infinite before the first pass) and the node's class counts for values below the range and for missing values.
SPAN_DTYPE = np.dtype(
    [
        ("node", int),
        ("feature", int),
        ("low", float),
        ("high", float),
        ("bound", float),
        ("below", float, 2),
        ("missing", float, 2),
    ]
)
# Fields are listed in tie-breaking order.
SPLIT_DTYPE = np.dtype(
    [
        ("node", int),
        ("feature", int),
        ("threshold", float),
        ("missing_right", bool),
        ("gain", float),
    ]
)


class SplitCriterion(Protocol):
    """Scores splits from class counts, with labels 0 and 1 on the last axis."""

    def gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the split gain, which must be convex in ``left`` for a fixed total."""

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray | bool:
        """Return whether the split is allowed."""

    def tie_floor(self, best_gain: np.ndarray) -> np.ndarray:
        """Return the minimum gain that counts as a tie with ``best_gain``."""


class RoutingTable(NamedTuple):
    """Split condition and left child index per node. The right child is ``left + 1``; leaves have feature -1."""

    feature: np.ndarray
    threshold: np.ndarray
    missing_right: np.ndarray
    left: np.ndarray


def route_to_leaves(
    routes: RoutingTable,
    features: np.ndarray,
    start: np.ndarray | None = None,
    rows: np.ndarray | None = None,
) -> np.ndarray:
    """Return the leaf index for each of ``rows`` (default: all), traversing from ``start`` (default: node 0)."""
    feature, threshold, missing_right, left = routes
    rows = np.arange(len(features)) if rows is None else rows
    nodes = np.zeros_like(rows) if start is None else start.copy()
    active = np.arange(len(rows))
    while len(active := active[feature[nodes[active]] >= 0]):
        current = nodes[active]
        values = features[rows[active], feature[current]]
        nodes[active] = left[current] + np.where(
            np.isnan(values), missing_right[current], values > threshold[current]
        )
    return nodes


def leaf_assignments(
    routes: RoutingTable, block: Arrays
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, leaf index and held-out flag for each row in each tree it belongs to."""
    rows, trees = np.nonzero(block["roles"] != ABSENT)
    return (
        rows,
        route_to_leaves(routes, block["features"], trees, rows),
        block["roles"][rows, trees] == HELD_OUT,
    )


def nodes_per_pass(features: int) -> int:
    """Return the number of nodes whose feature histograms all fit in one pass."""
    return max(1, SPANS_PER_PASS // features)


def midpoint(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint of adjacent values, or ``lower`` if it would round up to ``upper``."""
    middle = lower / 2 + upper / 2
    return np.where(middle < upper, middle, lower)


class TreeBuilder:
    """Builds trees from blocks of ``features``, ``label`` and per-tree row ``roles``.

    Node t is the root of tree t. Held-out rows are counted in the nodes they reach but do not affect split selection.
    ``counts`` holds each node's training row counts for labels 0 and 1, then its held-out counts for labels 0 and 1.
    """

    def __init__(self, blocks: Blocks, trees: int, criterion: SplitCriterion):
        self._blocks, self._criterion = blocks, criterion
        self.routes = RoutingTable(
            np.full(trees, -1),
            np.zeros(trees),
            np.zeros(trees, bool),
            np.full(trees, -1),
        )
        self.tree = np.arange(trees)
        self.paths = [""] * trees
        self.gains = np.zeros(trees)
        self._bounds = blocks.total(_value_bounds, np.fmin)
        self.counts = (
            np.zeros((trees, 4), int) if self._bounds is None else self._count_from(0)
        )

    def split(self, nodes: np.ndarray) -> np.ndarray:
        """Split the leaf ``nodes`` where possible and return the indices of their children."""
        splits = (
            self._best_splits(nodes)
            if len(nodes) and self._bounds is not None
            else np.empty(0, SPLIT_DTYPE)
        )
        first_child = len(self.tree)
        num_children = 2 * len(splits)
        if num_children:
            parents = splits["node"]
            self.routes = RoutingTable(
                *(
                    np.append(field, np.full(num_children, -1).astype(field.dtype))
                    for field in self.routes
                )
            )
            for name in ("feature", "threshold", "missing_right"):
                getattr(self.routes, name)[parents] = splits[name]
            self.routes.left[parents] = np.arange(
                first_child, first_child + num_children, 2
            )
            self.gains = np.append(self.gains, np.zeros(num_children))
            self.gains[parents] = splits["gain"]
            self.tree = np.append(self.tree, self.tree[parents].repeat(2))
            self.paths += [
                self.paths[parent] + side for parent in parents for side in "LR"
            ]
            self.counts = np.vstack([self.counts, self._count_from(first_child)])
        return np.arange(first_child, first_child + num_children)

    def graft(self, leaves: np.ndarray, subtrees: Self) -> None:
        """Replace each of ``leaves`` with the subtree grown on its rows."""
        num_roots = len(leaves)
        shifted_left = np.where(
            subtrees.routes.left >= 0,
            subtrees.routes.left + len(self.tree) - num_roots,
            -1,
        )
        fields = []
        for field, subtree_field in zip(
            (*self.routes, self.gains),
            (*subtrees.routes._replace(left=shifted_left), subtrees.gains),
        ):
            fields.append(np.append(field, subtree_field[num_roots:]))
            fields[-1][leaves] = subtree_field[:num_roots]
        self.routes, self.gains = RoutingTable(*fields[:-1]), fields[-1]
        self.tree = np.append(self.tree, self.tree[leaves[subtrees.tree[num_roots:]]])
        self.paths += [
            self.paths[leaves[root]] + path
            for root, path in zip(subtrees.tree[num_roots:], subtrees.paths[num_roots:])
        ]
        self.counts = np.vstack([self.counts, subtrees.counts[num_roots:]])

    def _count_from(self, first: int) -> np.ndarray:
        return self._blocks.total(partial(_count_nodes, self.routes, first))

    def _best_splits(self, nodes: np.ndarray) -> np.ndarray:
        low, high = self._bounds[0], -self._bounds[1]
        non_constant = np.flatnonzero(low < high)
        spans = np.zeros(len(nodes) * len(non_constant), SPAN_DTYPE)
        spans["node"], spans["feature"] = nodes.repeat(len(non_constant)), np.tile(
            non_constant, len(nodes)
        )
        spans["low"], spans["high"], spans["bound"] = (
            low[spans["feature"]],
            high[spans["feature"]],
            np.inf,
        )
        best_gain = np.full(len(self.tree), -np.inf)
        candidates = np.empty(0, SPLIT_DTYPE)
        while len(spans):
            splits, subspans = self._divide(spans[-SPANS_PER_PASS:])
            np.maximum.at(best_gain, splits["node"], splits["gain"])
            min_gain = self._criterion.tie_floor(best_gain)
            candidates = np.concatenate([candidates, splits])
            candidates = _best_split_per_group(
                candidates[candidates["gain"] >= min_gain[candidates["node"]]],
                ["node", "gain"],
            )
            spans = np.concatenate([spans[:-SPANS_PER_PASS], subspans])
            spans = spans[spans["bound"] >= min_gain[spans["node"]]]
        return _best_split_per_group(candidates, ["node"])

    def _divide(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run one histogram pass; return the splits between bins and the bins with multiple distinct values."""
        counts, bin_mins, bin_maxes = self._blocks.total(
            partial(_build_histograms, self.routes, spans), _merge_histograms
        )
        totals = self.counts[spans["node"], :2]
        covers_node = np.isinf(spans["bound"])[:, None]
        missing = np.where(covers_node, totals - counts.sum(axis=1), spans["missing"])
        span_idx, bin_idx = np.nonzero(counts.any(axis=2))
        bins = spans[span_idx]
        bin_counts = counts[span_idx, bin_idx]
        total = totals[span_idx]
        bins["low"], bins["high"], bins["missing"] = (
            bin_mins[span_idx, bin_idx],
            bin_maxes[span_idx, bin_idx],
            missing[span_idx],
        )
        bins["below"] += counts.cumsum(axis=1)[span_idx, bin_idx] - bin_counts

        bins["bound"], candidates = -np.inf, []
        boundaries = np.flatnonzero(span_idx[1:] == span_idx[:-1]) + 1
        for missing_right in (False, True):
            left = bins["below"] + (0 if missing_right else bins["missing"])
            for corner in ((0, 0), (0, 1), (1, 0), (1, 1)):
                corner_counts = left + bin_counts * corner
                bins["bound"] = np.maximum(
                    bins["bound"],
                    self._criterion.gain(corner_counts, total - corner_counts),
                )
            allowed = np.broadcast_to(
                self._criterion.allows(left, total - left), len(left)
            )
            split_idx = boundaries[allowed[boundaries]]
            splits = np.empty(len(split_idx), SPLIT_DTYPE)
            splits["node"], splits["feature"] = (
                bins["node"][split_idx],
                bins["feature"][split_idx],
            )
            splits["threshold"] = midpoint(
                bins["high"][split_idx - 1], bins["low"][split_idx]
            )
            splits["missing_right"] = missing_right
            splits["gain"] = self._criterion.gain(
                left[split_idx], total[split_idx] - left[split_idx]
            )
            candidates.append(splits)
        return np.concatenate(candidates), bins[bins["low"] < bins["high"]]


def _best_split_per_group(splits: np.ndarray, group_fields: list[str]) -> np.ndarray:
    """Deduplicate splits on ``group_fields``, keeping the first in tie-breaking order."""
    splits = np.sort(splits)
    return splits[np.unique(splits[group_fields], return_index=True)[1]]


def _value_bounds(block: Arrays) -> np.ndarray:
    """Return each feature's minimum and negated maximum, so that one min reduction merges both."""
    return np.array(
        [np.fmin.reduce(block["features"]), -np.fmax.reduce(block["features"])]
    )


def _count_nodes(routes: RoutingTable, first: int, block: Arrays) -> np.ndarray:
    rows, nodes, held_out = leaf_assignments(routes, block)
    flat_idx = 4 * (nodes - first) + 2 * held_out + block["label"][rows]
    return np.bincount(
        flat_idx[flat_idx >= 0], minlength=4 * (len(routes.feature) - first)
    ).reshape(-1, 4)


def _build_histograms(routes: RoutingTable, spans: np.ndarray, block: Arrays) -> tuple:
    """Return the class counts, minimum value and maximum value for each span and bin."""
    rows, nodes, held_out = leaf_assignments(routes, block)
    order = np.argsort(nodes[~held_out], kind="stable")
    rows = rows[~held_out][order]
    nodes = nodes[~held_out][order]
    starts = nodes.searchsorted(spans["node"])
    ends = nodes.searchsorted(spans["node"], "right")
    labels = block["label"][rows]
    counts = np.zeros((len(spans), HISTOGRAM_BINS, 2), int)
    bin_mins = np.full((len(spans), HISTOGRAM_BINS), np.inf)
    bin_maxes = np.full((len(spans), HISTOGRAM_BINS), -np.inf)
    for span_idx in np.flatnonzero(starts < ends):
        node_slice, (_, feature, low, high, *_) = (
            slice(starts[span_idx], ends[span_idx]),
            spans[span_idx],
        )
        values = block["features"][:, feature][rows[node_slice]]
        in_range = (low <= values) & (values <= high)
        # Halving is exact for large values and prevents overflow on the widest spans.
        values = values[in_range]
        scale = 0.5 if max(-low, high) > 1 else 1.0
        normalized = (values * scale - low * scale) / (high * scale - low * scale)
        bin_idx = (normalized * (HISTOGRAM_BINS - 1)).astype(int)
        counts[span_idx] = np.bincount(
            2 * bin_idx + labels[node_slice][in_range], minlength=2 * HISTOGRAM_BINS
        ).reshape(HISTOGRAM_BINS, 2)
        np.minimum.at(bin_mins[span_idx], bin_idx, values)
        np.maximum.at(bin_maxes[span_idx], bin_idx, values)
    return counts, bin_mins, bin_maxes


def _merge_histograms(left: tuple, right: tuple) -> tuple:
    return (
        left[0] + right[0],
        np.minimum(left[1], right[1]),
        np.maximum(left[2], right[2]),
    )
