"""Brute-force reference implementations of the models, written directly from their definitions."""

from collections.abc import Callable
from fractions import Fraction

import numpy as np


def fit_gini_tree(x: np.ndarray, y: np.ndarray, path: str = "") -> dict[str, dict]:
    """Fit a Gini decision tree by exhaustive search over features and thresholds, and return its nodes by path."""

    def compute_weighted_gini(num_positives, num_samples):
        return 2 * num_positives * (num_samples - num_positives) / num_samples

    node = {"feature": None, "threshold": None, "n": len(y), "positives": int(y.sum())}
    candidates = []
    for feature, column in enumerate(x.T if 0 < y.sum() < len(y) else []):
        values = np.unique(column)
        for threshold in (values[:-1] + values[1:]) / 2:
            left = column <= threshold
            mean_impurity = (
                compute_weighted_gini(y[left].sum(), left.sum())
                + compute_weighted_gini(y[~left].sum(), (~left).sum())
            ) / len(y)
            candidates.append((mean_impurity, feature, threshold))
    if not candidates:
        return {path: node}
    min_impurity = min(candidates)[0]
    _, node["feature"], node["threshold"] = next(
        split for split in candidates if split[0] <= min_impurity + 1e-12
    )
    left = x[:, node["feature"]] <= node["threshold"]
    return (
        {path: node}
        | fit_gini_tree(x[left], y[left], path + "L")
        | fit_gini_tree(x[~left], y[~left], path + "R")
    )


def compute_node_risk(tree: dict, path: str) -> Fraction:
    node = tree[path]
    return Fraction(
        2 * node["positives"] * (node["n"] - node["positives"]),
        node["n"] * tree[""]["n"],
    )


def get_pruned_leaves(tree: dict, alpha: Fraction | float) -> set[str]:
    """Return the leaves of the smallest subtree that minimizes impurity + alpha * number of leaves."""

    def find_best_subtree(path: str) -> tuple[Fraction, set[str]]:
        leaf_cost = compute_node_risk(tree, path) + Fraction(alpha)
        if tree[path]["feature"] is None:
            return leaf_cost, {path}
        (left_cost, left_leaves), (right_cost, right_leaves) = find_best_subtree(
            path + "L"
        ), find_best_subtree(path + "R")
        return (
            (leaf_cost, {path})
            if leaf_cost <= left_cost + right_cost
            else (left_cost + right_cost, left_leaves | right_leaves)
        )

    return find_best_subtree("")[1]


def compute_pruning_path(tree: dict) -> list[tuple[Fraction, set[str]]]:
    """Compute the weakest-link pruning path in exact arithmetic, excluding the final root-only tree."""
    steps, alpha = [], Fraction(0)
    while (leaves := get_pruned_leaves(tree, alpha)) != {""}:
        steps.append((alpha, leaves))
        leaf_risks_by_node: dict[str, list] = {}
        for leaf in leaves:
            for depth in range(len(leaf)):
                leaf_risks_by_node.setdefault(leaf[:depth], []).append(
                    compute_node_risk(tree, leaf)
                )
        alpha = min(
            (compute_node_risk(tree, path) - sum(risks)) / (len(risks) - 1)
            for path, risks in leaf_risks_by_node.items()
        )
    return steps


def find_leaf(tree: dict, leaves: set[str], row: np.ndarray) -> str:
    path = ""
    while path not in leaves:
        path += "L" if row[tree[path]["feature"]] <= tree[path]["threshold"] else "R"
    return path


def compute_tree_accuracy(
    tree: dict, leaves: set[str], x: np.ndarray, y: np.ndarray
) -> float:
    nodes = [tree[find_leaf(tree, leaves, row)] for row in x]
    return float(np.mean([2 * node["positives"] > node["n"] for node in nodes] == y))


def fit_newton_tree(
    x: np.ndarray, g: np.ndarray, h: np.ndarray, params, path: str = ""
) -> tuple[dict, np.ndarray]:
    """Fit one boosted tree to gradients ``g`` and Hessians ``h``. Return nodes by path and each row's leaf value."""

    def score(mask):
        return g[mask].sum() ** 2 / (h[mask].sum() + params.reg_lambda)

    candidates = []
    for feature, column in enumerate(x.T if len(path) < params.max_depth else []):
        values = np.unique(column[np.isfinite(column)])
        for threshold in (values[:-1] + values[1:]) / 2:
            for missing_left in (True, False):
                left = np.where(np.isfinite(column), column < threshold, missing_left)
                if min(h[left].sum(), h[~left].sum()) >= params.min_cover:
                    candidates.append(
                        (
                            score(left) + score(~left) - score(...),
                            feature,
                            threshold,
                            missing_left,
                        )
                    )
    best_gain = max(candidates, default=(0,))[0]
    if best_gain <= params.min_gain:
        leaf_value = -params.learning_rate * g.sum() / (h.sum() + params.reg_lambda)
        return {path: (None, None, None, None, h.sum(), leaf_value)}, np.full(
            len(g), leaf_value
        )
    gain, feature, threshold, missing_left = next(
        split for split in candidates if split[0] >= best_gain * (1 - 1e-9)
    )
    nodes = {path: (feature, threshold, missing_left, gain, h.sum(), None)}
    values = np.zeros(len(g))
    left = np.where(np.isfinite(x[:, feature]), x[:, feature] < threshold, missing_left)
    for side, mask in (("L", left), ("R", ~left)):
        subtree_nodes, values[mask] = fit_newton_tree(
            x[mask], g[mask], h[mask], params, path + side
        )
        nodes |= subtree_nodes
    return nodes, values


def fit_logistic_regression(
    design: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit by Newton's method and return the coefficients, standard errors and fitted probabilities."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ coefficients))
        covariance = np.linalg.inv(design.T * (p * (1 - p)) @ design)
        coefficients = coefficients + covariance @ design.T @ (y - p)
    return coefficients, np.sqrt(np.diag(covariance)), p


def compute_z_scores(x: np.ndarray, ddof: int) -> np.ndarray:
    has_variance = np.ptp(x, axis=0) > 0
    return (
        (x - x.mean(axis=0))
        * has_variance
        / np.where(has_variance, x.std(axis=0, ddof=min(ddof, len(x) - 1)), 1)
    )


def fit_elastic_net(
    x: np.ndarray, y: np.ndarray, l1_ratio: float, penalty: float
) -> np.ndarray:
    """Fit by coordinate descent and return the intercept followed by the coefficients."""
    z = compute_z_scores(x, 0)
    weights = np.zeros(x.shape[1])
    residuals = y - y.mean()
    for _ in range(20_000):
        previous_weights = weights.copy()
        for j, column in enumerate(z.T):
            ols_weight = column @ residuals / len(y) + weights[j]
            weights[j] = (
                np.sign(ols_weight)
                * max(abs(ols_weight) - penalty * l1_ratio, 0)
                / (1 + penalty * (1 - l1_ratio))
            )
            residuals = residuals - column * (weights[j] - previous_weights[j])
        if np.abs(weights - previous_weights).max() < 1e-12:
            break
    coefficients = weights / np.where(weights != 0, x.std(axis=0), 1)
    return np.r_[y.mean() - x.mean(axis=0) @ coefficients, coefficients]


def solve_soft_margin_dual(
    kernel: np.ndarray, labels: np.ndarray, cost: float
) -> float:
    """Return the maximum SVM dual objective, using sequential minimal optimization on the maximal violating pair."""
    weights = np.zeros(len(labels))
    signs = 2.0 * labels - 1
    upper_bounds = cost * labels
    lower_bounds = upper_bounds - cost
    for _ in range(100_000):
        residuals = signs - kernel @ weights
        i = np.argmax(np.where(weights < upper_bounds, residuals, -np.inf))
        j = np.argmin(np.where(weights > lower_bounds, residuals, np.inf))
        if (violation := residuals[i] - residuals[j]) < 1e-4:
            return signs @ weights - weights @ kernel @ weights / 2
        step = min(
            upper_bounds[i] - weights[i],
            weights[j] - lower_bounds[j],
            violation / (2 - 2 * kernel[i, j]),
        )
        weights[[i, j]] += step, -step
    raise AssertionError("the dual did not converge")


def normalize_column_signs(matrix: np.ndarray) -> np.ndarray:
    max_abs_rows = np.argmax(
        np.abs(matrix) >= np.abs(matrix).max(axis=0) * (1 - 1e-9), axis=0
    )
    return matrix * np.where(
        matrix[max_abs_rows, np.arange(matrix.shape[1])] < 0, -1, 1
    )


def compute_classical_mds(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 2D embedding and the percentage of variance explained by each axis."""
    centering_matrix = np.eye(len(distances)) - 1 / len(distances)
    eigenvalues, eigenvectors = np.linalg.eigh(
        -centering_matrix @ distances**2 @ centering_matrix / 2
    )
    embedding = np.zeros((len(distances), 2))
    explained_variance_pct = np.zeros(2)
    for axis in range(min(2, np.count_nonzero(eigenvalues > 1e-9))):
        embedding[:, axis] = eigenvectors[:, -1 - axis] * np.sqrt(
            eigenvalues[-1 - axis]
        )
        explained_variance_pct[axis] = round(
            100 * eigenvalues[-1 - axis] / eigenvalues.sum(), 1
        )
    return normalize_column_signs(embedding), explained_variance_pct


def compute_euclidean_distances(x: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(x - row, axis=1) for row in x])


def compute_log_fold_distances(counts: np.ndarray) -> np.ndarray:
    log_counts = np.log2(np.where(counts > 0, counts, np.nan))
    abs_diffs = (np.abs(log_counts - row) for row in log_counts)
    return np.array(
        [
            np.nansum(diff, axis=1) / np.maximum(np.isfinite(diff).sum(axis=1), 1)
            for diff in abs_diffs
        ]
    )


def compute_procrustes_error(embedding: np.ndarray, reference: np.ndarray) -> float:
    """Return the error after optimal translation, rotation and reflection, relative to the centered reference norm."""
    embedding = embedding - embedding.mean(axis=0)
    reference = reference - reference.mean(axis=0)
    u, _, vt = np.linalg.svd(embedding.T @ reference)
    return np.linalg.norm(embedding @ u @ vt - reference) / np.linalg.norm(reference)


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    )


def compute_lstm_output(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    cell_state = hidden_state = np.zeros(len(inputs))
    for x_t in inputs.T:
        forget_gate, input_gate, candidate, output_gate = (
            w_h * hidden_state + w_x * x_t + bias
            for w_h, w_x, bias in weights.reshape(4, 3)
        )
        cell_state = cell_state / (1 + np.exp(-forget_gate)) + np.tanh(candidate) / (
            1 + np.exp(-input_gate)
        )
        hidden_state = np.tanh(cell_state) / (1 + np.exp(-output_gate))
    return hidden_state


def compute_decoder_logits(tensors: dict, token_ids: list[int]) -> np.ndarray:
    """Return the next-token logits for ``token_ids``."""
    d_model = tensors["embed"].shape[1]
    embeddings = tensors["embed"][token_ids]
    for dim in range(d_model):
        sinusoid = np.cos if dim % 2 else np.sin
        embeddings[:, dim] += sinusoid(
            np.arange(len(token_ids)) / 10_000 ** ((dim - dim % 2) / d_model)
        )
    attention_weights = np.exp(
        embeddings
        @ tensors["key"].T
        @ (tensors["query"] @ embeddings[-1])
        / np.sqrt(d_model)
    )
    attention_output = (
        attention_weights / attention_weights.sum() @ embeddings @ tensors["value"].T
    )
    return (
        tensors["output"] @ (embeddings[-1] + attention_output)
        + tensors["bias"].ravel()
    )


def compute_sequence_loss(tensors: dict, token_ids: list[int]) -> float:
    """Return the cross-entropy loss summed over all tokens after the first."""
    logits = [
        compute_decoder_logits(tensors, token_ids[:end])
        for end in range(1, len(token_ids))
    ]
    return sum(
        np.log(np.exp(row).sum()) - row[target]
        for row, target in zip(logits, token_ids[1:], strict=True)
    )


def compute_numeric_gradient(
    function: Callable[[np.ndarray], float], point: np.ndarray
) -> np.ndarray:
    deltas = 1e-6 * np.eye(point.size).reshape(-1, *point.shape)
    return np.reshape(
        [
            (function(point + delta) - function(point - delta)) / 2e-6
            for delta in deltas
        ],
        point.shape,
    )
