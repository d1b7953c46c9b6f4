"""Gradient-boosted trees on small integer features, and the calibration of their margins.

The trees are plain arrays, so a task can score candidates in the same pass that finds them.
"""

from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row, in which node n has the children 2n and 2n + 1."""

    feature: np.ndarray
    limit: np.ndarray
    leaf_value: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of features."""
        num_trees, num_leaves = self.leaf_value.shape
        rows = np.arange(len(features))[:, None]
        tree = np.arange(num_trees)
        node = np.ones((len(features), num_trees), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            node = 2 * node + (
                features[rows, self.feature[tree, node]] > self.limit[tree, node]
            )
        return self.leaf_value[tree, node - num_leaves].sum(axis=1)


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 50,
    depth: int = 6,
    learning_rate: float = 0.35,
) -> BoostedTrees:
    """Minimize the logistic loss by Newton steps, growing each tree level by level."""
    num_leaves = 1 << depth
    rows = np.arange(len(features))
    model = BoostedTrees(
        *(np.zeros((num_trees, num_leaves), dtype) for dtype in (int, int, float))
    )
    columns = np.ascontiguousarray(features.T)
    margins = np.zeros(len(features))
    for tree in range(num_trees):
        probabilities = logistic(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node_indices = np.zeros(len(features), np.int64)
        for num_nodes in 1 << np.arange(depth):
            feature, threshold = _find_best_splits(
                columns, node_indices, num_nodes, residuals, hessians
            )
            model.feature[tree, num_nodes : 2 * num_nodes] = feature
            model.limit[tree, num_nodes : 2 * num_nodes] = threshold
            node_indices = 2 * node_indices + (
                features[rows, feature[node_indices]] > threshold[node_indices]
            )
        residual_sum, hessian_sum = (
            np.bincount(node_indices, values, num_leaves)
            for values in (residuals, hessians)
        )
        model.leaf_value[tree] = (
            learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
        )
        margins += model.leaf_value[tree, node_indices]
    return model


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the scale and shift that map held-out margins to calibrated log-odds (Platt scaling).

    An L2 penalty shrinks them towards 1 and 0, which keeps them finite on perfectly separable data.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior_weights = np.array([1.0, 0.0])
    weights = np.zeros(2)
    for _ in range(30):
        probabilities = logistic(inputs @ weights)
        neg_gradient = inputs.T @ (labels - probabilities) - _L2_PENALTY * (
            weights - prior_weights
        )
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + _L2_PENALTY * np.eye(2)
        weights += np.linalg.solve(hessian, neg_gradient)
    return float(weights[0]), float(weights[1])


def _find_best_splits(
    columns: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node of a tree level."""
    num_bins = int(columns.max()) + 1
    bin_indices = columns + node_indices * num_bins

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(bins, values, num_nodes * num_bins).reshape(num_nodes, num_bins)
            for bins in bin_indices
        ]
        return np.stack(sums, axis=1).cumsum(axis=2)

    left_residual = build_cumulative_histogram(residuals)
    left_hessian = build_cumulative_histogram(hessians)
    gain = left_residual**2 / (left_hessian + _L2_PENALTY)
    gain += (left_residual[..., -1:] - left_residual) ** 2 / (
        left_hessian[..., -1:] - left_hessian + _L2_PENALTY
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), num_bins)
