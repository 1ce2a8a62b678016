"""Histogram gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from lakeward.llm.labels import prior_log_odds, probability


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    trees: int = 120
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    leaf_penalty: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.5
    """Fraction of features sampled per tree, so that no single feature dominates."""


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row. The children of node ``n`` are ``2n + 1`` and ``2n + 2``.

    A value above the threshold goes right. A node that does not split has an infinite threshold.
    """

    training_rows: int
    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, traversing each level for all rows and trees at once."""
        num_trees, num_splits = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(rows), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return probability(
            self.base + self.leaves[tree_ids, nodes - num_splits].sum(axis=1)
        )


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit boosted trees with logistic loss and Newton steps. With no rows, the model predicts 0.5."""
    edges = np.stack([_compute_bin_edges(column, params.bins) for column in rows.T])
    binned = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, rows.T)
        ]
    )
    num_splits = 2**params.depth - 1
    forest = Forest(
        len(rows),
        prior_log_odds(labels),
        np.zeros((params.trees, num_splits), np.int64),
        np.zeros((params.trees, num_splits)),
        np.zeros((params.trees, num_splits + 1)),
    )
    log_odds = np.full(len(rows), forest.base)
    rng = np.random.default_rng(0)
    for tree in range(params.trees):
        predicted = probability(log_odds)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        sampled_features = rng.permutation(len(edges))[
            : max(round(params.feature_share * len(edges)), 1)
        ]
        sampled_bins, nodes = binned[sampled_features], np.zeros(len(rows), np.int64)
        for num_nodes in 2 ** np.arange(params.depth):
            best_index, split_bin = _find_best_splits(
                sampled_bins, nodes, num_nodes, residuals, hessians, params
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            feature = sampled_features[best_index]
            forest.features[tree, level] = feature
            forest.thresholds[tree, level] = edges[feature, split_bin]
            nodes = 2 * nodes + (
                binned[feature[nodes], np.arange(len(rows))] > split_bin[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, weights, num_splits + 1)
            for weights in (residuals, hessians)
        )
        forest.leaves[tree] = (
            params.learning_rate * residual_sum / (hessian_sum + params.leaf_penalty)
        )
        log_odds += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each bin's upper edge. Edges are midpoints between values, and the last is infinite.

    Most edges follow the quantiles. The rest go in the widest gaps, where classes tend to separate.
    """
    distinct = np.unique(values)
    gaps = np.arange(len(distinct) - 1)
    if len(gaps) >= num_bins:
        widest_gaps = np.argsort(np.diff(distinct), kind="stable")[
            len(gaps) - num_bins // 4 :
        ]
        quantiles = np.quantile(
            values, np.linspace(0, 1, num_bins - len(widest_gaps) + 1)[1:-1]
        )
        gaps = np.union1d(
            widest_gaps, np.searchsorted(distinct, quantiles).clip(max=gaps[-1])
        )
    edges = (distinct[gaps] + distinct[gaps + 1]) / 2
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    flat_bins = nodes * params.bins + binned

    def compute_child_sums(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(feature_bins, weights, num_nodes * params.bins)
            for feature_bins in flat_bins
        ]
        left = np.stack(
            [hist.reshape(num_nodes, -1) for hist in histograms], axis=1
        ).cumsum(axis=2)
        return np.stack([left, left[..., -1:] - left])

    scores = (
        compute_child_sums(residuals) ** 2
        / (compute_child_sums(hessians) + params.leaf_penalty)
    ).sum(axis=0)
    is_valid = compute_child_sums(None).min(axis=0) >= params.min_leaf_rows
    gains = np.where(is_valid, scores - scores[..., -1:], 0).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, params.bins - 1)
