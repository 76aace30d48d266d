"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete, so the children of node ``i`` are ``2i + 1`` and ``2i + 2``. This allows
vectorised traversal over all rows and trees, with one array operation per level.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``l2`` regularises the values of leaves with little support."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with one row of split features, thresholds and leaf values per tree."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each sample."""
        num_trees, num_splits = self.features.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, node_ids - num_splits].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees by Newton boosting on logistic loss. Empty input gives no trees and predicts 0.5."""
    num_trees = params.trees if len(samples) else 0
    num_splits = 2**params.depth - 1
    forest = Forest(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((num_trees, num_splits), np.intp),
        thresholds=np.zeros((num_trees, num_splits)),
        leaves=np.zeros((num_trees, num_splits + 1)),
    )
    if not num_trees:
        return forest
    bin_edges = np.stack(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(samples), forest.bias)
    for tree in range(num_trees):
        probs = _sigmoid(margins)
        derivatives = (labels - probs, probs * (1 - probs))
        node_ids = np.zeros(len(samples), np.intp)
        for num_nodes in 2 ** np.arange(params.depth):
            split_features, split_bins = _find_best_splits(
                binned, node_ids, num_nodes, derivatives, params
            )
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = split_features
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                split_features, split_bins
            ]
            node_ids = 2 * node_ids + (
                binned[split_features[node_ids], np.arange(len(samples))]
                > split_bins[node_ids]
            )
        gradient, hessian = (
            np.bincount(node_ids, derivative, num_splits + 1)
            for derivative in derivatives
        )
        forest.leaves[tree] = params.learning_rate * gradient / (hessian + params.l2)
        margins += forest.leaves[tree, node_ids]
    return forest


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each halfway to the next distinct value."""
    values = np.append(np.unique(column).astype(np.float64), np.inf)
    quantiles = np.arange(1, num_bins + 1) / num_bins
    upper_indices = np.searchsorted(
        values, np.quantile(column, quantiles, method="lower")
    )
    return (values[upper_indices] + values[upper_indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's highest bin for each node in a level.

    Splitting at the last bin sends all samples left with zero gain, so it is chosen when no split
    reduces the loss.
    """
    histogram_indices = binned + node_ids * params.bins
    gradient, hessian = (
        np.stack(
            [
                np.bincount(indices, derivative, num_nodes * params.bins)
                for indices in histogram_indices
            ]
        )
        .reshape(len(histogram_indices), num_nodes, params.bins)
        .cumsum(axis=2)
        for derivative in derivatives
    )
    left_score = gradient**2 / (hessian + params.l2)
    right_score = (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + params.l2
    )
    best_splits = (
        (left_score + right_score)
        .transpose(1, 0, 2)
        .reshape(num_nodes, -1)
        .argmax(axis=1)
    )
    return np.divmod(best_splits, params.bins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
