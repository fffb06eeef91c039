"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

All trees are complete and have the same depth, so node ``i`` has children ``2i + 1`` and ``2i + 2``.
Inference needs no pointers: each step advances all rows one level in all trees.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    min_leaf_rows: int = 3
    l2_penalty: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Fitted trees, one per array row. A sample goes right if its feature exceeds the threshold."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    intercept: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.limits[trees, nodes])
        return _sigmoid(
            self.intercept + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Minimize the logistic loss with Newton steps. With no samples, the model predicts 0.5."""
    num_internal_nodes = 2**config.depth - 1
    ensemble = TreeEnsemble(
        features=np.zeros((config.trees, num_internal_nodes), np.intp),
        limits=np.full((config.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((config.trees, num_internal_nodes + 1)),
        intercept=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(samples):
        return ensemble

    edges = np.array([_compute_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(
        [np.searchsorted(edge, column) for edge, column in zip(edges, samples.T)]
    )
    margins = np.full(len(samples), ensemble.intercept)
    sample_indices = np.arange(len(samples))
    for tree in range(config.trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.intp)
        for level in range(config.depth):
            num_nodes = 2**level
            features, bins = _find_best_splits(
                binned, nodes, num_nodes, gradients, hessians, config
            )
            ensemble.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
            ensemble.limits[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                features, bins
            ]
            nodes = 2 * nodes + (binned[features[nodes], sample_indices] > bins[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, x, num_internal_nodes + 1) for x in (gradients, hessians)
        )
        ensemble.leaves[tree] = (
            -config.learning_rate * grad_sum / (hess_sum + config.l2_penalty)
        )
        margins += ensemble.leaves[tree, nodes]
    return ensemble


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each bin's upper edge, midway between adjacent values. The last edge is infinite.

    Half the edges are placed at quantiles. The rest go in the widest gaps between values, so that
    a well-separated minority class does not share a bin with the majority class.
    """
    values = np.unique(column)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    quantiles = np.quantile(column, np.linspace(0, 1, num_bins // 2), method="lower")
    widest_gaps = np.argsort(-np.diff(values), kind="stable")[
        : num_bins - num_bins // 2
    ]
    edges = np.unique(
        midpoints[np.append(np.searchsorted(values, quantiles), widest_gaps)]
    )
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left-side bin for each node in a level.

    If no split has positive gain, the final bin is returned, which sends every sample left.
    """
    histogram_indices = binned + nodes * config.bins

    def cumulative_histograms(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(idx, weights, num_nodes * config.bins)
                for idx in histogram_indices
            ]
        )
        return (
            histograms.reshape(len(histogram_indices), num_nodes, -1)
            .transpose(1, 0, 2)
            .cumsum(axis=2)
        )

    def leaf_score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + config.l2_penalty)

    left_grad, left_hess, left_count = map(
        cumulative_histograms, (gradients, hessians, None)
    )
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    total_count = left_count[..., -1:]
    gains = leaf_score(left_grad, left_hess) + leaf_score(
        total_grad - left_grad, total_hess - left_hess
    )
    gains -= leaf_score(total_grad, total_hess)
    gains[np.minimum(left_count, total_count - left_count) < config.min_leaf_rows] = 0
    gains = gains.reshape(num_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), config.bins)
    return features, np.where(gains.max(axis=1) > 0, bins, config.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
