"""Histogram-based gradient-boosted decision trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array. The children of node ``n`` are ``2n + 1`` and ``2n + 2``.

    A sample goes right if its value of ``features[tree, node]`` exceeds ``thresholds[tree, node]``.
    A node with too little gain to split has an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorised over samples and trees, one level per step."""
        trees = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for Newton boosting on the logistic loss, with quantile-binned features."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.1
    ridge: float = 2.0
    # Minimum split gain (twice the loss reduction), which keeps the trees from overfitting noisy labels.
    min_gain: float = 6.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Train a forest on feature rows and 0/1 labels. With no training data, the forest predicts 0.5."""
        num_internal_nodes = 2**self.depth - 1
        forest = Forest(
            prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            features=np.zeros((self.trees, num_internal_nodes), np.int64),
            thresholds=np.full((self.trees, num_internal_nodes), np.inf),
            leaves=np.zeros((self.trees, num_internal_nodes + 1)),
        )
        if not len(labels):
            return forest
        bin_edges = np.quantile(
            samples, np.arange(1, self.bins + 1) / self.bins, axis=0, method="midpoint"
        ).T
        bin_edges[:, -1] = np.inf
        binned = np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, samples.T, strict=True)
            ]
        )

        rows = np.arange(len(labels))
        margins = np.full(len(labels), forest.prior)
        for tree in range(self.trees):
            predicted = _sigmoid(margins)
            residuals, hessians = labels - predicted, predicted * (1 - predicted)
            nodes = np.zeros(len(labels), np.int64)
            for num_nodes in (2**level for level in range(self.depth)):
                feature, split_bin = self._best_splits(
                    binned + nodes * self.bins, num_nodes, residuals, hessians
                )
                forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
                forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                    feature, split_bin
                ]
                nodes = 2 * nodes + (binned[feature[nodes], rows] > split_bin[nodes])
            residual_sum, hessian_sum = (
                np.bincount(nodes, x, num_internal_nodes + 1)
                for x in (residuals, hessians)
            )
            forest.leaves[tree] = (
                self.learning_rate * residual_sum / (hessian_sum + self.ridge)
            )
            margins += forest.leaves[tree, nodes]
        return forest

    def _best_splits(
        self,
        bin_ids: np.ndarray,
        num_nodes: int,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the last bin of the left child for each node in a level."""

        def cumulative_histograms(values: np.ndarray) -> np.ndarray:
            sums = [
                np.bincount(ids, values, num_nodes * self.bins).reshape(
                    num_nodes, self.bins
                )
                for ids in bin_ids
            ]
            return np.stack(sums, axis=1).cumsum(axis=2)

        def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
            return residual_sum**2 / (hessian_sum + self.ridge)

        left = np.stack(
            [cumulative_histograms(residuals), cumulative_histograms(hessians)]
        )
        parent = left[..., -1:]
        gains = (
            score_leaf(*left) + score_leaf(*(parent - left)) - score_leaf(*parent)
        ).reshape(num_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(
            gains.max(axis=1) > self.min_gain, split_bin, self.bins - 1
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
