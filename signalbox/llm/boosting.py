"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have an
    infinite threshold. A sample's log-odds are the sum of its leaf values across all trees.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees together level by level."""
        trees = np.arange(len(self.leaves))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.leaves[trees, nodes - num_internal].sum(axis=1))


@dataclass(frozen=True)
class GradientBoosting:
    """Newton boosting with logistic loss and quantile-based split candidates."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    min_leaf_rows: int = 3
    l2: float = 1.0
    # Fraction of features sampled per tree, so the ensemble does not rely on a single feature.
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit labels between 0 and 1. Without any rows, every probability is one half."""
        edges = self._bin_edges(samples)
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
        )
        prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        log_odds = np.full(len(labels), prior)
        rng = np.random.default_rng(self.seed)
        features_per_tree = max(int(self.feature_share * len(edges)), 1)
        fitted_trees = []
        for _ in range(self.trees):
            probs = _sigmoid(log_odds)
            columns = rng.permutation(len(edges))[:features_per_tree]
            gradients, hessians = probs - labels, probs * (1 - probs)
            features, bins, leaf_ids = self._grow(binned[columns], gradients, hessians)
            grad_sum, hess_sum = (
                np.bincount(leaf_ids, x, 1 << self.depth) for x in (gradients, hessians)
            )
            leaves = -self.learning_rate * grad_sum / (hess_sum + self.l2)
            log_odds += leaves[leaf_ids]
            fitted_trees.append(
                (
                    columns[features],
                    edges[columns[features], bins],
                    leaves + prior / self.trees,
                )
            )
        return TreeEnsemble(*map(np.array, zip(*fitted_trees, strict=True)))

    def _bin_edges(self, samples: np.ndarray) -> np.ndarray:
        """Compute upper bin edges as the midpoint of the widest gap near each quantile."""
        edges = np.full((samples.shape[1], self.bins), np.inf)
        for feature_edges, values in zip(
            edges, np.sort(samples.T.astype(np.float64)), strict=True
        ):
            gaps = np.diff(values)
            quantile_ranges = np.array_split(np.arange(len(gaps)), self.bins - 1)
            widest = np.array(
                [idx[gaps[idx].argmax()] for idx in quantile_ranges if gaps[idx].any()],
                int,
            )
            feature_edges[: len(widest)] = values[widest] + gaps[widest] / 2
        return edges

    def _grow(
        self, binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Grow a tree and return each internal node's split feature and bin and each sample's leaf.

        The split bin is the highest bin assigned to the left child.
        """
        nodes = np.zeros(len(gradients), np.int64)
        sample_indices = np.arange(len(gradients))
        features, bins = [], []
        for level in range(self.depth):
            shape = (3, 1 << level, len(binned), self.bins)
            histograms = np.empty(shape)
            for feature, flat_bins in enumerate(binned + nodes * self.bins):
                for stat, weights in enumerate((gradients, hessians, None)):
                    sums = np.bincount(flat_bins, weights, self.bins << level)
                    histograms[stat, :, feature] = sums.reshape(-1, self.bins)
            feature, split_bin = self._best_splits(histograms)
            nodes = 2 * nodes + (
                binned[feature[nodes], sample_indices] > split_bin[nodes]
            )
            features.append(feature)
            bins.append(split_bin)
        return np.concatenate(features), np.concatenate(bins), nodes

    def _best_splits(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def score(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self.l2)

        left = histograms.cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left
        is_valid = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        gains = ((score(left) + score(right) - score(parent)) * is_valid).reshape(
            len(is_valid), -1
        )
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(gains.max(axis=1) > 0, split_bin, self.bins - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
