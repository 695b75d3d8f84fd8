"""Histogram gradient-boosted trees for log loss, stored as flat arrays."""

import math
from dataclasses import dataclass

import numpy as np

from courtcast.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    `feature_share` is the fraction of features sampled per tree, `ridge` is the L2 penalty on leaf values, and
    `min_curvature` is the minimum Hessian sum per leaf.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 64
    feature_share: float = 0.4
    learning_rate: float = 0.2
    ridge: float = 2.0
    min_curvature: float = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node n routes values above its threshold to 2n + 2, others to 2n + 1."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, targets: np.ndarray, settings: BoostingSettings
    ) -> "BoostedTrees":
        """Fit on finite feature `rows` and `targets` between 0 and 1. With no rows, the model always predicts 0.5."""
        edges = _compute_bin_edges(rows, settings.bins)
        binned = np.stack(
            [
                np.searchsorted(feature_edges, column)
                for feature_edges, column in zip(edges, rows.T)
            ]
        )
        base_margin = float(np.log((targets.sum() + 0.5) / ((1 - targets).sum() + 0.5)))
        margins = np.full(len(rows), base_margin)
        trees = []
        rng = np.random.default_rng(0)
        for _ in range(settings.trees):
            probs = sigmoid(margins)
            sampled_features = rng.permutation(len(binned))[
                : math.ceil(settings.feature_share * len(binned))
            ]
            split_features, split_bins, leaf_values, leaf_indices = _grow_tree(
                binned[sampled_features], targets - probs, probs * (1 - probs), settings
            )
            trees.append(
                (
                    sampled_features[split_features],
                    edges[sampled_features[split_features], split_bins],
                    leaf_values,
                )
            )
            margins += leaf_values[leaf_indices]
        return cls(base_margin, *map(np.stack, zip(*trees)))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over all rows and trees, one level per step."""
        tree_indices = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        node_indices = np.zeros((len(rows), len(tree_indices)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                rows, self.features[tree_indices, node_indices], axis=1
            )
            node_indices = (
                2 * node_indices
                + 1
                + (values > self.thresholds[tree_indices, node_indices])
            )
        return sigmoid(
            self.base
            + self.leaves[tree_indices, node_indices - num_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(rows: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of each feature's quantile bins. The last bin is unbounded."""
    edges = np.full((rows.shape[1], num_bins), np.inf)
    if len(rows):
        edges[:, :-1] = np.quantile(
            rows, np.arange(1, num_bins) / num_bins, axis=0, method="midpoint"
        ).T
    return edges


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level.

    Returns each node's split feature and highest bin routed left, the leaf values, and each row's leaf index.
    """
    split_features, split_bins, node_indices = (
        [],
        [],
        np.zeros(len(residuals), np.int64),
    )
    for level in range(settings.depth):
        histogram_indices, histogram_size = (
            binned + node_indices * settings.bins,
            2**level * settings.bins,
        )
        histograms = [
            [
                np.bincount(indices, weights, histogram_size)
                for indices in histogram_indices
            ]
            for weights in (residuals, hessians)
        ]
        best_features, best_bins = _find_best_splits(
            np.reshape(histograms, (2, len(binned), -1, settings.bins)), settings
        )
        node_indices = 2 * node_indices + (
            binned[best_features[node_indices], np.arange(len(node_indices))]
            > best_bins[node_indices]
        )
        split_features.append(best_features)
        split_bins.append(best_bins)
    residual_sum, hessian_sum = (
        np.bincount(node_indices, weights, 2**settings.depth)
        for weights in (residuals, hessians)
    )
    leaf_values = settings.learning_rate * residual_sum / (hessian_sum + settings.ridge)
    return (
        np.concatenate(split_features),
        np.concatenate(split_bins),
        leaf_values,
        node_indices,
    )


def _find_best_splits(
    histograms: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and bin. Nodes with no positive gain route all rows left."""
    left = histograms.transpose(0, 2, 1, 3).cumsum(axis=3)
    right = left[..., -1:] - left
    scores = sum(
        residual_sum**2 / (hessian_sum + settings.ridge)
        for residual_sum, hessian_sum in (left, right)
    )
    gains = np.where(
        np.minimum(left[1], right[1]) >= settings.min_curvature,
        scores - scores[..., -1:],
        0,
    )
    gains = gains.reshape(len(gains), -1)
    best_features, best_bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return best_features, np.where(gains.max(axis=1) > 0, best_bins, settings.bins - 1)
