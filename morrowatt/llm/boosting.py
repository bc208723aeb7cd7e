"""Gradient-boosted trees with monotonic constraints, which MLlib does not support.

The trees are complete and stored in flat arrays, with the children of node ``i`` at ``2i + 1`` and ``2i + 2``.
Traversal is therefore vectorised over all rows of a batch and all trees, with one array operation per level.
"""

from dataclasses import dataclass

import numpy as np

from morrowatt.llm.training import sigmoid


@dataclass(frozen=True)
class FlatTrees:
    """Tree ensemble stored as arrays of split features, thresholds and leaf values, with one row per tree."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``x``. Values above a threshold go to the right child."""
        n_trees, n_internal = self.features.shape
        row_idx = np.arange(len(x))[:, None]
        tree_idx = np.arange(n_trees)
        node_idx = np.zeros((len(x), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            node_idx = (
                2 * node_idx
                + 1
                + (
                    x[row_idx, self.features[tree_idx, node_idx]]
                    > self.thresholds[tree_idx, node_idx]
                )
            )
        return sigmoid(
            self.bias + self.leaves[tree_idx, node_idx - n_internal].sum(axis=1)
        )


@dataclass(frozen=True)
class Booster:
    """Newton boosting with logistic loss on binned features."""

    n_trees: int = 100
    depth: int = 3
    step: float = 0.2
    l2: float = 1.0
    n_bins: int = 64

    def fit(
        self, x: np.ndarray, labels: np.ndarray, constraints: np.ndarray
    ) -> FlatTrees:
        """Fit the ensemble with per-feature monotonic ``constraints``: 1 for non-decreasing, -1 for non-increasing."""
        bin_edges = np.full((x.shape[1], self.n_bins), np.inf)
        if len(x):
            bin_edges[:, :-1] = [self._cuts(column) for column in x.T]
        bins = np.array(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, x.T)]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins, trees = np.full(len(x), bias), []
        for _ in range(self.n_trees):
            probs = sigmoid(margins)
            features, splits, leaf_values, leaf_idx = self._grow(
                bins, probs - labels, probs * (1 - probs), constraints
            )
            margins += self.step * leaf_values[leaf_idx]
            trees.append(
                (features, bin_edges[features, splits], self.step * leaf_values)
            )
        return FlatTrees(bias, *map(np.array, zip(*trees)))

    def _cuts(self, column: np.ndarray) -> np.ndarray:
        """Compute bin edges: half at quantiles, the rest evenly spaced to cover gaps between clusters."""
        quantiles = np.quantile(
            column, np.linspace(0, 1, self.n_bins // 2, endpoint=False)
        )
        uniform_edges = np.linspace(
            column.min(), column.max(), self.n_bins - len(quantiles), endpoint=False
        )[1:]
        return np.sort(np.append(quantiles, uniform_edges))

    def _grow(
        self,
        bins: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        constraints: np.ndarray,
    ) -> tuple:
        """Grow one tree level by level and return its features, split bins, leaf values and each row's leaf index.

        A split on a constrained feature must keep its child values in order, and their midpoint then bounds the
        values in both subtrees. The last bin sends every row left and is used when no split reduces the loss.
        """
        node_idx, bounds = np.zeros(bins.shape[1], np.int64), np.array(
            [[-np.inf, np.inf]]
        )
        features, splits = [], []
        for _ in range(self.depth):
            g, h = (
                self._side_sums(bins, node_idx, len(bounds), weights)
                for weights in (gradients, hessians)
            )
            values = np.clip(
                -g / (h + self.l2), bounds[:, 0, None, None], bounds[:, 1, None, None]
            )
            loss = (g * values + (h + self.l2) * values**2 / 2).sum(axis=0)
            loss[constraints[:, None] * (values[1] - values[0]) < 0] = np.inf
            feature, split = np.divmod(
                loss.reshape(len(bounds), -1).argmin(axis=1), self.n_bins
            )
            child_values = values[:, np.arange(len(bounds)), feature, split].T
            bounds = _child_value_bounds(
                bounds, child_values.mean(axis=1), constraints[feature]
            )
            node_idx = 2 * node_idx + (
                bins[feature[node_idx], np.arange(len(node_idx))] > split[node_idx]
            )
            features.append(feature)
            splits.append(split)
        return (
            np.concatenate(features),
            np.concatenate(splits),
            child_values.ravel(),
            node_idx,
        )

    def _side_sums(
        self, bins: np.ndarray, node_idx: np.ndarray, n_nodes: int, weights: np.ndarray
    ) -> np.ndarray:
        """Sum ``weights`` by side (left or right), node, feature and split."""
        histograms = [
            np.bincount(node_idx * self.n_bins + column, weights, n_nodes * self.n_bins)
            for column in bins
        ]
        left_sums = (
            np.reshape(histograms, (len(bins), n_nodes, self.n_bins))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.array([left_sums, left_sums[:, :, -1:] - left_sums])


def _child_value_bounds(
    bounds: np.ndarray, midpoints: np.ndarray, constraints: np.ndarray
) -> np.ndarray:
    """Return the lower and upper value bounds for each left and right subtree."""
    lower, upper = bounds.T
    left = np.where(constraints < 0, midpoints, lower), np.where(
        constraints > 0, midpoints, upper
    )
    right = np.where(constraints > 0, midpoints, lower), np.where(
        constraints < 0, midpoints, upper
    )
    return np.column_stack([*left, *right]).reshape(-1, 2)
