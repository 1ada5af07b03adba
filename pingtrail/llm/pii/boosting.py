"""Gradient-boosted trees for small integer count features.

The trees are oblivious: all nodes at a level share the same split. The split results form the bits of a row's
leaf index, so a task can score a whole batch with a few vectorized operations.
"""

from dataclasses import dataclass

import numpy as np

from pingtrail.llm.logistic import sigmoid

# Feature values are clipped to this maximum when searching for splits.
_MAX_VALUE = 47
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble storing a split feature and threshold per tree and level, and each tree's leaf values."""

    columns: np.ndarray
    borders: np.ndarray
    leaf_values: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        margins = np.zeros(len(features))
        for split_features, split_thresholds, values in zip(
            self.columns, self.borders, self.leaf_values
        ):
            margins += values[
                (features[:, split_features] > split_thresholds)
                @ (1 << np.arange(len(split_features)))
            ]
        return margins


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit one tree per Newton step to minimize log loss. Features must be non-negative integers."""
    n_rows, n_features = features.shape
    n_bins = n_features * (_MAX_VALUE + 1)
    bins = np.minimum(features, _MAX_VALUE) + np.arange(n_features) * (_MAX_VALUE + 1)
    split_features, split_thresholds = np.zeros((2, n_trees, depth), int)
    leaf_values = np.zeros((n_trees, 1 << depth))
    margins = np.zeros(n_rows)
    for tree in range(n_trees):
        predicted = sigmoid(margins)
        derivatives = labels - predicted, predicted * (1 - predicted)
        histogram_weights = [np.repeat(values, n_features) for values in derivatives]
        leaf_indices = np.zeros(n_rows, int)
        for level in range(depth):
            leaf_bins = (bins + leaf_indices[:, None] * n_bins).ravel()
            neg_grads, hessians = (
                np.bincount(leaf_bins, values, n_bins << level)
                .reshape(1 << level, n_features, -1)
                .cumsum(axis=2)
                for values in histogram_weights
            )
            gains = _gain(neg_grads, hessians) + _gain(
                neg_grads[..., -1:] - neg_grads, hessians[..., -1:] - hessians
            )
            feature, threshold = divmod(
                gains[..., :-1].sum(axis=0).argmax(), _MAX_VALUE
            )
            split_features[tree, level], split_thresholds[tree, level] = (
                feature,
                threshold,
            )
            leaf_indices |= (features[:, feature] > threshold) << level
        neg_grads, hessians = (
            np.bincount(leaf_indices, values, 1 << depth) for values in derivatives
        )
        leaf_values[tree] = learning_rate * neg_grads / (hessians + _L2_PENALTY)
        margins += leaf_values[tree, leaf_indices]
    return BoostedTrees(split_features, split_thresholds, leaf_values)


def _gain(neg_grads: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    return neg_grads**2 / (hessians + _L2_PENALTY)
