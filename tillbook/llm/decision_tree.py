"""A binary decision tree classifier, trained on in-memory data using Gini impurity."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A leaf that predicts ``answer``, or a threshold split into ``below`` and ``above``."""

    answer: bool
    feature: int = 0
    threshold: float = 0.0
    below: "DecisionTree | None" = None
    above: "DecisionTree | None" = None

    def predict(self, features: Sequence[float]) -> bool:
        node = self
        while node.below:
            node = (
                node.below if features[node.feature] <= node.threshold else node.above
            )
        return node.answer


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> DecisionTree:
    """Fit a tree to boolean labels. Tied and empty leaves predict ``True``."""
    leaf = DecisionTree(bool(2 * labels.sum() >= len(labels)))
    if max_depth == 0 or labels.all() or not labels.any():
        return leaf
    impurity, feature_index, threshold = min(
        _find_best_split(i, values, labels, min_samples_leaf)
        for i, values in enumerate(features.T)
    )
    if impurity == np.inf:
        return leaf
    left_mask = features[:, feature_index] <= threshold
    left, right = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (left_mask, ~left_mask)
    )
    return (
        left
        if left == right
        else DecisionTree(leaf.answer, feature_index, threshold, left, right)
    )


def _find_best_split(
    feature_index: int, values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, int, float]:
    """Return ``(impurity, feature_index, threshold)`` for a feature's lowest-impurity split."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    positives_left = np.cumsum(labels[order])[:-1]
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    positives_right = labels.sum() - positives_left
    impurity = positives_left * (1 - positives_left / n_left) + positives_right * (
        1 - positives_right / n_right
    )
    impurity[
        (values[:-1] == values[1:]) | (np.minimum(n_left, n_right) < min_samples_leaf)
    ] = np.inf
    split_index = impurity.argmin()
    return (
        float(impurity[split_index]),
        feature_index,
        float(values[split_index : split_index + 2].mean()),
    )
