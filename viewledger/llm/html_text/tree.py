"""A decision tree small enough to serialize in the closure of the page-parsing task.

Classifying blocks inside that task avoids exploding them into rows and shuffling to regroup them.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node that routes to `low` if the feature is <= threshold. Leaves are booleans."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


def fit_tree(
    samples: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Split | bool:
    """Fit a tree greedily by Gini impurity, subject to `max_depth` and `min_samples_leaf`."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    candidate_splits = [
        (
            _gini_impurity(labels[is_low]) + _gini_impurity(labels[~is_low]),
            feature,
            float(threshold),
        )
        for feature, values in enumerate(samples.T)
        for threshold in np.unique(values)[:-1] + np.diff(np.unique(values)) / 2
        if min_samples_leaf
        <= (is_low := values <= threshold).sum()
        <= len(labels) - min_samples_leaf
    ]
    if not candidate_splits:
        return majority_label
    _, feature, threshold = min(candidate_splits)
    is_low = samples[:, feature] <= threshold
    low, high = (
        fit_tree(samples[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def classify(tree: Split | bool, features: Sequence[float]) -> bool:
    """Return the predicted label for a feature vector."""
    while not isinstance(tree, bool):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def _gini_impurity(labels: np.ndarray) -> float:
    n_positives = np.count_nonzero(labels)
    return n_positives * (1 - n_positives / len(labels))
