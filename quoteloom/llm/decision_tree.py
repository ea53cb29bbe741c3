"""A classification tree (Breiman et al. 1984) small enough to serialize in a task closure and evaluate on executors."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node. Leaves are stored as their boolean prediction."""

    feature: int
    threshold: float
    below: Split | bool
    above: Split | bool


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int = 8, min_leaf: int = 3
) -> Tree:
    """Fit a tree by minimizing Gini impurity, splitting until a node is pure, too deep or too small.

    Ties between features go to the first one, and a leaf with tied classes predicts True.
    """
    majority = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or len(labels) < 2 * min_leaf or labels.min() == labels.max():
        return majority
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    n_left = np.arange(1, len(labels))[:, None]
    n_pos_left = np.cumsum(labels[order], axis=0)[:-1]
    n_right = len(labels) - n_left
    n_pos_right = labels.sum() - n_pos_left
    impurity = n_pos_left * (1 - n_pos_left / n_left) + n_pos_right * (
        1 - n_pos_right / n_right
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < min_leaf)] = (
        np.inf
    )
    feature, split_index = np.unravel_index(impurity.T.argmin(), impurity.T.shape)
    if np.isinf(impurity[split_index, feature]):
        return majority
    threshold = float(values[split_index : split_index + 2, feature].mean())
    is_left = features[:, feature] <= threshold
    children = [
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_left, ~is_left)
    ]
    return (
        children[0]
        if children[0] == children[1]
        else Split(int(feature), threshold, *children)
    )


def predict_row(tree: Tree, features: Sequence[float]) -> bool:
    """Predict the label of a single row."""
    while not isinstance(tree, bool):
        tree = tree.below if features[tree.feature] <= tree.threshold else tree.above
    return tree
