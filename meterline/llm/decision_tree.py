"""A small decision tree classifier that compiles to a column expression.

MLlib's trees score rows. This one can also score array elements, which avoids exploding them into
rows and regrouping them with a shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Split(NamedTuple):
    """A node that routes rows to ``low`` if ``feature`` <= ``threshold``, otherwise to ``high``."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_rows: int
) -> tuple[float, float]:
    """Return the lowest Gini impurity of any split on ``values``, and that split's threshold."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    left_sizes = np.flatnonzero(np.diff(values)) + 1
    left_sizes = left_sizes[
        (left_sizes >= min_leaf_rows) & (len(values) - left_sizes >= min_leaf_rows)
    ]
    if not len(left_sizes):
        return np.inf, 0.0
    left_positives = cum_positives[left_sizes - 1]
    right_positives = cum_positives[-1] - cum_positives[left_sizes - 1]
    impurity = left_positives * (1 - left_positives / left_sizes) + right_positives * (
        1 - right_positives / (len(values) - left_sizes)
    )
    best_index = left_sizes[impurity.argmin()]
    return float(impurity.min()), float(values[best_index - 1] + values[best_index]) / 2


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int = 8, min_leaf_rows: int = 5
) -> Tree:
    """Fit a tree of at most ``max_depth`` levels with at least ``min_leaf_rows`` rows per leaf."""
    majority_class = bool(2 * labels.sum() > len(labels))
    if not max_depth or labels.all() or not labels.any():
        return majority_class
    splits = [_find_best_split(values, labels, min_leaf_rows) for values in features.T]
    best_feature = min(range(len(splits)), key=lambda i: splits[i][0])
    impurity, threshold = splits[best_feature]
    if impurity == np.inf:
        return majority_class
    is_left = features[:, best_feature] <= threshold
    left, right = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf_rows)
        for mask in (is_left, ~is_left)
    )
    return left if left == right else Split(best_feature, threshold, left, right)


def predict(tree: Tree, features: Sequence[Column]) -> Column:
    """Build a column expression for the class that ``tree`` predicts from ``features``."""
    if isinstance(tree, bool):
        return lit(tree)
    is_left = features[tree.feature] <= tree.threshold
    return when(is_left, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )
