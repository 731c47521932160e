"""Gradient-boosted trees (Friedman, 2001) trained on aggregated feature rows and scored in plain SQL.

Spark aggregates the examples into one row per distinct feature vector, with positive and total counts.
Training on those few rows needs no Spark job, and the fitted trees compile to a single expression.
"""

from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


class Split(NamedTuple):
    """An internal tree node. Leaves are plain floats."""

    feature: int
    at_most: int
    low: "Split | float"
    high: "Split | float"


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
) -> tuple[Split | float, np.ndarray]:
    """Greedily grow a tree with Newton-step leaf values. Return the tree and its prediction for each row."""
    best_gain = residuals.sum() ** 2 / (hessians.sum() + _L2_PENALTY) + _MIN_GAIN
    best_split = None
    for feature, column in enumerate(features.T if max_depth else ()):
        values, bin_ids = np.unique(column, return_inverse=True)
        left_residuals, left_hessians = (
            np.cumsum(np.bincount(bin_ids, weights))[:-1]
            for weights in (residuals, hessians)
        )
        gains = left_residuals**2 / (left_hessians + _L2_PENALTY)
        gains += (residuals.sum() - left_residuals) ** 2 / (
            hessians.sum() - left_hessians + _L2_PENALTY
        )
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(values[gains.argmax()]))
    if best_split is None:
        leaf = float(_LEARNING_RATE * residuals.sum() / (hessians.sum() + _L2_PENALTY))
        return leaf, np.full(len(residuals), leaf)
    is_left = features[:, best_split[0]] <= best_split[1]
    predictions = np.empty(len(residuals))
    children = []
    for mask in (is_left, ~is_left):
        child, predictions[mask] = _grow_tree(
            features[mask], residuals[mask], hessians[mask], max_depth - 1
        )
        children.append(child)
    return Split(*best_split, *children), predictions


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 4,
) -> tuple[list[Split | float], np.ndarray]:
    """Fit trees that sum to the positive-class log odds. Return them and each row's margin, even for zero-count rows."""
    trees, margins = [], np.zeros(len(features))
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-margins))
        tree, predictions = _grow_tree(
            features,
            positives - totals * probs,
            totals * probs * (1 - probs),
            max_depth,
        )
        trees.append(tree)
        margins += predictions
    return trees, margins


def tree_to_sql(tree: Split | float, features: str) -> str:
    """Compile a tree to a SQL expression over the array `features`."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    left_sql = tree_to_sql(tree.low, features)
    right_sql = tree_to_sql(tree.high, features)
    return f"if({features}[{tree.feature}] <= {tree.at_most}, {left_sql}, {right_sql})"


def calibrate_threshold(
    margins: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    min_probability: float,
) -> float:
    """Find the margin at which an isotonic regression on held-out examples reaches `min_probability`.

    The isotonic fit crosses a probability at the cutoff that maximizes observed minus expected positives above
    it. The threshold is the midpoint to the next lower margin, or infinity if no margin qualifies.
    """
    negated_margins, bin_ids = np.unique(-margins, return_inverse=True)
    excess_positives = np.cumsum(
        np.bincount(bin_ids, positives - min_probability * totals)
    )
    if not len(negated_margins) or excess_positives.max() <= 0:
        return float("inf")
    return float(
        -negated_margins[
            excess_positives.argmax() : excess_positives.argmax() + 2
        ].mean()
    )
