"""Gradient-boosted trees, trained on a bounded sample and evaluated as a SQL expression.

See Friedman, "Greedy Function Approximation: A Gradient Boosting Machine" (2001). Each tree takes
a Newton step on the logistic loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.calibration import sigmoid

LEARNING_RATE = 0.4

# L2 regularization, which shrinks the values of leaves with few rows.
_L2_PENALTY = 1.0

# Minimum gain required to split. The corresponding loss reduction is about half this value.
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class SplitNode:
    """A split that routes feature values <= ``bound`` to ``low``. Leaves are plain floats."""

    feature: int
    bound: int
    low: SplitNode | float
    high: SplitNode | float


Tree = SplitNode | float


def fit_trees(
    features: np.ndarray, labels: np.ndarray, num_trees: int, max_depth: int
) -> list[Tree]:
    """Fit trees that sum to the log-odds of ``labels``. Features must be small non-negative ints."""
    trees, margin = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(margin)
        trees.append(
            _grow_tree(features, labels - probs, probs * (1 - probs), max_depth)
        )
        margin += _predict_tree(trees[-1], features)
    return trees


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return each row's raw margin, the sum of all tree predictions."""
    return sum(
        (_predict_tree(tree, features) for tree in trees), np.zeros(len(features))
    )


def build_margin_sql(trees: Sequence[Tree], features_expr: str) -> str:
    """Build a Spark SQL expression that sums tree predictions for the array ``features_expr``."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, SplitNode):
            return f"{tree!r}D"
        is_low = f"{features_expr}[{tree.feature}] <= {tree.bound}"
        return f"if({is_low}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return f"aggregate(array({', '.join(map(tree_to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_split = None
    best_score = residual_sum**2 / (hessian_sum + _L2_PENALTY) + _MIN_GAIN
    if depth and len(residuals):
        for feature, values in enumerate(features.T):
            low_residual = np.bincount(values, residuals).cumsum()
            low_hessian = np.bincount(values, hessians).cumsum()
            scores = low_residual**2 / (low_hessian + _L2_PENALTY)
            scores += (residual_sum - low_residual) ** 2 / (
                hessian_sum - low_hessian + _L2_PENALTY
            )
            if scores.max() > best_score:
                best_split = (feature, int(scores.argmax()))
                best_score = scores.max()
    if best_split is None:
        return float(LEARNING_RATE * residual_sum / (hessian_sum + _L2_PENALTY))
    is_low = features[:, best_split[0]] <= best_split[1]
    subsets = (
        (features[mask], residuals[mask], hessians[mask]) for mask in (is_low, ~is_low)
    )
    return SplitNode(
        *best_split, *(_grow_tree(*subset, depth - 1) for subset in subsets)
    )


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, SplitNode):
        return tree
    is_low = features[:, tree.feature] <= tree.bound
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )
