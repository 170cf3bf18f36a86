"""Gradient-boosted trees for binary classification, fitted on a small matrix and compiled to a SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marketlake.llm.training import sigmoid

_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """Internal tree node. Rows with a feature value <= `limit` go to `low`, and the rest go to `high`.

    Each child is either another split or a leaf value in log odds.
    """

    feature: int
    limit: int
    low: Split | float
    high: Split | float


Tree = Split | float


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    lr: float,
) -> Tree:
    """Grow a tree greedily, choosing the highest-gain split at each node and using Newton steps as leaf values."""
    res_sum = residuals.sum()
    hess_sum = hessians.sum()
    best_split = None
    best_gain = res_sum**2 / (hess_sum + _L2_REGULARIZATION) + _MIN_SPLIT_GAIN
    for feature, values in enumerate(features.T if depth else ()):
        res_low = np.cumsum(np.bincount(values, residuals))
        hess_low = np.cumsum(np.bincount(values, hessians))
        gains = res_low**2 / (hess_low + _L2_REGULARIZATION) + (
            res_sum - res_low
        ) ** 2 / (hess_sum - hess_low + _L2_REGULARIZATION)
        if gains.max() > best_gain:
            best_split = (feature, int(gains.argmax()))
            best_gain = gains.max()
    if best_split is None:
        return float(lr * res_sum / (hess_sum + _L2_REGULARIZATION))
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1, lr)
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *children)


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _tree_to_sql(tree: Tree, features_col: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low = _tree_to_sql(tree.low, features_col)
    high = _tree_to_sql(tree.high, features_col)
    return f"if({features_col}[{tree.feature}] <= {tree.limit}, {low}, {high})"


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        max_depth: int = 4,
        lr: float = 0.4,
    ) -> BoostedTrees:
        """Fit the ensemble by minimizing logistic loss. Features must be small non-negative integers."""
        ensemble, margins = [], np.zeros(len(labels))
        for _ in range(trees):
            probs = sigmoid(margins)
            ensemble.append(
                _grow_tree(features, labels - probs, probs * (1 - probs), max_depth, lr)
            )
            margins += _predict_tree(ensemble[-1], features)
        return cls(tuple(ensemble))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def as_sql(self, features_col: str) -> str:
        """Return a SQL expression that computes the raw margin from the integer array `features_col`."""
        tree_exprs = ", ".join(_tree_to_sql(tree, features_col) for tree in self.trees)
        return f"aggregate(array({tree_exprs}), 0D, (margin, leaf) -> margin + leaf)"
