"""Small gradient-boosted trees for yes-or-no labels, trained and applied with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Cut points tried for each feature of a node.
CUTS = 16


@dataclass(frozen=True)
class Node:
    """A split (feature at most cut goes left) or, without children, a leaf's value."""

    value: float
    feature: int = 0
    cut: float = 0.0
    left: Node | None = None
    right: Node | None = None


def _grow(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int, least: float = 5.0) -> Node:
    """Fit one tree to first and second derivatives of the loss."""
    total, whole = slope.sum(), bend.sum() + 1.0
    best = (1e-6, None)
    if depth:
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for cut in values[np.unique(np.linspace(0, len(values) - 2, CUTS).astype(int))] if len(values) > 1 else ():
                left = rows[:, feature] <= cut
                some, part = slope[left].sum(), bend[left].sum() + 1.0
                if min(left.sum(), (~left).sum()) >= least:
                    gain = some**2 / part + (total - some) ** 2 / (whole - part + 1.0) - total**2 / whole
                    if gain > best[0]:
                        best = (gain, feature, float(cut), left)
    if best[1] is None:
        return Node(-total / whole)
    _, feature, cut, left = best
    return Node(
        0.0, feature, cut,
        _grow(rows[left], slope[left], bend[left], depth - 1), _grow(rows[~left], slope[~left], bend[~left], depth - 1),
    )


def _leaf(node: Node, row: np.ndarray) -> float:
    while node.left is not None:
        node = node.left if row[node.feature] <= node.cut else node.right
    return node.value


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> list[Node]:
    """Boost trees on the logistic loss, starting from even odds."""
    score, out = np.zeros(len(rows)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        tree = _grow(rows, chance - labels, chance * (1 - chance), depth)
        score += rate * np.array([_leaf(tree, row) for row in rows])
        out.append(tree)
    return out


def tree_chance(trees: list[Node], row: np.ndarray, rate: float = 0.3) -> float:
    """Probability of a yes for one row of features."""
    return float(1 / (1 + np.exp(-rate * sum(_leaf(tree, row) for tree in trees))))
