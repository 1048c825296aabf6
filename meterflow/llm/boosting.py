"""Gradient-boosted regression trees for two classes, for small feature tables."""

from __future__ import annotations

import numpy as np

from meterflow.llm.logistic import sigmoid


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> tuple:
    """A tree as nested (feature, threshold, below, above), with numbers as leaves."""
    leaf = float(slope.sum() / (curve.sum() + 1))
    best, choice = slope.sum() ** 2 / (curve.sum() + 1) + 1e-6, None
    if depth:
        for feature in range(x.shape[1]):
            values, at = np.unique(x[:, feature], return_inverse=True)
            g, h = np.cumsum(np.bincount(at, slope))[:-1], np.cumsum(np.bincount(at, curve))[:-1]
            if len(g):
                gain = g ** 2 / (h + 1) + (slope.sum() - g) ** 2 / (curve.sum() - h + 1)
                if gain.max() > best:
                    i = int(gain.argmax())
                    best, choice = gain[i], (feature, float(values[i] + values[i + 1]) / 2)
    if choice is None:
        return (leaf,)
    below = x[:, choice[0]] <= choice[1]
    return (*choice, _grow(x[below], slope[below], curve[below], depth - 1),
            _grow(x[~below], slope[~below], curve[~below], depth - 1))


def _value(tree: tuple, row: np.ndarray) -> float:
    while len(tree) > 1:
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree[0]


class BoostedTrees:
    """Log-odds of label 1 as a sum of small trees, each fitted to what the others miss."""

    def __init__(self, x: np.ndarray, labels: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3):
        self.rate, self.trees = rate, []
        margin = np.zeros(len(labels))
        for _ in range(rounds):
            p = sigmoid(margin)
            self.trees.append(_grow(x, labels - p, p * (1 - p), depth))
            margin += rate * np.array([_value(self.trees[-1], row) for row in x])

    def probability(self, row: np.ndarray) -> float:
        return float(sigmoid(np.array(self.rate * sum(_value(t, row) for t in self.trees))))
