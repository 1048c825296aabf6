"""Logistic regression on small dense features, fitted by Newton's method."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of the features, then the constant. With one class or no rows the constant
    alone is set, to the smoothed share of label 1."""
    labels = np.asarray(labels, dtype=float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    x = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(x.shape[1])
    weights[-1] = np.log(share / (1 - share))
    if 0 < labels.sum() < len(labels):
        ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-9])
        for _ in range(50):
            p = sigmoid(x @ weights)
            slope = x.T @ (p - labels) + ridge @ weights
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(weights)), slope)
            weights -= np.clip(step, -5, 5)
            if np.abs(step).max() < 1e-8:
                break
    return weights
