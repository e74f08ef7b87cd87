"""Logistic regression on a few features, to turn evidence into probabilities."""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Coefficients of the columns of ``features``, then the offset, by Newton's method.
    Smoothed labels and a small penalty keep them finite where features separate the labels."""
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.column_stack([features, np.ones(len(labels))])
    found = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ found)
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(found))
        found = found - np.clip(np.linalg.solve(curvature, x.T @ (p - target) + 1e-3 * found), -5, 5)
    return found
