"""Logistic regression on a bounded sample of sparse rows, with probability calibration."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def fit_sparse(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int, ridge: float = 1e-5, steps: int = 150
) -> tuple[np.ndarray, float]:
    """Weights and intercept minimising balanced log loss plus a ridge term, by Adam over all rows."""
    weight = np.where(labels > 0, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    weights, first, second = np.zeros((3, width + 1))
    for step in range(1, steps + 1):
        margin = np.bincount(rows, values * weights[columns], len(labels)) + weights[-1]
        error = weight * (sigmoid(margin) - labels)
        slope = np.append(np.bincount(columns, values * error[rows], width) + ridge * weights[:-1], error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights = weights - 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def calibrate(margins: np.ndarray, labels: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Slope and shift that turn margins of rows not fitted on into probabilities.

    Labels are smoothed towards one half, so separable rows keep a finite slope.
    """
    good, bad = labels.sum(), (1 - labels).sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    inputs = np.stack([margins, np.ones_like(margins)], 1)
    out = np.zeros(2)
    for _ in range(steps):
        chance = sigmoid(inputs @ out)
        slope = inputs.T @ (chance - target) + 1e-3 * out
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.diag([1e-3, 1e-3])
        change = np.linalg.solve(curve, slope)
        out = out - change * min(1.0, 2.0 / max(np.abs(change).max(), 1e-9))
    return float(out[0]), float(out[1])
