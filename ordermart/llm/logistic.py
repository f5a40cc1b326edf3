"""Logistic calibration of one evidence value to a probability."""

from __future__ import annotations

import numpy as np


def calibrate(evidence: np.ndarray, labels: np.ndarray, passes: int = 50) -> tuple[float, float]:
    """Intercept and slope of the most likely logistic curve, with a weak pull to zero.

    The slope is never negative: more evidence never lowers the probability.
    """
    if not len(labels):
        return 0.0, 0.0
    x = np.stack([np.ones(len(evidence)), evidence], 1)
    weights = np.zeros(2)
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (labels - p) - 1e-2 * weights
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    if weights[1] < 0:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return float(np.log(share / (1 - share))), 0.0
    return float(weights[0]), float(weights[1])
