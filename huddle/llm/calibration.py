"""Turning classifier outputs into probabilities."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by damped Newton steps."""
    inputs = np.column_stack([features, np.ones(len(features))])
    penalty = np.full(inputs.shape[1], ridge * max(1, len(inputs)))
    penalty[-1] = 1e-6
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        chance = probability(inputs @ weights)
        gradient = inputs.T @ (chance - labels) + penalty * weights
        curvature = (inputs * (chance * (1 - chance) + 1e-6)[:, None]).T @ inputs + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        step *= min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def probability(logits: np.ndarray) -> np.ndarray:
    """The logistic function, safe for large inputs."""
    return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))
