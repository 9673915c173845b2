"""A small softmax regression for classifiers that are fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Softmax:
    """Class weights over standardised features; the last row of ``weights`` is the intercept."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """One row of class probabilities per row of ``features``."""
        x = np.clip((np.asarray(features, dtype=float) - self.mean) / self.scale, -8, 8)
        z = x @ self.weights[:-1] + self.weights[-1]
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def fit_softmax(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1.0, steps: int = 25
) -> Softmax:
    """Fits by Newton steps. ``targets`` holds a probability per class (rows sum to 1), ``weights`` one per row.

    Without rows, every class gets the same probability.
    """
    x, y = np.asarray(features, dtype=float), np.asarray(targets, dtype=float)
    w = np.ones(len(x)) if weights is None else np.asarray(weights, dtype=float)
    d, k = x.shape[1], y.shape[1]
    if not len(x):
        return Softmax(np.zeros(d), np.ones(d), np.zeros((d + 1, k)))
    mean = np.average(x, axis=0, weights=w)
    spread = np.sqrt(np.average((x - mean) ** 2, axis=0, weights=w))
    model = Softmax(mean, np.where(spread > 1e-9, spread, 1.0), np.zeros((d + 1, k)))
    design = np.hstack([np.clip((x - mean) / model.scale, -8, 8), np.ones((len(x), 1))])
    penalty = np.tile(np.append(np.full(d, ridge), 1e-3), k)
    theta = np.zeros((d + 1, k))
    for _ in range(steps):
        p = Softmax(mean, model.scale, theta).probabilities(x)
        gradient = (design.T @ (w[:, None] * (p - y))).T.ravel() + penalty * theta.T.ravel()
        hessian = np.block([
            [design.T @ (design * (w * p[:, i] * ((i == j) - p[:, j]))[:, None]) for j in range(k)] for i in range(k)
        ]) + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        theta = theta - (step * min(1.0, 5.0 / max(1e-12, np.abs(step).max()))).reshape(k, d + 1).T
        if np.abs(step).max() < 1e-6:
            break
    return Softmax(mean, model.scale, theta)
