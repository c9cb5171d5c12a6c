"""Logistic regression for datasets that fit in memory."""

import numpy as np

_MAX_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray | float = 1.0,
    ridge: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Minimise the L2-regularised log loss, and return the weights and the final loss.

    Targets may be any probability, and ``counts`` gives each row's sample weight. Uses Newton's method
    with backtracking: each step is halved until it no longer increases the loss.
    """

    def compute_loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return float(
            np.sum(counts * (np.logaddexp(0, margins) - targets * margins))
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        current_loss = compute_loss(weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge * weights
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9 * (1 + current_loss):
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights, compute_loss(weights)
