"""Logistic regression on a small sparse matrix, fitted with limited-memory BFGS (L-BFGS)."""

from __future__ import annotations

from collections import deque

import numpy as np

_LBFGS_HISTORY_SIZE = 20
# The fit has converged when a step's relative decrease in loss is at most this value.
_TOLERANCE = 1e-6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized weights and an unpenalized intercept on a COO matrix whose entries are `scales[column]`."""

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = params[-1] + np.bincount(
            rows, (scales * weights)[columns], len(labels)
        )
        residuals = sigmoid(margins) - labels
        loss = (
            np.sum(np.logaddexp(0.0, margins) - labels * margins)
            + penalty / 2 * weights @ weights
        )
        weight_gradient = (
            scales * np.bincount(columns, residuals[rows], len(scales))
            + penalty * weights
        )
        return loss, np.append(weight_gradient, residuals.sum())

    params, history = np.zeros(len(scales) + 1), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(params)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        params += step
        if loss - trial[0] <= _TOLERANCE * loss:
            return params[:-1], float(params[-1])
        history.append((step, trial[1] - gradient))
        loss, gradient = trial


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over the history of steps and gradient differences."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
