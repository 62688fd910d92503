"""Optimization helpers for fitting small models (a few dozen weights) to a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimize(
    loss: Objective, n_weights: int, ridge: float, max_iter: int = 120
) -> np.ndarray:
    """Find the weights minimizing a convex `loss` (value, gradient) plus a `ridge` penalty, by L-BFGS from zero."""

    def penalized_loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(x)
        return value + 0.5 * ridge * x @ x, gradient + ridge * x

    weights = np.zeros(n_weights)
    history = deque(maxlen=20)
    value, gradient = penalized_loss(weights)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= 1e-7 * (1 + abs(value)):
            break
        while (trial := penalized_loss(weights + step))[
            0
        ] > value + 1e-4 * gradient @ step:
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        weights, (value, gradient) = weights + step, trial
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
