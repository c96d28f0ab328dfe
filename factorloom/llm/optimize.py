"""Numerical helpers for fitting the small linear models."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY = 8
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_steps: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. `objective` returns its value and gradient."""
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history = deque(maxlen=_HISTORY)
    scale = 1 / max(np.linalg.norm(gradient), 1.0)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_diff
        direction *= scale
        for step, grad_diff, curvature in history:
            direction += (alphas.pop() - grad_diff @ direction / curvature) * step

        new_loss, new_gradient = objective(params + direction)
        while new_loss > loss + _SUFFICIENT_DECREASE * (gradient @ direction):
            direction /= 2
            new_loss, new_gradient = objective(params + direction)
        params += direction
        if loss - new_loss <= tolerance * abs(loss):
            break
        grad_diff = new_gradient - gradient
        history.append((direction, grad_diff, direction @ grad_diff))
        loss = new_loss
        gradient = new_gradient
        scale = direction @ grad_diff / (grad_diff @ grad_diff)
    return params
