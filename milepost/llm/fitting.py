"""Numerical routines for fitting this package's small models on bounded training data."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 20
_MAX_ITERATIONS = 5_000


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-7,
):
    """Return the point that minimizes a smooth loss, using L-BFGS. ``loss_fn`` returns ``(loss, gradient)``."""
    x, (loss, gradient) = x0, loss_fn(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_compute_lbfgs_direction(gradient, history)
        if -gradient @ step <= tolerance * max(abs(loss), 1):
            return x
        while not (trial := loss_fn(x + step))[0] <= loss + 1e-4 * (gradient @ step):
            step /= 2
        if trial[0] == loss:
            return x
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    raise ArithmeticError(f"the fit has not converged after {_MAX_ITERATIONS} steps")


def _compute_lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
