"""Gradient descent for small models fitted on bounded samples."""

from collections.abc import Callable

import numpy as np


def minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    lr: float,
    lowest: np.ndarray | float = -np.inf,
    highest: np.ndarray | float = np.inf,
) -> np.ndarray:
    """Minimise within bounds using Adam (Kingma and Ba, 2015) with linear learning rate decay."""
    params, m, v = initial_params, 0.0, 0.0
    for step in range(1, num_steps + 1):
        grad = grad_fn(params)
        m = 0.9 * m + 0.1 * grad
        v = 0.99 * v + 0.01 * grad**2
        update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-12)
        params = np.clip(
            params - lr * (1 - (step - 1) / num_steps) * update, lowest, highest
        )
    return params
