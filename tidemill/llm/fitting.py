"""Adam optimiser for the small models that are fitted on bounded samples."""

from collections.abc import Callable

import numpy as np

_DECAY_RATES = (0.9, 0.99)


def descend(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise with Adam and linear learning-rate decay, clipping weights at ``lower_bound``."""
    weights = initial_weights.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    beta1, beta2 = _DECAY_RATES
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment = beta1 * first_moment + (1 - beta1) * gradient
        second_moment = beta2 * second_moment + (1 - beta2) * gradient**2
        direction = (
            first_moment
            / (1 - beta1**step)
            / (np.sqrt(second_moment / (1 - beta2**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - learning_rate * (1 - (step - 1) / steps) * direction, lower_bound
        )
    return weights
