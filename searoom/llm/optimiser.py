"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]

MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


def minimise(
    initial_params: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
) -> Parameters:
    """Run Adam (Kingma and Ba, 2015) with a learning rate that decays linearly to zero."""
    params = {name: value.copy() for name, value in initial_params.items()}
    first_moments = dict.fromkeys(params, 0.0)
    second_moments = dict.fromkeys(params, 0.0)
    for step in range(1, steps + 1):
        bias_correction = (1 - SQUARE_DECAY**step) ** 0.5 / (1 - MEAN_DECAY**step)
        step_size = rate * (1 - (step - 1) / steps) * bias_correction
        for name, grad in gradient_fn(params).items():
            first_moments[name] = (
                MEAN_DECAY * first_moments[name] + (1 - MEAN_DECAY) * grad
            )
            second_moments[name] = (
                SQUARE_DECAY * second_moments[name] + (1 - SQUARE_DECAY) * grad**2
            )
            params[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return params
