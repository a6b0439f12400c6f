"""Gradient steps for the small numpy networks."""

from __future__ import annotations

import sys

import numpy as np

from tidemark.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])


class Adam:
    """Changes arrays in place, by their gradients' running mean over the root of the running square."""

    def __init__(self, arrays: list[np.ndarray]) -> None:
        self.arrays, self.step = arrays, 0
        self.means = [np.zeros_like(a) for a in arrays]
        self.squares = [np.zeros_like(a) for a in arrays]

    def update(self, gradients: list[np.ndarray], rate: float) -> None:
        """One step of length ``rate``."""
        self.step += 1
        for array, mean, square, gradient in zip(self.arrays, self.means, self.squares, gradients):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            array -= rate * (mean / (1 - 0.9**self.step)) / (np.sqrt(square / (1 - 0.99**self.step)) + 1e-6)
