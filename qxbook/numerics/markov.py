"""Transition probabilities of a continuous-time Markov chain."""

import math

import numpy as np

_SERIES_TERMS = 24


def transition_probabilities(intensities: np.ndarray) -> np.ndarray:
    """Compute the matrix exponential of an intensity matrix, whose rows sum to 0.

    Uses scaling and squaring, with the Taylor series evaluated on a shifted, non-negative matrix.
    This avoids cancellation, so unreachable states get a probability of exactly 0.
    """
    max_exit_rate = -intensities.diagonal().min()
    num_squarings = max(math.frexp(max_exit_rate)[1], 0)
    term = probabilities = np.eye(len(intensities))
    scaled_matrix = (intensities + max_exit_rate * term) / 2**num_squarings
    for power in range(1, _SERIES_TERMS):
        term = term @ scaled_matrix / power
        probabilities = probabilities + term
    for _ in range(num_squarings):
        probabilities = np.linalg.matrix_power(
            probabilities / probabilities.sum(axis=1, keepdims=True), 2
        )
    return probabilities / probabilities.sum(axis=1, keepdims=True)
