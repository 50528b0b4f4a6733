"""Whittaker-Henderson graduation."""

import numpy as np


def whittaker_henderson(
    lives: np.ndarray, deaths: np.ndarray, smoothness: float
) -> np.ndarray:
    """Smooth crude rates by age using weighted least squares with a second-difference penalty."""
    second_diff = np.diff(np.eye(len(lives)), n=2, axis=0)
    return np.linalg.solve(
        np.diag(lives) + smoothness * second_diff.T @ second_diff, deaths
    )
