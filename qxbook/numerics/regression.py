"""Maximum-likelihood regression on death counts per cell."""

from collections.abc import Callable
from itertools import combinations

import numpy as np

_MAX_STEPS = 500
_TOLERANCE = 1e-12

# Maps a linear predictor to each cell's log-normaliser, expected event count and variance.
Family = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def fit_poisson(
    design: np.ndarray, events: np.ndarray, exposure: np.ndarray
) -> np.ndarray:
    """Fit a Poisson regression with mean ``exposure * exp(design @ coefficients)``.

    Collinear columns are allowed. If the likelihood has no finite maximum, the expected event
    counts approach their limiting values.
    """

    def poisson_family(
        predictor: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        expected = exposure * np.exp(predictor)
        return expected, expected, expected

    return _fit_newton(design, events, poisson_family, penalty=0.0)


def fit_logistic(
    design: np.ndarray,
    events: np.ndarray,
    trials: np.ndarray,
    offset: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a logistic regression with a log-odds ``offset`` and a ridge ``penalty``."""

    def binomial_family(
        predictor: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probability = logistic(offset + predictor)
        expected = trials * probability
        return (
            trials * np.logaddexp(0, offset + predictor),
            expected,
            expected * (1 - probability),
        )

    return _fit_newton(design, events, binomial_family, penalty)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def has_finite_poisson_fit(hull_vertices: np.ndarray, event_rows: np.ndarray) -> bool:
    """Check whether the Poisson likelihood of an integer design matrix has a unique finite maximum.

    It does unless all rows with events lie on one face of the design's convex hull, in which case
    the likelihood keeps increasing along that face's normal. ``hull_vertices`` are design rows that
    span the hull.
    """
    num_columns = hull_vertices.shape[1]
    if np.linalg.matrix_rank(hull_vertices) < num_columns:
        return False
    for face in combinations(hull_vertices, num_columns - 1):
        minors = [
            np.linalg.det(np.delete(face, column, axis=1))
            for column in range(num_columns)
        ]
        normal = np.rint(minors) * (-1) ** np.arange(num_columns)
        projections = hull_vertices @ normal
        is_face = normal.any() and (projections.min() >= 0 or projections.max() <= 0)
        if is_face and not (event_rows @ normal).any():
            return False
    return True


def _fit_newton(
    design: np.ndarray, events: np.ndarray, family: Family, penalty: float
) -> np.ndarray:
    def log_likelihood(coefficients: np.ndarray) -> float:
        predictor = design @ coefficients
        with np.errstate(over="ignore"):
            log_normaliser = family(predictor)[0].sum()
        return (
            events @ predictor
            - log_normaliser
            - penalty * (coefficients @ coefficients) / 2
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        _, expected, variance = family(design @ coefficients)
        gradient = design.T @ (events - expected) - penalty * coefficients
        if (
            abs(gradient) <= _TOLERANCE * (1 + abs(design.T) @ (events + expected))
        ).all():
            return coefficients
        hessian = (design.T * variance) @ design + penalty * np.eye(len(coefficients))
        scale = np.sqrt(hessian.diagonal())
        step = (
            np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        current_loglik = log_likelihood(coefficients)
        while log_likelihood(coefficients + step) < current_loglik - _TOLERANCE * abs(
            current_loglik
        ):
            step /= 2
        coefficients = coefficients + step
    raise ArithmeticError(f"the fit did not converge in {_MAX_STEPS} steps")
