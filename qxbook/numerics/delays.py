"""Fitting of an exponential distribution to right-truncated, whole-day reporting delays."""

import numpy as np

# Search bounds for the mean delay, in days, and the number of log-scale bisection steps.
_SHORTEST, _LONGEST = 1e-3, 1e18
_BISECTIONS = 64


def fit_mean_delay(
    elapsed_days: np.ndarray, claim_counts: np.ndarray, total_delay: int
) -> float | None:
    """Return the maximum-likelihood mean delay for claims truncated at ``elapsed_days``.

    This is the mean at which the expected total delay equals the observed total. The expected total
    ranges from 0 to half the claims' total elapsed days. Outside that range there is no finite
    solution, and the result is None.
    """
    if not 0 < 2 * total_delay < claim_counts @ elapsed_days:
        return None
    low, high = _SHORTEST, _LONGEST
    for _ in range(_BISECTIONS):
        mean = np.sqrt(low * high)
        expected = (elapsed_days + 1) * _truncated_mean_ratio(
            (elapsed_days + 1) / mean
        ) - _truncated_mean_ratio(1 / mean)
        low, high = (
            (mean, high) if claim_counts @ expected < total_delay else (low, mean)
        )
    return float(mean)


def expected_unreported(
    elapsed_days: np.ndarray, claim_counts: np.ndarray, mean_delay: float
) -> float:
    """Estimate the number of incurred but not reported (IBNR) claims from the reported counts."""
    return float(claim_counts @ _survival_odds((elapsed_days + 1) / mean_delay))


def _truncated_mean_ratio(cutoff: np.ndarray) -> np.ndarray:
    """Return the mean of a unit exponential truncated at ``cutoff``, divided by ``cutoff``."""
    # Use the Taylor series near 0, where the closed form suffers catastrophic cancellation.
    return np.where(
        cutoff < 1e-3,
        0.5 - cutoff / 12 + cutoff**3 / 720,
        1 / cutoff - _survival_odds(cutoff),
    )


def _survival_odds(cutoff: np.ndarray) -> np.ndarray:
    return np.exp(-cutoff) / -np.expm1(-cutoff)
