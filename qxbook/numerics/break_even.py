"""Vectorised solver for the mortality multiplier at which a term assurance breaks even."""

import numpy as np

_TOLERANCE = 1e-11
_MAX_STEPS = 200


def break_even_factors(
    income: np.ndarray, rates: np.ndarray, interest: float
) -> np.ndarray:
    """Return the smallest multiplier at which each policy's reserve reaches 0, or NaN if none does.

    ``income`` is annual and per unit of cover, and ``rates`` has one row per policy year. The
    reserve is increasing and concave in the multiplier, so Newton's method converges from 0 to the
    root without overshooting.
    """
    factors = np.zeros(len(income))
    # The reserve is bounded by certain death in the first year with a nonzero rate. If it is still
    # negative in that case, there is no root.
    factors[
        _reserve_and_slope(factors + 1, income, np.sign(rates), interest)[0] < 0
    ] = np.nan
    unconverged = np.flatnonzero((income > 0) & (factors == 0))
    for _ in range(_MAX_STEPS):
        if not len(unconverged):
            return factors
        reserve, slope = _reserve_and_slope(
            factors[unconverged], income[unconverged], rates[:, unconverged], interest
        )
        step = np.divide(
            -reserve, slope, out=np.zeros(len(unconverged)), where=slope > 0
        )
        factors[unconverged] += step
        unconverged = unconverged[step > _TOLERANCE * factors[unconverged]]
    raise ArithmeticError(f"the search did not converge in {_MAX_STEPS} steps")


def _reserve_and_slope(
    factors: np.ndarray, income: np.ndarray, rates: np.ndarray, interest: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the reserve per unit of cover and its derivative with respect to the factor.

    Both use backward recursion from expiry.
    """
    reserve = slope = np.zeros(len(factors))
    for rate in rates[::-1]:
        survival_prob = np.maximum(1 - factors * rate, 0)
        death_prob = np.minimum(factors * rate, 1)
        slope = ((survival_prob > 0) * rate * (1 - reserve) + survival_prob * slope) / (
            1 + interest
        )
        reserve = (death_prob + survival_prob * reserve) / (1 + interest) - income
    return reserve, slope
