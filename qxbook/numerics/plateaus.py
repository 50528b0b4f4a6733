"""Quantiles of total claims where the CDF is nearly flat at the requested level.

This happens when, for example, one dominant policy has a rate of exactly one minus the level. The
quantile then depends on probabilities far below rounding error. Outcomes of the largest policies are
therefore enumerated with exact fractions, and the tails of the remaining policies are compared in
log space using Chernoff bounds.
"""

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd

_MAX_EXACT_OUTCOMES = 4096
_BISECTIONS = 40


def quantile_within(
    portfolio: pd.DataFrame, level: float, low: float, high: float
) -> float:
    """Return the smallest total in ``[low, high]`` whose cumulative probability reaches ``level``.

    ``portfolio`` holds ``lives`` and ``cover`` for groups of policies with the same ``qx`` and
    nearly the same size. Rates and the level are parsed exactly from their decimal representations.
    """
    certain_claims = portfolio.loc[portfolio["qx"] == 1, "cover"].sum()
    uncertain = portfolio[portfolio["qx"].between(0, 1, "neither")]
    outcomes, remaining = _enumerate_outcomes(
        uncertain.assign(amount=portfolio["cover"] / portfolio["lives"])
    )
    totals, probabilities = zip(*sorted(outcomes.items()))
    cdf_gaps = list(accumulate(probabilities, initial=-Fraction(str(level))))
    log_probs = np.array([_log_fraction(probability) for probability in probabilities])
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        headroom = middle - certain_claims - np.array(totals)
        # Outcomes before the split exceed the midpoint only in the remaining policies' upper tail.
        # Those after it stay within the midpoint only in their lower tail.
        split = np.count_nonzero(headroom >= remaining["cover"] @ remaining["qx"])
        log_deficit = [
            *(log_probs[:split] + _log_tail(remaining, headroom[:split], 1)),
            _log_fraction(-cdf_gaps[split]),
        ]
        log_surplus = [
            *(log_probs[split:] + _log_tail(remaining, headroom[split:], -1)),
            _log_fraction(cdf_gaps[split]),
        ]
        reaches_level = np.logaddexp.reduce(log_surplus) >= np.logaddexp.reduce(
            log_deficit
        )
        low, high = (low, middle) if reaches_level else (middle, high)
    return high


def _enumerate_outcomes(
    portfolio: pd.DataFrame,
) -> tuple[dict[float, Fraction], pd.DataFrame]:
    """Return the exact distribution of the largest policies' claims, and the remaining policies."""
    outcomes = {0.0: Fraction(1)}
    portfolio = portfolio.sort_values("amount", ascending=False)
    for index, group in enumerate(portfolio.itertuples()):
        if len(outcomes) * (group.lives + 1) > _MAX_EXACT_OUTCOMES:
            return outcomes, portfolio.iloc[index:]
        rate = Fraction(str(group.qx))
        lives = int(group.lives)
        convolved = Counter()
        for deaths in range(lives + 1):
            binomial_prob = (
                math.comb(lives, deaths) * rate**deaths * (1 - rate) ** (lives - deaths)
            )
            for total, outcome_prob in outcomes.items():
                convolved[total + deaths * group.amount] += outcome_prob * binomial_prob
        outcomes = convolved
    return outcomes, portfolio.iloc[:0]


def _log_tail(portfolio: pd.DataFrame, thresholds: np.ndarray, side: int) -> np.ndarray:
    """Bound log P(total > threshold) if ``side`` is 1, or log P(total <= threshold) if it is -1."""
    amounts, rates, lives = (
        portfolio[name].to_numpy() for name in ("amount", "qx", "lives")
    )
    tilts = side * np.geomspace(1e-6, 1e6, 500) / (amounts.max() if len(amounts) else 1)
    cumulants = (
        np.logaddexp(np.log1p(-rates), np.log(rates) + np.outer(tilts, amounts)) @ lives
    )
    bounds = (cumulants - np.outer(thresholds, tilts)).min(axis=1)
    return np.where((thresholds >= 0) & (thresholds < amounts @ lives), bounds, -np.inf)


def _log_fraction(value: Fraction) -> float:
    return (
        math.log(value.numerator) - math.log(value.denominator)
        if value > 0
        else -math.inf
    )
