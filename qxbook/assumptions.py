"""Default actuarial assumptions. Every operator that uses one takes it as a parameter."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class MortalityBasis:
    """Parameters of an exponential (Gompertz) mortality law and a life expectancy heuristic.

    The defaults are illustrative and do not come from a published table.
    """

    base_age: int = 18
    base_rate: float = 0.00035
    yearly_growth: float = 0.075
    male_factor: float = 1.2
    smoker_factor: float = 2.3
    max_rate: float = 0.99
    lifespan: float = 85.0
    female_extra_years: float = 4.0
    smoker_lost_years: float = 6.0
    min_years_left: float = 1.0


@dataclass(frozen=True)
class AgeBands:
    """Inclusive age ranges for reports, with a fallback label for ages outside them."""

    ranges: tuple[tuple[int, int], ...] = ((20, 34), (35, 49), (50, 64))
    other: str = "65+"


DEFAULT_BASIS = MortalityBasis()

# Ages 18 and 19 are insurable but outside every default range, so they are reported under "65+".
DEFAULT_BANDS = AgeBands()

# Underwriting: age thresholds for the risk classes.
PREFERRED_BELOW = 35
SUBSTANDARD_ABOVE = 55

# Pricing: a flat annual expense per policy, and profit as a fraction of the net premium.
EXPENSE = 120.0
PROFIT_RATE = 0.15

# The specimen contract priced in studies and valuations.
SPECIMEN_AGES = (25, 45, 65)
SPECIMEN_COVER = 100_000.0
TERM_YEARS = 3
INTEREST = 0.04

# Multiplier applied to table mortality in the stress scenario.
STRESS_FACTOR = 8.0

# The study period; its last day is the valuation date for reserves.
STUDY_START = date(2023, 1, 1)
STUDY_END = date(2025, 12, 31)
