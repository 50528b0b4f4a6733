"""The mortality law and life contingency functions derived from annual mortality rates.

``rates`` always holds one-year death probabilities for consecutive ages, starting at the issue age.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from qxbook.assumptions import DEFAULT_BASIS, MortalityBasis


def mortality_rate(
    age: Column,
    gender: Column,
    is_smoker: Column,
    basis: MortalityBasis = DEFAULT_BASIS,
) -> Column:
    """Return the one-year death probability under the law, uncapped; only life tables cap it."""
    return (
        basis.base_rate
        * F.exp((age - basis.base_age) * basis.yearly_growth)
        * F.when(gender == "Male", basis.male_factor).when(gender.isNotNull(), 1.0)
        * F.when(is_smoker, basis.smoker_factor).when(~is_smoker, 1.0)
    )


def life_expectancy(
    age: Column,
    gender: Column,
    is_smoker: Column,
    basis: MortalityBasis = DEFAULT_BASIS,
) -> Column:
    """Estimate remaining years of life with a heuristic that does not use the mortality rates."""
    years = (
        float(basis.lifespan)
        - age
        + (gender == "Female").cast("int") * basis.female_extra_years
        - is_smoker.cast("int") * basis.smoker_lost_years
    )
    return F.when(years < basis.min_years_left, basis.min_years_left).otherwise(years)


def cap_rate(rate: Column, max_rate: float = 1.0) -> Column:
    """Cap the rate at ``max_rate``. Unlike ``least``, this preserves nulls."""
    return F.when(rate > max_rate, max_rate).otherwise(rate)


def survival_probability(rates: Sequence[Column]) -> Column:
    """Return the probability of surviving every year in ``rates``."""
    probability = F.lit(1.0)
    for rate in rates:
        probability = probability * (1 - rate)
    return probability


def deferred_mortality(rates: Sequence[Column], year: int) -> Column:
    """Return the probability of dying in the given year (1-based)."""
    return survival_probability(rates[: year - 1]) * rates[year - 1]


def discount_factor(interest: Column | float, years: Column | int) -> Column:
    """Return the present value of one unit due after ``years``."""
    return 1.0 / F.pow(F.lit(1.0 + interest), F.lit(years))


def term_assurance(rates: Sequence[Column], interest: Column | float) -> Column:
    """Return the expected present value of one unit paid at the end of the year of death."""
    present_value = F.lit(0.0)
    for rate in reversed(rates):
        present_value = (rate + (1 - rate) * present_value) / (1.0 + interest)
    return present_value


def annuity_due(rates: Sequence[Column], interest: Column | float) -> Column:
    """Return the expected present value of one unit paid at the start of each year while alive."""
    present_value = F.lit(1.0)
    for rate in reversed(rates[:-1]):
        present_value = 1 + (1 - rate) * present_value / (1.0 + interest)
    return present_value
