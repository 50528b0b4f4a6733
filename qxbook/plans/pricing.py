"""Jobs for pricing, loading analysis and valuation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from qxbook.assumptions import (
    DEFAULT_BASIS,
    EXPENSE,
    INTEREST,
    PROFIT_RATE,
    SPECIMEN_COVER,
    TERM_YEARS,
    MortalityBasis,
)
from qxbook.operators import pricing, underwriting, valuation
from qxbook.operators.changes import revise_rates
from qxbook.operators.rating import attach_mortality
from qxbook.schemas import APPLICANTS, LIFE_TABLE, POLICIES, RATE_FEED
from qxbook.sources.store import load


def term_rate_book(
    spark: SparkSession,
    data_dir: str,
    terms: Iterable[int] = pricing.RATE_BOOK_TERMS,
    interest: float = INTEREST,
    sum_assured: float = SPECIMEN_COVER,
) -> DataFrame:
    """Compute single and level annual net premiums for every issue age and term.

    Returns one unrounded row per cell and term covered by the life table, with the annuity factor
    that converts the single premium to the annual premium.
    """
    return pricing.term_rate_book(
        *load(spark, data_dir, LIFE_TABLE), terms, interest, sum_assured
    )


def term_quotes(
    spark: SparkSession,
    data_dir: str,
    terms: Iterable[int] = pricing.QUOTED_TERMS,
    interest: float = INTEREST,
) -> DataFrame:
    """Generate quotes over several terms for every eligible applicant.

    Net premiums come from the stored life table. The office premium adds the tariff's profit and
    expense loadings and is rounded to whole units. Repeated applications are deduplicated.
    """
    return pricing.term_quotes(
        *load(spark, data_dir, APPLICANTS, LIFE_TABLE), terms, interest
    )


def office_premiums(
    spark: SparkSession,
    data_dir: str,
    basis: MortalityBasis = DEFAULT_BASIS,
    expense: float = EXPENSE,
    profit_rate: float = PROFIT_RATE,
) -> DataFrame:
    """Reclassify and reprice each policy as new business, alongside its stored class and premium.

    Provides the policy-level detail for the underwriting audit and shows which policies a new
    tariff would affect.
    """
    (policies,) = load(spark, data_dir, POLICIES)
    column_renames = {"risk_class": "stored_class", "annual_premium": "charged_premium"}
    classified_df = underwriting.classify_risk(
        policies.withColumnsRenamed(column_renames)
    )
    return underwriting.rate_premiums(
        classified_df, basis, expense, profit_rate
    ).select(
        "policy_id",
        *column_renames.values(),
        "risk_class",
        *underwriting.PREMIUM_PARTS,
        "annual_premium",
    )


def policy_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy's office premium, pure premium, loading and margin.

    Provides the policy-level detail for the loading analysis: one unrounded row per policy with a
    matching mortality rate. The margin is expressed as a fraction.
    """
    rated_df = attach_mortality(*load(spark, data_dir, POLICIES, LIFE_TABLE))
    return pricing.policy_loadings(rated_df).select(
        "policy_id",
        "risk_class",
        "office_premium",
        "net_pure_premium",
        "loading",
        "margin",
    )


def premium_split(
    spark: SparkSession, data_dir: str, expense: float = EXPENSE
) -> DataFrame:
    """Break down premium income into mortality cost, expenses and profit.

    Returns one row per risk class and age band. Profit is the premium less the expected claim and
    the flat expense; policies with negative profit are counted as loss-making.
    """
    return pricing.premium_split(*load(spark, data_dir, POLICIES, LIFE_TABLE), expense)


def margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of loading margins per risk class and smoker status.

    Percentiles expose the underpriced tail that an average hides. Each is an observed margin in the
    group, with a very small rank error.
    """
    return pricing.margin_quantiles(*load(spark, data_dir, POLICIES, LIFE_TABLE))


def rate_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the impact of the incoming mortality rates on expected claims and margins.

    Returns one row per risk class and age band of active policies, with a count of those whose
    premium would no longer cover the expected claim. Nothing is written to the store.
    """
    policies, life_table, feed = load(spark, data_dir, POLICIES, LIFE_TABLE, RATE_FEED)
    return pricing.rate_revision_impact(policies, revise_rates(life_table, feed))


def policy_valuation(
    spark: SparkSession,
    data_dir: str,
    term: int = TERM_YEARS,
    interest: float = INTEREST,
    expense: float = EXPENSE,
) -> DataFrame:
    """Compute present values and the reserve for each active policy, valued as a term assurance.

    The reserve is claims plus expenses less premiums, so it is negative for a profitable policy.
    """
    policies, life_table = load(spark, data_dir, POLICIES, LIFE_TABLE)
    return valuation.policy_valuation(policies, life_table, term, interest, expense)


def reserve_runoff(
    spark: SparkSession,
    data_dir: str,
    term: int = valuation.RUNOFF_YEARS,
    interest: float = INTEREST,
) -> DataFrame:
    """Compute each active policy's net premium reserve at every policy anniversary.

    Each policy is treated as newly issued at the level net premium. The premium actually charged is
    ignored.
    """
    return valuation.reserve_runoff(
        *load(spark, data_dir, POLICIES, LIFE_TABLE), term, interest
    )


def cash_flow_projection(
    spark: SparkSession, data_dir: str, interest: float = INTEREST
) -> DataFrame:
    """Project expected annual cash flows for active policies until the portfolio has run off.

    Returns one row per risk class and year, with its present value. Each policy is projected
    through age 80, or up to the first age with no mortality rate.
    """
    return valuation.cash_flow_projection(
        *load(spark, data_dir, POLICIES, LIFE_TABLE), interest
    )


def sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue active policies under each combination of interest rate and mortality stress.

    Returns one row per scenario and risk class, over a three-year term: the present values of
    claims and of premiums net of expenses, and the count and total loss of loss-making policies.
    """
    return valuation.sensitivity_grid(*load(spark, data_dir, POLICIES, LIFE_TABLE))


def break_even_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multiple of life table mortality at which each active policy breaks even.

    A factor below 1 means the policy is already loss-making over three years. The factor is 0 if
    the premium does not exceed the expense, and null if no level of mortality could cause a loss.
    """
    return valuation.break_even_mortality(*load(spark, data_dir, POLICIES, LIFE_TABLE))
