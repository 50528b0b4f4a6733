"""Present values, reserves and projections for the active book.

Benefits are paid at the end of the year of death, and premiums and expenses at the start of each
year in force. No lapses are assumed. A policy is dropped if the life table lacks a rate it needs.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qxbook.assumptions import EXPENSE, INTEREST, TERM_YEARS
from qxbook.functions.mortality import (
    annuity_due,
    cap_rate,
    discount_factor,
    term_assurance,
)
from qxbook.numerics.break_even import break_even_factors
from qxbook.operators.life_table import (
    CELL_COLUMNS,
    COHORT_COLUMNS,
    horizon_rate_columns,
    mortality_horizon,
    term_factors,
    project_survival_by_year,
)
from qxbook.operators.rating import (
    HOLDER_CELL_COLUMNS,
    filter_active,
    aggregate_by_cell,
    join_on_cell,
)
from qxbook.schemas import OLDEST_HOLDER

RUNOFF_YEARS = 10
INTEREST_PERCENTS = range(9)
MORTALITY_PERCENTS = (80, 100, 115, 150, 200, 800)


def policy_valuation(
    policies: DataFrame,
    life: DataFrame,
    term: int = TERM_YEARS,
    interest: float = INTEREST,
    expense: float = EXPENSE,
) -> DataFrame:
    """Compute each active policy's term assurance present values and gross premium reserve."""
    present_values = join_on_cell(
        filter_active(policies), term_factors(life, [term], interest)
    ).select(
        "policy_id",
        F.expr("sum_assured * assurance AS epv_claims"),
        F.expr("annual_premium * annuity_due AS epv_premiums"),
        (expense * F.col("annuity_due")).alias("epv_expenses"),
    )
    return present_values.selectExpr(
        "*", "epv_claims + epv_expenses - epv_premiums AS reserve"
    )


def reserve_runoff(
    policies: DataFrame,
    life: DataFrame,
    term: int = RUNOFF_YEARS,
    interest: float = INTEREST,
) -> DataFrame:
    """Compute each active policy's net premium reserve at every anniversary within a new term."""
    # Rows for one contract share an expiry age; the row with the longest term is the one at issue.
    contract_window = Window.partitionBy(*COHORT_COLUMNS, F.expr("age + term_years"))
    issue_premium_rate = F.when(
        F.col("term_years") == term, F.expr("assurance / annuity_due")
    )
    unit_factors = (
        term_factors(life, range(1, term + 1), interest)
        .withColumn("premium_rate", F.max(issue_premium_rate).over(contract_window))
        .withColumn("years_elapsed", term - F.col("term_years"))
        .where("premium_rate IS NOT NULL AND years_elapsed > 0")
        .withColumn("age", F.expr("age - years_elapsed"))
    )
    return join_on_cell(filter_active(policies), unit_factors).selectExpr(
        "policy_id",
        "years_elapsed",
        "sum_assured * premium_rate AS net_annual_premium",
        "sum_assured * (assurance - premium_rate * annuity_due) AS reserve",
    )


def cash_flow_projection(
    policies: DataFrame,
    life: DataFrame,
    interest: float = INTEREST,
    expense: float = EXPENSE,
    last_age: int = OLDEST_HOLDER,
) -> DataFrame:
    """Project survivors, deaths and cash flows per risk class and year, through ``last_age``."""
    survival = project_survival_by_year(life.where(F.col("age") <= last_age))
    cash_flows = (
        join_on_cell(aggregate_by_cell(filter_active(policies), "risk_class"), survival)
        .groupBy("risk_class", "year_no")
        .agg(
            F.expr("sum(alive_at_start * policy_count) AS expected_in_force"),
            F.expr("sum(alive_at_start * qx * policy_count) AS expected_deaths"),
            F.expr("sum(alive_at_start * premiums) AS premiums"),
            (F.expr("sum(alive_at_start * policy_count)") * expense).alias("expenses"),
            F.expr("sum(alive_at_start * qx * cover) AS claim_cost"),
        )
    )
    year = F.col("year_no")
    pv_income = F.expr("premiums - expenses") * discount_factor(interest, year - 1)
    pv_claims = F.col("claim_cost") * discount_factor(interest, year)
    return cash_flows.withColumn("present_value", pv_income - pv_claims)


def sensitivity_grid(
    policies: DataFrame,
    life: DataFrame,
    interest_percents: Iterable[int] = INTEREST_PERCENTS,
    mortality_percents: Iterable[int] = MORTALITY_PERCENTS,
    term: int = TERM_YEARS,
    expense: float = EXPENSE,
) -> DataFrame:
    """Value the active book and its loss-making policies, per scenario and risk class.

    A policy is loss-making if its income per unit of cover is below the scenario's fair rate for
    its cell. Policies between the same two fair rates are classified identically in every scenario,
    so they are bucketed and pre-aggregated. This avoids a row per policy and scenario.
    """
    interest_levels = sorted(set(interest_percents))
    mortality_levels = sorted(set(mortality_percents))
    interest = F.col("interest_percent") / 100
    stressed_rates = [
        cap_rate(rate * F.col("mortality_percent") / 100)
        for rate in horizon_rate_columns(term)
    ]
    scenarios = (
        mortality_horizon(life, term)
        .withColumn("interest_percent", F.explode(F.lit(interest_levels)))
        .withColumn("mortality_percent", F.explode(F.lit(mortality_levels)))
        .withColumn("assurance", term_assurance(stressed_rates, interest))
        .withColumn("annuity_due", annuity_due(stressed_rates, interest))
        .withColumn("fair_rate", F.expr("assurance / annuity_due"))
    )
    rate_boundaries = scenarios.groupBy(*CELL_COLUMNS).agg(
        F.expr("sort_array(collect_list(fair_rate)) AS ladder")
    )
    bucketed = _with_rate_bucket(
        join_on_cell(_with_income(filter_active(policies), expense), rate_boundaries),
        len(interest_levels) * len(mortality_levels),
    )
    bucket_totals = bucketed.groupBy(*HOLDER_CELL_COLUMNS, "risk_class", "rung").agg(
        F.expr("count(*) AS policy_count"),
        F.expr("sum(sum_assured) AS cover"),
        F.expr("sum(income) AS income"),
        F.expr("max(income_rate) AS income_rate"),
    )
    return (
        join_on_cell(bucket_totals, scenarios)
        .selectExpr(
            "*",
            "cover * assurance AS claims_value",
            "income * annuity_due AS income_value",
            "income_rate < fair_rate AS loses",
        )
        .groupBy("interest_percent", "mortality_percent", "risk_class")
        .agg(
            F.expr("sum(policy_count) AS policy_count"),
            F.expr("sum(claims_value) AS epv_claims"),
            F.expr("sum(income_value) AS epv_income"),
            F.expr("sum(IF(loses, policy_count, 0)) AS loss_making_count"),
            F.expr("sum(IF(loses, claims_value - income_value, 0)) AS shortfall_total"),
        )
    )


def break_even_mortality(
    policies: DataFrame,
    life: DataFrame,
    term: int = TERM_YEARS,
    interest: float = INTEREST,
    expense: float = EXPENSE,
) -> DataFrame:
    """Find the multiple of table mortality at which each active policy breaks even.

    The factor is 0 if expenses alone consume the premium, and null if income exceeds claims even
    when death is certain. The solver is iterative, so it runs in NumPy through a pandas UDF; no
    shuffle is needed.
    """
    if interest < 0:
        raise ValueError(
            "claims need not cost more with heavier mortality at negative interest"
        )

    @F.pandas_udf("double")
    def solve_break_even(income_rate: pd.Series, *rates: pd.Series) -> pd.Series:
        return pd.Series(
            break_even_factors(income_rate.to_numpy(), np.array(rates), interest)
        )

    rated_policies = join_on_cell(
        _with_income(filter_active(policies), expense), mortality_horizon(life, term)
    )
    factor = solve_break_even("income_rate", *horizon_rate_columns(term))
    return rated_policies.select(
        "policy_id", "risk_class", factor.alias("break_even_factor")
    )


def _with_income(policies: DataFrame, expense: float) -> DataFrame:
    income = F.col("annual_premium") - expense
    return policies.withColumns(
        {"income": income, "income_rate": income / F.col("sum_assured")}
    )


def _with_rate_bucket(df: DataFrame, num_boundaries: int) -> DataFrame:
    """Add ``rung``, the count of ``ladder`` rates at or below ``income_rate``, by binary search."""
    df = df.withColumn("rung", F.lit(0))
    for power in reversed(range(num_boundaries.bit_length())):
        candidate_expr = f"rung + {2**power}"
        bucket_expr = f"IF(get(ladder, {candidate_expr} - 1) <= income_rate, {candidate_expr}, rung)"
        df = df.withColumn("rung", F.expr(bucket_expr))
    return df
