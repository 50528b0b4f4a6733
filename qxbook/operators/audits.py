"""Data quality audits for stored data that passes every constraint but is probably wrong."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qxbook.operators.life_table import CELL_COLUMNS, COHORT_COLUMNS
from qxbook.operators.rating import (
    HOLDER_CELL_COLUMNS,
    IS_CLAIMED,
    attach_mortality,
    aggregate_by_cell,
)
from qxbook.operators.underwriting import rate_premiums, rule_class
from qxbook.scaleout.ordering import OrderedGroups, RunningTotal

# Amounts that differ by no more than half a cent count as equal.
AMOUNT_TOLERANCE = 0.005

SAMPLING_POINTS = 50


def unrated_policies(policies: DataFrame, life_table: DataFrame) -> DataFrame:
    """Return policy totals for each cell with no mortality rate. The studies exclude these."""
    return attach_mortality(
        aggregate_by_cell(policies), life_table, "left_anti"
    ).selectExpr(
        *HOLDER_CELL_COLUMNS,
        "policy_count",
        "cover AS sum_assured_total",
        "premiums AS premium_total",
        "deaths AS claimed_count",
    )


def claim_audit(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Reconcile policies with the claims log, returning one row per policy and discrepancy."""
    claim_stats = claims.groupBy("policy_id").agg(
        F.expr("count(*) AS claim_count"),
        F.expr("sum(claim_amount) AS claim_total"),
        F.expr("min(claim_amount) AS lowest"),
        F.expr("max(claim_amount) AS highest"),
    )
    joined = policies.join(claim_stats, "policy_id", "left").fillna(
        0, ["claim_count", "claim_total"]
    )
    max_difference = "greatest(highest - sum_assured, sum_assured - lowest)"
    checks = {
        "no_claim": f"{IS_CLAIMED} AND claim_count = 0",
        "not_marked": f"NOT {IS_CLAIMED} AND claim_count > 0",
        "several_claims": "claim_count > 1",
        "amount_differs": f"{max_difference} > {AMOUNT_TOLERANCE}",
    }
    findings = _explode_findings(joined, checks)
    return findings.select(
        "policy_id", "finding", "sum_assured", "claim_count", "claim_total"
    )


def underwriting_audit(policies: DataFrame) -> DataFrame:
    """Compare stored risk classes and premiums with the current underwriting rule and tariff."""
    return (
        rate_premiums(policies.withColumnRenamed("annual_premium", "charged"))
        .groupBy("risk_class", rule_class().alias("rule_class"))
        .agg(
            F.expr("count(*) AS policy_count"),
            F.expr("sum(charged) AS charged_total"),
            F.expr("sum(annual_premium) AS formula_total"),
            F.expr("count_if(charged < annual_premium) AS underpriced_count"),
            F.expr("sum(greatest(annual_premium - charged, 0)) AS shortfall_total"),
        )
    )


def life_table_audit(life_table: DataFrame, policies: DataFrame) -> DataFrame:
    """Return one row per cell and anomaly, with the number of policies rated from that cell."""
    age_window = Window.partitionBy(*COHORT_COLUMNS).orderBy("age")
    smoker_window = Window.partitionBy("gender", "age").orderBy("is_smoker")
    with_neighbours = life_table.select(
        "*",
        F.lag(F.struct("age", "qx")).over(age_window).alias("younger"),
        F.lead("age").over(age_window).alias("next_age"),
        F.lag("qx").over(smoker_window).alias("non_smoker_qx"),
    )
    checks = {
        "gap_after": "next_age - 1 > age",
        "falls_with_age": "younger.age + 1 = age AND qx < younger.qx",
        "smoker_lighter": "qx < non_smoker_qx",
    }
    cell_totals = aggregate_by_cell(policies).withColumnsRenamed(
        dict(zip(HOLDER_CELL_COLUMNS, CELL_COLUMNS))
    )
    return (
        _explode_findings(with_neighbours, checks)
        .join(F.broadcast(cell_totals), list(CELL_COLUMNS), "left")
        .selectExpr(
            *CELL_COLUMNS, "finding", "qx", "coalesce(policy_count, 0) AS policy_count"
        )
    )


def claim_audit_sample(
    claims: DataFrame, num_points: int = SAMPLING_POINTS
) -> DataFrame:
    """Draw a monetary-unit sample of claims, with ``num_points`` evenly spaced points per year.

    Selection is deterministic and proportional to amount, so a claim larger than the sampling
    interval is always included. ``hits`` is the number of points within a claim. Cents are summed
    exactly in 38 digits; an amount of 1e33 or more does not fit and fails the job with its claim id.
    """
    overflow_error = "raise_error(concat('the amount of claim ', claim_id, ' is too large to sample'))"
    amount = f"IF(claim_amount < 1e33, claim_amount, {overflow_error})"
    with_cents = claims.selectExpr(
        "*",
        "year(accident_date) AS accident_year",
        f"CAST(CAST({amount} AS decimal(35,2)) * 100 AS decimal(35,0)) AS cents",
    )
    claims_by_year = OrderedGroups.of(
        with_cents.where("cents > 0"), ["accident_year"], ["accident_date", "claim_id"]
    )
    totals = claims_by_year.rows.groupBy("accident_year").agg(
        F.sum("cents").alias("total")
    )

    def points_before_sql(offset: str) -> str:
        return f"({2 * num_points:d} * ({offset}) + total - 1) div (2 * total)"

    return (
        claims_by_year.with_running(start=RunningTotal("cents"))
        .rows.join(F.broadcast(totals), "accident_year")
        .withColumn(
            "hits",
            F.expr(
                f"{points_before_sql('start + cents')} - {points_before_sql('start')}"
            ),
        )
        .where("hits > 0")
        .selectExpr(
            "claim_id",
            "accident_year",
            "policy_id",
            "claim_amount",
            "int(hits) AS hits",
        )
    )


def _explode_findings(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Emit each row once per check whose condition is true, with the check's name as ``finding``."""
    finding_exprs = ", ".join(
        f"IF({condition}, '{finding}', NULL)" for finding, condition in checks.items()
    )
    stacked = df.selectExpr("*", f"stack({len(checks)}, {finding_exprs}) AS finding")
    return stacked.where("finding IS NOT NULL")
