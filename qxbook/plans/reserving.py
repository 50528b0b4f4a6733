"""Jobs for claim development and in-force movement analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from qxbook.assumptions import STUDY_END, STUDY_START
from qxbook.operators import lifecycle, reserving
from qxbook.schemas import CLAIMS, POLICIES, STATUS_CHANGES
from qxbook.sources.store import load


def report_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise claims and their reporting delays per accident year.

    Includes all stored claims, even orphan claims and multiple claims on the same policy.
    """
    return reserving.report_delay_profile(*load(spark, data_dir, CLAIMS))


def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the reporting delay per accident quarter and overall.

    Each is an observed delay in the group, with a very small rank error. The ``ALL`` quarter covers
    all claims.
    """
    return reserving.delay_quantiles(*load(spark, data_dir, CLAIMS))


def report_triangle(
    spark: SparkSession, data_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Build the monthly run-off triangle of reported claims.

    Returns one row per accident month and reporting lag in months as of the valuation date, with
    cumulative totals. Empty cells are included.
    """
    return reserving.report_triangle(*load(spark, data_dir, CLAIMS), as_of)


def chain_ladder_ibnr(
    spark: SparkSession, data_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Estimate the incurred but not reported (IBNR) reserve, alongside actual later reports.

    Each accident month's reported claims are projected using development factors from earlier
    months. Claims reported after ``as_of`` are used only to backtest the estimate.
    """
    return reserving.chain_ladder_ibnr(*load(spark, data_dir, CLAIMS), as_of)


def ibnr_uncertainty(
    spark: SparkSession, data_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Estimate the standard error and a 95% interval for the IBNR reserve.

    Returns one row per accident month, plus ``ALL`` for the total. The error is split into process
    error (randomness of future claims) and parameter error (uncertain development factors).
    """
    return reserving.ibnr_uncertainty(*load(spark, data_dir, CLAIMS), as_of)


def unreported_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
) -> DataFrame:
    """Reconstruct the daily backlog of claims that were incurred but not yet reported.

    A claim is open from the date of death through the day before it is reported. Returns one row
    per day, with the count, amount and longest elapsed delay of the open claims.
    """
    return reserving.unreported_backlog(
        *load(spark, data_dir, CLAIMS), first_day, last_day
    )


def loss_ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly claim cost and the rolling twelve-month loss ratio per risk class.

    The ratio divides twelve months of claims by the annual premiums of all policies in the class,
    so it starts in the twelfth month. Months without claims are included.
    """
    return reserving.loss_ratio_trend(*load(spark, data_dir, CLAIMS, POLICIES))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each policy's status periods from the status change log.

    Consecutive changes to the same status are collapsed, and the last period is open-ended. Changes
    with a missing timestamp, an unknown status or no matching policy are ignored.
    """
    return lifecycle.status_history(*load(spark, data_dir, STATUS_CHANGES, POLICIES))


def status_at_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each claim's policy was in force on the date of death.

    Uses the latest status change before that date, defaulting to Active if there is none. Orphan
    claims are reported as not in force.
    """
    claims, policies, status_changes = load(
        spark, data_dir, CLAIMS, POLICIES, STATUS_CHANGES
    )
    return lifecycle.with_status_at_death(claims, policies, status_changes).select(
        "claim_id",
        "policy_id",
        "status_at_death",
        "change_id",
        "days_since_change",
        "in_force",
    )


def inforce_movement(
    spark: SparkSession,
    data_dir: str,
    first_month: date = STUDY_START,
    last_month: date = STUDY_END,
) -> DataFrame:
    """Compute monthly in-force policy counts with lapses, claims and reinstatements.

    Returns one row per risk class and month, whose movements exactly reconcile the opening and
    closing counts. A lapse reversed within the same month is not counted.
    """
    policies, status_changes = load(spark, data_dir, POLICIES, STATUS_CHANGES)
    return lifecycle.inforce_movement(policies, status_changes, first_month, last_month)
