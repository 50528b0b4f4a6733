"""Point-in-time policy status, derived from the status change log.

A policy is Active until its first change, and timestamp ties go to the highest ``change_id``.
Stored statuses are ignored because they lag behind the log.

The log can be heavily skewed towards one policy. At daily or monthly granularity, changes are
aggregated to one per day or month before windowing; the full history is split into ordered slices.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qxbook.assumptions import DEFAULT_BANDS, STUDY_END, STUDY_START, AgeBands
from qxbook.frames import union_all
from qxbook.functions.dates import month_number, month_number_of, month_start, utc_date
from qxbook.operators.constraints import filter_valid_rows
from qxbook.operators.rating import attach_mortality, with_age_cohort
from qxbook.scaleout.joins import salted_lookup
from qxbook.scaleout.ordering import NearestValue, OrderedGroups, RunningTotal
from qxbook.schemas import ACTIVE, CLAIMED, EXPIRED, STATUS_CHANGES

DAYS_PER_YEAR = 365.25

# Structs compare field by field, so the maximum of this struct is the latest change.
STATUS_CHANGE_STRUCT = "struct(changed_at, change_id, new_status)"


def status_history(changes: DataFrame, policies: DataFrame) -> DataFrame:
    """Return each stored policy's consecutive status periods; ``valid_to`` is exclusive."""
    valid_changes = filter_valid_rows(changes, STATUS_CHANGES)
    deduplicated = valid_changes.groupBy(
        "policy_id", F.col("changed_at").alias("valid_from")
    ).agg(
        F.expr("max(change_id) AS change_id"),
        F.expr("max_by(new_status, change_id) AS status"),
    )
    # A join would shuffle all of a policy's changes to one task. Instead, each unknown policy gets
    # a sentinel row with a null timestamp, which sorts first and marks the later rows for removal.
    unknown_ids = (
        valid_changes.select("policy_id")
        .distinct()
        .join(policies, "policy_id", "left_anti")
    )
    events = union_all(
        [deduplicated, unknown_ids.selectExpr("policy_id", "true AS is_unknown")]
    )
    periods = (
        OrderedGroups.of(events, ["policy_id"], ["valid_from"])
        .with_running(
            disowned=NearestValue("is_unknown"), previous=NearestValue("status")
        )
        .where("disowned IS NULL AND NOT status <=> previous")
        .with_running(
            earlier=RunningTotal("1"), valid_to=NearestValue("valid_from", ahead=True)
        )
    )
    return periods.rows.selectExpr(
        "policy_id",
        "int(earlier) + 1 AS period_no",
        "status",
        "valid_from",
        "valid_to",
        "change_id",
    )


def with_status_at_death(
    claims: DataFrame, policies: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add each claim's policy status at the start of the day of death, and the change that set it.

    The other ``policies`` columns are added too; all are null for a claim without a policy. This
    as-of join unions deaths and changes into one timeline instead of joining them pairwise.
    """
    deaths = claims.selectExpr("policy_id", "accident_date AS day", "true AS is_death")
    effective_changes = filter_valid_rows(changes, STATUS_CHANGES).select(
        "policy_id",
        (utc_date("changed_at") + 1).alias("day"),
        F.expr(f"{STATUS_CHANGE_STRUCT} AS change"),
    )
    statuses_at_death = (
        union_all([deaths, effective_changes])
        .groupBy("policy_id", "day")
        .agg(F.expr("max(change) AS change"), F.expr("max(is_death) AS is_death"))
        .withColumn(
            "change",
            F.max("change").over(Window.partitionBy("policy_id").orderBy("day")),
        )
        .where("is_death")
        .select(
            "policy_id",
            F.expr("day AS accident_date"),
            F.expr(f"coalesce(change.new_status, '{ACTIVE}') AS status_at_death"),
            "change.change_id",
            F.datediff("day", utc_date("change.changed_at")).alias("days_since_change"),
        )
        .join(policies, "policy_id")
    )
    joined = salted_lookup(
        claims, statuses_at_death, ["policy_id", "accident_date"], "claim_id"
    )
    return joined.withColumn("in_force", F.expr(f"status_at_death <=> '{ACTIVE}'"))


def inforce_movement(
    policies: DataFrame,
    changes: DataFrame,
    first_month: date = STUDY_START,
    last_month: date = STUDY_END,
) -> DataFrame:
    """Compute the monthly roll-forward of in-force policies per risk class.

    Only the statuses at the start of each month and of the next month are compared.
    """
    first_month_no = month_number_of(first_month)
    num_months = month_number_of(last_month) - first_month_no + 1
    effective_step = month_number(utc_date("changed_at")) - first_month_no + 1
    intervals = (
        _build_status_intervals(policies, changes, effective_step, num_months + 1)
        .groupBy("risk_class", "start", "stop", "state", "next_state")
        .agg(F.expr("count(*) AS policies"), F.expr("sum(sum_assured) AS cover"))
    )
    # Month m opens at step m and closes at step m + 1.
    explode_months = f"explode(sequence(greatest(start - 1, 0), least(stop, {num_months}) - 1)) AS month"
    movements = intervals.selectExpr("*", explode_months).selectExpr(
        "*",
        "IF(month >= start, state, NULL) AS opens",
        "IF(month + 1 < stop, state, NULL) AS closes",
        "IF(month + 1 = stop, next_state, NULL) AS becomes",
    )
    count_conditions = {
        "opening_active": f"opens = '{ACTIVE}'",
        "expired": f"opens = '{ACTIVE}' AND becomes = '{EXPIRED}'",
        "claimed": f"opens = '{ACTIVE}' AND becomes = '{CLAIMED}'",
        "reinstated": f"opens != '{ACTIVE}' AND becomes = '{ACTIVE}'",
        "closing_active": f"closes = '{ACTIVE}'",
    }
    month = month_start(F.col("month") + first_month_no).alias("month_start")
    return movements.groupBy("risk_class", month).agg(
        *[
            F.expr(f"sum(IF({condition}, policies, 0)) AS {name}")
            for name, condition in count_conditions.items()
        ],
        F.expr(f"sum(IF(closes = '{ACTIVE}', cover, 0)) AS closing_cover"),
    )


def exposure_experience(
    policies: DataFrame,
    life_table: DataFrame,
    claims: DataFrame,
    changes: DataFrame,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
    bands: AgeBands = DEFAULT_BANDS,
) -> DataFrame:
    """Compute actual and expected deaths per calendar year and age band, based on days in force.

    A policy is exposed on each day that it begins Active, up to and including its first claim's
    day of death. Ages are held constant.
    """
    origin = F.lit(first_day)
    num_days = (last_day - first_day).days + 1
    death_day = F.datediff(F.min("accident_date"), origin).alias("death_day")
    rated_policies = with_age_cohort(
        attach_mortality(policies, life_table), bands
    ).join(claims.groupBy("policy_id").agg(death_day), "policy_id", "left")
    intervals = _build_status_intervals(
        rated_policies,
        changes,
        F.datediff(utc_date("changed_at"), origin) + 1,
        num_days,
    )
    year_bounds = [
        (
            year,
            (date(year, 1, 1) - first_day).days,
            (date(year + 1, 1, 1) - first_day).days,
        )
        for year in range(first_day.year, last_day.year + 1)
    ]
    explode_years = f"inline(array({', '.join(map(str, year_bounds))})) AS (calendar_year, opens, closes)"
    return (
        intervals.where(f"state = '{ACTIVE}'")
        .selectExpr("*", explode_years)
        .withColumn("since", F.expr("greatest(start, opens)"))
        .withColumn("until", F.expr("least(stop, closes, death_day + 1)"))
        .where("since < until")
        .groupBy("calendar_year", "age_cohort")
        .agg(
            # Count each policy once per year, on its first exposed interval.
            F.expr("count_if(was_active_until <= greatest(opens, 0)) AS policy_count"),
            F.expr("sum(until - since) AS exposed_days"),
            (F.expr("sum(qx * (until - since))") / DAYS_PER_YEAR).alias(
                "expected_deaths"
            ),
            F.expr("count_if(death_day + 1 = until) AS actual_deaths"),
        )
    )


def _build_status_intervals(
    policies: DataFrame, changes: DataFrame, effective_step: Column, num_steps: int
) -> DataFrame:
    """Split each policy's timeline of ``num_steps`` time steps into intervals of constant ``state``.

    ``effective_step`` is the first step after a change. An interval runs from ``start`` (inclusive)
    to ``stop`` (exclusive), where ``next_state`` begins. ``was_active_until`` is the stop of the
    previous Active interval, or 0. A policy has at most ``num_steps`` intervals.
    """
    step_window = Window.partitionBy("policy_id").orderBy("step")
    transitions = (
        filter_valid_rows(changes, STATUS_CHANGES)
        .withColumn("step", F.greatest(effective_step, F.lit(0)))
        .where(F.col("step") < num_steps)
        .groupBy("policy_id", "step")
        .agg(F.expr(f"max({STATUS_CHANGE_STRUCT}).new_status AS turns_to"))
        .select(
            "*",
            (F.row_number().over(step_window) == 1).alias("is_first"),
            F.lead("step", default=num_steps).over(step_window).alias("next_step"),
            F.lead("turns_to").over(step_window).alias("turns_next_to"),
        )
    )
    # Each transition starts an interval, and the first also ends the initial Active interval.
    initial_interval = f"0, IF(is_first, step, 0), '{ACTIVE}', turns_to"
    new_interval = "step, next_step, turns_to, turns_next_to"
    stack_expr = f"stack(2, {initial_interval}, {new_interval}) AS (start, stop, state, next_state)"
    preceding_window = step_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_active_stop = F.expr(f"max(IF(state = '{ACTIVE}', stop, 0))")
    intervals = (
        transitions.selectExpr("policy_id", stack_expr)
        .where("start < stop")
        .withColumn("was_active_until", last_active_stop.over(preceding_window))
    )
    default_interval = {
        "start": 0,
        "stop": num_steps,
        "state": ACTIVE,
        "was_active_until": 0,
    }
    return policies.join(intervals, "policy_id", "left").fillna(default_interval)
