"""Aggregations maintained by the streaming monitors. They also work on batch DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qxbook.frames import union_all
from qxbook.scaleout.ordering import NearestValue, OrderedGroups, RunningTotal

# An alert requires this many deaths in 7 days, at more than twice the prior 28 days' weekly rate.
ALERT_MIN_DEATHS = 5

CLAIM_DUE_HOURS = 720

# Running totals use decimals so that retracting a value leaves no floating-point error.
# To avoid overflow, amounts of 1e12 or more are summed separately, scaled by a power of 1e12.
EXACT_MONEY_TYPE = "decimal(38,12)"
_SCALE_UNIT_EXPR = "pow(1e12, greatest(floor(log10(sum_assured) / 12), 0))"

# Converts the scaled cover in a ``revise_death_totals`` row back to its actual amount.
COVER_EXPR = "double(cover) * unit"


def find_death_revisions(
    reports: DataFrame, lives: DataFrame, known_deaths: DataFrame | None
) -> DataFrame:
    """Return deaths in ``reports`` that are new or dated earlier than in ``known_deaths``.

    Reports are deduplicated to the earliest date per policy. The result has the columns of
    ``lives``, ``died_on``, and a ``superseded`` struct with the ``known_deaths`` row, if any.
    """
    reports_by_policy = reports.where("accident_date IS NOT NULL").groupBy("policy_id")
    earliest_dates = reports_by_policy.agg(F.min("accident_date").alias("died_on"))
    deaths = lives.join(earliest_dates, "policy_id")
    known_deaths = (
        deaths.limit(0)
        if known_deaths is None
        else known_deaths.join(earliest_dates, "policy_id", "left_semi")
    )
    previous_deaths = known_deaths.select(
        "policy_id", F.struct(*deaths.columns).alias("superseded")
    )
    return deaths.join(previous_deaths, "policy_id", "left").where(
        "superseded IS NULL OR died_on < superseded.died_on"
    )


def revise_death_totals(
    totals: DataFrame | None, revisions: DataFrame, group_by: Sequence[Column | str]
) -> DataFrame:
    """Update ``deaths`` and ``cover`` per group and ``unit``, retracting superseded deaths."""
    deltas = union_all(
        [
            revisions.selectExpr("* EXCEPT (superseded)", "1L AS deaths"),
            revisions.where("superseded IS NOT NULL").selectExpr(
                "superseded.*", "-1L AS deaths"
            ),
        ]
    ).select(
        *group_by,
        F.expr(f"{_SCALE_UNIT_EXPR} AS unit"),
        "deaths",
        F.expr(
            f"CAST(deaths * sum_assured / {_SCALE_UNIT_EXPR} AS {EXACT_MONEY_TYPE}) AS cover"
        ),
    )
    return (
        (deltas if totals is None else deltas.unionByName(totals))
        .groupBy(*deltas.columns[: len(group_by)], "unit")
        .agg(F.expr("sum(deaths) AS deaths"), F.expr("sum(cover) AS cover"))
        .where("deaths > 0")
    )


def mortality_alerts(
    daily_totals: DataFrame, min_deaths: int = ALERT_MIN_DEATHS
) -> DataFrame:
    """Compare each sliding 7-day window with the prior 28 days, given totals per ``died_on``."""
    windows = (
        daily_totals.selectExpr("*", "explode(sequence(0, 34)) AS days_ago")
        .groupBy(F.expr("died_on + days_ago AS window_end"))
        .agg(
            F.expr("sum(IF(days_ago < 7, deaths, 0)) AS deaths_7d"),
            F.expr(f"sum(IF(days_ago < 7, {COVER_EXPR}, 0)) AS cover_7d"),
            F.expr("sum(IF(days_ago < 7, 0, deaths)) AS deaths_prior_28d"),
        )
    )
    is_alert = (F.col("deaths_7d") >= min_deaths) & F.expr(
        "2 * deaths_7d > deaths_prior_28d"
    )
    return windows.where("deaths_7d > 0").withColumn("alert", is_alert)


def union_notice_and_claim_events(
    notices: DataFrame, claim_feed: DataFrame
) -> DataFrame:
    """Union notices and delivered claims into events with ``policy_id``, time ``at`` and an ID."""
    events = union_all(
        [
            notices.selectExpr("policy_id", "notified_at AS at", "notice_id"),
            claim_feed.selectExpr("policy_id", "sent_at AS at", "row_id"),
        ]
    )
    return events.where("policy_id IS NOT NULL AND at IS NOT NULL")


def match_notices(events: DataFrame, hours: int = CLAIM_DUE_HOURS) -> DataFrame:
    """Count each notice's claims delivered for its policy within ``hours``, and find the first.

    An interval join would pair every notice with every claim on a hot policy key. Instead, each
    notice emits a start and an end event for its interval, and the match count is the difference
    between the running claim counts at those two events.
    """
    # Timestamp ties sort as interval start, claim, interval end, so both bounds are inclusive.
    boundaries_expr = f"""
        stack(2,
              at, IF(notice_id IS NULL, 1, 0),
              IF(notice_id IS NULL, NULL, at + INTERVAL {hours:d} HOURS), 2
        ) AS (at, turn)"""
    timeline = events.distinct().selectExpr(
        "policy_id", "notice_id", "row_id", boundaries_expr
    )
    running_counts = OrderedGroups.of(
        timeline.where("at IS NOT NULL"),
        ["policy_id"],
        ["at", "turn", "notice_id", "row_id"],
    ).with_running(
        claims_before=RunningTotal("int(turn = 1)"),
        next_claim=NearestValue("IF(turn = 1, struct(at, row_id), NULL)", ahead=True),
    )
    wait_seconds_expr = "(unix_micros(next_claim.at) - unix_micros(at)) div 1000000"
    intervals = (
        running_counts.rows.where("turn != 1")
        .groupBy("notice_id", "policy_id")
        .agg(
            F.expr("sum(IF(turn = 0, -1, 1) * claims_before) AS match_count"),
            F.expr("min_by(next_claim.row_id, turn) AS first_row_id"),
            F.expr(f"min_by({wait_seconds_expr}, turn) AS wait_seconds"),
        )
    )
    return intervals.selectExpr(
        "notice_id",
        "policy_id",
        "match_count",
        "IF(match_count > 0, first_row_id, NULL) AS first_row_id",
        "IF(match_count > 0, wait_seconds, NULL) AS wait_seconds",
    )
