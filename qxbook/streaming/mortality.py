"""Streaming jobs that monitor mortality in the book.

Both jobs store a date of death per policy and totals per calendar period. A report with an earlier
date can move a death to another period, so each micro-batch applies its corrections to the totals
incrementally instead of re-aggregating all deaths.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qxbook.operators.monitoring import (
    COVER_EXPR,
    find_death_revisions,
    mortality_alerts,
    revise_death_totals,
)
from qxbook.operators.rating import attach_mortality, with_age_cohort
from qxbook.scaleout.scratch import checkpointed
from qxbook.schemas import CLAIMS, DEATH_NOTICES, LIFE_TABLE, POLICIES
from qxbook.sources.store import Change, Merge, VersionMetadata, Replace, Store
from qxbook.streaming.runner import (
    AVAILABLE_NOW,
    Pacing,
    read_input_stream,
    build_policy_pushdown_filter,
    run_stream,
)

EXPERIENCE_MONITOR = "experience_monitor"
MORTALITY_ALERTS = "mortality_alerts"
EXPECTED_DEATHS = "expected_deaths"


def stream_experience_monitor(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Track actual versus expected deaths by accident year and age cohort as claims arrive.

    Each policy counts as one death, in the year of its earliest claim. Expected deaths cover one
    year for all rated policies in the cohort. Claims must arrive as files in a plain data folder.
    """
    claims = read_input_stream(spark, data_dir, CLAIMS, pacing).select(
        "policy_id", "accident_date"
    )
    store = Store.open(spark, store_dir, data_dir)
    lookup_tables = [POLICIES.name, f"{EXPERIENCE_MONITOR}_deaths"]
    store = run_stream(
        EXPERIENCE_MONITOR, claims, store, update_experience, pacing, lookup_tables
    )
    return store.read(EXPERIENCE_MONITOR)


def update_experience(store: Store, claims: DataFrame) -> list[Change]:
    """Update the experience monitor with a micro-batch of claims.

    Expected deaths are cached, and recomputed only after another job has modified the store.
    """
    policies = store.read(POLICIES.name)
    life_table = store.read(LIFE_TABLE.name)
    rated = with_age_cohort(attach_mortality(policies, life_table))
    insured_lives = rated.select("policy_id", "sum_assured", "age_cohort")
    group_cols = [F.year("died_on").alias("accident_year"), "age_cohort"]
    totals, changes = _update_death_totals(
        store, EXPERIENCE_MONITOR, claims, insured_lives, group_cols
    )
    expected = store.notes.get(EXPECTED_DEATHS) or dict(
        rated.groupBy("age_cohort").sum("qx").collect()
    )
    expected_by_cohort = F.create_map(
        *[F.lit(value) for pair in expected.items() for value in pair]
    )
    monitor = (
        totals.groupBy("accident_year", "age_cohort")
        .agg(
            F.expr("sum(deaths) AS actual_deaths"),
            F.expr(f"sum({COVER_EXPR}) AS actual_claim_total"),
        )
        .withColumn(
            EXPECTED_DEATHS,
            expected_by_cohort.cast("map<string, double>")[F.col("age_cohort")],
        )
        .withColumn("ae_ratio", F.try_divide("actual_deaths", EXPECTED_DEATHS))
    )
    return [
        *changes,
        Replace(EXPERIENCE_MONITOR, monitor),
        VersionMetadata(EXPECTED_DEATHS, expected),
    ]


def stream_mortality_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Detect spikes in death notices, such as those caused by an epidemic or disaster.

    Returns one row per sliding 7-day window containing a death. An alert is raised if the window
    has at least five deaths and more than twice the weekly average of the previous four weeks.
    """
    notices = read_input_stream(spark, data_dir, DEATH_NOTICES, pacing).select(
        "policy_id", "accident_date"
    )
    store = Store.open(spark, store_dir, data_dir)
    lookup_tables = [POLICIES.name, f"{MORTALITY_ALERTS}_deaths"]
    store = run_stream(
        MORTALITY_ALERTS, notices, store, update_alerts, pacing, lookup_tables
    )
    return store.read(MORTALITY_ALERTS)


def update_alerts(store: Store, notices: DataFrame) -> list[Change]:
    """Update the sliding-window alerts with a micro-batch of notices."""
    insured_lives = store.read(POLICIES.name).select("policy_id", "sum_assured")
    daily_totals, changes = _update_death_totals(
        store, MORTALITY_ALERTS, notices, insured_lives, ["died_on"]
    )
    return [*changes, Replace(MORTALITY_ALERTS, mortality_alerts(daily_totals))]


def _update_death_totals(
    store: Store,
    monitor_name: str,
    reports: DataFrame,
    insured_lives: DataFrame,
    group_cols: Sequence[Column | str],
) -> tuple[DataFrame, list[Change]]:
    """Return a monitor's updated totals and the changes that persist them and the revised deaths."""
    deaths_table = f"{monitor_name}_deaths"
    totals_table = f"{monitor_name}_totals"
    known_deaths = totals = None
    policy_filter = build_policy_pushdown_filter(reports)
    if store.has(deaths_table):
        known_deaths = store.read(deaths_table).where(policy_filter)
        totals = store.read(totals_table)
    revisions = checkpointed(
        find_death_revisions(reports, insured_lives.where(policy_filter), known_deaths)
    )
    totals = revise_death_totals(totals, revisions, group_cols)
    return totals, [
        Merge(deaths_table, POLICIES.key, revisions.drop("superseded")),
        Replace(totals_table, totals),
    ]
