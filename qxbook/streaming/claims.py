"""Streaming jobs that register claims from death notices and match notices to delivered claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qxbook.operators import claims as claiming
from qxbook.operators.changes import named_in, unusable_messages
from qxbook.operators.monitoring import (
    CLAIM_DUE_HOURS,
    match_notices,
    union_notice_and_claim_events,
)
from qxbook.operators.numbering import unused_from
from qxbook.plans.writes import merge_claims, build_quarantine_merge
from qxbook.scaleout.joins import salted_join
from qxbook.scaleout.scratch import checkpointed
from qxbook.schemas import CLAIM_FEED, CLAIM_IDS, CLAIMS, DEATH_NOTICES, POLICIES
from qxbook.sources.store import Append, Change, Merge, VersionMetadata, Store
from qxbook.streaming.runner import (
    AVAILABLE_NOW,
    Pacing,
    deduplicate_stream,
    read_input_stream,
    build_policy_pushdown_filter,
    run_stream,
)

NEXT_CLAIM_NUMBER = "next_claim_number"
REGISTERED_CLAIMS = "registered_claims"
MATCH_EVENTS = "notice_match_events"
NOTICE_MATCHES = "notice_matches"

_NOTICE_COLUMNS = ("notice_id", "accident_date", "report_delay_days")
_REGISTER_COLUMNS = (
    "policy_id",
    "claim_id",
    "notice_id",
    "claim_amount",
    "accident_date",
    "report_delay_days",
    "notice_count",
)


def stream_claim_registration(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Register one claim per policy as death notices arrive, even if a death is reported repeatedly.

    Claim ids never change. The accident date and report delay come from the notice with the lowest
    id, regardless of arrival order.
    """
    notices = deduplicate_stream(
        read_input_stream(spark, data_dir, DEATH_NOTICES, pacing)
    )
    store = Store.open(spark, store_dir, data_dir)
    lookup_tables = [POLICIES.name, CLAIMS.name, REGISTERED_CLAIMS]
    store = run_stream(
        "claim_registration", notices, store, register_notices, pacing, lookup_tables
    )
    return store.read(REGISTERED_CLAIMS)


def register_notices(store: Store, notices: DataFrame) -> list[Change]:
    """Create or update claims for the policies in a micro-batch of new notices.

    The next claim number is committed with the claims, so a full scan of claim ids is only needed
    on the first batch and after another job has modified the store.
    """
    policy_filter = build_policy_pushdown_filter(notices)
    policies = checkpointed(
        named_in(store.read(POLICIES.name).where(policy_filter), notices)
    )
    claims = store.read(CLAIMS.name)
    next_number = store.notes.get(NEXT_CLAIM_NUMBER) or unused_from(claims, CLAIM_IDS)
    new_claims = claiming.register_claims(
        notices, policies, claims.where(policy_filter), next_number
    )
    upserts = new_claims.select(*_REGISTER_COLUMNS)
    if store.has(REGISTERED_CLAIMS):
        # Another job may have deleted a registered claim; a later notice must not restore it.
        claimed_policies = policies.join(new_claims, "policy_id", "left_anti")
        existing_claims = named_in(
            store.read(REGISTERED_CLAIMS).where(policy_filter), claimed_policies
        )
        upserts = checkpointed(
            upserts.union(_update_registered_claims(existing_claims, notices))
        )
    rejected = unusable_messages(notices, DEATH_NOTICES, policies)
    return [
        Merge(REGISTERED_CLAIMS, POLICIES.key, upserts),
        merge_claims(upserts.select(*CLAIMS.columns)),
        VersionMetadata(NEXT_CLAIM_NUMBER, next_number + new_claims.count()),
        Merge(POLICIES.name, POLICIES.key, claiming.newly_claimed(new_claims)),
        build_quarantine_merge("claim_registration", DEATH_NOTICES, rejected),
    ]


def stream_notice_claim_match(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Match each death notice to the claims delivered for its policy in the following 30 days.

    A ``match_count`` of 0 means the claims office has not followed up on the death in time.
    """
    events = union_notice_and_claim_events(
        read_input_stream(spark, data_dir, DEATH_NOTICES, pacing),
        read_input_stream(spark, data_dir, CLAIM_FEED, pacing),
    )
    store = Store.open(spark, store_dir, data_dir)
    store = run_stream(
        "notice_match", events, store, rematch_notices, pacing, [MATCH_EVENTS]
    )
    return store.read(NOTICE_MATCHES)


def rematch_notices(store: Store, events: DataFrame) -> list[Change]:
    """Append a micro-batch to the event log and recompute matches for affected notices only."""
    events_to_match = events
    if store.has(MATCH_EVENTS):
        events_to_match = events.unionByName(
            checkpointed(_filter_affected_events(store.read(MATCH_EVENTS), events))
        )
    return [
        Append(MATCH_EVENTS, events.distinct()),
        Merge(NOTICE_MATCHES, DEATH_NOTICES.key, match_notices(events_to_match)),
    ]


def _update_registered_claims(
    registered_claims: DataFrame, notices: DataFrame
) -> DataFrame:
    """Return updated rows for the registered claims that received additional notices."""
    new_notices = claiming.first_notices(notices).selectExpr(
        "policy_id", "struct(*) AS further"
    )
    lowest_notice_cols = {
        name: F.expr(f"IF(further.notice_id < notice_id, further.{name}, {name})")
        for name in _NOTICE_COLUMNS
    }
    return (
        registered_claims.join(new_notices, "policy_id")
        .withColumns(
            {
                **lowest_notice_cols,
                "notice_count": F.expr("notice_count + further.notice_count"),
            }
        )
        .select(*_REGISTER_COLUMNS)
    )


def _filter_affected_events(event_log: DataFrame, events: DataFrame) -> DataFrame:
    """Return logged notices whose match window may contain a new event, and their candidate claims."""
    due_interval = f"INTERVAL {CLAIM_DUE_HOURS} HOURS"
    time_ranges = events.groupBy("policy_id").agg(
        F.expr(f"min(at) - {due_interval} AS since"), F.expr("max(at) AS until")
    )
    # Push down the micro-batch's policy ids and time range so the scan skips most of the log.
    bounds = time_ranges.selectExpr(
        "unix_micros(min(since))", f"unix_micros(max(until) + {due_interval})"
    ).first()
    time_filter = F.col("at").between(
        *[F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds]
    )
    event_log = event_log.where(build_policy_pushdown_filter(events) & time_filter)
    candidates = salted_join(
        event_log, time_ranges, ["policy_id"], "notice_id, row_id", "inner"
    )
    range_filter = (
        f"at BETWEEN since AND IF(notice_id IS NULL, until + {due_interval}, until)"
    )
    return candidates.where(range_filter).select(*event_log.columns)
