"""Streaming jobs that keep policies and new-business totals up to date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qxbook.frames import union_all
from qxbook.functions.dates import utc_date
from qxbook.operators import constraints
from qxbook.operators.changes import claims_of, named_in
from qxbook.operators.lifecycle import STATUS_CHANGE_STRUCT
from qxbook.operators.underwriting import acceptable_applications, underwrite
from qxbook.plans.writes import merge_claims, build_quarantine_merge
from qxbook.scaleout.joins import bloom_filtered_lookup
from qxbook.scaleout.scratch import checkpointed
from qxbook.schemas import (
    APPLICANTS,
    CLAIMS,
    POLICIES,
    POLICY_FEED,
    POLICY_REMOVALS,
    STATUS_CHANGES,
)
from qxbook.sources.store import Append, Change, Merge, Replace, Store
from qxbook.streaming.runner import (
    AVAILABLE_NOW,
    Pacing,
    deduplicate_stream,
    read_input_stream,
    build_policy_pushdown_filter,
    run_stream,
)

LOADED_POLICIES = "loaded_policies"
LOADED_ROWS = "loaded_policy_rows"
APPLIED_CHANGES = "applied_status_changes"
NEW_BUSINESS = "new_business"


def stream_policy_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a typed table with the latest valid version of each policy in the feed.

    Versions are ordered by ``sent_at``, so a late-arriving older row never overwrites a newer one.
    ``versions`` counts a policy's valid rows; invalid rows are quarantined.
    """
    feed = read_input_stream(spark, data_dir, POLICY_FEED, pacing)
    store = Store.open(spark, store_dir, data_dir)
    validated = constraints.with_rejection_reason(feed, POLICIES)
    lookup_tables = [LOADED_POLICIES, LOADED_ROWS]
    store = run_stream(
        "policy_load", validated, store, load_policies, pacing, lookup_tables
    )
    return store.read(LOADED_POLICIES).select(*POLICIES.columns, "row_id", "versions")


def load_policies(store: Store, batch: DataFrame) -> list[Change]:
    """Upsert a micro-batch of validated feed rows into the loaded policies.

    Feed rows are wide, so they are deduplicated against a table of loaded row ids. Using streaming
    state instead would store a second copy of the entire feed.
    """
    new_rows = batch.where("reason IS NULL").dropDuplicates(["row_id"])
    existing = []
    if store.has(LOADED_POLICIES):
        policy_filter = build_policy_pushdown_filter(batch)
        new_rows = new_rows.join(
            store.read(LOADED_ROWS).where(policy_filter), "row_id", "left_anti"
        )
        existing = [named_in(store.read(LOADED_POLICIES).where(policy_filter), batch)]
    version_cols = ["sent_at", "row_id", *POLICIES.columns]
    typed_rows = constraints.try_cast_to_schema(new_rows, POLICIES).selectExpr(
        *version_cols, "1L AS versions"
    )
    latest = (
        union_all([typed_rows, *existing])
        .groupBy("policy_id")
        .agg(
            F.max(F.struct(*version_cols)).alias("latest"),
            F.sum("versions").alias("versions"),
        )
    )
    return [
        Merge(LOADED_POLICIES, POLICIES.key, latest.select("latest.*", "versions")),
        Append(LOADED_ROWS, new_rows.select("policy_id", "row_id")),
        build_quarantine_merge(
            "policy_load", POLICY_FEED, batch.where("reason IS NOT NULL").distinct()
        ),
    ]


def stream_policy_updates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Apply status changes and deletions to the book, regardless of arrival order.

    Returns each remaining policy's status and the id of the change that set it. Streaming state
    holds each policy's latest change, so a late-arriving older change never overwrites it.
    """
    changes = read_input_stream(spark, data_dir, STATUS_CHANGES, pacing)
    removals = read_input_stream(spark, data_dir, POLICY_REMOVALS, pacing)
    # Each invalid change forms its own group, so it survives the aggregation and is quarantined.
    messages = union_all(
        [
            constraints.with_rejection_reason(changes, STATUS_CHANGES).selectExpr(
                "policy_id",
                f"{STATUS_CHANGE_STRUCT} AS change",
                "IF(reason IS NULL, NULL, struct(*)) AS refused",
            ),
            removals.selectExpr("policy_id", "true AS removal"),
        ]
    )
    verdicts = messages.groupBy("policy_id", "refused").agg(
        F.expr("max(change) AS change"), F.expr("count(removal) > 0 AS removed")
    )
    store = Store.open(spark, store_dir, data_dir)
    lookup_tables = [POLICIES.name, CLAIMS.name]
    store = run_stream(
        "policy_updates", verdicts, store, update_policies, pacing, lookup_tables
    )
    policies = store.read(POLICIES.name).join(
        store.read(APPLIED_CHANGES), "policy_id", "left"
    )
    return policies.select("policy_id", "status", "change_id")


def update_policies(store: Store, verdicts: DataFrame) -> list[Change]:
    """Update or delete stored policies from a micro-batch of aggregated changes (``verdicts``).

    The changes are joined to policy ids and statuses only. Full rows are fetched just for policies
    that need rewriting; a change that matches the stored status is only recorded as applied.
    """
    policy_filter = build_policy_pushdown_filter(verdicts)
    policies, claims = (
        store.read(table.name).where(policy_filter) for table in (POLICIES, CLAIMS)
    )
    valid_changes = verdicts.where("refused IS NULL").select(
        "policy_id", "removed", "change.change_id", "change.new_status"
    )
    # Patches deduplicate by key, so rows with a duplicate id are rewritten regardless of status.
    is_duplicate = F.count("*").over(Window.partitionBy("policy_id")) > 1
    affected = checkpointed(
        policies.select("policy_id", "status")
        .join(valid_changes, "policy_id")
        .withColumn(
            "outdated", F.expr("status IS DISTINCT FROM new_status") | is_duplicate
        )
    )
    retained = affected.where("NOT removed")
    updated = _with_new_status(policies, retained.where("outdated"))
    removed = affected.where("removed").select("policy_id")
    rejected = verdicts.where("refused IS NOT NULL").select("refused.*")
    return [
        Merge(POLICIES.name, POLICIES.key, updated, deletions=removed),
        merge_claims(deletions=claims_of(claims, removed)),
        Merge(
            APPLIED_CHANGES,
            POLICIES.key,
            retained.select("policy_id", "change_id"),
            removed,
        ),
        build_quarantine_merge("policy_updates", STATUS_CHANGES, rejected),
    ]


def stream_new_business(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Price applications as they arrive and maintain totals by UTC day and risk class.

    Applications are deduplicated, and counted only if they are insurable and have a submission
    time. No policies are issued.
    """
    applications = acceptable_applications(
        read_input_stream(spark, data_dir, APPLICANTS, pacing)
    )
    priced = underwrite(applications.where("submitted_at IS NOT NULL")).select(
        "application_id",
        utc_date("submitted_at").alias("submitted_on"),
        "risk_class",
        "sum_assured",
        "annual_premium",
    )
    store = Store.open(spark, store_dir, data_dir)
    store = run_stream(
        "new_business", deduplicate_stream(priced), store, add_new_business, pacing
    )
    return store.read(NEW_BUSINESS)


def add_new_business(store: Store, priced: DataFrame) -> list[Change]:
    """Add a micro-batch of new applications to the daily totals."""
    metrics = {
        "application_count": F.lit(1),
        "sum_assured_total": F.col("sum_assured"),
        "premium_total": F.col("annual_premium"),
    }
    metric_rows = priced.withColumns(metrics)
    if store.has(NEW_BUSINESS):
        metric_rows = union_all([metric_rows, store.read(NEW_BUSINESS)])
    grouped = metric_rows.groupBy("submitted_on", "risk_class")
    return [
        Replace(
            NEW_BUSINESS, grouped.agg(*[F.sum(name).alias(name) for name in metrics])
        )
    ]


def _with_new_status(policies: DataFrame, outdated: DataFrame) -> DataFrame:
    """Return the full rows of outdated policies with their new status.

    A Bloom filter keeps most other rows out of the shuffle.
    """
    status_updates = checkpointed(outdated.select("policy_id", "new_status").distinct())
    return (
        bloom_filtered_lookup(
            policies, status_updates, ["policy_id"], "policy_id", hot={}
        )
        .where("new_status IS NOT NULL")
        .withColumn("status", F.col("new_status"))
        .select(*POLICIES.columns)
    )
