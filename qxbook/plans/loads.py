"""Jobs that load text feeds and SQL dumps into the store, enforcing its constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qxbook.frames import create_small_df, union_all
from qxbook.operators import changes, constraints, intake
from qxbook.operators.batches import ACCEPTED, batch_outcomes
from qxbook.operators.claims import newly_claimed
from qxbook.operators.restore import restore_dump
from qxbook.plans import steps
from qxbook.plans.writes import (
    filter_unprocessed,
    build_quarantine_merge,
    quarantine_table_name,
    stage_append,
)
from qxbook.scaleout.joins import flag_matches, salted_lookup
from qxbook.scaleout.parallel import run_concurrently
from qxbook.scaleout.scratch import checkpointed
from qxbook.schemas import (
    CLAIM_FEED,
    CLAIMS,
    DUMP_LINES,
    FEED_TARGET_TABLES,
    LIFE_TABLE,
    POLICIES,
    POLICY_FEED,
    RATE_FEED,
    Table,
)
from qxbook.sources.sql_dump import read_script
from qxbook.sources.store import Append, Merge, Replace, Store, load

BATCH_OUTCOMES = "batch_outcomes"
OFFERED_ROWS = "offered_policy_rows"

# Column summed into each table's control total, which the sender uses to reconcile the load.
CONTROL_COLUMNS = {LIFE_TABLE: "qx", POLICIES: "sum_assured", CLAIMS: "claim_amount"}

# Maps each violation type to its count column in the bulk insert report.
_VIOLATION_COUNT_COLUMNS = {
    "invalid": "invalid_rows",
    "orphan": "orphan_rows",
    "key_stored": "key_stored_rows",
    "duplicate_key": "duplicate_rows",
}
_ATTEMPTS_SCHEMA = """table_name string, attempt int, offered_rows bigint, invalid_rows bigint,
    orphan_rows bigint, key_stored_rows bigint, duplicate_rows bigint, accepted boolean,
    stored_rows bigint, control_total double"""


def reload_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fully reload all three tables from the feeds and reconcile every input row.

    Returns row counts per table and outcome. Rows that are not loaded are quarantined. Existing
    ledgers, job results and streaming progress are dropped along with the old data.
    """
    feeds = load(spark, data_dir, *FEED_TARGET_TABLES)
    rates, policies, claims = map(intake.count_copies, feeds)
    independent_dfs = [
        intake.admit(rates, LIFE_TABLE),
        intake.admit(policies, POLICIES),
    ]
    rates, policies = run_concurrently(
        spark, [partial(checkpointed, df) for df in independent_dfs]
    )
    accepted_policies = intake.accepted_rows(policies, POLICIES)
    claims = checkpointed(
        intake.admit_claims(claims, accepted_policies, feed=feeds[-1])
    )
    validated_dfs = {LIFE_TABLE: rates, POLICIES: policies, CLAIMS: claims}

    writes = []
    for table, df in validated_dfs.items():
        rejected_df = intake.refused_rows(intake.split_repeats(df))
        writes.append(Replace(table.name, intake.accepted_rows(df, table)))
        writes.append(
            Replace(quarantine_table_name(f"reload_store/{table.name}"), rejected_df)
        )
    store = Store.open(spark, store_dir).emptied().commit(*writes)

    entries = union_all(
        _build_load_entries(store, table, df) for table, df in validated_dfs.items()
    )
    return entries.groupBy("table_name", "outcome").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("min(row_id) AS first_row_id"),
        F.expr("sum(control) AS control_total"),
    )


def append_policy_batches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert the feed's policy batches in order, accepting or rejecting each one atomically.

    Returns the outcome of every batch submitted to this store; each is processed only once. A row
    that arrives after its batch was processed is added to the batch's counts and quarantined as a
    ``late_row``.
    """
    store = Store.open(spark, store_dir, data_dir)
    (feed,) = load(spark, data_dir, POLICY_FEED)
    new_rows = filter_unprocessed(store, OFFERED_ROWS, feed.distinct(), "row_id")
    new_rows = constraints.with_rejection_reason(new_rows, POLICIES)
    if store.has(BATCH_OUTCOMES):
        new_rows = flag_matches(
            new_rows, store.read(BATCH_OUTCOMES), ["batch_id"], "row_id", "is_late"
        )
    else:
        new_rows = new_rows.withColumn("is_late", F.lit(False))
    new_rows = checkpointed(new_rows)
    batches = checkpointed(
        batch_outcomes(new_rows.where("NOT is_late"), store.read(POLICIES.name))
    )
    joined_df = salted_lookup(
        new_rows, batches.select("batch_id", "outcome"), ["batch_id"], "row_id"
    )
    row_outcomes = checkpointed(
        joined_df.fillna({"outcome": "late_row"}).drop("is_late")
    )
    if store.has(BATCH_OUTCOMES):
        batches = batches.unionByName(
            _recount_with_late_rows(
                store.read(BATCH_OUTCOMES), new_rows.where("is_late")
            )
        )
    is_accepted = F.col("outcome") == ACCEPTED
    accepted_df = constraints.try_cast_to_schema(
        row_outcomes.where(is_accepted), POLICIES
    )
    return store.commit(
        Append(POLICIES.name, accepted_df.select(*POLICIES.columns)),
        Append(OFFERED_ROWS, new_rows.select("row_id")),
        Merge(BATCH_OUTCOMES, ["batch_id"], batches),
        build_quarantine_merge(
            "append_policy_batches", POLICY_FEED, row_outcomes.where(~is_accepted)
        ),
    ).read(BATCH_OUTCOMES)


def bulk_insert_claims_and_rates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Bulk-insert the claim and rate feeds, accepting or rejecting each feed atomically.

    A single violation rejects the whole feed. The violating rows are then quarantined and the rest
    retried as a second attempt. Returns one row per table and attempt, with violation counts and
    the table's resulting row count and control total. Policies of inserted claims are marked
    Claimed.
    """
    initial_store = store = Store.open(spark, store_dir, data_dir)
    claim_feed, rate_feed = load(spark, data_dir, CLAIM_FEED, RATE_FEED)
    policies = checkpointed(changes.named_in(store.read(POLICIES.name), claim_feed))
    claims = store.read(CLAIMS.name)
    validated_dfs = [
        intake.admit_claims(claim_feed.distinct(), policies, claims, feed=claim_feed),
        intake.admit_rates(rate_feed.distinct(), store.read(LIFE_TABLE.name)),
    ]

    def stage_insert(source: Table, df: DataFrame) -> tuple[Store, list[dict]]:
        table = FEED_TARGET_TABLES[source]
        df = checkpointed(df)
        accepted_df = intake.accepted_rows(df, table)
        writes = [
            build_quarantine_merge(
                f"bulk_insert/{table.name}", source, intake.refused_rows(df)
            )
        ]
        if table == CLAIMS:
            claimed_policies = newly_claimed(changes.named_in(policies, accepted_df))
            writes.append(Merge(POLICIES.name, POLICIES.key, claimed_policies))
        staged = stage_append(initial_store, table, accepted_df).stage(*writes)
        return staged, _build_attempt_reports(table, df, initial_store, staged)

    report_rows = []
    insert_tasks = [
        partial(stage_insert, *args)
        for args in zip((CLAIM_FEED, RATE_FEED), validated_dfs)
    ]
    for staged, attempts in run_concurrently(spark, insert_tasks):
        store = store.with_listings(staged.changed_since(initial_store))
        report_rows += attempts
    store.publish()
    return create_small_df(spark, report_rows, _ATTEMPTS_SCHEMA)


def append_claims(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append incoming claims with an existing policy and a new id, and mark the policies Claimed.

    Returns the outcome of every row submitted to this store; each is processed only once.
    """
    store = Store.open(spark, store_dir, data_dir)
    step_result = steps.append_claims(store, *load(spark, data_dir, CLAIM_FEED))
    return store.commit(*step_result.changes).read(steps.CLAIM_OUTCOMES)


def upsert_policies(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid version of each incoming policy into the policies table.

    Returns the merged table with the action applied to each policy.
    """
    store = Store.open(spark, store_dir, data_dir)
    step_result = steps.upsert_policies(store, *load(spark, data_dir, POLICY_FEED))
    store.commit(*step_result.changes)
    return changes.apply_amendments(
        store.read(POLICIES.name), step_result.rows, POLICIES
    )


def revise_life_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming mortality rates into the life table.

    Returns the merged table with each cell's previous rate and the action applied to it.
    """
    store = Store.open(spark, store_dir, data_dir)
    step_result = steps.revise_life_table(store, *load(spark, data_dir, RATE_FEED))
    store.commit(*step_result.changes)
    return step_result.rows


def sql_dump_restore(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, script: str = ""
) -> DataFrame:
    """Restore the store from a SQL dump and return its policies with claim counts and totals.

    Reads the text file or directory ``script`` under ``data_dir`` if given, otherwise the dump
    lines table. Existing ledgers, job results and streaming progress are dropped along with the old
    data.
    """
    if script:
        lines = read_script(spark, f"{data_dir}/{script}")
    else:
        (lines,) = load(spark, data_dir, DUMP_LINES)
    restored = restore_dump(lines)
    store = (
        Store.open(spark, store_dir)
        .emptied()
        .commit(
            Replace(LIFE_TABLE.name, restored.life),
            Replace(POLICIES.name, restored.policies),
            Replace(CLAIMS.name, restored.claims),
            Replace(quarantine_table_name("sql_dump_restore"), restored.rejected),
        )
    )
    claim_totals = (
        store.read(CLAIMS.name)
        .groupBy("policy_id")
        .agg(
            F.expr("count(*) AS claim_count"),
            F.expr("sum(claim_amount) AS claim_total"),
        )
    )
    policies = store.read(POLICIES.name).join(claim_totals, "policy_id", "left")
    return policies.fillna(0, ["claim_count", "claim_total"])


def _build_load_entries(
    store: Store, table: Table, validated_df: DataFrame
) -> DataFrame:
    """Union a feed's row outcomes with the control column read back from the written table."""
    outcomes_df = intake.split_repeats(validated_df).select(
        "outcome", "copies", "row_id"
    )
    stored_df = store.read(table.name).selectExpr(
        f"'{intake.LOADED}' AS outcome", f"{CONTROL_COLUMNS[table]} AS control"
    )
    return union_all([outcomes_df, stored_df]).withColumn(
        "table_name", F.lit(table.name)
    )


def _recount_with_late_rows(batches: DataFrame, late_rows: DataFrame) -> DataFrame:
    """Return the processed batches that received late rows, with updated row counts."""
    late_counts = late_rows.groupBy("batch_id").agg(
        F.expr("count(*) AS more"), F.expr("count(reason) AS more_invalid")
    )
    return batches.join(late_counts, "batch_id").selectExpr(
        "batch_id",
        "outcome",
        "row_count + more AS row_count",
        "invalid_rows + more_invalid AS invalid_rows",
    )


def _build_attempt_reports(
    table: Table, validated_df: DataFrame, before: Store, after: Store
) -> list[dict]:
    """Build a feed's report: a rejected attempt if there are violations, then the accepted one."""
    counts = dict(validated_df.groupBy("outcome").count().collect())
    attempts = [({intake.LOADED: counts.get(intake.LOADED, 0)}, after)]
    if counts.keys() - {intake.LOADED}:
        attempts.insert(0, (counts, before))
    control_total_expr = f"zeroifnull(sum({CONTROL_COLUMNS[table]})) AS control_total"
    return [
        {
            "table_name": table.name,
            "attempt": attempt_number,
            "offered_rows": sum(attempt_counts.values()),
            **{
                column: attempt_counts.get(violation, 0)
                for violation, column in _VIOLATION_COUNT_COLUMNS.items()
            },
            "accepted": store is after,
            **store.read(table.name)
            .selectExpr("count(*) AS stored_rows", control_total_expr)
            .first()
            .asDict(),
        }
        for attempt_number, (attempt_counts, store) in enumerate(attempts, 1)
    ]
