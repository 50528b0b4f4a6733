"""Jobs that modify the book: policy issuance, claim registration, deletes and full rebuilds."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from qxbook.assumptions import DEFAULT_BASIS, MortalityBasis
from qxbook.frames import union_all
from qxbook.operators import claims as claiming
from qxbook.operators import constraints, underwriting
from qxbook.operators.life_table import CELL_COLUMNS, build_life_table
from qxbook.plans import steps
from qxbook.plans.exports import stage_dump
from qxbook.plans.studies import publish_with_studies, stage_studies
from qxbook.plans.writes import replace_table
from qxbook.scaleout.parallel import repartition_by_row_count, run_concurrently
from qxbook.schemas import (
    APPLICANTS,
    CLAIMS,
    DEATH_NOTICES,
    HOLDER_AGES,
    LIFE_TABLE,
    POLICIES,
    POLICY_REMOVALS,
    STORED_TABLES,
    Table,
)
from qxbook.sources.store import Replace, Store, load


def rebuild_and_analyse(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    basis: MortalityBasis = DEFAULT_BASIS,
) -> DataFrame:
    """Rebuild the store from holder details and death notices, dump it and run the studies.

    Rates, risk classes and premiums are derived from the mortality basis, and claims and statuses
    from the notices. The tables are validated as written, then published with their dump and
    studies as a single version that replaces all previous contents. Returns the new experience
    study.
    """
    old_policies, notices = load(spark, data_dir, POLICIES, DEATH_NOTICES)
    holder_details = old_policies.drop("annual_premium", "risk_class", "status")
    holders = repartition_by_row_count(holder_details, "policy_id")
    claims = claiming.register_claims(
        notices, holders.select("policy_id", "sum_assured")
    )
    policies = claiming.mark_claimed(underwriting.underwrite(holders, basis), claims)
    tables = dict(
        zip(STORED_TABLES, (build_life_table(spark, basis=basis), policies, claims))
    )
    staged = _stage_and_validate(Store.open(spark, store_dir).emptied(), tables)
    # All three only read the staged tables. A failed check raises here, so nothing is published.
    actions = [
        partial(action, staged)
        for action in (_validate_keys, stage_dump, stage_studies)
    ]
    _, (store_with_dump, _), studies = run_concurrently(spark, actions)
    return publish_with_studies(store_with_dump, studies).read("experience_study")


def life_table_build(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    ages: Iterable[int] = HOLDER_AGES,
    basis: MortalityBasis = DEFAULT_BASIS,
) -> DataFrame:
    """Replace the stored life table with one built from a mortality basis.

    Returns each new cell with its previous rate as ``replaced_qx``.
    """
    store = Store.open(spark, store_dir, data_dir)
    previous_rates = store.read(LIFE_TABLE.name).selectExpr(
        *CELL_COLUMNS, "qx AS replaced_qx"
    )
    store = replace_table(store, LIFE_TABLE, build_life_table(spark, ages, basis))
    return store.read(LIFE_TABLE.name).join(previous_rates, list(CELL_COLUMNS), "left")


def issue_policies(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    basis: MortalityBasis = DEFAULT_BASIS,
) -> DataFrame:
    """Underwrite the applications, assign policy IDs and add them to the book.

    Returns the table of issued applications, which is also used to keep reruns idempotent.
    Uninsurable applications are quarantined.
    """
    store = Store.open(spark, store_dir, data_dir)
    result = steps.issue_policies(store, *load(spark, data_dir, APPLICANTS), basis)
    return store.commit(*result.changes).read(steps.ISSUED_APPLICATIONS)


def register_claims(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create a claim for each notified death that has none, and mark its policy Claimed.

    Returns the new claims, so a rerun returns no rows. Invalid notices are quarantined.
    """
    store = Store.open(spark, store_dir, data_dir)
    result = steps.register_claims(store, *load(spark, data_dir, DEATH_NOTICES))
    store.commit(*result.changes)
    return result.rows.selectExpr(
        "claim_id",
        "notice_id",
        "policy_id",
        "claim_amount",
        "accident_date",
        "report_delay_days",
        "status AS previous_status",
    )


def mark_claimed(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Set every policy that has a claim to Claimed, and return all statuses before and after.

    A claim overrides any existing status. No other column changes, and a Claimed policy without a
    claim is left unchanged.
    """
    store = Store.open(spark, store_dir, data_dir)
    store.commit(*steps.mark_claimed(store).changes)
    updated_policies = claiming.mark_claimed(
        store.read(POLICIES.name), store.read(CLAIMS.name)
    )
    return updated_policies.select("policy_id", "previous_status", "status", "changed")


def cascade_delete(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete the requested policies and their claims, and return the remaining rows.

    Both tables are updated in a single version. Requests for unknown policies are no-ops, so orphan
    claims are kept. Each request is applied once and does not affect a later policy that reuses
    the ID.
    """
    store = Store.open(spark, store_dir, data_dir)
    result = steps.cascade_delete(store, *load(spark, data_dir, POLICY_REMOVALS))
    store = store.commit(*result.changes)
    policies = store.read(POLICIES.name).selectExpr(
        "'policies' AS table_name",
        "policy_id AS row_key",
        "policy_id",
        "sum_assured AS amount",
    )
    claims = store.read(CLAIMS.name).selectExpr(
        "'claims'", "claim_id", "policy_id", "claim_amount"
    )
    return policies.union(claims)


def compact_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compact each fragmented table into one store-managed Parquet directory; return row counts.

    Appends and patches keep writes cheap at the expense of reads, so run this periodically.
    Afterwards the store no longer depends on the files it was seeded from.
    """
    store = Store.open(spark, store_dir, data_dir)
    fragmented_tables = [name for name in store.tables if not store.is_compact(name)]
    store = store.commit(
        *[Replace(name, store.read(name)) for name in fragmented_tables]
    )
    return union_all(
        store.read(name).select(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in sorted(
            {*fragmented_tables, *[table.name for table in STORED_TABLES]}
        )
    )


def _stage_and_validate(store: Store, tables: dict[Table, DataFrame]) -> Store:
    """Stage the tables, counting row constraint violations during the write to save a scan."""
    relaxed_tables = {table.without_capacities(): df for table, df in tables.items()}
    observations = {table: Observation() for table in relaxed_tables}
    observed_tables = {
        table: constraints.with_rejection_reason(df, table).observe(
            observations[table], F.count("reason")
        )
        for table, df in relaxed_tables.items()
    }
    staged = store.stage(
        *[Replace(t.name, df.select(*t.columns)) for t, df in observed_tables.items()]
    )
    for table, observation in observations.items():
        if any(observation.get.values()):
            constraints.require_no_violations(
                constraints.check_rows(staged.read(table.name), table)
            )
    return staged


def _validate_keys(store: Store) -> None:
    """Validate primary and foreign keys, running the detailed checks only on a violation.

    A single count per policy ID detects both duplicate policies and orphan claims.
    """
    life, policies, claims = (store.read(table.name) for table in STORED_TABLES)
    policy_ids = policies.selectExpr("policy_id", "1 AS held").union(
        claims.selectExpr("policy_id", "0")
    )
    grouped_ids = repartition_by_row_count(policy_ids, "policy_id").groupBy("policy_id")
    violations = [
        grouped_ids.agg(F.sum("held").alias("held")).where("held != 1"),
        constraints.check_unique(life, LIFE_TABLE),
        constraints.check_unique(claims, CLAIMS),
    ]
    if not union_all(violations).isEmpty():
        constraints.require_no_violations(
            constraints.check_store(life, policies, claims)
        )
