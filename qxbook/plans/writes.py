"""Shared store write helpers for constraint enforcement, idempotency and quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qxbook.frames import union_all
from qxbook.operators import constraints
from qxbook.schemas import CLAIMS, POLICIES, Table
from qxbook.sources.store import Append, Merge, Replace, Store


def append_table(store: Store, table: Table, rows: DataFrame) -> Store:
    """Bulk-insert rows of either type profile. Any constraint violation fails the whole insert."""
    return stage_append(store, table, rows).publish()


def stage_append(store: Store, table: Table, rows: DataFrame) -> Store:
    """Validate and stage an append, so it can be published together with other changes."""
    typed_df = _validate_and_cast(rows, table)
    keys = typed_df.select(*table.key)
    if store.has(table.name):
        keys = keys.union(store.read(table.name).select(*table.key))
    violations = [constraints.check_unique(keys, table)]
    if table == CLAIMS:
        violations.append(
            constraints.check_references(typed_df, store.read(POLICIES.name))
        )
    constraints.require_no_violations(union_all(violations))
    return store.stage(Append(table.name, typed_df))


def replace_table(store: Store, table: Table, rows: DataFrame) -> Store:
    """Overwrite a table, failing if that would violate a constraint or orphan a claim."""
    staged = store.stage(Replace(table.name, _validate_and_cast(rows, table)))
    violations = [constraints.check_unique(staged.read(table.name), table)]
    if table in (POLICIES, CLAIMS) and staged.has(CLAIMS.name):
        claims = staged.read(CLAIMS.name)
        policies = staged.read(POLICIES.name)
        violations.append(constraints.check_references(claims, policies))
    constraints.require_no_violations(union_all(violations))
    return staged.publish()


def merge_claims(
    rows: DataFrame | None = None, deletions: DataFrame | None = None
) -> Merge:
    """Build a merge that upserts or deletes claims. A claim's ``policy_id`` must never change.

    Including ``policy_id`` in the merge key enables data skipping on the patches as well when
    looking up by policy.
    """
    return Merge(CLAIMS.name, [*CLAIMS.key, "policy_id"], rows, deletions)


def quarantine_table_name(job_name: str) -> str:
    """Return the name of the table that stores a job's rejected rows."""
    return f"quarantine/{job_name}"


def build_quarantine_merge(job_name: str, source: Table, rows: DataFrame) -> Merge:
    """Build a quarantine upsert for rejected rows, on the source key so reruns are idempotent."""
    return Merge(quarantine_table_name(job_name), source.key, rows)


def filter_unprocessed(
    store: Store, ledger_table: str, rows: DataFrame, id_column: str
) -> DataFrame:
    """Return the rows, keyed by ``id_column``, that no earlier run recorded in ``ledger_table``.

    The ledger is published atomically with the changes from its rows, making reruns idempotent.
    """
    if not store.has(ledger_table):
        return rows
    # Ingestion ids are mostly increasing, so a range filter lets the scan skip most ledger files.
    min_id, max_id = rows.agg(F.min(id_column), F.max(id_column)).first()
    processed_df = store.read(ledger_table).where(
        F.col(id_column).between(min_id, max_id)
    )
    return rows.join(processed_df, id_column, "left_anti").select(*rows.columns)


def _validate_and_cast(rows: DataFrame, table: Table) -> DataFrame:
    """Cast rows to the table schema, validating first because casts can mask invalid values."""
    rows = constraints.apply_defaults(rows, table)
    constraints.require_no_violations(constraints.check_rows(rows, table))
    return constraints.cast_to_schema(rows, table)
