"""Jobs that export the store to other formats. Use ``Store.location`` to find each output."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from qxbook.frames import union_all
from qxbook.operators import constraints
from qxbook.operators.changes import MIGRATED, migration_outcomes
from qxbook.plans.writes import quarantine_table_name
from qxbook.scaleout.scratch import checkpointed
from qxbook.schemas import CLAIMS, LIFE_TABLE, POLICIES, STORED_TABLES, Table
from qxbook.sources.csv_snapshot import export_table, read_export
from qxbook.sources.sql_dump import build_dump_statements, save_script
from qxbook.sources.store import Replace, Store

log = logging.getLogger(__name__)

SQL_DUMP = "sql_dump"

_SNAPSHOT_COLUMNS = {
    POLICIES: ("holder_name", "status", "sum_assured AS amount"),
    CLAIMS: ("claim_amount AS amount", "accident_date"),
    LIFE_TABLE: ("qx", "ex"),
}
_MIGRATED_AMOUNTS = {
    POLICIES: ("sum_assured AS amount", "annual_premium"),
    CLAIMS: ("claim_amount AS amount",),
}


def sql_dump_export(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the store as a single ordered SQL script and return its numbered statements.

    The script inserts the rates, policies and claims, and updates the status of each claim's
    policy. The output text files overwrite the previous dump, and row counts are logged.
    """
    staged, statements = stage_dump(Store.open(spark, store_dir, data_dir))
    staged.publish()
    return statements


def stage_dump(store: Store) -> tuple[Store, DataFrame]:
    """Stage a store version's SQL dump to be published with it, and log the row counts."""
    statements = build_dump_statements(
        *[store.read(table.name) for table in STORED_TABLES]
    )
    is_insert = F.col("statement").startswith("INSERT")
    observation = Observation()
    counts = [
        F.count_if(is_insert & (F.col("table_name") == table.name))
        for table in STORED_TABLES
    ]
    staged = store.stage(
        Replace(SQL_DUMP, statements.observe(observation, *counts), save_script)
    )
    log.info(
        "%s holds %d rates, %d policies and %d claims",
        store.root,
        *observation.get.values(),
    )
    return staged, statements


def csv_snapshot_export(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export each table to CSV and return the main columns as read back from the files.

    Rates are rounded to their published precision. All other values round-trip exactly, including
    line breaks, leading and trailing spaces, and the distinction between null and empty strings.
    """
    store = Store.open(spark, store_dir, data_dir)
    export_names = {table: f"csv/{table.name}" for table in STORED_TABLES}
    store = store.commit(
        *[
            Replace(name, store.read(table.name), export_table)
            for table, name in export_names.items()
        ]
    )
    return union_all(
        _select_report_columns(
            read_export(spark, table, store.location(export_names[table])),
            table,
            *columns,
        )
        for table, columns in _SNAPSHOT_COLUMNS.items()
    )


def strict_type_migration(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Migrate policies and claims to the strict schema.

    The strict schema requires decimal amounts, length-limited strings and no orphan claims.
    Nonconforming rows are quarantined. Returns every row with its migration outcome.
    """
    store = Store.open(spark, store_dir, data_dir)
    policies, claims = migration_outcomes(
        store.read(POLICIES.name), store.read(CLAIMS.name)
    )
    is_migrated = F.col("outcome") == MIGRATED
    writes = []
    for table, rows in ((POLICIES, policies), (CLAIMS, checkpointed(claims))):
        strict_df = constraints.try_cast_to_schema(
            rows.where(is_migrated), table, money="decimal"
        )
        writes.append(Replace(f"strict/{table.name}", strict_df.select(*table.columns)))
        writes.append(
            Replace(
                quarantine_table_name(f"strict/{table.name}"), rows.where(~is_migrated)
            )
        )
    store = store.commit(*writes)

    reports = []
    for table, amount_columns in _MIGRATED_AMOUNTS.items():
        name = f"strict/{table.name}"
        reports.append(
            _select_report_columns(
                store.read(name), table, f"'{MIGRATED}' AS outcome", *amount_columns
            )
        )
        reports.append(
            _select_report_columns(
                store.read(quarantine_table_name(name)), table, "outcome"
            )
        )
    return union_all(reports)


def _select_report_columns(rows: DataFrame, table: Table, *columns: str) -> DataFrame:
    table_name = F.lit(table.name).alias("table_name")
    return rows.select(table_name, constraints.row_key(table), *map(F.expr, columns))
