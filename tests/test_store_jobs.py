"""Tests for the store output of the write jobs, including failure recovery and idempotency."""

import logging
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest

from qxbook.operators.constraints import ConstraintViolation, check_store
from qxbook.plans import book, exports, loads
from qxbook.plans.writes import quarantine_table_name
from qxbook.schemas import CLAIMS, POLICIES, STORED_TABLES
from qxbook.sources.csv_snapshot import read_export
from qxbook.sources.store import Store, load
from tests.support import (
    make_application,
    make_claim,
    make_feed_row,
    notice,
    policy,
    make_rate,
    collect_sorted_tuples,
    write_book,
)

REFRESH_JOBS = [book.rebuild_and_analyse, loads.reload_store, loads.sql_dump_restore]


@pytest.fixture
def run(spark, tmp_path, store_dir):
    """Return a function that runs a job on the given rows and opens the resulting store."""

    def run_job(job, **tables):
        job(
            spark,
            write_book(tmp_path / f"in{len(list(tmp_path.iterdir()))}", **tables),
            store_dir,
        )
        return Store.open(spark, store_dir)

    return run_job


def snapshot_tables(store):
    """Return each table except the SQL dump as a string, so that NaN values compare equal."""
    table_names = set(store.tables) - {exports.SQL_DUMP}
    return {name: repr(collect_sorted_tuples(store.read(name))) for name in table_names}


def read_quarantined_rows(store, job_name, *columns):
    return collect_sorted_tuples(store.read(quarantine_table_name(job_name)), *columns)


def list_part_files(location):
    return sorted(Path(urlparse(location).path).glob("part-*"))


def read_dump_script(store):
    part_files = list_part_files(store.location(exports.SQL_DUMP))
    return len(part_files), b"".join(path.read_bytes() for path in part_files).decode()


def test_failure_before_publish_leaves_store_unchanged(
    spark, run, store_dir, monkeypatch
):
    def fail_publish(store):
        raise InterruptedError

    tables = {"policies": [policy("POL-7")], "applicants": [make_application(1)]}
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Store, "publish", fail_publish)
        run(book.issue_policies, **tables)
    assert Store.open(spark, store_dir).version == 0
    store = run(book.issue_policies, **tables)
    assert collect_sorted_tuples(store.read("policies"), "policy_id") == [
        ("POL-7",),
        ("POL-8",),
    ]


def test_policy_id_sequence_continues_across_runs(run):
    run(
        book.issue_policies,
        applicants=[make_application(5), make_application(6, holder_age=17)],
    )
    store = run(
        book.issue_policies, applicants=[make_application(n) for n in (9, 5, 2, 2)]
    )
    assert collect_sorted_tuples(
        store.read("policies"), "policy_id", "holder_name", "status"
    ) == [
        ("POL-1001", "Applicant 5", "Active"),
        ("POL-1002", "Applicant 2", "Active"),
        ("POL-1003", "Applicant 9", "Active"),
    ]
    assert read_quarantined_rows(
        store, "issue_policies", "application_id", "reason"
    ) == [(6, "holder_age: range")]


def test_register_claims_creates_claims_and_updates_policy_status(run):
    notices = [
        notice(4, "B"),
        notice(3, "C"),
        notice(2, "A", report_delay_days=-1),
        notice(1, "b"),
    ]
    policies = [policy("A"), policy("B", status=None), policy("C", status="Claimed")]
    store = run(book.register_claims, policies=policies, death_notices=notices * 2)
    assert collect_sorted_tuples(store.read("claims"), "claim_id", "policy_id") == [
        ("CLM-2001", "C"),
        ("CLM-2002", "B"),
    ]
    assert collect_sorted_tuples(store.read("policies"), "status") == [
        ("Active",),
        ("Claimed",),
        ("Claimed",),
    ]
    assert read_quarantined_rows(store, "register_claims", "notice_id", "reason") == [
        (1, "policy_id: unknown"),
        (2, "report_delay_days: range"),
    ]


def test_mark_claimed_updates_only_status_column(run):
    policies = [policy("A", status="Expired"), policy("B", status=None)]
    store = run(
        book.mark_claimed,
        policies=policies,
        claims=[make_claim("1", "A"), make_claim("2", "A")],
    )
    expected = [policy("A", status="Claimed"), policy("B", status=None)]
    assert collect_sorted_tuples(store.read("policies")) == [
        tuple(row.values()) for row in expected
    ]


def test_batches_are_stored_or_quarantined_atomically(run):
    feed = [
        make_feed_row(1, policy("A"), batch_id=1),
        make_feed_row(2, policy("B"), batch_id=1, holder_age="forty"),
        make_feed_row(3, policy("A"), batch_id=2, status=""),
        make_feed_row(4, policy("A"), batch_id=3),
        make_feed_row(5, policy("C"), batch_id=3),
        make_feed_row(6, policy("C"), batch_id=4, status=None),
    ]
    store = run(loads.append_policy_batches, policy_feed=feed)
    assert collect_sorted_tuples(store.read("policies"), "policy_id", "status") == [
        ("A", "Active"),
        ("C", None),
    ]
    assert read_quarantined_rows(
        store, "append_policy_batches", "row_id", "holder_age", "outcome"
    ) == [
        (1, "60", "invalid_row"),
        (2, "forty", "invalid_row"),
        (4, "60", "key_in_earlier_batch"),
        (5, "60", "key_in_earlier_batch"),
    ]


def test_append_claims_marks_policies_as_claimed(run):
    incoming_claims = [
        make_claim("old", "B"),
        make_claim("new", "nobody"),
        make_claim("new", "A"),
        make_claim("new", "B"),
    ]
    store = run(
        loads.append_claims,
        policies=[policy("A"), policy("B")],
        claims=[make_claim("old", "B", claim_amount=5.0)],
        claim_feed=[make_feed_row(n, row) for n, row in enumerate(incoming_claims)],
    )
    assert collect_sorted_tuples(store.read("claims"), "policy_id", "claim_amount") == [
        ("A", 1000.0),
        ("B", 5.0),
    ]
    statuses = collect_sorted_tuples(store.read("policies"), "policy_id", "status")
    assert statuses == [("A", "Claimed"), ("B", "Active")]
    assert read_quarantined_rows(store, "append_claims", "row_id", "outcome") == [
        (0, "key_stored"),
        (1, "orphan"),
        (3, "duplicate_key"),
    ]


@pytest.mark.parametrize(
    "job, name",
    [
        (loads.upsert_policies, "policies"),
        (loads.revise_life_table, "mortality_life_table"),
    ],
)
def test_upsert_result_matches_stored_table(spark, awkward_dir, store_dir, job, name):
    merged_df = job(spark, awkward_dir, store_dir)
    store = Store.open(spark, store_dir)
    assert collect_sorted_tuples(
        merged_df, *store.read(name).columns
    ) == collect_sorted_tuples(store.read(name))
    assert read_quarantined_rows(store, job.__name__, "reason")[0] != (None,)
    assert set(
        collect_sorted_tuples(job(spark, awkward_dir, store_dir), "outcome")
    ) == {("unchanged",)}


def test_compaction_preserves_rows_and_removes_seed_dependency(spark, run):
    tables = {"policies": [policy("A"), policy("B")], "death_notices": [notice(1, "A")]}
    before = run(book.register_claims, **tables)
    with pytest.raises(ValueError, match="compact it first"):
        before.location("policies")
    after = run(book.compact_store)
    assert snapshot_tables(after) == snapshot_tables(before)
    for name in after.tables:
        assert collect_sorted_tuples(
            spark.read.parquet(after.location(name))
        ) == collect_sorted_tuples(before.read(name))


def test_reload_satisfies_constraints_and_reconciles_row_counts(
    spark, awkward_dir, store_dir
):
    loads.reload_store(spark, awkward_dir, store_dir)
    store = Store.open(spark, store_dir)
    assert check_store(
        *load(spark, store_dir, *STORED_TABLES), capacities=True
    ).isEmpty()
    for feed, table in loads.FEED_TARGET_TABLES.items():
        quarantined_rows = read_quarantined_rows(
            store, f"reload_store/{table.name}", "copies", *feed.columns
        )
        input_rows = collect_sorted_tuples(*load(spark, awkward_dir, feed))
        assert store.read(table.name).count() + sum(
            row[0] for row in quarantined_rows
        ) == len(input_rows)
        assert {row[1:] for row in quarantined_rows} <= set(input_rows)


def test_rebuild_with_constraint_violations_is_not_published(spark, run, store_dir):
    with pytest.raises(ConstraintViolation, match="holder_age"):
        run(book.rebuild_and_analyse, policies=[policy("A", holder_age=99)])
    with pytest.raises(ConstraintViolation, match="unique"):
        run(book.rebuild_and_analyse, policies=[policy("A"), policy("A")])
    assert Store.open(spark, store_dir).version == 0


def test_dump_part_files_concatenate_to_executable_script(
    spark, awkward_dir, store_dir, as_if_large
):
    statements = collect_sorted_tuples(
        exports.sql_dump_export(spark, awkward_dir, store_dir)
    )
    file_count, script = read_dump_script(Store.open(spark, store_dir))
    assert file_count > 1 and script == "".join(
        f"{statement}\n" for _, _, statement in statements
    )
    with duckdb.connect() as connection:
        for table in STORED_TABLES:
            connection.execute(f"CREATE TABLE {table.name} ({table.ddl})")
        connection.execute(script)
        names = sorted(
            connection.sql("SELECT policy_id, holder_name FROM policies").fetchall()
        )
    assert names == collect_sorted_tuples(
        *load(spark, awkward_dir, POLICIES), "policy_id", "holder_name"
    )


def test_dump_round_trip_restores_tables_and_quarantines_invalid_lines(
    spark, run, tmp_path
):
    tables = {
        "mortality_life_table": [make_rate(60, 0.123456, ex=20.5)],
        "policies": [
            policy("A'1", holder_name="x'); --\\", sum_assured=0.25, status="Claimed"),
            policy("B", holder_name="two\nlines, NULL", is_smoker=True, status=None),
        ],
        "claims": [make_claim("1", "A'1")],
    }
    statements = collect_sorted_tuples(
        exports.sql_dump_export(spark, write_book(tmp_path / "source", **tables))
    )
    # Add synthetic invalid lines before and after the script.
    sql_texts = [text for _, _, text in statements]
    lines = [sql_texts[-2], *sql_texts, sql_texts[1], "DROP TABLE claims;"]
    lines += [sql_texts[1].replace("two", "o''" * 20_000), "-- a comment", "", None]
    numbered_lines = [{"line_no": n, "line_text": line} for n, line in enumerate(lines)]
    store = run(loads.sql_dump_restore, dump_lines=numbered_lines)
    for name, rows in tables.items():
        assert collect_sorted_tuples(store.read(name)) == [
            tuple(row.values()) for row in rows
        ]
    assert read_quarantined_rows(store, "sql_dump_restore", "line_no", "reason") == [
        (0, "orphan"),
        (6, "duplicate_key"),
        (7, "malformed"),
        (8, "holder_name: representable"),
    ]


def test_dump_restores_from_text_files(spark, tmp_path, store_dir, as_if_large):
    holder_names = [
        "Zoë",
        "two\nlines",
        "O'Neil\r\n\n-- no comment\nINSERT INTO x');\n",
        "cr\r",
    ]
    policies = [
        policy(f"POL-{n}", holder_name=holder_names[n % 4], status="Claimed")
        for n in range(300)
    ]
    claims = [make_claim(f"CLM-{n}", f"POL-{n}") for n in range(300)]
    source_dir = write_book(tmp_path / "source", policies=policies, claims=claims)
    exports.sql_dump_export(spark, source_dir, store_dir)
    parent_dir, _, script_name = (
        Store.open(spark, store_dir).location(exports.SQL_DUMP).rpartition("/")
    )
    loads.sql_dump_restore(spark, parent_dir, store_dir, script=script_name)
    for table in (POLICIES, CLAIMS):
        assert collect_sorted_tuples(
            *load(spark, store_dir, table)
        ) == collect_sorted_tuples(*load(spark, source_dir, table))


def test_malformed_dump_line_does_not_drop_next_statement(spark, tmp_path, store_dir):
    insert_template = (
        "INSERT INTO mortality_life_table (age, gender, is_smoker, qx, ex) "
        "VALUES ({}, 'Male', 0, 0.1, 9);"
    )
    # The second line is deliberately truncated inside a string literal.
    lines = [
        "-- it's a dump",
        insert_template.format(1)[:-16],
        insert_template.format(2),
        "rubbish",
        insert_template.format(3),
    ]
    (tmp_path / "book.sql").write_bytes("\r\n".join(lines).encode())
    loads.sql_dump_restore(spark, str(tmp_path), store_dir, script="book.sql")
    store = Store.open(spark, store_dir)
    assert collect_sorted_tuples(store.read("mortality_life_table"), "age") == [
        (2,),
        (3,),
    ]
    assert read_quarantined_rows(store, "sql_dump_restore", "line_no") == [(2,), (4,)]


@pytest.mark.concurrent
@pytest.mark.parametrize("refresh", REFRESH_JOBS, ids=lambda job: job.__name__)
def test_applications_are_reprocessed_after_full_refresh(spark, tmp_path, refresh):
    data_dir = write_book(tmp_path / refresh.__name__, applicants=[make_application(1)])
    store_dir = f"{data_dir}/store"
    book.issue_policies(spark, data_dir, store_dir)
    refresh(spark, data_dir, store_dir)
    issued_ids = collect_sorted_tuples(
        book.issue_policies(spark, data_dir, store_dir), "policy_id"
    )
    assert (
        issued_ids
        == collect_sorted_tuples(*load(spark, store_dir, POLICIES), "policy_id")
        == [("POL-1001",)]
    )


def test_late_rows_of_processed_batch_are_counted_and_quarantined(run):
    first_row = make_feed_row(5, policy("A"))
    late_rows = [
        make_feed_row(2, policy("B")),
        make_feed_row(6, policy("C"), holder_age="x"),
    ]
    run(loads.append_policy_batches, policy_feed=[first_row])
    for _ in range(2):
        store = run(
            loads.append_policy_batches,
            policy_feed=[first_row, *late_rows, make_feed_row(7, policy("B"), 2)],
        )
        assert collect_sorted_tuples(store.read(loads.BATCH_OUTCOMES)) == [
            (1, "accepted", 3, 1),
            (2, "accepted", 1, 0),
        ]
        assert collect_sorted_tuples(store.read("policies"), "policy_id") == [
            ("A",),
            ("B",),
        ]
        quarantined_rows = read_quarantined_rows(
            store, "append_policy_batches", "row_id", "outcome"
        )
        assert quarantined_rows == [(2, "late_row"), (6, "late_row")]


def test_processed_removal_request_does_not_delete_policy_with_reused_id(run):
    tables = {
        "policies": [policy("POL-1001"), policy("POL-1002")],
        "policy_removals": [{"request_id": 1, "policy_id": "POL-1002"}],
        "applicants": [make_application(1)],
    }
    for job in (book.cascade_delete, book.issue_policies, book.cascade_delete):
        store = run(job, **tables)
    assert collect_sorted_tuples(store.read("policies"), "policy_id", "holder_name")[
        1:
    ] == [("POL-1002", "Applicant 1")]


def test_bulk_insert_marks_policies_as_claimed_and_is_idempotent(run):
    feed = [
        make_feed_row(1, make_claim("1", "A")),
        make_feed_row(2, make_claim("2", "nobody")),
    ]
    tables = {"policies": [policy("A"), policy("B")], "claim_feed": feed}
    store = run(loads.bulk_insert_claims_and_rates, **tables)
    assert (
        store.version,
        read_quarantined_rows(store, "bulk_insert/claims", "row_id", "outcome"),
    ) == (1, [(2, "orphan")])
    store = run(loads.bulk_insert_claims_and_rates, **tables)
    assert collect_sorted_tuples(store.read("policies"), "policy_id", "status") == [
        ("A", "Claimed"),
        ("B", "Active"),
    ]
    assert collect_sorted_tuples(store.read("claims")) == [
        tuple(make_claim("1", "A").values())
    ]


def test_csv_snapshot_overwrites_previous_export_and_keeps_all_columns(
    spark, awkward_dir, store_dir
):
    exports.csv_snapshot_export(spark, awkward_dir, store_dir)
    book.cascade_delete(spark, awkward_dir, store_dir)
    exports.csv_snapshot_export(spark, awkward_dir, store_dir)
    store = Store.open(spark, store_dir)
    for table in (POLICIES, CLAIMS):
        export_dir = store.location(f"csv/{table.name}")
        assert collect_sorted_tuples(
            read_export(spark, table, export_dir)
        ) == collect_sorted_tuples(store.read(table.name))
        header = ",".join(table.columns).encode() + b"\n"
        assert {
            path.read_bytes()[: len(header)] for path in list_part_files(export_dir)
        } == {header}


def test_migrated_tables_satisfy_strict_schema_and_constraints(
    spark, awkward_dir, store_dir
):
    exports.strict_type_migration(spark, awkward_dir, store_dir)
    store = Store.open(spark, store_dir)
    strict_dfs = [store.read(f"strict/{table.name}") for table in (POLICIES, CLAIMS)]
    assert check_store(
        store.read("mortality_life_table"), *strict_dfs, capacities=True
    ).isEmpty()
    for table, df in zip((POLICIES, CLAIMS), strict_dfs):
        assert df.dtypes == [(field.name, field.strict_dtype) for field in table.fields]
        quarantined_rows = read_quarantined_rows(
            store, f"strict/{table.name}", "outcome"
        )
        assert df.count() + len(quarantined_rows) == store.read(table.name).count()
