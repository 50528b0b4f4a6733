"""A stream's result does not depend on how it was cut, on its order, or on stops along the way."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from qxbook.crosscheck import load_equivalent_sql
from qxbook.plans.book import cascade_delete, rebuild_and_analyse
from qxbook.plans.writes import append_table, quarantine_table_name
from qxbook.schemas import (
    APPLICANTS,
    CLAIM_FEED,
    CLAIMS,
    DEATH_NOTICES,
    POLICY_FEED,
    POLICY_REMOVALS,
    STATUS_CHANGES,
)
from qxbook.sources.store import Store
from qxbook.streaming import claims, mortality, policies
from qxbook.streaming.runner import Pacing
from tests.awkward_book import generate_edge_case_book
from tests.support import (
    assert_same_table,
    make_status_change,
    make_claim,
    append_input_file,
    make_feed_row,
    make_df,
    notice,
    policy,
    make_rate,
    run_duckdb_sql,
    collect_sorted_tuples,
    write_book,
)

REFERENCE_SQL = load_equivalent_sql()

STREAMED_TABLES = {
    policies.stream_policy_load: [POLICY_FEED],
    policies.stream_policy_updates: [STATUS_CHANGES, POLICY_REMOVALS],
    policies.stream_new_business: [APPLICANTS],
    claims.stream_notice_claim_match: [DEATH_NOTICES, CLAIM_FEED],
    mortality.stream_experience_monitor: [CLAIMS],
    mortality.stream_mortality_alerts: [DEATH_NOTICES],
}


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Deliver a book in parts, stopping the job once before and once just after it publishes."""
    publish, planned_stops = Store.publish, {}

    def publish_or_stop(store):
        stop = planned_stops.pop(store.root, None)
        if stop != "before":
            store = publish(store)
        if stop:
            raise InterruptedError
        return store

    def run(job, streamed):
        rows = generate_edge_case_book(seed=2)
        arrivals = {table: rows.pop(table.name) for table in streamed}
        data_dir = write_book(tmp_path / job.__name__ / "in", **rows)
        store = Store.open(spark, str(tmp_path / job.__name__ / "store"))
        for part, stop in enumerate(["before", "after", None]):
            for table, messages in arrivals.items():
                append_input_file(data_dir, table, messages[part::3])
            if stop:
                planned_stops[store.root] = stop
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    job(spark, data_dir, store.root)
            result = job(spark, data_dir, store.root)
        return data_dir, store.refreshed(), result

    monkeypatch.setattr(Store, "publish", publish_or_stop)
    return run


@pytest.mark.concurrent
@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_stops_and_late_rows_do_not_change_the_result(run_with_stops, job):
    data_dir, store, result = run_with_stops(job, STREAMED_TABLES[job])
    assert store.version == 3
    assert_same_table(
        result.toArrow(), run_duckdb_sql(REFERENCE_SQL[job.__name__], data_dir)
    )


def test_a_late_first_notice_corrects_the_claim_but_not_its_id(
    spark, tmp_path, store_dir
):
    notices = [
        notice(9, "B"),
        notice(5, "A"),
        notice(1, "B", accident_date=date(2023, 5, 5)),
    ]
    notices += [notice(9, "B"), notice(2, "nobody")]
    book = write_book(
        tmp_path, files=5, policies=[policy("A"), policy("B")], death_notices=notices
    )
    result = claims.stream_claim_registration(
        spark, book, store_dir, Pacing(files_per_batch=1)
    )
    assert collect_sorted_tuples(
        result, "claim_id", "policy_id", "notice_id", "notice_count"
    ) == [
        ("CLM-2001", "B", 1, 2),
        ("CLM-2002", "A", 5, 1),
    ]
    store = Store.open(spark, store_dir)
    booked = dict(
        collect_sorted_tuples(store.read("claims"), "claim_id", "accident_date")
    )
    assert booked["CLM-2001"] == date(2023, 5, 5)
    assert collect_sorted_tuples(
        store.read(quarantine_table_name("claim_registration")), "notice_id"
    ) == [(2,)]


def test_a_notice_does_not_revive_the_claim_of_a_deleted_policy(
    spark, tmp_path, store_dir
):
    book = write_book(
        tmp_path,
        policies=[policy("A")],
        death_notices=[notice(2, "A")],
        policy_removals=[{"request_id": 1, "policy_id": "A"}],
    )
    claims.stream_claim_registration(spark, book, store_dir)
    cascade_delete(spark, book, store_dir)
    append_input_file(book, DEATH_NOTICES, [notice(1, "A")])
    claims.stream_claim_registration(spark, book, store_dir)
    assert Store.open(spark, store_dir).read("claims").isEmpty()


def test_a_stream_that_lost_its_checkpoint_refuses_to_run(
    spark, awkward_dir, store_dir
):
    Store.open(spark, store_dir).with_progress("new_business", 0).publish()
    with pytest.raises(FileNotFoundError, match="streams/new_business"):
        policies.stream_new_business(spark, awkward_dir, store_dir)


def test_a_removed_policy_takes_its_claims_and_never_returns(
    spark, tmp_path, store_dir
):
    book = write_book(
        tmp_path,
        policies=[policy("A"), policy("B")],
        claims=[make_claim("1", "A"), make_claim("2", "B"), make_claim("3", "nobody")],
        policy_removals=[
            {"request_id": 1, "policy_id": "A"},
            {"request_id": 2, "policy_id": "nobody"},
        ],
        status_changes=[
            make_status_change(1, "B", "Expired", hours=5),
            make_status_change(2, "B", "Lapsed", hours=9),
        ],
    )
    policies.stream_policy_updates(spark, book, store_dir)
    late = [
        make_status_change(3, "A", "Active"),
        make_status_change(4, "B", "Active"),
        make_status_change(2, "B", "Lapsed", hours=9),
    ]
    append_input_file(book, STATUS_CHANGES, late)
    assert collect_sorted_tuples(
        policies.stream_policy_updates(spark, book, store_dir)
    ) == [("B", "Expired", 1)]
    store = Store.open(spark, store_dir)
    assert collect_sorted_tuples(store.read("claims"), "claim_id") == [("2",), ("3",)]
    refused = store.read(quarantine_table_name("policy_updates"))
    assert collect_sorted_tuples(refused, "change_id", "reason") == [
        (2, "new_status: domain")
    ]


def test_updates_with_nulls_repeated_ids_and_confirmed_statuses(
    spark, tmp_path, store_dir
):
    stored = [("A", "Expired"), ("B", None), ("C", None), (None, "Active")]
    stored += [("D", "Active"), ("D", "Expired")]
    book = write_book(
        tmp_path,
        policies=[
            policy(name, status=was, sum_assured=n)
            for n, (name, was) in enumerate(stored)
        ],
        status_changes=[
            make_status_change(n, name, "Expired")
            for n, name in enumerate([None, *"ABD"])
        ]
        * 2,
        policy_removals=[{"request_id": 1, "policy_id": None}],
    )
    assert collect_sorted_tuples(
        policies.stream_policy_updates(spark, book, store_dir)
    ) == [
        (None, "Active", None),
        ("A", "Expired", 1),
        ("B", "Expired", 2),
        ("C", None, None),
        *[("D", "Expired", 3)] * 4,
    ]
    assert collect_sorted_tuples(
        Store.open(spark, store_dir).read("policies"), "sum_assured", "status"
    ) == list(enumerate(["Expired", "Expired", None, "Active", "Expired", "Expired"]))


def test_an_invalid_row_is_quarantined_once_however_often_it_comes(
    spark, tmp_path, store_dir
):
    book = write_book(
        tmp_path,
        files=2,
        policy_feed=[make_feed_row(1, policy("A"), is_smoker="2")] * 4,
    )
    assert policies.stream_policy_load(
        spark, book, store_dir, Pacing(files_per_batch=1)
    ).isEmpty()
    refused = Store.open(spark, store_dir).read(quarantine_table_name("policy_load"))
    assert collect_sorted_tuples(refused, "row_id", "reason") == [
        (1, "is_smoker: domain")
    ]


def test_a_stream_without_files_has_an_empty_result(spark, tmp_path):
    (tmp_path / "applicants.parquet").mkdir()
    assert policies.stream_new_business(spark, str(tmp_path)).isEmpty()


def test_a_missing_source_and_a_store_as_the_source_are_refused(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="claims.parquet"):
        mortality.stream_experience_monitor(spark, str(tmp_path))
    booked = Store.open(spark, str(tmp_path), awkward_dir).publish()
    with pytest.raises(ValueError, match="is a store"):
        mortality.stream_experience_monitor(spark, booked.root)


def test_claim_ids_stay_unique_beyond_18_digits_and_after_another_job(
    spark, tmp_path, store_dir
):
    stored = [make_claim(f"CLM-{'9' * 18}", "old")]
    notices = [notice(1, "A"), notice(2, "B")]
    book = write_book(
        tmp_path,
        files=2,
        policies=list(map(policy, "ABC")),
        claims=stored,
        death_notices=notices,
    )
    claims.stream_claim_registration(spark, book, store_dir, Pacing(files_per_batch=1))
    append_table(
        Store.open(spark, store_dir),
        CLAIMS,
        make_df(spark, CLAIMS, [make_claim(f"CLM-{10**18 + 2}", "A")]),
    )
    append_input_file(book, DEATH_NOTICES, [notice(3, "C")])
    issued = collect_sorted_tuples(
        claims.stream_claim_registration(spark, book, store_dir), "claim_id"
    )
    assert issued == [(f"CLM-{10**18 + n}",) for n in (0, 1, 3)]
    assert Store.open(spark, store_dir).read("claims").count() == 5


def test_a_huge_sum_moves_between_periods_and_leaves_no_residue(spark, tmp_path):
    early = {"accident_date": date(2023, 1, 1)}
    book = write_book(
        tmp_path,
        files=2,
        mortality_life_table=[make_rate(60, 0.1)],
        policies=[policy("A", sum_assured=0.07), policy("huge", sum_assured=1e300)],
        claims=[
            make_claim("1", "huge"),
            make_claim("2", "huge", **early),
            make_claim("3", "A"),
        ],
        death_notices=[notice(1, "huge"), notice(2, "huge", **early), notice(3, "A")],
    )
    pacing = Pacing(files_per_batch=1)
    huge = pytest.approx(1e300, rel=1e-12)
    monitor = mortality.stream_experience_monitor(spark, book, pacing=pacing)
    assert collect_sorted_tuples(monitor, "accident_year", "actual_claim_total") == [
        (2023, huge),
        (2024, 0.07),
    ]
    alerts = mortality.stream_mortality_alerts(spark, book, pacing=pacing)
    assert collect_sorted_tuples(alerts, "cover_7d") == [(0.07,)] * 7 + [(huge,)] * 7


def test_a_stream_starts_afresh_on_a_rebuilt_store(spark, tmp_path, store_dir):
    book = write_book(
        tmp_path / "old", policies=[policy("A")], death_notices=[notice(1, "A")]
    )
    claims.stream_claim_registration(spark, book, store_dir)
    rebuild_and_analyse(
        spark,
        write_book(tmp_path / "new", policies=[policy("A", sum_assured=7.0)]),
        store_dir,
    )
    assert collect_sorted_tuples(
        claims.stream_claim_registration(spark, book, store_dir), "claim_amount"
    ) == [(7,)]
