"""Test store commits, merges and constraint enforcement on writes."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from qxbook.operators.constraints import ConstraintViolation
from qxbook.plans.writes import append_table, replace_table
from qxbook.schemas import CLAIMS, POLICIES, POLICY_FEED
from qxbook.sources import store as store_module
from qxbook.sources.store import (
    Append,
    Merge,
    VersionMetadata,
    Replace,
    Store,
    ConcurrentWriteError,
    create_views,
    load,
)
from qxbook.sources.tables import read_table
from tests.support import (
    make_claim,
    make_feed_row,
    make_df,
    policy,
    collect_sorted_tuples,
    write_book,
)


@pytest.fixture
def seed_dir(tmp_path):
    policies = [policy("A"), policy("B")]
    return write_book(
        tmp_path / "seed", policies=policies, claims=[make_claim("1", "A")]
    )


@pytest.fixture
def store(spark, store_dir, seed_dir):
    return Store.open(spark, store_dir, seed_dir)


def ids(store):
    return [
        policy_id
        for (policy_id,) in collect_sorted_tuples(store.read("policies"), "policy_id")
    ]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_read_table_applies_declared_schema_for_each_format(spark, tmp_path, fmt):
    claims_df = make_df(spark, CLAIMS, [make_claim("007", "1e5")])
    claims_df.write.save(str(tmp_path / fmt), format=fmt)
    actual_df = read_table(spark, CLAIMS, str(tmp_path / fmt), fmt)
    assert (actual_df.dtypes, collect_sorted_tuples(actual_df)) == (
        claims_df.dtypes,
        collect_sorted_tuples(claims_df),
    )


def test_store_initializes_from_seed_without_modifying_it(spark, store, seed_dir):
    def read_seed_files():
        return {
            path: path.read_bytes()
            for path in Path(seed_dir).rglob("*")
            if path.is_file()
        }

    original_files = read_seed_files()
    updated_store = store.commit(
        Replace("policies", make_df(spark, POLICIES, [policy("C")]))
    )
    assert (ids(store), ids(updated_store)) == (["A", "B"], ["C"])
    assert ids(Store.open(spark, store.root, seed_dir)) == ["C"]
    assert read_seed_files() == original_files


def test_store_can_be_used_as_data_dir_and_seed_dir(spark, store):
    store.commit(Append("policies", make_df(spark, POLICIES, [policy("C")])))
    assert load(spark, store.root, POLICIES)[0].count() == 3
    create_views(spark, store.root)
    unclaimed_df = spark.sql(
        "SELECT policy_id FROM policies ANTI JOIN claims USING (policy_id)"
    )
    assert collect_sorted_tuples(unclaimed_df) == [("B",), ("C",)]
    assert ids(Store.open(spark, None, seed_dir=store.root)) == ["A", "B", "C"]


def test_multi_table_commit_is_atomic_on_write_failure(spark, store):
    store = store.commit()
    failing_df = store.read("claims").where("raise_error('disk full') IS NULL")
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            Replace("policies", make_df(spark, POLICIES, [])),
            Replace("claims", failing_df),
        )
    reopened = Store.open(spark, store.root)
    assert (reopened.version, ids(reopened)) == (1, ["A", "B"])


def test_stale_commit_raises_concurrent_write_error(spark, store):
    store.commit(Replace("policies", make_df(spark, POLICIES, [policy("first")])))
    with pytest.raises(ConcurrentWriteError):
        store.commit(Replace("policies", make_df(spark, POLICIES, [policy("second")])))
    assert ids(Store.open(spark, store.root)) == ["first"]


def test_open_resolves_latest_version(spark, store):
    for version in range(1, 20):
        store = store.publish()
        assert Store.open(spark, store.root).version == version


def test_upserts_deletes_and_appends_apply_in_commit_order(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "FAN_IN", 2)
    rng, expected, store = random.Random(2), {}, Store.open(spark, store_dir)

    def make_keyed_df(keys, value):
        return spark.createDataFrame(
            [(value, key) for key in keys], "value int, key int"
        )

    for step in range(9):
        if step % 3 == 0:
            written_keys, deleted_keys = [
                key for key in range(8) if key not in expected
            ], []
            store = store.commit(Append("table", make_keyed_df(written_keys, step)))
        else:
            sampled_keys = rng.sample(range(10), 5)
            written_keys, deleted_keys = sampled_keys[:3], sampled_keys[3:]
            store = store.commit(
                Merge(
                    "table",
                    ["key"],
                    make_keyed_df(written_keys, step),
                    make_keyed_df(deleted_keys, 0),
                )
            )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        }
        expected |= dict.fromkeys(written_keys, step)
        actual_df = Store.open(spark, store_dir).read("table")
        assert collect_sorted_tuples(actual_df) == sorted(
            (value, key) for key, value in expected.items()
        )
        assert len(store.tables["table"].patches) == step.bit_count()


def test_appends_are_compacted_without_rewriting_seed(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FAN_IN", 2)
    (seed_folder,) = store.tables["policies"].folders
    for num_appends, policy_id in enumerate("CDEF", 1):
        store = store.commit(
            Append("policies", make_df(spark, POLICIES, [policy(policy_id)]))
        )
        base_folder, *appended_folders = store.tables["policies"].folders
        assert (base_folder, len(appended_folders)) == (
            seed_folder,
            num_appends.bit_count(),
        )
    assert ids(store) == list("ABCDEF")


def test_version_metadata_is_cleared_by_next_commit(spark, store):
    assert store.commit(VersionMetadata("highest", 10**20)).notes == {"highest": 10**20}
    reopened = Store.open(spark, store.root)
    assert reopened.notes == {"highest": 10**20} and reopened.commit().notes == {}


def test_append_casts_valid_batch_to_table_schema(spark, store):
    raw_df = make_df(spark, POLICY_FEED, [make_feed_row(1, policy("C"))]).drop("status")
    stored_df = append_table(store, POLICIES, raw_df).read("policies")
    assert collect_sorted_tuples(stored_df) == [
        tuple(policy(policy_id).values()) for policy_id in "ABC"
    ]


@pytest.mark.parametrize(
    "write, table, rows",
    [
        (append_table, POLICIES, [policy("C"), policy("D", holder_age=17)]),
        (append_table, POLICIES, [policy("C"), policy("C")]),
        (append_table, POLICIES, [policy("C"), policy("A")]),
        (append_table, CLAIMS, [make_claim("2", "nobody")]),
        (replace_table, POLICIES, [policy("B")]),
        (replace_table, CLAIMS, [make_claim("2", "A"), make_claim("2", "B")]),
    ],
)
def test_constraint_violation_rejects_entire_write(spark, store, write, table, rows):
    with pytest.raises(ConstraintViolation):
        write(store, table, make_df(spark, table, rows))
    assert Store.open(spark, store.root).version == 0
