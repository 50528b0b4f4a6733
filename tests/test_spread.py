"""Use task metrics to check that hot keys cause no skew and micro-batches avoid full scans."""

import random
from datetime import timedelta

import pytest

from qxbook.plans import loads, risk
from qxbook.plans.book import rebuild_and_analyse
from qxbook.scaleout import parallel
from qxbook.scaleout.components import connected_components
from qxbook.schemas import (
    CLAIM_FEED,
    CLAIMS,
    DEATH_NOTICES,
    POLICY_FEED,
    STATUS_CHANGES,
)
from qxbook.streaming import claims, mortality, policies
from tests.support import (
    NOON,
    make_status_change,
    make_claim,
    append_input_file,
    make_feed_row,
    notice,
    policy,
    make_rate,
    task_rows,
    collect_sorted_tuples,
    write_book,
)

NUM_ROWS = 30_000


@pytest.fixture
def unaided(spark, as_if_large):
    """Use 24 shuffle partitions and disable AQE skew join optimization."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    yield
    spark.conf.unset("spark.sql.adaptive.skewJoin.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def assert_no_shuffle_skew(stages):
    """Assert each task reads under 25% of any shuffle large enough to hold the hot key's rows."""
    large_shuffles = [
        stage.shuffled for stage in stages if sum(stage.shuffled) >= NUM_ROWS / 3
    ]
    assert (
        large_shuffles
        and max(max(row_counts) / sum(row_counts) for row_counts in large_shuffles)
        < 0.25
    )


def test_batch_append_avoids_skew_with_large_batch_and_hot_key(
    spark, tmp_path, unaided
):
    feed = [
        make_feed_row(n, policy(f"P{n * (n % 3 != 1)}"), batch_id=n * (n % 3 > 0))
        for n in range(1, NUM_ROWS)
    ]
    book_dir = write_book(tmp_path, files=4, policy_feed=feed)
    with task_rows(spark) as stages:
        outcomes = dict(
            loads.append_policy_batches(spark, book_dir)
            .groupBy("outcome")
            .count()
            .collect()
        )
    assert outcomes == {
        "accepted": NUM_ROWS // 3 + 2,
        "key_in_earlier_batch": NUM_ROWS // 3 - 1,
    }
    assert_no_shuffle_skew(stages)


def test_connected_components_avoids_skew_on_star_and_path(spark, unaided):
    third = NUM_ROWS // 3
    neighbour_expr = f"CASE id DIV {third} WHEN 0 THEN 0 WHEN 1 THEN greatest(id - 1, {third}) ELSE -id END"
    edges_df = spark.range(NUM_ROWS).selectExpr(
        "id AS node", f"{neighbour_expr} AS other"
    )
    with task_rows(spark) as stages:
        sizes_df = (
            connected_components(edges_df, links_per_task=1000)
            .groupBy("component")
            .count()
        )
        assert dict(sizes_df.groupBy("count").agg({"*": "count"}).collect()) == {
            third: 2,
            2: third,
        }
    assert_no_shuffle_skew(stages)


def test_holder_matching_avoids_skew_with_hot_name(spark, tmp_path, unaided):
    names = ["Trustee" if n % 3 == 0 else f"{n} {n}" for n in range(NUM_ROWS)]
    rows = [policy(f"P{n}", holder_name=name) for n, name in enumerate(names)]
    book_dir = write_book(
        tmp_path, files=4, policies=rows, claims=[make_claim("1", "P0")]
    )
    with task_rows(spark) as stages:
        assert risk.unclaimed_benefits(spark, book_dir).count() == NUM_ROWS // 3 - 1
        assert (
            risk.holder_linkage(spark, book_dir).where("life_id = 'P0'").count()
            == NUM_ROWS // 3
        )
    assert_no_shuffle_skew(stages)


def test_unclaimed_benefits_avoids_skew_with_hot_policy_and_duplicate_changes(
    spark, tmp_path, unaided
):
    changes = [
        make_status_change(n * (n % 2), "A", "Expired", hours=-999)
        for n in range(NUM_ROWS)
    ]
    book_dir = write_book(
        tmp_path,
        4,
        policies=[policy("A")],
        death_notices=[notice(1, "A")],
        status_changes=changes,
    )
    with task_rows(spark) as stages:
        assert (
            risk.unclaimed_benefits(spark, book_dir).collect()[0].status_at_death
            == "Expired"
        )
    assert_no_shuffle_skew(stages)


def test_rebuild_keeps_rows_per_task_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 1500, raising=False)
    rows = [policy(f"P{n}") for n in range(NUM_ROWS)]
    book_dir = write_book(
        tmp_path, files=4, policies=rows, death_notices=[notice(1, "P7")]
    )
    with task_rows(spark) as stages:
        study = rebuild_and_analyse(spark, book_dir).first()
    assert (study.total_policies, study.actual_deaths) == (NUM_ROWS, 1)
    assert max(row_count for stage in stages for row_count in stage.shuffled) < 3000


def test_notice_claim_match_avoids_skew_with_hot_policy(
    spark, tmp_path, store_dir, unaided
):
    timestamps = [NOON + timedelta(seconds=n) for n in range(NUM_ROWS)]
    feed = [
        make_feed_row(n, make_claim("C", f"P{n * (n % 3 > 0)}"), sent_at=ts)
        for n, ts in enumerate(timestamps)
    ]
    book_dir = write_book(tmp_path, files=4, claim_feed=feed)
    claims.stream_notice_claim_match(spark, book_dir, store_dir)
    append_input_file(book_dir, DEATH_NOTICES, [notice(1, "P0")])
    with task_rows(spark) as stages:
        matches_df = claims.stream_notice_claim_match(spark, book_dir, store_dir)
    assert matches_df.first().match_count == NUM_ROWS // 3
    assert_no_shuffle_skew(stages)


def test_policy_updates_shuffle_full_rows_only_when_status_changes(
    spark, tmp_path, as_if_large
):
    rng, num_policies = random.Random(3), 10_000
    names = [rng.randbytes(50).hex() for _ in range(num_policies)]
    book_dir = write_book(
        tmp_path,
        policies=[policy(f"P{n}", holder_name=name) for n, name in enumerate(names)],
        status_changes=[
            make_status_change(n, f"P{n}", "Active" if n % 20 else "Expired")
            for n in range(0, num_policies, 4)
        ],
    )
    with task_rows(spark) as stages:
        actual_df = policies.stream_policy_updates(spark, book_dir)
    assert sum(stage.bytes_sent for stage in stages) < sum(map(len, names)) * 0.75
    assert collect_sorted_tuples(actual_df) == sorted(
        (f"P{n}", "Active" if n % 20 else "Expired", None if n % 4 else n)
        for n in range(num_policies)
    )


# Streaming jobs that read a growing table, mapped to (source table, input record factory).
STREAMS = {
    policies.stream_policy_load: (
        POLICY_FEED,
        lambda n, policy_id: make_feed_row(n, policy(policy_id)),
    ),
    policies.stream_policy_updates: (
        STATUS_CHANGES,
        lambda n, policy_id: make_status_change(n, policy_id, "Expired"),
    ),
    claims.stream_claim_registration: (DEATH_NOTICES, notice),
    claims.stream_notice_claim_match: (
        CLAIM_FEED,
        lambda n, policy_id: make_feed_row(n, make_claim("C", policy_id)),
    ),
    mortality.stream_experience_monitor: (
        CLAIMS,
        lambda n, policy_id: make_claim(f"CLM-{n}", policy_id),
    ),
    mortality.stream_mortality_alerts: (DEATH_NOTICES, notice),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_small_micro_batch_avoids_full_scan_and_rewrite(
    spark, tmp_path, store_dir, job
):
    source, make_record = STREAMS[job]
    policy_ids = [f"POL-{n * 7919 % 60_000}" for n in range(60_000)]
    backlog = {
        source.name: [
            make_record(n, policy_id) for n, policy_id in enumerate(policy_ids[2:])
        ]
    }
    book_dir = write_book(
        tmp_path,
        policies=list(map(policy, policy_ids)),
        mortality_life_table=[make_rate(60, 0.1)],
        **backlog,
    )
    job(spark, book_dir, store_dir)
    for n, policy_id in enumerate(policy_ids[:2]):
        append_input_file(
            book_dir, source, [make_record(len(policy_ids) + n, policy_id)]
        )
        with task_rows(spark) as stages:
            job(spark, book_dir, store_dir)
    assert sum(sum(stage.scanned) for stage in stages) < len(policy_ids) / 4
    assert 0 < sum(sum(stage.written) for stage in stages) < 20
