"""Test distributed primitives against plain Python, with a hot key on a third of the rows."""

import random
from collections import Counter
from itertools import groupby
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from qxbook.operators.batches import batch_outcomes
from qxbook.scaleout import joins, scratch
from qxbook.scaleout.components import connected_components
from qxbook.scaleout.joins import salted_lookup
from qxbook.scaleout.ordering import (
    NearestValue,
    OrderedGroups,
    RunningTotal,
    with_row_number,
)
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed():
    rng = random.Random(3)
    return [
        (rng.randrange(100) if n % 3 else 50, n, rng.randrange(-9, 9))
        for n in range(3000)
    ]


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def test_with_row_number_returns_sorted_rows_without_skew(spark, skewed):
    df = spark.createDataFrame(skewed, "key int, id int, value int")
    numbered_df = with_row_number(df, [F.desc("key"), "id"], "position").select(
        "id", "position"
    )
    sorted_rows = sorted(skewed, key=lambda row: (-row[0], row[1]))
    assert numbered_df.collect() == [
        (row[1], position) for position, row in enumerate(sorted_rows, 1)
    ]
    assert largest_partition_share(numbered_df) < 0.2


def test_running_aggregates_span_slices_after_filtering(spark, skewed):
    df = spark.createDataFrame(skewed, "key int, id int, value int")
    sparse_expr = "IF(id % 70 = 0, id, NULL)"
    # The filter removes every row from some slices of the hot key's group.
    groups = OrderedGroups.of(df, ["key"], ["id"]).where("id NOT BETWEEN 300 AND 2700")
    result = groups.with_running(
        before=RunningTotal("value"), after=RunningTotal("value", ahead=True)
    )
    result = result.with_running(
        last_rare=NearestValue(sparse_expr),
        next_rare=NearestValue(sparse_expr, ahead=True),
    )
    expected = []
    filtered_rows = sorted(row for row in skewed if not 300 <= row[1] <= 2700)
    for key, group_rows in groupby(filtered_rows, lambda row: row[0]):
        _, ids, values = zip(*group_rows)
        for i, (row_id, value) in enumerate(zip(ids, values)):
            totals = sum(values[:i]), sum(values[i + 1 :])
            prev_non_null = max((n for n in ids[:i] if n % 70 == 0), default=None)
            next_non_null = min((n for n in ids[i + 1 :] if n % 70 == 0), default=None)
            expected.append((key, row_id, value, *totals, prev_non_null, next_non_null))
    assert collect_sorted_tuples(result.rows) == expected


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filtered_lookup_is_exact_regardless_of_filter_size(
    spark, skewed, monkeypatch, words
):
    monkeypatch.setattr(joins, "_MAX_FILTER_WORDS", words)
    df = spark.createDataFrame([*skewed, (None, -1, 0)], "key int, id int, value int")
    lookup_df = spark.range(0, 100, 2).selectExpr("int(id) AS key", "id * 10 AS detail")
    assert collect_sorted_tuples(
        joins.bloom_filtered_lookup(df, lookup_df, ["key"], "id"), "id", "detail"
    ) == [
        (-1, None),
        *[(row_id, None if key % 2 else key * 10) for key, row_id, _ in skewed],
    ]


def test_salted_lookup_distributes_hot_key_across_partitions(spark, skewed):
    df = spark.createDataFrame([*skewed, (None, -1, 0)], "key int, id int, value int")
    lookup_df = spark.range(0, 100, 2).selectExpr("int(id) AS key", "id * 10 AS detail")
    joined_df = salted_lookup(df, lookup_df, ["key"], "id")
    assert collect_sorted_tuples(joined_df, "id", "detail") == [
        (-1, None),
        *[(row_id, None if key % 2 else key * 10) for key, row_id, _ in skewed],
    ]
    assert (
        largest_partition_share(joined_df)
        < 0.25
        < largest_partition_share(df.join(lookup_df, "key", "left"))
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("links_per_task", [40, 100_000])
def test_connected_components_on_path_star_and_pair(spark, links_per_task):
    path_nodes = random.Random(1).sample(range(400), 400)
    star_edges = [(1000, n) for n in range(1001, 1200)]
    edges = [*zip(path_nodes, path_nodes[1:]), *star_edges, (7000, 7001), (7001, 7000)]
    edges = spark.createDataFrame(edges, "node int, other int")
    labels = collect_sorted_tuples(connected_components(edges, links_per_task))
    members = {}
    for node, component in labels:
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == [
        list(range(400)),
        list(range(1000, 1200)),
        [7000, 7001],
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_batch_outcomes_match_sequential_processing(spark):
    rng = random.Random(5)
    keys_by_batch = {n: {f"chain{n}", f"chain{n + 2}"} for n in range(0, 6000, 2)}
    for n in range(1, 200, 2):
        keys_by_batch[n] = {f"k{rng.randrange(60)}", rng.choice(["hot", f"own{n}"])}
    keys_by_batch[45] = {f"k{n}" for n in range(60)}
    accepted_keys, expected = set(), {}
    for batch_id, keys in sorted(keys_by_batch.items()):
        expected[batch_id] = (
            "key_in_earlier_batch" if keys & accepted_keys else "accepted"
        )
        accepted_keys |= set() if keys & accepted_keys else keys
    batch_keys = [
        (batch_id, key)
        for batch_id, keys in keys_by_batch.items()
        for key in sorted(keys)
    ]
    df = spark.createDataFrame(
        [(row_id, *batch_key, None) for row_id, batch_key in enumerate(batch_keys)],
        "row_id bigint, batch_id bigint, policy_id string, reason string",
    )
    outcomes_df = batch_outcomes(df, df.limit(0))
    assert dict(collect_sorted_tuples(outcomes_df, "batch_id", "outcome")) == expected


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in scratch.written(spark.range(9)).inputFiles()
    )


def test_discard_deletes_only_the_given_scratch_table(spark):
    retained_df, discarded_df = (scratch.written(spark.range(9)) for _ in range(2))
    files = [Path(urlparse(path).path) for path in discarded_df.inputFiles()]
    scratch.discard(discarded_df)
    assert (
        files and not any(path.exists() for path in files) and retained_df.count() == 9
    )
    with pytest.raises(KeyError):
        scratch.discard(spark.read.parquet(*retained_df.inputFiles()))


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "a.setting.that.is.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor"):
        scratch.get_checkpoint_root(spark)
