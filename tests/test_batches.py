"""Test batch key conflict resolution on synthetic keys against a sequential reference."""

import random

import pytest

from qxbook.operators import batches
from tests.support import collect_sorted_tuples


def reference_batch_outcomes(batch_keys):
    accepted_keys = set()
    for batch_id, keys in enumerate(batch_keys):
        is_accepted = accepted_keys.isdisjoint(keys)
        accepted_keys.update(keys if is_accepted else ())
        yield batch_id, batches.ACCEPTED if is_accepted else "key_in_earlier_batch"


def collect_batch_outcomes(spark, batch_keys):
    batch_key_pairs = [
        (batch_id, key) for batch_id, keys in enumerate(batch_keys) for key in keys
    ]
    incoming_df = spark.createDataFrame(
        [(row_id, *pair, None) for row_id, pair in enumerate(batch_key_pairs)],
        "row_id long, batch_id long, policy_id string, reason string",
    )
    existing_df = spark.createDataFrame([], "policy_id string")
    return collect_sorted_tuples(
        batches.batch_outcomes(incoming_df, existing_df), "batch_id", "outcome"
    )


@pytest.fixture
def replayed(monkeypatch):
    """Record the keys that the joins leave unresolved and pass to the sequential fallback."""
    keys = []
    original_fallback = batches._beaten_in_order

    def fallback_spy(unresolved_df):
        keys.extend(key for (key,) in collect_sorted_tuples(unresolved_df, "policy_id"))
        return original_fallback(unresolved_df)

    monkeypatch.setattr(batches, "_beaten_in_order", fallback_spy)
    return keys


def test_joins_resolve_hot_key_when_its_first_batch_is_rejected(spark, replayed):
    batch_keys = [["a"], ["a", "hot"], *[["hot"]] * 600]
    batch_keys += [[f"chain{n}", f"chain{n + 1}"] for n in range(60)]
    assert collect_batch_outcomes(spark, batch_keys) == list(
        reference_batch_outcomes(batch_keys)
    )
    assert replayed and "hot" not in replayed


def test_joins_resolve_overlapping_batches_without_fallback(spark, replayed):
    rng = random.Random(1)
    batch_keys = [[f"key{n}" for n in rng.sample(range(300), 4)] for _ in range(300)]
    assert collect_batch_outcomes(spark, batch_keys) == list(
        reference_batch_outcomes(batch_keys)
    )
    assert replayed == []
