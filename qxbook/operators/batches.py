"""Atomic bulk inserts of policies, applied to the store in ``batch_id`` order.

Most errors can be detected within a batch or against the store. Conflicts between batches are
inherently sequential: a batch is rejected only if an earlier batch with the same key was itself
accepted. Resolving them needs only the *bids*: ``(batch_id, policy_id)`` pairs where the batch is
otherwise valid and the key also appears in another batch.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qxbook.frames import union_all
from qxbook.scaleout.components import connected_components
from qxbook.scaleout.joins import find_hot_keys, salted_join
from qxbook.scaleout.scratch import (
    checkpointed,
    discard,
    written,
    materialize_and_count,
)

ACCEPTED = "accepted"

# A join pass is low-progress if it resolves less than this share of the remaining bids. A few are
# allowed, because rejecting just the first batch on a hot key lets the next pass resolve the rest.
_MIN_PROGRESS_RATIO = 0.1
_MAX_LOW_PROGRESS_PASSES = 3


def batch_outcomes(rows: DataFrame, policies: DataFrame) -> DataFrame:
    """Return each batch's ``outcome``, ``row_count`` and ``invalid_rows``.

    ``rows`` are the distinct feed rows with ``reason`` from ``constraints.with_rejection_reason``.
    """
    hot_policy_ids = find_hot_keys(rows, ["policy_id"])
    conflicts = checkpointed(_find_key_conflicts(rows, policies, hot_policy_ids))
    counts = rows.groupBy("batch_id").agg(
        F.expr("count(*) AS row_count"), F.expr("count(reason) AS invalid_rows")
    )
    conflict_flags = conflicts.groupBy("batch_id").agg(
        F.expr("max(uses) > 1 AS repeats_key"),
        F.expr("bool_or(is_stored) AS has_stored_key"),
    )
    fault_expr = """
        CASE WHEN invalid_rows > 0 THEN 'invalid_row'
             WHEN repeats_key THEN 'duplicate_in_batch'
             WHEN has_stored_key THEN 'key_stored' END AS fault"""
    batches = checkpointed(
        counts.join(conflict_flags, "batch_id", "left").selectExpr("*", fault_expr)
    )
    hot_batch_ids = find_hot_keys(conflicts, ["batch_id"])
    valid_batches = batches.where("fault IS NULL")
    bids = salted_join(
        conflicts, valid_batches, ["batch_id"], "policy_id", "left_semi", hot_batch_ids
    )
    rejected = _find_rejected_batches(bids, hot_policy_ids, hot_batch_ids)
    return batches.join(
        rejected.selectExpr("*", "true AS lost"), "batch_id", "left"
    ).selectExpr(
        "batch_id",
        f"coalesce(fault, IF(lost, 'key_in_earlier_batch', '{ACCEPTED}')) AS outcome",
        "row_count",
        "invalid_rows",
    )


def _find_key_conflicts(
    rows: DataFrame, policies: DataFrame, hot_policy_ids: Mapping[int, int]
) -> DataFrame:
    """Count each batch's ``uses`` of every key that is already stored or duplicated in the feed."""
    conflicting_keys = (
        rows.groupBy("policy_id")
        .count()
        .join(
            policies.selectExpr("policy_id", "true AS is_stored"), "policy_id", "left"
        )
        .where("count > 1 OR is_stored")
    )
    conflicting_rows = salted_join(
        rows, conflicting_keys, ["policy_id"], "row_id", "inner", hot_policy_ids
    )
    return conflicting_rows.groupBy("batch_id", "policy_id", "is_stored").agg(
        F.count("*").alias("uses")
    )


def _find_rejected_batches(
    bids: DataFrame, hot_policy_ids: Mapping[int, int], hot_batch_ids: Mapping[int, int]
) -> DataFrame:
    """Return the batches that share a key with an earlier accepted batch.

    A batch that is first on all its keys is accepted and every batch conflicting with it is
    rejected, which can make other batches first. This join pass repeats while it makes enough
    progress. Remaining conflicts, such as long chains, are split into connected components, and
    each is resolved sequentially.
    """
    bids, bid_count = materialize_and_count(
        _filter_contested_keys(bids, hot_policy_ids)
    )
    rejected_dfs, low_progress_passes = [], 0
    while not rejected_dfs or (
        bid_count and low_progress_passes < _MAX_LOW_PROGRESS_PASSES
    ):
        rejected_dfs.append(written(_find_rejected_by_first_batches(bids)))
        remaining = salted_join(
            bids,
            rejected_dfs[-1],
            ["batch_id"],
            "policy_id",
            "left_anti",
            hot_batch_ids,
        )
        previous_bids, previous_count = bids, bid_count
        bids, bid_count = materialize_and_count(
            _filter_contested_keys(remaining, hot_policy_ids)
        )
        discard(previous_bids)
        low_progress_passes += (
            previous_count - bid_count < _MIN_PROGRESS_RATIO * previous_count
        )
    if bid_count:
        components = connected_components(
            bids.selectExpr("batch_id AS node", "first AS other")
        )
        components = components.withColumnRenamed("node", "batch_id")
        with_component = salted_join(
            bids, components, ["batch_id"], "policy_id", "inner", hot_batch_ids
        )
        rejected_dfs.append(_beaten_in_order(with_component))
    return union_all(rejected_dfs)


def _find_rejected_by_first_batches(bids: DataFrame) -> DataFrame:
    """Return the batches that conflict with a batch that is first on all its keys."""
    batch_flags = bids.groupBy("batch_id").agg(
        F.expr("bool_and(batch_id = first) AS leads")
    )
    accepted = batch_flags.where("leads").selectExpr("batch_id AS first")
    rejected_bids = salted_join(
        bids.where("batch_id != first"),
        accepted,
        ["first"],
        "batch_id, policy_id",
        "left_semi",
    )
    return rejected_bids.select("batch_id").distinct()


def _filter_contested_keys(
    bids: DataFrame, hot_policy_ids: Mapping[int, int]
) -> DataFrame:
    """Keep bids whose key is in several batches, adding the key's ``first`` and ``last`` batch id."""
    batch_ranges = bids.groupBy("policy_id").agg(
        F.expr("min(batch_id) AS first"), F.expr("max(batch_id) AS last")
    )
    bids = bids.select("batch_id", "policy_id")
    return salted_join(
        bids,
        batch_ranges.where("first < last"),
        ["policy_id"],
        "batch_id",
        "inner",
        hot_policy_ids,
    )


def _beaten_in_order(bids: DataFrame) -> DataFrame:
    """Return the rejected batches by streaming each component once in ``batch_id`` order.

    To limit memory use, an accepted key is tracked only until its last bid has been processed.
    """

    def resolve_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_bids = (
            bid for chunk in record_batches for bid in zip(*chunk.to_pydict().values())
        )
        accepted_keys, rejected_ids = set(), []
        for batch_id, batch_bids in groupby(sorted_bids, itemgetter(0)):
            last_batch_by_key = {key: last for _, key, last in batch_bids}
            if accepted_keys.isdisjoint(last_batch_by_key):
                accepted_keys.update(last_batch_by_key)
            else:
                rejected_ids.append(batch_id)
            accepted_keys.difference_update(
                key for key, last in last_batch_by_key.items() if last == batch_id
            )
        yield pa.record_batch({"batch_id": pa.array(rejected_ids, pa.int64())})

    ordered = bids.repartition("component").sortWithinPartitions(
        "component", "batch_id"
    )
    return ordered.select("batch_id", "policy_id", "last").mapInArrow(
        resolve_partition, "batch_id bigint"
    )
