"""Helpers for running independent Spark actions concurrently and sizing shuffle partitions."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions,
# but the memory used by a sort or hash table scales with the row count.
ROWS_PER_TASK = 500_000


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently so that straggler tasks do not leave the cluster idle.

    The actions inherit the caller's job group. The first failure is raised after all have finished.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, count: int) -> int | None:
    """Return a partition count for ``count`` rows, or ``None`` if they fit in one task."""
    min_partitions = math.ceil(count / ROWS_PER_TASK)
    return (
        max(min_partitions, spark.sparkContext.defaultParallelism)
        if min_partitions > 1
        else None
    )


def repartition_by_row_count(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by a nearly unique key ahead of a join or aggregation on it.

    The number of partitions depends on the row count, so ``rows`` should be cheap to count.
    """
    num_partitions = estimate_partition_count(rows.sparkSession, rows.count())
    return (
        rows.repartition(
            max(num_partitions, get_shuffle_partitions(rows.sparkSession)), key
        )
        if num_partitions
        else rows
    )
