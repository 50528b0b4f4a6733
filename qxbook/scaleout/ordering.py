"""Distributed row numbering and running aggregates over ordered data of any size.

A plain window sorts each group in one task. Here the rows are range-partitioned into slices, so a
large group can span several, and each slice only needs partial aggregates from the other slices.
Those aggregates have a row or two per slice, regardless of data size, and are broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qxbook.scaleout.parallel import estimate_partition_count, get_shuffle_partitions
from qxbook.scaleout.scratch import checkpointed

# Spark pads part file numbers to five digits; beyond that, files no longer sort in slice order.
MAX_SLICES = 100_000

_SLICE, _PLACE = "_slice", "_place"

# The lower 33 bits of monotonically_increasing_id hold the 0-based row offset within a partition.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, row_count: int = 0
) -> DataFrame:
    """Add ``output_col``, a consecutive 1-based row number under the total order ``order_by``.

    The result is sorted in that order across and within partitions. If ``row_count`` is given, the
    number of partitions scales with it so that partition size does not grow.
    """
    sliced = _assign_range_slices(df, order_by, row_count)
    preceding_window = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    slice_counts = sliced.groupBy(_SLICE).count().coalesce(1)
    offsets = slice_counts.select(
        _SLICE, F.sum("count").over(preceding_window).alias("_offset")
    )
    return (
        sliced.join(F.broadcast(offsets), _SLICE)
        .withColumn(output_col, F.expr(f"coalesce(_offset, 0) + {_PLACE} + 1"))
        .drop(_SLICE, _PLACE, "_offset")
    )


@dataclass(frozen=True)
class RunningTotal:
    """Sum of a SQL expression over a group's preceding rows (following if ``ahead``); 0 if none."""

    value: str
    ahead: bool = False

    def of_slice(self) -> Column:
        """Return the partial sum for one slice of a group."""
        return F.expr(f"sum({self.value})")

    def along(
        self, partition_by: Sequence[str], order_by: str, carry_in: Column
    ) -> Column:
        """Return the running sum within a window partition, plus ``carry_in``."""
        # Spark recomputes an unbounded following frame for every row, so reverse the order instead.
        window = Window.partitionBy(*partition_by).orderBy(
            F.desc(order_by) if self.ahead else order_by
        )
        local_sum = self.of_slice().over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(local_sum) + F.zeroifnull(carry_in)


@dataclass(frozen=True)
class NearestValue:
    """Previous non-null value of a SQL expression within a group (next if ``ahead``)."""

    value: str
    ahead: bool = False

    def of_slice(self) -> Column:
        """Return the last non-null value in one slice of a group (first if ``ahead``)."""
        non_null_offset = f"IF({self.value} IS NULL, NULL, {_PLACE})"
        return F.expr(
            f"{'min_by' if self.ahead else 'max_by'}({self.value}, {non_null_offset})"
        )

    def along(
        self, partition_by: Sequence[str], order_by: str, carry_in: Column
    ) -> Column:
        """Return the nearest value within a window partition, falling back to ``carry_in``."""
        window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}"
        local_value = f"{'lead' if self.ahead else 'lag'}({self.value}) IGNORE NULLS OVER ({window})"
        return F.coalesce(F.expr(local_value), carry_in)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within their groups, where one group may span any number of slices.

    ``spanning`` holds a copy of the rows of the few groups that touch a slice boundary. Only those
    groups need partial aggregates carried between slices.
    """

    sliced: DataFrame
    spanning: DataFrame
    group: Sequence[str]
    is_dealt: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Sort the rows. ``group_by`` must be non-null and ``order_by`` unique within a group."""
        sliced = _assign_range_slices(df, [*group_by, *order_by])
        boundary_groups = F.broadcast(
            sliced.where(f"{_PLACE} = 0 AND {_SLICE} > 0").select(*group_by)
        )
        return cls(
            sliced, sliced.join(boundary_groups, list(group_by), "left_semi"), group_by
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with any added columns, without the internal slice columns."""
        return self.sliced.drop(_SLICE, _PLACE)

    def where(self, condition: str) -> "OrderedGroups":
        """Filter the rows without re-sorting them."""
        return self._transform(lambda df: df.where(condition))

    def with_running(
        self, **aggregates: RunningTotal | NearestValue
    ) -> "OrderedGroups":
        """Add a column for each running aggregate."""
        slice_keys = [_SLICE, *self.group]
        partial_aggs = []
        carry_cols = {}
        running_cols = {}
        for name, aggregate in aggregates.items():
            partial_aggs.append(aggregate.of_slice().alias(name))
            carry_in = replace(aggregate, value=name).along(
                self.group, _SLICE, F.lit(None)
            )
            carry_cols[name] = carry_in.alias(f"_carried_{name}")
            running_cols[name] = aggregate.along(
                slice_keys, _PLACE, F.col(f"_carried_{name}")
            )
        partials_df = self.spanning.groupBy(*slice_keys).agg(*partial_aggs)
        carry_df = partials_df.select(*slice_keys, *carry_cols.values())
        return self._dealt()._transform(
            lambda df: df.join(F.broadcast(carry_df), slice_keys, "left")
            .withColumns(running_cols)
            .select(*df.columns, *running_cols)
        )

    def _dealt(self) -> "OrderedGroups":
        """Repartition to one slice per task; a window's hash shuffle would put several in one."""
        if self.is_dealt:
            return self
        num_slices = max(self.sliced.rdd.getNumPartitions(), 1)
        repartitioned = self._transform(
            lambda df: df.repartitionById(num_slices, _SLICE)
        )
        return replace(repartitioned, is_dealt=True)

    def _transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        return replace(self, sliced=func(self.sliced), spanning=func(self.spanning))


def _assign_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], row_count: int = 0
) -> DataFrame:
    if num_partitions := estimate_partition_count(df.sparkSession, row_count):
        partitioned_df = df.repartitionByRange(
            min(num_partitions, MAX_SLICES), *order_by
        )
    elif get_shuffle_partitions(df.sparkSession) > MAX_SLICES:
        partitioned_df = df.repartitionByRange(MAX_SLICES, *order_by)
    else:
        partitioned_df = df.repartitionByRange(*order_by)
    indexed_df = partitioned_df.sortWithinPartitions(*order_by).selectExpr(
        "*",
        f"spark_partition_id() AS {_SLICE}",
        f"monotonically_increasing_id() & {_ROW_OFFSET_MASK} AS {_PLACE}",
    )
    # Range bounds are sampled, so checkpoint to ensure that every consumer sees the same slices.
    return checkpointed(indexed_df)
