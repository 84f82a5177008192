"""Ordered window functions for groups of any size.

A standard window sorts each group in a single task. Here, oversized groups are range-partitioned
into consecutive *slices*. Window functions run within each slice, and a one-row summary per slice
carries running totals and lag/lead values across slice boundaries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from samefolk.limits import BROADCAST_ROWS, TASK_ROWS
from samefolk.operators.skew import skew_join, find_hot_groups
from samefolk.sources.scratch import spill


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted ascending by ``order`` within each group.

    Rows that tie in ``order`` must be interchangeable for the caller.
    """

    ordinary: DataFrame
    sliced: DataFrame | None
    slices: int
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Find the oversized groups in ``df`` and range-partition them into slices."""
        max_rows = TASK_ROWS.of(df)
        hot_groups = find_hot_groups(df, keys, max_rows)
        if hot_groups is None:
            return cls(df, None, 0, keys, order)
        num_groups, num_rows = hot_groups.agg(count("*"), F.sum("size")).first()
        num_partitions = math.ceil(num_rows / max_rows)
        # The _serial tiebreaker lets a partition boundary split a run of equal rows. It and the
        # sampled boundaries are materialised, because a task retry could otherwise change them.
        hot_rows = df.join(hot_groups, list(keys), "semi")
        numbered = spill(hot_rows.withColumn("_serial", monotonically_increasing_id()))
        partitioned = numbered.repartitionByRange(
            num_partitions, *keys, *order, "_serial"
        )
        sliced = spill(partitioned.withColumn("_slice", spark_partition_id()))
        return cls(
            df.join(hot_groups, list(keys), "anti"),
            sliced,
            num_partitions + num_groups,
            keys,
            order,
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice", "_serial"))

    def filter(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``, preserving grouping and order."""
        sliced = None if self.sliced is None else self.sliced.filter(condition)
        return replace(self, ordinary=self.ordinary.filter(condition), sliced=sliced)

    def with_running_total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the cumulative sum of a non-null ``value`` within each group."""

        def running_sum(window: WindowSpec) -> Column:
            return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

        unsliced = self.ordinary.withColumn(name, running_sum(self._in_group()))
        if self.sliced is None:
            return replace(self, ordinary=unsliced)
        preceding_slices = self._over_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        sliced = self._with_carry(
            F.sum(value), F.sum("_summary").over(preceding_slices)
        )
        sliced = sliced.withColumn(
            name, running_sum(self._in_slice()) + coalesce("_carry", lit(0))
        )
        return replace(self, ordinary=unsliced, sliced=sliced.drop("_carry"))

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add ``value`` from the previous row in the group (lag); null for the first row."""
        return self._with_neighbour(name, value, 1)

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add ``value`` from the next row in the group (lead); null for the last row."""
        return self._with_neighbour(name, value, -1)

    def _with_neighbour(self, name: str, value: Column, lag: int) -> "OrderedGroups":
        unsliced = self.ordinary.withColumn(
            name, F.lag(value, lag).over(self._in_group())
        )
        if self.sliced is None:
            return replace(self, ordinary=unsliced)
        # Wrap in a struct to distinguish a null value from having no adjacent row in this slice.
        wrapped = struct(value.alias("value"))
        boundary_value = (max_by if lag > 0 else min_by)(
            wrapped, struct(*self.order, "_serial")
        )
        sliced = self._with_carry(
            boundary_value, F.lag("_summary", lag).over(self._over_slices())
        )
        neighbour = coalesce(F.lag(wrapped, lag).over(self._in_slice()), "_carry")
        sliced = sliced.withColumn(name, neighbour["value"])
        return replace(self, ordinary=unsliced, sliced=sliced.drop("_carry"))

    def _with_carry(self, summary: Column, carry: Column) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        summaries = self.sliced.groupBy(*slice_keys).agg(summary.alias("_summary"))
        carry_values = spill(summaries.select(*slice_keys, carry.alias("_carry")))
        if self.slices <= BROADCAST_ROWS.of(carry_values):
            carry_values = broadcast(carry_values)
        return skew_join(self.sliced, carry_values, slice_keys)

    def _in_group(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order, "_serial")

    def _over_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")
