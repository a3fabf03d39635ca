"""Ranks and running aggregates that avoid processing a large group in a single task.

The sort order within a group must have no ties. A ``Measured`` input is assumed to be materialized already.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from reelrank.operators.scale.sizes import Measured, Table, hot_key_threshold, store
from reelrank.sources.scratch import materialize

SortColumns = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortColumns, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark limits every input partition to ``k`` rows per group before the shuffle, as long as
    ``k`` is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_row_number(
    table: Table, name: str, order_by: SortColumns, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return with_running_sum(table, name, lit(1), order_by, group_by)


def with_running_sum(
    table: Table,
    name: str,
    value: Column,
    order_by: SortColumns,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of ``value`` per group, including the current row. ``value`` must not be null."""

    def add_offset(slice_sum: Column, offset: Column) -> Column:
        return slice_sum + coalesce(offset, lit(0))

    return _RunningAggregate(value, order_by, group_by, F.sum, add_offset).added_to(
        table, name
    )


def with_running_min(
    table: Table,
    name: str,
    value: Column,
    order_by: SortColumns,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the running minimum of ``value`` per group, including the current row and ignoring nulls."""
    return _RunningAggregate(value, order_by, group_by, F.min, least).added_to(
        table, name
    )


@dataclass(frozen=True, eq=False)
class _RunningAggregate:
    """A running aggregate. ``combine`` merges its value within a slice with the aggregate of preceding slices."""

    value: Column
    order_by: SortColumns
    group: Sequence[str]
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def added_to(self, table: Table, name: str) -> DataFrame:
        """Add the aggregate with a plain window, or in slices if any group is large. An ungrouped table is one group."""
        stored = table if isinstance(table, Measured) else store(table)
        df = stored.frame
        threshold = hot_key_threshold(stored.frame.sparkSession, stored.rows)
        if (
            stored.rows <= threshold
            or df.groupBy(*self.group)
            .count()
            .filter(col("count") > threshold)
            .isEmpty()
        ):
            return df.withColumn(name, self._so_far(*self.group))
        return self._in_slices(df, name)

    def _so_far(self, *partition_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*self.order_by)
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def _in_slices(self, df: DataFrame, name: str) -> DataFrame:
        """Aggregate within balanced range partitions (slices), then combine with each group's preceding slices."""
        # Range boundaries are sampled, so materialize the slice ids before anything depends on them.
        partitioned = df.repartitionByRange(*self.group, *self.order_by)
        sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
        join_key = struct("_slice", *self.group).alias("_owner")
        preceding_slices = (
            Window.partitionBy(*self.group)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Only a slice's first group can start in an earlier slice, so this yields at most one row per slice.
        prefix_aggregates = (
            sliced.groupBy("_slice", *self.group)
            .agg(self.aggregate(self.value).alias("_total"))
            .select(
                join_key,
                self.aggregate(col("_total")).over(preceding_slices).alias("_earlier"),
            )
            .filter(isnotnull("_earlier"))
        )
        local_aggregates = sliced.select(
            "*", join_key, self._so_far("_slice", *self.group).alias("_own")
        )
        return (
            local_aggregates.join(broadcast(prefix_aggregates), "_owner", "left")
            .withColumn(name, self.combine(col("_own"), col("_earlier")))
            .drop("_owner", "_slice", "_own", "_earlier")
        )
