"""Table size measurements that operators use to choose a join strategy and a task count.

Spark's own estimates are based on compressed file sizes and ignore fan-out within a task, so they are
unreliable for sizing a broadcast. These sizes are computed from the actual rows.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from reelrank.limits import BROADCAST_BYTES, GROUP_ROWS
from reelrank.sources.scratch import materialize

# A key with more than this fraction of a table's rows causes a straggler task, unless its row count is small.
_HOT_KEY_FRACTION = 1 / 8
_MIN_HOT_KEY_ROWS = 50_000


@dataclass(frozen=True)
class Measured:
    """A DataFrame with its row count and uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.bytes <= BROADCAST_BYTES.of(self.frame.sparkSession)

    def ids(self, name: str) -> "Measured":
        """Select a single numeric column, sized at eight bytes per row."""
        return Measured(self.frame.select(name), self.rows, 8 * self.rows)

    def renamed(self, **new_names: str) -> "Measured":
        """Return a copy with columns renamed, given as ``old="new"``."""
        return replace(self, frame=self.frame.withColumnsRenamed(new_names))


# Operators that need a size accept either type, and measure a plain DataFrame themselves.
Table = DataFrame | Measured


def store(frame: DataFrame) -> Measured:
    """Materialize a DataFrame and measure it during the write, which saves a pass."""
    observation = Observation()
    stored = materialize(frame.observe(observation, *_size_aggregates(frame)))
    return Measured(stored, **observation.get)


def measure_tables(*tables: Table) -> list[Measured]:
    """Measure the tables that aren't measured yet, all in one job. This evaluates them."""
    size_queries = [
        table.select(lit(index), *_size_aggregates(table))
        for index, table in enumerate(tables)
        if not isinstance(table, Measured)
    ]
    measured = list(tables)
    if size_queries:
        for index, n_rows, n_bytes in reduce(DataFrame.union, size_queries).collect():
            measured[index] = Measured(tables[index], n_rows, n_bytes)
    return measured


def task_count(
    spark: SparkSession, total_work: int, min_per_task: int, max_per_task: int
) -> int:
    """Return enough tasks to stay within ``max_per_task``, filling whole waves of cores as ``min_per_task`` allows."""
    cores = spark.sparkContext.defaultParallelism
    min_tasks = max(1, math.ceil(total_work / max_per_task))
    return max(
        min_tasks, min(math.ceil(min_tasks / cores) * cores, total_work // min_per_task)
    )


def hot_key_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is considered hot and must be split across tasks."""
    return min(
        GROUP_ROWS.of(spark),
        max(_MIN_HOT_KEY_ROWS, int(total_rows * _HOT_KEY_FRACTION)),
    )


def _size_aggregates(frame: DataFrame) -> list[Column]:
    return [
        expr("count(*) AS rows"),
        expr(f"coalesce(sum({_row_bytes_sql(frame.schema)}), 0) AS bytes"),
    ]


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    return " + ".join(
        _value_bytes_sql(f"{prefix}`{field.name}`", field.dataType) for field in schema
    )


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's size: eight bytes, plus any string, binary or array contents."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return _row_bytes_sql(data_type, f"{value}.")
    if isinstance(data_type, ArrayType):
        element_sql = _value_bytes_sql("element", data_type.elementType)
        if "element" in element_sql:
            return f"8L + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_sql}), 0)"
        return f"8L + greatest(size({value}), 0) * ({element_sql})"
    return "8L"
