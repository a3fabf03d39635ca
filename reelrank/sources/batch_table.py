"""Parquet tables written incrementally in numbered batches.

Each batch is an immutable ``batch=<n>`` directory that is committed atomically. Writing an existing
batch id is a no-op, so writes are idempotent and a job or stream can safely restart. A table
supports one writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    isnull,
    lead,
    lit,
    pmod,
    row_number,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, StructType

from reelrank.limits import TABLE_BUCKETS
from reelrank.sources.files import (
    exists,
    list_names,
    read_text_file,
    staged,
    write_note,
)

# Number of consecutive days that share a partition, so a batch's date range spans only one or two.
_DAYS_TOGETHER = 28

# Each batch compacts at most one in this many partitions.
_TIDYING_TURNS = 8


class BatchTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return sorted(
            int(name.removeprefix("batch="))
            for name in list_names(self.spark, self.path)
        )

    def has(self, batch: int) -> bool:
        """Return whether a batch has been committed."""
        return exists(self.spark, self._folder(batch))

    def append(self, rows: DataFrame, batch: int) -> None:
        """Write the table's columns from ``rows`` as a batch, unless that batch id already exists."""
        if not self.has(batch):
            with staged(self.spark, self._folder(batch)) as staging_path:
                rows.select(self.columns).write.parquet(staging_path)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that excludes batches committed later."""
        return self.read_batches(self.batches()).select(self.columns)

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch id in the ``batch`` column."""
        schema = f"{self.schema}, batch bigint"
        if not batches:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batches))

    def stream(self) -> DataFrame:
        """Read all existing and future batches as a stream."""
        return self.spark.readStream.schema(self.schema).parquet(f"{self.path}/batch=*")

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"


class UpsertTable:
    """A merge-on-read table with one row per key: the version with the highest ``latest_by`` values.

    Rows are hash-partitioned on the first key column and sorted by key. An upsert writes only its own rows,
    and readers can prune partitions by key. Once a partition spans ``tidy_after`` batches, a later batch
    compacts it. Each batch compacts only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        latest_by: Sequence[str] = ("written_in",),
        tidy_after: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.latest_by = list(latest_by)
        self.tidy_after = tidy_after
        self._schema = StructType.fromDDL(f"{schema}, written_in bigint")
        self.columns = self._schema.fieldNames()[:-1]
        self._folders = BatchTable(spark, path, schema)

    def batches(self) -> list[int]:
        """Return the batch ids of the committed upserts in ascending order."""
        return self._folders.batches()

    def has(self, batch: int) -> bool:
        """Return whether an upsert has been committed."""
        return self._folders.has(batch)

    def upsert(self, rows: DataFrame, batch: int | None = None) -> int:
        """Upsert rows, at most one per key, as the given batch (by default the next one) and return its id."""
        if batch is None:
            batch = max(self.batches(), default=-1) + 1
        if self.has(batch):
            return batch
        layout = self._layout()
        fragmented = [
            part
            for part, batches in enumerate(layout)
            if len(batches) >= self.tidy_after
        ]
        to_compact = sorted(fragmented, key=lambda part: -len(layout[part]))[
            : max(1, len(layout) // _TIDYING_TURNS)
        ]
        part = self._partition(len(layout))
        rows = rows.select(*self.columns, lit(batch).alias("written_in")).to(
            self._schema
        )
        if to_compact:
            compacted = self._latest(
                rows.filter(part.isin(to_compact)).union(
                    self._versions(layout, to_compact)
                )
            )
            rows = rows.filter(~part.isin(to_compact)).union(compacted)
        with staged(self.spark, f"{self.path}/batch={batch}") as staging_path:
            sorted_df = (
                rows.withColumn("part", part)
                .hint("rebalance", "part")
                .sortWithinPartitions("part", *self.key)
            )
            sorted_df.write.partitionBy("part").parquet(staging_path)
            for name in list_names(self.spark, staging_path):
                part_id = int(name.removeprefix("part="))
                layout[part_id] = (
                    [batch] if part_id in to_compact else [*layout[part_id], batch]
                )
            write_note(self.spark, f"{staging_path}/_layout.json", json.dumps(layout))
        return batch

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        around: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row for each key. ``key_filter`` filters the table by key before any shuffle.

        If ``around`` provides values of the first key column, only their partitions are scanned.
        """
        layout = self._layout()
        parts = range(len(layout))
        if around is not None and any(layout):
            parts = [
                part
                for (part,) in around.select(self._partition(len(layout)))
                .distinct()
                .collect()
            ]
        versions = self._versions(layout, parts)
        if key_filter and any(layout):
            versions = key_filter(versions)
        if any(len(layout[part]) > 1 for part in parts):
            versions = self._latest(versions)
        return versions.select(self.columns)

    def read_with_actions(self, batch: int | None) -> DataFrame:
        """Read the table as of a batch, with that batch's ``action`` per row: ``inserted``, ``updated`` or ``kept``.

        If ``batch`` is None, return the current rows, all marked ``kept``.
        """
        if batch is None:
            return self.read().withColumn("action", lit("kept"))
        # Compaction drops superseded versions, so include the previous layout, which still references them.
        layouts = zip_longest(
            self._layout(batch - 1), self._layout(batch), fillvalue=[]
        )
        layout = [sorted({*before, *after}) for before, after in layouts]
        is_first = isnull(lead("written_in").over(self._newest_first()))
        action = (
            when(col("written_in") != batch, "kept")
            .when(is_first, "inserted")
            .otherwise("updated")
        )
        versions = self._versions(layout, range(len(layout))).withColumn(
            "action", action
        )
        return self._latest(versions).select(*self.columns, "action")

    def changed_in(self, batch: int) -> DataFrame:
        """Return the rows upserted by a batch."""
        rows = self.spark.read.schema(self._schema).parquet(
            f"{self.path}/batch={batch}"
        )
        return rows.filter(col("written_in") == batch).select(self.columns)

    def _layout(self, as_of: int | None = None) -> list[list[int]]:
        """Return the batch ids holding each partition's rows, as of the given batch (by default the latest)."""
        if batches := [
            batch for batch in self.batches() if as_of is None or batch <= as_of
        ]:
            return json.loads(
                read_text_file(
                    self.spark, f"{self.path}/batch={batches[-1]}/_layout.json"
                )
            )
        return [[] for _ in range(TABLE_BUCKETS.of(self.spark))]

    def _partition(self, buckets: int) -> Column:
        field = self._schema[self.key[0]]
        value = col(field.name).cast(field.dataType)
        if isinstance(field.dataType, DateType):
            return pmod(floor(unix_date(value) / _DAYS_TOGETHER), lit(buckets))
        return pmod(xxhash64(value), lit(buckets))

    def _versions(self, layout: list[list[int]], parts: Iterable[int]) -> DataFrame:
        if paths := [
            f"{self.path}/batch={batch}/part={part}"
            for part in parts
            for batch in layout[part]
        ]:
            return self.spark.read.schema(self._schema).parquet(*paths)
        return self.spark.createDataFrame([], self._schema).limit(0)

    def _newest_first(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(*map(desc, self.latest_by))

    def _latest(self, versions: DataFrame) -> DataFrame:
        return (
            versions.withColumn("_age", row_number().over(self._newest_first()))
            .filter("_age = 1")
            .drop("_age")
        )
