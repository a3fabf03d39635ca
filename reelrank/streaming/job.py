"""Shared base for streaming jobs: output directory, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.scale.joins import filter_by_keys
from reelrank.operators.scale.sizes import Measured
from reelrank.sources.batch_table import UpsertTable
from reelrank.sources.scratch import scratch_scope


def read_rows_for_keys(table: UpsertTable, keys: Measured) -> DataFrame:
    """Read the rows whose first key column is in the materialized ``keys``, pruning all other partitions."""
    return table.read(
        lambda versions: filter_by_keys(versions, keys), around=keys.frame
    )


class StreamJob(ABC):
    """A streaming job that maintains output tables, stored in ``folder`` alongside its checkpoint.

    After a restart, Spark replays the unfinished micro-batch with the same id and rows. Tables skip
    batch ids they have already committed, which gives exactly-once semantics even if the job stopped
    between writes to two tables.
    """

    interval = "0 seconds"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a long-running query with the trigger interval ``every``, by default the job's ``interval``."""
        return self._start(streams, processingTime=every or self.interval)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, then stop and return the result."""
        self._start(streams, availableNow=True).awaitTermination()
        return self.result()

    def _start(self, streams: tuple[DataFrame, ...], **trigger) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch_df, batch_id)

        return (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )
