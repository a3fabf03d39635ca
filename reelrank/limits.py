"""Size thresholds at which operators switch execution strategy.

Each limit is a Spark configuration property, so it can be tuned per cluster with ``--conf``. Limits only
affect how a result is computed; they never drop rows.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A Spark configuration key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured payload size of a table that is broadcast to the executors.
BROADCAST_BYTES = Limit("spark.reelrank.broadcastBytes", 32 * 1024 * 1024)

# Maximum rows per key in a single task. Skewed keys above this limit are split.
GROUP_ROWS = Limit("spark.reelrank.groupRows", 1_000_000)

# Number of ratings that a task holds in memory as a block of the rating matrix.
BLOCK_ROWS = Limit("spark.reelrank.blockRows", 5_000_000)

# Number of user or movie vectors that a task holds in memory as a tile of the score matrix.
TILE_VECTORS = Limit("spark.reelrank.tileVectors", 250_000)

# Number of partitions in a table maintained by a stream or job. Fixed when the table is created.
TABLE_BUCKETS = Limit("spark.reelrank.tableBuckets", 8)
