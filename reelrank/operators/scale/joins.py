"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from reelrank.limits import GROUP_ROWS
from reelrank.operators.scale.sizes import Measured, Table, measure_tables

# With more keys than this, a pushed-down filter reads most pages of a file anyway.
_MAX_FILTER_KEYS = 200

# Maximum number of keys to salt. Any other key has under 1/10,000 of the rows and is joined unsalted.
_MAX_HOT_KEYS = 10_000

# Hot keys are detected from a sample that is expected to contain at least this many rows of each.
_SAMPLES_PER_HOT_KEY = 100

# Salt buckets are assigned to tasks by hash, so the load only balances if each task gets several small ones.
_SALTS_PER_TASK = 16


def lookup_join(
    facts: DataFrame, lookup_table: Table, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table with a lookup table that has one row, or a few, per join key.

    The lookup table is broadcast if its measured size allows. Otherwise both sides are shuffled, and hot
    keys in the fact table are salted. Measuring evaluates the lookup table, so ``store`` it first if it
    is expensive to compute. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    (lookup_table,) = measure_tables(lookup_table)
    if lookup_table.fits_broadcast:
        return facts.join(broadcast(lookup_table.frame), join_keys, how)
    return SaltedJoin(facts, join_keys).join(lookup_table.frame, how)


def filter_by_keys(table: DataFrame, keys: Measured) -> DataFrame:
    """Filter a materialized table by ``keys``, a materialized single-column table of distinct values.

    A small key set becomes a predicate pushed down to the scan, so files sorted by the key are mostly skipped.
    """
    (key,) = keys.frame.columns
    if keys.rows > _MAX_FILTER_KEYS:
        return lookup_join(table, keys, key, "semi").select(table.columns)
    return table.filter(col(key).isin([value for (value,) in keys.frame.collect()]))


def lookup_join_for_user_agg(
    cells: DataFrame, movies: Table, n_partitions: int | None = None
) -> DataFrame:
    """Run a ``lookup_join`` on ``movie_id`` for cells (one per user and movie) that will be aggregated by user.

    No user has more matching cells than ``movies`` has rows. If it is small, the cells can therefore be safely
    repartitioned by user before the join widens them, and the aggregation needs no further shuffle.
    Spark sizes those partitions from the cells alone, so pass ``n_partitions`` if the join fans out.
    """
    (movies,) = measure_tables(movies)
    if movies.fits_broadcast:
        cells = lookup_join(cells, movies, "movie_id", "semi")
        cells = (
            cells.repartition(n_partitions, "user_id")
            if n_partitions
            else cells.repartition("user_id")
        )
    return lookup_join(cells, movies, "movie_id")


class SaltedJoin:
    """A shuffle join that salts a fact table's hot keys. They are detected once, so it can be reused in a loop.

    A row's salt is a hash of its values plus its partition id, not a random number. This keeps task
    retries deterministic while still spreading out duplicate rows from different partitions.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]):
        self.facts = facts
        self.keys = list(keys)
        self._hot_keys = self._find_hot_keys()

    def join(self, lookup_table: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts with a lookup table, replicating its hot-key rows once per salt."""
        if self._hot_keys is None:
            return self.facts.join(lookup_table.hint("merge"), self.keys, how)
        row_salt = pmod(
            F.hash(*self.facts.columns).cast("bigint") + spark_partition_id(),
            col("_salts"),
        )
        exploded_salts = explode(sequence(lit(0), col("_salts") - 1))
        facts = self._with_salts(self.facts).select(
            *self.facts.columns, row_salt.alias("_salt")
        )
        lookup_table = self._with_salts(lookup_table).select(
            *lookup_table.columns, exploded_salts.alias("_salt")
        )
        return facts.join(lookup_table.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def _find_hot_keys(self) -> DataFrame | None:
        spark = self.facts.sparkSession
        rows_per_salt = GROUP_ROWS.of(spark) / _SALTS_PER_TASK
        max_salts = (
            int(spark.conf.get("spark.sql.shuffle.partitions")) * _SALTS_PER_TASK
        )
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / rows_per_salt)
        n_salts = least(
            ceil(count("*") / (fraction * rows_per_salt)), lit(max_salts)
        ).alias("_salts")
        sample = self.facts.select(xxhash64(*self.keys).alias("_key")).sample(
            fraction, seed=0
        )
        hot_keys = sample.groupBy("_key").agg(n_salts).filter("_salts > 1")
        top_hot_keys = hot_keys.orderBy(desc("_salts")).limit(_MAX_HOT_KEYS).toArrow()
        return spark.createDataFrame(top_hot_keys) if top_hot_keys.num_rows else None

    def _with_salts(self, df: DataFrame) -> DataFrame:
        # Match keys by hash so that null, often the most skewed key, is salted too.
        hashed = df.withColumn("_key", xxhash64(*self.keys))
        return hashed.join(broadcast(self._hot_keys), "_key", "left").fillna(
            {"_salts": 1}
        )
