"""Multi-step aggregations with bounded task sizes, regardless of table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank.limits import GROUP_ROWS
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.sizes import hot_key_threshold, store, task_count

_MIN_ROWS_PER_TASK = 50_000


def aggregate_by_key(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(df)`` with skew handling. Every aggregation must have ``key`` among its grouping columns.

    Grouping by nearly unique columns makes a task hold its whole input, and Spark sizes tasks by compressed bytes.
    So the input is first repartitioned by key, sized by row count, and no later step shuffles it again. Hot keys skip
    this, so partial aggregation collapses their duplicates and the rest is spread out. Reads ``df`` several times.
    """
    spark, n_rows = df.sparkSession, df.count()
    n_partitions = task_count(spark, n_rows, _MIN_ROWS_PER_TASK, GROUP_ROWS.of(spark))
    hot_keys = store(
        df.groupBy(key)
        .count()
        .filter(col("count") > hot_key_threshold(spark, n_rows))
        .select(key)
    )
    if not hot_keys.rows:
        return aggregate(df.repartition(n_partitions, key))
    unskewed = lookup_join(df, hot_keys, key, "anti").repartition(n_partitions, key)
    return aggregate(unskewed).unionByName(
        aggregate(lookup_join(df, hot_keys, key, "semi"))
    )
