"""Tests that skew handling spreads hot keys across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, when

from reelrank import limits
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.ranking import (
    with_row_number,
    with_running_min,
    with_running_sum,
)
from reelrank.operators.scale.sizes import measure_tables, store
from tests.support import collect_sorted_rows, spark_settings


@pytest.fixture
def facts(spark):
    """Return 900 skewed rows: a third with key 0, a third with a null key, and the rest spread over many keys."""
    return spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id DIV 6 END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 150, 2).selectExpr(
        "id AS key", "concat('value ', id) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(facts, table, how, any_limits):
    assert collect_sorted_rows(
        lookup_join(facts, table, "key", how)
    ) == collect_sorted_rows(facts.join(table, "key", how))


def test_salted_join_splits_hot_keys_across_partitions(
    spark, facts, table, tiny_limits
):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": 16}):
        rows_per_partition = (
            lookup_join(facts, table, "key", "left")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )

    assert max(row["count"] for row in rows_per_partition) < 200


def test_salted_join_splits_duplicate_rows_across_partitions(spark, table, tiny_limits):
    duplicates_df = spark.range(0, 900, numPartitions=30).selectExpr("id - id AS key")

    with spark_settings(spark, {"spark.sql.shuffle.partitions": 16}):
        rows_per_partition = (
            lookup_join(duplicates_df, table, "key")
            .groupBy(spark_partition_id())
            .count()
            .toPandas()["count"]
        )

    assert rows_per_partition.sum() == 900 and rows_per_partition.max() < 300


def test_hot_keys_are_detected_by_sampling(spark, table, tiny_limits):
    skewed_df = spark.range(600_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")

    with spark_settings(
        spark, {limits.GROUP_ROWS.key: 5000, "spark.sql.shuffle.partitions": 16}
    ):
        rows_per_partition = (
            lookup_join(skewed_df, table, "key", "left")
            .groupBy(spark_partition_id())
            .count()
            .toPandas()["count"]
        )

    assert (
        rows_per_partition.sum() == 600_000
        and rows_per_partition.max() < 2 * rows_per_partition.mean()
    )


def test_broadcast_size_estimate_includes_strings_and_arrays(spark):
    narrow_df = spark.range(10)
    wide_df = narrow_df.selectExpr(
        "repeat('é', 500) AS text",
        "array_repeat(named_struct('v', array(1D, 2D)), 100) AS lists",
    )

    with spark_settings(spark, {limits.BROADCAST_BYTES.key: 1000}):
        dfs = narrow_df, wide_df, wide_df.limit(0)
        sizes = [
            (size.rows, size.bytes, size.fits_broadcast)
            for size in measure_tables(*dfs, *map(store, dfs))
        ]

    assert (
        sizes
        == [(10, 80, True), (10, 10 * (8 + 1000 + 8 + 100 * 24), False), (0, 0, True)]
        * 2
    )


@pytest.mark.parametrize("group", [[], ["key"]], ids=["whole table", "per key"])
def test_row_number_and_running_aggregates_match_window_functions(
    facts, group, any_limits
):
    order_by = [desc("id")]
    nullable_value = when(col("id") % 7 == 0, col("id") * 37 % 101)
    window = Window.partitionBy(*group).orderBy(*order_by)

    for actual_df, expected_expr in (
        (with_row_number(facts, "x", order_by, group), row_number()),
        (with_running_sum(facts, "x", col("id"), order_by, group), F.sum("id")),
        (
            with_running_min(facts, "x", nullable_value, order_by, group),
            F.min(nullable_value),
        ),
    ):
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            facts.withColumn("x", expected_expr.over(window))
        )
