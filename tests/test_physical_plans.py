"""Tests for the physical plan properties that the operators rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id
from reelrank.jobs.recommend import Recommender
from reelrank.model import USER
from reelrank.operators.parsing.catalogue import joined_titles
from reelrank.operators.ratings.log import aggregate_rating_cells, valid_ratings
from reelrank.operators.scale.ranking import top_per_group
from reelrank.operators.scoring.top_k import top_movies
from reelrank.operators.training.least_squares import Objective, solve_side
from reelrank.plans import files, rating_log
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import Tables
from tests.support import spark_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_validity_filter_is_pushed_down_and_columns_are_pruned(
    spark, small_dir, plan_of
):
    plan = plan_of(rating_log.rating_bursts(spark, small_dir))

    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "GreaterThanOrEqual(rating,1.0)" in pushed_filters
        and "IsNotNull(rated_at)" in pushed_filters
    )
    assert "received_at" not in plan


def test_parsing_evaluates_each_regex_once_in_jvm_without_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(files.parse_ratings_strict(spark, small_dir).filter("status = 'ok'"))

    assert plan.count("RLIKE") == 3
    assert not re.search("Exchange|Python|Arrow", plan)


def test_merged_table_is_read_in_single_scan_without_join(
    spark, small_dir, tmp_path, plan_of
):
    merged_df = rating_log.merge_rating_files(spark, small_dir, str(tmp_path))

    plan_nodes = re.findall(
        r"^\(\d+\) (Scan|Exchange|\w+Join|Sort)", plan_of(merged_df), re.M
    )
    assert plan_nodes == ["Scan", "Exchange", "Sort"]
    assert all("/merged_ratings/" in file for file in merged_df.inputFiles())


def test_top_per_group_applies_partial_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        top_per_group(
            spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
        )
    )
    assert re.search(r"\) WindowGroupLimit\n.*\n.*Partial\n\n\(\d+\) Exchange", plan)


def test_solving_user_factors_with_few_movies_shuffles_once(spark, small_dir, plan_of):
    tables = Tables(spark, small_dir)
    cells_df = materialize(aggregate_rating_cells(valid_ratings(tables["ratings"])))

    assert (
        plan_of(
            solve_side(cells_df, USER, tables["movie_factors"], Objective(5, 0.1))
        ).count(") Exchange")
        == 1
    )


def test_scoring_keeps_full_parallelism_after_joining_rated_pairs(spark):
    parallelism = spark.sparkContext.defaultParallelism
    users_df, movies_df = (
        spark.range(n).selectExpr("id", "array(double(id)) AS features")
        for n in (1000 * parallelism, 2000)
    )

    with spark_settings(spark, {"spark.sql.shuffle.partitions": parallelism}):
        recommendations_df = top_movies(
            users_df,
            movies_df,
            1,
            skip=movies_df.selectExpr("id AS user_id", "id AS movie_id"),
        )
        partition_ids = {
            partition_id
            for partition_id, _ in recommendations_df.select(
                spark_partition_id(), "user_id"
            ).collect()
        }

    assert len(partition_ids) == parallelism


def test_single_id_filter_is_pushed_down_to_factor_scan(spark, small_dir, plan_of):
    tables = Tables(spark, small_dir)
    recommender = Recommender(tables.model(), joined_titles(tables["movie_lines"]))

    assert re.search(
        r"PushedFilters: .*EqualTo\(id,100\)", plan_of(recommender.movies_for(100))
    )


def test_rated_pairs_are_aggregated_only_for_scored_users(spark, small_dir, plan_of):
    tables = Tables(spark, small_dir)

    recommendations_df = top_movies(
        tables["user_factors"].filter("id < 9"),
        tables["movie_factors"],
        skip=tables["ratings"],
    )

    plan_before_aggregation = plan_of(recommendations_df).split("partial_collect_set")[
        0
    ]
    assert re.search(
        r"Left keys \[1\]: \[user_id.*\n.*\nJoin type: LeftSemi",
        plan_before_aggregation,
    )
