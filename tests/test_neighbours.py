"""Test that neighbours are computed from unnormalised ratings and that scoring tasks scale with candidate rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from reelrank import limits
from reelrank.operators.ratings import cooccurrence, neighbours
from reelrank.operators.ratings.neighbours import (
    nearest_neighbours,
    recommend_from_neighbours,
)
from reelrank.plans.neighbourhood import co_rated_movies, neighbour_recommendations
from tests.awkward_data import write_tables
from tests.support import assert_same_table, run_sql, spark_settings, get_reference_sql


@pytest.fixture
def ratings(spark):
    return spark.range(2000).selectExpr(
        "id DIV 10 AS user_id",
        "pmod(xxhash64(id), 40) AS movie_id",
        "double(1 + pmod(hash(id), 5)) AS rating",
    )


def test_task_count_scales_with_candidates_without_changing_recommendations(
    ratings, monkeypatch
):
    expected = recommend_from_neighbours(ratings).toArrow()

    monkeypatch.setattr(neighbours, "_MOST_LEADS_PER_TASK", 2000)
    actual = (
        recommend_from_neighbours(ratings)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )

    assert len(actual["task"].unique()) >= 10
    assert_same_table(actual.drop_columns("task"), expected)


@pytest.mark.parametrize("groups", [1, 3])
def test_ratings_are_shuffled_unnormalised_when_norms_fit_broadcast_limit(
    spark, ratings, monkeypatch, groups
):
    pack, max_weights = cooccurrence.pack, []

    def record_max_weight_and_pack(cells, values, tasks):
        max_weights.append(cells.agg(F.max("weight")).first()[0])
        return pack(cells, values, tasks)

    monkeypatch.setattr(cooccurrence, "pack", record_max_weight_and_pack)
    monkeypatch.setattr(
        cooccurrence.Grid, "of", lambda *_: cooccurrence.Grid(2, groups, 3, 500, True)
    )
    normalised_after_shuffle = nearest_neighbours(ratings).toArrow()

    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda _: pytest.fail("broadcast beyond the limit"),
    )
    with spark_settings(spark, {limits.BROADCAST_BYTES.key: 100}):
        normalised_before_shuffle = nearest_neighbours(ratings).toArrow()

    assert max_weights[0] == 5 and max_weights[1] < 1
    assert normalised_after_shuffle.num_rows == 40 * 10
    assert_same_table(normalised_after_shuffle, normalised_before_shuffle)


def test_movie_with_all_zero_ratings_raises_division_error(ratings):
    zeroed = ratings.withColumn("rating", expr("if(movie_id = 3, 0, rating)"))

    with pytest.raises(Exception, match="(?i)divide"):
        nearest_neighbours(zeroed).collect()


@pytest.mark.parametrize("query", [co_rated_movies, neighbour_recommendations])
def test_drops_null_rows_and_averages_duplicates(spark, tmp_path, query, any_limits):
    valid_rows = [
        (user, movie, 1 + user * movie % 5)
        for user in range(-2, 12)
        for movie in (-1, 2, 3, 2**40)
    ]
    valid_rows = [row for index, row in enumerate(valid_rows) if index % 5]
    # Synthetic invalid rows created for this test.
    invalid_rows = [
        (None, 2, 4),
        (1, None, 4),
        (1, 2, None),
        (1, 2, float("nan")),
        (1, 3, 9),
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=[
            *valid_rows,
            *valid_rows[:9],
            (1, 2, 1.7),
            (1, 99, 5),
            *invalid_rows * 5,
        ],
    )

    expected = run_sql(get_reference_sql(query), data_dir)

    assert expected.num_rows > 0
    assert_same_table(query(spark, data_dir).toArrow(), expected)
