"""Test that co-occurrences match a dense matrix product under any partitioning, with bounded aggregation fan-in."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from reelrank import limits
from reelrank.operators.ratings import cooccurrence
from reelrank.operators.ratings.cooccurrence import Grid, compute_cooccurrences
from tests.support import spark_settings

# 60 users by 20 movies. The first user rated every movie, and every user rated the first movie.
WEIGHTS = np.random.default_rng(0).integers(-3, 4, (60, 20)).clip(0).astype(float)
WEIGHTS[0], WEIGHTS[:, 0] = 1, 2


def assert_all_pairs(spark):
    users, movies = WEIGHTS.nonzero()
    rows = pd.DataFrame(
        {"user_id": users, "movie_id": movies, "weight": WEIGHTS[users, movies]}
    )
    cells = spark.createDataFrame(rows)

    pairs = compute_cooccurrences(
        cells, len(users), 20, lambda candidates: np.arange(len(candidates.ids))
    ).toPandas()

    rated = (WEIGHTS > 0).astype(int)
    assert len(pairs) == len(pairs.drop_duplicates(["movie_id", "other_id"])) == 20 * 19
    assert list(pairs.n_common) == list(
        (rated.T @ rated)[pairs.movie_id, pairs.other_id]
    )
    assert list(pairs["product"]) == list(
        (WEIGHTS.T @ WEIGHTS)[pairs.movie_id, pairs.other_id]
    )


def test_more_shards_do_not_increase_partial_row_count(spark):
    grids = [
        Grid.of(spark, n_cells, n_movies=5000) for n_cells in (10**7, 10**9, 10**12)
    ]
    assert grids[0].shards < grids[1].shards < grids[2].shards
    assert [grid.parts for grid in grids[1:]] == [100, 100_000]
    assert grids[0].parts == math.ceil(
        spark.sparkContext.defaultParallelism / grids[0].stripes
    )

    with spark_settings(spark, {limits.BLOCK_ROWS.key: 60}):
        finer_grid = Grid.of(spark, 10**9, n_movies=5000)
        assert (
            finer_grid.shards > grids[1].shards and finer_grid.parts == grids[1].parts
        )
        assert_all_pairs(spark)


@pytest.mark.parametrize(
    "grid",
    [Grid(2, 4, 8, 60, True), Grid(1, 1, 3, 200, False)],
    ids=["groups", "overflow"],
)
def test_tree_aggregation_respects_fan_in_limit(spark, monkeypatch, grid):
    def reduce_at_most_two(add, rows):
        first, *rest = rows
        assert len(rest) < 2
        return add(first, *rest) if rest else first

    monkeypatch.setattr(Grid, "of", lambda *_: grid)
    monkeypatch.setattr(cooccurrence, "_FAN_IN", 2)
    monkeypatch.setattr(cooccurrence, "_MOST_ENTRIES", 50)
    monkeypatch.setattr(cooccurrence, "reduce", reduce_at_most_two)
    assert_all_pairs(spark)


def test_runs_one_task_per_stripe_without_extra_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(Grid, "of", lambda *_: Grid(4, 1, 3, 200, True))
    cells = spark.range(400).selectExpr(
        "id DIV 20 AS user_id", "id % 20 AS movie_id", "1D AS weight"
    )

    pairs = compute_cooccurrences(
        cells, 400, 20, lambda candidates: np.arange(len(candidates.ids))
    )

    pairs.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert (
        list(pairs.groupBy(spark_partition_id()).count().toPandas()["count"])
        == [5 * 19] * 4
    )
    assert_all_pairs(spark)


def test_large_input_is_split_across_tasks(spark, monkeypatch):
    unpack = cooccurrence.unpack
    cell_limit = np.count_nonzero(WEIGHTS) // 2

    def unpack_with_size_check(batches):
        blocks = list(unpack(batches))
        assert sum(len(block.users) for block in blocks) < cell_limit
        return blocks

    monkeypatch.setattr(cooccurrence, "_MOST_CELLS_PER_GROUP", 100)
    monkeypatch.setattr(cooccurrence, "unpack", unpack_with_size_check)
    assert_all_pairs(spark)
