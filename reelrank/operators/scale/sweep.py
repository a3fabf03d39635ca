"""Process the user-by-movie score matrix blockwise, without materializing a row per cell.

A kernel receives a subset of users and movies and reduces their submatrix inside the task.
If the movies can be broadcast, each submatrix spans all of them. Otherwise both sides are hash-partitioned
into blocks, and each pair of blocks (a tile) is processed by one task.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelrank.limits import TILE_VECTORS
from reelrank.operators.scale.arrays import column, flatten_lists
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.sizes import Table, measure_tables, task_count

# Takes batches of users and a table of movies sorted by id. The batches and the table are never empty.
Kernel = Callable[[Iterator[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]]

_MIN_CELLS_PER_TASK = 2_000_000
_USERS_PER_BATCH = 10_000

# With fewer movies than this, scoring a user is cheaper than shuffling the user's row.
_SMALL_MOVIE_COUNT = 50


class KernelResult(NamedTuple):
    """The kernel's output rows, and whether each invocation received all movies."""

    rows: DataFrame
    spans_all_movies: bool


def apply_kernel(
    users: Table,
    movies: Table,
    kernel: Kernel,
    schema: str,
    skip: DataFrame | None = None,
    cells_per_task: int = 2_000_000_000,
) -> KernelResult:
    """Run a kernel over all user-movie pairs. Both inputs have ``id`` and ``features`` columns.

    ``skip`` lists the ``user_id`` and ``movie_id`` pairs that the kernel should exclude; it locates them
    with ``excluded_cell_indices``. Tasks are sized by cell count, since bytes are a poor proxy for the work.
    """
    users, movies = measure_tables(users, movies)
    spark = users.frame.sparkSession
    users_df = users.frame
    if not (users.rows and movies.rows):
        return KernelResult(spark.createDataFrame([], schema).limit(0), True)
    if skip is not None:
        skip = lookup_join(
            skip.select("user_id", "movie_id"),
            users.ids("id").renamed(id="user_id"),
            "user_id",
            "semi",
        )
    if not movies.fits_broadcast:
        user_blocks, movie_blocks = (
            math.ceil(side.rows / TILE_VECTORS.of(spark)) for side in (users, movies)
        )
        grid = (
            max(user_blocks, spark.sparkContext.defaultParallelism // movie_blocks),
            movie_blocks,
        )
        return KernelResult(
            apply_tiled_kernel(users_df, movies.frame, kernel, schema, grid, skip),
            False,
        )

    if skip is not None:
        # Drop unknown movies first, so that no user's exclusion list is longer than the broadcast table.
        exclusions = lookup_join(
            skip, movies.ids("id").renamed(id="movie_id"), "movie_id", "semi"
        )
        users_df = users_df.join(_build_exclusion_lists(exclusions), "id", "left")
    if movies.rows >= _SMALL_MOVIE_COUNT and users.rows > 1:
        n_partitions = task_count(
            spark, users.rows * movies.rows, _MIN_CELLS_PER_TASK, cells_per_task
        )
        # After a join on id, Spark would optimize away a repartition by plain id and coalesce partitions by byte size.
        users_df = users_df.repartition(n_partitions, xxhash64("id"))
    broadcast_movies = spark.sparkContext.broadcast(
        movies.frame.toArrow().sort_by("id")
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return kernel(
            (batch for batch in batches if batch.num_rows), broadcast_movies.value
        )

    return KernelResult(users_df.mapInArrow(process_partition, schema), True)


def apply_tiled_kernel(
    users: DataFrame,
    movies: DataFrame,
    kernel: Kernel,
    schema: str,
    grid: tuple[int, int],
    skip: DataFrame | None = None,
) -> DataFrame:
    """Run a kernel once per tile. ``grid`` gives the number of user blocks and movie blocks."""
    user_blocks, movie_blocks = grid
    user_columns, movie_columns = users.columns, movies.columns
    users = users.withColumns(
        {"is_user": lit(True), "user_block": _hash_block_id("id", user_blocks)}
    )
    users = users.withColumn("movie_block", _explode_block_ids(movie_blocks))
    movies = movies.withColumns(
        {"is_user": lit(False), "movie_block": _hash_block_id("id", movie_blocks)}
    )
    movies = movies.withColumn("user_block", _explode_block_ids(user_blocks))
    if skip is not None:
        exclusion_lists = _build_exclusion_lists(
            skip, _hash_block_id("movie_id", movie_blocks).alias("movie_block")
        )
        users, user_columns = users.join(
            exclusion_lists, ["id", "movie_block"], "left"
        ), [*user_columns, "skip"]

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        is_user = tile.column("is_user").to_numpy()
        if is_user.any() and not is_user.all():
            tile_users = tile.filter(is_user).select(user_columns).combine_chunks()
            tile_movies = tile.filter(~is_user).select(movie_columns).sort_by("id")
            yield from kernel(
                iter(tile_users.to_batches(_USERS_PER_BATCH)), tile_movies
            )

    combined = users.unionByName(movies, allowMissingColumns=True)
    tiles = combined.withColumn(
        "tile", col("user_block") * movie_blocks + col("movie_block")
    )
    return (
        tiles.repartitionById(user_blocks * movie_blocks, "tile")
        .groupBy("tile")
        .applyInArrow(process_tile, schema)
    )


def excluded_cell_indices(
    users: pa.RecordBatch, movie_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs a kernel should exclude, as indices into ``users`` and the sorted ``movie_ids``."""
    if "skip" not in users.column_names:
        return np.empty(0, np.intp), np.empty(0, np.intp)
    user_indices, excluded_ids = flatten_lists(column(users, "skip"))
    excluded_ids = excluded_ids.to_numpy()
    movie_indices = np.minimum(
        np.searchsorted(movie_ids, excluded_ids), len(movie_ids) - 1
    )
    is_present = movie_ids[movie_indices] == excluded_ids
    return user_indices[is_present], movie_indices[is_present]


def _build_exclusion_lists(skip: DataFrame, *extra_keys: Column) -> DataFrame:
    by_user = skip.groupBy(col("user_id").alias("id"), *extra_keys)
    return by_user.agg(collect_set("movie_id").alias("skip")).hint("merge")


def _hash_block_id(id_column: str, n_blocks: int) -> Column:
    return pmod(xxhash64(id_column), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
