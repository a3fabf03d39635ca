"""Alternating least squares (ALS), one iteration at a time.

Spark ML's ALS isn't used because it lacks 64-bit ids, double precision, warm starts, stopping and inspection
after any iteration, and support for skewed users or movies with more ratings than one task can hold.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, cos, lit, pmod

from reelrank.functions.vectors import dot, squared_norm
from reelrank.limits import BLOCK_ROWS, BROADCAST_BYTES
from reelrank.model import FACTOR_SCHEMA, MOVIE, USER, FactorModel
from reelrank.operators.scale.arrays import ids_and_vectors, matrix_to_list_array
from reelrank.operators.scale.blocks import Block, tree_sum, map_blocks, pack
from reelrank.operators.scale.sizes import Measured, Table, store, task_count
from reelrank.operators.scoring.prediction import with_factor_vectors
from reelrank.operators.training.least_squares import (
    Objective,
    background_terms,
    block_sums,
    unpack_normal_equations,
    solve_normal_equations,
    solve_side,
)
from reelrank.sources.scratch import materialize, release

# Prime modulus that spreads consecutive ids over many initial vectors.
_INIT_MODULUS = 1009

_MIN_CELLS_PER_TASK = 50_000


class LossTerms(NamedTuple):
    """Loss terms summed over all ratings: the reduction in squared error, and the squared norms of both vectors."""

    explained: float
    squared_lengths: float


class Iteration(ABC):
    """ALS training state: the movie vectors and the optimal user vectors for them."""

    @abstractmethod
    def next(self) -> "Iteration":
        """Solve for all movies, then all users, and return the new state. Closes this state."""

    @abstractmethod
    def close(self) -> None:
        """Release this state's cluster resources. DataFrames it returned can no longer be read afterwards."""

    @abstractmethod
    def movies(self) -> DataFrame:
        """Return the movies' ``id`` and ``features``, which fully determine the state."""

    @abstractmethod
    def model(self) -> FactorModel:
        """Return the factor model for all users and movies that have ratings."""

    @abstractmethod
    def loss_parts(self) -> LossTerms:
        """Return the terms of the explicit-feedback loss that depend on the vectors."""

    def after(self, iterations: int) -> "Iteration":
        """Run the given number of iterations and return the resulting state."""
        state = self
        for _ in range(iterations):
            state = state.next()
        return state


class Alternation:
    """Materialized ``aggregate_rating_cells`` output, reusable across training runs until closed."""

    def __init__(self, cells: Measured):
        self.cells = cells.frame
        self.spark = cells.frame.sparkSession
        self.tasks = task_count(
            self.spark, cells.rows, _MIN_CELLS_PER_TASK, BLOCK_ROWS.of(self.spark)
        )
        self._blocks = None
        self._lock = threading.Lock()

    def __enter__(self) -> "Alternation":
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        """Release the storage used by the cells and their blocks."""
        release(self.cells)
        if self._blocks is not None:
            self._blocks.rdd.unpersist()
            release(self._blocks)

    def starting_users(
        self, rank: int, warm_start: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's initial vector, taken from ``warm_start`` if present or else derived from the id."""
        default_vector = array(
            *(cos(k * pmod("id", lit(_INIT_MODULUS))) for k in range(1, rank + 1))
        )
        users = self.cells.select(col("user_id").alias("id")).distinct()
        if warm_start is None:
            return users.withColumn("features", default_vector)
        return users.join(warm_start, "id", "left").select(
            "id", coalesce("features", default_vector).alias("features")
        )

    def from_users(self, users: Table, objective: Objective) -> Iteration:
        """Run the first iteration from materialized vectors for every user in the cells."""
        return self.from_movies(
            store(solve_side(self.cells, MOVIE, users, objective)), objective
        )

    def from_movies(self, movies: Measured, objective: Objective) -> Iteration:
        """Build a training state from materialized vectors for every movie in the cells."""
        if (
            0
            < _normal_equation_bytes(movies.rows, objective)
            <= BROADCAST_BYTES.of(self.spark)
        ):
            return _BlockIteration(
                self, objective, *ids_and_vectors(movies.frame.toArrow().sort_by("id"))
            )
        return _JoinIteration(self.cells, objective, movies)

    def blocks(self) -> DataFrame:
        """Return the cells as materialized blocks, packed on first use and cached for repeated aggregation."""
        with self._lock:
            if self._blocks is None:
                self._blocks = materialize(pack(self.cells, ["n", "total"], self.tasks))
                self._blocks.rdd.persist(StorageLevel.MEMORY_AND_DISK)
        return self._blocks


class _JoinIteration(Iteration):
    """ALS for any number of movies: each half-iteration joins the cells to the other side and is materialized."""

    def __init__(self, cells: DataFrame, objective: Objective, movies: Measured):
        self._cells = cells
        self._objective = objective
        self._movies = movies
        self._users = store(solve_side(cells, USER, movies, objective))

    def next(self) -> Iteration:
        if not self._movies.rows:
            return self
        movies = store(solve_side(self._cells, MOVIE, self._users, self._objective))
        self.close()
        return _JoinIteration(self._cells, self._objective, movies)

    def close(self) -> None:
        release(self._users.frame, self._movies.frame)

    def movies(self) -> DataFrame:
        return self._movies.frame

    def model(self) -> FactorModel:
        return FactorModel(self._users.frame, self._movies.frame, self._objective.rank)

    def loss_parts(self) -> LossTerms:
        score = dot("user_vector", "movie_vector", self._objective.rank)
        n = col("n")
        explained = F.sum(score * (2 * col("total") - n * score))
        squared_norms = F.sum(
            n * (squared_norm("user_vector") + squared_norm("movie_vector"))
        )
        return LossTerms(
            *with_factor_vectors(self._cells, self.model())
            .agg(explained, squared_norms)
            .first()
        )


class _BlockIteration(Iteration):
    """ALS for movies whose normal equations fit in a broadcast: one pass per iteration, shuffling no ratings or users.

    A block holds all cells of its users, and each user has at most one cell per movie. A task solves for its
    users against the movie vectors and immediately accumulates them into the next movie normal equations.
    """

    def __init__(
        self,
        data: Alternation,
        objective: Objective,
        movie_ids: np.ndarray,
        movie_vectors: np.ndarray,
    ):
        self._data = data
        self._objective = objective
        self._movie_ids = movie_ids
        self._movie_vectors = movie_vectors
        self._shared = data.spark.sparkContext.broadcast((movie_ids, movie_vectors))

    def next(self) -> Iteration:
        movie_vectors = solve_normal_equations(self._sums, self._objective)
        self.close()
        return _BlockIteration(
            self._data, self._objective, self._movie_ids, movie_vectors
        )

    def close(self) -> None:
        self._shared.destroy()

    def movies(self) -> DataFrame:
        movies = pa.table(
            {
                "id": self._movie_ids,
                "features": matrix_to_list_array(self._movie_vectors),
            }
        )
        return self._data.spark.createDataFrame(movies, FACTOR_SCHEMA).coalesce(1)

    def model(self) -> FactorModel:
        objective = self._objective
        broadcast = self._shared

        def solve_users(blocks: Iterator[Block]) -> Iterator[tuple[int, list[float]]]:
            for block, _, vectors in _solve_user_blocks(
                blocks, objective, *broadcast.value
            ):
                yield from zip(block.user_ids.tolist(), vectors.tolist())

        users = map_blocks(self._data.blocks(), solve_users, FACTOR_SCHEMA)
        return FactorModel(users, self.movies(), self._objective.rank)

    def loss_parts(self) -> LossTerms:
        # Derive the loss from the movie normal equations to avoid scoring individual ratings.
        n, matrices, targets = unpack_normal_equations(self._sums, self._objective.rank)
        v = self._movie_vectors
        explained = 2 * np.vdot(v, targets) - np.einsum("mi,mij,mj", v, matrices, v)
        return LossTerms(
            explained, np.einsum("mii->", matrices) + np.einsum("m,mi,mi", n, v, v)
        )

    @cached_property
    def _sums(self) -> np.ndarray:
        data = self._data
        objective = self._objective
        broadcast = self._shared
        n_bytes = _normal_equation_bytes(len(self._movie_ids), objective)
        return tree_sum(
            data.blocks(),
            data.tasks,
            lambda blocks: _accumulate_movie_sums(blocks, objective, *broadcast.value),
            n_bytes,
        )


def _normal_equation_bytes(n_movies: int, objective: Objective) -> int:
    return n_movies * objective.n_terms * np.dtype(float).itemsize


def _solve_user_blocks(
    blocks: Iterator[Block],
    objective: Objective,
    movie_ids: np.ndarray,
    movie_vectors: np.ndarray,
) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    """Yield each block with its movies' indices in ``movie_ids`` and its solved user vectors."""
    background = background_terms(movie_vectors.T @ movie_vectors, objective)
    for block in blocks:
        movie_indices = np.searchsorted(movie_ids, block.movie_ids)
        sums = block_sums(block, USER, movie_vectors[movie_indices], objective)
        yield block, movie_indices, solve_normal_equations(sums + background, objective)


def _accumulate_movie_sums(
    blocks: Iterator[Block],
    objective: Objective,
    movie_ids: np.ndarray,
    movie_vectors: np.ndarray,
) -> np.ndarray:
    """Sum the contributions of the users in ``blocks`` to the normal equations of all movies."""
    sums = np.zeros((objective.n_terms, len(movie_ids)))
    gram = np.zeros((objective.rank, objective.rank))
    for block, movie_indices, user_vectors in _solve_user_blocks(
        blocks, objective, movie_ids, movie_vectors
    ):
        sums[:, movie_indices] += block_sums(block, MOVIE, user_vectors, objective)
        gram += user_vectors.T @ user_vectors
    return sums + background_terms(gram, objective)
