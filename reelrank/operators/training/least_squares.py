"""Solve for one side's factors while holding the other side fixed.

The loss is the ratings' squared error plus, per vector, ``reg`` times its rating count times
its squared L2 norm. For an id with n ratings r and corresponding fixed factors v, the minimiser x solves

    (sum of v v' + reg * n * I) x = sum of r v

The sums are associative, so each task pre-aggregates its own rows. This limits skew: even a movie
with a third of all ratings shuffles only one row per task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank.model import USER
from reelrank.operators.scale.arrays import (
    ids_and_vectors,
    matrix_to_list_array,
    column_to_numpy,
)
from reelrank.operators.scale.blocks import Block
from reelrank.operators.scale.joins import lookup_join, lookup_join_for_user_agg
from reelrank.operators.scale.sizes import Table, measure_tables

# Diagonal jitter as a fraction of the matrix trace, just above floating-point rounding error.
_MIN_PENALTY = 1e-13


class Objective(NamedTuple):
    """Parameters of the ALS loss function.

    A non-zero ``background`` weight enables implicit feedback: the score of every pair, rated or not, is also
    shrunk towards zero with that weight, and every rating value is replaced by ``1 + background``.
    """

    rank: int
    reg: float
    background: float = 0.0

    @property
    def n_terms(self) -> int:
        """Number of sums in one id's normal equations: n, the upper triangle of v v', and r v, in that order."""
        return 1 + self.rank * (self.rank + 1) // 2 + self.rank


def solve_side(
    cells: DataFrame, side: str, fixed_factors: Table, objective: Objective
) -> DataFrame:
    """Return ``id``, ``n_ratings`` and ``features`` for each id of ``side`` whose cells join to ``fixed_factors``.

    ``cells`` comes from ``aggregate_rating_cells``; ``fixed_factors`` holds the other side's ``id`` and ``features``.
    """
    (fixed_factors,) = measure_tables(fixed_factors)
    if side == USER:
        joined = lookup_join_for_user_agg(
            cells, fixed_factors.renamed(id="movie_id", features="v")
        )
    else:
        joined = lookup_join(
            cells, fixed_factors.renamed(id="user_id", features="v"), "user_id"
        )
    background = 0.0
    if objective.background:
        joined = joined.withColumn("total", col("n") * (1 + objective.background))
        background = background_terms(
            gram_matrix(fixed_factors.frame, objective.rank), objective
        )
    terms = {"n_ratings": "n"}
    terms |= {
        f"vv_{i}_{j}": f"n * v[{i}] * v[{j}]"
        for i, j in _upper_triangle_indices(objective.rank)
    }
    terms |= {f"rv_{i}": f"total * v[{i}]" for i in range(objective.rank)}
    cell_terms = joined.selectExpr(
        f"{side}_id AS id", *(f"{term} AS {name}" for name, term in terms.items())
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                np.array([column_to_numpy(batch, name) for name in terms]) + background
            )
            yield batch.select(["id", "n_ratings"]).append_column(
                "features",
                matrix_to_list_array(solve_normal_equations(sums, objective)),
            )

    totals = cell_terms.groupBy("id").sum(*terms).toDF("id", *terms)
    return totals.mapInArrow(
        solve_batches, "id bigint, n_ratings bigint, features array<double>"
    )


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix (sum of v v') of ``features``. It is ``rank`` by ``rank`` regardless of row count."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, matrix = ids_and_vectors(batch)
            yield pa.record_batch(
                {
                    "place": np.arange(rank * rank),
                    "product": (matrix.T @ matrix).ravel(),
                }
            )

    partial_grams = vectors.select("id", "features").mapInArrow(
        compute_partial_grams, "place bigint, product double"
    )
    sums = dict(partial_grams.groupBy("place").sum("product").collect())
    return np.reshape(
        [sums.get(index, 0.0) for index in range(rank * rank)], (rank, rank)
    )


def block_sums(
    block: Block, side: str, fixed_factors: np.ndarray, objective: Objective
) -> np.ndarray:
    """Compute one column of normal-equation sums per user or movie in a block. Runs inside a task.

    The block's values are the cells' n and total; ``fixed_factors`` has one row per id on the block's other side.
    """
    solve_indices, fixed_indices = (
        (block.users, block.movies) if side == USER else (block.movies, block.users)
    )
    n, total = block.values
    if objective.background:
        total = n * (1 + objective.background)
    v = np.take(fixed_factors.T, fixed_indices, axis=1)
    weighted = v * n
    return np.array(
        [
            np.bincount(solve_indices, n),
            *(
                np.bincount(solve_indices, weighted[i] * v[j])
                for i, j in _upper_triangle_indices(objective.rank)
            ),
            *(np.bincount(solve_indices, total * component) for component in v),
        ]
    )


def background_terms(gram: np.ndarray, objective: Objective) -> np.ndarray:
    """Return the implicit-feedback column added to every id's sums, given the Gram matrix of all fixed factors."""
    upper_triangle = gram[np.triu_indices(objective.rank)]
    return (
        objective.background
        * np.concatenate(([0], upper_triangle, np.zeros(objective.rank)))[:, None]
    )


def unpack_normal_equations(
    sums: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack columns of sums into each id's count n, v v' matrix and r v vector."""
    rows, columns = np.triu_indices(rank)
    matrices = np.empty((sums.shape[1], rank, rank))
    matrices[:, rows, columns] = matrices[:, columns, rows] = sums[1:-rank].T
    return sums[0], matrices, sums[-rank:].T


def solve_normal_equations(sums: np.ndarray, objective: Objective) -> np.ndarray:
    """Solve the regularised normal equations, returning one factor vector per column of sums."""
    n, matrices, rhs = unpack_normal_equations(sums, objective.rank)
    matrices += objective.reg * n[:, None, None] * np.eye(objective.rank)
    try:
        return np.linalg.solve(matrices, rhs[..., None])[..., 0]
    except np.linalg.LinAlgError:
        # With an extremely large rating the penalty is lost to rounding, so retry with jitter scaled by the trace.
        matrices += (
            _MIN_PENALTY
            * np.einsum("mii->m", matrices)[:, None, None]
            * np.eye(objective.rank)
        )
        return np.linalg.solve(matrices, rhs[..., None])[..., 0]


def _upper_triangle_indices(rank: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(rank) for j in range(i, rank)]
