"""An inverted file (IVF) index of vectors that are normalized, randomly rotated and stored in column blocks.

After a random rotation, any block of dimensions gives a representative sample of the distance between two unit
vectors. This lets a search prune a candidate without reading all of its blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exists, forall, isnotnull, size

from reelrank.llm.corpus import hash_sample
from reelrank.llm.text import run_positions
from reelrank.operators.scale.arrays import (
    Rows,
    column,
    matrix_to_list_array,
    column_to_numpy,
    flatten_lists,
)
from reelrank.sources.scratch import materialize

_KMEANS_ITERATIONS = 10

# Maximum number of cells of the rows-by-lists similarity matrix to compute per batch.
_MAX_BATCH_CELLS = 4 << 20


@dataclass(frozen=True)
class Rotation:
    """An orthogonal rotation matrix and the number of dimensions per block."""

    matrix: np.ndarray
    block_dims: int

    @property
    def blocks(self) -> dict[str, slice]:
        """A mapping from each block's column name to its slice of dimensions."""
        dims = len(self.matrix)
        starts = range(0, dims, self.block_dims)
        return {
            f"block_{n}": slice(start, min(dims, start + self.block_dims))
            for n, start in enumerate(starts)
        }

    def vectors(self, rows: Rows) -> np.ndarray:
        """Convert the ``vector`` column to a matrix, zero-padding shorter vectors."""
        matrix = np.zeros((rows.num_rows, len(self.matrix)))
        row_indices, values = flatten_lists(column(rows, "vector"))
        matrix[row_indices, run_positions(np.bincount(row_indices))] = values.to_numpy()
        return matrix

    def polar(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decompose vectors into their L2 norms and rotated unit vectors."""
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
        return (max_abs * scaled_norms).ravel(), (
            vectors / max_abs / scaled_norms @ self.matrix
        ).astype(np.float32)


@dataclass(frozen=True)
class InvertedLists:
    """Each inverted list's representative vector (its centroid scaled by its relative mean norm) and row count."""

    typical: np.ndarray
    sizes: np.ndarray

    def by_promise(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rank all lists for each unit vector, by descending inner product with their representative vectors."""
        return np.argsort(-(unit_vectors @ self.typical.T), axis=1, kind="stable")


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``rows`` (``id``, ``vector``, ``list``, ``length``, one column per block) and search metadata."""

    rows: DataFrame
    rotation: Rotation
    lists: InvertedLists


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a finite, non-zero vector without nulls."""
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )


def build_index(
    vectors: DataFrame,
    block_dims: int = 16,
    max_sample_rows: int = 100_000,
    seed: int = 0,
) -> VectorIndex:
    """Index all n rows from ``select_valid_vectors`` into about sqrt(n) inverted lists.

    Centroids are fitted with spherical k-means on a sample of 64 rows per list, capped at ``max_sample_rows`` in total.
    """
    n_rows, dims = vectors.agg(count("*"), F.max(size("vector"))).first()
    rotation = Rotation(
        np.linalg.qr(np.random.default_rng(seed).normal(size=(dims or 1, dims or 1))).Q,
        block_dims,
    )
    n_lists = min(math.isqrt(n_rows), max(1, max_sample_rows // 8))
    sample = hash_sample(vectors, min(max_sample_rows, 64 * n_lists), seed).toArrow()
    centroids = _fit_spherical_kmeans(
        rotation.polar(rotation.vectors(sample))[1], n_lists
    )

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, unit_vectors = rotation.polar(rotation.vectors(batch))
            blocks = {
                name: matrix_to_list_array(unit_vectors[:, dim_slice])
                for name, dim_slice in rotation.blocks.items()
            }
            index_columns = {
                "list": _find_nearest_centroids(unit_vectors, centroids).astype(
                    np.int32
                ),
                "length": norms,
                **blocks,
            }
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "vector": batch.column("vector"),
                    **index_columns,
                }
            )

    input_fields = [f"{name} {dtype}" for name, dtype in vectors.dtypes]
    schema = ", ".join(
        [
            *input_fields,
            "list int",
            "length double",
            *(f"{name} array<float>" for name in rotation.blocks),
        ]
    )
    index_rows = materialize(vectors.mapInArrow(assign_to_lists, schema))
    list_stats = (
        index_rows.groupBy("list")
        .agg(count("*").alias("size"), avg("length").alias("length"))
        .toArrow()
    )
    list_ids = column_to_numpy(list_stats, "list")
    sizes, mean_norms = (
        np.bincount(list_ids, column_to_numpy(list_stats, name), n_lists)
        for name in ("size", "length")
    )
    scale = (mean_norms / mean_norms.max(initial=0)).astype(np.float32)
    return VectorIndex(
        index_rows,
        rotation,
        InvertedLists(centroids * scale[:, None], sizes.astype(np.int64)),
    )


def row_ranges(n_rows: int, n_lists: int) -> list[slice]:
    """Split rows into slices small enough to compare against all lists in one batch."""
    batch_size = max(1, _MAX_BATCH_CELLS // max(1, n_lists))
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    nearest = np.zeros(len(unit_vectors), np.intp)
    for row_slice in row_ranges(len(unit_vectors), len(centroids)):
        nearest[row_slice] = (unit_vectors[row_slice] @ centroids.T).argmax(axis=1)
    return nearest


def _fit_spherical_kmeans(unit_vectors: np.ndarray, n_lists: int) -> np.ndarray:
    centroids = unit_vectors[:n_lists].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(unit_vectors, centroids), unit_vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids
