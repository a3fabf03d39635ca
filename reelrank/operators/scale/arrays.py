"""Executor-side helpers for converting vectors between Arrow and NumPy."""

import numpy as np
import pyarrow as pa

Rows = pa.Table | pa.RecordBatch


def column(table: Rows, name: str) -> pa.Array:
    """Return a column as a single contiguous Arrow array."""
    values = table.column(name)
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def column_to_numpy(table: Rows, name: str) -> np.ndarray:
    """Convert a numeric column to a NumPy array. The column must not contain nulls."""
    return column(table, name).to_numpy()


def ids_and_vectors(table: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``id`` column as an array and ``features`` as a matrix. Requires at least one row."""
    return column_to_numpy(table, "id"), column(
        table, "features"
    ).flatten().to_numpy().reshape(table.num_rows, -1)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list array into a tuple of parent row indices and elements."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def to_list_array(elements: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split elements into consecutive lists of the given lengths."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, elements)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products along the last axis, summing left to right.

    The results are bit-identical to Spark's. Matrix multiplication is faster, but its rounding can depend on
    a pair's position in the matrix, which could give identical vectors different scores.
    """
    total = left[..., 0] * right[..., 0]
    for i in range(1, left.shape[-1]):
        total += left[..., i] * right[..., i]
    return total
