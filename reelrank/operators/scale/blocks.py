"""The rating matrix, partitioned by user into blocks that tasks read as numpy arrays.

Each block is serialized as one row of binary columns. Deserializing cells row by row would cost more than
the arithmetic on them, which matters when the same ratings are read many times.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.limits import BROADCAST_BYTES
from reelrank.operators.scale.arrays import column_to_numpy

# Small enough for the computation on one block to fit in the CPU cache.
_CELLS_PER_BLOCK = 32_768

# Minimum partial sums merged per task at each tree level, even if together they exceed the broadcast limit.
_MIN_FAN_IN = 4

_FIELD_DTYPES = {
    "user_ids": np.int64,
    "movie_ids": np.int64,
    "users": np.int32,
    "movies": np.int32,
    "values": np.float64,
}


class Block(NamedTuple):
    """All cells for a subset of users, sorted by user.

    ``users`` and ``movies`` hold each cell's index into the sorted ``user_ids`` and ``movie_ids``.
    ``values`` has one row per value column and one column per cell.
    """

    user_ids: np.ndarray
    movie_ids: np.ndarray
    users: np.ndarray
    movies: np.ndarray
    values: np.ndarray


def pack(cells: DataFrame, values: Sequence[str], tasks: int) -> DataFrame:
    """Hash-partition the cells by user into ``tasks`` partitions and serialize each partition as blocks.

    Spark does the sorting, so Python only buffers the current block, regardless of partition size.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _encode_block(block_cells, values)
            for block_cells in _split_at_user_boundaries(batches)
        )

    by_user = cells.select("user_id", "movie_id", *values).repartition(tasks, "user_id")
    schema = ", ".join(f"{name} binary" for name in _FIELD_DTYPES)
    return by_user.sortWithinPartitions("user_id", "movie_id").mapInArrow(
        pack_partition, schema
    )


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize rows produced by ``pack`` into blocks. Runs inside a task."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield _decode_block(
                batch.column(name)[row].as_buffer() for name in _FIELD_DTYPES
            )


def map_blocks(
    blocks: DataFrame, kernel: Callable[[Iterator[Block]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply a kernel to each partition's blocks and return its output rows as a DataFrame.

    Uses the RDD API to stream blocks to the kernel lazily. An Arrow batch would hold hundreds of them at once.
    """
    rows = blocks.rdd.mapPartitions(
        lambda partition: kernel(map(_decode_block, partition))
    )
    return blocks.sparkSession.createDataFrame(rows, schema, verifySchema=False)


def tree_sum(
    blocks: DataFrame,
    tasks: int,
    kernel: Callable[[Iterator[Block]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the arrays returned by a kernel, one per partition and ``size`` bytes each.

    The tree reduction is deep enough that each step merges only a few large arrays. It runs on the
    DataFrame's RDD, so the query is planned once and reused across training iterations.
    """
    fan_in = max(_MIN_FAN_IN, BROADCAST_BYTES.of(blocks.sparkSession) // size)
    rdd = (
        blocks.rdd
        if blocks.rdd.getNumPartitions() <= tasks
        else blocks.rdd.coalesce(tasks)
    )
    partial_sums = rdd.mapPartitions(
        lambda partition: [kernel(map(_decode_block, partition))]
    )
    return partial_sums.treeReduce(
        np.add, depth=max(1, math.ceil(math.log(tasks, fan_in)))
    )


def _split_at_user_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split cells sorted by user into roughly block-sized tables, keeping each user's cells together."""
    buffer, n_buffered, last_user = [], 0, None
    for batch in batches:
        while batch.num_rows:
            user_ids = column_to_numpy(batch, "user_id")
            capacity = _CELLS_PER_BLOCK - n_buffered
            n_taken = (
                min(capacity, len(user_ids))
                if capacity > 0
                else np.searchsorted(user_ids, last_user, "right")
            )
            if n_taken:
                buffer.append(batch[:n_taken])
                batch = batch[n_taken:]
                n_buffered = n_buffered + n_taken
                last_user = user_ids[n_taken - 1]
            else:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _decode_block(fields: Iterable[bytes]) -> Block:
    user_ids, movie_ids, users, movies, values = map(
        np.copy, map(np.frombuffer, fields, _FIELD_DTYPES.values())
    )
    return Block(
        user_ids,
        movie_ids,
        users.astype(np.intp),
        movies.astype(np.intp),
        values.reshape(-1, len(users)),
    )


def _encode_block(cells: pa.Table, values: Sequence[str]) -> pa.RecordBatch:
    user_ids, users = np.unique(column_to_numpy(cells, "user_id"), return_inverse=True)
    movie_ids, movies = np.unique(
        column_to_numpy(cells, "movie_id"), return_inverse=True
    )
    block = Block(
        user_ids,
        movie_ids,
        users,
        movies,
        np.array([column_to_numpy(cells, name) for name in values]),
    )
    return pa.record_batch(
        {
            name: [array.astype(_FIELD_DTYPES[name]).tobytes()]
            for name, array in block._asdict().items()
        }
    )
