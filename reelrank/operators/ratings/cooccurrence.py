"""Movie co-occurrence statistics, computed without materializing each user's movie pairs.

This is the product of the rating matrix with its transpose. Each task handles one stripe of movies and one
group of users, accumulating the group's shards into one sparse row of sums per movie. A group spans several
shards to limit the number of partial rows, but its size is capped, so more ratings mean more tasks rather than
longer ones. To mitigate skew, a popular movie is spread over all groups, and a user with thousands of ratings
over all stripes. The shards are checkpointed once and shared by all stripes.

The groups' partial rows are combined by tree aggregation, and only the pairs selected by the caller are kept.
With a single group, a task's rows are final and no pairs are shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from reelrank.limits import BLOCK_ROWS
from reelrank.operators.scale.arrays import column_to_numpy
from reelrank.operators.scale.blocks import Block, pack, unpack
from reelrank.operators.scale.sizes import task_count
from reelrank.sources.scratch import checkpoint

_ENTRY = np.dtype([("id", np.int64), ("n_common", np.int64), ("product", np.float64)])
_ROW_SCHEMA = "movie_id bigint, part bigint, entries binary"
_PAIR_SCHEMA = "movie_id bigint, n_raters bigint, rank int, other_id bigint, n_common bigint, product double"
_MIN_CELLS_PER_TASK = 20_000
_ENTRIES_PER_BATCH = 100_000

# Maximum cells read by one task. Each additional group adds a partial row per movie.
_MOST_CELLS_PER_GROUP = 10_000_000

# Maximum entries that a task buffers before flushing its rows.
_MOST_ENTRIES = 10_000_000

# Every stripe reads every cell, so the stripe count is capped and larger catalogues flush more often instead.
_MOST_STRIPES = 32

# Partial rows per movie that one task merges at each level of the tree aggregation.
_FAN_IN = 32

# A prime modulus prevents ids with a common factor from mapping to the same stripe.
_STRIPE_MODULUS = 1009

# (movie id, partial row number, row entries)
_SparseRow = tuple[int, int, np.ndarray]


class Cooccurrences(NamedTuple):
    """A movie's rater count and the other movies that share at least one rater, sorted by ascending id."""

    n_raters: int
    ids: np.ndarray
    n_common: np.ndarray
    product: np.ndarray


PairSelector = Callable[[Cooccurrences], np.ndarray]


@dataclass(frozen=True)
class Grid:
    """The partitioning plan, including whether all sums for a stripe fit in one task's buffer."""

    stripes: int
    groups: int
    shards: int
    shard_cells: int
    holds_stripe: bool

    @property
    def parts(self) -> int:
        """Approximate upper bound on partial rows per movie; 1 only if a task's rows are guaranteed to be final."""
        return self.groups if self.holds_stripe else self.groups + self.shards

    @classmethod
    def of(cls, spark: SparkSession, n_cells: int, n_movies: int) -> "Grid":
        """Choose enough stripes for a task's sums to fit in memory, and enough groups for short tasks on all cores."""
        n_tasks = max(
            1,
            min(spark.sparkContext.defaultParallelism, n_cells // _MIN_CELLS_PER_TASK),
        )
        required_stripes = math.ceil(n_movies**2 / _MOST_ENTRIES)
        n_stripes = min(_MOST_STRIPES, max(required_stripes, n_tasks))
        n_groups = max(
            math.ceil(n_tasks / n_stripes), math.ceil(n_cells / _MOST_CELLS_PER_GROUP)
        )
        shard_cells = BLOCK_ROWS.of(spark)
        shards_per_group = math.ceil(
            task_count(spark, n_cells, _MIN_CELLS_PER_TASK, shard_cells) / n_groups
        )
        return cls(
            n_stripes,
            n_groups,
            n_groups * shards_per_group,
            shard_cells,
            required_stripes <= n_stripes,
        )


def compute_cooccurrences(
    cells: DataFrame,
    n_cells: int,
    n_movies: int,
    choose: PairSelector,
    norms: DataFrame | None = None,
) -> DataFrame:
    """Compute (``movie_id``, ``other_id``) pairs from at most ``n_cells`` rows of ``user_id``, ``movie_id``, ``weight``.

    ``n_common`` counts the users who have both movies, ``product`` sums the products of their two
    weights, and ``n_raters`` counts the users of ``movie_id``. ``choose`` runs on the executors and
    returns the indices of the co-occurring movies to keep; ``rank`` numbers them in that order.

    If given, ``norms`` must hold the ``length`` of every ``movie_id`` and be small enough to broadcast.
    ``product`` is then divided by both movies' norms before it is passed to ``choose``.
    """
    spark = cells.sparkSession
    grid = Grid.of(spark, n_cells, n_movies)
    shards = checkpoint(pack(cells, ["weight"], grid.shards))
    groups = shards.coalesce(grid.groups).withColumn("group", spark_partition_id())
    stripes = spark.range(grid.stripes, numPartitions=grid.stripes).toDF("stripe")
    # The hint requests a Cartesian product, which runs one task per pair of partitions and shuffles neither side.
    partitioned = groups.crossJoin(stripes.hint("shuffle_replicate_nl"))
    summed = partial(_multiply_stripes, grid=grid)
    n_parts = grid.parts
    while n_parts > 1:
        partial_rows = partitioned.mapInArrow(
            partial(_to_record_batches, summed=summed), _ROW_SCHEMA
        )
        n_parts = math.ceil(n_parts / _FAN_IN)
        salted = partial_rows.withColumn("part", col("part") % n_parts)
        partitioned = salted.repartition("movie_id", "part").sortWithinPartitions(
            "movie_id", "part"
        )
        summed = _sum_partial_rows
    if norms is not None:
        broadcast_norms = spark.sparkContext.broadcast(
            norms.select("movie_id", "length").toArrow().sort_by("movie_id")
        )
        summed = partial(_normalize_rows, summed=summed, shared=broadcast_norms)
    return partitioned.mapInArrow(
        partial(_select_pairs, summed=summed, choose=choose), _PAIR_SCHEMA
    )


def _multiply_stripes(
    batches: Iterator[pa.RecordBatch], grid: Grid
) -> Iterator[_SparseRow]:
    """Accumulate co-occurrence sums for one stripe of movies over one group of users."""
    if (first_batch := next(batches, None)) is None:
        return
    part, stripe = (
        first_batch.column("group")[0].as_py(),
        first_batch.column("stripe")[0].as_py(),
    )
    buffer, n_entries = {}, 0
    for shard in _batch_by_size(
        unpack(chain([first_batch], batches)),
        lambda block: len(block.users),
        grid.shard_cells,
    ):
        for movie_id, row in _partial_rows(shard, stripe, grid.stripes):
            existing = buffer.get(movie_id, row[:0])
            buffer[movie_id] = _add_sparse_rows(existing, row) if len(existing) else row
            n_entries += len(buffer[movie_id]) - len(existing)
            if n_entries > _MOST_ENTRIES and not grid.holds_stripe:
                yield from (
                    (buffered_id, part, sums) for buffered_id, sums in buffer.items()
                )
                buffer, n_entries = {}, 0
        part += grid.groups
    yield from ((buffered_id, part, sums) for buffered_id, sums in buffer.items())


def _partial_rows(
    shard: list[Block], stripe: int, n_stripes: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the co-occurrence row of each movie in the stripe, summed over the shard's users."""
    movie_ids = np.unique(np.concatenate([block.movie_ids for block in shard]))
    movie_indices = np.concatenate(
        [np.searchsorted(movie_ids, block.movie_ids)[block.movies] for block in shard]
    )
    weights = np.concatenate([block.values[0] for block in shard])
    degrees = np.concatenate([np.bincount(block.users) for block in shard])
    user_indices = np.repeat(np.arange(len(degrees)), degrees)
    user_ends = np.cumsum(degrees)
    cells_by_movie = np.split(
        np.argsort(movie_indices, kind="stable"),
        np.cumsum(np.bincount(movie_indices))[:-1],
    )
    for movie_idx in np.flatnonzero(movie_ids % _STRIPE_MODULUS % n_stripes == stripe):
        movie_cells = cells_by_movie[movie_idx]
        raters = user_indices[movie_cells]
        lengths = degrees[raters]
        rater_cells = np.repeat(
            user_ends[raters] - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())
        products = weights[rater_cells] * np.repeat(weights[movie_cells], lengths)
        yield movie_ids[movie_idx], _build_sparse_row(
            movie_ids, movie_indices[rater_cells], products
        )


def _to_record_batches(
    batches: Iterator[pa.RecordBatch], summed: Callable
) -> Iterator[pa.RecordBatch]:
    for movie_ids, parts, rows in _batch_records(summed(batches)):
        yield pa.record_batch(
            {
                "movie_id": movie_ids,
                "part": parts,
                "entries": [row.tobytes() for row in rows],
            }
        )


def _sum_partial_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[_SparseRow]:
    """Sum pre-sorted partial rows by movie and part, keeping only one running sum in memory."""
    partial_rows = (
        (movie_id, part, np.frombuffer(entries.as_buffer(), _ENTRY))
        for batch in batches
        for movie_id, part, entries in zip(
            column_to_numpy(batch, "movie_id"),
            column_to_numpy(batch, "part"),
            batch.column("entries"),
        )
    )
    for (movie_id, part), rows in groupby(partial_rows, itemgetter(0, 1)):
        yield movie_id, part, reduce(_add_sparse_rows, map(itemgetter(2), rows))


def _normalize_rows(
    batches: Iterator[pa.RecordBatch], summed: Callable, shared: Broadcast
) -> Iterator[_SparseRow]:
    """Divide each product in the final rows by the norms of its two movies. A zero norm raises an error."""
    movie_ids = column_to_numpy(shared.value, "movie_id")
    norms = column_to_numpy(shared.value, "length")
    for movie_id, part, row in summed(batches):
        movie_idx = np.searchsorted(movie_ids, movie_id)
        other_indices = np.searchsorted(movie_ids, row["id"])
        normalized = row.copy()
        with np.errstate(invalid="raise"):
            normalized["product"] /= norms[movie_idx] * norms[other_indices]
        yield movie_id, part, normalized


def _select_pairs(
    batches: Iterator[pa.RecordBatch], summed: Callable, choose: PairSelector
) -> Iterator[pa.RecordBatch]:
    for movie_ids, n_raters, rows in _batch_records(
        _select_row_entries(summed(batches), choose)
    ):
        lengths, entries = [len(row) for row in rows], np.concatenate(rows)
        yield pa.record_batch(
            {
                "movie_id": np.repeat(movie_ids, lengths),
                "n_raters": np.repeat(n_raters, lengths),
                "rank": np.concatenate(
                    [np.arange(1, length + 1, dtype=np.int32) for length in lengths]
                ),
                "other_id": entries["id"],
                "n_common": entries["n_common"],
                "product": entries["product"],
            }
        )


def _select_row_entries(
    rows: Iterable[_SparseRow], choose: PairSelector
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the movie id, rater count and selected entries of each final row."""
    for movie_id, _, row in rows:
        diagonal_idx = np.searchsorted(row["id"], movie_id)
        n_raters, others = row["n_common"][diagonal_idx], np.delete(row, diagonal_idx)
        yield movie_id, n_raters, others[
            choose(Cooccurrences(n_raters, *(others[field] for field in _ENTRY.names)))
        ]


def _add_sparse_rows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two sparse rows that are sorted by id."""
    indices = np.searchsorted(left["id"], right["id"])
    is_new = left["id"].take(indices, mode="clip") != right["id"]
    total = left.copy()
    for field in ("n_common", "product"):
        total[field][indices[~is_new]] += right[field][~is_new]
    return np.insert(total, indices[is_new], right[is_new])


def _build_sparse_row(
    ids: np.ndarray, indices: np.ndarray, products: np.ndarray
) -> np.ndarray:
    """Count and sum products, grouped by their index into ``ids``."""
    # For a rarely rated movie in a large catalogue, sorting its few indices is cheaper than scanning all ids.
    if len(indices) * 16 < len(ids):
        unique_indices, indices = np.unique(indices, return_inverse=True)
        ids = ids[unique_indices]
    n_common = np.bincount(indices, minlength=len(ids))
    nonzero = np.flatnonzero(n_common)
    row = np.empty(len(nonzero), _ENTRY)
    row["id"], row["n_common"] = ids[nonzero], n_common[nonzero]
    row["product"] = np.bincount(indices, products, len(ids))[nonzero]
    return row


def _batch_records(records: Iterable[tuple]) -> Iterator[list[list]]:
    """Batch records by the size of their last field, a sparse row, and yield each batch as a list of columns."""
    for batch in _batch_by_size(
        records, lambda record: 1 + len(record[-1]), _ENTRIES_PER_BATCH
    ):
        yield [list(field) for field in zip(*batch)]


def _batch_by_size(
    items: Iterable, size_of: Callable[..., int], target_size: int
) -> Iterator[list]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
