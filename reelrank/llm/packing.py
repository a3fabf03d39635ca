"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

``split_documents`` produces chunks that fit in a sequence, ``pack`` assigns each a sequence and an offset, and
``assemble_sequences`` builds the sequences. Only documents longer than a sequence are split.
"""

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from reelrank.llm.task_memory import release_memory_after
from reelrank.llm.text import (
    SMALL_SLICE_BYTES,
    from_raw_bytes,
    sanitize_text,
    run_bounds,
    iter_slices,
)
from reelrank.llm.tokens import (
    ID_TYPE,
    Vocabulary,
    split_at_multiples,
    flatten_token_ids,
)
from reelrank.operators.scale.arrays import column_to_numpy
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.ranking import with_row_number
from reelrank.operators.scale.sizes import store

CAPACITY = 2048

_PIECE_ORDER = ["doc_id", "start", "length"]

# A window's load (total tokens) and the indices of its chunks.
Window = tuple[int, list[int]]


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize ``text`` and split it into chunks every ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` per chunk. A null or empty text yields one
    chunk holding the end token. Rows are split independently, including duplicates and rows with a null id.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        for batch in batches:
            for row_indices, texts in iter_slices(
                batch.column("text"), SMALL_SLICE_BYTES
            ):
                token_ids, bounds = flatten_token_ids(encode(texts))
                lengths = np.diff(bounds)
                chunks = split_at_multiples(lengths, np.zeros_like(lengths), capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").take(row_indices[chunks.rows]),
                        "start": chunks.starts,
                        "length": chunks.lengths,
                        "doc_tokens": lengths[chunks.rows],
                        "ids": from_raw_bytes(token_ids, run_bounds(chunks.lengths)),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(
        lambda batches: release_memory_after(split_batches(batches)), schema
    )


def pack(
    chunks: DataFrame, capacity: int = CAPACITY, pool_pieces: int = 1024
) -> DataFrame:
    """Assign each chunk (``doc_id``, ``start``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Chunks are distributed into pools of about ``pool_pieces`` rows, and at most three times that, regardless of source
    or id. Each pool is packed by ``pack_windows``. The plan is independent of input partitioning. Sequence ids are
    unique but may have gaps. Other columns pass through, so drop ``ids`` first if only the plan is needed; existing
    ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows are all packed, and ties in length are broken
    by ``doc_id`` and ``start``. A length that is null or outside 0 to ``capacity`` fails the job.
    """
    stored = store(chunks.drop("sequence_id", "offset"))
    n_pools = max(1, math.ceil(stored.rows / pool_pieces))

    def pack_pool(key: tuple[pa.Scalar], pool: pa.Table) -> pa.Table:
        pool = pa.Table.from_struct_array(pool.column("piece")).sort_by(
            [(name, "ascending") for name in _PIECE_ORDER]
        )
        lengths = column_to_numpy(pool, "length").tolist()
        sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
        for window_index, chunk_indices in enumerate(pack_windows(lengths, capacity)):
            offset = 0
            for index in sorted(chunk_indices):
                sequence_ids[index], offsets[index] = window_index * n_pools, offset
                offset += lengths[index]
        return pool.append_column(
            "sequence_id", [sequence_ids + key[0].as_py()]
        ).append_column("offset", [offsets])

    schema = (
        StructType([*stored.frame.schema])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return (
        assign_pools(stored.frame, n_pools, 2 * pool_pieces)
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )


def assign_pools(chunks: DataFrame, pools: int, crowd: int) -> DataFrame:
    """Wrap each materialized row in a ``piece`` struct and assign its ``pool`` by hashing ``doc_id`` and ``start``.

    Duplicate or null ids hash to the same pool and cause skew, so any pool with more than ``crowd`` rows is
    redistributed round-robin across all pools.
    """
    pool = pmod(xxhash64("doc_id", "start"), lit(pools))
    hashed_df = chunks.select(pool.alias("pool"), struct("*").alias("piece"))
    skewed_pools = store(
        hashed_df.groupBy("pool").count().filter(col("count") > crowd).select("pool")
    )
    if not skewed_pools.rows:
        return hashed_df
    skewed_df = lookup_join(hashed_df, skewed_pools, "pool", "semi").select(
        "piece", monotonically_increasing_id().alias("row")
    )
    numbered_df = with_row_number(
        skewed_df, "turn", [*(f"piece.{name}" for name in _PIECE_ORDER), "row"]
    )
    rebalanced_df = numbered_df.select((col("turn") % pools).alias("pool"), "piece")
    return lookup_join(hashed_df, skewed_pools, "pool", "anti").unionByName(
        rebalanced_df
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Combine packed chunks into one row per ``sequence_id`` with ``n_tokens``, ordered ``doc_ids`` and padded ``ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two, as those can be batched unpadded.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    n_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    return sequences.select(
        "sequence_id", n_tokens, doc_ids, concat(token_ids, padding).alias("ids")
    )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack chunks into balanced windows of at most ``capacity`` tokens and return each window's chunk indices.

    Starts from a lower bound on the number of windows. While any window exceeds the capacity, retries with
    enough additional windows to hold the total overflow.
    """
    if not all(0 <= length <= capacity for length in lengths):
        raise ValueError(f"every piece must have 0 to {capacity} tokens")
    full_windows = [
        [index] for index, length in enumerate(lengths) if length == capacity
    ]
    remaining = {
        index: length for index, length in enumerate(lengths) if length < capacity
    }
    n_windows = max(
        1,
        math.ceil(sum(remaining.values()) / capacity),
        sum(2 * length > capacity for length in remaining.values()),
    )
    while True:
        windows = partition_by_differencing(remaining, n_windows)
        overflow = sum(max(0, load - capacity) for load, _ in windows)
        if not overflow:
            return full_windows + [indices for _, indices in windows]
        n_windows += math.ceil(overflow / capacity)


def partition_by_differencing(lengths: dict[int, int], n_windows: int) -> list[Window]:
    """Partition chunks into ``n_windows`` windows using the largest differencing method.

    Each chunk starts as its own partial partition. The two with the largest load spread are merged, pairing the most
    loaded windows of one with the least loaded of the other, until one remains. Each partition is a heap of only
    its non-empty windows, so merge cost scales with the smaller partition rather than with ``n_windows``.
    """
    partitions = [
        (-length, index, length, [(length, [index])])
        for index, length in lengths.items()
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_load, larger = heapq.heappop(partitions)
        _, _, other_max_load, smaller = heapq.heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        n_empty = min(n_windows - len(larger), len(smaller))
        least_loaded = [(0, []) for _ in range(n_empty)] + [
            heapq.heappop(larger) for _ in range(len(smaller) - n_empty)
        ]
        max_load = max(max_load, other_max_load)
        for (load, indices), (other_load, other_indices) in zip(
            least_loaded, sorted(smaller, reverse=True)
        ):
            indices += other_indices
            heapq.heappush(larger, (load + other_load, indices))
            max_load = max(max_load, load + other_load)
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heapq.heappush(
            partitions, (min_load - max_load, partition_id, max_load, larger)
        )
    return sorted(partitions[0][3], reverse=True) if partitions else []
