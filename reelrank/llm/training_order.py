"""Write a corpus as pre-shuffled token shards, in the order a trainer will read them.

Documents are concatenated in ``doc_id`` order into one token stream, which is split into fixed-length sequences. A
keyed permutation assigns each sequence a slot, and each range of slots is written as one file of fixed-size
records. A trainer reads the files sequentially and needs only a slot number to resume.

The output folder contains ``shard-<number>.bin``, the Parquet table ``index``, and the ``ShardLayout`` in
``layout.json``.
"""

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm.feistel import FeistelPermutation
from reelrank.llm.task_files import make_folder, whole_file
from reelrank.llm.text import (
    Kernel,
    from_raw_bytes,
    sanitize_text,
    run_bounds,
    iter_slices,
    apply_text_kernel,
)
from reelrank.llm.tokens import Vocabulary, split_at_multiples, flatten_token_ids
from reelrank.operators.scale.arrays import column_to_numpy
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.ranking import with_running_sum
from reelrank.operators.scale.sizes import store
from reelrank.sources.files import staged, write_note
from reelrank.sources.scratch import materialize, scratch_scope

_INDEX = pa.schema(
    {
        "slot": pa.int64(),
        "sequence_id": pa.int64(),
        "shard": pa.int32(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "record_crc32": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read the shards. Only the stream's last sequence is padded, with ``end_id``."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    id_type: str
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return math.ceil(self.n_sequences / self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize


def write_training_order(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
) -> DataFrame:
    """Atomically write documents (``doc_id``, ``text``) as token shards to a new folder and return the index.

    The index has one row per sequence: ``slot``, ``sequence_id`` (its position in the stream), ``shard``,
    ``byte_offset``, ``n_tokens`` (excluding padding), ``record_crc32`` and ``doc_ids``. The same rows and key
    produce byte-identical shards regardless of partitioning; use a different key for each epoch. A null or empty
    text is encoded as just the end-of-document token. Rows are deduplicated on id and text. Rows that share only
    the id, including a null id, are all written, ordered by text hash. Other columns are ignored, and empty input
    produces no shards.

    Texts are tokenized twice, the first time only to count tokens, to avoid storing a third copy of the token ids
    in addition to the shuffle files and the shards.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    texts = texts.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc"), "text"
    )
    with staged(spark, path) as staging_path, scratch_scope():
        positioned_docs, n_tokens = _assign_stream_offsets(texts, vocabulary)
        id_type = "<u2" if vocabulary.size <= 1 << 16 else "<u4"
        layout = ShardLayout(
            n_tokens, sequence_length, shard_sequences, id_type, vocabulary.end_id, key
        )
        pieces = positioned_docs.mapInArrow(
            partial(_tokenize_and_split, vocabulary=vocabulary, layout=layout),
            "slot long, position long, doc_id long, ids binary",
        )
        # The slot ranges are known up front, so this avoids the sampling pass of repartitionByRange.
        shard = expr(f"slot DIV {shard_sequences}").cast("int")
        sorted_pieces = pieces.repartitionById(
            max(1, layout.n_shards), shard
        ).sortWithinPartitions("slot", "position")
        write_partition = partial(
            _write_shards, folder=make_folder(spark, staging_path), layout=layout
        )
        sorted_pieces.mapInArrow(
            write_partition, from_arrow_schema(_INDEX)
        ).write.parquet(f"{staging_path}/index")
        write_note(spark, f"{staging_path}/layout.json", json.dumps(asdict(layout)))
    return spark.read.parquet(f"{path}/index")


def read_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the training sequences in ``folder`` (an absolute path or URI) from ``start_slot`` on, without Spark."""
    file_system, path = FileSystem.from_uri(folder)
    with file_system.open_input_stream(f"{path}/layout.json") as layout_file:
        layout = ShardLayout(**json.loads(layout_file.read()))
    start_shard, n_skipped = divmod(
        min(start_slot, layout.n_sequences), layout.shard_sequences
    )
    for shard in range(start_shard, layout.n_shards):
        with file_system.open_input_file(f"{path}/{_shard_name(shard)}") as file:
            file.seek(n_skipped * layout.stride if shard == start_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.id_type)


def _assign_stream_offsets(
    texts: DataFrame, vocabulary: Vocabulary
) -> tuple[DataFrame, int]:
    """Return the deduplicated documents with their start ``position`` in the stream, and the total token count."""

    def make_token_counter() -> Kernel:
        encode = vocabulary.encoder()
        return lambda batch: pa.array(np.diff(flatten_token_ids(encode(batch))[1]))

    token_counts = texts.select(
        "doc", apply_text_kernel("text", make_token_counter, "long").alias("length")
    )
    lengths = materialize(
        token_counts.groupBy("doc", "length").agg((count("*") > 1).alias("repeated"))
    )
    end_offsets = with_running_sum(lengths, "end", col("length"), ["doc"])
    positions = store(
        end_offsets.select(
            "doc", "repeated", (col("end") - col("length")).alias("position")
        )
    )
    n_tokens, has_duplicates = lengths.agg(F.sum("length"), bool_or("repeated")).first()
    positioned_docs = lookup_join(texts, positions, "doc")
    if has_duplicates:
        positioned_docs = positioned_docs.where(~col("repeated")).union(
            positioned_docs.where("repeated").distinct()
        )
    return positioned_docs.select("doc.doc_id", "position", "text"), n_tokens or 0


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    encode = vocabulary.encoder()
    permutation = FeistelPermutation(layout.n_sequences, layout.key)
    for batch in batches:
        for rows, texts in iter_slices(batch.column("text")):
            ids, offsets = flatten_token_ids(encode(texts))
            doc_positions = column_to_numpy(batch, "position")[rows]
            pieces = split_at_multiples(
                np.diff(offsets), doc_positions, layout.sequence_length
            )
            positions = doc_positions[pieces.rows] + pieces.starts
            yield pa.record_batch(
                {
                    "slot": permutation.forward(positions // layout.sequence_length),
                    "position": positions,
                    "doc_id": batch.column("doc_id").take(rows[pieces.rows]),
                    "ids": from_raw_bytes(
                        ids.astype(layout.id_type), run_bounds(pieces.lengths)
                    ),
                }
            )


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    padding = np.full(layout.sequence_length, layout.end_id, layout.id_type)
    pieces = (piece for batch in batches for piece in zip(*batch.to_pydict().values()))
    for shard, shard_pieces in groupby(
        pieces, lambda piece: piece[0] // layout.shard_sequences
    ):
        index_rows = []
        with whole_file(folder, _shard_name(shard)) as file:
            for slot, slot_pieces in groupby(shard_pieces, itemgetter(0)):
                _, positions, doc_ids, ids = zip(*slot_pieces)
                n_tokens = sum(map(len, ids)) // padding.itemsize
                record = b"".join((*ids, padding[n_tokens:]))
                file.write(record)
                sequence_id, byte_offset = (
                    positions[0] // layout.sequence_length,
                    len(index_rows) * layout.stride,
                )
                index_rows.append(
                    (
                        slot,
                        sequence_id,
                        shard,
                        byte_offset,
                        n_tokens,
                        zlib.crc32(record),
                        doc_ids,
                    )
                )
        yield pa.record_batch(list(zip(*index_rows)), schema=_INDEX)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"
