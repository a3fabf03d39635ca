"""Byte-level BPE implemented as SQL queries that DuckDB runs inside each Spark task.

Each word is represented as token-position rows, initially one per byte. A recursive query joins adjacent rows
with the merge table and merges each word's leftmost lowest-ranked pair, until no mergeable pairs remain.
Decoding joins token ids with the vocabulary and aggregates their bytes in order.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from reelrank.llm.text import (
    concatenate_runs,
    from_raw_bytes,
    apply_in_slices,
    apply_kernel,
    to_raw_bytes,
    run_bounds,
    run_indices,
    make_struct_array,
    apply_text_kernel,
)
from reelrank.llm.tokens import ID_TYPE, SPLIT_PATTERN, ChunkEncoder, flatten_token_ids
from reelrank.operators.scale.arrays import column

# A token spans the byte range [`pos`, `next`). A one-byte gap between words stops pairs from crossing word boundaries.
ENCODE_SQL = """
WITH RECURSIVE tokens(word, pos, next, id, finished) AS (
    SELECT word, pos, pos + 1, id, false FROM single_bytes
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT a.word, a.pos, a.next AS middle, b.next, merges.rank
            FROM tokens AS a
            JOIN tokens AS b ON b.pos = a.next
            JOIN merges ON merges.pair = (a.id::BIGINT << 32) + b.id
            WHERE NOT a.finished AND NOT b.finished
        ),
        leftmost AS MATERIALIZED (
            SELECT word, min((rank::BIGINT << 32) + pos) AS rank_and_pos FROM pairs GROUP BY word
        ),
        contracted AS MATERIALIZED ({contracted})
        SELECT word, pos, next, rank, false FROM contracted
        UNION ALL
        SELECT tokens.word, tokens.pos, tokens.next, tokens.id, leftmost.word IS NULL
        FROM tokens
        ANTI JOIN (SELECT pos FROM contracted UNION ALL SELECT middle FROM contracted) AS gone USING (pos)
        LEFT JOIN leftmost ON leftmost.word = tokens.word
        WHERE NOT tokens.finished
    )
)
SELECT word, id FROM tokens WHERE finished ORDER BY pos
"""

LEFTMOST_PAIR_SQL = "SELECT pairs.* FROM pairs JOIN leftmost ON pairs.pos = (rank_and_pos & 4294967295)::INTEGER"

# Select the leftmost pair and its later occurrences, taking every other one where they overlap. These would be
# merged next anyway, since a token in a trained vocabulary has a higher rank than its parts.
LEFTMOST_PAIR_AND_COPIES_SQL = """
SELECT word, pos, middle, next, rank
FROM (
    SELECT *, max(CASE WHEN overlapping THEN NULL ELSE pos END) OVER (ORDER BY pos) AS run
    FROM (
        SELECT pairs.*, lag(middle) OVER (ORDER BY pos) = pos AS overlapping
        FROM pairs JOIN leftmost ON pairs.word = leftmost.word AND pairs.rank = rank_and_pos >> 32
    )
)
QUALIFY row_number() OVER (PARTITION BY run ORDER BY pos) % 2 = 1
"""

DECODE_SQL = """
SELECT text, list(coalesce(token, error('no token has the id ' || id)) ORDER BY pos) AS tokens
FROM ids LEFT JOIN vocabulary USING (id)
GROUP BY text
ORDER BY text
"""

# Words longer than this merge all occurrences of a pair at once, to avoid needing one iteration per byte.
_LONG_WORD_BYTES = 48

# Number of input rows per query.
_QUERY_ROWS = 1 << 19


class BytePairTokenizer:
    """Holds the vocabulary and merge tables, and provides column functions for encoding and decoding.

    Null texts and null id sequences are treated as empty. Text that matches a special token is encoded as
    ordinary text. Rows are processed independently, so duplicate rows and other columns don't affect the result.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs every byte, but lacks {missing[0]}"
            )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.vocabulary = pa.table(
            {"id": pa.array(ranks.values(), pa.uint32()), "token": list(ranks)}
        )
        merges = {
            (ranks[token[:split]] << 32) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.merges = pa.table(
            {
                "pair": pa.array(merges, pa.int64()),
                "rank": pa.array(merges.values(), pa.int32()),
            }
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Each match of ``SPLIT_PATTERN`` is encoded independently."""
        return apply_text_kernel(text, lambda: _DatabaseSession(self).encode, "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, which may not be valid UTF-8. An out-of-vocabulary id fails the job."""
        return apply_kernel(
            coalesce(ids, lit(b"")), lambda: _DatabaseSession(self).decode, "binary"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode a text in one pass, returning a struct of its ``ids`` and their ``decoded`` bytes."""
        return apply_text_kernel(
            text,
            lambda: _DatabaseSession(self).round_trip,
            "struct<ids: binary, decoded: binary>",
        )


class _DatabaseSession:
    """An in-memory DuckDB session for a single Spark task."""

    def __init__(self, tables: BytePairTokenizer):
        self._byte_ids = tables.byte_ids
        self._find_words = regex.compile(SPLIT_PATTERN).findall
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(tables.merges).create("merges")
        self._database.from_arrow(tables.vocabulary).create("vocabulary")
        self.encode = ChunkEncoder(self._encode_chunks)

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return make_struct_array(ids=ids, decoded=self.decode(ids))

    def decode(self, encoded: pa.Array) -> pa.Array:
        ids, offsets = flatten_token_ids(encoded)
        counts = np.diff(offsets)
        text_indices = run_indices(counts).astype(np.int32)
        rows = pa.table(
            {
                "text": text_indices,
                "pos": np.arange(len(ids), dtype=np.int32),
                "id": ids,
            }
        )
        tokens = [pa.array([], pa.binary())]
        for start in range(0, len(ids), _QUERY_ROWS):
            tokens.append(
                column(
                    self._run(DECODE_SQL, ids=rows.slice(start, _QUERY_ROWS)), "tokens"
                ).flatten()
            )
        return concatenate_runs(pa.concat_arrays(tokens), counts)

    def _encode_chunks(self, chunks: Sequence[bytes]) -> pa.Array:
        words = [self._find_words(chunk.decode()) for chunk in chunks]
        encoded = pa.array(chain.from_iterable(words), pa.string()).dictionary_encode()
        is_long = pc.binary_length(encoded.dictionary).to_numpy() > _LONG_WORD_BYTES
        ids = [
            apply_in_slices(
                partial(self._encode_words, contracted=pair_sql),
                encoded.dictionary.filter(mask),
                _QUERY_ROWS,
            )
            for mask, pair_sql in (
                (~is_long, LEFTMOST_PAIR_SQL),
                (is_long, LEFTMOST_PAIR_AND_COPIES_SQL),
            )
            if mask.any()
        ]
        inverse_order = np.argsort(np.argsort(is_long, kind="stable"))
        return concatenate_runs(
            pa.concat_arrays(ids).take(inverse_order[encoded.indices]),
            [*map(len, words)],
        )

    def _encode_words(self, words: pa.Array, contracted: str) -> pa.Array:
        data, offsets = to_raw_bytes(words)
        word_indices = run_indices(np.diff(offsets)).astype(np.int32)
        positions = np.arange(len(data), dtype=np.int32) + word_indices
        rows = pa.table(
            {"word": word_indices, "pos": positions, "id": self._byte_ids[data]}
        )
        tokens = self._run(ENCODE_SQL.format(contracted=contracted), single_bytes=rows)
        ids = column(tokens, "id").to_numpy().astype(ID_TYPE)
        return from_raw_bytes(ids, run_bounds(np.bincount(column(tokens, "word"))))

    def _run(self, statement: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(statement).to_arrow_table()
