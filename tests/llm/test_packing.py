"""Check that each token is packed exactly once and that sequences are contiguous, within capacity and nearly full."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import queries
from reelrank.llm.packing import (
    assemble_sequences,
    split_documents,
    assign_pools,
    partition_by_differencing,
    pack_windows,
    pack,
)
from reelrank.llm.tokens import Vocabulary, resolve_tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file(queries.WORD_VOCABULARY))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_json(
        resolve_tokenizer_file(queries.WORD_VOCABULARY), end_id=1
    )


def assert_contiguous(pieces, group_column, offset_column):
    sorted_pieces = pieces.sort_values([group_column, offset_column])
    assert list(sorted_pieces[offset_column] + sorted_pieces.length) == list(
        sorted_pieces.groupby(group_column).length.cumsum()
    )


def test_partition_by_differencing_matches_textbook_example():
    lengths = dict(enumerate([8, 7, 6, 5, 4]))
    assert [load for load, _ in partition_by_differencing(lengths, 2)] == [16, 14]
    assert [load for load, _ in partition_by_differencing(lengths, 3)] == [11, 11, 8]


def test_window_count_increases_when_capacity_is_exceeded():
    assert [
        len(pack_windows([8, 7, 6, 5, 4], capacity)) for capacity in (30, 16, 15, 8)
    ] == [1, 2, 3, 5]
    with pytest.raises(ValueError, match="0 to 7 tokens"):
        pack_windows([8], 7)


@given(st.lists(st.integers(0, 20), max_size=60))
@settings(deadline=None)
def test_pack_windows_assigns_each_piece_exactly_once(lengths):
    windows = pack_windows(lengths, 20)
    assert sorted(piece for window in windows for piece in window) == list(
        range(len(lengths))
    )
    assert all(sum(lengths[piece] for piece in window) <= 20 for window in windows)


def test_packs_sample_documents_with_little_padding(spark, small_dir, ids_of):
    pieces = queries.packed_sequences(spark, small_dir).toPandas()

    docs = read_sample_table(small_dir, "documents")
    tokens_by_doc = dict(zip(docs.doc_id, map(ids_of, docs.text)))
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for piece in pieces.itertuples():
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
    assert_contiguous(pieces, "doc_id", "start")
    assert_contiguous(pieces, "sequence_id", "offset")
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.95 * 2048


def test_packs_edge_case_and_duplicate_rows_regardless_of_partitioning(
    spark, vocabulary, ids_of
):
    texts = [*EDGE_CASE_TEXTS, "long " * 1000, "twice", "twice", "no id"]
    docs_df = make_docs_df(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    pieces_df = with_conflicting_columns(
        split_documents(docs_df, vocabulary, capacity=12)
    )

    packed_df = pack(pieces_df, capacity=12, pool_pieces=20)

    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack(pieces_df.repartition(5), capacity=12, pool_pieces=20)
    )
    assert_contiguous(packed_df.toPandas(), "sequence_id", "offset")
    packed_token_ids = []
    for sequence in assemble_sequences(packed_df, capacity=12, pad_id=70_000).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        pad_length = 0 if sequence.n_tokens in (1, 2, 4, 8) else 12 - sequence.n_tokens
        assert token_ids[sequence.n_tokens :] == [70_000] * pad_length
        packed_token_ids += token_ids[: sequence.n_tokens]
    assert sorted(packed_token_ids) == sorted(np.concatenate([*map(ids_of, texts)]))


def test_skewed_and_null_doc_ids_are_distributed_across_all_pools(spark, any_limits):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS doc_id"
    pieces_df = spark.range(900).selectExpr(
        doc_id_expr,
        "0L AS start",
        "1 + id % 2 AS length",
        "'clash' AS pool",
        "1 AS piece",
    )

    pool_sizes = (
        assign_pools(pieces_df, pools=30, crowd=60)
        .groupBy("pool")
        .count()
        .toPandas()["count"]
    )
    packed_df = pack(pieces_df, capacity=12, pool_pieces=30)

    assert len(pool_sizes) == 30 and pool_sizes.max() <= 60
    assert collect_sorted_rows(
        packed_df.select(pieces_df.columns)
    ) == collect_sorted_rows(pieces_df)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack(pieces_df.repartition(5), capacity=12, pool_pieces=30)
    )
    assert_contiguous(packed_df.toPandas(), "sequence_id", "offset")


def test_sequence_with_power_of_two_length_is_not_padded(spark, vocabulary, ids_of):
    packed_df = pack(split_documents(make_docs_df(spark, ["a b c"]), vocabulary))
    assert collect_sorted_rows(assemble_sequences(packed_df)) == [
        (0, 4, [0], ids_of("a b c").tobytes())
    ]
