"""Tests that the recursive BPE queries match tiktoken's token ids and that decoding restores the text."""

import hashlib

import numpy as np
import pytest
import tiktoken

from reelrank.llm import queries
from reelrank.llm.byte_pairs import BytePairTokenizer
from reelrank.llm.tokens import SPLIT_PATTERN, read_ranks, resolve_tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    rng,
    read_sample_table,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_file(queries.BYTE_VOCABULARY))


def expected_token_ids(ranks, texts):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()
        for text in texts
    ]


def test_sample_document_digests_match_reference(spark, small_dir, ranks):
    docs = read_sample_table(small_dir, "documents").sort_values("doc_id")

    assert collect_sorted_rows(queries.byte_pair_round_trip(spark, small_dir)) == [
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            docs.doc_id, docs.text, expected_token_ids(ranks, docs.text)
        )
    ]


def test_round_trips_edge_cases_merge_ties_and_long_words(spark, ranks):
    tie_texts = [
        "aaa",
        "aaaaa",
        "." * 47,
        "." * 49,
        "a" * 100_001,
        "ab" * 500 + " " * 333 + "0" * 999,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *tie_texts,
        random_text(rng(), 100).replace(" ", ""),
        "to be or not " * 150_000,
    ]
    tokenizer = BytePairTokenizer(ranks)

    encoded = make_docs_df(spark, texts).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )

    assert collect_sorted_rows(
        encoded.withColumn("decoded", tokenizer.decode("ids"))
    ) == [
        (doc_id, ids, (texts[doc_id] or "").encode())
        for doc_id, ids in enumerate(expected_token_ids(ranks, texts))
    ]


def test_merges_lowest_rank_first_then_leftmost(spark):
    tokenizer = BytePairTokenizer(
        {bytes([byte]): byte for byte in range(256)}
        | {b"bc": 256, b"ab": 257, b"aa": 258}
    )

    encoded = collect_sorted_rows(
        make_docs_df(spark, ["abc", "aaa"]).select("doc_id", tokenizer.encode("text"))
    )

    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in encoded] == [
        [ord("a"), 256],
        [258, ord("a")],
    ]
    assert (
        collect_sorted_rows(
            make_docs_df(spark, []).select(tokenizer.round_trip("text"))
        )
        == []
    )
    assert collect_sorted_rows(
        spark.sql("SELECT binary(NULL) AS ids").select(tokenizer.decode("ids"))
    ) == [(b"",)]
    with pytest.raises(Exception, match="no token has the id 259"):
        spark.sql("SELECT X'03010000' AS ids").select(tokenizer.decode("ids")).collect()


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairTokenizer({b"a": 0})
