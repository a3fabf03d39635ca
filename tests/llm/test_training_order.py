"""Check that shards contain the corpus token stream exactly once, in an order determined only by the shuffle key."""

import zlib

import numpy as np
import pytest
import tiktoken

from reelrank.errors import PathExistsError
from reelrank.llm import queries, training_order
from reelrank.llm.feistel import FeistelPermutation
from reelrank.llm.tokens import (
    SPLIT_PATTERN,
    Vocabulary,
    read_ranks,
    resolve_tokenizer_file,
)
from reelrank.llm.training_order import read_sequences, write_training_order
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, read_sample_table
from tests.support import stopped_at

EOT_TOKEN_ID = 50256


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_ranks(resolve_tokenizer_file(queries.BYTE_VOCABULARY))


def assert_token_stream(index, folder, texts):
    """Assert that the shards, unshuffled using the index, contain the tokenized texts followed only by padding."""
    ranks = read_ranks(resolve_tokenizer_file(queries.BYTE_VOCABULARY))
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        token
        for text in texts
        for token in (*encoding.encode_ordinary(text or ""), EOT_TOKEN_ID)
    ]
    index = index.toPandas().sort_values("slot")
    records = np.array(list(read_sequences(folder)))

    assert (
        list(index.slot)
        == sorted(index.sequence_id)
        == list(range(len(records)))
        != list(index.sequence_id)
    )
    assert list(index.record_crc32) == [*map(zlib.crc32, records)]
    assert index.n_tokens.sum() == len(expected)
    token_stream = records[np.argsort(index.sequence_id.to_numpy())].ravel().tolist()
    assert token_stream == expected + [EOT_TOKEN_ID] * (
        -len(expected) % records.shape[1]
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    slots = FeistelPermutation(size, "key").forward(np.arange(size))
    assert (
        sorted(slots)
        == list(FeistelPermutation(size, "key").backward(slots))
        == list(range(size))
    )


def test_different_keys_produce_uncorrelated_orders_even_for_large_domains():
    values = np.arange(5000)
    orders = [
        values,
        *(
            FeistelPermutation(size, key).forward(values)
            for size, key in ((5000, "a"), (5000, "b"), (10**15, "c"))
        ),
    ]
    assert np.abs(np.corrcoef(orders) - np.eye(4)).max() < 0.05
    with pytest.raises(ValueError, match="only 0 to 4"):
        FeistelPermutation(5, "a").forward(np.array([5]))


def test_sample_documents_round_trip_through_shards(spark, small_dir, tmp_path):
    index_df = queries.training_shards(spark, small_dir, keep_in=str(tmp_path))
    assert_token_stream(
        index_df,
        str(tmp_path / "shards"),
        read_sample_table(small_dir, "documents").sort_values("doc_id").text,
    )


def test_edge_case_rows_round_trip_and_reader_resumes_across_shards(
    spark, vocabulary, tmp_path, tiny_limits
):
    texts = ["no id", *EDGE_CASE_TEXTS, "long " * 300, "twice"]
    output_dir = tmp_path / "with space"
    docs_df = make_docs_df(
        spark, [*texts, "twice"], [None, *range(len(texts) - 2), 99, 99]
    ).repartition(3)

    index_df = write_training_order(
        docs_df,
        str(output_dir),
        vocabulary,
        "key",
        sequence_length=16,
        shard_sequences=5,
    )

    assert_token_stream(index_df, str(output_dir), texts)
    records = [record.tobytes() for record in read_sequences(str(output_dir))]
    for first_slot in (5, 13, len(records), len(records) + 9):
        assert [
            record.tobytes() for record in read_sequences(str(output_dir), first_slot)
        ] == records[first_slot:]
    for entry in index_df.collect():
        assert (output_dir / f"shard-{entry.shard:07d}.bin").read_bytes()[
            entry.byte_offset :
        ][:32] == records[entry.slot]


def test_failed_job_leaves_no_output_and_existing_path_is_not_overwritten(
    spark, vocabulary, tmp_path
):
    args = make_docs_df(spark, ["one"]), str(tmp_path / "shards"), vocabulary, "key"

    with stopped_at(training_order, "write_note"):
        write_training_order(*args)
    (tmp_path / "shards").mkdir()
    with pytest.raises(PathExistsError):
        write_training_order(*args)
