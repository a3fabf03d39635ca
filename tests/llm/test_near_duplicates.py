"""Check near-duplicate groups against an all-pairs comparison, including with skewed LSH buckets."""

from itertools import combinations

import numpy as np
import pytest

from reelrank.llm import near_duplicates as operator
from reelrank.llm import queries
from reelrank.llm.minmax_hash import MinMaxHash
from reelrank.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    lower_case_words,
    random_text,
    rng,
    read_sample_table,
)
from tests.support import collect_sorted_rows


def brute_force_duplicate_groups(ids, texts, threshold_pct):
    shingles = {}
    for doc_id, words in zip(ids, map(lower_case_words, texts)):
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, len(words) > 0))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (overlap := len(left & right)) and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            groups |= dict.fromkeys(
                merged := groups[left_id] | groups[right_id], merged
            )
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            min(groups[doc_id]) == doc_id,
        )
        for doc_id in ids
    )


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    shingles = rng().integers(1 << 63, size=(4000, 4), dtype=np.uint64)
    hasher = MinMaxHash(bands=4, band_permutations=4)

    left = hasher.signatures(list(shingles[:, :3]))
    right = hasher.signatures(list(shingles[:, 1:]))
    estimates = (left == right).mean(axis=(1, 2))

    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.8 * (0.5 * 0.5 / 32)


def test_duplicate_groups_match_brute_force_on_sample_documents(spark, small_dir):
    docs = read_sample_table(small_dir, "documents")
    assert collect_sorted_rows(
        queries.duplicate_groups(spark, small_dir)
    ) == brute_force_duplicate_groups(docs.doc_id, docs.text, 85)


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    at_threshold = [numbered_words(0, 104), numbered_words(0, 84)]
    below_threshold = [numbered_words(200, 304), numbered_words(200, 283)]
    chain = [
        numbered_words(1000 + 10 * step, 1104 + 10 * step)
        for step in (3, 0, 5, 1, 4, 2)
    ]
    long_texts = [numbered_words(10**4, 10**5), numbered_words(10**4 + 9, 10**5)]
    short_texts = ["ONE", "éé", "ÉÉ", "a a a a a", "a a a a a a", "a a a a"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *short_texts,
        *at_threshold,
        *below_threshold,
        *chain,
        *long_texts,
    ]

    assert collect_sorted_rows(
        near_duplicates(make_docs_df(spark, texts))
    ) == brute_force_duplicate_groups(range(len(texts)), texts, 80)


def test_skewed_buckets_yield_exact_groups_with_bounded_comparisons(spark, monkeypatch):
    generator, prefix = rng(), numbered_words(0, 64)
    prefixed_texts = [
        f"{prefix} {random_text(generator, n_words)}"
        for n_words in generator.integers(1, 40, 400)
    ]
    near_duplicate_texts = [f"{text} again" for text in prefixed_texts[:40]]
    # Overlapping windows of one text, so every shingle is common and the documents match transitively.
    overlapping_texts = [
        numbered_words(1000 + start, 1104 + start)
        for start in generator.integers(0, 150, 30)
    ]
    texts = [*prefixed_texts, *near_duplicate_texts, *overlapping_texts]
    pair_counts = []
    original_confirm = operator._CandidateGraph._confirm

    def confirm_spy(graph, pairs):
        pair_counts.append(pairs.rows)
        return original_confirm(graph, pairs)

    monkeypatch.setattr(operator._CandidateGraph, "_confirm", confirm_spy)
    groups_df = near_duplicates(
        make_docs_df(spark, texts), hashing=MinMaxHash(bands=12, band_permutations=1)
    )

    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(
        range(len(texts)), texts, 80
    )
    assert len(pair_counts) > 1 and sum(pair_counts) < 15 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, tiny_limits
):
    texts = [
        numbered_words(0, 50),
        numbered_words(0, 50),
        numbered_words(0, 51),
        None,
        None,
        "no id",
    ]
    docs_df = make_docs_df(spark, texts, [1, 1, 2, 3, 4, None])

    deduplicated_df = drop_near_duplicates(docs_df.select("text", "score", "doc_id"))

    assert collect_sorted_rows(deduplicated_df) == [
        (None, "clash", 3),
        (None, "clash", 4),
        (numbered_words(0, 50), "clash", 1),
    ]
