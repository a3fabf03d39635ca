"""Check the HMM recursions against brute-force path enumeration, and scores against a count-based reference."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from reelrank.llm import queries
from reelrank.llm.hidden_markov import HiddenMarkov
from reelrank.llm.language_model import (
    compute_expected_counts,
    score_texts,
    train_language_model,
)
from reelrank.llm.word_counts import END, FIRST_WORD, RARE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    lower_case_words,
    rng,
    read_sample_table,
)
from tests.support import collect_sorted_rows

MARKOV = HiddenMarkov(rng().random((3, 1 + 3 + 4))).normalised()
SEQUENCES = [[1, 2, 0], [0], [3, 3, 1, 2, 0], [2, 1, 0]]


def enumerate_state_paths(symbols):
    for path in product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(
            MARKOV.transitions[transition] for transition in pairwise(path)
        )
        yield path, MARKOV.start[path[0], 0] * transition_prob * MARKOV.emissions[
            path, symbols
        ].prod()


def tokenize(text):
    return [*lower_case_words(text), ""]


def expected_unigram_stats(text, counts):
    tokens = tokenize(text)
    total = counts.total() + len(counts) + 1
    n_known = sum(token in counts for token in tokens)
    return (
        len(tokens),
        n_known,
        math.fsum(math.log10((counts[token] + 1) / total) for token in tokens),
    )


def test_forward_algorithm_matches_sum_over_all_paths():
    scores = MARKOV.log10_likelihoods(
        np.concatenate(SEQUENCES), np.array([*map(len, SEQUENCES)])
    )
    assert list(10**scores) == pytest.approx(
        [
            sum(prob for _, prob in enumerate_state_paths(symbols))
            for symbols in SEQUENCES
        ]
    )


def test_expected_counts_across_partitions_match_brute_force(spark):
    expected = HiddenMarkov(np.zeros_like(MARKOV.table))
    for symbols in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(symbols))
        for path, prob in enumerate_state_paths(symbols):
            expected.start[path[0]] += prob / likelihood
            for transition in pairwise(path):
                expected.transitions[transition] += prob / likelihood
            np.add.at(expected.emissions, (path, symbols), prob / likelihood)
    encoded_df = spark.createDataFrame(
        [(np.array(sequence, np.uint16).tobytes(),) for sequence in SEQUENCES],
        "symbols binary",
    )

    np.testing.assert_allclose(
        compute_expected_counts(encoded_df.repartition(2), MARKOV).table,
        expected.table,
        rtol=1e-6,
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    result = (
        queries.language_model_scores(spark, medium_dir)
        .toPandas()
        .merge(read_sample_table(medium_dir, "documents"))
    )

    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in result.doc_id
    ]
    counts = Counter(
        token for text in result.text[~result.held_out] for token in tokenize(text)
    )
    assert len(result) == 1000 and set(result.train_tokens) == {counts.total()}
    expected = [expected_unigram_stats(text, counts) for text in result.text]
    np.testing.assert_allclose(
        result[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-10
    )
    held_out = result[result.held_out]
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2


def test_scores_match_reference_for_edge_case_texts_and_rare_words(spark):
    train_texts = [*EDGE_CASE_TEXTS, "a b a b c a", "a b a b c a", "b d"]
    texts = [*EDGE_CASE_TEXTS, "A d never " * 20_000, "c d", "c d", "d"]
    ids = [*range(len(texts) - 3), 99, 99, None]
    model = train_language_model(
        make_docs_df(spark, train_texts), states=3, iterations=1, frequent_words=2
    )

    scores = collect_sorted_rows(score_texts(make_docs_df(spark, texts, ids), model))

    counts = Counter(token for text in train_texts for token in tokenize(text))
    symbols = {"": END, "a": FIRST_WORD, "b": FIRST_WORD + 1}
    rare_total = 1 + sum(
        count + 1 for token, count in counts.items() if token not in symbols
    )

    def log10_probability(text):
        log_prob = 0
        state_probs = model.markov.start[:, 0]
        for token in tokenize(text):
            token_prob = 1 if token in symbols else (counts[token] + 1) / rare_total
            state_probs = (
                state_probs
                * model.markov.emissions[:, symbols.get(token, RARE)]
                * token_prob
            )
            log_prob = log_prob + math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.markov.transitions
        return log_prob

    assert [row[0] for row in scores] == [None, *ids[:-1]]
    expected = [
        (*expected_unigram_stats(text, counts), log10_probability(text))
        for text in (texts[-1], *texts[:-1])
    ]
    np.testing.assert_allclose([row[1:] for row in scores], expected, rtol=1e-9)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(make_docs_df(spark, []), iterations=1)
    scores_df = score_texts(make_docs_df(spark, ["a b"]), model)
    assert collect_sorted_rows(scores_df) == [
        (0, 3, 0, 0.0, pytest.approx(3 * math.log10(0.5)))
    ]
