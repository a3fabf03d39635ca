"""Check that text statistics match a pure-Python reference and that both quality filters generalise to unseen text."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import queries
from reelrank.llm.isolation_forest import IsolationForest
from reelrank.llm.positive_unlabelled import estimate_prior, minimise_risk
from reelrank.llm.quality_classifier import train_quality_model, quality_score
from reelrank.llm.quality_rules import apply_quality_rules
from reelrank.llm.text_statistics import count_all
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    rng,
    read_sample_table,
    split_words,
)
from tests.support import collect_sorted_rows

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    characters = "".join(words)
    n_symbols = sum(character in "#*$%&|<>" for character in characters)
    return (
        len(words),
        len(characters),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic texts and quality labels. Every tenth text is low quality: all upper case or all digits."""
    generator = rng()
    texts = [
        random_text(generator, n_words) for n_words in generator.integers(100, 300, 600)
    ]
    texts[::20], texts[10::20] = map(str.upper, texts[::20]), [
        random_text(generator, 150, "0123456789") for _ in texts[10::20]
    ]
    return texts, np.arange(600) % 10 > 0


@given(st.lists(st.text("ab#é  \n\n\r\xa0", max_size=40), min_size=1, max_size=5))
@settings(deadline=None, max_examples=300)
def test_text_statistics_match_reference(texts):
    stats = count_all(pa.array(texts)).to_pylist()
    assert [tuple(row[name] for name in BASE_COUNTS) for row in stats] == [
        *map(plain_counts, texts)
    ]


def test_isolation_forest_scores_outlier_highest():
    features = np.vstack([rng().normal(size=(500, 2)), [[7, -7]]])

    scores = IsolationForest.grow(features, trees=100, tree_rows=256, seed=0).anomaly(
        features
    )

    assert scores.argmax() == 500 and scores[500] > 0.7 > 0.5 > np.median(scores)
    assert list(
        IsolationForest.grow(np.ones((9, 2)), 3, 8, 0).anomaly(features[:2])
    ) == pytest.approx([0.5, 0.5])


def test_rule_verdicts_match_sample_labels(spark, medium_dir):
    result = (
        queries.rule_verdicts(spark, medium_dir)
        .toPandas()
        .merge(read_sample_table(medium_dir, "documents"))
    )

    assert list(result[BASE_COUNTS].itertuples(index=False)) == [
        *map(plain_counts, result.text)
    ]
    assert list(result.base_failed) == list(
        (result.n_words < 50) | (2 * result.n_repeat_words > result.n_words)
    )
    assert len(result) == 1000 and not (result.kept & result.base_failed).any()
    labelled = result[~result.base_failed].merge(
        read_sample_table(medium_dir, "labels")
    )
    assert (labelled.kept == labelled.quality).mean() > 0.99


def test_rules_generalise_to_unlabelled_texts_and_handle_edge_cases(spark, corpus):
    texts, is_good = corpus
    labels = [
        *enumerate(is_good[:300].astype(int).tolist()),
        (301, None),
        (302, 7),
        (None, 0),
        (1, 1),
    ]
    edge_cases = [*EDGE_CASE_TEXTS, "again and again " * 100_000]
    docs_df = make_docs_df(
        spark,
        [*texts, texts[1], *edge_cases],
        [*range(600), 1, *[None] * len(edge_cases)],
    )

    result_df = apply_quality_rules(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )

    kept_by_id = dict(result_df.select("doc_id", "kept").collect())
    assert (
        np.mean([kept_by_id[doc_id] == is_good[doc_id] for doc_id in range(300, 600)])
        > 0.98
    )
    edge_cases_df = result_df.where("doc_id IS NULL").select(*BASE_COUNTS, "kept")
    assert collect_sorted_rows(edge_cases_df) == sorted(
        (*plain_counts(text), False) for text in edge_cases
    )
    first, second = result_df.where("doc_id = 1").collect()
    assert first == second


def test_only_base_rules_apply_without_labels(spark):
    unique_words = [f"w{number}" for number in range(50)]
    texts = [
        " ".join(words)
        for words in (
            unique_words,
            unique_words[1:],
            unique_words + ["x"] * 50,
            unique_words + ["x"] * 51,
        )
    ]

    result_df = apply_quality_rules(
        make_docs_df(spark, texts),
        spark.createDataFrame([], "doc_id long, quality int"),
    )

    assert collect_sorted_rows(result_df.select("doc_id", "kept")) == [
        (0, True),
        (1, False),
        (2, True),
        (3, False),
    ]


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_pu_learning_recovers_class_prior_and_decision_boundary(prior):
    generator = rng()

    def sample_features(is_positive):
        centres = np.where(is_positive, 2, -2)
        return np.column_stack(
            [
                np.ones(len(centres)),
                generator.normal(centres),
                generator.normal(centres),
            ]
        )

    true_labels = generator.random(5000) < prior
    positives = sample_features(np.ones(2000, bool))
    unlabelled = sample_features(true_labels)

    estimated_prior = estimate_prior(positives, unlabelled)

    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert (
        (unlabelled @ minimise_risk(positives, unlabelled, estimated_prior) > 0)
        == true_labels
    ).mean() > 0.97


def test_classifier_predicts_labels_of_held_out_documents(spark, medium_dir):
    result = queries.quality_scores(spark, medium_dir).toPandas()

    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result.doc_id
    ]
    assert len(result) == 1000 and list(result.predicted) == list(result.score >= 0.5)
    held_out = result[result.held_out].merge(read_sample_table(medium_dir, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_classifier_rejects_low_quality_texts_without_negative_labels_and_scores_edge_cases(
    spark, corpus
):
    texts, is_good = corpus
    trusted_df = spark.createDataFrame(
        zip([None, 1, *np.flatnonzero(is_good[:300]).tolist()]), "doc_id long"
    )
    model = train_quality_model(make_docs_df(spark, texts), trusted_df, sample_rows=500)
    docs_df = make_docs_df(spark, [*texts[300:], *EDGE_CASE_TEXTS, "long " * 200_000])

    scores = np.array(
        [
            score
            for _, score in collect_sorted_rows(
                docs_df.select("doc_id", quality_score("text", model))
            )
        ]
    )

    assert model.prior == pytest.approx(0.9, abs=0.06)
    assert ((scores[:300] >= 0.5) == is_good[300:]).mean() > 0.97
    assert scores[300] == scores[301] and ((0 <= scores) & (scores <= 1)).all()


def test_classifier_accepts_all_texts_without_trusted_documents(spark):
    docs_df = make_docs_df(spark, [None, "text"])
    assert (
        collect_sorted_rows(
            docs_df.select(
                quality_score("text", train_quality_model(docs_df, docs_df.limit(0)))
                >= 0.5
            )
        )
        == [(True,)] * 2
    )
