"""Tests for language identification: Viterbi decoding, filtering by script and held-out accuracy."""

import zlib
from itertools import product

import numpy as np
import pytest

from reelrank.errors import BadInputError
from reelrank.llm import queries
from reelrank.llm.language_id import (
    viterbi_decode,
    identify_language,
    train_language_profiles,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    rng,
    read_sample_table,
)

# Alphabets of three synthetic languages.
LETTERS = {"north": "etaoinshr", "south": "aiuklmnpé", "east": "абвгдеик"}


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        (lang, random_text(rng(), 900 - 100 * i, alphabet))
        for i, (lang, alphabet) in enumerate(LETTERS.items())
    ]
    return spark.createDataFrame(
        [*rows, (None, "x"), ("und", "y"), ("digits", "12"), ("none", None)],
        ["lang", "text"],
    )


@pytest.fixture(scope="module")
def identified(spark, lessons):
    def predict(texts, profiles=train_language_profiles(lessons)):
        return [
            prediction
            for (prediction,) in make_docs_df(spark, texts)
            .select(identify_language("text", profiles))
            .collect()
        ]

    return predict


def test_viterbi_matches_brute_force():
    generator = rng()
    lengths = np.array([3, 0, 6, 1, 6, 5])
    scores = generator.normal(size=(3, 40))
    codes = generator.integers(40, size=lengths.sum())

    labels = viterbi_decode(scores, codes, lengths, switch_penalty=0.8)

    def score_path(path, words):
        return sum(
            scores[label, word] for label, word in zip(path, words)
        ) - 0.8 * np.count_nonzero(np.diff(path))

    for words, path in zip(
        *(np.split(values, lengths.cumsum()[:-1]) for values in (codes, labels))
    ):
        best_score = max(
            score_path(candidate, words)
            for candidate in product(range(3), repeat=len(words))
        )
        assert score_path(path, words) == pytest.approx(best_score)


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    result = (
        queries.document_languages(spark, medium_dir)
        .toPandas()
        .merge(read_sample_table(medium_dir, "documents"))
    )

    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.98
    assert len(result) == 1000 and result.score.between(0, 1).all()


def test_spans_split_on_language_switches_but_ignore_single_outlier_word(identified):
    north, south, east = (
        random_text(rng(1), n_words, alphabet)
        for n_words, alphabet in zip((60, 30, 1), LETTERS.values())
    )

    mixed, with_outlier = identified(
        [f"\n {south} {east}  {north} ", f"{north} kulép {north}"]
    )

    east_start = len(south) + 3
    north_start = len(south) + len(east) + 5
    assert [tuple(span) for span in mixed.spans] == [
        ("south", 0, east_start),
        ("east", east_start, north_start),
        ("north", north_start, north_start + len(north) + 1),
    ]
    assert mixed.lang == "north" and 0.55 < mixed.score < 0.75
    assert [span.lang for span in with_outlier.spans] == ["north"]


def test_handles_edge_case_texts(identified):
    texts = [*EDGE_CASE_TEXTS, "映画", random_text(rng(2), 50, LETTERS["south"]) * 1000]

    predictions = identified(texts * 2)

    assert predictions[: len(texts)] == predictions[len(texts) :]
    for text, (lang, score, spans) in zip(texts, predictions):
        if any(map(str.isalpha, text or "")):
            assert (
                lang in LETTERS
                and 0 <= score <= 1
                and (spans[0].start, spans[-1].end) == (0, len(text))
            )
        else:
            assert (lang, score, spans) == ("und", 0, [])
    assert [prediction[:2] for prediction in predictions[-2:]] == [
        ("north", 0),
        ("south", 1),
    ]


def test_handles_zero_languages_and_enforces_max_languages(lessons, identified):
    assert (
        identified(["text"], train_language_profiles(lessons.limit(0)))
        == identified([None])
        == [("und", 0, [])]
    )
    with pytest.raises(BadInputError, match="more than 2"):
        train_language_profiles(lessons, max_languages=2)
