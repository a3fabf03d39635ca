"""Language identification for texts that may mix languages.

Each word's candidate languages are restricted to those that use its script, and are scored with character
n-grams. Viterbi decoding then finds the best label sequence for the text, with a penalty for every language
switch. Consecutive words with the same label form a span.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from reelrank.errors import BadInputError
from reelrank.llm.lockstep import TimeMajorLayout
from reelrank.llm.scripts import SCRIPT_COUNT, get_script_ids
from reelrank.llm.task_memory import release_memory_after
from reelrank.llm.text import (
    SMALL_SLICE_BYTES,
    code_points,
    apply_in_slices,
    sanitize_text,
    run_bounds,
    run_indices,
    run_sums,
    iter_slices,
    split_words,
    make_struct_array,
    apply_text_kernel,
    character_mask,
    word_start_offsets,
)
from reelrank.operators.scale.arrays import column, to_list_array, column_to_numpy
from reelrank.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_RESULT_TYPE = "struct<lang: string, score: double, spans: array<struct<lang: string, start: bigint, end: bigint>>>"

_LONGEST_GRAM = 4
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)

# A language is a candidate for a script if at least this fraction of its training words use that script.
_SCRIPT_SHARE = 0.02

# Weight of the uniform distribution mixed into each language's n-gram probabilities.
_SMOOTHING = 0.02

# Maximum penalty, in nats, that one word can give a candidate, so that a name or a typo doesn't start a new span.
_WORD_EVIDENCE = 6.0

# Limit on the size of a decoding batch, measured as text bytes times the number of languages.
_SLICE_CELLS = 32 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """The name, scripts and hashed n-gram log probabilities of each language, ordered from most to least common."""

    names: list[str]
    scripts: np.ndarray
    log_probabilities: np.ndarray


class _WordFeatures(NamedTuple):
    """The letter count and script of each word. Each array in ``grams`` holds ``places`` hash buckets per word."""

    letters: np.ndarray
    scripts: np.ndarray
    places: np.ndarray
    grams: list[np.ndarray]


def train_language_profiles(
    docs: DataFrame, max_languages: int = 256
) -> LanguageProfiles:
    """Train language profiles by counting scripts and n-grams in the full ``text`` of rows with a known ``lang``.

    Rows with a null or ``und`` language, or without letters, are ignored; duplicates are not removed. The model
    has a fixed size per language, and more than ``max_languages`` languages raise ``BadInputError``.
    """
    labelled_docs = docs.filter(col("lang") != UNDETERMINED).select(
        "lang", sanitize_text("text").alias("text")
    )
    partial_counts = labelled_docs.mapInArrow(
        lambda batches: release_memory_after(_count_features(batches)),
        "lang string, feature long, n double",
    )
    with scratch_scope():
        counts = materialize(
            partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        )
        lang_totals = (
            counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(desc("n"), "lang")
        )
        names = [row.lang for row in lang_totals.take(max_languages + 1)]
        if len(names) > max_languages:
            raise BadInputError(f"the column lang has more than {max_languages} values")
        rows = counts.toArrow()
    count_matrix = np.zeros((len(names), _BUCKETS + SCRIPT_COUNT))
    lang_indices = pc.index_in(
        column(rows, "lang"), pa.array(names, pa.string())
    ).to_numpy()
    count_matrix[lang_indices, column_to_numpy(rows, "feature")] = column_to_numpy(
        rows, "n"
    )
    ngram_probs, script_probs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(count_matrix, [_BUCKETS])
    )
    smoothed = (1 - _SMOOTHING) * ngram_probs + _SMOOTHING / _BUCKETS
    return LanguageProfiles(
        names, script_probs >= _SCRIPT_SHARE, np.log(smoothed).astype(np.float32)
    )


def identify_language(
    text: Column | str, languages: LanguageProfiles, switch_penalty: float = 12.0
) -> Column:
    """Return a struct of a text's primary ``lang``, its ``score``, and ``spans`` of (``lang``, ``start``, ``end``).

    Spans use zero-based character offsets and cover the full text. The primary language has the most letters in
    its spans; ties go to the more common language. The score is its fraction of the letters times its probability
    given those spans. Letters in a script that no language uses count against every language, so a text with only
    such letters gets the most common language and a score of 0. If the text is null or has no letters, or the
    model has no languages, the result is ``und``, 0 and no spans. ``switch_penalty`` is in nats per language switch.
    """
    decode = partial(_identify, languages=languages, switch_penalty=switch_penalty)
    slice_bytes = min(SMALL_SLICE_BYTES, _SLICE_CELLS // max(1, len(languages.names)))
    return apply_text_kernel(text, lambda: decode, _RESULT_TYPE, slice_bytes)


def viterbi_decode(
    scores: np.ndarray, codes: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the labels that maximise each sequence's sum of ``scores[label, code]`` minus switch penalties."""
    layout = TimeMajorLayout(lengths)
    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = scores.take(layout.by_step(codes), axis=1)
    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for step in layout.steps:
        step_scores = path_scores[:, step]
        step_scores += np.maximum(
            prev_scores[:, : step_scores.shape[1]], -switch_penalty
        )
        step_scores -= step_scores.max(axis=0)
        prev_scores = step_scores

    labels = path_scores.argmax(axis=0)
    keeps_label = path_scores >= -switch_penalty
    positions = np.arange(len(codes))
    next_labels = labels[:0]
    for step in reversed(layout.steps):
        active = slice(step.start, step.start + len(next_labels))
        np.copyto(
            labels[active],
            next_labels,
            where=keeps_label[next_labels, positions[active]],
        )
        next_labels = labels[step]
    return layout.by_sequence(labels)


def _extract_word_features(words: pa.Array) -> _WordFeatures:
    """Lowercase the words, keep only letters and combining marks, and hash the n-grams of each space-padded word."""
    codepoints, lengths = code_points(pc.utf8_lower(words))
    is_letter = character_mask(codepoints, str.isalpha)
    letter_counts = run_sums(is_letter, lengths)
    scripts = np.zeros(len(words), np.intp)
    scripts[letter_counts > 0] = get_script_ids(
        codepoints[is_letter][run_bounds(letter_counts)[:-1][letter_counts > 0]]
    )

    is_letter_or_mark = is_letter | character_mask(
        codepoints, lambda char: category(char).startswith("M")
    )
    ngram_counts = run_sums(is_letter_or_mark, lengths) + 1
    padded = np.insert(codepoints[is_letter_or_mark], np.cumsum(ngram_counts - 1), 0x20)
    # One n-gram ends at each position. It stops extending backwards once it reaches the space before its word.
    ngrams = []
    hashes = np.zeros_like(padded)
    can_extend = np.ones(len(padded), bool)
    for offset in range(_LONGEST_GRAM):
        shifted = np.roll(padded, offset)
        hashes = ((hashes >> 15) ^ hashes ^ (shifted * can_extend)) * _HASH_FACTOR
        can_extend &= (shifted != 0x20) | (offset == 0)
        ngrams.append((hashes >> (32 - _BUCKET_BITS)).astype(np.intp))
    return _WordFeatures(letter_counts, scripts, ngram_counts, ngrams)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(_BUCKETS + SCRIPT_COUNT))
    for batch in batches:
        for lang in batch.column("lang").unique():
            counts = counts_by_lang[lang.as_py()]
            lang_texts = batch.column("text").filter(
                pc.equal(batch.column("lang"), lang)
            )
            for _, texts in iter_slices(lang_texts, SMALL_SLICE_BYTES):
                words = split_words(texts)
                features = _extract_word_features(words.distinct)
                word_counts = np.bincount(words.codes) * (features.letters > 0).astype(
                    float
                )
                ngram_weights = np.repeat(word_counts, features.places)
                counts[:_BUCKETS] += sum(
                    np.bincount(ngrams, ngram_weights, _BUCKETS)
                    for ngrams in features.grams
                )
                counts[_BUCKETS:] += np.bincount(
                    features.scripts, word_counts, SCRIPT_COUNT
                )
    for lang, counts in counts_by_lang.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(feature_ids)),
                "feature": feature_ids,
                "n": counts[feature_ids],
            }
        )


def _score_words(features: _WordFeatures, languages: LanguageProfiles) -> np.ndarray:
    """Return log odds per language and word, relative to the word's best candidate. Non-candidates get ``-inf``."""
    is_candidate = languages.scripts[:, features.scripts] & (features.letters > 0)
    scores = np.full(is_candidate.shape, -np.inf, np.float32)
    for lang_idx in np.flatnonzero(is_candidate.any(axis=1)):
        log_probs = sum(
            languages.log_probabilities[lang_idx].take(ngrams)
            for ngrams in features.grams
        )
        np.copyto(
            scores[lang_idx],
            run_sums(log_probs, features.places) / _LONGEST_GRAM,
            where=is_candidate[lang_idx],
        )
    scores[:, ~is_candidate.any(axis=0)] = 0
    scores -= scores.max(axis=0)
    return np.maximum(scores, -_WORD_EVIDENCE, out=scores, where=is_candidate)


def _identify(
    texts: pa.Array, languages: LanguageProfiles, switch_penalty: float
) -> pa.Array:
    if not languages.names:
        languages = LanguageProfiles(
            [UNDETERMINED], np.zeros((1, SCRIPT_COUNT), bool), np.zeros((1, 0))
        )
        texts = pa.repeat("", len(texts))
    words = split_words(texts)
    features = _extract_word_features(words.distinct)
    scores = _score_words(features, languages)
    labels = viterbi_decode(scores, words.codes, words.counts, switch_penalty)

    text_indices = run_indices(words.counts)
    n_languages = len(scores)
    known_letter_counts = (
        features.letters * languages.scripts.any(axis=0)[features.scripts]
    ).take(words.codes)
    letter_counts = np.bincount(
        text_indices * n_languages + labels,
        known_letter_counts,
        len(texts) * n_languages,
    )
    letter_counts = letter_counts.reshape(len(texts), n_languages)
    total_letters = words.total(features.letters)
    primary_lang = letter_counts.argmax(axis=1)
    is_primary = labels == primary_lang[text_indices]
    primary_codes = words.codes[is_primary]
    primary_counts = run_sums(is_primary, words.counts)
    log_odds = np.array(
        [
            run_sums(lang_scores.take(primary_codes), primary_counts)
            for lang_scores in scores
        ]
    )
    odds = np.exp(log_odds - log_odds.max(axis=0))
    probability = odds[primary_lang, np.arange(len(texts))] / odds.sum(axis=0)

    names = pa.array([*languages.names, UNDETERMINED])
    is_span_start = (np.diff(labels, prepend=-1) != 0) | (
        np.diff(text_indices, prepend=-1) != 0
    )
    first_words = np.flatnonzero(is_span_start & (total_letters > 0)[text_indices])
    return make_struct_array(
        lang=names.take(np.where(total_letters > 0, primary_lang, n_languages)),
        score=probability * letter_counts.max(axis=1) / np.maximum(total_letters, 1),
        spans=_build_spans(
            texts,
            text_indices[first_words],
            word_start_offsets(texts)[first_words],
            names.take(labels[first_words]),
        ),
    )


def _build_spans(
    texts: pa.Array, text_indices: np.ndarray, starts: np.ndarray, langs: pa.Array
) -> pa.Array:
    """Build the list of spans for each text from each span's text index, first-word offset and language."""
    starts = np.where(np.diff(text_indices, prepend=-1) != 0, 0, starts)
    ends = np.where(
        np.diff(text_indices, append=-1) != 0,
        pc.utf8_length(texts).to_numpy()[text_indices],
        np.roll(starts, -1),
    )
    return to_list_array(
        make_struct_array(lang=langs, start=starts, end=ends),
        np.bincount(text_indices, minlength=len(texts)),
    )
