"""Text statistics: the counts used by quality rules and the derived ratios used as model features."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from reelrank.llm.text import (
    Words,
    code_points,
    dictionary_encode_lists,
    run_indices,
    run_sums,
    split_words,
    make_struct_array,
    apply_text_kernel,
    character_mask,
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_short_words",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_stops",
)
COUNT_FIELDS = ", ".join(f"{name}: bigint" for name in COUNTS)

# The numerator and denominator of each ratio. No ratio scales with text length.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
}

_SYMBOLS = "#*$%&|<>"
_SENTENCE_TERMINATORS = ".!?"
_SHORT_WORD_LENGTH = 3


def text_statistics(text: Column | str) -> Column:
    """Compute a struct of ``COUNTS`` over each full text. All counts are 0 for null or empty text.

    ``word_chars`` counts the code points in words, ``n_symbols`` those in ``#*$%&|<>``, and ``n_stops`` those in
    ``.!?``. Lines are split on line feeds and blank lines are ignored; ``n_dup_lines`` counts duplicates of an
    earlier line. ``n_repeat_words`` counts the words covered by a trigram that occurs more than once in the text.
    Short words have at most three characters.
    """
    return apply_text_kernel(text, lambda: count_all, f"struct<{COUNT_FIELDS}>")


def count_all(texts: pa.Array) -> pa.StructArray:
    """Compute ``text_statistics`` for a batch of texts. Runs on executors."""
    words = split_words(texts)
    codepoints, word_lengths = code_points(words.distinct)

    def count_characters(predicate) -> np.ndarray:
        return words.total(
            run_sums(character_mask(codepoints, predicate), word_lengths)
        )

    n_lines, n_distinct_lines = _count_lines(texts)
    return make_struct_array(
        n_words=words.counts.astype(np.int64),
        word_chars=words.total(word_lengths),
        n_symbols=count_characters(_SYMBOLS.__contains__),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeat_words(words),
        n_lines=n_lines,
        n_short_words=words.total(word_lengths <= _SHORT_WORD_LENGTH),
        n_letters=count_characters(str.isalpha),
        n_capitals=count_characters(str.isupper),
        n_digits=count_characters(str.isdigit),
        n_stops=count_characters(_SENTENCE_TERMINATORS.__contains__),
    )


def compute_ratios(counts: pa.StructArray) -> np.ndarray:
    """Return a matrix with one row of ``RATIOS`` per text. A ratio with a zero denominator is 0."""
    values = {name: counts.field(name).to_numpy() for name in COUNTS}
    return np.column_stack(
        [
            values[numer] / np.maximum(values[denom], 1)
            for numer, denom in RATIOS.values()
        ]
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    text_line_keys = (run_indices(lines.counts) << 32 | lines.codes)[
        has_word[lines.codes]
    ]
    return lines.total(has_word), np.bincount(
        np.unique(text_line_keys) >> 32, minlength=len(texts)
    )


def _count_repeat_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated trigrams, extending n-grams word by word and pruning unique ones."""
    text_indices = run_indices(words.counts)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    group_ids = text_indices[starts]
    for offset in range(3):
        ngram_keys = group_ids << 32 | words.codes[starts + offset]
        _, group_ids, group_sizes = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        is_repeated = group_sizes[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    is_covered = np.zeros(len(text_indices), bool)
    is_covered[starts] = is_covered[starts + 1] = is_covered[starts + 2] = True
    return run_sums(is_covered, words.counts)
