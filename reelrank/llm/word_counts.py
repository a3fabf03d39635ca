"""Compute exact corpus word counts and the per-document statistics derived from them.

A text is tokenized into ASCII-lowercased words plus one end token. The most frequent words get their own symbol
and are shipped to executors with each task. The rest stay in a table that grows with the corpus and is only joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    length,
    log10,
    octet_length,
    rint,
    when,
)

from reelrank.llm.text import Words, sanitize_text, run_bounds, iter_slices, split_words
from reelrank.operators.scale.arrays import column, to_list_array, column_to_numpy
from reelrank.operators.scale.joins import SaltedJoin
from reelrank.sources.scratch import materialize

SYMBOL_TYPE = np.dtype(np.uint16)
END, RARE, FIRST_WORD = range(3)
MAX_FREQUENT_WORDS = (1 << 16) - FIRST_WORD

# Longer words never get a symbol, which bounds the serialized task size.
_MAX_FREQUENT_WORD_LENGTH = 64


@dataclass(frozen=True)
class SymbolTable:
    """Vocabulary of frequent words with a count per symbol. ``RARE`` counts all out-of-vocabulary words."""

    words: pa.Array
    counts: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the concatenated symbols, plus each text's symbol count and rare words. Runs on executors."""
        words = _lower_case_words(texts)
        vocab_indices = (
            pc.index_in(words.distinct, self.words)
            .fill_null(RARE - FIRST_WORD)
            .to_numpy()
        )
        symbols = (vocab_indices + FIRST_WORD).astype(SYMBOL_TYPE)
        is_rare = symbols == RARE
        rare_words = to_list_array(
            words.distinct.take(words.codes[is_rare.take(words.codes)]),
            words.total(is_rare),
        )
        return (
            np.insert(symbols.take(words.codes), run_bounds(words.counts)[1:], END),
            words.counts + 1,
            rare_words,
        )


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``table`` of ``word`` and ``n``, with its totals. The empty string is the end token."""

    table: DataFrame
    tokens: int
    distinct: int
    symbols: SymbolTable

    @property
    def add_one_total(self) -> int:
        """Total token count after add-one (Laplace) smoothing, including one unknown word."""
        return self.tokens + self.distinct + 1

    def add_one_counts(self) -> np.ndarray:
        """Return the add-one smoothed count of each symbol, i.e. its share of ``add_one_total``."""
        counts = self.symbols.counts + 1
        counts[RARE] += max(0, self.distinct - len(self.symbols.words) - 1)
        return counts

    def of_rare_words(self, df: DataFrame, key: str) -> DataFrame:
        """Per ``key``, count the ``rare_words`` seen in the corpus (``known``) and sum log10(count + 1) (``logs``)."""
        occurrences = df.select(key, explode("rare_words").alias("word"))
        joined = SaltedJoin(occurrences, ["word"]).join(self.table)
        return joined.groupBy(key).agg(
            count("*").alias("known"), _exact_sum(log10(col("n") + 1)).alias("logs")
        )


def count_words(
    docs: DataFrame, max_vocab_size: int = MAX_FREQUENT_WORDS, min_count: int = 5
) -> WordCounts:
    """Count all tokens in ``text``. Up to ``max_vocab_size`` words occurring at least ``min_count`` times get symbols."""
    if not 0 <= max_vocab_size <= MAX_FREQUENT_WORDS:
        raise ValueError(f"up to {MAX_FREQUENT_WORDS} words can have a symbol")

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_slices(batch.column("text")):
                words = _lower_case_words(texts)
                yield pa.record_batch(
                    {"word": words.distinct, "n": np.bincount(words.codes)}
                )
            yield pa.record_batch({"word": [""], "n": [batch.num_rows]})

    partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        count_tokens, "word string, n long"
    )
    table = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    totals = table.agg(
        F.sum("n"), count("*"), F.sum(when(col("word") == "", col("n")))
    ).first()
    n_tokens, n_distinct, n_docs = (total or 0 for total in totals)
    eligible = table.filter(
        octet_length("word").between(1, _MAX_FREQUENT_WORD_LENGTH)
        & (col("n") >= min_count)
    )
    vocab = _get_most_frequent_words(eligible, max_vocab_size)
    counts = column_to_numpy(vocab, "n")
    symbols = SymbolTable(
        column(vocab, "word"),
        np.concatenate(([n_docs, n_tokens - n_docs - counts.sum()], counts)),
    )
    return WordCounts(table, n_tokens, n_distinct, symbols)


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words, prefiltering with a log2 histogram so few extra rows reach the final task."""
    min_count, n_candidates = 0, 0
    for exponent, n_words in sorted(
        counts.groupBy(length(F.bin("n")) - 1).count().collect(), reverse=True
    ):
        if n_candidates < limit:
            min_count = 1 << exponent
            n_candidates = n_candidates + n_words
    return (
        counts.filter(col("n") >= min_count)
        .orderBy(desc("n"), "word")
        .limit(limit)
        .toArrow()
    )


def _lower_case_words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _exact_sum(value: Column) -> Column:
    """Sum in fixed-point arithmetic so that the result doesn't depend on row order."""
    scale = 2.0**32
    return F.sum(rint(value * scale).cast("long")) / scale
