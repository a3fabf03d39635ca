"""Score texts with a hidden Markov language model trained on the full corpus using Baum-Welch.

States emit frequent words, an end-of-text token, and a single symbol for all rare words. That symbol's probability
is split across the rare words and one unknown word in proportion to their exact counts with add-one smoothing.
This keeps the model a proper distribution over all texts, regardless of vocabulary size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, size

from reelrank.llm.hidden_markov import HiddenMarkov
from reelrank.llm.text import (
    from_raw_bytes,
    to_raw_bytes,
    run_bounds,
    run_sums,
    iter_slices,
    make_struct_array,
    apply_text_kernel,
)
from reelrank.llm.word_counts import (
    MAX_FREQUENT_WORDS,
    RARE,
    SYMBOL_TYPE,
    SymbolTable,
    WordCounts,
    count_words,
)
from reelrank.operators.scale.arrays import column_to_numpy
from reelrank.sources.scratch import materialize, scratch_scope

# Number of cells (states x symbols) that a task's forward-backward pass holds in memory at once.
_SLICE_CELLS = 4 << 20

# Initial self-transition probability. A high value encourages states to model languages, topics and styles.
_SELF_TRANSITION_PROB = 0.98

# Weight of the corpus-wide frequencies when smoothing each state's emissions.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Word counts from the training corpus and the hidden Markov model over the word symbols."""

    counts: WordCounts
    markov: HiddenMarkov


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 4,
    frequent_words: int = MAX_FREQUENT_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Train on the full ``text`` of every row. Null texts are treated as empty, and duplicate rows all count.

    In each iteration, tasks compute partial expected counts for their partitions and Spark aggregates them. With
    empty input, the model contains only the end token and the unknown word.
    """
    counts = count_words(docs, frequent_words)
    frequencies = counts.add_one_counts() / counts.add_one_counts().sum()
    noise = np.random.default_rng(seed).lognormal(size=(states, len(frequencies)))
    transitions = (
        _SELF_TRANSITION_PROB * np.eye(states) + (1 - _SELF_TRANSITION_PROB) / states
    )
    markov = HiddenMarkov(
        np.hstack([np.ones((states, 1)), transitions, frequencies * noise])
    ).normalised()
    encode = partial(_encode, symbols=counts.symbols)
    with scratch_scope():
        encoded_df = materialize(
            docs.select(
                apply_text_kernel("text", lambda: encode, "binary").alias("symbols")
            )
        )
        for _ in range(iterations):
            expected = compute_expected_counts(encoded_df, markov)
            expected.emissions[:] += (
                1 + _SMOOTHING * expected.emissions.sum(axis=1, keepdims=True)
            ) * frequencies
            expected.transitions[:] += 1 / states
            expected.start[:] += 1 / states
            markov = expected.normalised()
    return LanguageModel(counts, markov)


def compute_expected_counts(
    encoded_df: DataFrame, markov: HiddenMarkov
) -> HiddenMarkov:
    """Run the E-step over all ``symbols`` sequences. The result has the same shape as the model."""
    state_cols = [f"state_{state}" for state in range(len(markov.table))]
    broadcast_table = encoded_df.sparkSession.sparkContext.broadcast(markov.table)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = HiddenMarkov(broadcast_table.value)
        counts = HiddenMarkov(np.zeros_like(broadcast_table.value))
        for batch in batches:
            for _, sequences in iter_slices(
                batch.column("symbols"),
                _SLICE_CELLS // len(state_cols) * SYMBOL_TYPE.itemsize,
            ):
                data, bounds = to_raw_bytes(sequences)
                model.add_expected_counts(
                    data.view(SYMBOL_TYPE),
                    np.diff(bounds) // SYMBOL_TYPE.itemsize,
                    counts,
                )
        indices = np.flatnonzero(counts.table.any(axis=0))
        yield pa.record_batch(
            [indices.astype(np.int32), *counts.table[:, indices].astype(np.float32)],
            ["place", *state_cols],
        )

    partial_counts = encoded_df.mapInArrow(
        accumulate_counts,
        ", ".join(["place int", *(f"{name} float" for name in state_cols)]),
    )
    totals = (
        partial_counts.groupBy("place")
        .agg(*(F.sum(name).alias(name) for name in state_cols))
        .toArrow()
    )
    broadcast_table.destroy()
    table = np.zeros_like(markov.table)
    table[:, column_to_numpy(totals, "place")] = [
        column_to_numpy(totals, name) for name in state_cols
    ]
    return HiddenMarkov(table)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full ``text`` under the model, and ``base_score`` is the same under
    a unigram model with add-one smoothing. A null or empty text consists of just the end token. Rows are scored
    independently, including those with a null or duplicate id. Other columns are ignored.
    """
    counts = model.counts
    score_kernel = partial(
        _compute_partial_scores, symbols=counts.symbols, markov=model.markov
    )
    fields = "n_tokens: long, n_frequent: long, frequent_logs: double, markov: double, rare_words: array<string>"
    with scratch_scope() as keep:
        partial_scores = docs.select(
            "doc_id",
            apply_text_kernel("text", lambda: score_kernel, f"struct<{fields}>").alias(
                "read"
            ),
        )
        scores_df = materialize(
            partial_scores.select(
                monotonically_increasing_id().alias("row"), "doc_id", "read.*"
            )
        )
        rare_stats = counts.of_rare_words(scores_df, "row")
        scores_df = scores_df.withColumn("n_rare", size("rare_words")).drop(
            "rare_words"
        )
        rare_log_sum = coalesce("logs", lit(0.0))
        base_score = (
            col("frequent_logs")
            + rare_log_sum
            - col("n_tokens") * math.log10(counts.add_one_total)
        )
        score = (
            col("markov")
            + rare_log_sum
            - col("n_rare") * math.log10(counts.add_one_counts()[RARE])
        )
        n_known = col("n_frequent") + coalesce("known", lit(0))
        columns = (
            n_known.alias("n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
        )
        return keep(
            materialize(
                scores_df.join(rare_stats, "row", "left").select(
                    "doc_id", "n_tokens", *columns
                )
            )
        )


def _encode(texts: pa.Array, symbols: SymbolTable) -> pa.Array:
    encoded, lengths, _ = symbols.encode(texts)
    return from_raw_bytes(encoded, run_bounds(lengths))


def _compute_partial_scores(
    texts: pa.Array, symbols: SymbolTable, markov: HiddenMarkov
) -> pa.Array:
    """Compute the score components that don't require the rare word table."""
    encoded, lengths, rare_words = symbols.encode(texts)
    counts = np.where(np.arange(len(symbols.counts)) == RARE, 0, symbols.counts)
    return make_struct_array(
        n_tokens=lengths.astype(np.int64),
        n_frequent=run_sums((counts > 0).take(encoded), lengths),
        frequent_logs=run_sums(np.log10(counts + 1).take(encoded), lengths),
        markov=markov.log10_likelihoods(encoded, lengths),
        rare_words=rare_words,
    )
