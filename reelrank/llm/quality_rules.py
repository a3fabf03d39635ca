"""Quality filtering with two fixed base rules, then an isolation forest over the statistics of the texts that pass.

The forest computes anomaly scores without supervision. Labels are used only to select the statistics in which
anomalies indicate low quality, and to calibrate the rejection threshold.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    col,
    count_if,
    greatest,
    lit,
    struct,
    var_pop,
)

from reelrank.llm.corpus import hash_sample
from reelrank.llm.isolation_forest import IsolationForest
from reelrank.llm.text_statistics import COUNTS, RATIOS, compute_ratios, text_statistics
from reelrank.operators.scale.arrays import column, column_to_numpy
from reelrank.operators.scale.joins import lookup_join
from reelrank.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Thresholds are multiples of 1 / _GRID, so that all labelled rows aggregate into a small histogram.
_GRID = 1000

# A ratio is informative if bad texts' RMS distance from the good texts' mean exceeds the good texts' own by this factor.
_MIN_INFORMATIVE_SPREAD = 3


@dataclass(frozen=True)
class QualityRules:
    """A feature mask over ``RATIOS``, the fitted forest, and the anomaly score above which a text is rejected."""

    telling: np.ndarray
    forest: IsolationForest
    threshold: float = 1.0


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, n_trees: int = 200, rows_per_tree: int = 64
) -> DataFrame:
    """Return ``doc_id``, the ``text`` statistics, ``base_failed``, ``anomaly`` and ``kept`` for each row of ``docs``.

    A null or empty text has no words and fails the base rules. Duplicate rows are all returned, and identical texts
    get identical results. Other columns are ignored. See ``fit_rules`` for details on the forest and labels.
    """
    counts_df = docs.select("doc_id", text_statistics("text").alias("counts"))
    statistics = materialize(counts_df.select("doc_id", "counts.*"))
    return add_quality_verdicts(
        statistics, fit_rules(statistics, labels, n_trees, rows_per_tree)
    )


def fit_rules(
    statistics: DataFrame,
    labels: DataFrame,
    n_trees: int = 200,
    rows_per_tree: int = 64,
    seed: int = 0,
) -> QualityRules:
    """Fit an isolation forest on the texts that pass the base rules, and calibrate it on all their ``labels``.

    Each tree sees only ``rows_per_tree`` rows, so that clusters of similar low-quality texts are too small to look
    normal; ``n_trees * rows_per_tree`` rows are sampled in total. ``labels`` has ``doc_id`` and a ``quality`` of 1 or 0;
    other values and nulls are ignored. The threshold minimises misclassifications on the labelled texts. If no
    threshold does better than keeping them all, the forest rejects nothing.
    """
    passing_df = statistics.filter(~_fails_base_rules())
    sample_df = hash_sample(
        passing_df.select("doc_id", struct(*COUNTS).alias("counts")),
        n_trees * rows_per_tree,
        seed,
    )
    labelled_df = lookup_join(
        passing_df,
        labels.select("doc_id", "quality").filter("quality IN (0, 1)"),
        "doc_id",
    )
    feature_mask = _select_informative_ratios(labelled_df)
    forest = IsolationForest.grow(
        compute_ratios(column(sample_df.toArrow(), "counts"))[:, feature_mask],
        n_trees,
        rows_per_tree,
        seed,
    )
    rules = QualityRules(feature_mask, forest)

    histogram = (
        add_quality_verdicts(labelled_df, rules)
        .groupBy(ceil(col("anomaly") * _GRID).alias("step"))
        .agg(
            (count_if(col("quality") == 1) - count_if(col("quality") == 0)).alias(
                "gain"
            )
        )
    )
    bins = histogram.toArrow()
    gains = np.bincount(
        column_to_numpy(bins, "step"), column_to_numpy(bins, "gain"), _GRID + 1
    ).cumsum()
    if gains[-1] == gains.max():
        return rules
    best_bins = np.flatnonzero(gains == gains.max())
    return replace(rules, threshold=int(best_bins[len(best_bins) // 2]) / _GRID)


def add_quality_verdicts(statistics: DataFrame, rules: QualityRules) -> DataFrame:
    """Add or replace the ``base_failed``, ``anomaly`` and ``kept`` columns on a DataFrame of text statistics."""

    def score_anomalies(counts: pa.Array) -> pa.Array:
        return pa.array(rules.forest.anomaly(compute_ratios(counts)[:, rules.telling]))

    scored_df = statistics.withColumns(
        {
            "base_failed": _fails_base_rules(),
            "anomaly": arrow_udf(score_anomalies, "double")(struct(*COUNTS)),
        }
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("anomaly") <= rules.threshold)
    )


def _select_informative_ratios(labelled_df: DataFrame) -> np.ndarray:
    """Return a mask of the informative ratios, or of all if none qualify. The others would only add false positives."""
    ratios = [
        col(numerator) / greatest(denominator, lit(1))
        for numerator, denominator in RATIOS.values()
    ]
    moments_df = labelled_df.groupBy("quality").agg(
        array(*map(avg, ratios)), array(*map(var_pop, ratios))
    )
    moments_by_quality = {
        quality: np.array(moments) for quality, *moments in moments_df.collect()
    }
    if len(moments_by_quality) == 2:
        (bad_mean, bad_variance), (good_mean, good_variance) = (
            moments_by_quality[0],
            moments_by_quality[1],
        )
        is_informative = (
            bad_mean - good_mean
        ) ** 2 + bad_variance > _MIN_INFORMATIVE_SPREAD**2 * good_variance
        if is_informative.any():
            return is_informative
    return np.ones(len(RATIOS), bool)


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
