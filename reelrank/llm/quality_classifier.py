"""A quality classifier trained only on trusted texts and unlabelled web text.

High-quality examples are easy to find, but there is no representative sample of low-quality text. The classifier
therefore uses no negative labels, and instead learns which patterns occur in web text but not in trusted texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from reelrank.llm.corpus import hash_sample
from reelrank.llm.positive_unlabelled import estimate_prior, minimise_risk, sigmoid
from reelrank.llm.text import SMALL_SLICE_BYTES, apply_text_kernel
from reelrank.llm.text_statistics import count_all, compute_ratios, text_statistics
from reelrank.operators.scale.arrays import column
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.sizes import store
from reelrank.sources.scratch import scratch_scope

# Quantiles of the trusted texts that define each statistic's typical range.
_TYPICAL_QUANTILES = (0.02, 0.98)

# Distances from the typical range at which a feature saturates, in standard deviations of web text.
_DEVIATION_SCALES = (0.25, 1.0)

_CONFIDENT_MARGIN = 10.0


@dataclass(frozen=True)
class QualityFeatures:
    """Measures how far each text statistic falls below or above its typical range in trusted texts."""

    low: np.ndarray
    high: np.ndarray
    scale: np.ndarray

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of statistics into features in [0, 1]. The first feature is a constant bias term."""
        deviations = np.hstack(
            [
                (self.low - statistics) / self.scale,
                (statistics - self.high) / self.scale,
            ]
        )
        return np.hstack(
            [
                np.ones((len(deviations), 1)),
                *(np.clip(deviations / scale, 0, 1) for scale in _DEVIATION_SCALES),
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """Features, their weights, and the class prior (the estimated fraction of high-quality web texts)."""

    features: QualityFeatures | None
    weights: np.ndarray
    prior: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Compute ``quality_score`` for a batch of texts on an executor."""
        features = (
            self.features.of(_build_statistics_matrix(count_all(texts)))
            if self.features
            else np.ones((len(texts), 1))
        )
        return pa.array(sigmoid((features * self.weights).sum(axis=1)))


def train_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    sample_rows: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Train with all ``docs`` as unlabelled examples and those whose ``doc_id`` is in ``trusted_ids`` as positives.

    The model is fitted on the full ``text`` of at most ``sample_rows`` documents from each set, sampled by a hash of
    their ids. Rows with a null id are dropped, duplicate rows all count, and other columns are ignored. ``prior``,
    the overall fraction of high-quality texts, is estimated if not provided. With no trusted documents there is
    no training signal, so the model accepts every text.
    """
    doc_ids = docs.select("doc_id")
    positives = _sample_statistics(
        docs,
        lookup_join(doc_ids, trusted_ids.select("doc_id"), "doc_id", "semi"),
        sample_rows,
        seed=0,
    )
    unlabelled = _sample_statistics(docs, doc_ids, sample_rows, seed=1)
    if not len(positives):
        return QualityModel(None, np.array([_CONFIDENT_MARGIN]), 1.0)
    features = QualityFeatures(
        *np.quantile(positives, _TYPICAL_QUANTILES, axis=0),
        np.maximum(unlabelled.std(axis=0), 1e-3),
    )
    positives, unlabelled = (
        features.of(statistics).astype(np.float32)
        for statistics in (positives, unlabelled)
    )
    prior = estimate_prior(positives, unlabelled) if prior is None else prior
    return QualityModel(features, minimise_risk(positives, unlabelled, prior), prior)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Score the full text from 0 to 1, where 0.5 or more means high quality. Null texts are treated as empty."""
    return apply_text_kernel(text, lambda: model.scores, "double", SMALL_SLICE_BYTES)


def _sample_statistics(
    docs: DataFrame, doc_ids: DataFrame, sample_rows: int, seed: int
) -> np.ndarray:
    """Compute text statistics for a sample. Ids are sampled first so that only the selected texts are processed."""
    with scratch_scope():
        sampled_ids = store(hash_sample(doc_ids.dropna(), sample_rows, seed))
        texts = lookup_join(
            docs.select("doc_id", "text"), sampled_ids, "doc_id", "semi"
        )
        statistics = store(
            texts.select("doc_id", text_statistics("text").alias("counts"))
        )
        return _build_statistics_matrix(
            column(hash_sample(statistics.frame, sample_rows, seed).toArrow(), "counts")
        )


def _build_statistics_matrix(counts: pa.StructArray) -> np.ndarray:
    return np.column_stack(
        [compute_ratios(counts), np.log1p(counts.field("n_words").to_numpy())]
    )
