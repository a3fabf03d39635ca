"""Hybrid predictor that blends factor scores, rating history and genres to score any pair, including cold starts."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    when,
    zeroifnull,
)

from reelrank.concurrency import run_concurrently
from reelrank.functions.numbers import hash_fraction
from reelrank.functions.times import start_of_day
from reelrank.functions.vectors import dot, vector_literal
from reelrank.model import FactorModel
from reelrank.operators.parsing.catalogue import GENRE_COUNT
from reelrank.operators.ratings.log import (
    HIGHEST_RATING,
    LOWEST_RATING,
    PAIR_KEY,
    with_movie_mean,
)
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.sizes import Measured, store
from reelrank.operators.training.fitting import refit
from reelrank.operators.training.least_squares import gram_matrix
from reelrank.sources.scratch import materialize

# Pseudo-count that shrinks means based on few ratings towards zero.
_DAMPING = 5.0

# Fraction of the pairs newer than the saved model that is held out to fit the blend weights.
_BLEND_FRACTION = 1 / 3

# Ridge penalty, in units of pairs, that shrinks the blend towards the global mean plus biases.
_RIDGE = 1.0

# Eight features, with separate slots for pairs that the saved model does and does not cover.
_NUM_FEATURES = 16


@dataclass(frozen=True)
class _HybridFeatures:
    """Features derived from ratings: the global mean and materialized per-user and per-movie tables."""

    mean: float
    rank: int
    users: Measured
    movies: Measured

    def with_inputs(self, pairs: DataFrame) -> DataFrame:
        """Add ``saved_score``, the bias-only estimate ``guess``, and the ``inputs`` used to predict its residual."""
        joined = lookup_join(
            lookup_join(pairs, self.users, "user_id", "left"),
            self.movies,
            "movie_id",
            "left",
        )
        joined = joined.fillna(
            0.0, ["user_bias", "movie_bias", "user_trust", "movie_trust"]
        ).withColumns(
            {
                "guess": self.mean + col("user_bias") + col("movie_bias"),
                "saved_score": dot("user_saved", "movie_saved", self.rank),
                "fresh_score": dot("user_fresh", "movie_fresh", self.rank),
            }
        )
        saved_delta, refit_delta = (
            zeroifnull(col(score) - col("guess"))
            for score in ("saved_score", "fresh_score")
        )
        affinity_sum = aggregate(
            "genres", lit(0.0), lambda acc, genre: acc + col("tastes")[genre]
        )
        reliability = col("user_trust") * col("movie_trust")
        biases = (
            lit(1.0),
            col("user_bias"),
            col("movie_bias"),
            zeroifnull(affinity_sum / size("genres")),
        )
        features = array(
            *biases,
            saved_delta,
            saved_delta * reliability,
            refit_delta,
            refit_delta * reliability,
        )
        zeros = array_repeat(lit(0.0), _NUM_FEATURES // 2)
        inputs = when(isnotnull("saved_score"), concat(features, zeros)).otherwise(
            concat(zeros, features)
        )
        return joined.select(
            *pairs.columns, "saved_score", "guess", inputs.alias("inputs")
        )


@dataclass(frozen=True)
class HybridModel:
    """Features built from all training ratings, and the weights used to blend them."""

    evidence: _HybridFeatures
    weights: np.ndarray

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``saved_score`` (null outside the saved model) and a ``prediction`` clipped to the rating range."""
        blended = col("guess") + dot(
            "inputs", vector_literal(self.weights), _NUM_FEATURES
        )
        return (
            self.evidence.with_inputs(pairs)
            .withColumn("prediction", _clip_to_rating_range(blended))
            .drop("guess", "inputs")
        )


def fit_hybrid(
    ratings: DataFrame, model: FactorModel, model_date: date, genres: DataFrame
) -> HybridModel:
    """Fit a hybrid from timestamped ratings, ``genres`` and a ``model`` trained only on data before ``model_date``.

    To avoid target leakage, a sample of the pairs newer than the model is held out. Ridge regression fits the
    blend weights on that sample, using features built from the remaining pairs.
    """
    is_holdout = (F.min("rated_at") >= start_of_day(model_date)) & (
        hash_fraction(*PAIR_KEY) < _BLEND_FRACTION
    )
    pair_ratings = materialize(
        ratings.groupBy(*PAIR_KEY).agg(
            avg("rating").alias("vote"), is_holdout.alias("is_lesson")
        )
    )
    genres = materialize(genres)
    train_features, full_features = run_concurrently(
        ratings.sparkSession,
        lambda: _build_features(pair_ratings.filter("NOT is_lesson"), model, genres),
        lambda: _build_features(pair_ratings, model, genres),
    )
    holdout = train_features.with_inputs(pair_ratings.filter("is_lesson"))
    examples = holdout.selectExpr(
        "user_id AS id", "array_append(inputs, vote - guess) AS features"
    )
    gram = gram_matrix(examples, _NUM_FEATURES + 1)[:_NUM_FEATURES]
    return HybridModel(
        full_features,
        np.linalg.solve(gram[:, :-1] + _RIDGE * np.eye(_NUM_FEATURES), gram[:, -1]),
    )


def predict_hybrid(
    ratings: DataFrame,
    model: FactorModel,
    model_date: date,
    genres: DataFrame,
    test_from: date,
) -> DataFrame:
    """Fit on timestamped ratings before ``test_from`` and predict every pair rated on or after that date.

    ``actual`` is the pair's mean test rating. ``baseline`` is the saved model's clipped score if the pair is
    ``in_model``, falling back to the movie's training mean and then to the global training mean.
    """
    is_test = col("rated_at") >= start_of_day(test_from)
    training = ratings.filter(~is_test)
    test_pairs = (
        ratings.filter(is_test).groupBy(*PAIR_KEY).agg(avg("rating").alias("actual"))
    )
    pairs = with_movie_mean(test_pairs, training, "mean")
    in_model = isnotnull("saved_score")
    fallback = coalesce("mean", training.agg(avg("rating")).scalar())
    baseline = when(in_model, _clip_to_rating_range(col("saved_score"))).otherwise(
        fallback
    )
    predictions = fit_hybrid(training, model, model_date, genres).predict(pairs)
    return predictions.select(
        *PAIR_KEY,
        in_model.alias("in_model"),
        "actual",
        baseline.alias("baseline"),
        "prediction",
    )


def _build_features(
    pair_ratings: DataFrame, saved_model: FactorModel, genres: DataFrame
) -> _HybridFeatures:
    global_mean = (
        pair_ratings.agg(avg("vote")).first()[0] or (LOWEST_RATING + HIGHEST_RATING) / 2
    )
    refitted_model = refit(
        saved_model,
        pair_ratings.selectExpr(*PAIR_KEY, "1L AS n", "vote AS total"),
        iterations=1,
    )

    def damped_mean(value: Column) -> Column:
        return zeroifnull(F.sum(value)) / (count(value) + _DAMPING)

    def build_profiles(
        side: str, df: DataFrame, residual: Column, *extra_aggs: Column
    ) -> DataFrame:
        key = f"{side}_id"
        base_aggs = damped_mean(residual).alias(f"{side}_bias"), damped_mean(
            lit(1)
        ).alias(f"{side}_trust")
        profiles = df.groupBy(key).agg(*base_aggs, *extra_aggs)
        for name, model in (("saved", saved_model), ("fresh", refitted_model)):
            profiles = profiles.join(
                model.side(side).toDF(key, f"{side}_{name}"), key, "full"
            )
        return profiles

    movies = store(
        build_profiles("movie", pair_ratings, col("vote") - global_mean).join(
            genres, "movie_id", "full"
        )
    )
    residual = col("vote") - global_mean - col("movie_bias")

    def genre_affinity(genre: int) -> Column:
        has_genre = array_contains("genres", genre)
        return damped_mean(when(has_genre, residual)) - damped_mean(
            residual
        ) * damped_mean(when(has_genre, 1))

    affinities = array(*map(genre_affinity, range(GENRE_COUNT))).alias("tastes")
    users = store(
        build_profiles(
            "user", lookup_join(pair_ratings, movies, "movie_id"), residual, affinities
        )
    )
    return _HybridFeatures(global_mean, saved_model.rank, users, movies)


def _clip_to_rating_range(score: Column) -> Column:
    return least(greatest(score, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
