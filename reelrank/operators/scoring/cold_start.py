"""Cold-start scoring for users and movies missing from the model, without retraining."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    concat,
    count_distinct,
    expr,
    isnotnull,
    isnull,
)

from reelrank.functions.vectors import multiply_by_matrix
from reelrank.model import MOVIE, FactorModel, other_side
from reelrank.operators.parsing.catalogue import GENRE_COUNT
from reelrank.operators.ratings.log import PAIR_KEY, is_like, aggregate_rating_cells
from reelrank.operators.scale.joins import lookup_join, lookup_join_for_user_agg
from reelrank.operators.scale.sizes import Measured, store
from reelrank.operators.scoring.similarity import normalise_vectors
from reelrank.operators.scoring.top_k import explode_ranked_lists, top_movies, top_users
from reelrank.operators.training.fitting import PRODUCTION_SETTINGS
from reelrank.operators.training.least_squares import Objective, gram_matrix, solve_side
from reelrank.sources.scratch import materialize


def fold_in(
    model: FactorModel,
    ratings: DataFrame,
    side: str,
    reg: float = PRODUCTION_SETTINGS.reg,
) -> DataFrame:
    """Return ``id``, ``n_ratings`` and ``features`` for the ids on one side that are missing from the model.

    Each vector is solved as in training, with the other side's factors held fixed. Only ratings
    whose other side is in the model are used.
    """
    return _solve_cold_start_vectors(
        model, _get_cold_start_cells(model, ratings, side), side, reg
    ).frame


def audiences_for_new_movies(
    model: FactorModel, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Fold in the movies missing from the model and return each one's top ``k`` users who haven't rated it."""
    cells = _get_cold_start_cells(model, ratings, MOVIE)
    movies = _solve_cold_start_vectors(model, cells, MOVIE, PRODUCTION_SETTINGS.reg)
    audiences = top_users(model.users, movies, k, skip=cells, rounded=True)
    return explode_ranked_lists(audiences).join(
        movies.frame.select(col("id").alias("movie_id"), "n_ratings"), "movie_id"
    )


def popular_for_cold_users(
    target_users: DataFrame, known_users: DataFrame, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend the most-liked unrated movies to each ``user_id`` in ``target_users`` that isn't a known ``id``."""
    user_ids = target_users.select(col("user_id").alias("id")).dropna().distinct()
    popularity = (
        ratings.filter(is_like())
        .groupBy("movie_id")
        .agg(count_distinct("user_id").alias("n_likers"))
    )
    # Express popularity as a rank-1 model: each user's factor is 1 and each movie's is the number of users who liked it.
    users = store(
        user_ids.join(known_users, "id", "anti").selectExpr(
            "id", "array(1D) AS features"
        )
    )
    movies = store(
        popularity.selectExpr("movie_id AS id", "array(double(n_likers)) AS features")
    )
    recommendations = explode_ranked_lists(top_movies(users, movies, k, skip=ratings))
    return recommendations.select(
        "user_id", "rank", "movie_id", col("score").cast("bigint").alias("n_likers")
    )


def recommend_new_movies_by_genre(
    genres: DataFrame, known_movies: DataFrame, ratings: DataFrame, k: int = 5
) -> DataFrame:
    """Return each user's top ``k`` unrated cold-start movies by genre similarity to the movies they liked.

    A user's profile counts their liked movies per genre. ``similarity`` is its cosine similarity to the
    movie's multi-hot genre vector; movies that share no genre with the profile are excluded.
    """
    genre_vectors = store(genres.select("movie_id", _genre_flags().alias("features")))
    likes = lookup_join_for_user_agg(
        ratings.filter(is_like()).select(*PAIR_KEY).distinct(), genre_vectors
    )
    genre_counts = expr(
        f"array({', '.join(f'sum(features[{genre}])' for genre in range(GENRE_COUNT))})"
    )
    profiles = store(
        normalise_vectors(
            likes.groupBy(col("user_id").alias("id")).agg(
                genre_counts.alias("features")
            )
        )
    )
    new_movies = genre_vectors.frame.withColumnRenamed("movie_id", "id").join(
        known_movies, "id", "anti"
    )
    ranked_lists = top_movies(
        profiles, normalise_vectors(new_movies), k, skip=ratings, rounded=True
    )
    return (
        explode_ranked_lists(ranked_lists)
        .filter("score > 0")
        .withColumnRenamed("score", "similarity")
    )


def predict_vectors_from_genres(
    genres: DataFrame, model: FactorModel, reg: float = 5.0
) -> DataFrame:
    """Return ``movie_id`` and predicted ``features`` for movies with genres but no vector, even if unrated.

    A ridge regression fitted on the model's movies estimates each genre's contribution to a vector. ``reg`` is
    the regularization strength: it shrinks a genre's coefficients towards zero with the weight of that many movies.
    """
    n_inputs = GENRE_COUNT + 1
    inputs = array_append(_genre_flags(), 1.0).alias("inputs")
    movies = materialize(
        genres.select(col("movie_id").alias("id"), inputs).join(
            model.movies, "id", "left"
        )
    )
    examples = movies.filter(isnotnull("features")).withColumn(
        "features", concat("inputs", "features")
    )
    gram = gram_matrix(examples, n_inputs + model.rank)[:n_inputs]
    penalty = np.diag([reg] * GENRE_COUNT + [0.0])
    coefficients, *_ = np.linalg.lstsq(gram[:, :n_inputs] + penalty, gram[:, n_inputs:])
    prediction = multiply_by_matrix("inputs", coefficients.T).alias("features")
    return movies.filter(isnull("features")).select(
        col("id").alias("movie_id"), prediction
    )


def _genre_flags() -> Column:
    return array(
        *(
            array_contains("genres", genre).cast("double")
            for genre in range(GENRE_COUNT)
        )
    )


def _get_cold_start_cells(
    model: FactorModel, ratings: DataFrame, side: str
) -> DataFrame:
    return materialize(
        aggregate_rating_cells(
            lookup_join(
                ratings.select(*PAIR_KEY, "rating"),
                model.ids(side),
                f"{side}_id",
                "anti",
            )
        )
    )


def _solve_cold_start_vectors(
    model: FactorModel, cells: DataFrame, side: str, reg: float
) -> Measured:
    return store(
        solve_side(
            cells, side, model.side(other_side(side)), Objective(model.rank, reg)
        )
    )
