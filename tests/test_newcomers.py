"""Test cold-start handling for new users and movies, and refreshes of published recommendations."""

from datetime import date, datetime

import numpy as np
from reelrank.jobs.retrain import extend_with_new_users
from reelrank.model import FactorModel
from reelrank.operators.parsing.catalogue import extract_movie_genres
from reelrank.operators.ratings.log import valid_ratings
from reelrank.operators.scoring.cold_start import predict_vectors_from_genres
from reelrank.plans import newcomers
from reelrank.sources.model_folder import load_model
from reelrank.sources.tables import Tables
from tests import brute_force
from tests.support import (
    assert_same_lists,
    assert_same_vectors,
    read_valid_ratings,
    read_vectors,
    collect_sorted_rows,
    vectors_by_id,
    vectors_by_side,
)


def inputs(data_dir):
    return (
        read_valid_ratings(data_dir),
        read_vectors(data_dir, "user"),
        read_vectors(data_dir, "movie"),
    )


def test_new_user_vectors_match_ridge_solution(spark, awkward_dir, any_limits):
    result = newcomers.fold_in_new_users(spark, awkward_dir).toPandas()

    ratings, users, movies = inputs(awkward_dir)
    eligible = ratings[
        ~ratings.user_id.isin(list(users)) & ratings.movie_id.isin(list(movies))
    ]
    assert_same_vectors(
        vectors_by_id(result, "user_id"),
        brute_force.solve_ridge_vectors(eligible, "user_id", movies),
    )
    assert (
        dict(zip(result.user_id, result.n_ratings))
        == eligible.user_id.value_counts().to_dict()
    )


def test_extended_model_preserves_existing_vectors(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    path = str(tmp_path / "model")
    new_users = vectors_by_id(
        extend_with_new_users(
            tables.model(), valid_ratings(tables["ratings"]), path
        ).toPandas()
    )

    _, users, movies = inputs(small_dir)
    saved_users, saved_movies = vectors_by_side(
        load_model(spark, path).vectors().toPandas()
    )
    assert new_users and new_users.keys().isdisjoint(users)
    assert_same_vectors(saved_users, users | new_users, tolerance=0)
    assert_same_vectors(saved_movies, movies, tolerance=0)


def test_new_movie_audiences_are_top_users_excluding_existing_raters(
    spark, awkward_dir, any_limits
):
    result = newcomers.audiences_for_new_movies(spark, awkward_dir).toPandas()

    ratings, users, movies = inputs(awkward_dir)
    eligible = ratings[
        ratings.user_id.isin(list(users)) & ~ratings.movie_id.isin(list(movies))
    ]
    vectors = brute_force.solve_ridge_vectors(eligible, "movie_id", users)
    expected = brute_force.top_k_lists(
        vectors, users, 10, set(zip(eligible.movie_id, eligible.user_id)), decimals=9
    )
    assert_same_lists(result, "movie_id", "user_id", expected)
    assert (
        dict(zip(result.movie_id, result.n_ratings))
        == eligible.movie_id.value_counts().to_dict()
    )


def test_genre_vectors_match_ridge_regression_on_known_movies(spark, awkward_dir):
    result = vectors_by_id(
        newcomers.genre_vectors_for_new_movies(spark, awkward_dir).toPandas(),
        "movie_id",
    )

    movies = read_vectors(awkward_dir, "movie")
    genres = extract_movie_genres(Tables(spark, awkward_dir)["movie_lines"]).collect()
    features = {
        movie: np.append(np.isin(range(19), genre_ids), 1.0)
        for movie, genre_ids in genres
    }
    known_movies = sorted(features.keys() & movies.keys())
    design_matrix = np.vstack(
        [[features[movie] for movie in known_movies], np.sqrt(5) * np.eye(19, 20)]
    )
    coefficients, *_ = np.linalg.lstsq(
        design_matrix,
        np.vstack([[movies[movie] for movie in known_movies], np.zeros((19, 5))]),
    )
    assert result
    assert_same_vectors(
        result,
        {
            movie: features[movie] @ coefficients
            for movie in features.keys() - movies.keys()
        },
    )


def test_genre_vectors_beat_mean_vector_baseline_on_held_out_movies(spark, small_dir):
    tables = Tables(spark, small_dir)
    movies = read_vectors(small_dir, "movie")
    model = FactorModel(
        tables["user_factors"], tables["movie_factors"].where("id % 5 != 0")
    )

    estimates = vectors_by_id(
        predict_vectors_from_genres(
            extract_movie_genres(tables["movie_lines"]), model
        ).toPandas(),
        "movie_id",
    )

    held_out = sorted(estimates.keys() & movies.keys())
    actual, estimated = (
        np.array([vectors[movie] for movie in held_out])
        for vectors in (movies, estimates)
    )
    assert brute_force.rmse(actual, estimated) < 0.95 * brute_force.rmse(
        actual, actual.mean(axis=0)
    )


def expected_recommendations_before_and_after(data_dir):
    def extract_movie_ids(top_k):
        return {
            user: [movie for movie, _ in top_movies]
            for user, top_movies in top_k.items()
        }

    ratings, users, movies = inputs(data_dir)
    eligible = ratings[
        ratings.user_id.isin(list(users)) & ratings.movie_id.isin(list(movies))
    ]
    active_users = eligible[eligible.received_at >= datetime(2024, 12, 1)].user_id
    vectors = brute_force.solve_ridge_vectors(
        eligible[eligible.user_id.isin(active_users)], "user_id", movies
    )
    before = extract_movie_ids(brute_force.top_k_lists(users, movies))
    return before, before | extract_movie_ids(
        brute_force.top_k_lists(vectors, movies, decimals=9)
    )


def test_refresh_reports_all_rank_changes(spark, awkward_dir, any_limits):
    before, after = expected_recommendations_before_and_after(awkward_dir)
    expected = []
    for user in before:
        old_ranks, new_ranks = (
            {movie: rank for rank, movie in enumerate(top_k[user], 1)}
            for top_k in (before, after)
        )
        for movie in old_ranks | new_ranks:
            if old_ranks.get(movie) != new_ranks.get(movie):
                change = (
                    "added"
                    if movie not in old_ranks
                    else "dropped" if movie not in new_ranks else "moved"
                )
                expected.append(
                    (user, movie, change, old_ranks.get(movie), new_ranks.get(movie))
                )

    assert collect_sorted_rows(
        newcomers.refresh_changed_lists(spark, awkward_dir)
    ) == sorted(expected)
