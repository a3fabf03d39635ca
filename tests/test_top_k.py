"""Top-k results match a brute-force sort of all scores, including tie-breaking."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.operators.scoring.best_matches import find_top_k_matches
from reelrank.operators.scoring.top_k import explode_ranked_lists, top_movies, top_users
from reelrank.plans.discovery import diversified_top_movies
from reelrank.sources.tables import Tables
from tests import brute_force
from tests.support import (
    assert_same_lists,
    read_valid_ratings,
    read_vectors,
    collect_sorted_rows,
    spark_settings,
    make_factors_df,
)


def random_vectors(rng, count, rank, style):
    vectors = rng.normal(0.5, 1, (count, rank)) * rng.lognormal(0, 1, (count, 1))
    if style == "whole numbers":
        return np.rint(vectors)
    if style == "copies":
        return vectors[rng.integers(min(count, 3), size=count)]
    if style == "near copies":
        return vectors[0] + rng.normal(0, 1e-10, vectors.shape)
    return vectors


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 2**32),
    n_candidates=st.sampled_from([1, 2, 9, 40, 130, 900]),
    rank=st.sampled_from([1, 2, 5]),
    k=st.sampled_from([1, 3, 10]),
    style=st.sampled_from(["any", "whole numbers", "copies", "near copies"]),
    barred_share=st.sampled_from([0, 0.2, 0.97]),
    rounded=st.booleans(),
)
def test_pruned_search_matches_brute_force(
    seed, n_candidates, rank, k, style, barred_share, rounded
):
    rng = np.random.default_rng(seed)
    queries = np.vstack([random_vectors(rng, 11, rank, style), np.zeros(rank)])
    candidates = random_vectors(rng, n_candidates, rank, style)
    candidate_ids = rng.permutation(n_candidates) - 5
    excluded_indices = np.nonzero(
        rng.random((len(queries), n_candidates)) < barred_share
    )

    actual = find_top_k_matches(
        queries, candidate_ids, candidates, k, rounded, excluded_indices
    )

    excluded_pairs = set(zip(excluded_indices[0], candidate_ids[excluded_indices[1]]))
    expected = brute_force.top_k_lists(
        dict(enumerate(queries)),
        dict(zip(candidate_ids, candidates)),
        k,
        excluded_pairs,
        9 if rounded else None,
    )
    assert list(zip(*actual)) == [
        (query_idx, *entry)
        for query_idx, entries in expected.items()
        for entry in entries
    ]


def test_top_movies_and_top_users_omit_excluded_pairs(spark, awkward_dir, any_limits):
    tables = Tables(spark, awkward_dir)
    model = tables.model()
    excluded_df = tables["ratings"].where("rating BETWEEN 1 AND 5")
    user_vectors = read_vectors(awkward_dir, "user")
    movie_vectors = read_vectors(awkward_dir, "movie")
    ratings_pdf = read_valid_ratings(awkward_dir)

    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 13}):
        top_movies_pdf = explode_ranked_lists(
            top_movies(model.users, model.movies, 4, excluded_df)
        ).toPandas()
        top_users_pdf = explode_ranked_lists(
            top_users(model.users, model.movies, 4, excluded_df)
        ).toPandas()

    expected = brute_force.top_k_lists(
        user_vectors,
        movie_vectors,
        4,
        set(zip(ratings_pdf.user_id, ratings_pdf.movie_id)),
    )
    assert_same_lists(top_movies_pdf, "user_id", "movie_id", expected)
    expected = brute_force.top_k_lists(
        movie_vectors,
        user_vectors,
        4,
        set(zip(ratings_pdf.movie_id, ratings_pdf.user_id)),
    )
    assert_same_lists(top_users_pdf, "movie_id", "user_id", expected)


def test_returns_fewer_than_k_results_with_too_few_candidates(spark, any_limits):
    users_df = make_factors_df(spark, {1: [1], 2: [-1], 3: [1]})
    movies_df = make_factors_df(spark, {7: [2], 8: [3]})
    excluded_df = spark.createDataFrame(
        [(3, 7), (3, 8), (3, 8), (3, None)], "user_id bigint, movie_id bigint"
    )

    assert collect_sorted_rows(
        explode_ranked_lists(top_movies(users_df, movies_df, 10, excluded_df))
    ) == [
        (1, 1, 8, 3.0),
        (1, 2, 7, 2.0),
        (2, 1, 7, -2.0),
        (2, 2, 8, -3.0),
    ]


def test_rejects_k_below_one(spark):
    factors_df = make_factors_df(spark, {1: [1]})
    with pytest.raises(ValueError, match="at least one"):
        top_movies(factors_df, factors_df, 0)


def test_diversified_top_movies_match_greedy_reranking(spark, awkward_dir, any_limits):
    movie_vectors = read_vectors(awkward_dir, "movie")

    def rerank_greedily(candidates):
        selected = []

        def sort_key(entry):
            penalty = max(
                (
                    brute_force.cosine(movie_vectors[entry[0]], movie_vectors[movie_id])
                    for movie_id, _ in selected
                ),
                default=0,
            )
            return -round(entry[1] - penalty, 9), entry[0]

        while len(selected) < 10:
            selected.append(min(set(candidates) - set(selected), key=sort_key))
        return selected

    candidates_by_user = brute_force.top_k_lists(
        read_vectors(awkward_dir, "user"), movie_vectors, 50
    )
    expected = {
        user_id: rerank_greedily(candidates)
        for user_id, candidates in candidates_by_user.items()
    }
    assert_same_lists(
        diversified_top_movies(spark, awkward_dir).toPandas(),
        "user_id",
        "movie_id",
        expected,
    )
