"""Test drift and churn against brute-force scoring of every movie with both sets of vectors."""

import numpy as np
import pytest

from reelrank.model import FactorModel
from reelrank.operators.training.drift import compute_top_k_churn
from reelrank.plans import quality
from tests import brute_force
from tests.support import (
    read_valid_ratings,
    read_vectors,
    collect_sorted_rows,
    make_factors_df,
)


def test_drift_matches_brute_force_score_shift(spark, awkward_dir, any_limits):
    result = (
        quality.stale_user_vectors(spark, awkward_dir).toPandas().set_index("user_id")
    )

    users = read_vectors(awkward_dir, "user")
    movies = read_vectors(awkward_dir, "movie")
    refitted = brute_force.solve_ridge_vectors(
        read_valid_ratings(awkward_dir), "user_id", movies
    )
    deltas = {
        user: refitted[user] - users[user] for user in refitted.keys() & users.keys()
    }
    shifts = {
        user: brute_force.rmse(np.array(list(movies.values())) @ delta, 0)
        for user, delta in deltas.items()
    }
    assert result.distance.to_dict() == pytest.approx(
        {user: np.linalg.norm(deltas[user]) for user in deltas}
    )
    assert result.score_shift.to_dict() == pytest.approx(shifts)


def test_churn_compares_top_k_before_and_after_retraining(spark, small_dir):
    result = collect_sorted_rows(quality.list_churn_after_retraining(spark, small_dir))

    users = read_vectors(small_dir, "user")
    movies = read_vectors(small_dir, "movie")
    *_, (new_users, new_movies) = brute_force.run_als(
        read_valid_ratings(small_dir), 5, 0.1, 3, users
    )
    before = brute_force.top_k_lists(users, movies)
    after = brute_force.top_k_lists(users | new_users, movies | new_movies)
    expected = []
    for user in sorted(users):
        old, new = ([movie for movie, _ in top_k[user]] for top_k in (before, after))
        expected.append(
            (user, len(set(old) & set(new)), np.equal(old, new).sum(), old[0], new[0])
        )
    assert result == expected


def test_churn_handles_ties_short_lists_and_unmatched_users(spark, any_limits):
    old = FactorModel(
        make_factors_df(spark, {1: [1], -2: [0], 3: [1]}),
        make_factors_df(spark, {7: [1], 8: [2], 9: [3]}),
    )
    new = FactorModel(
        make_factors_df(spark, {1: [-1], -2: [0]}),
        make_factors_df(spark, {7: [1], 8: [2]}),
    )

    assert collect_sorted_rows(compute_top_k_churn(old, new)) == [
        (-2, 2, 2, 7, 7),
        (1, 2, 1, 9, 7),
    ]
