"""Test that erasure removes a user from every file and leaves the remaining data as if they had never rated."""

import pandas as pd

from reelrank.jobs import erase
from reelrank.jobs.erase import UserStores, erase_users
from reelrank.plans import models
from reelrank.sources.tables import Tables
from tests import brute_force
from tests.support import (
    assert_same_vectors,
    read_table,
    read_valid_ratings,
    read_vectors,
    stopped_at,
    vectors_by_side,
)


def read_erased_user_ids(data_dir):
    return set(read_table(data_dir, "erasure_requests").user_id.dropna())


def test_erasure_stores_refitted_model_and_top_k_lists(spark, awkward_dir):
    result = models.forget_users(spark, awkward_dir).toPandas()

    erased_ids = read_erased_user_ids(awkward_dir)
    ratings = read_valid_ratings(awkward_dir)
    users = {
        user: vector
        for user, vector in read_vectors(awkward_dir, "user").items()
        if user not in erased_ids
    }
    movies = read_vectors(awkward_dir, "movie")
    affected_movies = set(ratings.movie_id[ratings.user_id.isin(erased_ids)]) & set(
        movies
    )
    refitted = brute_force.solve_ridge_vectors(
        ratings[ratings.movie_id.isin(affected_movies)], "movie_id", users
    )
    movies = {
        movie: vector
        for movie, vector in movies.items()
        if movie not in affected_movies
    } | refitted
    assert affected_movies - set(movies) == {800}

    rating_log = read_table(awkward_dir, "ratings")
    rating_log = rating_log[~rating_log.user_id.isin(erased_ids)]
    for side, actual, expected, candidates in zip(
        ("user", "movie"), vectors_by_side(result), (users, movies), (movies, users)
    ):
        assert_same_vectors(actual, expected)
        top_k, counts = (
            brute_force.top_k_lists(expected, candidates, decimals=9),
            rating_log[f"{side}_id"].value_counts().to_dict(),
        )
        for row in result[result.side == side].itertuples():
            assert list(row.top_ids) == [
                candidate_id for candidate_id, _ in top_k[row.id]
            ]
            assert (row.n_rows, row.refitted) == (
                counts.get(row.id, 0),
                side == "movie" and row.id in refitted,
            )


def test_erasure_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    stores = UserStores(spark, str(tmp_path))
    erased_ids = read_erased_user_ids(awkward_dir)
    stores.publish(tables["ratings"], tables.model())

    with stopped_at(erase, "write_note"):
        erase_users(stores, tables["erasure_requests"])
    assert stores.read().ratings.count() == tables["ratings"].count()
    assert erase_users(stores, tables["erasure_requests"]) == []

    (snapshot_dir,) = (tmp_path / "editions").iterdir()
    top_k = pd.read_parquet(snapshot_dir / "lists")
    assert erased_ids.isdisjoint(
        pd.read_parquet(
            snapshot_dir / "ratings", dtype_backend="numpy_nullable"
        ).user_id.dropna()
    )
    assert erased_ids.isdisjoint(pd.read_parquet(snapshot_dir / "model/data/user").id)
    assert erased_ids.isdisjoint(
        [
            *top_k.id[top_k.side == "user"],
            *top_k.top_ids[top_k.side == "movie"].explode(),
        ]
    )
    files = sorted(tmp_path.rglob("*"))
    assert erase_users(stores, tables["erasure_requests"]) == []
    assert sorted(tmp_path.rglob("*")) == files

    previous_run_dir = tmp_path / "editions" / "of-an-earlier-run"
    previous_run_dir.mkdir()
    assert (
        stores.discard_superseded() == [str(previous_run_dir)]
        and previous_run_dir.exists()
    )
