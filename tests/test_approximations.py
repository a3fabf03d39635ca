"""Test that approximate results stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from reelrank import limits
from reelrank.jobs.ingest import estimate_raters, write_monthly_raters
from reelrank.model import FactorModel
from reelrank.operators.ratings.neighbours import estimate_audience_overlap
from reelrank.operators.scoring.audiences import score_quantiles
from reelrank.operators.scoring.shelves import approx_top_movies
from reelrank.operators.scoring.similarity import find_similar_users
from reelrank.plans import discovery, neighbourhood, rating_log
from tests.support import (
    read_valid_ratings,
    read_vectors,
    spark_settings,
    make_factors_df,
)


def generate_random_vectors(count, seed):
    """Generate vectors with uniformly random directions (the hard case); a third are duplicates and one is zero."""
    vectors = np.random.default_rng(seed).normal(size=(count, 5))
    vectors[::3], vectors[1] = vectors[0], 0
    return dict(enumerate(vectors))


def vectors_to_pandas(vectors):
    return pd.DataFrame.from_dict(vectors, orient="index").sort_index()


def validate_and_get_top_k_hits(top_k, id_col, score_col, exact_scores, tolerance):
    """Assert top-10 lists are complete, sorted and correctly scored; flag entries reaching the exact top-10 cutoff."""
    top_k = top_k.sort_values(["user_id", "rank"])
    assert list(top_k.user_id) == list(exact_scores.index.repeat(10))
    assert list(top_k["rank"]) == list(range(1, 11)) * len(exact_scores)
    assert not top_k.duplicated(["user_id", id_col]).any()
    indices = exact_scores.columns.get_indexer(top_k[id_col]).reshape(-1, 10)
    scores = top_k[score_col].to_numpy().reshape(-1, 10)
    np.testing.assert_allclose(
        scores, np.take_along_axis(exact_scores.to_numpy(), indices, 1), atol=1e-12
    )
    score_diffs = np.diff(scores.round(9))
    assert ((score_diffs < 0) | ((score_diffs == 0) & (np.diff(indices) > 0))).all()
    return scores >= np.partition(exact_scores.to_numpy(), -10)[:, [-10]] - tolerance


def assert_approx_top_movies(top_k_df, users, movies):
    hits = validate_and_get_top_k_hits(
        top_k_df.toPandas(),
        "movie_id",
        "score",
        vectors_to_pandas(users) @ vectors_to_pandas(movies).T,
        1e-12,
    )
    assert hits.mean() >= 0.9
    assert (hits.sum(axis=1) >= 5).mean() >= 0.95


def test_approx_top_movies_on_sample_model(spark, medium_dir):
    top_k_df = discovery.approx_top_movies_all_users(spark, medium_dir)
    assert_approx_top_movies(
        top_k_df, read_vectors(medium_dir, "user"), read_vectors(medium_dir, "movie")
    )


def test_approx_top_movies_with_unit_norm_movie_vectors(spark):
    users = generate_random_vectors(3000, 1)
    directions = np.random.default_rng(2).normal(size=(1500, 5))
    movies = dict(
        enumerate(directions / np.linalg.norm(directions, axis=1, keepdims=True))
    )
    model = FactorModel(make_factors_df(spark, users), make_factors_df(spark, movies))

    assert_approx_top_movies(approx_top_movies(model), users, movies)


def test_approx_top_movies_finds_low_norm_movies_for_outlier_users(spark):
    rng = np.random.default_rng(3)
    users = dict(enumerate(rng.normal(1, 0.2, (2000, 5)))) | {
        -1: -np.ones(5),
        -2: -np.arange(5.0),
    }
    niche_movies = dict(enumerate(rng.normal(-0.1, 0.02, (20, 5)), 5000))
    model = FactorModel(
        make_factors_df(spark, users),
        make_factors_df(
            spark, dict(enumerate(rng.normal(1, 0.2, (2000, 5)))) | niche_movies
        ),
    )

    outlier_users = {user: users[user] for user in (-1, -2)}
    assert_approx_top_movies(
        approx_top_movies(model).where("user_id < 0"), outlier_users, niche_movies
    )


def assert_approx_similar_users(top_k_df, users):
    unit_vectors = vectors_to_pandas(
        {
            user: vector / np.linalg.norm(vector)
            for user, vector in users.items()
            if vector.any()
        }
    )
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    assert (
        validate_and_get_top_k_hits(
            top_k_df.toPandas(), "similar_user_id", "similarity", cosines, 1e-6
        ).mean()
        >= 0.9
    )


def test_similar_users_on_sample_model(spark, medium_dir):
    assert_approx_similar_users(
        discovery.approx_similar_users(spark, medium_dir),
        read_vectors(medium_dir, "user"),
    )


def test_similar_users_without_broadcasts(spark, awkward_dir, tiny_limits):
    assert_approx_similar_users(
        discovery.approx_similar_users(spark, awkward_dir),
        read_vectors(awkward_dir, "user"),
    )


def test_similar_users_when_most_pairs_are_never_compared(spark):
    users = generate_random_vectors(9000, 3)
    assert_approx_similar_users(
        find_similar_users(make_factors_df(spark, users)), users
    )


def test_similar_users_with_fewer_than_k_candidates(spark):
    rows = find_similar_users(
        make_factors_df(spark, {1: [1, 0], 2: [0, 2], 3: [0, 0]})
    ).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]


def assert_quantiles(result, users, movies):
    result = result.toPandas().sort_values("movie_id")
    scores = (vectors_to_pandas(movies) @ vectors_to_pandas(users).T).to_numpy()
    assert list(result.movie_id) == sorted(movies)
    assert ((result.p50 <= result.p90) & (result.p90 <= result.p99)).all()
    for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        estimates = result[[column]].to_numpy()
        assert (scores < estimates - 1e-12).mean(axis=1).max() <= quantile + 0.005
        assert (scores <= estimates + 1e-12).mean(axis=1).min() >= quantile - 0.005


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_audience_thresholds(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    result = discovery.approx_audience_thresholds(spark, data_dir)
    assert_quantiles(
        result, read_vectors(data_dir, "user"), read_vectors(data_dir, "movie")
    )


def test_audience_thresholds_merged_from_many_tiles(spark):
    users = generate_random_vectors(20_000, 4)
    movies = generate_random_vectors(60, 5)
    with spark_settings(spark, {limits.TILE_VECTORS.key: 3000}):
        result = score_quantiles(
            FactorModel(make_factors_df(spark, users), make_factors_df(spark, movies))
        )
        assert_quantiles(result, users, movies)


def assert_overlaps(result, ratings):
    audiences = (
        pd.crosstab(ratings.movie_id, ratings.user_id).clip(upper=1).astype(float)
    )
    audiences = audiences[audiences.sum(axis=1) >= 20]
    intersections = audiences @ audiences.T
    sizes = audiences.sum(axis=1).to_numpy()
    jaccard = (intersections / (sizes + sizes[:, None] - intersections)).stack()
    exact = {pair: overlap for pair, overlap in jaccard.items() if pair[0] < pair[1]}

    rows = result.collect()
    estimates = {(row.movie_a, row.movie_b): row.overlap for row in rows}
    errors = np.array(
        [abs(overlap - exact[pair]) for pair, overlap in estimates.items()]
    )
    assert len(estimates) == len(rows)
    assert 0.1 <= min(estimates.values()) and max(estimates.values()) <= 1
    assert errors.max() <= 0.1 and (errors <= 0.04).mean() >= 0.95
    assert (
        np.mean(
            [pair in estimates for pair, overlap in exact.items() if overlap >= 0.14]
        )
        >= 0.95
    )


def test_audience_overlap_on_sample_ratings(spark, medium_dir):
    assert_overlaps(
        neighbourhood.approx_audience_overlap(spark, medium_dir),
        read_valid_ratings(medium_dir),
    )


def test_audience_overlap_from_many_shards(spark, awkward_dir, tiny_limits):
    assert_overlaps(
        neighbourhood.approx_audience_overlap(spark, awkward_dir),
        read_valid_ratings(awkward_dir),
    )


def test_audience_overlap_when_audiences_far_exceed_sketch_size(spark):
    rng = np.random.default_rng(6)
    rating_thresholds = rng.random((30_000, 1)) + rng.normal(0, 0.1, (30_000, 24))
    users, movies = np.nonzero(rating_thresholds < np.geomspace(0.01, 0.9, 24))
    ratings = pd.DataFrame({"user_id": users, "movie_id": movies})

    assert_overlaps(estimate_audience_overlap(spark.createDataFrame(ratings)), ratings)


def test_distinct_raters_by_month_and_overall(spark, medium_dir):
    result = rating_log.approx_distinct_raters(spark, medium_dir).toPandas()

    ratings = read_valid_ratings(medium_dir).dropna(subset="rated_at")
    periods = pd.concat(
        [
            ratings.assign(period=ratings.rated_at.dt.strftime("%Y-%m")),
            ratings.assign(period="all"),
        ]
    )
    exact = periods.groupby(["movie_id", "period"]).user_id.agg(["size", "nunique"])
    result = result.set_index(["movie_id", "period"]).sort_index()
    assert result.n_ratings.to_dict() == exact["size"].to_dict()
    assert (
        abs(result.approx_users - exact["nunique"])
        <= np.maximum(0.05 * exact["nunique"], 2)
    ).all()


def test_duplicates_do_not_change_large_audience_estimate(spark, tmp_path):
    ratings = spark.range(0, 120_000, numPartitions=1).selectExpr(
        "id DIV 2 AS user_id",
        "7L AS movie_id",
        "make_timestamp_ntz(2024, id % 3 + 1, 1, 0, 0, 0) AS rated_at",
    )
    with_duplicates = ratings.union(ratings.where("user_id % 3 = 0")).repartition(5)

    original_estimates, duplicated_estimates = (
        dict(
            estimate_raters(write_monthly_raters(df, str(path)))
            .select("period", "approx_users")
            .collect()
        )
        for path, df in (
            (tmp_path / "once", ratings),
            (tmp_path / "twice", with_duplicates),
        )
    )
    assert original_estimates == duplicated_estimates
    assert original_estimates == pytest.approx(
        {"2024-01": 40_000, "2024-02": 40_000, "2024-03": 40_000, "all": 60_000},
        rel=0.05,
    )
