"""Test trained models against their definitions and held-out accuracy, since they have no fixed expected values."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from reelrank.jobs.retrain import train_and_promote_if_better, tune_hyperparameters
from reelrank.model import FactorModel
from reelrank.operators.ratings.log import filter_timestamped_ratings, valid_ratings
from reelrank.operators.scoring.segments import cluster_users
from reelrank.operators.training.calibration import fit_calibration
from reelrank.operators.training.evaluation import predict_holdout, is_held_out
from reelrank.operators.training.fitting import TrainingSettings
from reelrank.plans import discovery, models, quality
from reelrank.sources.model_folder import load_model, read_metadata
from reelrank.sources.model_registry import ModelRegistry
from reelrank.sources.tables import Tables
from tests import brute_force
from tests.support import (
    read_valid_ratings,
    read_vectors,
    collect_sorted_rows,
    stopped_at,
    vectors_by_side,
    make_factors_df,
)

USER_MOVIE_KEY = ["user_id", "movie_id"]
OCTOBER = datetime(2024, 10, 1)


def split(data_dir):
    ratings = read_valid_ratings(data_dir)
    holdout_mask = ratings.user_id % 5 == ratings.movie_id % 5
    return ratings[~holdout_mask], ratings[holdout_mask]


def test_holdout_predictions_beat_movie_mean_baseline(spark, medium_dir):
    result = (
        quality.holdout_predictions(spark, medium_dir)
        .toPandas()
        .sort_values(USER_MOVIE_KEY)
    )

    training, held_out = split(medium_dir)
    expected = held_out.groupby(USER_MOVIE_KEY).rating.mean().reset_index()
    assert (
        result[USER_MOVIE_KEY].values.tolist()
        == expected[USER_MOVIE_KEY].values.tolist()
    )
    np.testing.assert_allclose(result.actual, expected.rating)
    np.testing.assert_allclose(
        result.baseline, result.movie_id.map(training.groupby("movie_id").rating.mean())
    )
    is_trained = result.user_id.isin(training.user_id) & result.movie_id.isin(
        training.movie_id
    )
    assert (result.prediction.notna() == is_trained).all()
    scored = result[is_trained]
    assert scored.user_id.max() > 2**32
    assert brute_force.rmse(scored.actual, scored.prediction) < 0.85 * brute_force.rmse(
        scored.actual, scored.baseline
    )


def test_holdout_ratings_do_not_leak_into_predictions(spark, awkward_dir):
    ratings = valid_ratings(Tables(spark, awkward_dir)["ratings"])
    altered = ratings.withColumn(
        "rating", when(is_held_out(), 1.0).otherwise(col("rating"))
    )

    before, after = (
        predict_holdout(df, TrainingSettings(iterations=2)).drop("actual")
        for df in (ratings, altered)
    )
    assert collect_sorted_rows(before) == collect_sorted_rows(after)


def test_tuning_saves_reported_best_model(spark, medium_dir, tmp_path):
    path = str(tmp_path / "best")
    report = tune_hyperparameters(
        valid_ratings(Tables(spark, medium_dir)["ratings"]), path
    ).toPandas()

    (best,) = report[report.is_best].itertuples()
    saved_settings = read_metadata(spark, path)["settings"]
    assert sorted(zip(report.model_rank, report.reg_lambda)) == [
        (5, 0.01),
        (5, 0.1),
        (10, 0.01),
        (10, 0.1),
    ]
    assert (saved_settings["rank"], saved_settings["reg"]) == (
        best.model_rank,
        best.reg_lambda,
    )
    assert best.holdout_rmse == min(report.holdout_rmse)
    assert (report.train_rmse < report.holdout_rmse).all()
    assert best.holdout_rmse < 0.95 * best.baseline_rmse

    training, held_out = split(medium_dir)
    vectors = vectors_by_side(load_model(spark, path).vectors().toPandas())
    scored = held_out[~np.isnan(brute_force.predict_pairs(held_out, *vectors))]
    means = scored.movie_id.map(training.groupby("movie_id").rating.mean())
    assert (best.n_train, best.n_scored) == (len(training), len(scored))
    assert best.baseline_rmse == pytest.approx(brute_force.rmse(scored.rating, means))
    for reported_rmse, rows in (
        (best.train_rmse, training),
        (best.holdout_rmse, scored),
    ):
        assert reported_rmse == pytest.approx(
            brute_force.rmse(rows.rating, brute_force.predict_pairs(rows, *vectors))
        )


def test_promotes_model_with_lower_rmse_on_latest_ratings(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    registry = tables.export_registry()
    report = (
        train_and_promote_if_better(
            registry, filter_timestamped_ratings(tables["ratings"]), OCTOBER.date()
        )
        .toPandas()
        .set_index("model")
    )

    test = read_valid_ratings(medium_dir).query("rated_at >= @OCTOBER")
    versions = {"saved": 1, "new": 2}
    scores = pd.DataFrame(
        {
            name: brute_force.predict_pairs(
                test, *vectors_by_side(registry.load(version).vectors().toPandas())
            )
            for name, version in versions.items()
        }
    ).assign(rating=test.rating.to_numpy())
    common = scores.dropna()
    for name in versions:
        assert (report.n_covered[name], report.n_common[name]) == (
            scores[name].count(),
            len(common),
        )
        assert report.rmse[name] == pytest.approx(
            brute_force.rmse(common.rating, common[name])
        )
    assert report.rmse["new"] < 0.9 * common.rating.std()
    assert list(report.index[report.promoted]) == [report.rmse.idxmin()]
    assert registry.version_in_service() == versions[report.rmse.idxmin()]


def test_failure_before_promotion_keeps_previous_model_active(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    registry = tables.export_registry()
    args = (
        registry,
        filter_timestamped_ratings(tables["ratings"]),
        date(2024, 10, 1),
        TrainingSettings(rank=1, iterations=2),
    )

    with stopped_at(ModelRegistry, "promote"):
        train_and_promote_if_better(*args)
    assert (registry.version_in_service(), registry.load().rank) == (1, 5)
    train_and_promote_if_better(*args)
    assert (registry.version_in_service(), registry.load().rank) == (3, 1)
    # A candidate that ties with the active model is not promoted.
    assert collect_sorted_rows(
        train_and_promote_if_better(*args).select("model", "promoted")
    ) == [("new", False), ("saved", True)]
    assert (registry.version_in_service(), registry.versions()) == (3, [1, 2, 3, 4])


def test_implicit_recommendations_beat_popularity_baseline(spark, medium_dir):
    recommendations = (
        models.implicit_recommendations(spark, medium_dir)
        .toPandas()
        .sort_values(["user_id", "rank"])
    )

    ratings = read_valid_ratings(medium_dir)
    training = ratings[ratings.rated_at < datetime(2024, 7, 1)].drop_duplicates(
        USER_MOVIE_KEY
    )
    seen_pairs = set(zip(training.user_id, training.movie_id))
    test_pairs = set(
        ratings[ratings.rated_at >= datetime(2024, 7, 1)][USER_MOVIE_KEY].itertuples(
            index=False, name=None
        )
    )
    recommended_pairs = list(zip(recommendations.user_id, recommendations.movie_id))
    assert recommendations.groupby(
        "user_id"
    ).movie_id.nunique().to_dict() == dict.fromkeys(training.user_id, 10)
    assert seen_pairs.isdisjoint(recommended_pairs)
    assert list(recommendations.hit) == [
        pair in test_pairs for pair in recommended_pairs
    ]
    assert (recommendations.groupby("user_id").score.diff().dropna() <= 0).all()

    popularity = {
        movie: [count] for movie, count in training.movie_id.value_counts().items()
    }
    baseline = brute_force.top_k_lists(
        dict.fromkeys(training.user_id, [1]), popularity, 10, seen_pairs
    )
    assert recommendations.hit.sum() > sum(
        (user, movie) in test_pairs
        for user, top_movies in baseline.items()
        for movie, _ in top_movies
    )


def test_like_probabilities_are_calibrated(spark, medium_dir):
    result = (
        quality.like_probability(spark, medium_dir)
        .toPandas()
        .sort_values(USER_MOVIE_KEY)
    )

    pairs = (
        read_valid_ratings(medium_dir)
        .query("rated_at >= @OCTOBER")
        .groupby(USER_MOVIE_KEY)
        .rating.max()
        .reset_index()
    )
    vectors = read_vectors(medium_dir, "user"), read_vectors(medium_dir, "movie")
    pairs = pairs.assign(score=brute_force.predict_pairs(pairs, *vectors)).dropna()
    assert (
        result[USER_MOVIE_KEY].values.tolist() == pairs[USER_MOVIE_KEY].values.tolist()
    )
    assert list(result.liked) == list(pairs.rating >= 4)
    np.testing.assert_allclose(result.score, pairs.score)

    def log_loss(probability):
        return -np.log(np.where(result.liked, probability, 1 - probability)).mean()

    assert result.probability.between(0, 1, inclusive="neither").all()
    assert result.sort_values("score").probability.is_monotonic_increasing
    assert result.probability.mean() == pytest.approx(result.liked.mean(), abs=0.08)
    assert log_loss(result.probability) < 0.9 * log_loss(result.liked.mean())


@pytest.mark.parametrize(
    "examples",
    [
        [(1.0, True), (2.0, True)],
        [(1.0, True), (5.0, False)],
        [(1.0, False), (5.0, True)],
        [(3.0, False), (3.0, True)],
    ],
    ids=["one class", "reversed", "separable", "one score"],
)
def test_degenerate_calibration_is_monotonic_and_strictly_between_zero_and_one(
    spark, examples
):
    calibration = fit_calibration(
        spark.createDataFrame(examples, "score double, liked boolean")
    )

    low, middle, high = (
        spark.range(1)
        .select([calibration.probability(lit(x)) for x in (-1e9, 3.0, 1e9)])
        .first()
    )
    assert 0 < low <= middle <= high < 1


def test_user_clusters_are_compact_and_consistent_with_centroids(spark, medium_dir):
    result = discovery.taste_segments(spark, medium_dir).toPandas()

    users = read_vectors(medium_dir, "user")
    vectors = np.array([users[user] for user in result.user_id])
    assert sorted(result.user_id) == sorted(users)
    assert set(result.segment) == set(range(8))
    centroids = np.array(
        [vectors[result.segment == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    top_movies = brute_force.top_k_lists(
        dict(enumerate(centroids)), read_vectors(medium_dir, "movie"), 1
    )
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(result)), result.segment], atol=1e-9
    )
    assert list(result.top_movie_id) == [
        top_movies[segment][0][0] for segment in result.segment
    ]
    assert (
        result.groupby([vector.tobytes() for vector in vectors]).segment.nunique().max()
        == 1
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (result.distance**2).sum() < 0.55 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct", [3, 9])
def test_duplicate_vectors_do_not_cause_empty_clusters(spark, distinct):
    users = {user: [min(user, distinct - 1), 0] for user in range(500)}
    result = cluster_users(
        FactorModel(make_factors_df(spark, users), make_factors_df(spark, {1: [1, 1]}))
    ).toPandas()

    assert len(result) == len(users)
    assert set(result.segment) == set(range(min(distinct, 8)))
