"""Test that the hybrid predictor beats the saved model and mean-rating baselines on held-out ratings."""

import shutil
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reelrank.plans import quality
from tests import brute_force
from tests.support import read_valid_ratings, read_vectors

PAIR = ["user_id", "movie_id"]
TEST_FROM = datetime(2024, 10, 1)


def test_predictions_beat_baseline_for_in_model_and_cold_start_pairs(spark, medium_dir):
    result = (
        quality.hybrid_rating_predictions(spark, medium_dir)
        .toPandas()
        .sort_values(PAIR, ignore_index=True)
    )

    ratings = read_valid_ratings(medium_dir)
    training = ratings[ratings.rated_at < TEST_FROM]
    test = ratings[ratings.rated_at >= TEST_FROM]
    scores = brute_force.predict_pairs(
        result, read_vectors(medium_dir, "user"), read_vectors(medium_dir, "movie")
    )
    means = result.movie_id.map(training.groupby("movie_id").rating.mean()).fillna(
        training.rating.mean()
    )
    assert result.set_index(PAIR).actual.to_dict() == pytest.approx(
        test.groupby(PAIR).rating.mean().to_dict()
    )
    assert list(result.in_model) == list(scores == scores)
    assert list(result.baseline) == pytest.approx(
        list(means.mask(result.in_model, scores.clip(1, 5)))
    )
    assert result.prediction.between(1, 5).all()
    for rows, max_rmse_ratio in (
        (result, 0.98),
        (result[result.in_model], 1),
        (result[~result.in_model], 1),
    ):
        assert brute_force.rmse(
            rows.actual, rows.prediction
        ) < max_rmse_ratio * brute_force.rmse(rows.actual, rows.baseline)


def test_future_ratings_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    modified_dir = shutil.copytree(awkward_dir, tmp_path / "changed")
    ratings = pq.read_table(modified_dir / "ratings.parquet")
    flipped = pc.if_else(
        pc.less(ratings["rated_at"], TEST_FROM),
        ratings["rating"],
        pc.subtract(6, ratings["rating"]),
    )
    pq.write_table(
        ratings.set_column(2, "rating", flipped), modified_dir / "ratings.parquet"
    )

    before, after = (
        quality.hybrid_rating_predictions(spark, str(data_dir))
        .toPandas()
        .sort_values(PAIR)
        for data_dir in (awkward_dir, modified_dir)
    )

    assert list(after.actual) == pytest.approx(list(6 - before.actual))
    assert list(after.prediction) == pytest.approx(list(before.prediction), abs=1e-9)
