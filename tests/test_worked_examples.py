"""Boundary cases that are small enough to verify by hand."""

from datetime import date, datetime, timedelta
from math import log2

import pytest

from reelrank.model import FactorModel
from reelrank.operators.ratings.log import CURRENT_RATING_SCHEMA
from reelrank.operators.ratings.statistics import (
    detect_rating_bursts,
    compute_matrix_growth,
)
from reelrank.operators.scoring.audiences import capped_audiences, compute_exposure
from reelrank.operators.scoring.shelves import top_movies_per_genre
from reelrank.operators.training.evaluation import evaluate_ranking
from tests.support import collect_sorted_rows, make_factors_df

JULY = datetime(2024, 7, 1)
TICK = timedelta(microseconds=1)


@pytest.fixture
def model(spark):
    """Return a model where users 1 and 2 rank the movies 10, 11, 12, 13 and user 3 ranks them 13, 11, 12, 10.

    Movies 11 and 12 have tied scores.
    """
    user_vectors = {1: [1], 2: [1], 3: [-1]}
    movie_vectors = {10: [3], 11: [2], 12: [2], 13: [1]}
    return FactorModel(
        make_factors_df(spark, user_vectors), make_factors_df(spark, movie_vectors)
    )


@pytest.fixture
def log(spark):
    return lambda *rows: spark.createDataFrame(rows, CURRENT_RATING_SCHEMA)


def test_genre_top_k_breaks_ties_and_ranks_movies_in_all_their_genres(spark, model):
    genres_df = spark.createDataFrame(
        [(12, [0, 1]), (11, [0]), (13, [1]), (99, [2])],
        "movie_id long, genres array<int>",
    )

    top_movies_df = top_movies_per_genre(model, genres_df, k=1).filter("user_id > 1")

    assert collect_sorted_rows(top_movies_df) == [
        (2, 0, 1, 11, 2.0),
        (2, 1, 1, 12, 2.0),
        (3, 0, 1, 11, -2.0),
        (3, 1, 1, 13, -1.0),
    ]


def test_user_dropped_by_audience_cap_gets_no_replacement_offer(model, log):
    audiences_df = capped_audiences(
        model, log((3, 13, 1.0, JULY)), offers_per_user=1, audience_size=1
    )
    assert collect_sorted_rows(audiences_df) == [
        (10, 1, 1, 3.0, 2),
        (11, 1, 3, -2.0, 1),
    ]


def test_relevance_requires_first_rating_at_or_after_cutoff_and_at_least_four_stars(
    model, log
):
    rerated_rows = (1, 10, 1.0, JULY - TICK), (1, 10, 5.0, JULY)
    ratings_df = log(
        *rerated_rows,
        (1, 11, 3.5, JULY),
        (1, 12, 4.0, JULY),
        (1, 99, 5.0, JULY),
        (2, 11, 3.0, JULY)
    )

    metrics_df = evaluate_ranking(model, ratings_df, JULY.date(), k=3)

    rank_2_discount = 1 / log2(3)
    assert collect_sorted_rows(metrics_df) == [
        pytest.approx(
            (1, 2, 1, 1 / 3, 1 / 2, 1 / 2, rank_2_discount / (1 + rank_2_discount))
        )
    ]


def test_exposure_includes_movies_never_recommended(model, log):
    exposure_df = compute_exposure(
        model, log((1, 12, 2.0, JULY), (1, 12, 3.0, JULY), (7, 12, 3.0, JULY)), k=2
    )
    assert collect_sorted_rows(exposure_df) == [
        (10, 2, 1.0, 0, 5 / 6),
        (11, 3, 2.0, 0, 0.5),
        (12, 0, None, 2, 1.0),
        (13, 1, 1.0, 0, 1.0),
    ]


def test_burst_requires_ten_ratings_and_over_five_times_the_28_day_mean(log):
    def make_ratings(movie_id, count, days_before, rating=3.0):
        return [
            (i % 2, movie_id, rating, JULY - timedelta(days=days_before))
            for i in range(count)
        ]

    at_threshold = make_ratings(1, 56, 28) + make_ratings(1, 10, 0)
    above_threshold = (
        make_ratings(2, 55, 28)
        + make_ratings(2, 1, 29)
        + make_ratings(2, 7, 0)
        + make_ratings(2, 3, 0, rating=5.0)
    )

    bursts_df = detect_rating_bursts(
        log(*at_threshold, *above_threshold, *make_ratings(3, 9, 0))
    ).filter("day = '2024-07-01'")

    assert collect_sorted_rows(bursts_df) == [(2, JULY.date(), 10, 55, 2, 0.3)]


def test_matrix_growth_counts_only_first_occurrences_and_skips_empty_months(log):
    ratings_df = log(
        (1, 10, 3.0, JULY - TICK),
        (1, 10, 4.0, JULY),
        (2, 11, 4.0, JULY),
        (1, 11, 2.0, datetime(2024, 9, 1)),
    )

    assert collect_sorted_rows(compute_matrix_growth(ratings_df)) == [
        (date(2024, 6, 1), 1, 1, 1, 1, 1, 1.0),
        (date(2024, 7, 1), 2, 2, 2, 2, 2, 0.5),
        (date(2024, 9, 1), 1, 1, 2, 2, 3, 0.75),
    ]
