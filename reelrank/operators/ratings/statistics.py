"""Descriptive statistics of the ratings by movie, by user and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    to_date,
    unix_date,
)

from reelrank.functions.numbers import score_sort_key
from reelrank.functions.times import truncate_to_month
from reelrank.operators.ratings.log import (
    PAIR_KEY,
    is_extreme,
    average_ratings_per_pair,
    with_movie_mean,
)
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.ranking import with_row_number, with_running_sum
from reelrank.operators.scale.sizes import store
from reelrank.sources.scratch import materialize


def rank_movies(ratings: DataFrame, damping: int = 25) -> DataFrame:
    """Rank all movies by damped mean rating, counting one vote per user regardless of repeats.

    ``damped_mean`` adds ``damping`` pseudo-votes at the global mean, so a few high ratings can't dominate the ranking.
    """
    movies = (
        average_ratings_per_pair(ratings)
        .groupBy("movie_id")
        .agg(
            F.sum("n").alias("n_ratings"),
            count("*").alias("n_users"),
            F.sum("vote").alias("vote_sum"),
        )
    )
    movies = materialize(movies)
    global_mean = movies.agg(F.sum("vote_sum") / F.sum("n_users")).scalar()
    means = movies.withColumns(
        {
            "mean_vote": col("vote_sum") / col("n_users"),
            "damped_mean": (col("vote_sum") + damping * global_mean)
            / (col("n_users") + damping),
        }
    )
    ranked = with_row_number(
        means.drop("vote_sum"),
        "rank",
        [score_sort_key("damped_mean").desc(), "movie_id"],
    )
    return ranked.withColumn("rank", col("rank").cast("int"))


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating counts, activity period, mean and exact median rating, and crowd baseline.

    ``crowd_rating`` is each movie's mean rating across all users, averaged over this user's ratings. The median
    is computed from a histogram, so no task has to collect all of a user's ratings.
    """
    histogram = store(
        with_movie_mean(ratings, ratings, "movie_mean")
        .groupBy("user_id", "rating")
        .agg(
            count("*").alias("n"),
            avg("movie_mean").alias("movie_mean"),
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
        )
    )
    user_stats = histogram.frame.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        _weighted_mean("rating").alias("mean_rating"),
        _weighted_mean("movie_mean").alias("crowd_rating"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    movie_counts = ratings.groupBy("user_id").agg(
        count_distinct("movie_id").alias("n_movies")
    )
    profiles = store(user_stats.join(movie_counts, "user_id"))
    cumulative_bins = with_running_sum(
        histogram, "up_to", col("n"), ["rating"], ["user_id"]
    )
    # The midpoint falls inside one bin or on the boundary of two; either way, the median is their mean rating.
    medians = (
        lookup_join(
            cumulative_bins.select("user_id", "rating", "n", "up_to"),
            profiles,
            "user_id",
        )
        .filter("n_ratings BETWEEN 2 * (up_to - n) AND 2 * up_to")
        .groupBy("user_id")
        .agg(avg("rating").alias("median_rating"))
    )
    return profiles.frame.join(medians, "user_id").select(
        "user_id",
        "n_ratings",
        "n_movies",
        "mean_rating",
        "median_rating",
        "crowd_rating",
        "first_at",
        "last_at",
    )


def compute_matrix_growth(ratings: DataFrame) -> DataFrame:
    """Compute monthly activity and the exact cumulative size and density of the matrix from timestamped ratings.

    Cumulative distinct counts are running sums of first occurrences, which avoids rescanning earlier months.
    """
    with_month = ratings.select(*PAIR_KEY, truncate_to_month("rated_at").alias("month"))
    counts = with_month.groupBy("month").agg(
        count("*").alias("n_ratings"), count_distinct("user_id").alias("active_users")
    )
    metric_keys = {
        "total_users": ["user_id"],
        "total_movies": ["movie_id"],
        "total_cells": PAIR_KEY,
    }
    for name, key in metric_keys.items():
        first_seen = with_month.groupBy(*key).agg(F.min("month").alias("month"))
        counts = counts.unionByName(
            first_seen.select("month", lit(1).alias(name)), allowMissingColumns=True
        )
    monthly = (
        counts.groupBy("month")
        .sum("n_ratings", "active_users", *metric_keys)
        .toDF(*counts.columns)
    )
    # Only one row per calendar month remains, so an unpartitioned window is safe.
    cumulative = monthly.withColumns(
        {name: F.sum(name).over(Window.orderBy("month")) for name in metric_keys}
    )
    return cumulative.withColumn(
        "density", expr("total_cells / (double(total_users) * total_movies)")
    )


def detect_rating_bursts(
    ratings: DataFrame, min_ratings: int = 10, factor: int = 5, lookback_days: int = 28
) -> DataFrame:
    """Find days when a movie's rating count exceeds ``factor`` times its daily mean over the prior ``lookback_days``.

    Few distinct users and a high share of extreme ratings suggest vote stuffing rather than a new release.
    """
    daily_stats = ratings.groupBy("movie_id", to_date("rated_at").alias("day")).agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        avg(is_extreme().cast("double")).alias("extreme_share"),
    )
    lookback_window = (
        Window.partitionBy("movie_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    n_ratings = col("n_ratings")
    return (
        daily_stats.withColumn(
            "n_before", coalesce(F.sum("n_ratings").over(lookback_window), lit(0))
        )
        .filter(
            (n_ratings >= min_ratings)
            & (n_ratings * lookback_days > col("n_before") * factor)
        )
        .select("movie_id", "day", "n_ratings", "n_before", "n_users", "extreme_share")
    )


def _weighted_mean(value_col: str) -> Column:
    return F.sum(col("n") * col(value_col)) / F.sum("n")
