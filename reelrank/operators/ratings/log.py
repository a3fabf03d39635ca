"""Validation of the live rating log, and its aggregation to one row per user and movie."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    count_if,
    expr,
    isnan,
    isnotnull,
    isnull,
    struct,
    to_date,
    when,
    xxhash64,
)

from reelrank.model import union_sides
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.sizes import store

PAIR_KEY = ["user_id", "movie_id"]
CURRENT_RATING_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
)

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0
LIKE_RATING = 4.0
VALID = "valid"


def is_valid() -> Column:
    """Match rows with both ids and an in-range rating. Uses simple comparisons to allow Parquet predicate pushdown."""
    has_values = isnotnull("user_id") & isnotnull("movie_id") & isnotnull("rating")
    return has_values & col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def is_like() -> Column:
    """Match ratings of four stars or more."""
    return col("rating") >= LIKE_RATING


def is_extreme() -> Column:
    """Match ratings equal to the minimum or maximum of the scale."""
    return col("rating").isin(LOWEST_RATING, HIGHEST_RATING)


def is_late() -> Column:
    """Match ratings received more than 24 hours after ``rated_at``. Evaluates to null if ``rated_at`` is null."""
    return expr("received_at - INTERVAL 24 HOURS > rated_at")


def verdict() -> Column:
    """Return the reason a row fails validation, or ``valid``."""
    return (
        when(is_valid(), VALID)
        .when(isnull("user_id") | isnull("movie_id"), "missing_id")
        .when(isnull("rating") | isnan("rating"), "missing_rating")
        .otherwise("off_scale")
    )


def valid_ratings(log: DataFrame) -> DataFrame:
    """Return the valid rows, without deduplicating repeated or redelivered ratings."""
    return log.filter(is_valid())


def filter_timestamped_ratings(log: DataFrame) -> DataFrame:
    """Return the valid ratings with a non-null ``rated_at``."""
    return log.filter(is_valid() & isnotnull("rated_at"))


def aggregate_rating_cells(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per user-movie pair, with the count ``n`` and the sum ``total`` of its ratings.

    Repeated ratings keep their weight, but an account with many repeats is reduced to one row per
    movie, mostly by partial aggregation before the shuffle.
    """
    return ratings.groupBy(*PAIR_KEY).agg(
        count("*").alias("n"), F.sum("rating").alias("total"), *extra_aggs
    )


def cells_checksum() -> Column:
    """Return an order-independent checksum aggregate over the output of ``aggregate_rating_cells``."""
    return bit_xor(xxhash64(*PAIR_KEY, "n", col("total").cast("float")))


def average_ratings_per_pair(ratings: DataFrame) -> DataFrame:
    """Aggregate to one row per user-movie pair, with the count ``n`` of its ratings and their mean as ``vote``."""
    return ratings.groupBy(*PAIR_KEY).agg(
        count("*").alias("n"), avg("rating").alias("vote")
    )


def current_ratings(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest timestamped rating for each user-movie pair, breaking ties by the higher rating.

    Supports batch and streaming input. ``extra_aggs`` are computed over all of the pair's ratings.
    """
    latest = ratings.groupBy(*PAIR_KEY).agg(
        F.max(struct("rated_at", "rating")).alias("latest"), *extra_aggs
    )
    return latest.select("*", "latest.rating", "latest.rated_at").drop("latest")


def count_ratings(ratings: DataFrame) -> DataFrame:
    """Count ratings per ``side`` and ``id`` as ``n_ratings``."""
    n_ratings = count("*").alias("n_ratings")
    return union_sides(
        *(ratings.groupBy(col(key).alias("id")).agg(n_ratings) for key in PAIR_KEY)
    )


def compute_daily_quality(log: DataFrame) -> DataFrame:
    """Count log rows and timestamp anomalies per arrival date and ``verdict``."""
    return log.groupBy(to_date("received_at").alias("day"), "verdict").agg(
        count("*").alias("n_rows"),
        count_if(isnull("rated_at")).alias("n_untimed"),
        count_if(is_late()).alias("n_late"),
        count_if(col("received_at") < col("rated_at")).alias("n_ahead"),
    )


def with_movie_mean(df: DataFrame, ratings: DataFrame, output_col: str) -> DataFrame:
    """Add the movie's mean rating as ``output_col``, or null if it has no ratings."""
    return lookup_join(
        df,
        store(ratings.groupBy("movie_id").agg(avg("rating").alias(output_col))),
        "movie_id",
        "left",
    )
