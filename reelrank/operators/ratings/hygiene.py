"""Data quality checks for issues that would bias a model trained on the raw log: vote stuffing and duplicate movies."""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    bool_and,
    col,
    count,
    count_distinct,
    lower,
    min_by,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType

from reelrank.operators.ratings.log import PAIR_KEY, is_extreme
from reelrank.operators.scale.grouping import aggregate_by_key
from reelrank.operators.scale.joins import lookup_join
from reelrank.sources.scratch import materialize


def find_suspicious_accounts(
    ratings: DataFrame, min_repeats: int = 5, min_movies: int = 20
) -> DataFrame:
    """Return users whose timestamped ratings suggest vote stuffing, with supporting metrics and ``reasons``.

    ``repeat_voting`` means rating one movie at ``min_repeats`` or more distinct times; redelivered rows don't count.
    For users with at least ``min_movies`` movies, ``only_extremes`` means every rating is the minimum or
    maximum, and ``one_rating`` means all ratings are identical.
    """
    flag_accounts = partial(
        _flag_suspicious_accounts, min_repeats=min_repeats, min_movies=min_movies
    )
    return aggregate_by_key(
        ratings.select(*PAIR_KEY, "rating", "rated_at"), "user_id", flag_accounts
    )


def find_duplicate_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return movies whose title appears under multiple ids, which can split their ratings across vectors.

    Titles are compared after trimming, lowercasing and Unicode normalization.
    ``main_movie_id`` is the canonical id to merge into: the one with the most raters among the ``n_ids`` duplicates.
    """
    rater_counts = ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("n_raters")
    )
    normalized = titles.select(
        "movie_id", "title", _normalize_nfd(lower(trim("title"))).alias("key")
    )
    movies = materialize(
        normalized.join(rater_counts, "movie_id", "left").fillna({"n_raters": 0})
    ).filter("key != ''")
    canonical_id = min_by("movie_id", struct(-col("n_raters"), "movie_id")).alias(
        "main_movie_id"
    )
    duplicate_groups = (
        movies.groupBy("key")
        .agg(count("*").alias("n_ids"), canonical_id)
        .filter("n_ids > 1")
    )
    return lookup_join(movies, duplicate_groups, "key").drop("key")


def _flag_suspicious_accounts(
    ratings: DataFrame, min_repeats: int, min_movies: int
) -> DataFrame:
    pair_stats = ratings.groupBy(*PAIR_KEY).agg(
        count_distinct("rated_at").alias("n"),
        bool_and(is_extreme()).alias("only_extremes"),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
    )
    is_active = count("*") >= min_movies
    rules = {
        "repeat_voting": F.max("n") >= min_repeats,
        "only_extremes": is_active & bool_and("only_extremes"),
        "one_rating": is_active & (F.min("lowest") == F.max("highest")),
    }
    accounts = pair_stats.groupBy("user_id").agg(
        F.sum("n").alias("n_votes"),
        count("*").alias("n_movies"),
        F.max("n").alias("most_repeats"),
        array_compact(
            array(*(when(condition, reason) for reason, condition in rules.items()))
        ).alias("reasons"),
    )
    return accounts.filter(size("reasons") > 0)


@arrow_udf(StringType())
def _normalize_nfd(text: pa.Array) -> pa.Array:
    return pc.utf8_normalize(text, "NFD")
