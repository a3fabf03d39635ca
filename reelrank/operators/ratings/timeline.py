"""Event-time operators. Streaming jobs apply them only to the data affected by each micro-batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    sequence,
    struct,
)

from reelrank.operators.ratings.log import PAIR_KEY
from reelrank.operators.scale.ranking import top_per_group, with_running_min

SPAN_SCHEMA = "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_ratings bigint, total double"


def build_rating_spans(ratings: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate each user's timestamped ratings into one span per time bucket, matching ``SPAN_SCHEMA``.

    The bucket width equals the session gap, so all ratings in a bucket belong to the same session. The
    row count per user is bounded by the number of buckets, regardless of how many ratings they submit.
    """
    time_bucket = expr(
        f"timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01 00:00:00', rated_at) DIV {gap_minutes}"
    )
    spans = ratings.groupBy("user_id", time_bucket.alias("slot")).agg(
        F.min("rated_at").alias("started_at"),
        F.max("rated_at").alias("ended_at"),
        count("*").alias("n_ratings"),
        F.sum("rating").alias("total"),
    )
    return spans.drop("slot")


def merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize each user's spans by merging those that overlap or are at most ``gap_minutes`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        col("started_at") - expr(f"INTERVAL {gap_minutes} MINUTES") > max_previous_end
    )
    sessionized = spans.withColumn("is_break", is_new_session).withColumn(
        "session", count_if("is_break").over(user_window)
    )
    sessions = sessionized.groupBy("user_id", "session").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("total").alias("total"),
    )
    return sessions.drop("session")


def rank_movies_by_sliding_window(
    visits: DataFrame, window_days: int, k: int
) -> DataFrame:
    """Return the top ``k`` movies by distinct users in each window of ``window_days`` days, sliding by one day.

    ``visits`` has columns ``movie_id``, ``user_id`` and ``day``. A visit counts only in windows that don't
    contain the previous visit of the same user-movie pair. This turns distinct counts into plain sums, so rows
    are exploded into their windows only after aggregating across users.
    """
    previous_day = lag("day").over(Window.partitionBy(*PAIR_KEY).orderBy("day"))
    distinct_visits = visits.withColumn(
        "windows", least(datediff("day", previous_day), lit(window_days))
    ).filter("windows > 0")
    window_starts = explode(sequence(date_sub("day", col("windows") - 1), "day"))
    counts = (
        distinct_visits.groupBy("movie_id", "day", "windows")
        .count()
        .withColumn("window_start", window_starts)
        .groupBy("window_start", "movie_id")
        .agg(F.sum("count").alias("n_users"))
    )
    top_k = top_per_group(counts, ["window_start"], [desc("n_users"), "movie_id"], k)
    return top_k.select("window_start", "rank", "movie_id", "n_users")


def first_rating_after(
    impressions: DataFrame, ratings: DataFrame, within_days: int
) -> DataFrame:
    """Return impressions rated within ``within_days``, with the pair's first rating at or after ``requested_at``.

    Ties are broken by the higher rating. This is an as-of join: the inputs are unioned and scanned in reverse
    time order, so the cost per pair is the sum of its impression and rating counts rather than their product.
    """
    rating_events = ratings.select(
        *PAIR_KEY,
        col("rated_at").alias("time"),
        struct("rated_at", (-col("rating")).alias("negated")).alias("event"),
    )
    timeline = impressions.withColumn("time", col("requested_at")).unionByName(
        rating_events, allowMissingColumns=True
    )
    reverse_time_order = [desc("time"), asc_nulls_first("request_id")]
    matched = with_running_min(
        timeline, "next", col("event"), reverse_time_order, PAIR_KEY
    )
    conversions = matched.filter(
        f"next.rated_at - INTERVAL {within_days} DAYS <= requested_at"
    )
    return conversions.select(
        *impressions.columns, "next.rated_at", (-col("next.negated")).alias("rating")
    )
