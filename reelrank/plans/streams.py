"""Queries that run a streaming job over all available input and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.concurrency import run_concurrently
from reelrank.plans import sql_parts as sql
from reelrank.sources.scratch import output_path
from reelrank.sources.tables import Tables
from reelrank.streaming.monitors import ErrorMonitor, RatingSessions, TrendingMovies
from reelrank.streaming.ratings import CurrentRatings, FileIngest, UserVectors
from reelrank.streaming.retraining import Retrainer
from reelrank.streaming.serving import (
    RequestServer,
    UptakeTracker,
    precompute_responses,
)


def stream_ingest_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest rating lines as they arrive and count the stored and quarantined lines per file.

    Returns one row per file and ``status``, aggregated from the stream's two output tables.
    """
    tables = Tables(spark, data_dir)
    job = FileIngest(spark, output_path(spark, output_dir, "file_ingest"))
    return job.catch_up(tables.stream("rating_lines"))


STREAM_INGEST_RATING_FILES_SQL = f"""
WITH {sql.PARSED_STRICT}
SELECT file_name, status, count(*) AS n_lines, nullif(count(DISTINCT user_id), 0) AS n_users, sum(rating) AS rating_sum
FROM parsed GROUP BY ALL
"""


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each user's current rating of each movie, handling late and duplicate rows.

    Returns one row per user and movie: the latest rating, with ties broken by the higher rating.
    """
    tables = Tables(spark, data_dir)
    job = CurrentRatings(spark, output_path(spark, output_dir, "current_ratings"))
    return job.catch_up(tables.stream("ratings"))


STREAM_CURRENT_RATINGS_SQL = f"""
WITH {sql.TIMESTAMPED_RATINGS}
SELECT user_id, movie_id, rating, rated_at FROM timed
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
"""


def stream_user_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update user vectors from the latest ratings, holding the saved movie vectors fixed.

    Returns one row per user: the least-squares vector for their current ratings of movies in the model.
    """
    tables = Tables(spark, data_dir)
    job = UserVectors(
        spark, output_path(spark, output_dir, "user_vectors"), tables["movie_factors"]
    )
    return job.catch_up(tables.stream("ratings"))


def stream_serve_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve a stream of user and movie recommendation requests, each exactly once.

    Returns one row per request: the top ten movie or user ``ids``, or an empty list if ``served`` is false.
    """
    tables = Tables(spark, data_dir)
    job = RequestServer(
        spark, output_path(spark, output_dir, "request_server"), tables.model()
    )
    return job.catch_up(tables.stream("rec_requests"))


STREAM_SERVE_REQUESTS_SQL = f"""
WITH {sql.REQUESTS}, {sql.SCORES}, {sql.TOP_MOVIES}, {sql.TOP_USERS},
lists AS (
    SELECT '--U' AS recommend_type, user_id AS id, list(movie_id ORDER BY rank) AS ids, max(score) AS best_score
    FROM top_movies GROUP BY ALL
    UNION ALL SELECT '--M', movie_id, list(user_id ORDER BY rank), max(score) FROM top_users GROUP BY ALL)
SELECT request_id, ids IS NOT NULL AS served, coalesce(ids, []) AS ids, best_score
FROM calls LEFT JOIN lists USING (recommend_type, id)
"""


def stream_trending_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the top ten movies by distinct raters over a seven-day window that slides daily.

    Returns one row per ``window_start`` and ``rank``, with exact counts. Ratings over a day late are excluded.
    """
    tables = Tables(spark, data_dir)
    job = TrendingMovies(spark, output_path(spark, output_dir, "trending_movies"))
    return job.catch_up(tables.stream("ratings"))


STREAM_TRENDING_MOVIES_SQL = f"""
WITH {sql.TIMESTAMPED_RATINGS},
counts AS (
    SELECT rated_at::DATE - back::INTEGER AS window_start, movie_id, count(DISTINCT user_id) AS n_users
    FROM (SELECT *, unnest(range(7)) AS back FROM timed WHERE received_at <= rated_at + INTERVAL 24 HOURS)
    GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n_users DESC, movie_id)::INTEGER AS rank,
    movie_id, n_users
FROM counts QUALIFY rank <= 10
"""


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the saved model's error and cold starts by arrival date, to help decide when to retrain.

    Returns one row per day: the rating count, counts with an unknown user or movie, and the RMSE of the rest.
    """
    tables = Tables(spark, data_dir)
    job = ErrorMonitor(
        spark, output_path(spark, output_dir, "error_monitor"), tables.model()
    )
    return job.catch_up(tables.stream("ratings"))


STREAM_ERROR_MONITOR_SQL = f"""
WITH {sql.VALID_RATINGS}
SELECT received_at::DATE AS day, count(*) AS n_ratings, count(*) - count(u.id) AS n_unknown_user,
    count(*) - count(m.id) AS n_unknown_movie, count({sql.PREDICTION}) AS n_scored,
    sqrt(avg(pow(rating - {sql.PREDICTION}, 2))) AS rmse
FROM valid {sql.JOIN_FACTORS} GROUP BY 1
"""


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's ratings, starting a new session after a gap of more than 30 minutes.

    Returns one row per session, including open ones, so recommendations can be refreshed once per session.
    """
    tables = Tables(spark, data_dir)
    job = RatingSessions(spark, output_path(spark, output_dir, "rating_sessions"))
    return job.catch_up(tables.stream("ratings"))


STREAM_RATING_SESSIONS_SQL = f"""
WITH {sql.TIMESTAMPED_RATINGS},
gaps AS (SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS gap FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM gaps)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
    avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting
"""


def stream_recommendation_uptake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find recommended movies that the user rated within a week of the request.

    Returns one row per request and rated movie, with its recommendation rank and the first rating in that week.
    """
    tables = Tables(spark, data_dir)
    job = UptakeTracker(spark, output_path(spark, output_dir, "uptake"), tables.model())
    return job.catch_up(tables.stream("rec_requests"), tables.stream("ratings"))


STREAM_RECOMMENDATION_UPTAKE_SQL = f"""
WITH {sql.TIMESTAMPED_RATINGS}, {sql.REQUESTS}, {sql.SCORES}, {sql.TOP_MOVIES}
SELECT request_id, movie_id, user_id, rank, rated_at, rating
FROM user_calls JOIN top_movies USING (user_id) JOIN timed USING (user_id, movie_id)
WHERE rated_at BETWEEN requested_at AND requested_at + INTERVAL 7 DAYS
QUALIFY row_number() OVER (PARTITION BY request_id, movie_id ORDER BY rated_at, rating DESC) = 1
"""


def stream_retrain_and_swap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve all requests while hot-swapping in each model retrained from the rating stream.

    The two streams run concurrently without blocking each other. Returns one row per request, as in
    ``stream_serve_requests``, plus the ``model_version`` that was active when its batch was served.
    """
    tables = Tables(spark, data_dir)
    registry = tables.export_registry(output_dir)
    precompute_responses(registry, registry.version_in_service())
    server = RequestServer(
        spark, output_path(spark, output_dir, "swapping_server"), registry
    )
    retrainer = Retrainer(spark, output_path(spark, output_dir, "retrainer"), registry)
    requests = tables.stream("rec_requests")
    ratings = tables.stream("ratings")
    responses, _ = run_concurrently(
        spark, lambda: server.catch_up(requests), lambda: retrainer.catch_up(ratings)
    )
    return responses
