"""Queries that maintain and profile the rating log."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.concurrency import run_concurrently
from reelrank.jobs.ingest import (
    current_ratings_table,
    estimate_raters,
    upsert_rating_files,
    validate_log,
    write_monthly_raters,
)
from reelrank.operators.parsing.catalogue import joined_titles, last_titles, with_titles
from reelrank.operators.ratings.hygiene import (
    find_duplicate_titles,
    find_suspicious_accounts,
)
from reelrank.operators.ratings.log import (
    PAIR_KEY,
    current_ratings,
    filter_timestamped_ratings,
    valid_ratings,
)
from reelrank.operators.ratings.statistics import (
    detect_rating_bursts,
    compute_matrix_growth,
    rank_movies,
    build_user_profiles,
)
from reelrank.plans import sql_parts as sql
from reelrank.sources.scratch import output_path
from reelrank.sources.tables import Tables


def validate_rating_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log's valid rows, quarantine the rest, and report data quality by ingestion date.

    One row per day and ``verdict``, with counts of rows that have no timestamp, arrived over 24 hours late or are
    future-dated.
    """
    table_path, quarantine_path = (
        output_path(spark, output_dir, name) for name in ("valid_ratings", "quarantine")
    )
    return validate_log(Tables(spark, data_dir)["ratings"], table_path, quarantine_path)


VALIDATE_RATING_LOG_SQL = """
SELECT received_at::DATE AS day,
    CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
        WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
        WHEN rating < 1 OR rating > 5 THEN 'off_scale' ELSE 'valid' END AS verdict,
    count(*) AS n_rows, count(*) FILTER (rated_at IS NULL) AS n_untimed,
    count(*) FILTER (received_at > rated_at + INTERVAL 24 HOURS) AS n_late,
    count(*) FILTER (received_at < rated_at) AS n_ahead
FROM ratings GROUP BY ALL
"""


def merge_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log's current ratings, upsert the rating files, and report the merge action for each pair.

    One row per user and movie in the merged table. ``action`` is ``inserted``, ``updated`` (by a strictly later
    rating) or ``kept``.
    """
    tables = Tables(spark, data_dir)
    target_table = current_ratings_table(
        spark, output_path(spark, output_dir, "merged_ratings")
    )
    source_path, _ = run_concurrently(
        spark,
        lambda: tables.export_lines("rating_lines"),
        lambda: target_table.upsert(
            current_ratings(filter_timestamped_ratings(tables["ratings"])), batch=0
        ),
    )
    merge_result = upsert_rating_files(spark, source_path, target_table)
    return target_table.read_with_actions(merge_result.batch)


MERGE_RATING_FILES_SQL = f"""
WITH {sql.TIMESTAMPED_RATINGS}, {sql.PARSED_STRICT},
everything AS (
    SELECT user_id, movie_id, rating, rated_at, true AS is_stored FROM timed
    UNION ALL
    SELECT user_id, movie_id, rating, make_timestamp(time_field::BIGINT * 1000000), false
    FROM parsed WHERE rating BETWEEN 1 AND 5 AND regexp_full_match(time_field, '[0-9]{{1,10}}'))
SELECT user_id, movie_id, rating, rated_at,
    CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
        ELSE 'inserted' END AS action
FROM everything
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, is_stored DESC, rating DESC) = 1
"""


def movie_rating_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by damped mean (Bayesian average), counting each user once per movie.

    One row per movie. ``damped_mean`` adds a prior of 25 ratings at the global mean, so that a few high ratings
    can't dominate the ranking.
    """
    tables = Tables(spark, data_dir)
    ranked_movies = with_titles(
        rank_movies(valid_ratings(tables["ratings"])),
        joined_titles(tables["movie_lines"]),
    )
    return ranked_movies.select(
        "movie_id", "title", "n_ratings", "n_users", "mean_vote", "damped_mean", "rank"
    )


MOVIE_RATING_CHART_SQL = f"""
WITH {sql.VOTES}, {sql.TITLES},
movies AS (
    SELECT movie_id, sum(n)::BIGINT AS n_ratings, count(*) AS n_users, avg(vote) AS mean_vote,
        (sum(vote) + 25 * (SELECT avg(vote) FROM votes)) / (count(*) + 25) AS damped_mean
    FROM votes GROUP BY movie_id)
SELECT movie_id, coalesce(title, '') AS title, n_ratings, n_users, mean_vote, damped_mean,
    row_number() OVER (ORDER BY round(damped_mean, 9) DESC, movie_id)::INTEGER AS rank
FROM movies LEFT JOIN titles USING (movie_id)
"""


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's rating count, active period and average rating compared with all users.

    One row per user. ``crowd_rating`` averages the overall mean ratings of the same movies; the median is exact.
    """
    return build_user_profiles(valid_ratings(Tables(spark, data_dir)["ratings"]))


USER_RATING_PROFILES_SQL = f"""
WITH {sql.VALID_RATINGS}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
    median(rating) AS median_rating, avg(movie_mean) AS crowd_rating,
    min(rated_at) AS first_at, max(rated_at) AS last_at
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean FROM valid) GROUP BY user_id
"""


def matrix_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact size and density of the rating matrix by month.

    One row per month with ratings: that month's activity and cumulative distinct counts of users, movies and cells.
    """
    return compute_matrix_growth(
        filter_timestamped_ratings(Tables(spark, data_dir)["ratings"])
    )


MATRIX_GROWTH_BY_MONTH_SQL = f"""
WITH {sql.TIMESTAMPED_RATINGS},
months AS (
    SELECT date_trunc('month', rated_at)::DATE AS month, count(*) AS n_ratings, count(DISTINCT user_id) AS active_users
    FROM timed GROUP BY 1)
SELECT month, n_ratings, active_users, count(DISTINCT user_id) AS total_users,
    count(DISTINCT movie_id) AS total_movies, count(DISTINCT (user_id, movie_id)) AS total_cells,
    total_cells / (total_users * total_movies) AS density
FROM months JOIN timed ON rated_at < month + INTERVAL 1 MONTH GROUP BY month, n_ratings, active_users
"""


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each movie's daily rating count, with indicators of rating manipulation.

    One row per movie and day with at least ten ratings and over five times the daily mean of the previous 28 days.
    """
    return detect_rating_bursts(
        filter_timestamped_ratings(Tables(spark, data_dir)["ratings"])
    )


RATING_BURSTS_SQL = f"""
WITH {sql.TIMESTAMPED_RATINGS},
days AS (
    SELECT movie_id, rated_at::DATE AS day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
        count(*) FILTER (rating IN (1, 5)) / count(*) AS extreme_share
    FROM timed GROUP BY ALL)
SELECT d.movie_id, d.day, d.n_ratings, coalesce(sum(e.n_ratings), 0)::BIGINT AS n_before, d.n_users, d.extreme_share
FROM days d LEFT JOIN days e ON e.movie_id = d.movie_id AND e.day BETWEEN d.day - 28 AND d.day - 1
WHERE d.n_ratings >= 10 GROUP BY d.movie_id, d.day, d.n_ratings, d.n_users, d.extreme_share
HAVING d.n_ratings > 5 * n_before / 28
"""


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct raters per movie, by month and overall, from stored sketches.

    One row per movie and ``period`` (a month or ``all``). Counts are exact at low cardinality and within a few
    percent at high cardinality.
    """
    ratings = filter_timestamped_ratings(Tables(spark, data_dir)["ratings"])
    return estimate_raters(
        write_monthly_raters(ratings, output_path(spark, output_dir, "monthly_raters"))
    )


def suspect_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts suspected of rating manipulation for review before the next training run.

    One row per flagged user, with rating and movie counts, the most ratings for a single movie, and the ``reasons``.
    """
    return find_suspicious_accounts(
        filter_timestamped_ratings(Tables(spark, data_dir)["ratings"])
    )


SUSPECT_RATERS_SQL = f"""
WITH {sql.TIMESTAMPED_RATINGS},
repeats AS (SELECT *, count(DISTINCT rated_at) OVER (PARTITION BY user_id, movie_id) AS n FROM timed),
accounts AS (
    SELECT user_id, count(DISTINCT (movie_id, rated_at)) AS n_votes, count(DISTINCT movie_id) AS n_movies,
        max(n) AS most_repeats,
        if(most_repeats >= 5, ['repeat_voting'], [])
            || if(n_movies >= 20 AND bool_and(rating IN (1, 5)), ['only_extremes'], [])
            || if(n_movies >= 20 AND count(DISTINCT rating) = 1, ['one_rating'], []) AS reasons
    FROM repeats GROUP BY user_id)
FROM accounts WHERE len(reasons) > 0
"""


def duplicate_catalogue_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles duplicated across movie ids, which splits their ratings across multiple vectors.

    One row per movie with a duplicate title, with its rater count and the most-rated id for that title.
    """
    tables = Tables(spark, data_dir)
    return find_duplicate_titles(
        last_titles(tables["movie_lines"]), valid_ratings(tables["ratings"])
    )


DUPLICATE_CATALOGUE_TITLES_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.LAST_TITLES},
movies AS (
    SELECT movie_id, title, count(DISTINCT user_id) AS n_raters
    FROM last_titles LEFT JOIN valid USING (movie_id) WHERE trim(title, ' ') <> '' GROUP BY ALL)
SELECT *, count(*) OVER same AS n_ids, first(movie_id ORDER BY n_raters DESC, movie_id) OVER same AS main_movie_id
FROM movies WINDOW same AS (PARTITION BY nfc_normalize(lower(trim(title, ' ')))) QUALIFY n_ids > 1
"""
