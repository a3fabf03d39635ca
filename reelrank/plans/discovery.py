"""Discovery queries: per-genre, explained and diversified recommendations, similarity search and audiences."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.parsing.catalogue import extract_movie_genres
from reelrank.operators.ratings.log import valid_ratings
from reelrank.operators.scoring import (
    audiences,
    explanations,
    segments,
    shelves,
    similarity,
)
from reelrank.plans import sql_parts as sql
from reelrank.sources.tables import Tables


def genre_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three movies per genre.

    One row per user, ``genre`` and ``rank``. A movie with several genres can appear under each of them.
    """
    tables = Tables(spark, data_dir)
    return shelves.top_movies_per_genre(
        tables.model(), extract_movie_genres(tables["movie_lines"])
    )


GENRE_SHELVES_SQL = f"""
WITH {sql.SCORES}, {sql.GENRES}
SELECT user_id, genre,
    row_number() OVER (PARTITION BY user_id, genre ORDER BY score DESC, movie_id)::INTEGER AS rank, movie_id, score
FROM scores JOIN genres USING (movie_id) QUALIFY rank <= 3
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each movie in the model, for 'more like this' recommendations.

    One row per movie and ``rank``, ranked by cosine similarity. Zero vectors are excluded.
    """
    return similarity.similar_movies(Tables(spark, data_dir)["movie_factors"])


SIMILAR_MOVIES_SQL = f"""
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id)::INTEGER AS rank,
    similar_movie_id, similarity
FROM (
    SELECT a.id AS movie_id, b.id AS similar_movie_id, {sql.cosine("a.features", "b.features")} AS similarity
    FROM movie_factors a JOIN movie_factors b ON a.id <> b.id)
WHERE similarity IS NOT NULL QUALIFY rank <= 10
"""


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten movies, each explained by the most similar movie the user liked.

    One row per user and ``rank``. A like is a rating of four or more; without such a movie, the explanation is null.
    """
    tables = Tables(spark, data_dir)
    return explanations.explained_recommendations(
        tables.model(), valid_ratings(tables["ratings"])
    )


EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.SCORES}, {sql.TOP_MOVIES},
liked AS MATERIALIZED (
    SELECT DISTINCT user_id, movie_id AS because_movie_id, features AS theirs
    FROM valid JOIN movie_factors ON id = movie_id WHERE rating >= 4),
listed AS MATERIALIZED (
    SELECT user_id, rank, movie_id, features AS own FROM top_movies JOIN movie_factors ON id = movie_id),
reasons AS (
    SELECT user_id, rank, because_movie_id, {sql.cosine("own", "theirs")} AS similarity
    FROM listed JOIN liked USING (user_id) WHERE movie_id <> because_movie_id AND similarity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY round(similarity, 9) DESC, because_movie_id) = 1)
SELECT user_id, rank, movie_id, because_movie_id, similarity FROM top_movies LEFT JOIN reasons USING (user_id, rank)
"""


def diversified_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten diverse recommendations per user, using maximal marginal relevance (MMR).

    One row per user and ``rank``. Movies are selected from the user's top 50, trading off score against similarity
    to those already selected.
    """
    return shelves.mmr_top_movies(Tables(spark, data_dir).model())


def approx_top_movies_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top ten movies, scoring only likely candidates.

    One row per user and ``rank``. Scores are exact, and the tenth score is within 15% of any missed movie's.
    """
    return shelves.approx_top_movies(Tables(spark, data_dir).model())


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten approximate nearest neighbours, without comparing all pairs.

    One row per user with a non-zero vector and ``rank``. Cosine similarities are exact; about 2% of the true
    neighbours are missed.
    """
    return similarity.find_similar_users(Tables(spark, data_dir)["user_factors"])


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments and find each segment's top movie.

    One row per user: the k-means ``segment``, the ``distance`` to its centroid, and the centroid's top movie.
    """
    return segments.cluster_users(Tables(spark, data_dir).model())


def capped_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a promotion audience of up to 100 users per movie, capped at three movies per user.

    One row per movie and ``rank``. Users are candidates for their top three unrated movies, with no backfill
    if they miss an audience's cutoff.
    """
    tables = Tables(spark, data_dir)
    return audiences.capped_audiences(tables.model(), valid_ratings(tables["ratings"]))


CAPPED_AUDIENCES_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.SCORES},
offers AS (FROM scores ANTI JOIN valid USING (user_id, movie_id) QUALIFY {sql.MOVIE_RANK} <= 3)
SELECT movie_id, {sql.USER_RANK} AS rank, user_id, score, count(*) OVER (PARTITION BY movie_id) AS n_candidates
FROM offers QUALIFY rank <= 100
"""


def approx_audience_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each movie's predicted rating across users.

    One row per movie with ``p50``, ``p90`` and ``p99``, each with a rank error of at most 0.5% of users.
    """
    return audiences.score_quantiles(Tables(spark, data_dir).model())
