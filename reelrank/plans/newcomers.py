"""Cold-start and incremental refresh queries for new users, movies and ratings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.publish import PublishedLists
from reelrank.jobs.retrain import extend_with_new_users
from reelrank.operators.parsing.catalogue import extract_movie_genres
from reelrank.operators.ratings.log import valid_ratings
from reelrank.operators.scoring import cold_start
from reelrank.plans import sql_parts as sql
from reelrank.sources.scratch import output_path
from reelrank.sources.tables import Tables


def fold_in_new_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fold in users missing from the model and save the extended model.

    One row per new user who rated a movie in the model, with a least-squares vector fitted against the fixed movie
    vectors.
    """
    tables = Tables(spark, data_dir)
    model_path = output_path(spark, output_dir, "extended_model")
    new_user_factors = extend_with_new_users(
        tables.model(), valid_ratings(tables["ratings"]), model_path
    )
    return new_user_factors.withColumnRenamed("id", "user_id")


def audiences_for_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten users for each cold-start movie, based on its initial ratings.

    One row per movie and ``rank``. Each movie is folded into the model first; users who rated it are excluded.
    """
    tables = Tables(spark, data_dir)
    return cold_start.audiences_for_new_movies(
        tables.model(), valid_ratings(tables["ratings"])
    )


def popular_movies_for_cold_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each cold-start user the ten most-liked movies they haven't rated.

    One row per cold-start user in the log or the pair requests, and ``rank``. Popularity is the number of distinct
    users who liked the movie.
    """
    tables = Tables(spark, data_dir)
    user_ids = (
        tables["ratings"]
        .select("user_id")
        .union(tables["pair_requests"].select("user_id"))
    )
    return cold_start.popular_for_cold_users(
        user_ids, tables["user_factors"], valid_ratings(tables["ratings"])
    )


POPULAR_MOVIES_FOR_COLD_USERS_SQL = f"""
WITH {sql.VALID_RATINGS},
cold AS (SELECT user_id FROM ratings UNION SELECT user_id FROM pair_requests EXCEPT SELECT id FROM user_factors),
likers AS (SELECT movie_id, count(DISTINCT user_id) AS score FROM valid WHERE rating >= 4 GROUP BY movie_id)
SELECT user_id, {sql.MOVIE_RANK} AS rank, movie_id, score AS n_likers
FROM (FROM cold, likers WHERE user_id IS NOT NULL) ANTI JOIN valid USING (user_id, movie_id) QUALIFY rank <= 10
"""


def new_movies_by_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five cold-start movies per user, based on the genres they liked.

    One row per user and ``rank``. ``similarity`` is the cosine similarity between the user's like counts per genre
    and the movie's genre vector.
    """
    tables = Tables(spark, data_dir)
    ratings = valid_ratings(tables["ratings"])
    genres = extract_movie_genres(tables["movie_lines"])
    return cold_start.recommend_new_movies_by_genre(
        genres, tables["movie_factors"], ratings
    )


NEW_MOVIES_BY_GENRE_PROFILE_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.GENRES},
profiles AS (
    SELECT user_id, genre, count(DISTINCT movie_id) AS n, sqrt(sum(n * n) OVER (PARTITION BY user_id)) AS length
    FROM valid JOIN genres USING (movie_id) WHERE rating >= 4 GROUP BY user_id, genre),
new_movies AS (
    SELECT *, sqrt(count(*) OVER (PARTITION BY movie_id)) AS length
    FROM genres WHERE movie_id NOT IN (SELECT id FROM movie_factors)),
matches AS (
    SELECT user_id, movie_id, sum(n) / any_value(p.length * m.length) AS similarity
    FROM profiles p JOIN new_movies m USING (genre) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, movie_id)::INTEGER AS rank,
    movie_id, similarity
FROM matches ANTI JOIN valid USING (user_id, movie_id) QUALIFY rank <= 5
"""


def refresh_changed_lists(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2024, 12, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all top-ten lists, refresh those of users with recent ratings, and return the changes.

    One row per user and movie that was ``added``, ``dropped`` or ``moved``, with its old and new rank.
    """
    tables = Tables(spark, data_dir)
    model = tables.model()
    published_lists = PublishedLists(
        spark, output_path(spark, output_dir, "published_lists")
    )
    if not published_lists.table.batches():
        published_lists.publish(model)
    return published_lists.refresh(model, valid_ratings(tables["ratings"]), since)


def genre_vectors_for_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict vectors for cold-start catalogue movies so they can be scored before they have ratings.

    One row per cold-start movie with a genre. ``features`` is predicted from its genres, using a mapping fitted on
    the movies in the model.
    """
    tables = Tables(spark, data_dir)
    return cold_start.predict_vectors_from_genres(
        extract_movie_genres(tables["movie_lines"]), tables.model()
    )
