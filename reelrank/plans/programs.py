"""End-to-end queries for the training, recommendation and exploration jobs."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.concurrency import run_concurrently
from reelrank.jobs.explore import LENIENT, STANDARD, explore
from reelrank.jobs.recommend import Recommender, train_and_recommend
from reelrank.jobs.train import train
from reelrank.operators.scoring.requests import route
from reelrank.plans import sql_parts as sql
from reelrank.sources.model_folder import open_model
from reelrank.sources.scratch import output_path
from reelrank.sources.tables import Tables


def train_and_save_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the rating files, save the model, and return the reloaded vectors with their rating counts.

    Uses rank 5, 20 iterations and regularisation 0.1. Every valid four-field line is one observation, including
    duplicates. One row per ``side`` and ``id``.
    """
    model_path, checkpoint_path = (
        output_path(spark, output_dir, name) for name in ("model", "checkpoints")
    )
    training_result = train(
        spark,
        Tables(spark, data_dir).export_lines("rating_lines"),
        model_path,
        checkpoint_path,
    )
    return training_result.counts.join(
        open_model(spark, model_path).vectors(), ["side", "id"]
    )


def train_then_recommend_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the rating files, save and reload the model, and recommend ten movies with titles per user.

    One row per user in the model and ``rank``, read from the output table. Already-rated movies are eligible; ties
    are broken by lowest id.
    """
    model_path = output_path(spark, output_dir, "model")
    recommendations_path = output_path(spark, output_dir, "titled_lists")
    paths = *_export_text_files(spark, data_dir), model_path, recommendations_path
    return train_and_recommend(
        spark,
        *paths,
        checkpoint_path=output_dir and output_path(spark, output_dir, "checkpoints"),
    )


def explore_and_recommend_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rank-10 model on the four-field lines and compute scores for one sample user and movie.

    One row per ``side`` and ``id``. A movie's ``score`` is for user 100 and a user's for movie 200; the top five
    on each side have a ``rank``. The job logs a summary of the input files and these sample results.
    """
    return explore(spark, *_export_text_files(spark, data_dir), STANDARD).table


def explore_and_recommend_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rank-10 model on leniently parsed lines and compute scores for one sample user and movie.

    Like ``explore_and_recommend_strict``, but only the first three fields of a line are parsed, each title comes
    from the movie's last catalogue line, and missing titles are null.
    """
    return explore(spark, *_export_text_files(spark, data_dir), LENIENT).table


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's arguments, route it to the user or movie side, and report any rejection reason.

    One row per request. ``status`` is ``usage``, ``bad_type``, ``bad_id``, ``unknown_id`` or ``served``.
    """
    tables = Tables(spark, data_dir)
    return route(tables["rec_requests"], tables.model())


ROUTE_REQUESTS_SQL = f"""
WITH {sql.REQUESTS}
SELECT request_id, CASE recommend_type WHEN '--U' THEN 'user' WHEN '--M' THEN 'movie' END AS side,
    CASE WHEN side IS NOT NULL THEN id END AS target_id,
    CASE WHEN recommend_type IS NULL OR input_id IS NULL THEN 'usage' WHEN side IS NULL THEN 'bad_type'
        WHEN id IS NULL THEN 'bad_id'
        WHEN side = 'user' AND id IN (SELECT id FROM user_factors) THEN 'served'
        WHEN side = 'movie' AND id IN (SELECT id FROM movie_factors) THEN 'served' ELSE 'unknown_id' END AS status
FROM calls
"""


def recommend_movies_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies, with titles, for each user request.

    The model and catalogue are loaded from files. One row per ``--U`` request for a user in the model and ``rank``;
    other requests are skipped. Already-rated movies are eligible.
    """
    tables = Tables(spark, data_dir)
    return _load_recommender(tables).movies_for(tables["rec_requests"])


RECOMMEND_MOVIES_FOR_USERS_SQL = f"""
WITH {sql.REQUESTS}, {sql.SCORES}, {sql.TOP_MOVIES}, {sql.TITLES}
SELECT request_id, rank, user_id, movie_id, coalesce(title, '') AS title, score
FROM user_calls JOIN top_movies USING (user_id) LEFT JOIN titles USING (movie_id)
"""


def recommend_users_for_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users for each movie request.

    The model and catalogue are loaded from files. One row per ``--M`` request for a movie in the model and ``rank``;
    other requests are skipped. Users who already rated the movie are eligible.
    """
    tables = Tables(spark, data_dir)
    return _load_recommender(tables).users_for(tables["rec_requests"])


RECOMMEND_USERS_FOR_MOVIES_SQL = f"""
WITH {sql.REQUESTS}, {sql.SCORES}, {sql.TOP_USERS}, {sql.TITLES}
SELECT request_id, rank, movie_id, coalesce(title, '') AS title, user_id, score
FROM movie_calls JOIN top_users USING (movie_id) LEFT JOIN titles USING (movie_id)
"""


def recommend_report_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the report for user and movie requests: a header and ten recommendations with titles per request.

    One row per served request and ``position``, where 0 is the header. The lines are also written as text.
    """
    tables = Tables(spark, data_dir)
    return _load_recommender(tables).write_report(
        tables["rec_requests"], output_path(spark, output_dir, "report")
    )


RECOMMEND_REPORT_LINES_SQL = f"""
WITH {sql.REQUESTS}, {sql.SCORES}, {sql.TOP_MOVIES}, {sql.TOP_USERS}, {sql.TITLES},
for_users AS (FROM user_calls JOIN top_movies USING (user_id) LEFT JOIN titles USING (movie_id)),
for_movies AS (FROM movie_calls JOIN top_users USING (movie_id) LEFT JOIN titles USING (movie_id))
SELECT request_id, 0 AS position, concat('Recommending the following movies for user ', user_id, ':') AS line
FROM for_users
UNION SELECT request_id, 0, concat('Recommending the following users for movie ', movie_id, ':') FROM for_movies
UNION SELECT request_id, rank,
    concat('user: ', user_id, ', recommended movie: ', title, ', rating: ', {sql.format_score("score")})
FROM for_users
UNION SELECT request_id, rank,
    concat('movie: ', title, ', recommended user: ', user_id, ', rating: ', {sql.format_score("score")})
FROM for_movies
"""


def _export_text_files(spark: SparkSession, data_dir: str) -> list[str]:
    tables = Tables(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: tables.export_lines("rating_lines"),
        lambda: tables.export_lines("movie_lines"),
    )


def _load_recommender(tables: Tables) -> Recommender:
    paths = run_concurrently(
        tables.spark, tables.export_model, lambda: tables.export_lines("movie_lines")
    )
    return Recommender.load(tables.spark, *paths)
