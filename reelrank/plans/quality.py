"""Model evaluation queries: coverage, prediction error, ranking quality and calibration."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.parsing.catalogue import joined_titles, extract_movie_genres
from reelrank.operators.ratings.log import (
    aggregate_rating_cells,
    filter_timestamped_ratings,
    valid_ratings,
)
from reelrank.operators.scoring.audiences import compute_exposure
from reelrank.operators.training import evaluation
from reelrank.operators.training.calibration import predict_like_probabilities
from reelrank.operators.training.drift import compute_top_k_churn, compute_vector_drift
from reelrank.operators.training.fitting import PRODUCTION_SETTINGS, refit
from reelrank.operators.training.hybrid import predict_hybrid
from reelrank.plans import sql_parts as sql
from reelrank.sources.tables import Tables

# Training cutoff: the saved model was trained only on ratings before this date.
MODEL_DATE = date(2024, 7, 1)


def model_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coverage gaps between the ratings, model and catalogue that would degrade recommendations.

    One row per ``side``, ``id`` and ``gap``: ``no_vector``, ``no_ratings``, ``zero_vector`` or ``no_title``.
    """
    tables = Tables(spark, data_dir)
    ratings = valid_ratings(tables["ratings"])
    titles = joined_titles(tables["movie_lines"])
    return evaluation.find_coverage_gaps(tables.model(), ratings, titles)


MODEL_COVERAGE_AUDIT_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.TITLES},
rated AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n FROM valid GROUP BY ALL
    UNION ALL SELECT 'movie', movie_id, count(*) FROM valid GROUP BY ALL),
modelled AS (SELECT 'user' AS side, * FROM user_factors UNION ALL SELECT 'movie', * FROM movie_factors),
gaps AS (
    SELECT side, id, 'no_vector' AS gap FROM rated ANTI JOIN modelled USING (side, id)
    UNION ALL SELECT side, id, 'no_ratings' FROM modelled ANTI JOIN rated USING (side, id)
    UNION ALL SELECT side, id, 'zero_vector' FROM modelled WHERE features = [0, 0, 0, 0, 0]
    UNION ALL SELECT 'movie', id, 'no_title' FROM movie_factors ANTI JOIN titles ON movie_id = id AND title <> '')
SELECT side, id, gap, coalesce(n, 0) AS n_ratings FROM gaps LEFT JOIN rated USING (side, id)
"""


def model_error_by_activity(
    spark: SparkSession, data_dir: str, test_start: date = MODEL_DATE
) -> DataFrame:
    """Compute error and coverage on ratings from ``test_start`` onwards, grouped by users' prior rating counts.

    One row per activity ``band`` plus one for ``all``, with RMSE and MAE.
    """
    tables = Tables(spark, data_dir)
    return evaluation.error_by_activity(
        tables.model(), filter_timestamped_ratings(tables["ratings"]), test_start
    )


MODEL_ERROR_BY_ACTIVITY_SQL = f"""
WITH {sql.TIMESTAMPED_RATINGS},
counted AS (SELECT *, count(*) FILTER (rated_at < '{MODEL_DATE}') OVER (PARTITION BY user_id) AS n FROM timed),
errors AS (
    SELECT rating - {sql.PREDICTION} AS error,
        unnest(['all', CASE WHEN n = 0 THEN '0' WHEN n < 10 THEN '1-9' WHEN n < 100 THEN '10-99' ELSE '100+' END])
            AS band
    FROM counted {sql.JOIN_FACTORS} WHERE rated_at >= '{MODEL_DATE}')
SELECT band, count(*) AS n_ratings, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM errors GROUP BY band
"""


def ranking_quality(
    spark: SparkSession, data_dir: str, test_start: date = MODEL_DATE
) -> DataFrame:
    """Compute precision, recall, reciprocal rank and NDCG of each user's top ten against their later likes.

    Recommendations exclude movies the user rated before ``test_start``. One row per user in the model who liked a
    previously unrated movie in the test period.
    """
    tables = Tables(spark, data_dir)
    return evaluation.evaluate_ranking(
        tables.model(), filter_timestamped_ratings(tables["ratings"]), test_start
    )


RANKING_QUALITY_SQL = f"""
WITH {sql.TIMESTAMPED_RATINGS}, {sql.SCORES},
seen AS (SELECT user_id, movie_id FROM timed WHERE rated_at < '{MODEL_DATE}'),
relevant AS (SELECT user_id, movie_id FROM timed WHERE rated_at >= '{MODEL_DATE}' AND rating >= 4 EXCEPT FROM seen),
lists AS (SELECT *, {sql.MOVIE_RANK} AS rank FROM scores ANTI JOIN seen USING (user_id, movie_id) QUALIFY rank <= 10)
SELECT user_id, count(*) AS n_relevant, count(rank)::INTEGER AS hits, hits / 10 AS "precision",
    hits / n_relevant AS recall, coalesce(1 / min(rank), 0) AS reciprocal_rank,
    coalesce(sum(1 / log2(rank + 1)), 0) / list_sum([1 / log2(r + 2) FOR r IN range(least(10, n_relevant))]) AS ndcg
FROM relevant JOIN user_factors ON id = user_id LEFT JOIN lists USING (user_id, movie_id) GROUP BY user_id
"""


def catalogue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's exposure in users' top-ten lists, alongside its popularity.

    One row per movie in the model, including those never recommended. ``cumulative_share`` shows how concentrated
    the recommendations are.
    """
    tables = Tables(spark, data_dir)
    return compute_exposure(tables.model(), valid_ratings(tables["ratings"]))


CATALOGUE_EXPOSURE_SQL = f"""
WITH {sql.VALID_RATINGS}, {sql.SCORES}, {sql.TOP_MOVIES}
SELECT id AS movie_id, count(rank) AS n_lists, avg(rank) AS mean_rank,
    (SELECT count(DISTINCT v.user_id) FROM valid v WHERE v.movie_id = id) AS n_raters,
    sum(n_lists) OVER (ORDER BY n_lists DESC, id) / sum(n_lists) OVER () AS cumulative_share
FROM movie_factors LEFT JOIN top_movies t ON t.movie_id = id GROUP BY id
"""


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production settings on an 80/20 train/test split of the user-movie pairs.

    One row per held-out pair: its mean rating, the movie's training mean, and the model's prediction if available.
    """
    return evaluation.predict_holdout(
        valid_ratings(Tables(spark, data_dir)["ratings"]), PRODUCTION_SETTINGS
    )


def like_probability(
    spark: SparkSession, data_dir: str, test_start: date = date(2024, 10, 1)
) -> DataFrame:
    """Convert model scores for recent pairs into calibrated probabilities that the user likes the movie.

    The calibration curve is fitted on pairs rated before ``test_start``. One row per pair rated on or after that
    date that the model can score.
    """
    tables = Tables(spark, data_dir)
    return predict_like_probabilities(
        tables.model(), filter_timestamped_ratings(tables["ratings"]), test_start
    )


def stale_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each saved user vector against the user's ratings, to prioritise refreshes.

    One row per user in the model who rated a movie in the model. ``score_shift`` is measured in stars.
    """
    tables = Tables(spark, data_dir)
    return compute_vector_drift(tables.model(), valid_ratings(tables["ratings"]))


def list_churn_after_retraining(
    spark: SparkSession, data_dir: str, iterations: int = 3
) -> DataFrame:
    """Measure the churn in each user's top ten after warm-start retraining on the full log.

    One row per user in the saved model: movies retained, movies with unchanged rank, and each model's top movie.
    """
    tables = Tables(spark, data_dir)
    saved_model = tables.model()
    return compute_top_k_churn(
        saved_model,
        refit(
            saved_model,
            aggregate_rating_cells(valid_ratings(tables["ratings"])),
            iterations,
        ),
    )


def hybrid_rating_predictions(
    spark: SparkSession, data_dir: str, test_start: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict test-period ratings with a hybrid of the saved model, rating histories and genres.

    One row per pair rated on or after ``test_start``, including cold-start users and movies: the ``actual`` mean
    rating, the ``baseline`` from the saved model or a fallback mean, and the out-of-sample ``prediction``.
    """
    tables = Tables(spark, data_dir)
    ratings = filter_timestamped_ratings(tables["ratings"])
    genres = extract_movie_genres(tables["movie_lines"])
    return predict_hybrid(ratings, tables.model(), MODEL_DATE, genres, test_start)
