"""Queries that train and save models from the rating log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull

from reelrank.jobs.erase import UserStores, erase_users
from reelrank.jobs.retrain import (
    train_and_promote_if_better,
    train_resumably,
    tune_hyperparameters,
)
from reelrank.operators.ratings.dense_ids import id_index
from reelrank.operators.ratings.log import (
    count_ratings,
    filter_timestamped_ratings,
    valid_ratings,
)
from reelrank.operators.training.baseline import fit_biases
from reelrank.operators.training.evaluation import compute_loss_curve
from reelrank.operators.training.fitting import EXPLORATION_SETTINGS
from reelrank.operators.training.implicit import recommend_watch_next
from reelrank.sources.files import write_table
from reelrank.sources.model_folder import load_model
from reelrank.sources.scratch import output_path, scratch_path
from reelrank.sources.tables import Tables


def model_folder_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the factor tables to a model folder and reload all vectors.

    One row per ``side`` and ``id``, with the rank from the metadata. Used to verify that serialisation is lossless.
    """
    model = load_model(spark, Tables(spark, data_dir).export_model())
    return model.vectors().select(
        "side", "id", lit(model.rank).alias("model_rank"), "features"
    )


MODEL_FOLDER_ROUNDTRIP_SQL = """
SELECT 'user' AS side, id, len(features)::INTEGER AS model_rank, features FROM user_factors
UNION ALL SELECT 'movie', id, len(features)::INTEGER, features FROM movie_factors
"""


def dense_id_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table that maps user and movie ids to dense zero-based indices, with ids in the model first.

    One row per ``side`` and ``id`` in the log or the model. Lets tools limited to 32-bit ids work with any id.
    """
    tables = Tables(spark, data_dir)
    return write_table(
        id_index(tables["ratings"], tables.model()),
        output_path(spark, output_dir, "id_index"),
    )


DENSE_ID_INDEX_SQL = """
WITH seen AS (
    SELECT 'user' AS side, user_id AS id, false AS modelled FROM ratings
    UNION SELECT 'movie', movie_id, false FROM ratings
    UNION SELECT 'user', id, true FROM user_factors UNION SELECT 'movie', id, true FROM movie_factors)
SELECT side, id, bool_or(modelled) AS in_model,
    (row_number() OVER (PARTITION BY side ORDER BY in_model DESC, id) - 1)::INTEGER AS dense_id
FROM seen WHERE id IS NOT NULL GROUP BY side, id
"""


def resumable_warm_start_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run resumable training on the full log, warm-started from the saved user vectors.

    Runs 20 exact iterations in double precision. One row per ``side`` and ``id`` with ratings, read from the saved
    result.
    """
    tables = Tables(spark, data_dir)
    ratings = valid_ratings(tables["ratings"])
    run_dir = output_path(spark, output_dir, "warm_start")
    train_resumably(
        ratings, tables["user_factors"], f"{run_dir}/state", f"{run_dir}/model"
    )
    return count_ratings(ratings).join(
        load_model(spark, f"{run_dir}/model").vectors(), ["side", "id"]
    )


def training_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and training error for ten iterations at rank 10, to help choose the iteration count.

    One row per ``iteration``. Initialisation depends only on the user ids, so the curve is reproducible. The loss
    never increases.
    """
    return compute_loss_curve(
        valid_ratings(Tables(spark, data_dir)["ratings"]), EXPLORATION_SETTINGS
    )


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline for evaluating factor models: the global mean plus user and movie biases.

    One row per ``side`` and ``id``, after ten iterations. Biases with few ratings are shrunk towards zero.
    """
    return fit_biases(valid_ratings(Tables(spark, data_dir)["ratings"]))


def tune_rank_and_lambda(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search two ranks and two regularisation strengths on a holdout set, and save the best model.

    One row per combination, with its error on the training set and the 20% holdout, and the error of a movie-mean
    baseline.
    """
    return tune_hyperparameters(
        valid_ratings(Tables(spark, data_dir)["ratings"]),
        output_path(spark, output_dir, "best_model"),
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    test_start: date = date(2024, 10, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Train a new model and promote it only if it outperforms the saved model on the latest ratings.

    One row each for the ``saved`` and ``new`` models, evaluated on the test ratings that both can score.
    """
    tables = Tables(spark, data_dir)
    return train_and_promote_if_better(
        tables.export_registry(output_dir),
        filter_timestamped_ratings(tables["ratings"]),
        test_start,
    )


def implicit_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 7, 1)
) -> DataFrame:
    """Recommend the ten movies each user is most likely to watch next, using implicit feedback.

    Trains only on interactions before ``as_of``, ignoring rating values. One row per user and ``rank``; ``hit``
    indicates whether the user rated the movie afterwards.
    """
    return recommend_watch_next(
        filter_timestamped_ratings(Tables(spark, data_dir)["ratings"]), as_of
    )


def forget_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user erasure requests to the stored ratings, model and recommendations, and refit the affected movies.

    One row per ``side`` and ``id`` in the new model, read back from the stores, with its remaining row count in the
    log, ``refitted`` flag, vector and published recommendations.
    """
    tables = Tables(spark, data_dir)
    stores = UserStores(spark, scratch_path(spark, "stores"))
    stores.publish(tables["ratings"], tables.model())
    erase_users(stores, tables["erasure_requests"])
    snapshot = stores.read()
    join_keys = ["side", "id"]
    joined = (
        snapshot.model.vectors()
        .join(snapshot.lists, join_keys)
        .join(count_ratings(snapshot.ratings), join_keys, "left")
    )
    return joined.select(
        *join_keys,
        zeroifnull("n_ratings").alias("n_rows"),
        "refitted",
        "features",
        "top_ids",
    )
