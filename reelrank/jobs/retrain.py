"""Retraining jobs on the rating log: user fold-in, resumable training, hyperparameter tuning and model promotion."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from reelrank.errors import ReelrankError
from reelrank.functions.times import start_of_day
from reelrank.model import FACTOR_SCHEMA, USER, FactorModel
from reelrank.operators.ratings.log import cells_checksum, aggregate_rating_cells
from reelrank.operators.scale.sizes import store
from reelrank.operators.scoring.cold_start import fold_in
from reelrank.operators.training.alternating import Alternation
from reelrank.operators.training.evaluation import (
    compare_models,
    evaluate_holdout,
    is_held_out,
)
from reelrank.operators.training.fitting import (
    PRODUCTION_SETTINGS,
    TrainingSettings,
    TrainingSet,
    fit,
)
from reelrank.sources.batch_table import BatchTable
from reelrank.sources.files import (
    exists,
    read_text_file,
    require_absent,
    staged,
    write_note,
)
from reelrank.sources.model_folder import save_model
from reelrank.sources.model_registry import ModelRegistry
from reelrank.sources.scratch import materialize

TUNING_GRID = tuple(
    TrainingSettings(rank=rank, iterations=10, reg=reg)
    for rank in (5, 10)
    for reg in (0.01, 0.1)
)


def extend_with_new_users(
    model: FactorModel, ratings: DataFrame, model_path: str
) -> DataFrame:
    """Fold in users missing from the model, save the extended model, and return only the new users' factors."""
    new_users = fold_in(model, ratings, USER)
    users = model.users.unionByName(new_users.select("id", "features"))
    save_model(FactorModel(users, model.movies, model.rank), model_path)
    return new_users


def train_resumably(
    ratings: DataFrame,
    known_users: DataFrame,
    checkpoint_path: str,
    model_path: str,
    settings: TrainingSettings = PRODUCTION_SETTINGS,
    keep_every: int = 5,
) -> None:
    """Train and save a model with checkpointing, warm-starting from the factors in ``known_users``.

    Each iteration depends only on the previous user factors. These are written to ``checkpoint_path``
    every ``keep_every`` iterations, and a rerun with the same path resumes from the latest checkpoint.
    """
    spark = ratings.sparkSession
    require_absent(spark, model_path)
    als = Alternation(store(aggregate_rating_cells(ratings)))
    _claim_checkpoint_dir(als.cells, settings, checkpoint_path)
    checkpoints = BatchTable(spark, f"{checkpoint_path}/users", FACTOR_SCHEMA)
    last_checkpoint = max(
        (
            batch_id
            for batch_id in checkpoints.batches()
            if batch_id < settings.iterations
        ),
        default=0,
    )
    if not last_checkpoint:
        checkpoints.append(als.starting_users(settings.rank, known_users), 0)
    state = als.from_users(
        checkpoints.read_batches([last_checkpoint]), settings.objective
    )
    for iteration in range(last_checkpoint + 1, settings.iterations):
        if iteration % keep_every == 0:
            checkpoints.append(state.model().users, iteration)
        state = state.next()
    save_model(state.model(), model_path, settings=asdict(settings))
    state.close()
    als.close()


def tune_hyperparameters(
    ratings: DataFrame, model_path: str, grid: Sequence[TrainingSettings] = TUNING_GRID
) -> DataFrame:
    """Run a grid search with holdout validation, save the best model, and return the metrics of every candidate.

    The best model has the lowest holdout RMSE; ties are broken by lower rank, then by higher ``reg``.
    ``baseline_rmse`` is the RMSE of predicting each movie's mean training rating on the same holdout set.
    """
    require_absent(ratings.sparkSession, model_path)
    with TrainingSet(ratings.filter(~is_held_out())) as training_set:
        models = training_set.fit_all(grid)
    grid_index = col("place")
    report = materialize(evaluate_holdout(models, ratings)).select(
        lit([settings.rank for settings in grid])[grid_index].alias("model_rank"),
        lit([float(settings.reg) for settings in grid])[grid_index].alias("reg_lambda"),
        "*",
    )
    best_index = (
        report.orderBy(asc_nulls_last("holdout_rmse"), "model_rank", desc("reg_lambda"))
        .first()
        .place
    )
    save_model(models[best_index], model_path, settings=asdict(grid[best_index]))
    return report.withColumn("is_best", grid_index == best_index).drop("place")


def train_and_promote_if_better(
    registry: ModelRegistry,
    ratings: DataFrame,
    test_start: date,
    settings: TrainingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Train a ``new`` model on ratings dated before ``test_start``, and promote it if it beats the ``saved`` one.

    The models are compared by RMSE on the test ratings that both can score. The new model is always
    registered; the serving model only changes in the final step.
    """
    is_test = col("rated_at") >= start_of_day(test_start)
    current_model = registry.load()
    version = registry.add(fit(ratings.filter(~is_test), settings), asdict(settings))
    report = materialize(
        compare_models(
            {"saved": current_model, "new": registry.load(version)},
            ratings.filter(is_test),
        )
    )
    rmse = dict(report.select("model", "rmse").collect())
    winner = (
        "new" if rmse["new"] is not None and rmse["new"] < rmse["saved"] else "saved"
    )
    if winner == "new":
        registry.promote(version)
    return report.withColumn("promoted", col("model") == winner)


def _claim_checkpoint_dir(
    cells: DataFrame, settings: TrainingSettings, checkpoint_path: str
) -> None:
    """Record the run's metadata, or raise if the checkpoint was created with different ratings, rank or ``reg``."""
    spark = cells.sparkSession
    metadata_path = f"{checkpoint_path}/training.json"
    (checksum,) = cells.agg(cells_checksum()).first()
    metadata = json.dumps(
        {"rank": settings.rank, "reg": settings.reg, "ratings": checksum}
    )
    if not exists(spark, metadata_path):
        with staged(spark, metadata_path) as staging_path:
            write_note(spark, staging_path, metadata)
    elif read_text_file(spark, metadata_path) != metadata:
        raise ReelrankError(
            f"{checkpoint_path} holds the state of a training on other ratings or settings"
        )
