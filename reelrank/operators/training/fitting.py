"""Fit a factor model to ratings with alternating least squares (ALS)."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, coalesce, col, lit

from reelrank.concurrency import run_concurrently
from reelrank.functions.numbers import hash_fraction
from reelrank.model import FACTOR_SCHEMA, MOVIE, USER, FactorModel, finite_vectors
from reelrank.operators.ratings.log import (
    cells_checksum,
    aggregate_rating_cells,
    count_ratings,
)
from reelrank.operators.scale.sizes import Measured, measure_tables, store
from reelrank.operators.training.alternating import Alternation, Iteration
from reelrank.operators.training.least_squares import Objective
from reelrank.sources.batch_table import BatchTable
from reelrank.sources.scratch import materialize, release

# Number of iterations between checkpoints.
_CHECKPOINT_INTERVAL = 5

# Width of the zero-centred noise range used to initialise factor vectors.
_INIT_SCALE = 0.5


@dataclass(frozen=True)
class TrainingSettings:
    """ALS hyperparameters. ``reg`` is weighted by each vector's rating count.

    Setting ``confidence`` enables implicit feedback and ignores rating values: rated pairs have target 1 and
    weight ``1 + confidence``, and all others have target 0 and weight 1. Input pairs must be unique in this mode.
    """

    rank: int = 5
    iterations: int = 20
    reg: float = 0.1
    seed: int = 42
    confidence: float | None = None

    def __post_init__(self):
        if (
            min(
                self.rank,
                self.iterations,
                self.reg,
                1 if self.confidence is None else self.confidence,
            )
            <= 0
        ):
            raise ValueError(
                f"rank, iterations, reg and confidence must be positive: {self}"
            )

    @property
    def objective(self) -> Objective:
        """The training objective. The implicit loss is divided by the confidence, which preserves its minimiser."""
        if self.confidence is None:
            return Objective(self.rank, self.reg)
        return Objective(
            self.rank, self.reg / self.confidence, background=1 / self.confidence
        )


# Presets for the production model and for exploring a new dataset.
PRODUCTION_SETTINGS = TrainingSettings(rank=5, iterations=20, reg=0.1)
EXPLORATION_SETTINGS = TrainingSettings(rank=10, iterations=10, reg=0.01)


def fit(
    ratings: DataFrame, settings: TrainingSettings = PRODUCTION_SETTINGS
) -> FactorModel:
    """Fit a model on all rows of ``user_id``, ``movie_id`` and ``rating``, including duplicates."""
    with TrainingSet(ratings) as training_set:
        return training_set.fit(settings)


def refit(
    base_model: FactorModel,
    cells: DataFrame,
    iterations: int,
    reg: float = PRODUCTION_SETTINGS.reg,
) -> FactorModel:
    """Warm-start training on ``aggregate_rating_cells`` output. Users and movies absent from it keep their factors."""
    with Alternation(store(cells)) as als:
        user_factors = store(als.starting_users(base_model.rank, base_model.users))
        final_state = als.from_users(
            user_factors, Objective(base_model.rank, reg)
        ).after(iterations - 1)
        release(user_factors.frame)
        return _finalise_model(final_state, base_model)


class TrainingSet:
    """Ratings preprocessed once for reuse across fits. As a context manager, it releases its storage on exit.

    The model depends only on the ratings and settings: table sizes and limits only affect where the aggregations
    run. ``counts`` holds ``n_ratings`` per ``side`` and ``id``.
    """

    def __init__(self, ratings: DataFrame):
        self.spark = ratings.sparkSession
        self.counts = count_ratings(ratings)
        self._seen = Observation()
        cells, self._movies = run_concurrently(
            self.spark,
            lambda: store(
                aggregate_rating_cells(ratings).observe(
                    self._seen, cells_checksum().alias("checksum")
                )
            ),
            lambda: store(
                ratings.select(col("movie_id").cast("bigint").alias("id")).distinct()
            ),
        )
        self._alternation = Alternation(cells)

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *_) -> None:
        self._alternation.close()
        release(self._movies.frame)

    def fit(
        self,
        settings: TrainingSettings = PRODUCTION_SETTINGS,
        checkpoint_path: str | None = None,
    ) -> FactorModel:
        """Train a model and materialize its factors so that downstream actions never rerun training.

        If ``checkpoint_path`` is set, state is checkpointed periodically to a subdirectory keyed by a hash of the
        ratings and settings. A matching run resumes from its latest checkpoint; any other starts from scratch.
        """
        if not self._movies.rows:
            empty_factors = self.spark.createDataFrame([], FACTOR_SCHEMA).limit(0)
            return FactorModel(empty_factors, empty_factors, settings.rank)
        checkpoints = (
            self._states(settings, checkpoint_path) if checkpoint_path else None
        )
        n_completed = (
            max(
                (
                    batch_id
                    for batch_id in checkpoints.batches()
                    if batch_id <= settings.iterations
                ),
                default=0,
            )
            if checkpoints
            else 0
        )
        (movie_factors,) = measure_tables(
            checkpoints.read_batches([n_completed]).drop("batch")
            if n_completed
            else self._starting_movies(settings)
        )
        state = self._alternation.from_movies(movie_factors, settings.objective)
        for iteration in range(n_completed + 1, settings.iterations + 1):
            state = state.next()
            if (
                checkpoints
                and iteration % _CHECKPOINT_INTERVAL == 0
                and iteration < settings.iterations
            ):
                checkpoints.append(state.movies(), iteration)
        return _finalise_model(state)

    def fit_all(self, candidates: Sequence[TrainingSettings]) -> list[FactorModel]:
        """Train one model per candidate, with bounded concurrency."""
        return run_concurrently(
            self.spark, *(partial(self.fit, settings) for settings in candidates)
        )

    def _starting_movies(self, settings: TrainingSettings) -> Measured:
        """Initialise movie factors to a constant plus small noise, so each user's mean rating is learned first."""
        noise = (
            hash_fraction("id", lit(settings.seed), lit(k)) - 0.5
            for k in range(1, settings.rank)
        )
        initial_vector = array(lit(1.0), *(_INIT_SCALE * element for element in noise))
        ids = self._movies
        return replace(
            ids,
            frame=ids.frame.withColumn("features", initial_vector),
            bytes=ids.bytes * (2 + settings.rank),
        )

    def _states(self, settings: TrainingSettings, checkpoint_path: str) -> BatchTable:
        run_key = repr(
            (tuple(settings.objective), settings.seed, self._seen.get["checksum"])
        )
        run_hash = hashlib.sha256(run_key.encode()).hexdigest()[:16]
        return BatchTable(
            self.spark,
            f"{checkpoint_path.rstrip('/')}/movies-{run_hash}",
            FACTOR_SCHEMA,
        )


def _finalise_model(
    final_state: Iteration, base_model: FactorModel | None = None
) -> FactorModel:
    """Materialize the model and close the training state. Missing ids fall back to ``base_model``, if given."""
    model = final_state.model()

    def materialize_side(side: str) -> DataFrame:
        factors = model.side(side)
        if base_model:
            joined = factors.join(
                base_model.side(side).withColumnRenamed("features", "old_features"),
                "id",
                "full",
            )
            factors = joined.select(
                "id", coalesce("features", "old_features").alias("features")
            )
        with finite_vectors(factors, side) as checked_factors:
            return materialize(checked_factors)

    factor_tables = run_concurrently(
        model.users.sparkSession,
        partial(materialize_side, USER),
        partial(materialize_side, MOVIE),
    )
    final_state.close()
    return FactorModel(*factor_tables, model.rank)
