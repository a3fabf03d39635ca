"""Continuous model retraining from the rating log, running alongside request serving."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.ratings.log import (
    PAIR_KEY,
    aggregate_rating_cells,
    valid_ratings,
)
from reelrank.operators.scale.sizes import store
from reelrank.operators.training.fitting import PRODUCTION_SETTINGS, refit
from reelrank.sources.batch_table import UpsertTable
from reelrank.sources.model_registry import ModelRegistry
from reelrank.sources.scratch import materialize
from reelrank.streaming.job import StreamJob, read_rows_for_keys
from reelrank.streaming.serving import precompute_responses


class Retrainer(StreamJob):
    """Retrains user and movie vectors on all ratings so far after each batch and promotes the new model.

    Training warm-starts from the serving model, so a few iterations suffice and the latent space stays
    consistent. Users and movies without ratings keep their vectors, so a model swap never drops a known id.

    Runs as a separate stream from ``RequestServer``, sharing only the registry, and fully prepares each model
    before promoting it. Training scans every cell of the rating matrix, so the default trigger is hourly.
    """

    interval = "1 hour"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: ModelRegistry,
        iterations: int = 3,
        reg: float = PRODUCTION_SETTINGS.reg,
        k: int = 10,
    ):
        super().__init__(spark, folder)
        self.registry = registry
        self.iterations = iterations
        self.reg = reg
        self.k = k
        schema = "user_id bigint, movie_id bigint, n bigint, total double"
        self.cells = UpsertTable(spark, f"{folder}/cells", schema, PAIR_KEY)

    def prepare(self, rating_log: DataFrame) -> DataFrame:
        """Filter the log to valid ratings."""
        return valid_ratings(rating_log).select(*PAIR_KEY, "rating")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch into the rating cells and retrain, unless it is empty or its model is already serving."""
        if not self.cells.has(batch_id):
            updates = materialize(aggregate_rating_cells(batch_df), self.spark)
            existing = read_rows_for_keys(
                self.cells, store(updates.select("user_id").distinct())
            ).join(updates, PAIR_KEY, "semi")
            self.cells.upsert(
                updates.unionByName(existing)
                .groupBy(*PAIR_KEY)
                .sum("n", "total")
                .toDF(*self.cells.columns),
                batch_id,
            )
        settings = {
            "iterations": self.iterations,
            "reg": self.reg,
            "stream": self.folder,
            "batch": batch_id,
        }
        serving_version = self.registry.version_in_service()
        if (
            self.registry.metadata(serving_version).get("settings") == settings
            or self.cells.changed_in(batch_id).isEmpty()
        ):
            return
        model = refit(
            self.registry.open(serving_version),
            self.cells.read(),
            self.iterations,
            self.reg,
        )
        new_version = self.registry.add(model, settings)
        precompute_responses(self.registry, new_version, self.k)
        self.registry.promote(new_version)

    def result(self) -> DataFrame:
        """Return the serving model's vectors."""
        return self.registry.load().vectors()
