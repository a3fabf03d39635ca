"""The rating service's data directory: eight Parquet tables named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.model import FACTOR_SCHEMA, FactorModel
from reelrank.sources.model_folder import save_model
from reelrank.sources.model_registry import ModelRegistry
from reelrank.sources.scratch import output_path, scratch_path
from reelrank.sources.text import write_lines

SCHEMAS = {
    "ratings": (
        "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "rating_lines": "line_no bigint, file_name string, line string",
    "movie_lines": "line_no bigint, line string",
    "user_factors": FACTOR_SCHEMA,
    "movie_factors": FACTOR_SCHEMA,
    "rec_requests": "request_id bigint, requested_at timestamp_ntz, recommend_type string, input_id string",
    "pair_requests": "pair_id bigint, user_id bigint, movie_id bigint",
    "erasure_requests": "user_id bigint, requested_at timestamp_ntz",
}


class Tables:
    """Reads the source tables as batch or streaming DataFrames and exports them for file-based jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table in place as a file stream."""
        # A plain path must be a directory, whereas a glob pattern also matches a single-file table.
        pattern = f"{self.folder}/{{{table}}}.parquet"
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    def model(self) -> FactorModel:
        """Return the saved model, read directly from the two factor tables."""
        return FactorModel(self["user_factors"], self["movie_factors"])

    def export_lines(self, table: str) -> str:
        """Write ``rating_lines`` or ``movie_lines`` as text in line order and return the output directory."""
        path = scratch_path(self.spark, table)
        write_lines(self[table], path)
        return path

    def export_model(self) -> str:
        """Write the two factor tables as a model directory and return its path."""
        path = scratch_path(self.spark, "model")
        save_model(self.model(), path)
        return path

    def export_registry(self, output_dir: str | None = None) -> ModelRegistry:
        """Open a registry. If it has no active model, register and promote one from the two factor tables."""
        registry = ModelRegistry(
            self.spark, output_path(self.spark, output_dir, "registry")
        )
        if not registry.is_serving():
            registry.promote(registry.add(self.model()))
        return registry
