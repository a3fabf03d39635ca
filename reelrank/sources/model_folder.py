"""Save and load factor models.

Models are saved in the directory layout of MLlib's matrix factorization model::

    metadata/       one JSON line: class, version, rank
    data/user/      Parquet: id, features
    data/product/   Parquet: id, features

Models saved by MLlib itself or by ``pyspark.ml``'s ALS can also be loaded.
"""

import json
from collections.abc import Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, size

from reelrank.concurrency import run_concurrently
from reelrank.errors import ModelLoadError
from reelrank.functions.vectors import is_finite
from reelrank.model import FACTOR_SCHEMA, SIDES, FactorModel, finite_vectors
from reelrank.sources.files import (
    exists,
    list_names,
    read_text_file,
    staged,
    write_note,
)

# Supported model classes, as named in the metadata, and the subdirectories of their user and movie tables.
MLLIB_CLASS = "org.apache.spark.mllib.recommendation.MatrixFactorizationModel"
MLLIB_VERSION = "1.0"
TABLE_FOLDERS = {
    MLLIB_CLASS: ("data/user", "data/product"),
    "org.apache.spark.ml.recommendation.ALSModel": ("userFactors", "itemFactors"),
}


def save_model(
    model: FactorModel,
    path: str,
    overwrite: bool = False,
    id_type: str = "bigint",
    settings: Mapping[str, object] | None = None,
) -> None:
    """Atomically write a model directory to ``path``.

    Fails if the path exists, unless ``overwrite`` is set, in which case the old model is backed up next to
    the new one. MLlib can load the model if ``id_type`` is ``int``. ``settings`` are stored in the
    metadata to record how the model was trained. Non-finite vectors are rejected. Each file
    is sorted by id, so a point lookup reads only one Parquet page of it.
    """
    spark = model.users.sparkSession
    metadata = {"class": MLLIB_CLASS, "version": MLLIB_VERSION, "rank": model.rank}
    if settings:
        metadata["settings"] = dict(settings)

    def write_factors(side: str, folder: str) -> None:
        with finite_vectors(model.side(side), side) as vectors:
            vectors.withColumn("id", col("id").cast(id_type)).sortWithinPartitions(
                "id"
            ).write.parquet(folder)

    with staged(spark, path, replace=overwrite) as staging_path:
        tables = zip(SIDES, TABLE_FOLDERS[MLLIB_CLASS])
        run_concurrently(
            spark,
            *(
                partial(write_factors, side, f"{staging_path}/{folder}")
                for side, folder in tables
            ),
        )
        write_note(spark, f"{staging_path}/metadata/part-00000", json.dumps(metadata))


def open_model(spark: SparkSession, path: str) -> FactorModel:
    """Open a saved model lazily, without reading any vectors. Narrower ids and floats are widened to 64 bits."""
    metadata = read_metadata(spark, path)
    users, movies = (
        _read_table(spark, path, folder) for folder in TABLE_FOLDERS[metadata["class"]]
    )
    return FactorModel(users, movies, metadata["rank"])


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a saved model and validate that every vector has exactly ``rank`` finite, non-null values."""
    model = open_model(spark, path)
    is_valid = size(array_compact("features")).eqNullSafe(model.rank) & is_finite(
        "features"
    )
    try:
        invalid_row = (
            model.vectors().filter(~is_valid | (size("features") != model.rank)).first()
        )
    except (Py4JJavaError, PySparkException) as exc:
        raise ModelLoadError(
            f"model {path} has a factor table that can't be read"
        ) from exc
    if invalid_row:
        raise ModelLoadError(
            f"model {path} has rank {model.rank}, but {invalid_row.side} {invalid_row.id} has {invalid_row.features}"
        )
    return model


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read and validate a saved model's metadata: ``class``, ``rank`` and any additional fields."""
    if not exists(spark, path):
        raise ModelLoadError(f"model {path} does not exist")
    names = list_names(spark, f"{path}/metadata")
    if not names:
        raise ModelLoadError(f"model {path} is incomplete: metadata is missing")
    text = "".join(read_text_file(spark, f"{path}/metadata/{name}") for name in names)
    try:
        metadata = json.loads(text)
        is_model = metadata["class"] in TABLE_FOLDERS and metadata["rank"] > 0
    except (ValueError, KeyError, TypeError) as exc:
        raise ModelLoadError(f"model {path} has unreadable metadata: {exc!r}") from exc
    if not is_model:
        raise ModelLoadError(f"{path} holds no factor model: its metadata is {text}")
    return metadata


def _read_table(spark: SparkSession, path: str, folder: str) -> DataFrame:
    if exists(spark, f"{path}/{folder}"):
        table = spark.read.schema(FACTOR_SCHEMA).parquet(f"{path}/{folder}")
        if table.inputFiles():
            return table
    raise ModelLoadError(f"model {path} is incomplete: {folder} is missing")
