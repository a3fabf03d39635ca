"""Helpers to read, split and sample a corpus stored as a directory of ``<table>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from reelrank.functions.numbers import hash_fraction


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``. Folds use the CRC32 of ``doc_id``, so other tools can reproduce them."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def hash_sample(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return a deterministic uniform sample of at most ``size`` rows, in an order independent of partitioning.

    Selects the rows with the lowest hashes. Prefiltering on a threshold derived from the row count limits
    how many rows are shuffled to a single task.
    """
    row_hash = hash_fraction(lit(seed), *df.columns)
    return (
        df.filter(row_hash * df.count() < 2 * size + 100).orderBy(row_hash).limit(size)
    )
