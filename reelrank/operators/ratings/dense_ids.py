"""Dense id mapping, so that 64-bit ids can be used with tools that require 32-bit ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit

from reelrank.model import FactorModel
from reelrank.operators.ratings.log import count_ratings
from reelrank.operators.scale.ranking import SortColumns, with_row_number


def with_dense_id(
    ids: DataFrame, order_by: SortColumns = ("id",), partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add an int column ``dense_id`` that numbers each group's rows consecutively from 0."""
    numbered = with_row_number(ids, "dense_id", order_by, partition_by)
    return numbered.withColumn("dense_id", (col("dense_id") - 1).cast("int"))


def id_index(log: DataFrame, model: FactorModel) -> DataFrame:
    """Assign a dense id, per ``side``, to every id in the log or the model.

    The model's ids are numbered first, so their dense ids stay stable as new ratings arrive.
    """
    log_ids = (
        count_ratings(log)
        .select("side", "id", lit(False).alias("in_model"))
        .filter(isnotnull("id"))
    )
    model_ids = model.vectors().select("side", "id", lit(True).alias("in_model"))
    ids = (
        log_ids.unionByName(model_ids)
        .groupBy("side", "id")
        .agg(F.max("in_model").alias("in_model"))
    )
    return with_dense_id(ids, [desc("in_model"), "id"], ["side"])
