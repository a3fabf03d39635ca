"""Reranking of candidate movies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from reelrank.functions.numbers import score_sort_key
from reelrank.model import FactorModel
from reelrank.operators.ratings.log import PAIR_KEY, with_movie_mean
from reelrank.operators.scale.ranking import with_row_number
from reelrank.operators.scoring.prediction import with_score


def rerank(candidates: DataFrame, model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Deduplicate each user's candidate movies and rank all of them by descending score.

    ``source`` records where the ``score`` came from: the ``model``, the ``movie_mean`` rating as a fallback,
    or ``none`` if neither is available. Unscored candidates rank last.
    """
    pairs = with_movie_mean(
        with_score(candidates.select(*PAIR_KEY).dropna().distinct(), model),
        ratings,
        "movie_mean",
    )
    source = (
        when(isnotnull("score"), "model")
        .when(isnotnull("movie_mean"), "movie_mean")
        .otherwise("none")
    )
    scored = pairs.select(
        *PAIR_KEY,
        source.alias("source"),
        coalesce("score", "movie_mean").alias("score")
    )
    ranked = with_row_number(
        scored,
        "rank",
        [score_sort_key("score").desc_nulls_last(), "movie_id"],
        ["user_id"],
    )
    return ranked.withColumn("rank", col("rank").cast("int"))
