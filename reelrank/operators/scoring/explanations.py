"""Explanations for recommendations: 'because you liked ...'."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, min_by, posexplode

from reelrank.concurrency import run_concurrently
from reelrank.functions.numbers import score_sort_key
from reelrank.functions.vectors import dot
from reelrank.model import FactorModel
from reelrank.operators.ratings.dense_ids import with_dense_id
from reelrank.operators.ratings.log import PAIR_KEY, is_like
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.sizes import store
from reelrank.operators.scoring.similarity import normalise_vectors
from reelrank.operators.scoring.top_k import top_movie_ids


def explained_recommendations(
    model: FactorModel, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` movies, each with the most similar other movie the user liked, if any."""
    top_k_lists, unit_vectors = run_concurrently(
        ratings.sparkSession,
        lambda: store(top_movie_ids(model.users, model.movies, k)),
        lambda: store(with_dense_id(normalise_vectors(model.movies))),
    )
    liked = (
        ratings.filter(is_like())
        .selectExpr("user_id", "movie_id AS because_movie_id")
        .distinct()
    )
    liked = lookup_join(liked, top_k_lists, "user_id")
    liked = lookup_join(
        liked,
        unit_vectors.renamed(id="because_movie_id", features="liked"),
        "because_movie_id",
    )
    candidates = liked.withColumn("movie_id", explode("movie_ids")).drop("movie_ids")
    candidates = lookup_join(
        candidates,
        unit_vectors.renamed(id="movie_id", features="own", dense_id="own_dense_id"),
        "movie_id",
    )
    # Pack (similarity descending, id ascending) into one number. A struct key would force a sort-based aggregation.
    packed_sort_key = (
        col("dense_id") - score_sort_key("similarity").cast("bigint") * 2**32
    )
    explanations = (
        candidates.filter("movie_id != because_movie_id")
        .withColumn("similarity", dot("own", "liked", model.rank))
        .withColumn("order", packed_sort_key)
        .groupBy(*PAIR_KEY)
        .agg(
            *(
                min_by(name, "order").alias(name)
                for name in ("because_movie_id", "similarity")
            )
        )
    )
    recommendations = top_k_lists.frame.select(
        "user_id", posexplode("movie_ids").alias("place", "movie_id")
    )
    return recommendations.join(explanations.hint("merge"), PAIR_KEY, "left").select(
        "user_id",
        (col("place") + 1).alias("rank"),
        "movie_id",
        "because_movie_id",
        "similarity",
    )
