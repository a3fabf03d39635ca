"""Model drift against current ratings, and recommendation churn between models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, get, size, sqrt, zip_with

from reelrank.functions.vectors import dot, squared_norm, multiply_by_matrix
from reelrank.model import USER, FactorModel
from reelrank.operators.ratings.log import aggregate_rating_cells
from reelrank.operators.scale.sizes import measure_tables
from reelrank.operators.scoring.top_k import top_movie_ids
from reelrank.operators.training.fitting import PRODUCTION_SETTINGS
from reelrank.operators.training.least_squares import Objective, gram_matrix, solve_side


def compute_vector_drift(
    model: FactorModel, ratings: DataFrame, reg: float = PRODUCTION_SETTINGS.reg
) -> DataFrame:
    """Compare each user's saved vector with one refitted to their current ratings of movies in the model.

    ``distance`` is the Euclidean distance between the two vectors. ``score_shift`` is the drift in rating
    units: the root mean square change in the user's scores over all movies. It is computed from the movie
    Gram matrix to avoid scoring individual movies.
    """
    (movies,) = measure_tables(model.movies)
    refitted_users = solve_side(
        aggregate_rating_cells(ratings), USER, movies, Objective(model.rank, reg)
    )
    mean_gram = gram_matrix(model.movies, model.rank) / max(movies.rows, 1)
    return (
        refitted_users.join(model.users.withColumnRenamed("features", "saved"), "id")
        .withColumn("change", zip_with("features", "saved", lambda new, old: new - old))
        .withColumn("weighted", multiply_by_matrix("change", mean_gram))
        .select(
            col("id").alias("user_id"),
            "n_ratings",
            sqrt(squared_norm("change")).alias("distance"),
            sqrt(F.abs(dot("change", "weighted", model.rank))).alias("score_shift"),
        )
    )


def compute_top_k_churn(
    old_model: FactorModel, new_model: FactorModel, k: int = 10
) -> DataFrame:
    """For each user in both models, count the movies that stay in the top ``k`` and those whose rank is unchanged."""
    old_top_k, new_top_k = (
        top_movie_ids(model.users, model.movies, k) for model in (old_model, new_model)
    )
    same_rank_ids = F.filter(
        "old_ids", lambda movie_id, index: movie_id == get("movie_ids", index)
    )
    return (
        old_top_k.withColumnRenamed("movie_ids", "old_ids")
        .join(new_top_k.hint("merge"), "user_id")
        .select(
            "user_id",
            size(array_intersect("old_ids", "movie_ids")).alias("n_kept"),
            size(same_rank_ids).alias("n_in_place"),
            col("old_ids")[0].alias("old_top_movie_id"),
            col("movie_ids")[0].alias("new_top_movie_id"),
        )
    )
