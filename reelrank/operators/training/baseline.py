"""Baseline predictor for evaluating factor models: the global mean plus user and movie biases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelrank.model import union_sides
from reelrank.operators.ratings.log import aggregate_rating_cells
from reelrank.operators.scale.rating_matrix import RatingMatrix
from reelrank.operators.scale.sizes import store
from reelrank.sources.scratch import materialize, release

# Number of iterations chained into one query plan before the result is materialized.
_MATERIALIZE_INTERVAL = 3


def fit_biases(
    ratings: DataFrame,
    iterations: int = 10,
    movie_damping: float = 25,
    user_damping: float = 10,
) -> DataFrame:
    """Fit biases starting from zero and return ``side``, ``id``, ``n_ratings``, ``bias`` and ``global_mean``.

    Each iteration sets every movie's bias, then every user's, to the mean residual of its ratings,
    shrunk towards zero as if it had ``damping`` additional ratings with zero residual.
    """
    cells = store(aggregate_rating_cells(ratings))
    global_mean = lit(cells.frame.agg(F.sum("total") / F.sum("n")).first()[0]).cast(
        "double"
    )
    residual = col("total") - col("n") * (global_mean + col("bias"))

    def compute_biases(
        cells_with_other_bias: DataFrame, key: str, damping: float
    ) -> DataFrame:
        return cells_with_other_bias.groupBy(key).agg(
            F.sum("n").alias("n_ratings"),
            (F.sum(residual) / (F.sum("n") + damping)).alias("bias"),
        )

    initial_biases = store(
        compute_biases(
            cells.frame.withColumn("bias", lit(0.0)), "movie_id", movie_damping
        )
    )
    movies = last_materialized = initial_biases.frame
    with RatingMatrix(cells, initial_biases) as matrix:
        for iteration in range(2, iterations + 1):
            users = compute_biases(matrix.with_movies(movies), "user_id", user_damping)
            movies = compute_biases(matrix.with_users(users), "movie_id", movie_damping)
            if (iterations - iteration) % _MATERIALIZE_INTERVAL == 0:
                movies = materialize(movies)
                release(last_materialized)
                last_materialized = movies
        users = materialize(
            compute_biases(matrix.with_movies(movies), "user_id", user_damping)
        )
    release(cells.frame)
    biases = union_sides(
        users.withColumnRenamed("user_id", "id"),
        movies.withColumnRenamed("movie_id", "id"),
    )
    return biases.withColumn("global_mean", global_mean)
