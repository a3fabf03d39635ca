"""Per-movie model outputs: promotion audiences, exposure and score quantiles."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    percentile_approx,
    try_divide,
)

from reelrank.limits import TILE_VECTORS
from reelrank.model import FactorModel
from reelrank.operators.scale.arrays import (
    exact_dot_products,
    ids_and_vectors,
    matrix_to_list_array,
)
from reelrank.operators.scale.ranking import top_per_group, with_running_sum
from reelrank.operators.scale.sizes import measure_tables
from reelrank.operators.scale.sweep import apply_tiled_kernel
from reelrank.operators.scoring.top_k import explode_ranked_lists, top_movies
from reelrank.sources.scratch import materialize

_SORTED_CELLS_PER_TASK = 500_000_000
_CELLS_PER_CHUNK = 1 << 16


def capped_audiences(
    model: FactorModel,
    ratings: DataFrame,
    offers_per_user: int = 3,
    audience_size: int = 100,
) -> DataFrame:
    """Build a promotion audience per movie, offering each user at most ``offers_per_user`` movies.

    Each user is a candidate for their top unrated movies, and each movie keeps its top ``audience_size`` candidates.
    ``n_candidates`` is the candidate count before that limit is applied.
    """
    offers = explode_ranked_lists(
        top_movies(model.users, model.movies, offers_per_user, skip=ratings)
    )
    offers = materialize(offers.drop("rank"))
    audiences = top_per_group(
        offers, ["movie_id"], [desc("score"), "user_id"], audience_size
    )
    candidate_counts = offers.groupBy("movie_id").agg(count("*").alias("n_candidates"))
    return audiences.join(candidate_counts, "movie_id").select(
        "movie_id", "rank", "user_id", "score", "n_candidates"
    )


def compute_exposure(model: FactorModel, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Compute the top-``k`` appearance count, mean rank and rater count of each movie in the model.

    ``cumulative_share`` is the running share of all recommendations, ordered from most to least recommended movie.
    """
    recommendations = explode_ranked_lists(top_movies(model.users, model.movies, k))
    exposure = recommendations.groupBy("movie_id").agg(
        count("*").alias("n_lists"), avg("rank").alias("mean_rank")
    )
    rater_counts = ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("n_raters")
    )
    movies = (
        model.ids("movie")
        .join(exposure, "movie_id", "left")
        .join(rater_counts, "movie_id", "left")
    )
    movies = materialize(movies.fillna({"n_lists": 0, "n_raters": 0}))
    total_recommendations = movies.agg(F.sum("n_lists")).scalar()
    cumulative = with_running_sum(
        movies, "cumulative_share", col("n_lists"), [desc("n_lists"), "movie_id"]
    )
    return cumulative.withColumn(
        "cumulative_share", try_divide("cumulative_share", total_recommendations)
    )


def score_quantiles(
    model: FactorModel,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate each movie's score quantiles over all users, as columns such as ``p90``.

    Each tile sorts a movie's scores and samples the middle one of every ``stride``, so every sample
    represents the same number of users. Spark's quantile sketch then merges the tiles. The two steps
    share the ``rank_error`` budget: the maximum error in the fraction of users below an estimate.
    """
    spark = model.users.sparkSession
    n_users, n_movies = (
        size.rows for size in measure_tables(model.ids("user"), model.ids("movie"))
    )
    user_blocks = max(1, math.ceil(n_users / TILE_VECTORS.of(spark)))
    min_tiles = max(
        spark.sparkContext.defaultParallelism,
        n_users * n_movies / _SORTED_CELLS_PER_TASK,
    )
    movie_blocks = math.ceil(
        max(min_tiles / user_blocks, n_movies / TILE_VECTORS.of(spark))
    )
    stride = max(1, int(0.7 * rank_error * n_users / user_blocks))
    kernel = partial(_downsample_scores_kernel, stride=stride)
    schema = "movie_id bigint, scores array<double>"
    sampled = apply_tiled_kernel(
        model.users, model.movies, kernel, schema, (user_blocks, movie_blocks)
    )
    sketch = percentile_approx(
        "score", [percent / 100 for percent in percentiles], math.ceil(10 / rank_error)
    )
    quantiles = (
        sampled.select("movie_id", explode("scores").alias("score"))
        .groupBy("movie_id")
        .agg(sketch.alias("q"))
    )
    return quantiles.select(
        "movie_id",
        *(col("q")[i].alias(f"p{percent}") for i, percent in enumerate(percentiles)),
    )


def _downsample_scores_kernel(
    users: Iterator[pa.RecordBatch], movies: pa.Table, stride: int
) -> Iterator[pa.RecordBatch]:
    user_vectors = np.asfortranarray(ids_and_vectors(pa.Table.from_batches(users))[1])
    movie_ids, movie_vectors = ids_and_vectors(movies)
    chunk_size = max(1, _CELLS_PER_CHUNK // len(user_vectors))
    for start in range(0, len(movie_ids), chunk_size):
        scores = np.sort(
            exact_dot_products(
                movie_vectors[start : start + chunk_size, None], user_vectors
            ),
            axis=1,
        )
        sampled_scores = matrix_to_list_array(scores[:, stride // 2 :: stride])
        yield pa.record_batch(
            {
                "movie_id": movie_ids[start : start + chunk_size],
                "scores": sampled_scores,
            }
        )
