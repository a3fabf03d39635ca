"""User segmentation by k-means clustering of factor vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    struct,
)

from reelrank.functions.vectors import vector_literal, squared_distance
from reelrank.model import FactorModel
from reelrank.operators.scale.sizes import store
from reelrank.operators.scoring.top_k import top_movie_ids
from reelrank.sources.scratch import materialize


def cluster_users(model: FactorModel, n_segments: int = 8, seed: int = 42) -> DataFrame:
    """Return each user's k-means ``segment``, ``distance`` to its centroid, and the centroid's ``top_movie_id``."""
    users = model.users.withColumnRenamed("id", "user_id")
    assignments = _assign_segments(
        users, _fit_centroids(model, n_segments, seed), model.rank
    )
    mean_vector = array(*(avg(col("features")[i]) for i in range(model.rank)))
    centroids = store(
        assignments.groupBy(col("segment").cast("bigint").alias("id")).agg(
            mean_vector.alias("features")
        )
    )
    top_movies = top_movie_ids(centroids, model.movies, 1).selectExpr(
        "user_id AS id", "movie_ids[0] AS top_movie_id"
    )
    segment_lookup = centroids.frame.join(top_movies, "id", "left").selectExpr(
        "int(id) AS segment", "features AS centre", "top_movie_id"
    )
    distance = sqrt(squared_distance("features", "centre", model.rank))
    # The lookup table has one row per segment, so it is safe to broadcast without a size check.
    return assignments.join(broadcast(segment_lookup), "segment", "left").select(
        "user_id", "segment", distance.alias("distance"), "top_movie_id"
    )


def _fit_centroids(model: FactorModel, n_segments: int, seed: int) -> list[list[float]]:
    """Fit ``n_segments`` centroids with no empty clusters, or fewer if there are too few distinct vectors."""
    # Deduplicate vectors into weighted points so that duplicates can't seed multiple centroids.
    points = materialize(model.users.groupBy("features").count())
    first_points = points.limit(n_segments + 1).collect()
    if len(first_points) <= n_segments:
        return sorted(point.features for point in first_points) or [[0.0] * model.rank]
    kmeans_model = KMeans(k=n_segments, seed=seed, weightCol="count", tol=1e-3).fit(
        points.withColumn("features", array_to_vector("features"))
    )
    centroids = sorted(centroid.tolist() for centroid in kmeans_model.clusterCenters())
    while True:
        assignments = _assign_segments(points, centroids, model.rank)
        non_empty = (
            assignments.groupBy("segment")
            .agg(F.max(struct("gap", "features")).alias("farthest"))
            .collect()
        )
        if len(non_empty) == n_segments:
            return centroids
        centroids = [centroids[row.segment] for row in sorted(non_empty)] + [
            max(row.farthest for row in non_empty).features
        ]


def _assign_segments(
    vectors: DataFrame, centroids: list[list[float]], rank: int
) -> DataFrame:
    """Add the index of the nearest centroid as ``segment``, and the squared distance to it as ``gap``."""
    distances = (
        struct(
            squared_distance("features", vector_literal(centroid), rank).alias("gap"),
            lit(index).alias("segment"),
        )
        for index, centroid in enumerate(centroids)
    )
    return vectors.withColumn("nearest", array_min(array(*distances))).select(
        *vectors.columns, "nearest.*"
    )
