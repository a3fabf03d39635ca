"""Algorithms on the bipartite user-movie graph, in which each rating is an edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from reelrank.model import MOVIE, USER, union_sides
from reelrank.operators.ratings.log import PAIR_KEY
from reelrank.operators.scale.components import contract_components, component_leader
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.rating_matrix import RatingMatrix
from reelrank.operators.scale.sizes import store
from reelrank.sources.scratch import materialize, release


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return the connected component of each ``side`` and ``id``, identified by its lowest user id, and its size.

    Each user is first merged into one of their movies, which leaves a movie-only graph. That
    graph is contracted until no edges remain.
    """
    user_nodes = store(
        ratings.groupBy("user_id").agg(component_leader("movie_id").alias("node"))
    )
    edges = lookup_join(ratings.select(*PAIR_KEY), user_nodes, "user_id").selectExpr(
        "movie_id AS a", "node AS b"
    )
    roots = contract_components(store(edges.distinct()))
    users = lookup_join(user_nodes.frame, roots, "node").selectExpr(
        "user_id AS id", "root"
    )
    members = union_sides(users, roots.frame.withColumnRenamed("node", "id"))
    is_user = col("side") == USER
    component_stats = members.groupBy("root").agg(
        F.min(when(is_user, col("id"))).alias("component_id"),
        count_if(is_user).alias("n_users"),
        count_if(col("side") == MOVIE).alias("n_movies"),
    )
    return lookup_join(members, store(component_stats), "root").drop("root")


def find_k_core(ratings: DataFrame, min_degree: int = 10) -> DataFrame:
    """Find the k-core: the largest subgraph in which every node has at least ``min_degree`` distinct neighbours.

    Returns ``side``, ``id`` and ``degree`` within the core. Users and movies below the minimum degree
    are pruned alternately until the set of movies converges.
    """
    pairs = store(ratings.select(*PAIR_KEY).distinct())

    def filter_by_degree(cells: DataFrame, key: str) -> DataFrame:
        return (
            cells.groupBy(key)
            .agg(count("*").alias("degree"))
            .filter(col("degree") >= min_degree)
        )

    movies = store(filter_by_degree(pairs.frame, "movie_id"))
    with RatingMatrix(pairs, movies) as matrix:
        while True:
            users = filter_by_degree(matrix.with_movies(movies.frame), "user_id")
            previous_movies, movies = movies, store(
                filter_by_degree(matrix.with_users(users), "movie_id")
            )
            if movies.rows == previous_movies.rows:
                break
            release(previous_movies.frame)
        users = materialize(users)
    release(pairs.frame, previous_movies.frame)
    return union_sides(
        users.withColumnRenamed("user_id", "id"),
        movies.frame.withColumnRenamed("movie_id", "id"),
    )
