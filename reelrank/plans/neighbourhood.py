"""Co-rating queries that need no factor model: nearest neighbours, audience overlap and graph analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from reelrank.operators.ratings.associations import mine_association_rules
from reelrank.operators.ratings.graph import find_connected_components, find_k_core
from reelrank.operators.ratings.log import valid_ratings
from reelrank.operators.ratings.neighbours import (
    estimate_audience_overlap,
    nearest_neighbours,
    recommend_from_neighbours,
)
from reelrank.plans import sql_parts as sql
from reelrank.sources.tables import Tables


def co_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by cosine similarity.

    One row per movie and ``rank``. Similarity uses every user's mean rating of each movie. Neighbours must share at
    least five raters.
    """
    return nearest_neighbours(valid_ratings(Tables(spark, data_dir)["ratings"]))


CO_RATED_MOVIES_SQL = f"""
WITH {sql.VOTES},
lengths AS (SELECT movie_id AS id, sqrt(sum(vote * vote)) AS length FROM votes GROUP BY 1),
shared AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common, sum(a.vote * b.vote) AS product
    FROM votes a JOIN votes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING n_common >= 5),
cosines AS (
    SELECT shared.*, product / (a.length * b.length) AS similarity
    FROM shared JOIN lengths a ON a.id = movie_id JOIN lengths b ON b.id = neighbour_id)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS rank,
    neighbour_id, n_common, similarity
FROM cosines QUALIFY rank <= 10
"""


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies per user with item-based collaborative filtering.

    One row per user and ``rank``. ``score`` sums mean rating times similarity over the user's rated movies that have
    the candidate as a neighbour.
    """
    return recommend_from_neighbours(valid_ratings(Tables(spark, data_dir)["ratings"]))


NEIGHBOUR_RECOMMENDATIONS_SQL = f"""
WITH {sql.VOTES}, neighbours AS ({CO_RATED_MOVIES_SQL}),
candidates AS (
    SELECT user_id, neighbour_id AS movie_id, sum(vote * similarity) AS score
    FROM votes JOIN neighbours USING (movie_id) GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank,
    movie_id, score
FROM candidates ANTI JOIN votes USING (user_id, movie_id) QUALIFY rank <= 10
"""


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs whose audiences overlap by approximately 10% or more.

    One row per pair of movies with at least 20 raters each. ``overlap`` is the estimated Jaccard similarity of their
    rater sets.
    """
    return estimate_audience_overlap(valid_ratings(Tables(spark, data_dir)["ratings"]))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph.

    One row per ``side`` and ``id``, with its component's lowest user id and size. Model scores across components are
    not meaningful.
    """
    return find_connected_components(valid_ratings(Tables(spark, data_dir)["ratings"]))


def well_supported_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core (k = 10) of the user-movie rating graph.

    One row per vertex, with its ``degree`` within the core. Vertices outside the core have too few supporting ratings
    to determine a rank-10 vector.
    """
    return find_k_core(valid_ratings(Tables(spark, data_dir)["ratings"]))


def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from frequent itemsets of liked movies.

    One row per rule with confidence of at least 0.5. ``if_liked`` holds the antecedent as comma-separated ids.
    An itemset is frequent if at least 20 users, and 1% of users with any like, gave all its movies four stars or more.
    """
    rules = mine_association_rules(valid_ratings(Tables(spark, data_dir)["ratings"]))
    return rules.withColumn(
        "if_liked", array_join(col("if_liked").cast("array<string>"), ",")
    )
