"""Movie-to-movie collaborative filtering, from the ratings alone."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, isnull, least, lit, sqrt

from reelrank.functions.numbers import COMPARISON_SCALE, score_sort_key, hash_fraction
from reelrank.operators.ratings.cooccurrence import Cooccurrences, compute_cooccurrences
from reelrank.operators.ratings.log import PAIR_KEY, average_ratings_per_pair
from reelrank.operators.scale.joins import lookup_join, lookup_join_for_user_agg
from reelrank.operators.scale.ranking import top_per_group
from reelrank.operators.scale.sizes import Measured, store, task_count
from reelrank.sources.scratch import materialize

# Votes for a candidate that one task adds up. It may have to hold a sum for each of them.
_MIN_LEADS_PER_TASK = 200_000
_MOST_LEADS_PER_TASK = 2_000_000


def nearest_neighbours(
    ratings: DataFrame, k: int = 10, min_common: int = 5
) -> DataFrame:
    """Each movie's ``k`` most similar others among those with which it shares ``min_common`` raters.

    ``similarity`` is the cosine of the two movies' votes over all users, no vote counting as 0.
    """
    return _compute_neighbours(
        store(average_ratings_per_pair(ratings).drop("n")), k, min_common
    )


def recommend_from_neighbours(
    ratings: DataFrame, k: int = 10, neighbours_per_movie: int = 10, min_common: int = 5
) -> DataFrame:
    """Each user's ``k`` best unrated movies among the neighbours of the movies that they rated.

    A candidate's ``score`` sums vote times similarity over the rated movies that lead to it.
    """
    cells = store(average_ratings_per_pair(ratings).drop("n"))
    neighbours = _compute_neighbours(cells, neighbours_per_movie, min_common)
    # A candidate also leads to itself, without a similarity. That marks it as rated in the very
    # aggregation that scores it, and saves a second join with the ratings.
    leads = neighbours.selectExpr(
        "stack(2, movie_id, neighbour_id, similarity, neighbour_id, neighbour_id, NULL)"
    ).toDF("movie_id", "candidate", "similarity")
    n_leads = cells.rows * (neighbours_per_movie + 1)
    tasks = task_count(
        ratings.sparkSession, n_leads, _MIN_LEADS_PER_TASK, _MOST_LEADS_PER_TASK
    )
    candidates = (
        lookup_join_for_user_agg(cells.frame, store(leads.distinct()), tasks)
        .groupBy("user_id", col("candidate").alias("movie_id"))
        .agg(
            F.sum(col("vote") * col("similarity")).alias("score"),
            F.max(isnull("similarity")).alias("rated"),
        )
        .filter(~col("rated"))
    )
    best = top_per_group(
        candidates, ["user_id"], [score_sort_key("score").desc(), "movie_id"], k
    )
    return best.select("user_id", "rank", "movie_id", "score")


def estimate_audience_overlap(
    ratings: DataFrame,
    min_overlap: float = 0.1,
    min_audience: int = 20,
    sketch_size: int = 1024,
) -> DataFrame:
    """Pairs ``movie_a`` < ``movie_b`` whose estimated Jaccard ``overlap`` of raters reaches a minimum.

    A movie is reduced to a sketch: those raters whose hash lies under a bound that leaves about
    ``sketch_size``, so the work after that doesn't grow with the users. The larger audience has the
    lower bound. Each user in its sketch who rated the other movie is therefore in the other's sketch
    too, and their share estimates the intersection. Audiences within the sketch size are exact.
    """
    pairs = materialize(ratings.select(*PAIR_KEY).distinct())
    sizes = pairs.groupBy("movie_id").agg(count("*").alias("size"))
    sizes = store(sizes.filter(col("size") >= min_audience))
    in_sketch = hash_fraction("user_id") * col("size") < sketch_size
    sketches = store(
        lookup_join(pairs, sizes, "movie_id")
        .filter(in_sketch)
        .select(*PAIR_KEY, lit(1.0).alias("weight"))
    )

    def could_reach_minimum(partners: Cooccurrences) -> np.ndarray:
        return np.flatnonzero(partners.n_common / partners.n_raters >= min_overlap)

    found = compute_cooccurrences(
        sketches.frame, sketches.rows, sizes.rows, could_reach_minimum
    )
    sized = lookup_join(
        lookup_join(found, sizes, "movie_id"),
        sizes.renamed(movie_id="other_id", size="other_size"),
        "other_id",
    )
    is_larger = array("size", "movie_id") > array("other_size", "other_id")
    shared = least(col("size") * col("n_common") / col("n_raters"), col("other_size"))
    estimates = sized.filter(is_larger).select(
        least("movie_id", "other_id").alias("movie_a"),
        greatest("movie_id", "other_id").alias("movie_b"),
        (shared / (col("size") + col("other_size") - shared)).alias("overlap"),
    )
    return estimates.filter(col("overlap") >= min_overlap)


def _compute_neighbours(cells: Measured, k: int, min_common: int) -> DataFrame:
    lengths = store(
        cells.frame.groupBy("movie_id")
        .agg(
            count("*").alias("n_raters"),
            sqrt(F.sum(col("vote") * col("vote"))).alias("length"),
        )
        .filter(col("n_raters") >= min_common)
    )
    # Stars and the sums of their products compress well, but quotients don't. So the division by the lengths
    # comes after the shuffles, unless there are too many lengths to send to every task.
    if lengths.fits_broadcast:
        weight, divide_by = col("vote"), lengths.frame
    else:
        weight = col("vote") / col("length")
        divide_by = None
    weighted = lookup_join(cells.frame, lengths, "movie_id").select(
        *PAIR_KEY, weight.alias("weight")
    )

    def most_similar(partners: Cooccurrences) -> np.ndarray:
        eligible = np.flatnonzero(partners.n_common >= min_common)
        return eligible[
            np.argsort(
                -np.rint(partners.product[eligible] * COMPARISON_SCALE), kind="stable"
            )[:k]
        ]

    return compute_cooccurrences(
        weighted, cells.rows, lengths.rows, most_similar, divide_by
    ).selectExpr(
        "movie_id",
        "rank",
        "other_id AS neighbour_id",
        "n_common",
        "product AS similarity",
    )
