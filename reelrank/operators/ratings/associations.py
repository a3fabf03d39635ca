"""Frequent itemset and association rule mining over the movies that users like."""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)

from reelrank.limits import BLOCK_ROWS
from reelrank.operators.ratings.log import PAIR_KEY, is_like
from reelrank.operators.scale.arrays import column, column_to_numpy
from reelrank.operators.scale.blocks import Block, pack, unpack
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.sizes import Measured, store, task_count
from reelrank.sources.scratch import materialize, scratch_scope

_MIN_LIKES_PER_TASK = 30_000

# Maximum size of a task's count matrix (itemsets x frequent movies) in one pass.
_MAX_BATCH_COUNTS = 8_000_000


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = 20,
    min_percent: int = 1,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules with antecedent ``if_liked`` (a sorted array of ids) and consequent ``movie_id``.

    Rule length is unbounded. The support count ``n_users`` must be at least ``min_users`` and at least ``min_percent``
    percent of the users with any like. ``confidence`` is ``n_users`` divided by the support count of ``if_liked``,
    and ``lift`` is the confidence divided by the relative support of ``movie_id``.
    """
    likes = materialize(ratings.filter(is_like()).select(*PAIR_KEY).distinct())
    n_users_with_likes = likes.select("user_id").distinct().count()
    itemsets = mine_frequent_itemsets(
        likes, max(min_users, -(-n_users_with_likes * min_percent // 100))
    )

    candidates = itemsets.frame.filter(size("movie_ids") > 1).withColumn(
        "movie_id", explode("movie_ids")
    )
    candidates = candidates.withColumn(
        "if_liked", array_remove("movie_ids", col("movie_id"))
    )
    singletons = itemsets.frame.filter(size("movie_ids") == 1).selectExpr(
        "movie_ids[0] AS movie_id", "n_users AS n_then"
    )
    rules = lookup_join(
        lookup_join(
            candidates,
            itemsets.renamed(movie_ids="if_liked", n_users="n_if"),
            "if_liked",
        ),
        singletons,
        "movie_id",
    )
    confidence = col("n_users") / col("n_if")
    lift = confidence * n_users_with_likes / col("n_then")
    return rules.filter(confidence >= min_confidence).select(
        "if_liked",
        "movie_id",
        "n_users",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def mine_frequent_itemsets(likes: DataFrame, min_users: int) -> Measured:
    """Return each sorted itemset ``movie_ids`` whose support count ``n_users`` is at least ``min_users``.

    Itemsets are mined level by level, adding one movie at a time. Spark's FP-growth is avoided because a single user
    who likes a few hundred frequent movies makes its trees deep enough to overflow the stack. The number of frequent
    movies is at most the number of likes divided by ``min_users``, so their ids can be sent to every task.
    """
    with scratch_scope() as keep:
        singletons = store(
            likes.groupBy("movie_id")
            .agg(count("*").alias("n_users"))
            .filter(f"n_users >= {min_users}")
        )
        cells = store(
            lookup_join(likes, singletons, "movie_id", "semi").withColumn(
                "liked", lit(1)
            )
        )
        n_tasks = task_count(
            likes.sparkSession,
            cells.rows,
            _MIN_LIKES_PER_TASK,
            BLOCK_ROWS.of(likes.sparkSession),
        )
        blocks = materialize(pack(cells.frame, ["liked"], n_tasks))
        movie_ids = np.sort(column_to_numpy(singletons.frame.toArrow(), "movie_id"))

        levels = [
            replace(
                singletons,
                frame=singletons.frame.select(
                    array("movie_id").alias("movie_ids"), "n_users"
                ),
            )
        ]
        while n_passes := math.ceil(
            levels[-1].rows * singletons.rows / _MAX_BATCH_COUNTS
        ):
            bucket = pmod(xxhash64("movie_ids"), lit(n_passes))
            batches = (
                levels[-1].frame.filter(bucket == i).toArrow() for i in range(n_passes)
            )
            extended = (
                _extend_itemsets(blocks, movie_ids, batch, min_users)
                for batch in batches
                if batch.num_rows
            )
            levels.append(reduce(_union_measured, extended))
        itemsets = store(reduce(_union_measured, levels).frame)
        keep(itemsets.frame)
    return itemsets


def _extend_itemsets(
    blocks: DataFrame, movie_ids: np.ndarray, itemsets: pa.Table, min_users: int
) -> Measured:
    """Extend equal-length itemsets by one movie with a higher id and return the frequent extensions."""
    itemset_indices = np.searchsorted(
        movie_ids, column(itemsets, "movie_ids").flatten()
    ).reshape(itemsets.num_rows, -1)

    def count_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(itemset_indices), len(movie_ids)), np.int64)
        for bitsets in (
            _build_user_bitsets(block, movie_ids) for block in unpack(batches)
        ):
            for itemset, itemset_counts in zip(itemset_indices, counts):
                common_users = (
                    np.bitwise_and.reduce(bitsets[itemset]) & bitsets[itemset[-1] + 1 :]
                )
                itemset_counts[itemset[-1] + 1 :] += np.bitwise_count(common_users).sum(
                    axis=1, dtype=np.int64
                )
        row_idx, col_idx = counts.nonzero()
        yield pa.record_batch(
            {
                "number": row_idx,
                "added": movie_ids[col_idx],
                "n_users": counts[row_idx, col_idx],
            }
        )

    partial_counts = blocks.mapInArrow(
        count_support, "number bigint, added bigint, n_users bigint"
    )
    totals = partial_counts.groupBy("number", "added").agg(
        F.sum("n_users").alias("n_users")
    )
    indexed_itemsets = pa.table(
        {
            "number": np.arange(itemsets.num_rows),
            "movie_ids": column(itemsets, "movie_ids"),
        }
    )
    itemset_lookup = broadcast(blocks.sparkSession.createDataFrame(indexed_itemsets))
    extensions = totals.filter(f"n_users >= {min_users}").join(itemset_lookup, "number")
    return store(
        extensions.select(
            array_append("movie_ids", col("added")).alias("movie_ids"), "n_users"
        )
    )


def _union_measured(left: Measured, right: Measured) -> Measured:
    return Measured(
        left.frame.union(right.frame), left.rows + right.rows, left.bytes + right.bytes
    )


def _build_user_bitsets(block: Block, movie_ids: np.ndarray) -> np.ndarray:
    """Build a bitset per movie, with one bit for each user in the block."""
    bitsets = np.zeros((len(movie_ids), -(-len(block.user_ids) // 64)), np.int64)
    movie_indices = np.searchsorted(movie_ids, block.movie_ids)[block.movies]
    np.bitwise_or.at(bitsets, (movie_indices, block.users // 64), 1 << block.users % 64)
    return bitsets.view(np.uint64)
