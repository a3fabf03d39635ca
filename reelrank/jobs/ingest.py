"""Jobs that maintain the rating tables: validation, upserts of incoming files, and monthly summaries."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    year,
)

from reelrank.concurrency import run_concurrently
from reelrank.functions.times import truncate_to_month, parse_unix_seconds
from reelrank.operators.parsing.rating_lines import parse_four_fields
from reelrank.operators.ratings.log import (
    CURRENT_RATING_SCHEMA,
    PAIR_KEY,
    VALID,
    current_ratings,
    compute_daily_quality,
    is_valid,
    verdict,
)
from reelrank.operators.scale.sizes import store
from reelrank.sources.batch_table import UpsertTable
from reelrank.sources.files import require_absent, write_table
from reelrank.sources.text import read_lines

log = logging.getLogger(__name__)

# A theta sketch keeps the 2^13 lowest user hashes: exact up to that cardinality, then about 1% standard error.
# Unlike HyperLogLog's, its estimate doesn't depend on row order.
_SKETCH_PRECISION = 13


@dataclass(frozen=True)
class MergeResult:
    """The result of an upsert. ``changes`` holds the affected rows, with ``action`` ``inserted`` or ``updated``.

    ``batch`` is the table batch they were written to, or None if nothing changed.
    """

    n_lines: int
    n_unusable: int
    changes: DataFrame
    batch: int | None


def validate_log(
    rating_log: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write the valid rows, quarantine the invalid ones with their ``verdict``, and return daily counts of both.

    The counts are computed from the written tables.
    """
    spark = rating_log.sparkSession
    for path in (table_path, quarantine_path):
        require_absent(spark, path)
    valid, quarantined = run_concurrently(
        spark,
        lambda: write_table(rating_log.filter(is_valid()), table_path),
        lambda: write_table(
            rating_log.filter(~is_valid()).withColumn("verdict", verdict()),
            quarantine_path,
        ),
    )
    return compute_daily_quality(
        valid.withColumn("verdict", lit(VALID)).unionByName(quarantined)
    )


def current_ratings_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of the latest rating per user and movie, by event time rather than ingestion order."""
    return UpsertTable(
        spark, path, CURRENT_RATING_SCHEMA, PAIR_KEY, latest_by=["rated_at", "rating"]
    )


def upsert_rating_files(
    spark: SparkSession, input_path: str, table: UpsertTable
) -> MergeResult:
    """Upsert rating files into the current ratings. Only a strictly later rating replaces an existing one.

    Lines that are malformed, have an out-of-range rating or lack a timestamp in Unix seconds are skipped. The
    merge is atomic and idempotent: an interrupted run can be retried, and rerunning a completed one changes nothing.
    """
    parsed = parse_four_fields(read_lines(spark, input_path))
    is_usable = is_valid() & isnotnull("rated_at")
    lines = parsed.withColumn("rated_at", parse_unix_seconds(col("time_field")))
    # Null the keys of unusable lines so they aggregate into one row that holds their count and never matches the join.
    keyed = lines.withColumns({key: when(is_usable, col(key)) for key in PAIR_KEY})
    incoming = current_ratings(keyed, count("*").alias("n_lines"))
    existing = table.read().select(*PAIR_KEY, col("rated_at").alias("stored_at"))
    # Observe the totals after the shuffle, where retried tasks aren't double-counted.
    observation = Observation()
    joined = incoming.join(existing, PAIR_KEY, "left").observe(
        observation,
        expr("coalesce(sum(n_lines), 0) AS n_lines"),
        expr("coalesce(sum(if(user_id IS NULL, n_lines, 0)), 0) AS n_unusable"),
    )
    action = when(isnull("stored_at"), "inserted").when(
        col("rated_at") > col("stored_at"), "updated"
    )
    classified = joined.select(*PAIR_KEY, "rating", "rated_at", action.alias("action"))
    changes = store(classified.filter(isnotnull("user_id") & isnotnull("action")))
    batch = table.upsert(changes.frame) if changes.rows else None
    result = MergeResult(**observation.get, changes=changes.frame, batch=batch)
    log.info("%s: %d lines, %d unusable", input_path, result.n_lines, result.n_unusable)
    return result


def write_monthly_raters(ratings: DataFrame, path: str) -> DataFrame:
    """Write the rating count and a theta sketch of the raters per movie and month, from timestamped ratings."""
    summaries = ratings.groupBy(
        "movie_id", truncate_to_month("rated_at").alias("month")
    ).agg(
        count("*").alias("n_ratings"),
        theta_sketch_agg("user_id", _SKETCH_PRECISION).alias("raters"),
    )
    return write_table(summaries, path)


def estimate_raters(summaries: DataFrame) -> DataFrame:
    """Estimate distinct raters per movie and ``period`` (a month or ``all``) using only the monthly summaries."""
    month = format_string("%04d-%02d", year("month"), F.month("month"))
    overall = summaries.groupBy("movie_id", lit("all").alias("period")).agg(
        F.sum("n_ratings").alias("n_ratings"),
        theta_union_agg("raters", _SKETCH_PRECISION).alias("raters"),
    )
    periods = summaries.withColumn("period", month).drop("month").unionByName(overall)
    return periods.select(
        "movie_id",
        "period",
        "n_ratings",
        theta_sketch_estimate("raters").alias("approx_users"),
    )
