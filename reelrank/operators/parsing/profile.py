"""Profile the raw input files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from reelrank.concurrency import run_concurrently
from reelrank.operators.parsing.catalogue import parse_catalogue
from reelrank.operators.parsing.rating_lines import parse_four_fields
from reelrank.operators.ratings.log import PAIR_KEY
from reelrank.operators.scale.ranking import top_per_group
from reelrank.sources.scratch import materialize


def profile_files(
    rating_lines: DataFrame, movie_lines: DataFrame, preview_size: int = 3
) -> DataFrame:
    """Return total and valid line counts, exact distinct id counts and the first lines for each ``scope``.

    The scopes are ``file`` (one rating file), ``ratings`` (all rating files) and ``movies`` (the catalogue).
    """
    # Invalid lines have null ids, so one small aggregate provides both the line counts and the distinct ids.
    ids = parse_four_fields(rating_lines).select(
        "file_name", posexplode(array(*PAIR_KEY)).alias("side", "id")
    )
    per_file, previews = run_concurrently(
        rating_lines.sparkSession,
        lambda: materialize(
            ids.groupBy("file_name", "side", "id").agg(count("*").alias("n"))
        ),
        lambda: materialize(
            top_per_group(rating_lines, ["file_name"], ["line_no"], preview_size)
        ),
    )
    overall = per_file.groupBy("side", "id").agg(F.sum("n").alias("n"))
    is_user = col("side") == PAIR_KEY.index("user_id")
    is_valid = isnotnull("id")
    counts = [
        _sum_where(is_user, "n").alias("n_lines"),
        _sum_where(is_user & is_valid, "n").alias("n_good"),
        count_if(is_user & is_valid).alias("n_users"),
        count_if(~is_user & is_valid).alias("n_movies"),
    ]
    first_lines = sort_array(collect_list(struct("line_no", "line")))["line"].alias(
        "first_lines"
    )

    def build_summary(scope: str, totals: DataFrame, lines: DataFrame) -> DataFrame:
        head = lines.orderBy("line_no").limit(preview_size).agg(first_lines).scalar()
        return totals.select(
            lit(scope).alias("scope"),
            lit("").alias("file_name"),
            "*",
            head.alias("first_lines"),
        )

    files = (
        per_file.groupBy("file_name")
        .agg(*counts)
        .join(previews.groupBy("file_name").agg(first_lines), "file_name")
    )
    catalogue = parse_catalogue(movie_lines).agg(
        count("*").alias("n_lines"),
        count("movie_id").alias("n_good"),
        lit(None).cast("bigint").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
    )
    return (
        files.select(lit("file").alias("scope"), "*")
        .unionByName(build_summary("ratings", overall.agg(*counts), previews))
        .unionByName(build_summary("movies", catalogue, movie_lines))
    )


def _sum_where(condition: Column, value_col: str) -> Column:
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))
