"""Text report formatting for recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    inline,
    lit,
    struct,
    transform,
    when,
)

from reelrank.functions.numbers import format_score
from reelrank.functions.templates import format_template
from reelrank.model import MOVIE, USER, FactorModel, union_sides
from reelrank.operators.scale.sizes import measure_tables
from reelrank.operators.scoring.top_k import top_movies, top_users

# Line templates for the printed reports.
HEADING_TEMPLATES = {
    USER: "Recommending the following movies for user {user_id}:",
    MOVIE: "Recommending the following users for movie {movie_id}:",
}
ENTRY_TEMPLATES = {
    USER: "user: {user_id}, recommended movie: {title}, rating: {score}",
    MOVIE: "movie: {title}, recommended user: {user_id}, rating: {score}",
}
STANDARD_PROBE_TEMPLATE = "user: {user_id}, recommended: {title}, rating: {score}"
LENIENT_PROBE_TEMPLATE = "For user: {user_id}, we recommend: {title}, rating: {score}"
RECORD_TEMPLATE = "Rating({user_id},{movie_id},{score})"


def format_entry(template: str) -> Column:
    """Render a report template, filling each placeholder from the column of the same name."""
    return format_template(template, score=format_score("score"))


def report_lines(recommendations: DataFrame, side: str) -> DataFrame:
    """Format one side's ranked recommendations, with titles, as ``request_id``, ``position`` and ``line``.

    Position 0 is the request's heading; each entry's position is its rank.
    """
    heading = struct(
        lit(0).alias("position"), format_template(HEADING_TEMPLATES[side]).alias("line")
    )
    entry = struct(
        col("rank").alias("position"), format_entry(ENTRY_TEMPLATES[side]).alias("line")
    )
    lines = when(col("rank") == 1, array(heading, entry)).otherwise(array(entry))
    return recommendations.select("request_id", inline(lines))


def format_summary_lines(model: FactorModel, k: int = 5) -> DataFrame:
    """Format the top ``k`` matches for each ``side`` and ``id`` as one ``line`` of records."""

    def format_records(top_k_lists: DataFrame, side: str) -> DataFrame:
        def format_record(match: Column) -> Column:
            id_field = "movie_id" if side == USER else "user_id"
            return format_template(
                RECORD_TEMPLATE,
                score=format_score(match["score"]),
                **{id_field: match[id_field]},
            )

        line = array_join(transform("matches", format_record), "")
        return top_k_lists.select(col(f"{side}_id").alias("id"), line.alias("line"))

    users, movies = measure_tables(model.users, model.movies)
    if not (users.rows and movies.rows):
        return model.vectors().select("side", "id", lit("").alias("line"))
    return union_sides(
        format_records(top_movies(users, movies, k), USER),
        format_records(top_users(users, movies, k), MOVIE),
    )
