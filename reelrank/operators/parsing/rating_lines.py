"""Parse tab-delimited rating files with one user id, movie id, rating and timestamp per line.

Both parsers preserve every input row and column and add ``status``, ``user_id``, ``movie_id``,
``rating`` and the unparsed ``time_field``. The status is the first validation error (``field_count``,
``bad_user``, ``bad_movie``, ``bad_rating``) or ``ok``; the ids and the rating are null unless it is
``ok``. Ids must fit in 32 bits. Ratings aren't range-checked.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    isnull,
    lit,
    rtrim,
    size,
    split,
    struct,
    trim,
    when,
)

from reelrank.functions.numbers import parse_decimal, parse_integer
from reelrank.operators.parsing.status import OK, is_ok, require_status

Parser = Callable[[DataFrame, bool], DataFrame]


def parse_four_fields(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lines for training: require exactly four fields (ignoring trailing tabs) and no spaces around ids."""
    fields = col("fields")
    return _parse(
        lines.withColumn("fields", split(rtrim("line", lit("\t")), "\t", 5)),
        has_fields=size(fields) == 4,
        user_id=parse_integer(get(fields, 0)),
        movie_id=parse_integer(get(fields, 1)),
        rating=parse_decimal(get(fields, 2), type_suffix=True),
        strict=strict,
    )


def parse_first_three(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the first three fields leniently, allowing surrounding spaces and extra fields."""
    fields = col("fields")
    return _parse(
        lines.withColumn("fields", split("line", "\t", 5)),
        has_fields=size(fields) >= 3,
        user_id=parse_integer(trim(get(fields, 0))),
        movie_id=parse_integer(trim(get(fields, 1))),
        rating=parse_decimal(get(fields, 2)),
        strict=strict,
    )


def select_parsed_ratings(parsed: DataFrame) -> DataFrame:
    """Return the ids and rating of each successfully parsed line."""
    return parsed.filter(is_ok()).select("user_id", "movie_id", "rating")


def _parse(
    split_lines: DataFrame,
    has_fields: Column,
    user_id: Column,
    movie_id: Column,
    rating: Column,
    strict: bool,
) -> DataFrame:
    values = {"user_id": user_id, "movie_id": movie_id, "rating": rating}
    record = struct(
        has_fields.alias("has_fields"),
        *(value.alias(name) for name, value in values.items()),
    )
    # Exploding a one-element array stops the optimizer from duplicating the regex expressions in every
    # dependent filter and projection, so each line is split and matched only once.
    extracted = split_lines.select("*", inline(array(record)))
    status = (
        when(~col("has_fields"), "field_count")
        .when(isnull("user_id"), "bad_user")
        .when(isnull("movie_id"), "bad_movie")
        .when(isnull("rating"), "bad_rating")
        .otherwise(OK)
    )
    parsed = extracted.withColumn("status", status).select(
        *split_lines.drop("fields").columns,
        "status",
        *(when(is_ok(), col(name)).alias(name) for name in values),
        get("fields", 3).alias("time_field"),
    )
    if strict:
        require_status(parsed, "rating line")
    return parsed
