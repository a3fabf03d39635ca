"""Parse the movie catalogue: one movie per line, delimited by ``|``.

The fields are id, title, release date, video date, URL and one 0/1 flag per genre. Input has the
columns ``line`` and ``line_no``; the latter may be of any type that sorts in line order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    isnull,
    lit,
    max_by,
    nullif,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)

from reelrank.functions.numbers import parse_decimal, parse_integer
from reelrank.functions.times import parse_release_date
from reelrank.operators.parsing.status import OK, is_ok, require_status
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.sizes import Table

GENRE_COUNT = 19
_ID = 0
_TITLE = 1
_RELEASE_DATE = 2
_URL = 4
_FIRST_GENRE = 5


def parse_catalogue(
    lines: DataFrame, strict: bool = False, ids_within: str = "int"
) -> DataFrame:
    """Parse each line into typed columns with a ``status`` of ``field_count``, ``bad_id`` or ``ok``.

    Values are null unless the status is ``ok``. Trailing ``|`` are stripped first. Invalid dates and
    empty URLs become null, as do the genres of a line with the wrong number of fields.
    """
    fields = col("fields")
    split_lines = lines.withColumn("fields", split(rtrim("line", lit("|")), r"\|"))
    validated = _with_status(
        split_lines, parse_integer(fields[_ID], ids_within), strict
    )
    values = {
        "movie_id": col("movie_id"),
        "title": fields[_TITLE],
        "release_date": parse_release_date(get(fields, _RELEASE_DATE)),
        "url": nullif(get(fields, _URL), lit("")),
        "genres": _parse_genres(fields),
    }
    return validated.select(
        "line_no",
        "status",
        *(when(is_ok(), value).alias(name) for name, value in values.items())
    )


def joined_titles(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``n_lines`` and the titles concatenated in line order per ``movie_id``, as shown in reports."""
    entries = parse_catalogue(lines, strict, ids_within="bigint").filter(is_ok())
    sorted_titles = sort_array(collect_list(struct("line_no", "title")))
    return entries.groupBy("movie_id").agg(
        count("*").alias("n_lines"),
        array_join(sorted_titles["title"], "").alias("title"),
    )


def last_titles(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``n_lines`` and the last line's ``line_no`` and ``title`` per ``movie_id``.

    Parsing is lenient: an id may be any decimal with an integer value, such as ``12.0``,
    and a title may be empty.
    """
    split_lines = lines.withColumn("fields", split("line", r"\|", 3))
    decimal_id = parse_decimal(col("fields")[_ID])
    int_id = decimal_id.try_cast("int")
    entries = _with_status(
        split_lines, when(int_id == decimal_id, int_id).cast("bigint"), strict
    ).filter(is_ok())
    return entries.groupBy("movie_id").agg(
        count("*").alias("n_lines"),
        F.max("line_no").alias("line_no"),
        max_by(get("fields", _TITLE), "line_no").alias("title"),
    )


def extract_movie_genres(lines: DataFrame) -> DataFrame:
    """Return the sorted, distinct ``genres`` from each ``movie_id``'s complete lines, omitting movies with none."""
    fields = col("fields")
    exploded = lines.select(split("line", r"\|").alias("fields")).select(
        parse_integer(fields[_ID], "bigint").alias("movie_id"),
        explode(_parse_genres(fields)).alias("genre"),
    )
    return (
        exploded.dropna()
        .groupBy("movie_id")
        .agg(sort_array(collect_set("genre")).alias("genres"))
    )


def with_titles(df: DataFrame, titles: Table) -> DataFrame:
    """Left join ``title`` on ``movie_id``, defaulting to an empty string."""
    joined = lookup_join(df, titles, "movie_id", "left")
    return joined.select(*df.columns, coalesce("title", lit("")).alias("title"))


def _with_status(split_lines: DataFrame, movie_id: Column, strict: bool) -> DataFrame:
    status = when(size("fields") <= _TITLE, "field_count").when(
        isnull("movie_id"), "bad_id"
    )
    validated = split_lines.withColumn("movie_id", movie_id).withColumn(
        "status", status.otherwise(OK)
    )
    if strict:
        require_status(validated.select("line_no", "line", "status"), "catalogue line")
    return validated


def _parse_genres(fields: Column) -> Column:
    genres = sequence(lit(0), lit(GENRE_COUNT - 1))
    flagged = F.filter(genres, lambda genre: get(fields, genre + _FIRST_GENRE) == "1")
    return when(size(fields) == _FIRST_GENRE + GENRE_COUNT, flagged)
