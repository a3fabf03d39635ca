"""Queries over the raw text files: parsing, title lookup and profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reelrank.jobs.inputs import copy_to_text_folder, read_catalogue
from reelrank.operators.parsing.catalogue import joined_titles, last_titles
from reelrank.operators.parsing.profile import profile_files
from reelrank.operators.parsing.rating_lines import parse_first_three, parse_four_fields
from reelrank.operators.scale.ranking import with_row_number
from reelrank.plans import sql_parts as sql
from reelrank.sources.scratch import output_path
from reelrank.sources.tables import Tables

_PARSED_COLUMNS = ["line_no", "status", "user_id", "movie_id", "rating"]


def parse_ratings_strict(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse rating lines in the four-field format, recording a reason for each rejected line.

    One row per line. Ids and rating are null unless ``status`` is ``ok``. With ``strict``, any rejected line
    fails the query.
    """
    return parse_four_fields(Tables(spark, data_dir)["rating_lines"], strict).select(
        _PARSED_COLUMNS
    )


PARSE_RATINGS_STRICT_SQL = f"WITH {sql.PARSED_STRICT} SELECT line_no, status, user_id, movie_id, rating FROM parsed"


def parse_ratings_lenient(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the first three fields of each rating line, recording a reason for each rejected line.

    One row per line. Surrounding spaces and extra fields are allowed. With ``strict``, a malformed line
    fails the query.
    """
    return parse_first_three(Tables(spark, data_dir)["rating_lines"], strict).select(
        _PARSED_COLUMNS
    )


PARSE_RATINGS_LENIENT_SQL = f"WITH {sql.PARSED_LENIENT} SELECT line_no, status, user_id, movie_id, rating FROM parsed"


def load_movie_catalogue(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read the catalogue file into typed rows and flag invalid lines.

    One row per line, with ``status``, id, title, release date, URL and genre indices. Ids are not deduplicated.
    """
    tables = Tables(spark, data_dir)
    catalogue = read_catalogue(
        spark, tables.export_lines("movie_lines"), strict
    ).withColumnRenamed("line_no", "place")
    # File line numbers are consecutive but the table's may have gaps, so map back to the originals.
    source_line_numbers = with_row_number(
        tables["movie_lines"].select("line_no"), "place", ["line_no"]
    )
    return source_line_numbers.join(catalogue, "place").drop("place")


LOAD_MOVIE_CATALOGUE_SQL = f"""
WITH {sql.CATALOGUE},
typed AS (
    SELECT line_no, movie_id, f[2] AS title,
        CASE WHEN strftime(try_strptime(f[3], '%d-%b-%Y'), '%d-%b-%Y') = f[3] AND f[3] NOT LIKE '%-0000'
            THEN try_strptime(f[3], '%d-%b-%Y')::DATE END AS release_date,
        nullif(f[5], '') AS url,
        CASE WHEN len(f) = 24 THEN [g::INTEGER FOR g IN range(19) IF f[6 + g] = '1'] END AS genres
    FROM catalogue WHERE status = 'ok')
SELECT line_no, status, typed.* EXCLUDE (line_no) FROM catalogue LEFT JOIN typed USING (line_no)
"""


def lookup_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the title of each movie in the rating log, concatenating duplicate catalogue entries.

    One row per movie id, with its log row count and catalogue line count. Unmatched movies get an empty title.
    """
    tables = Tables(spark, data_dir)
    rating_counts = (
        tables["ratings"]
        .select("movie_id")
        .dropna()
        .groupBy("movie_id")
        .agg(count("*").alias("n_rows"))
    )
    titles = joined_titles(tables["movie_lines"]).withColumnRenamed(
        "n_lines", "n_titles"
    )
    return rating_counts.join(titles, "movie_id", "left").fillna(
        {"n_titles": 0, "title": ""}
    )


LOOKUP_TITLES_SQL = f"""
WITH {sql.TITLES}
SELECT movie_id, count(*) AS n_rows, coalesce(n_titles, 0) AS n_titles, coalesce(title, '') AS title
FROM ratings LEFT JOIN titles USING (movie_id) WHERE movie_id IS NOT NULL GROUP BY ALL
"""


def titles_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate titles by movie id, parsing ids as decimals and keeping the last line for each.

    ``12``, ``+12`` and ``12.0`` are the same id. One row per id, with its line count and the retained ``line_no``.
    """
    return last_titles(Tables(spark, data_dir)["movie_lines"])


TITLES_LAST_WINS_SQL = f"WITH {sql.LAST_TITLES} FROM last_titles"


def profile_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the input files: total and valid line counts, distinct users and movies, and the first lines.

    One row per rating file, one for all rating files combined and one for the catalogue, identified by ``scope``.
    """
    tables = Tables(spark, data_dir)
    return profile_files(tables["rating_lines"], tables["movie_lines"])


PROFILE_INPUT_FILES_SQL = f"""
WITH {sql.PARSED_STRICT}, {sql.CATALOGUE}
SELECT if(file_name IS NULL, 'ratings', 'file') AS scope, coalesce(file_name, '') AS file_name,
    count(*) AS n_lines, count(user_id) AS n_good, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, coalesce(min_by(line, line_no, 3), []) AS first_lines
FROM parsed GROUP BY ROLLUP (parsed.file_name)
UNION ALL
SELECT 'movies', '', count(*), count(*) FILTER (status = 'ok'), NULL,
    count(DISTINCT movie_id) FILTER (status = 'ok'), coalesce(min_by(line, line_no, 3), [])
FROM catalogue
"""


def text_folder_roundtrip(
    spark: SparkSession,
    data_dir: str,
    files: int | None = None,
    keep_in: str | None = None,
) -> DataFrame:
    """Write the rating lines to a directory of text files, read them back and count each line's occurrences.

    One row per distinct line. Shows that the export is lossless, even for empty or very long lines.
    """
    lines = Tables(spark, data_dir)["rating_lines"]
    path = output_path(spark, keep_in, "lines")
    exported = copy_to_text_folder(
        lines, path, files or max(2, spark.sparkContext.defaultParallelism)
    )
    return exported.lines.groupBy("line").agg(count("*").alias("copies"))


TEXT_FOLDER_ROUNDTRIP_SQL = (
    "SELECT line, count(*) AS copies FROM rating_lines GROUP BY line"
)
