"""Loaders for the jobs' text inputs, which return the data along with load statistics."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, when

from reelrank.concurrency import run_concurrently
from reelrank.operators.parsing.catalogue import joined_titles, parse_catalogue
from reelrank.operators.parsing.rating_lines import (
    Parser,
    select_parsed_ratings,
    parse_four_fields,
)
from reelrank.operators.parsing.status import is_ok
from reelrank.operators.scale.ranking import with_row_number
from reelrank.operators.scale.sizes import Measured, store
from reelrank.operators.scoring.reports import RECORD_TEMPLATE
from reelrank.sources.files import list_names
from reelrank.sources.scratch import materialize
from reelrank.sources.text import read_lines, write_lines

log = logging.getLogger(__name__)

TitleResolver = Callable[[DataFrame, bool], DataFrame]


@dataclass(frozen=True)
class RatingFiles:
    """Parsed, materialized ``ratings`` with line counts. ``first_line`` and ``first_rating`` are None if absent."""

    ratings: DataFrame
    n_lines: int
    n_bad: int
    first_line: str | None
    first_rating: str | None


@dataclass(frozen=True)
class Catalogue:
    """A catalogue's raw ``lines``, and its materialized ``titles`` with one row per ``movie_id``."""

    lines: DataFrame
    titles: Measured
    n_lines: int
    n_bad: int


@dataclass(frozen=True)
class TextFolder:
    """The ``lines`` read back from a directory, with line counts for the whole directory and its first file."""

    lines: DataFrame
    n_lines: int
    n_in_first_file: int


def load_rating_files(
    spark: SparkSession,
    path: str,
    parser: Parser = parse_four_fields,
    strict: bool = False,
) -> RatingFiles:
    """Parse a rating file or directory. Malformed lines are skipped and counted, or fail the job if ``strict``.

    The counts and first records are collected as observed metrics, so the input is scanned only once.
    """
    observation = Observation()
    parsed = parser(read_lines(spark, path), strict).observe(
        observation,
        count("*").alias("n_lines"),
        count_if(~is_ok()).alias("n_bad"),
        min_by("line", "line_no").alias("first_line"),
        min_by(
            struct("user_id", "movie_id", "rating"), when(is_ok(), col("line_no"))
        ).alias("first"),
    )
    ratings = materialize(select_parsed_ratings(parsed))
    metrics = observation.get
    first = metrics.pop("first")
    first_rating = first and RECORD_TEMPLATE.format(
        user_id=first.user_id, movie_id=first.movie_id, score=first.rating
    )
    log.info(
        "%s: %d lines, %d skipped, first rating %s",
        path,
        metrics["n_lines"],
        metrics["n_bad"],
        first_rating,
    )
    return RatingFiles(ratings, first_rating=first_rating, **metrics)


def load_catalogue(
    spark: SparkSession,
    path: str,
    resolver: TitleResolver = joined_titles,
    strict: bool = False,
    encoding: str = "UTF-8",
) -> Catalogue:
    """Read titles from a catalogue file. Malformed lines are skipped and counted, or fail the job if ``strict``."""
    lines = read_lines(spark, path, encoding)
    observation = Observation()
    observed_titles = resolver(lines, strict).observe(
        observation, F.sum("n_lines").alias("n_good")
    )
    titles, n_lines = run_concurrently(
        spark, lambda: store(observed_titles), lines.count
    )
    catalogue = Catalogue(
        lines, titles, n_lines, n_lines - (observation.get["n_good"] or 0)
    )
    log.info("%s: %d lines, %d skipped", path, catalogue.n_lines, catalogue.n_bad)
    return catalogue


def read_catalogue(
    spark: SparkSession, path: str, strict: bool = False, encoding: str = "UTF-8"
) -> DataFrame:
    """Parse every line of a catalogue file into a typed row with a ``status`` and a 1-based ``line_no``."""
    lines = read_lines(spark, path, encoding).select(
        col("line_no").alias("place"), "line"
    )
    return parse_catalogue(with_row_number(lines, "line_no", ["place"]), strict)


def copy_to_text_folder(lines: DataFrame, path: str, n_files: int) -> TextFolder:
    """Write a table of ``line_no`` and ``line`` to a new directory as ``n_files`` text files, and read it back."""
    spark = lines.sparkSession
    write_lines(lines, path, files=n_files)
    file_names = list_names(spark, path)
    all_lines = read_lines(spark, path)
    folder = TextFolder(
        all_lines,
        all_lines.count(),
        read_lines(spark, f"{path}/{file_names[0]}").count(),
    )
    log.info(
        "%s: %d lines in %d files, %d in the first",
        path,
        folder.n_lines,
        len(file_names),
        folder.n_in_first_file,
    )
    return folder
