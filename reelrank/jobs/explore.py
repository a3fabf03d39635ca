"""Exploratory analysis: profile the input files, fit a model and spot-check it on a user and a movie."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit

from reelrank.concurrency import run_concurrently
from reelrank.errors import BadInputError
from reelrank.functions.numbers import format_score
from reelrank.functions.vectors import dot
from reelrank.jobs.inputs import TitleResolver, load_catalogue, load_rating_files
from reelrank.model import MOVIE, USER, FactorModel, union_sides
from reelrank.operators.parsing.catalogue import joined_titles, last_titles
from reelrank.operators.parsing.rating_lines import (
    Parser,
    parse_first_three,
    parse_four_fields,
)
from reelrank.operators.scale.ranking import top_per_group
from reelrank.operators.scoring.reports import (
    LENIENT_PROBE_TEMPLATE,
    RECORD_TEMPLATE,
    STANDARD_PROBE_TEMPLATE,
)
from reelrank.operators.training.fitting import (
    EXPLORATION_SETTINGS,
    TrainingSettings,
    TrainingSet,
)
from reelrank.sources.scratch import materialize

log = logging.getLogger(__name__)

_CATALOGUE_PREVIEW_LINES = 3


@dataclass(frozen=True)
class ExplorationConfig:
    """Parsing and recommendation formatting options. ``no_title`` is the placeholder for a missing title."""

    parser: Parser
    titles: TitleResolver
    no_title: str | None
    wording: str


STANDARD = ExplorationConfig(
    parse_four_fields, joined_titles, "", STANDARD_PROBE_TEMPLATE
)
LENIENT = ExplorationConfig(
    parse_first_three, last_titles, None, LENIENT_PROBE_TEMPLATE
)


@dataclass(frozen=True)
class Probes:
    """The user and movie to compute top-``k`` lists for, and the movie to predict that user's rating for."""

    user_id: int = 100
    movie_id: int = 200
    predicted_movie_id: int = 1311
    k: int = 5


@dataclass(frozen=True)
class Exploration:
    """A human-readable ``report``, and the full model as a ``table`` with one row per side and id.

    In the table, ``score`` is computed against the probe user for movies and the probe movie for users.
    ``rank`` is set only for the top k of each side.
    """

    report: list[str]
    table: DataFrame


def explore(
    spark: SparkSession,
    data_path: str,
    catalogue_path: str,
    config: ExplorationConfig = STANDARD,
    probes: Probes = Probes(),
    settings: TrainingSettings = EXPLORATION_SETTINGS,
    strict: bool = False,
    encoding: str = "UTF-8",
) -> Exploration:
    """Run the exploration without saving anything. ``strict`` fails on a malformed line or an untitled top movie."""
    files, catalogue = run_concurrently(
        spark,
        lambda: load_rating_files(spark, data_path, config.parser, strict),
        lambda: load_catalogue(spark, catalogue_path, config.titles, strict, encoding),
    )
    with TrainingSet(files.ratings) as training_set:
        scored = _score_against_probes(
            training_set.fit(settings), catalogue.titles.frame, config, probes
        )
    ranks = top_per_group(
        scored.filter(isnotnull("score")), ["side"], [desc("score"), "id"], probes.k
    )
    table = materialize(
        scored.join(training_set.counts, ["side", "id"])
        .join(ranks.select("side", "id", "rank"), ["side", "id"], "left")
        .select("side", "id", "n_ratings", "title", "features", "score", "rank")
    )
    n_users, catalogue_preview, probe_report = run_concurrently(
        spark,
        table.filter(col("side") == USER).count,
        lambda: catalogue.lines.orderBy("line_no").take(_CATALOGUE_PREVIEW_LINES),
        lambda: _describe_probes(table, config, probes, strict),
    )
    report = [
        f"rating lines: {files.n_lines} ({files.n_bad} skipped)",
        f"first line: {files.first_line}",
        f"first rating: {files.first_rating}",
        f"distinct users: {n_users}",
        f"catalogue lines: {catalogue.n_lines} ({catalogue.n_bad} skipped)",
        *(row.line for row in catalogue_preview),
        *probe_report,
    ]
    log.info("%s", "\n".join(report))
    return Exploration(report, table)


def _score_against_probes(
    model: FactorModel, titles: DataFrame, config: ExplorationConfig, probes: Probes
) -> DataFrame:
    def score_side(
        vectors: DataFrame, other_side: DataFrame, probe_id: int
    ) -> DataFrame:
        with_probe = vectors.withColumn(
            "probe",
            other_side.filter(col("id") == probe_id).select("features").scalar(),
        )
        return with_probe.withColumn(
            "score", dot("features", "probe", model.rank)
        ).drop("probe")

    users = score_side(model.users, model.movies, probes.movie_id).withColumn(
        "title", lit(None).cast("string")
    )
    movies = (
        score_side(model.movies, model.users, probes.user_id)
        .join(titles.select(col("movie_id").alias("id"), "title"), "id", "left")
        .withColumn("title", coalesce("title", lit(config.no_title)))
    )
    return union_sides(users, movies)


def _describe_probes(
    table: DataFrame, config: ExplorationConfig, probes: Probes, strict: bool
) -> list[str]:
    is_predicted = (col("side") == MOVIE) & (col("id") == probes.predicted_movie_id)
    rows = (
        table.filter(isnotnull("score") & (isnotnull("rank") | is_predicted))
        .select(
            "side",
            "id",
            "title",
            "rank",
            format_score("score").alias("score"),
            is_predicted.alias("asked"),
        )
        .collect()
    )

    def get_top_rows(side: str) -> list[Row]:
        return sorted(
            (row for row in rows if row.side == side and row.rank),
            key=lambda row: row.rank,
        )

    untitled_ids = [row.id for row in get_top_rows(MOVIE) if row.title is None]
    if untitled_ids and strict:
        raise BadInputError(f"top movies without a title: {untitled_ids}")
    movies = "".join(
        RECORD_TEMPLATE.format(user_id=probes.user_id, movie_id=row.id, score=row.score)
        for row in get_top_rows(MOVIE)
    )
    users = "".join(
        RECORD_TEMPLATE.format(
            user_id=row.id, movie_id=probes.movie_id, score=row.score
        )
        for row in get_top_rows(USER)
    )
    fallback_text = "not in the model"
    prediction = next((row.score for row in rows if row.asked), fallback_text)
    return [
        f"top movies for user {probes.user_id}: {movies or fallback_text}",
        f"rating of movie {probes.predicted_movie_id} by user {probes.user_id}: {prediction}",
        f"top users for movie {probes.movie_id}: {users or fallback_text}",
        *(f"top movie {movie_id} has no title" for movie_id in untitled_ids),
        *(
            config.wording.format(
                user_id=probes.user_id, title=row.title or "", score=row.score
            )
            for row in get_top_rows(MOVIE)
        ),
    ]
