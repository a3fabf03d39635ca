"""Recommendation job: generate top-k lists with titles, or a text report, from a saved model and the catalogue."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelrank.concurrency import run_concurrently
from reelrank.functions.numbers import parse_integer
from reelrank.jobs.inputs import load_catalogue
from reelrank.jobs.train import train
from reelrank.model import MOVIE, SIDES, USER, FactorModel
from reelrank.operators.parsing.catalogue import with_titles
from reelrank.operators.parsing.status import require_status
from reelrank.operators.scale.sizes import Table
from reelrank.operators.scoring.reports import report_lines
from reelrank.operators.scoring.requests import (
    REQUEST_TYPES,
    SERVED,
    requested_lists,
    route,
)
from reelrank.operators.scoring.top_k import explode_ranked_lists, top_movies, top_users
from reelrank.operators.training.fitting import PRODUCTION_SETTINGS, TrainingSettings
from reelrank.sources.files import exists, require_absent, write_table
from reelrank.sources.model_folder import load_model
from reelrank.sources.scratch import materialize
from reelrank.sources.text import write_lines

log = logging.getLogger(__name__)


def create_single_request(spark: SparkSession, side: str, input_id: int) -> DataFrame:
    """Create a single-row request DataFrame for a user or a movie."""
    request_columns = {
        "recommend_type": lit(REQUEST_TYPES[side]),
        "input_id": lit(str(input_id)),
    }
    return (
        spark.range(0, 1, numPartitions=1)
        .toDF("request_id")
        .withColumns(request_columns)
    )


class Recommender:
    """Serves top-``k`` recommendations. Movies that a user has already rated are not excluded.

    Requests have the columns ``request_id``, ``recommend_type`` and ``input_id``, and are deduplicated.
    Requests that can't be served produce no rows, or fail the job if ``strict`` is set.
    """

    def __init__(
        self, model: FactorModel, titles: Table, k: int = 10, strict: bool = False
    ):
        self.model = model
        self.titles = titles
        self.k = k
        self.strict = strict

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_path: str,
        catalogue_path: str,
        k: int = 10,
        strict: bool = False,
        encoding: str = "UTF-8",
    ) -> "Recommender":
        """Load a model folder and a catalogue file. ``strict`` also refuses bad catalogue lines."""
        model, catalogue = run_concurrently(
            spark,
            lambda: load_model(spark, model_path),
            lambda: load_catalogue(
                spark, catalogue_path, strict=strict, encoding=encoding
            ),
        )
        return cls(model, catalogue.titles, k, strict)

    def movies_for(self, users: int | DataFrame) -> DataFrame:
        """Return the top-k movies for one user id, or for each ``--U`` request in a DataFrame."""
        return self._serve(users, USER).select(
            "request_id", "rank", "user_id", "movie_id", "title", "score"
        )

    def users_for(self, movies: int | DataFrame) -> DataFrame:
        """Return the top-k users for one movie id, or for each ``--M`` request in a DataFrame."""
        return self._serve(movies, MOVIE).select(
            "request_id", "rank", "movie_id", "title", "user_id", "score"
        )

    def movies_for_everyone(self) -> DataFrame:
        """Return the top-k movies for every user in the model."""
        recommendations = explode_ranked_lists(
            top_movies(self.model.users, self.model.movies, self.k)
        )
        return with_titles(recommendations, self.titles).select(
            "user_id", "rank", "movie_id", "title", "score"
        )

    def report(self, requests: DataFrame) -> DataFrame:
        """Build the text report for both request types, with columns ``request_id``, ``position`` and ``line``."""
        self._check(requests, self.model)
        ranked_lists = run_concurrently(
            requests.sparkSession,
            *(partial(self._titled_lists, requests, side) for side in SIDES)
        )
        user_report, movie_report = map(report_lines, ranked_lists, SIDES)
        return user_report.union(movie_report)

    def report_on(self, side: str, input_id: int) -> DataFrame:
        """Build the text report for a single user or movie."""
        return report_lines(self._serve(input_id, side), side)

    def write_report(self, requests: DataFrame, path: str) -> DataFrame:
        """Write the report as text to a new directory, ordered by request and line position, and return it."""
        return write_report(self.report(requests), path)

    def _serve(self, id_or_requests: int | DataFrame, side: str) -> DataFrame:
        if isinstance(id_or_requests, DataFrame):
            self._check(
                id_or_requests.filter(col("recommend_type") == REQUEST_TYPES[side]),
                self.model,
            )
            return self._titled_lists(id_or_requests, side)
        # Filter on a literal id so that the predicate is pushed down to the scan of this side's factor files.
        model = self.model.with_side(
            side,
            self.model.side(side).filter(
                col("id") == parse_integer(lit(str(id_or_requests)))
            ),
        )
        self._check(
            create_single_request(model.users.sparkSession, side, id_or_requests), model
        )
        ranked_lists = (top_movies if side == USER else top_users)(
            model.users, model.movies, self.k
        )
        return with_titles(
            explode_ranked_lists(
                ranked_lists.withColumn("request_id", lit(0).cast("bigint"))
            ),
            self.titles,
        )

    def _titled_lists(self, requests: DataFrame, side: str) -> DataFrame:
        return with_titles(
            explode_ranked_lists(requested_lists(requests, self.model, side, self.k)),
            self.titles,
        )

    def _check(self, requests: DataFrame, model: FactorModel) -> None:
        if self.strict:
            require_status(route(requests, model), "request", SERVED)


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write report lines as text to a new directory, ordered by ``request_id`` and ``position``, and return them."""
    report = materialize(report)
    write_lines(report, path, order_by=["request_id", "position"])
    return report


def train_and_recommend(
    spark: SparkSession,
    data_path: str,
    catalogue_path: str,
    model_path: str,
    lists_path: str,
    settings: TrainingSettings = PRODUCTION_SETTINGS,
    k: int = 10,
    strict: bool = False,
    encoding: str = "UTF-8",
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Train and save a model, reload it, and write every user's recommendations with titles to a new table.

    An existing model at ``model_path`` is always complete, so rerunning a job that was interrupted
    after the save reuses that model and skips training.
    """
    require_absent(spark, lists_path)
    titles = load_catalogue(
        spark, catalogue_path, strict=strict, encoding=encoding
    ).titles
    if exists(spark, model_path):
        log.info("%s: using the model that is already there", model_path)
    else:
        train(spark, data_path, model_path, checkpoint_path, settings, strict)
    return write_table(
        Recommender(load_model(spark, model_path), titles, k).movies_for_everyone(),
        lists_path,
    )
