"""Streaming jobs that monitor the rating log: trending movies, user sessions and model error over time."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    to_date,
    try_divide,
)

from reelrank.concurrency import run_concurrently
from reelrank.model import SIDES, FactorModel
from reelrank.operators.ratings.log import (
    PAIR_KEY,
    is_late,
    filter_timestamped_ratings,
    valid_ratings,
)
from reelrank.operators.ratings.timeline import (
    SPAN_SCHEMA,
    merge_spans,
    build_rating_spans,
    rank_movies_by_sliding_window,
)
from reelrank.operators.scale.joins import lookup_join, filter_by_keys
from reelrank.operators.scale.sizes import store
from reelrank.operators.scoring.prediction import with_score
from reelrank.sources.batch_table import UpsertTable
from reelrank.sources.scratch import materialize
from reelrank.streaming.job import StreamJob, read_rows_for_keys


class TrendingMovies(StreamJob):
    """Maintains the top ``k`` movies by distinct users in sliding windows of ``days`` days, one starting each midnight.

    Ratings that arrive more than a day after their event time are dropped. Each batch recomputes only
    the windows it affects, reading only the stored visits for the days in those windows.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 7, k: int = 10):
        super().__init__(spark, folder)
        self.days = days
        self.k = k
        visit_schema = "user_id bigint, movie_id bigint, day date"
        self.visits = UpsertTable(
            spark, f"{folder}/visits", visit_schema, ["day", *PAIR_KEY]
        )
        chart_schema = "window_start date, rank int, movie_id bigint, n_users bigint"
        self.chart = UpsertTable(
            spark, f"{folder}/chart", chart_schema, ["window_start", "rank"]
        )

    def prepare(self, rating_log: DataFrame) -> DataFrame:
        """Convert on-time ratings to visits: rows of user, movie and rating date."""
        return (
            filter_timestamped_ratings(rating_log)
            .filter(~is_late())
            .select(*PAIR_KEY, to_date("rated_at").alias("day"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's visits and recompute the rankings of the affected windows."""
        self.visits.upsert(batch_df.distinct(), batch_id)
        changed_days = self.visits.changed_in(batch_id).select("day").distinct()
        max_offset = self.days - 1
        windows = store(
            changed_days.select(
                _explode_date_range("day", -max_offset, 0).alias("window_start")
            ).distinct()
        )
        days = store(
            windows.frame.select(
                _explode_date_range("window_start", 0, max_offset).alias("day")
            ).distinct()
        )
        rankings = rank_movies_by_sliding_window(
            read_rows_for_keys(self.visits, days), self.days, self.k
        )
        self.chart.upsert(
            lookup_join(rankings, windows, "window_start", "semi"), batch_id
        )

    def result(self) -> DataFrame:
        """Return one row per ``window_start`` and ``rank``."""
        return self.chart.read()


class RatingSessions(StreamJob):
    """Sessionizes each user's ratings, starting a new session after a gap longer than ``gap_minutes``.

    Spark's session windows require a watermark, which drops late rows. This job instead merges each batch
    with the stored sessions it could affect, so a late rating can still extend a session or merge two.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        self.sessions = UpsertTable(
            spark, f"{folder}/sessions", SPAN_SCHEMA, ["user_id", "started_at"]
        )

    def prepare(self, rating_log: DataFrame) -> DataFrame:
        """Filter the log to timestamped ratings."""
        return filter_timestamped_ratings(rating_log).select(
            "user_id", "rating", "rated_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch with its users' existing sessions and upsert the sessions that changed."""
        if self.sessions.has(batch_id):
            return
        spans = materialize(build_rating_spans(batch_df, self.gap_minutes), self.spark)
        cutoff = (
            F.min("started_at") - expr(f"INTERVAL {self.gap_minutes} MINUTES")
        ).alias("since")
        user_cutoffs = store(spans.groupBy("user_id").agg(cutoff))
        user_sessions = lookup_join(
            read_rows_for_keys(self.sessions, user_cutoffs.ids("user_id")),
            user_cutoffs,
            "user_id",
        )
        existing = user_sessions.filter("ended_at >= since AND n_ratings > 0").drop(
            "since"
        )
        merged = merge_spans(spans.unionByName(existing), self.gap_minutes)
        # Sessions only grow, so one with the same start and count is unchanged and needs no rewrite.
        changed = merged.join(existing, [*self.sessions.key, "n_ratings"], "anti")
        # Soft-delete sessions that were merged into an earlier one: reads filter out rows with n_ratings = 0.
        tombstones = existing.join(merged, self.sessions.key, "anti").withColumn(
            "n_ratings", lit(0)
        )
        self.sessions.upsert(changed.unionByName(tombstones), batch_id)

    def result(self) -> DataFrame:
        """Return one row per session, with its start and end times, rating count and mean rating."""
        sessions = self.sessions.read().filter("n_ratings > 0")
        return sessions.withColumn("mean_rating", col("total") / col("n_ratings")).drop(
            "total"
        )


class ErrorMonitor(StreamJob):
    """Scores incoming ratings with a model and tracks prediction error and cold starts per arrival date."""

    _COUNTS = ("n_ratings", "n_unknown_user", "n_unknown_movie", "n_scored")

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        super().__init__(spark, folder)
        self.model = model
        schema = f"day date, {', '.join(f'{name} bigint' for name in self._COUNTS)}, squared_error double"
        self.days = UpsertTable(spark, f"{folder}/days", schema, ["day"])

    def prepare(self, rating_log: DataFrame) -> DataFrame:
        """Filter the log to valid ratings and add their arrival date."""
        return valid_ratings(rating_log).select(
            *PAIR_KEY, "rating", to_date("received_at").alias("day")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch's counts and squared errors to the totals of the affected days."""
        batch_df = materialize(batch_df, self.spark)
        error = col("rating") - col("score")
        batch_metrics = (
            with_score(batch_df, self._part_of_model(batch_df))
            .groupBy("day")
            .agg(
                count("*").alias("n_ratings"),
                count_if(~col("knows_user")).alias("n_unknown_user"),
                count_if(~col("knows_movie")).alias("n_unknown_movie"),
                count("score").alias("n_scored"),
                F.sum(error * error).alias("squared_error"),
                lit(True).alias("is_touched"),
            )
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in (*self._COUNTS, "squared_error")
        )
        totals = (
            batch_metrics.unionByName(self.days.read(), allowMissingColumns=True)
            .groupBy("day")
            .agg(F.max("is_touched").alias("is_touched"), *sum_exprs)
        )
        self.days.upsert(totals.filter("is_touched"), batch_id)

    def result(self) -> DataFrame:
        """Return one row per day, with its counts and the ``rmse`` of its scored ratings."""
        rmse = sqrt(try_divide("squared_error", "n_scored"))
        return self.days.read().withColumn("rmse", rmse).drop("squared_error")

    def _part_of_model(self, batch_df: DataFrame) -> FactorModel:
        """Filter the model to the batch's users and movies, so only their vectors are measured and joined."""

        def filter_vectors(side: str) -> DataFrame:
            ids = store(batch_df.select(col(f"{side}_id").alias("id")).distinct())
            return materialize(filter_by_keys(self.model.side(side), ids))

        return FactorModel(
            *run_concurrently(
                self.spark, *(partial(filter_vectors, side) for side in SIDES)
            ),
            self.model.rank,
        )


def _explode_date_range(date_col: str, start_offset: int, end_offset: int) -> Column:
    """Generate one row per date from ``start_offset`` to ``end_offset`` days after ``date_col``, inclusive."""
    return explode(
        sequence(date_add(date_col, start_offset), date_add(date_col, end_offset))
    )
