"""Streaming jobs that ingest raw rating files and maintain current ratings and user vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from reelrank.functions.times import parse_unix_seconds
from reelrank.jobs.ingest import current_ratings_table
from reelrank.model import USER, infer_rank
from reelrank.operators.parsing.rating_lines import parse_four_fields
from reelrank.operators.parsing.status import OK, is_ok
from reelrank.operators.ratings.log import (
    PAIR_KEY,
    current_ratings,
    filter_timestamped_ratings,
)
from reelrank.operators.scale.sizes import measure_tables, store
from reelrank.operators.training.fitting import PRODUCTION_SETTINGS
from reelrank.operators.training.least_squares import Objective, solve_side
from reelrank.sources.batch_table import BatchTable, UpsertTable
from reelrank.streaming.job import StreamJob, read_rows_for_keys


class FileIngest(StreamJob):
    """Parses a stream of ``file_name`` and ``line`` into a ratings table and a quarantine table.

    ``rated_at`` is null unless the line's fourth field is a Unix timestamp in seconds.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        rating_schema = "file_name string, user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
        self.ratings = BatchTable(spark, f"{folder}/ratings", rating_schema)
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            "file_name string, line string, status string",
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        """Parse each line as a four-field rating record."""
        parsed = parse_four_fields(lines.select("file_name", "line"))
        return parsed.withColumn(
            "rated_at", parse_unix_seconds(col("time_field"))
        ).drop("time_field")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append valid lines to the ratings table and quarantine the rest with their raw text and status."""
        parsed = batch_df.withColumn("line", when(~is_ok(), col("line"))).persist()
        try:
            self.ratings.append(parsed.filter(is_ok()), batch_id)
            self.quarantine.append(parsed.filter(~is_ok()), batch_id)
        finally:
            parsed.unpersist()

    def result(self) -> DataFrame:
        """Return line counts per file and status, plus the distinct user count and rating sum for valid lines."""
        n_lines = count("*").alias("n_lines")
        valid_stats = (
            self.ratings.read()
            .groupBy("file_name", lit(OK).alias("status"))
            .agg(
                n_lines,
                count_distinct("user_id").alias("n_users"),
                F.sum("rating").alias("rating_sum"),
            )
        )
        quarantine_stats = (
            self.quarantine.read().groupBy("file_name", "status").agg(n_lines)
        )
        return valid_stats.unionByName(quarantine_stats, allowMissingColumns=True)


class CurrentRatings(StreamJob):
    """Maintains the latest rating for each user-movie pair in the rating log.

    The table resolves conflicts by event time rather than write order. Each batch therefore writes only
    its own rows: it reads no existing data, and no state grows with the number of pairs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.current = current_ratings_table(spark, f"{folder}/current")

    def prepare(self, rating_log: DataFrame) -> DataFrame:
        """Filter the log to timestamped ratings."""
        return filter_timestamped_ratings(rating_log).select(
            *PAIR_KEY, "rating", "rated_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's latest rating for each user-movie pair."""
        self.current.upsert(current_ratings(batch_df), batch_id)

    def result(self) -> DataFrame:
        """Return one row per user-movie pair."""
        return self.current.read()


class UserVectors(CurrentRatings):
    """Maintains current ratings and refits the vector of each user in a batch against fixed movie vectors.

    Each vector is recomputed from the user's current ratings, so an updated rating fully replaces the
    previous one and rounding errors do not accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        reg: float = PRODUCTION_SETTINGS.reg,
    ):
        super().__init__(spark, folder)
        (self.movies,) = measure_tables(movies)
        self.objective = Objective(infer_rank(movies), reg)
        schema = "user_id bigint, n_movies bigint, features array<double>"
        self.vectors = UpsertTable(spark, f"{folder}/vectors", schema, ["user_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's ratings, then refit and upsert the affected users' vectors."""
        super().apply(batch_df, batch_id)
        user_ids = store(self.current.changed_in(batch_id).select("user_id").distinct())
        cells = read_rows_for_keys(self.current, user_ids).select(
            *PAIR_KEY, lit(1).alias("n"), col("rating").alias("total")
        )
        user_vectors = solve_side(cells, USER, self.movies, self.objective)
        self.vectors.upsert(
            user_vectors.withColumnsRenamed({"id": "user_id", "n_ratings": "n_movies"}),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return one row per user who rated a movie that has a vector."""
        return self.vectors.read()
