"""Streaming jobs that serve recommendation requests and track conversions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, isnotnull, lit

from reelrank.concurrency import run_concurrently
from reelrank.model import MOVIE, USER, FactorModel
from reelrank.operators.ratings.log import PAIR_KEY, filter_timestamped_ratings
from reelrank.operators.ratings.timeline import first_rating_after
from reelrank.operators.scale.joins import lookup_join, filter_by_keys
from reelrank.operators.scale.sizes import measure_tables, store
from reelrank.operators.scoring.requests import (
    ANSWER_SCHEMA,
    PREPARED_SCHEMA,
    answer,
    prepared_answers,
    requests_about,
)
from reelrank.operators.scoring.top_k import top_movie_ids
from reelrank.sources.batch_table import BatchTable, UpsertTable
from reelrank.sources.files import exists, write_table
from reelrank.sources.model_registry import ModelRegistry
from reelrank.sources.scratch import materialize
from reelrank.streaming.job import StreamJob, read_rows_for_keys


def precompute_responses(registry: ModelRegistry, version: int, k: int = 10) -> None:
    """Precompute each movie's top ``k`` users for a model version, so a server only switches paths on promotion."""
    if not exists(registry.spark, path := _responses_path(registry, version, k)):
        write_table(_movie_answers(registry.open(version), k), path)


class RequestServer(StreamJob):
    """Serves each request exactly once, even if it is duplicated or late. Invalid requests get an empty response.

    Request ids are tracked in Spark's state store. Given a registry, each batch uses the current serving
    model and records it in ``model_version``. Switching models triggers no scoring. If a version was
    promoted without ``precompute_responses``, its movie responses are computed on demand.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: FactorModel | ModelRegistry,
        k: int = 10,
    ):
        super().__init__(spark, folder)
        self.k = k
        self.answers = BatchTable(
            spark, f"{folder}/answers", f"{ANSWER_SCHEMA}, model_version int"
        )
        self._registry = self._version = self._users = self._movies = (
            self._movie_answers
        ) = None
        if isinstance(source, ModelRegistry):
            self._registry = source
        else:
            self._take_up(source, materialize(_movie_answers(source, k)))

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Deduplicate requests by ``request_id``."""
        return requests.select(
            "request_id", "recommend_type", "input_id"
        ).dropDuplicates(["request_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Compute and append the responses to a batch of new requests."""
        # The batch has one partition per state store; coalesce to avoid writing a small file for each.
        requests = materialize(
            batch_df.coalesce(self.spark.sparkContext.defaultParallelism), self.spark
        )
        if (
            self._registry
            and (version := self._registry.version_in_service()) != self._version
        ):
            self._switch_to(version)
        responses = answer(
            requests, self._users, self._movies, self._movie_answers, self.k
        )
        self.answers.append(
            responses.withColumn("model_version", lit(self._version).cast("int")),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return one row per request in ``ANSWER_SCHEMA``, plus ``model_version`` when using a registry."""
        responses = self.answers.read()
        return responses if self._registry else responses.drop("model_version")

    def _switch_to(self, version: int) -> None:
        reader = self.spark.read.schema(PREPARED_SCHEMA)
        path = _responses_path(self._registry, version, self.k)
        self._take_up(
            self._registry.open(version),
            reader.parquet(path) if exists(self.spark, path) else None,
        )
        self._version = version

    def _take_up(self, model: FactorModel, movie_responses: DataFrame | None) -> None:
        (self._movies,) = measure_tables(model.movies)
        self._users, self._movie_answers = model.users, movie_responses


class UptakeTracker(StreamJob):
    """Matches each recommended movie to the user's first rating of it within ``within_days`` days of the request.

    Either stream may lag the other arbitrarily, which a watermarked stream-stream join would not allow.
    This job instead stores the requests and the ratings of movies in each user's top ``k``. Each batch
    recomputes the matches for its users, starting from the earliest event it could affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: FactorModel,
        k: int = 10,
        within_days: int = 7,
    ):
        super().__init__(spark, folder)
        self.model = model
        (self._movies,) = measure_tables(model.movies)
        self.k = k
        self.within_days = within_days
        request_schema = "request_id bigint, user_id bigint, requested_at timestamp_ntz"
        rating_schema = "movie_id bigint, user_id bigint, rank int, rated_at timestamp_ntz, rating double"
        self.requests = UpsertTable(
            spark, f"{folder}/requests", request_schema, ["user_id", "request_id"]
        )
        self.ratings = UpsertTable(
            spark, f"{folder}/ratings", rating_schema, [*PAIR_KEY, "rated_at", "rating"]
        )
        match_key = ["request_id", "movie_id"]
        self.matches = UpsertTable(
            spark, f"{folder}/matches", f"request_id bigint, {rating_schema}", match_key
        )

    def prepare(self, requests: DataFrame, rating_log: DataFrame) -> DataFrame:
        """Union user recommendation requests and timestamped ratings into one stream."""
        user_requests = requests_about(requests, USER).selectExpr(
            "id AS user_id", "request_id", "requested_at"
        )
        ratings = filter_timestamped_ratings(rating_log).select(
            *PAIR_KEY, "rating", "rated_at"
        )
        return user_requests.unionByName(ratings, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's requests and ratings, then the affected users' matches."""
        is_request = isnotnull("request_id")
        run_concurrently(
            self.spark,
            lambda: self.requests.upsert(
                batch_df.filter(is_request).distinct(), batch_id
            ),
            lambda: self.ratings.upsert(
                self._of_listed_movies(batch_df.filter(~is_request)), batch_id
            ),
        )
        self.matches.upsert(self._match_touched_users(batch_id), batch_id)

    def result(self) -> DataFrame:
        """Return one row per conversion, keyed by request and movie."""
        return self.matches.read()

    def _of_listed_movies(self, ratings: DataFrame) -> DataFrame:
        """Return the distinct ratings of movies in each user's top ``k``, with the movie's ``rank``."""
        user_vectors = store(
            filter_by_keys(
                self.model.users, store(ratings.selectExpr("user_id AS id").distinct())
            )
        )
        with_top_k = lookup_join(
            ratings, store(top_movie_ids(user_vectors, self._movies, self.k)), "user_id"
        )
        ranked = with_top_k.withColumn(
            "rank", array_position("movie_ids", col("movie_id")).cast("int")
        )
        return ranked.filter("rank > 0").select(self.ratings.columns).distinct()

    def _match_touched_users(self, batch_id: int) -> DataFrame:
        """Compute matches for the batch's new requests and for any requests its ratings could be attributed to."""
        lookback_expr = f"rated_at - INTERVAL {self.within_days} DAYS AS since"
        new_requests = self.requests.changed_in(batch_id).selectExpr(
            "user_id", "requested_at AS since"
        )
        new_ratings = self.ratings.changed_in(batch_id).selectExpr(
            "user_id", lookback_expr
        )
        user_cutoffs = store(
            new_requests.union(new_ratings)
            .groupBy("user_id")
            .agg(F.min("since").alias("since"))
        )
        requests, ratings = (
            lookup_join(
                read_rows_for_keys(table, user_cutoffs.ids("user_id")),
                user_cutoffs,
                "user_id",
            ).filter(f"{time_col} >= since")
            for table, time_col in (
                (self.requests, "requested_at"),
                (self.ratings, "rated_at"),
            )
        )
        recommendations = lookup_join(
            requests.drop("since"),
            store(ratings.select(*PAIR_KEY, "rank").distinct()),
            "user_id",
        )
        return first_rating_after(recommendations, ratings, self.within_days)


def _movie_answers(model: FactorModel, k: int) -> DataFrame:
    return prepared_answers(model.users, model.movies, MOVIE, k).sortWithinPartitions(
        "id"
    )


def _responses_path(registry: ModelRegistry, version: int, k: int) -> str:
    return registry.product_path(version, f"top-{k}-users")
