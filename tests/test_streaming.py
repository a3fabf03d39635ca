"""Streaming results match the batch results regardless of arrival order or point of failure."""

import threading
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from reelrank.plans import streams
from reelrank.sources import batch_table
from reelrank.sources.batch_table import BatchTable, UpsertTable
from reelrank.sources.model_registry import ModelRegistry
from reelrank.sources.tables import SCHEMAS, Tables
from reelrank.sources.text import stream_lines
from reelrank.streaming.monitors import ErrorMonitor, RatingSessions, TrendingMovies
from reelrank.streaming.ratings import CurrentRatings, FileIngest, UserVectors
from reelrank.streaming.retraining import Retrainer
from reelrank.streaming.serving import RequestServer, UptakeTracker
from tests import brute_force
from tests.support import (
    SimulatedCrash,
    assert_same_table,
    assert_same_vectors,
    read_table,
    read_valid_ratings,
    read_vectors,
    collect_sorted_rows,
    run_sql,
    stopped_at,
    vectors_by_id,
    vectors_by_side,
)

NUM_INPUT_BATCHES = 3


class FileStreamFeeder:
    """Writes a table's rows in random order to a streaming source directory, one file at a time."""

    def __init__(self, spark, data_dir, table_name, folder):
        self.rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
        self.parts = np.array_split(
            np.random.default_rng(0).permutation(self.rows.num_rows), NUM_INPUT_BATCHES
        )
        self.folder = folder / table_name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(
            str(self.folder)
        )

    def deliver(self):
        pq.write_table(
            self.rows.take(self.parts.pop()), self.folder / f"{len(self.parts)}.parquet"
        )


def crash_before_checkpoint_commit(job, input_streams):
    """Crash a job after a micro-batch is written to all its tables but before the checkpoint is committed."""
    original_apply = job.apply

    def apply_then_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise SimulatedCrash("stopped on purpose")

    job.apply = apply_then_crash
    with pytest.raises(Exception, match="stopped on purpose"):
        job.catch_up(*input_streams)


def run_with_restarts(create_job, feeders, last_table):
    """Run a job through two crashes: one after a batch's writes and one before a batch's last write.

    Each run uses a new job instance.
    """
    input_streams = [feeder.stream for feeder in feeders]

    def write_next_batch():
        for feeder in feeders:
            feeder.deliver()

    write_next_batch()
    crash_before_checkpoint_commit(create_job(), input_streams)
    create_job().catch_up(*input_streams)
    write_next_batch()
    with stopped_at(
        batch_table, "staged", lambda spark, path: f"/{last_table}/batch=" in path
    ):
        create_job().catch_up(*input_streams)
    write_next_batch()
    return create_job().catch_up(*input_streams)


@pytest.mark.parametrize(
    ("job_class", "needs_model", "tables", "last_table", "statement"),
    [
        (
            FileIngest,
            False,
            ["rating_lines"],
            "quarantine",
            streams.STREAM_INGEST_RATING_FILES_SQL,
        ),
        (
            CurrentRatings,
            False,
            ["ratings"],
            "current",
            streams.STREAM_CURRENT_RATINGS_SQL,
        ),
        (
            TrendingMovies,
            False,
            ["ratings"],
            "chart",
            streams.STREAM_TRENDING_MOVIES_SQL,
        ),
        (
            RatingSessions,
            False,
            ["ratings"],
            "sessions",
            streams.STREAM_RATING_SESSIONS_SQL,
        ),
        (ErrorMonitor, True, ["ratings"], "days", streams.STREAM_ERROR_MONITOR_SQL),
        (
            RequestServer,
            True,
            ["rec_requests"],
            "answers",
            streams.STREAM_SERVE_REQUESTS_SQL,
        ),
        (
            UptakeTracker,
            True,
            ["rec_requests", "ratings"],
            "matches",
            streams.STREAM_RECOMMENDATION_UPTAKE_SQL,
        ),
    ],
    ids=["ingest", "current", "trending", "sessions", "errors", "server", "uptake"],
)
def test_stream_matches_batch_with_out_of_order_input_and_restarts(
    spark, awkward_dir, tmp_path, job_class, needs_model, tables, last_table, statement
):
    model_args = [Tables(spark, awkward_dir).model()] if needs_model else []
    feeders = [
        FileStreamFeeder(spark, awkward_dir, table_name, tmp_path)
        for table_name in tables
    ]

    result_df = run_with_restarts(
        lambda: job_class(spark, str(tmp_path / "job"), *model_args),
        feeders,
        last_table,
    )

    assert_same_table(result_df.toArrow(), run_sql(statement, awkward_dir))


def assert_vectors_match_current_ratings(result_df, data_dir):
    result_df = result_df.toPandas()
    movie_vectors = read_vectors(data_dir, "movie")
    current_pdf = run_sql(streams.STREAM_CURRENT_RATINGS_SQL, data_dir).to_pandas()
    current_pdf = current_pdf[current_pdf.movie_id.isin(list(movie_vectors))]
    assert sorted(zip(result_df.user_id, result_df.n_movies)) == sorted(
        current_pdf.user_id.value_counts().items()
    )
    assert_same_vectors(
        vectors_by_id(result_df, "user_id"),
        brute_force.solve_ridge_vectors(current_pdf, "user_id", movie_vectors),
    )


def test_user_vectors_match_current_ratings_on_sample_data(spark, small_dir):
    assert_vectors_match_current_ratings(
        streams.stream_user_vectors(spark, small_dir), small_dir
    )


def test_user_vectors_match_current_ratings_after_restarts(
    spark, awkward_dir, tmp_path
):
    movie_factors_df = Tables(spark, awkward_dir)["movie_factors"]
    feeder = FileStreamFeeder(spark, awkward_dir, "ratings", tmp_path)
    result_df = run_with_restarts(
        lambda: UserVectors(spark, str(tmp_path / "job"), movie_factors_df),
        [feeder],
        "vectors",
    )
    assert_vectors_match_current_ratings(result_df, awkward_dir)


def test_ingests_text_files_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = FileIngest(spark, str(tmp_path / "job"))

    for file_name, text in (
        ("a.tsv", "1\t2\t3\t4\n1\tx\t3\t4\n"),
        ("b.tsv", "1\t2\t3\tnow\n"),
    ):
        (input_dir / file_name).write_text(text)
        job.catch_up(stream_lines(spark, str(input_dir)))

    expected_rated_at = datetime(1970, 1, 1, 0, 0, 4)
    assert collect_sorted_rows(job.ratings.read()) == [
        ("a.tsv", 1, 2, 3.0, expected_rated_at),
        ("b.tsv", 1, 2, 3.0, None),
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [
        ("a.tsv", "1\tx\t3\t4", "bad_movie")
    ]


def test_late_rating_merges_two_sessions_without_rewriting_others(spark, tmp_path):
    def at_minute(offset):
        return datetime(2024, 1, 1) + timedelta(minutes=offset)

    source_table = BatchTable(spark, str(tmp_path / "inbox"), SCHEMAS["ratings"])
    job = RatingSessions(spark, str(tmp_path / "job"))

    def process_batch(batch_id, *minute_offsets):
        rows = [
            (1, 1, 2.0 + batch_id * 3, at_minute(offset), at_minute(10**6))
            for offset in minute_offsets
        ]
        source_table.append(spark.createDataFrame(rows, SCHEMAS["ratings"]), batch_id)
        return collect_sorted_rows(job.catch_up(source_table.stream()))

    assert len(process_batch(0, 0, 60, 91)) == 3
    assert process_batch(1, 30) == [
        (1, at_minute(0), at_minute(60), 3, 3.0),
        (1, at_minute(91), at_minute(91), 1, 2.0),
    ]
    assert collect_sorted_rows(
        job.sessions.changed_in(1).select("started_at", "n_ratings")
    ) == [(at_minute(0), 3), (at_minute(60), 0)]


def test_retraining_processes_each_batch_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    registry = tables.export_registry()
    ratings_stream = tables.stream("ratings")

    def create_job():
        return Retrainer(spark, str(tmp_path), registry, iterations=2)

    with stopped_at(ModelRegistry, "promote"):
        create_job().catch_up(ratings_stream)
    assert registry.version_in_service() == 1
    crash_before_checkpoint_commit(create_job(), [ratings_stream])
    result_df = create_job().catch_up(ratings_stream)

    initial_vectors = read_vectors(awkward_dir, "user"), read_vectors(
        awkward_dir, "movie"
    )
    *_, retrained_vectors = brute_force.run_als(
        read_valid_ratings(awkward_dir), 5, 0.1, 2, initial_vectors[0]
    )
    for actual, initial, retrained in zip(
        vectors_by_side(result_df.toPandas()), initial_vectors, retrained_vectors
    ):
        assert_same_vectors(actual, initial | retrained)


@pytest.mark.parametrize("job_name", ["vectors", "sessions", "uptake"])
def test_single_user_update_reads_only_one_partition(
    spark, small_dir, tmp_path, monkeypatch, job_name
):
    tables = Tables(spark, small_dir)
    folder = str(tmp_path / "job")
    source_table = BatchTable(spark, str(tmp_path / "inbox"), SCHEMAS["ratings"])
    job, *input_streams = {
        "vectors": lambda: (
            UserVectors(spark, folder, tables["movie_factors"]),
            source_table.stream(),
        ),
        "sessions": lambda: (RatingSessions(spark, folder), source_table.stream()),
        "uptake": lambda: (
            UptakeTracker(spark, folder, tables.model()),
            tables.stream("rec_requests"),
            source_table.stream(),
        ),
    }[job_name]()
    source_table.append(tables["ratings"], 0)
    job.catch_up(*input_streams)
    scanned_files = []
    original_versions = UpsertTable._versions

    def spy_on_versions(*args):
        versions_df = original_versions(*args)
        scanned_files.extend(versions_df.inputFiles())
        return versions_df

    monkeypatch.setattr(UpsertTable, "_versions", spy_on_versions)
    old_timestamp = datetime(2020, 1, 1)
    recommendations = brute_force.top_k_lists(
        {100: read_vectors(small_dir, "user")[100]}, read_vectors(small_dir, "movie")
    )
    source_table.append(
        spark.createDataFrame(
            [(100, recommendations[100][0][0], 4.0, old_timestamp, old_timestamp)],
            SCHEMAS["ratings"],
        ),
        1,
    )
    job._start(input_streams, availableNow=True).awaitTermination()

    assert len({path.name for path in tmp_path.glob("job/*/batch=0/part=*")}) == 8
    assert len({file.split("/")[-2] for file in scanned_files}) == 1


def test_serves_model_version_promoted_without_preparation(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)

    responses_df = RequestServer(
        spark, str(tmp_path), tables.export_registry()
    ).catch_up(tables.stream("rec_requests"))

    assert_same_table(
        responses_df.drop("model_version").toArrow(),
        run_sql(streams.STREAM_SERVE_REQUESTS_SQL, awkward_dir),
    )
