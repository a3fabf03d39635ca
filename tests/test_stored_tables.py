"""Tests for the tables written by the batch jobs."""

from datetime import datetime

import pandas as pd
import pytest

from reelrank.jobs.ingest import (
    current_ratings_table,
    upsert_rating_files,
    validate_log,
)
from reelrank.operators.ratings.log import CURRENT_RATING_SCHEMA
from reelrank.plans.rating_log import merge_rating_files
from reelrank.sources import files
from reelrank.sources.tables import Tables
from tests.awkward_data import write_tables
from tests.support import (
    read_table,
    read_valid_ratings,
    collect_sorted_rows,
    stopped_at,
)


def timestamp_at_second(second):
    return datetime(1970, 1, 1, 0, 0, second)


def test_every_log_row_is_either_stored_or_quarantined(spark, awkward_dir, tmp_path):
    table_dir = tmp_path / "table"
    quarantine_dir = tmp_path / "quarantine"
    report_pdf = validate_log(
        Tables(spark, awkward_dir)["ratings"], str(table_dir), str(quarantine_dir)
    ).toPandas()

    verdict_counts = pd.read_parquet(quarantine_dir).verdict.value_counts().to_dict()
    assert verdict_counts == {"off_scale": 4, "missing_id": 3, "missing_rating": 2}
    assert len(pd.read_parquet(table_dir)) == len(read_valid_ratings(awkward_dir))
    assert report_pdf.n_rows.sum() == len(read_table(awkward_dir, "ratings"))


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    existing_rows = [
        (1, movie_id, 3.0, timestamp_at_second(10)) for movie_id in (1, 2, 3)
    ]
    table = current_ratings_table(spark, str(tmp_path / "table"))
    input_file = tmp_path / "delivery"
    table.upsert(spark.createDataFrame(existing_rows, CURRENT_RATING_SCHEMA))
    valid_lines = [
        "1\t1\t5\t9",
        "1\t2\t5\t10",
        "1\t3\t1\t11",
        "1\t4\t2\t7",
        "1\t4\t4\t7",
    ]
    input_file.write_text(
        "\n".join([*valid_lines, "1\t5\t6\t7", "1\t5\t3\t12345678901", "1\t5"])
    )

    with stopped_at(files, "_rename"):
        upsert_rating_files(spark, str(input_file), table)
    assert collect_sorted_rows(table.read()) == existing_rows

    merge_result = upsert_rating_files(spark, str(input_file), table)
    assert (merge_result.n_lines, merge_result.n_unusable) == (8, 3)
    assert collect_sorted_rows(merge_result.changes.select("movie_id", "action")) == [
        (3, "updated"),
        (4, "inserted"),
    ]

    assert upsert_rating_files(spark, str(input_file), table).changes.isEmpty()
    assert collect_sorted_rows(table.read()) == [
        *existing_rows[:2],
        (1, 3, 1.0, timestamp_at_second(11)),
        (1, 4, 4.0, timestamp_at_second(7)),
    ]


def test_merge_retains_only_changed_rows_in_scratch_space(spark, tmp_path, shared_dir):
    (input_file := tmp_path / "delivery").write_text("1\t1\t5\t9\n1\t1\t4\t8")
    existing_dirs = set(shared_dir.glob("*/table-*"))

    upsert_rating_files(
        spark, str(input_file), current_ratings_table(spark, str(tmp_path / "table"))
    )

    assert [
        len(pd.read_parquet(table_dir))
        for table_dir in set(shared_dir.glob("*/table-*")) - existing_dirs
    ] == [1]


# The invalid lines are synthetic test data.
@pytest.mark.parametrize(
    "lines",
    [[], ["", "x", "x", "1\t1\t9\t11", "1\t1\t5\tsoon"]],
    ids=["empty", "unusable"],
)
@pytest.mark.parametrize(
    "stored",
    [[], [(1, 1, 3.0, timestamp_at_second(10))]],
    ids=["empty table", "filled table"],
)
def test_merge_without_valid_ratings_counts_lines_and_leaves_table_unchanged(
    spark, tmp_path, lines, stored
):
    table = current_ratings_table(spark, str(tmp_path / "table"))
    table.upsert(spark.createDataFrame(stored, CURRENT_RATING_SCHEMA))
    (input_file := tmp_path / "delivery").write_text("\n".join(lines))

    merge_result = upsert_rating_files(spark, str(input_file), table)

    assert (merge_result.n_lines, merge_result.n_unusable, table.batches()) == (
        len(lines),
        len(lines),
        [0],
    )
    assert collect_sorted_rows(table.read_with_actions(merge_result.batch)) == [
        (*row, "kept") for row in stored
    ]


def test_merge_skips_nulls_deduplicates_and_is_idempotent(spark, tmp_path):
    rating_rows = [
        (1, movie_id, 3.0, timestamp_at_second(10)) for movie_id in (1, 2, None)
    ] + [(None, 1, 3.0, timestamp_at_second(10)), (1, 3, 3.0, None)]
    # Synthetic input lines; the last two are malformed.
    lines = ["1\t1\t5\t10", "1\t2\t1\t11", "1\t3\t2\t7", "\t1\t5\t12", None]
    data_dir = write_tables(
        tmp_path,
        ratings=[(*row, timestamp_at_second(20)) for row in rating_rows * 2],
        rating_lines=[
            (line_no, "delivery", line) for line_no, line in enumerate(lines * 2)
        ],
    )
    expected_rows = [
        (1, 1, 3.0, timestamp_at_second(10)),
        (1, 2, 1.0, timestamp_at_second(11)),
        (1, 3, 2.0, timestamp_at_second(7)),
    ]

    for expected_actions in (["kept", "updated", "inserted"], ["kept"] * 3):
        result_df = merge_rating_files(spark, data_dir, str(tmp_path / "kept"))
        assert collect_sorted_rows(result_df) == [
            (*row, action) for row, action in zip(expected_rows, expected_actions)
        ]


def test_merge_distinguishes_updates_from_inserts_in_compacted_partition(
    spark, tmp_path
):
    table = current_ratings_table(spark, str(tmp_path / "table"))
    table.tidy_after = 1
    table.upsert(
        spark.createDataFrame(
            [(1, movie_id, 3.0, timestamp_at_second(10)) for movie_id in (1, 2)],
            CURRENT_RATING_SCHEMA,
        )
    )
    (input_file := tmp_path / "delivery").write_text("1\t2\t5\t11\n1\t3\t5\t11")

    merged_df = table.read_with_actions(
        upsert_rating_files(spark, str(input_file), table).batch
    )

    assert all("/batch=1/" in file for file in table.read().inputFiles())
    assert collect_sorted_rows(merged_df.select("movie_id", "action")) == [
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
    ]
