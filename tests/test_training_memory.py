"""In training queries, a Python worker reads about one block at a time, regardless of partition size."""

import shutil
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelrank.plans import find_queries
from tests.support import spark_settings

QUERIES = [
    "retrain_and_promote",
    "hybrid_rating_predictions",
    "implicit_recommendations",
    "resumable_warm_start_training",
    "training_loss_curve",
    "train_then_recommend_all",
]

# One block of rating matrix entries takes about 1 MB.
MAX_BYTES = 1_200_000


@pytest.fixture(scope="module")
def long_log_dir(awkward_dir, tmp_path_factory) -> str:
    """Create a dataset with 96,000 synthetic ratings, enough to fill three blocks in a single task."""
    data_dir = shutil.copytree(
        awkward_dir, tmp_path_factory.mktemp("long_log") / "tables"
    )
    row_idx = np.arange(96_000)
    user_ids = row_idx // 40 + 1
    movie_ids = row_idx % 61 + 1
    rating_values = np.random.default_rng(0).integers(1, 6, len(row_idx))
    timestamps = [
        datetime(2024, 11 if is_recent else 1, 1) for is_recent in row_idx % 50 == 0
    ]
    ratings = {
        "user_id": user_ids,
        "movie_id": movie_ids,
        "rating": rating_values * 1.0,
        "rated_at": timestamps,
        "received_at": timestamps,
    }
    lines = [
        f"{user_id}\t{movie_id}\t{rating}\t0"
        for user_id, movie_id, rating in zip(user_ids, movie_ids, rating_values)
    ]
    rating_lines = {
        "line_no": row_idx + 1,
        "file_name": ["ratings.tsv"] * len(row_idx),
        "line": lines,
    }
    pq.write_table(pa.table(ratings), data_dir / "ratings.parquet")
    pq.write_table(pa.table(rating_lines), data_dir / "rating_lines.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_workers_do_not_buffer_entire_partition(spark, long_log_dir, monkeypatch, name):
    dataframe_class = type(spark.range(0))
    total_bytes = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_class.mapInArrow

    def map_in_arrow_with_size_check(df, func, schema):
        def process_partition(batches):
            batch_sizes = []
            for result in func(
                batch_sizes.append(batch.nbytes) or batch for batch in batches
            ):
                assert (
                    sum(batch_sizes) <= MAX_BYTES
                ), f"{sum(batch_sizes)} bytes were read for one result"
                total_bytes.add(sum(batch_sizes))
                batch_sizes.clear()
                yield result

        return original_map_in_arrow(df, process_partition, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", map_in_arrow_with_size_check)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000}):
        assert find_queries()[name](spark, long_log_dir).toArrow().num_rows

    assert total_bytes.value > 2 * MAX_BYTES
