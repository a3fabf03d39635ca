"""Helpers for building inputs and comparing results."""

import sys
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import TaskContext

from reelrank.model import FACTOR_SCHEMA
from reelrank.sources.tables import SCHEMAS


@contextmanager
def spark_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_lines_df(spark, lines):
    return spark.createDataFrame(
        list(enumerate(lines, 1)), "line_no bigint, line string"
    )


def make_factors_df(spark, vectors):
    return spark.createDataFrame(
        [(key, [float(x) for x in vector]) for key, vector in vectors.items()],
        FACTOR_SCHEMA,
    )


def collect_sorted_rows(df):
    """Collect the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet", dtype_backend="numpy_nullable")


def read_valid_ratings(data_dir):
    ratings = read_table(data_dir, "ratings").dropna(
        subset=["user_id", "movie_id", "rating"]
    )
    ratings = ratings.astype(
        {"user_id": "int64", "movie_id": "int64", "rating": "float64"}
    )
    return ratings[ratings.rating.between(1, 5)]


def read_vectors(data_dir, side):
    return vectors_by_id(read_table(data_dir, f"{side}_factors"))


def vectors_by_id(df, id_column="id"):
    return {
        int(key): np.array(vector, float)
        for key, vector in zip(df[id_column], df.features)
    }


def vectors_by_side(df):
    return tuple(vectors_by_id(df[df.side == side]) for side in ("user", "movie"))


def assert_same_vectors(actual, expected, tolerance=1e-9):
    assert sorted(actual) == sorted(expected)
    for key, vector in expected.items():
        np.testing.assert_allclose(
            actual[key], vector, rtol=0, atol=tolerance, err_msg=f"id {key}"
        )


def assert_same_lists(df, owner, match_column, expected, score_column="score"):
    """Assert that the ranked rows match ``expected``, given as ``{owner: [(match, score), ...]}``."""
    actual = df.sort_values([owner, "rank"])
    expected_rows = [
        (key, rank, *entry)
        for key in sorted(expected)
        for rank, entry in enumerate(expected[key], 1)
    ]
    assert list(zip(actual[owner], actual["rank"], actual[match_column])) == [
        row[:3] for row in expected_rows
    ]
    assert list(actual[score_column]) == pytest.approx(
        [row[3] for row in expected_rows], abs=1e-9
    )


def get_reference_sql(query):
    """Return the query's reference SQL (``<QUERY_NAME>_SQL`` in the same module), or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables are equal, ignoring row order and comparing floats with a tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]

    def sort_by_non_float_columns(table):
        sort_keys = map(repr, table.drop_columns(float_columns).to_pylist())
        keyed_indices = sorted(zip(sort_keys, range(table.num_rows)))
        return [key for key, _ in keyed_indices], table.take(
            pa.array([index for _, index in keyed_indices], pa.int64())
        )

    (actual_rows, actual), (expected_rows, expected) = sort_by_non_float_columns(
        actual
    ), sort_by_non_float_columns(expected)
    assert actual_rows == expected_rows
    for name in float_columns:
        expected_values = expected[name].cast(pa.float64()).to_numpy()
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected_values, rtol=1e-9, atol=1e-9, err_msg=name
        )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner, name, when=lambda *args, **kwargs: True):
    """Inject a crash at the first matching call to a function or method, and assert that the block fails with it."""
    original = getattr(owner, name)

    def crash_on_match(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, name, crash_on_match)
        yield


@contextmanager
def losing_tasks(spark):
    """Force retries by failing the first attempt of each ``mapInArrow`` task in the block after it yields a batch."""
    dataframe_cls = type(spark.range(0))
    retried_batches = spark.sparkContext.accumulator(0)
    original = dataframe_cls.mapInArrow

    def map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if not TaskContext.get().attemptNumber():
                    raise OSError("lost on purpose")
                retried_batches.add(1)

        return original(df, fail_first_attempt, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "mapInArrow", map_in_arrow)
        yield
    assert retried_batches.value, "no task was lost"
