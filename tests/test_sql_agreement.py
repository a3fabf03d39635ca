"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from reelrank.plans import find_queries
from tests.support import assert_same_table, run_sql, get_reference_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in find_queries().items()
    if get_reference_sql(query)
]


def assert_query_matches_sql(spark, query, data_dir):
    result_df = query(spark, data_dir)
    expected = run_sql(get_reference_sql(query), data_dir)
    assert expected.num_rows > 0
    assert_same_table(result_df.toArrow(), expected)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, query, small_dir):
    assert_query_matches_sql(spark, query, small_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_large_data_strategies(
    spark, query, awkward_dir, tiny_limits
):
    assert_query_matches_sql(spark, query, awkward_dir)
