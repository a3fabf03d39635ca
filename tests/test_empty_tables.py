"""Test that every query handles empty input tables, as in a new deployment."""

import pytest

from reelrank.plans import find_queries
from tests.awkward_data import write_tables

# Reports that return one row per scope or model regardless of the input.
FIXED_ROW_COUNTS = {
    "profile_input_files": 2,
    "retrain_and_promote": 2,
    "tune_rank_and_lambda": 4,
}


@pytest.mark.parametrize("name", find_queries())
def test_query_handles_empty_tables(spark, name, tmp_path):
    assert len(
        find_queries()[name](spark, write_tables(tmp_path)).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
