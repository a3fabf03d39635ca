"""Check that task retries are idempotent, even if the failed attempt had already written files."""

import pytest

from reelrank.llm import queries
from tests.support import assert_same_table, losing_tasks

QUERIES = [
    queries.nearest_embeddings,
    queries.training_shards,
    queries.language_model_scores,
    queries.archive_round_trip,
    queries.packed_sequences,
    queries.document_languages,
]


@pytest.mark.parametrize("query", QUERIES)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, small_dir, query):
    expected = query(spark, small_dir).toArrow()
    with losing_tasks(spark):
        assert_same_table(query(spark, small_dir).toArrow(), expected)
