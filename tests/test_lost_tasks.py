"""Test that results are unchanged when a task fails partway through and is retried."""

import pytest

from reelrank.plans import programs
from tests.support import assert_same_vectors, losing_tasks, vectors_by_side


def test_task_retries_do_not_change_trained_model(spark, small_dir):
    expected = vectors_by_side(
        programs.train_and_save_model(spark, small_dir).toPandas()
    )
    with losing_tasks(spark):
        actual = vectors_by_side(
            programs.train_and_save_model(spark, small_dir).toPandas()
        )
    for actual_and_expected in zip(actual, expected):
        assert_same_vectors(*actual_and_expected)
