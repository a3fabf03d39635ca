"""Spark vector arithmetic matches plain Python bit for bit, for both short and long vectors."""

import numpy as np
import pytest

from reelrank.functions.vectors import (
    dot,
    vector_literal,
    squared_distance,
    multiply_by_matrix,
)
from tests import brute_force
from tests.support import collect_sorted_rows, make_factors_df


@pytest.mark.parametrize("rank", [1, 5, 40])
def test_products_and_distances_match_python(spark, rank):
    left, right = np.random.default_rng(rank).normal(0, 1e-3, (2, rank))

    actual_df = make_factors_df(spark, {1: left}).select(
        dot("features", vector_literal(right), rank),
        squared_distance("features", vector_literal(right), rank),
        multiply_by_matrix("features", [right, -right]),
    )

    dot_product = brute_force.dot(left, right)
    diff = left - right
    assert collect_sorted_rows(actual_df) == [
        (dot_product, brute_force.dot(diff, diff), [dot_product, -dot_product])
    ]
