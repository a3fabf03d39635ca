"""Test connected components and k-cores against plain Python reference implementations."""

import pandas as pd

from reelrank.operators.ratings.graph import find_connected_components, find_k_core
from reelrank.plans.neighbourhood import rating_graph_components, well_supported_core
from tests import brute_force
from tests.support import read_valid_ratings, collect_sorted_rows


def create_pairs_df(spark, pairs):
    return spark.createDataFrame(pairs, "user_id bigint, movie_id bigint")


def expected_component_rows(pairs):
    return sorted(
        (*node, *component)
        for node, component in brute_force.connected_components(pairs).items()
    )


def test_connected_components_match_brute_force(spark, awkward_dir, any_limits):
    ratings = read_valid_ratings(awkward_dir)
    assert collect_sorted_rows(
        rating_graph_components(spark, awkward_dir)
    ) == expected_component_rows(zip(ratings.user_id, ratings.movie_id))


def test_connected_components_handle_long_chain_and_overlapping_user_and_movie_ids(
    spark,
):
    pairs = [(user, user + offset) for user in range(1000) for offset in (0, 1)] + [
        (2000, 3000),
        (3000, 2000),
    ]
    assert collect_sorted_rows(
        find_connected_components(create_pairs_df(spark, pairs))
    ) == expected_component_rows(pairs)


def test_k_core_matches_brute_force(spark, awkward_dir, any_limits):
    expected = brute_force.k_core(read_valid_ratings(awkward_dir), 10)
    assert expected
    assert collect_sorted_rows(well_supported_core(spark, awkward_dir)) == expected


def test_k_core_prunes_entire_dangling_chain(spark):
    cycle = [(user, movie) for user in (-1, -2) for movie in (0, -1)]
    chain = [(user, user + offset) for user in range(12) for offset in (0, 1)]
    pairs = cycle + cycle + chain

    expected = brute_force.k_core(
        pd.DataFrame(pairs, columns=["user_id", "movie_id"]), 2
    )
    assert len(expected) == 4
    assert (
        collect_sorted_rows(find_k_core(create_pairs_df(spark, pairs), 2)) == expected
    )
