"""Check that vector search has high recall and exact scores while scanning much less data than brute force."""

import numpy as np
import pytest

from reelrank.llm import queries
from reelrank.llm.dimension_scan import Scan, VectorSet, compute_critical_values
from reelrank.llm.vector_index import Rotation, build_index, select_valid_vectors
from reelrank.llm.vector_search import SearchConfig, nearest_neighbours
from tests.llm.support import rng, read_sample_table, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "key long, values array<double>")
    return select_valid_vectors(with_conflicting_columns(df), "key", "values")


def recall(results, vectors, query_ids, k):
    """Assert that each top-k list is complete, sorted and correctly scored, then return the mean recall@k."""
    assert sorted(set(results.query_id)) == list(query_ids)
    hits = 0
    for query_id, neighbours in results.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert list(neighbours["rank"]) == list(range(1, k + 1))
        assert list(neighbours.score) == pytest.approx(
            list(scores[neighbours.id]), abs=1e-12
        )
        assert list(zip(-neighbours.score, neighbours.id)) == sorted(
            set(zip(-neighbours.score, neighbours.id))
        )
        hits += len(set(neighbours.id) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / k / len(query_ids)


def test_false_rejection_rate_matches_significance_level():
    squares = rng().normal(size=(100_000, 33)) ** 2
    cumulative_fractions = squares.cumsum(axis=1) / squares.sum(axis=1, keepdims=True)

    critical_values = compute_critical_values([1, 16, 32, 33], 33, significance=0.01)

    assert list(
        (cumulative_fractions[:, [0, 15, 31]] > critical_values[:3]).mean(axis=0)
    ) == pytest.approx([0.01] * 3, abs=0.002)
    assert critical_values[3] == 1


def test_scan_prunes_most_candidates_after_first_block():
    generator = rng()
    vectors = generator.normal(size=(40, 64))[
        np.arange(4000) % 40
    ] + 0.3 * generator.normal(size=(4000, 64))
    norms, directions = Rotation(
        np.linalg.qr(generator.normal(size=(64, 64))).Q, 16
    ).polar(vectors)
    vector_set = VectorSet(np.arange(4000), vectors, norms, np.hsplit(directions, 4))
    scan = Scan(
        vector_set,
        np.full(4000, -np.inf),
        compute_critical_values([16, 32, 48, 64], 64, 0.002),
        k=5,
    )

    scan.visit(np.arange(50), vector_set, np.arange(4000))

    scores = vectors[:50] @ vectors.T - 1e9 * np.eye(50, 4000)
    assert (scan.ids[:50] == np.argsort(-scores)[:, :5]).mean() > 0.97
    assert scan.blocks_read < 0.35 * (50 * 4000 * 4)


def test_recall_on_sample_embeddings(spark, medium_dir):
    neighbours_df = queries.nearest_embeddings(spark, medium_dir)

    assert (
        neighbours_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    vectors = np.stack(
        read_sample_table(medium_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    results = neighbours_df.withColumnRenamed("vec_id", "id").toPandas()
    assert recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.9


def test_recall_with_varying_norms_and_duplicate_vectors_across_tasks(spark):
    generator = rng()
    vectors = generator.normal(size=(1500, 21)) * generator.lognormal(
        sigma=0.5, size=(1500, 1)
    )
    vectors[::3] = 3 * vectors[0]
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    config = SearchConfig(k=10, shard_rows=200, task_queries=60)

    neighbours_df = nearest_neighbours(
        build_index(vectors_df, block_dims=8), vectors_df.where("id % 10 = 0"), config
    )

    assert recall(neighbours_df.toPandas(), vectors, range(0, 1500, 10), 10) >= 0.9


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [(1, [1.0, 2.0]), (3, [-1.0]), (2, [-1.0, 0.0])]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )

    assert collect_sorted_rows(
        nearest_neighbours(
            build_index(vectors_df), vectors_df.union(vectors_df).where("id != 2")
        )
    ) == [
        (1, 1, 2, -1.0),
        (1, 2, 3, -1.0),
        (3, 1, 2, 1.0),
        (3, 2, 1, -1.0),
    ]


def test_single_vector_has_no_neighbours(spark):
    vectors_df = make_vectors_df(spark, [(0, [1.0])])
    assert (
        collect_sorted_rows(nearest_neighbours(build_index(vectors_df), vectors_df))
        == []
    )
