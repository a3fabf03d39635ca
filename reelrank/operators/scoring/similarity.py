"""Movie-to-movie and user-to-user nearest neighbours by cosine similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    expr,
    flatten,
    sort_array,
    sqrt,
)

from reelrank.functions.vectors import squared_norm
from reelrank.operators.scale.arrays import ids_and_vectors
from reelrank.operators.scale.ranking import with_row_number
from reelrank.operators.scale.sizes import measure_tables, store, task_count
from reelrank.operators.scoring.best_matches import (
    matches_to_lists,
    find_top_k_matches,
    sort_key,
)
from reelrank.operators.scoring.top_k import explode_ranked_lists, top_movies

# Total bits in a Z-order key, and the maximum number of axes they are split across.
_CURVE_BITS = 60
_CURVE_AXES = 12

_RUNS_PER_TASK = 2000


def normalise_vectors(vectors: DataFrame) -> DataFrame:
    """Scale ``features`` to unit length. Zero vectors can't be normalised and are dropped."""
    with_norm = vectors.withColumn("length", sqrt(squared_norm("features"))).filter(
        "length > 0"
    )
    return with_norm.withColumn(
        "features", expr("transform(features, x -> x / length)")
    ).drop("length")


def similar_movies(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return each movie's exact ``k`` nearest neighbours: ``rank``, ``similar_movie_id``, ``similarity``."""
    # Cosine similarity is the dot product of unit vectors, so reuse top_movies with movies on both sides.
    (unit_vectors,) = measure_tables(normalise_vectors(movies))
    self_pairs = movies.selectExpr("id AS user_id", "id AS movie_id")
    neighbours = explode_ranked_lists(
        top_movies(unit_vectors, unit_vectors, k, skip=self_pairs, rounded=True)
    )
    return neighbours.selectExpr(
        "user_id AS movie_id",
        "rank",
        "movie_id AS similar_movie_id",
        "score AS similarity",
    )


def find_similar_users(
    users: DataFrame, k: int = 10, curves: int = 5, run_length: int = 512
) -> DataFrame:
    """Return each user's approximate ``k`` nearest neighbours: ``rank``, ``similar_user_id``, ``similarity``.

    Users are sorted along several randomly rotated Z-order curves, which mostly preserve locality. Each
    ordering is split into equal-length runs, and users are compared only within a run. This keeps the work
    per user constant and avoids skew, since duplicate vectors just span more runs.

    Cosine similarities are exact. At rank 5 the defaults give about 98% recall;
    higher-dimensional vectors need more ``curves``.
    """
    schema = "id bigint, features array<double>, curve int, place bigint"
    keyed = store(
        normalise_vectors(users).mapInArrow(
            partial(_compute_curve_keys, curves=curves), schema
        )
    )
    n_users = max(1, keyed.rows // curves)
    runs_per_curve = max(1, n_users // max(run_length, k + 1))
    numbered = with_row_number(keyed, "number", ["curve", "place", "id"])
    runs = numbered.selectExpr(
        "id", "features", f"int((number - 1) * {runs_per_curve} DIV {n_users}) AS run"
    )

    def search_run(run: pa.Table) -> pa.Table:
        return _nearest_neighbours_in_run(run, k)

    n_tasks = task_count(users.sparkSession, curves * runs_per_curve, 1, _RUNS_PER_TASK)
    schema = "user_id bigint, matches array<struct<order double, similar_user_id bigint, similarity double>>"
    candidates = (
        runs.repartitionById(n_tasks, "run")
        .groupBy("run")
        .applyInArrow(search_run, schema)
    )
    top_k = F.slice(sort_array(array_distinct(flatten(collect_list("matches")))), 1, k)
    return explode_ranked_lists(
        candidates.groupBy("user_id").agg(top_k.alias("matches"))
    ).drop("order")


def _compute_curve_keys(
    batches: Iterator[pa.RecordBatch], curves: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, unit_vectors = ids_and_vectors(batch)
        for curve in range(curves):
            with_curve = batch.select(["id", "features"]).append_column(
                "curve", np.full(len(batch), curve, np.int32)
            )
            yield with_curve.append_column(
                "place", _z_order_keys(unit_vectors, seed=curve)
            )


def _z_order_keys(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    """Randomly rotate and shift unit vectors, quantise them to a grid, and interleave the coordinate bits."""
    rng = np.random.default_rng(seed)
    n_axes = min(unit_vectors.shape[1], _CURVE_AXES)
    bits_per_axis = _CURVE_BITS // n_axes
    axes, _ = np.linalg.qr(rng.normal(size=(unit_vectors.shape[1], n_axes)))
    unit_cube_coords = (unit_vectors @ axes + 1) / 4 + rng.random(n_axes) / 2
    grid = (unit_cube_coords * 2**bits_per_axis).astype(np.int64)
    return sum(
        (((grid >> bit) & 1) << (bit * n_axes + np.arange(n_axes))).sum(axis=1)
        for bit in range(bits_per_axis)
    )


def _nearest_neighbours_in_run(run: pa.Table, k: int) -> pa.Table:
    """Find each user's nearest neighbours within a run. The leading ``order`` field is the sort key for merging."""
    ids, unit_vectors = ids_and_vectors(run)
    self_pairs = np.diag_indices(len(ids))
    top_k = find_top_k_matches(
        unit_vectors, ids, unit_vectors, k, rounded=True, barred=self_pairs
    )
    fields = {
        "order": -sort_key(top_k.scores, rounded=True),
        "similar_user_id": top_k.ids,
        "similarity": top_k.scores,
    }
    query_ids, matches = matches_to_lists(ids, top_k, fields)
    return pa.table({"user_id": query_ids, "matches": matches})
