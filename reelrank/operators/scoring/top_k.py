"""Exact top-k search by dot product: movies per user and users per movie.

Users and movies are tables of ``id`` and ``features``. Results have one row per list, with ``matches``
holding the other side's ids and scores, ordered by descending score and then ascending id. Users or movies
without candidates are omitted. ``skip`` lists the ``user_id`` and ``movie_id`` pairs to exclude,
and ``rounded`` compares scores at nine decimal places.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    posexplode,
    sort_array,
    struct,
)

from reelrank.functions.numbers import score_sort_key
from reelrank.model import USER, FactorModel
from reelrank.operators.scale.arrays import (
    ids_and_vectors,
    matrix_to_list_array,
    column_to_numpy,
)
from reelrank.operators.scale.ranking import top_per_group
from reelrank.operators.scale.sizes import Table
from reelrank.operators.scale.sweep import excluded_cell_indices, apply_kernel
from reelrank.operators.scoring.best_matches import (
    matches_to_lists,
    find_top_k_matches,
    merge_top_k,
)


def top_movies(
    users: Table,
    movies: Table,
    k: int = 10,
    skip: DataFrame | None = None,
    rounded: bool = False,
    shelf: str | None = None,
    with_features: bool = False,
    slack: float = 0.0,
) -> DataFrame:
    """Return each user's top ``k`` movies: ``user_id`` and ``matches`` of ``movie_id`` and ``score``.

    ``shelf`` names an int column of ``movies`` to group by; each user then gets one list per group.
    ``with_features`` adds the movie's ``features`` to every match. A nonzero ``slack`` makes the search approximate:
    it is the relative tolerance by which the last returned score may fall below that of an omitted movie.
    """
    _require_positive(k)
    group_keys = ["user_id", shelf] if shelf else ["user_id"]
    fields = "movie_id bigint, score double" + (
        ", features array<double>" if with_features else ""
    )
    schema = f"user_id bigint, {f'{shelf} int, ' if shelf else ''}matches array<struct<{fields}>>"
    kernel = partial(
        _top_movies_kernel,
        k=k,
        rounded=rounded,
        shelf=shelf,
        with_features=with_features,
        slack=slack,
    )
    top_k_lists, are_final = apply_kernel(users, movies, kernel, schema, skip)
    return (
        top_k_lists
        if are_final
        else _merge(top_k_lists, group_keys, "movie_id", k, rounded)
    )


def top_movie_ids(
    users: Table, movies: Table, k: int = 10, rounded: bool = False
) -> DataFrame:
    """Return each user's top ``k`` movies without scores: ``user_id`` and ``movie_ids``."""
    return top_movies(users, movies, k, rounded=rounded).selectExpr(
        "user_id", "matches.movie_id AS movie_ids"
    )


def top_users(
    users: Table,
    movies: Table,
    k: int = 10,
    skip: DataFrame | None = None,
    rounded: bool = False,
) -> DataFrame:
    """Return each movie's top ``k`` users: ``movie_id`` and ``matches`` of ``user_id`` and ``score``."""
    _require_positive(k)
    schema = "movie_id bigint, matches array<struct<user_id bigint, score double>>"
    kernel = partial(_top_users_kernel, k=k, rounded=rounded)
    return _merge(
        apply_kernel(users, movies, kernel, schema, skip).rows,
        ["movie_id"],
        "user_id",
        k,
        rounded,
    )


def top_matches(
    model: FactorModel, side: str, query_ids: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` matches for the users or movies whose ``id`` is in both ``query_ids`` and the model."""
    queries = model.side(side).join(query_ids.select("id").distinct(), "id", "semi")
    return (
        top_movies(queries, model.movies, k)
        if side == USER
        else top_users(model.users, queries, k)
    )


def explode_ranked_lists(ranked_lists: DataFrame) -> DataFrame:
    """Explode ``matches`` into one row per match, with the other columns, a 1-based ``rank`` and the match's fields."""
    other_columns = ranked_lists.drop("matches").columns
    matches = ranked_lists.select(
        *other_columns, posexplode("matches").alias("place", "match")
    )
    return matches.select(*other_columns, (col("place") + 1).alias("rank"), "match.*")


def _top_movies_kernel(
    users: Iterator[pa.RecordBatch],
    movies: pa.Table,
    k: int,
    rounded: bool,
    shelf: str | None = None,
    with_features: bool = False,
    slack: float = 0.0,
) -> Iterator[pa.RecordBatch]:
    """Yield each user's top ``k`` among the given movies."""
    labels = (
        column_to_numpy(movies, shelf) if shelf else np.zeros(movies.num_rows, np.int32)
    )
    movies_by_label = {
        label: ids_and_vectors(movies.filter(labels == label))
        for label in np.unique(labels)
    }
    for batch in users:
        user_ids, user_vectors = ids_and_vectors(batch)
        for label, (movie_ids, movie_vectors) in movies_by_label.items():
            excluded = excluded_cell_indices(batch, movie_ids)
            top_k = find_top_k_matches(
                user_vectors,
                movie_ids,
                movie_vectors,
                k,
                rounded,
                excluded,
                slack=slack,
            )
            fields = {"movie_id": top_k.ids, "score": top_k.scores}
            if with_features:
                fields["features"] = matrix_to_list_array(
                    movie_vectors[np.searchsorted(movie_ids, top_k.ids)]
                )
            query_ids, matches = matches_to_lists(user_ids, top_k, fields)
            label_column = {shelf: np.full(len(query_ids), label)} if shelf else {}
            yield pa.record_batch(
                {"user_id": query_ids, **label_column, "matches": matches}
            )


def _top_users_kernel(
    users: Iterator[pa.RecordBatch], movies: pa.Table, k: int, rounded: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each movie's top ``k`` among one task's users, merging results across batches."""
    movie_ids, movie_vectors = ids_and_vectors(movies)
    top_k = None
    thresholds = np.full(len(movie_ids), -np.inf)
    for batch in users:
        excluded = excluded_cell_indices(batch, movie_ids)[::-1]
        batch_top_k = find_top_k_matches(
            movie_vectors, *ids_and_vectors(batch), k, rounded, excluded, thresholds
        )
        top_k = merge_top_k([top_k, batch_top_k], k, rounded) if top_k else batch_top_k
        counts = np.bincount(top_k.rows, minlength=len(movie_ids))
        thresholds[counts == k] = top_k.scores[np.cumsum(counts)[counts == k] - 1]
    if top_k:
        query_ids, matches = matches_to_lists(
            movie_ids, top_k, {"user_id": top_k.ids, "score": top_k.scores}
        )
        yield pa.record_batch({"movie_id": query_ids, "matches": matches})


def _merge(
    partial_lists: DataFrame,
    group_keys: Sequence[str],
    id_field: str,
    k: int,
    rounded: bool,
) -> DataFrame:
    """Merge the partial lists from multiple tasks into one top-k list per group."""
    score = score_sort_key("match.score") if rounded else col("match.score")
    matches = partial_lists.select(*group_keys, explode("matches").alias("match"))
    top_k = top_per_group(matches, group_keys, [score.desc(), f"match.{id_field}"], k)
    sorted_matches = sort_array(collect_list(struct("rank", "match")))
    return top_k.groupBy(*group_keys).agg(sorted_matches["match"].alias("matches"))


def _require_positive(k: int) -> None:
    if k < 1:
        raise ValueError(f"a list needs at least one place, not {k}")
