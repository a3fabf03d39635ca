"""Rating prediction for given user-movie pairs and for all unrated cells of the rating matrix."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, concat, isnotnull, lit, when

from reelrank.functions.vectors import dot
from reelrank.model import SIDES, FactorModel
from reelrank.operators.parsing.status import OK, require_status
from reelrank.operators.scale.arrays import exact_dot_products, ids_and_vectors
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.sizes import Table, measure_tables
from reelrank.operators.scale.sweep import excluded_cell_indices, apply_kernel

CELL_SCHEMA = "user_id bigint, movie_id bigint, score double"

_CELLS_PER_BATCH = 200_000
_CELLS_PER_TASK = 25_000_000


def with_factor_vectors(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add each pair's ``user_vector`` and ``movie_vector``, null for ids missing from the model."""
    for side, vectors in zip(SIDES, measure_tables(model.users, model.movies)):
        join_key = f"{side}_id"
        pairs = lookup_join(
            pairs,
            vectors.renamed(id=join_key, features=f"{side}_vector"),
            join_key,
            "left",
        )
    return pairs


def with_score(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``knows_user``, ``knows_movie`` and the ``score``, which is null unless both are true."""
    known_flags = {f"knows_{side}": isnotnull(f"{side}_vector") for side in SIDES}
    scored = with_factor_vectors(pairs, model).withColumns(
        {**known_flags, "score": dot("user_vector", "movie_vector", model.rank)}
    )
    return scored.drop("user_vector", "movie_vector")


def with_scores_per_model(pairs: DataFrame, models: Sequence[FactorModel]) -> DataFrame:
    """Return one row per pair and model containing both its ids, with the model index (``place``) and ``score``.

    The pairs are joined only once per side, regardless of the number of models.
    """
    max_rank = max(model.rank for model in models)

    def union_factors(side: str) -> DataFrame:
        tables = (
            model.side(side).select(
                col("id").alias(f"{side}_id"),
                lit(model_index).alias("place"),
                concat("features", array_repeat(lit(0.0), max_rank - model.rank)).alias(
                    f"{side}_vector"
                ),
            )
            for model_index, model in enumerate(models)
        )
        return reduce(DataFrame.union, tables)

    users, movies = measure_tables(*map(union_factors, SIDES))
    joined = lookup_join(
        lookup_join(pairs, users, "user_id"), movies, ["movie_id", "place"]
    )
    return joined.select(
        *pairs.columns,
        "place",
        dot("user_vector", "movie_vector", max_rank).alias("score"),
    )


def predict(pairs: DataFrame, model: FactorModel, strict: bool = False) -> DataFrame:
    """Add ``status`` (``unknown_user``, ``unknown_movie`` or ``ok``) and ``score`` to every pair."""
    status = when(~col("knows_user"), "unknown_user").when(
        ~col("knows_movie"), "unknown_movie"
    )
    predictions = with_score(pairs, model).select(
        *pairs.columns, status.otherwise(OK).alias("status"), "score"
    )
    if strict:
        require_status(predictions, "pair")
    return predictions


def score_unrated_cells(
    users: Table, movies: Table, rated_pairs: DataFrame
) -> DataFrame:
    """Score every user-movie pair that is not in ``rated_pairs``.

    The result has up to users times movies rows and is streamed from the tasks without a shuffle.
    """
    return apply_kernel(
        users, movies, _score_unrated_kernel, CELL_SCHEMA, rated_pairs, _CELLS_PER_TASK
    ).rows


def _score_unrated_kernel(
    users: Iterator[pa.RecordBatch], movies: pa.Table
) -> Iterator[pa.RecordBatch]:
    movie_ids, movie_vectors = ids_and_vectors(movies)
    chunk_size = max(1, _CELLS_PER_BATCH // len(movie_ids))
    for batch in users:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            user_ids, user_vectors = ids_and_vectors(chunk)
            is_unrated = np.ones((len(user_ids), len(movie_ids)), bool)
            is_unrated[excluded_cell_indices(chunk, movie_ids)] = False
            yield pa.record_batch(
                {
                    "user_id": np.repeat(user_ids, is_unrated.sum(axis=1)),
                    "movie_id": np.broadcast_to(movie_ids, is_unrated.shape)[
                        is_unrated
                    ],
                    "score": exact_dot_products(user_vectors[:, None], movie_vectors)[
                        is_unrated
                    ],
                }
            )
