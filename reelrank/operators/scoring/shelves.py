"""Top-k recommendation variants: per-genre, diversified and approximate."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from reelrank.model import FactorModel
from reelrank.operators.scale.arrays import column, exact_dot_products, column_to_numpy
from reelrank.operators.scale.sizes import store
from reelrank.operators.scoring.best_matches import sort_key
from reelrank.operators.scoring.top_k import explode_ranked_lists, top_movies

# Small enough for a chunk's candidate vectors to fit in the CPU cache.
_USERS_PER_CHUNK = 256


def top_movies_per_genre(
    model: FactorModel, genres: DataFrame, k: int = 3
) -> DataFrame:
    """Return each user's top ``k`` movies per ``genre``, given the ``genres`` of each ``movie_id``."""
    movie_genres = genres.select(
        col("movie_id").alias("id"), explode("genres").alias("genre")
    )
    movies_with_genre = store(model.movies.join(movie_genres, "id"))
    return explode_ranked_lists(
        top_movies(model.users, movies_with_genre, k, shelf="genre")
    )


def mmr_top_movies(
    model: FactorModel, k: int = 10, n_candidates: int = 50
) -> DataFrame:
    """Select ``k`` diverse movies per user by maximal marginal relevance (MMR).

    From the user's top ``n_candidates``, each step selects the movie that maximises its score minus its
    highest cosine similarity to an already selected movie. The returned ``score`` excludes that penalty.
    """

    def rerank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _USERS_PER_CHUNK):
                yield _select_by_mmr(batch.slice(start, _USERS_PER_CHUNK), k)

    candidate_lists = top_movies(
        model.users, model.movies, n_candidates, with_features=True
    )
    return candidate_lists.mapInArrow(
        rerank_batches, "user_id bigint, rank int, movie_id bigint, score double"
    )


def approx_top_movies(
    model: FactorModel, k: int = 10, slack: float = 0.15
) -> DataFrame:
    """Return each user's approximate top ``k`` movies with exact scores, pruning unlikely candidates.

    Movies are scanned by descending vector norm. A user's search stops once their k-th score is within ``slack``
    of the upper bound for the remaining movies. Each user's result is independent of other users.
    """
    return explode_ranked_lists(top_movies(model.users, model.movies, k, slack=slack))


def _select_by_mmr(candidate_lists: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Run vectorised MMR selection for a batch of users. All candidate lists must have the same length."""
    matches = column(candidate_lists, "matches").flatten()
    n_users = candidate_lists.num_rows
    # Sort by movie id so that argmax breaks ties by lowest id.
    id_order = np.argsort(
        matches.field("movie_id").to_numpy().reshape(n_users, -1), axis=1
    )
    id_order += np.arange(n_users)[:, None] * id_order.shape[1]
    movie_ids, scores = (
        matches.field(name).to_numpy()[id_order] for name in ("movie_id", "score")
    )
    vectors = (
        matches.field("features")
        .flatten()
        .to_numpy()
        .reshape(len(matches), -1)[id_order]
    )
    norms = np.sqrt(exact_dot_products(vectors, vectors))
    unit_vectors = vectors / np.where(norms > 0, norms, 1)[..., None]

    user_indices = np.arange(n_users)
    selections = []
    remaining_scores = scores.copy()
    penalty = 0.0
    for _ in range(min(k, scores.shape[1])):
        best_indices = np.argmax(
            sort_key(remaining_scores - penalty, rounded=True), axis=1
        )
        similarities = exact_dot_products(
            unit_vectors, unit_vectors[user_indices, best_indices][:, None]
        )
        penalty = np.maximum(penalty, similarities) if selections else similarities
        remaining_scores[user_indices, best_indices] = -np.inf
        selections.append(best_indices)
    selected_indices = user_indices[:, None], np.column_stack(selections)
    return pa.record_batch(
        {
            "user_id": np.repeat(
                column_to_numpy(candidate_lists, "user_id"), len(selections)
            ),
            "rank": np.tile(np.arange(1, len(selections) + 1, dtype=np.int32), n_users),
            "movie_id": movie_ids[selected_indices].ravel(),
            "score": scores[selected_indices].ravel(),
        }
    )
