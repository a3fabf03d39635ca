"""The per-task step of a top-k search: maximum inner product search within one submatrix."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.functions.numbers import COMPARISON_SCALE
from reelrank.operators.scale.arrays import exact_dot_products, to_list_array

# Scores computed per chunk; small enough to fit in the CPU cache.
_CELLS_PER_CHUNK = 1 << 17

# Upper bound on the difference between a matrix product and the exact score, relative to the vector norms.
_RELATIVE_ERROR = 1e-12

# The first pass scans this many candidates per top-k slot; each later pass multiplies that by the growth factor.
_INITIAL_CANDIDATES = 24
_GROWTH_FACTOR = 3

# Query-candidate pairs, as parallel arrays of row indices.
CellIndices = tuple[np.ndarray, np.ndarray]


class Matches(NamedTuple):
    """Parallel arrays of query row indices, candidate ids and scores."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def find_top_k_matches(
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
    rounded: bool,
    barred: CellIndices,
    min_scores: np.ndarray | float = -np.inf,
    slack: float = 0.0,
) -> Matches:
    """Return each query's exact top ``k`` candidates in ``merge_top_k`` order, excluding the ``barred`` pairs.

    A score is bounded by the product of the two norms, so candidates are scanned by descending norm, and
    the search expands only for queries whose k-th best score an unscanned candidate could still reach. Matches
    below a query's entry in ``min_scores`` may be omitted. With a nonzero ``slack``, a query stops early once its
    k-th best score is within that fraction of the upper bound for unscanned candidates.
    """
    norms = np.linalg.norm(candidates, axis=1)
    query_norms = np.linalg.norm(queries, axis=1)
    by_norm_desc = np.argsort(-norms)
    ids = ids[by_norm_desc]
    candidates = candidates[by_norm_desc]
    norms = norms[by_norm_desc]
    by_query = np.argsort(barred[0], kind="stable")
    barred = barred[0][by_query], np.argsort(by_norm_desc)[barred[1][by_query]]
    tolerance = query_norms * norms[0] * _RELATIVE_ERROR + (
        2 / COMPARISON_SCALE if rounded else 0
    )
    min_scores = np.broadcast_to(min_scores, len(queries))

    results = []
    is_pending = np.ones(len(queries), bool)
    # Nothing can be pruned until all candidates with approximately the largest norm have been scanned.
    n_scanned = max(
        _INITIAL_CANDIDATES * k, np.count_nonzero(np.isclose(norms, norms[0]))
    )
    while is_pending.any():
        for rows, estimates in _estimate_scores(
            queries, is_pending, candidates[:n_scanned], barred
        ):
            cutoff = (
                np.maximum(_kth_score_lower_bound(estimates, k), min_scores[rows])
                - tolerance[rows]
            )
            is_done = (
                (1 - slack) * query_norms[rows] * norms[n_scanned] < cutoff
                if n_scanned < len(ids)
                else slice(None)
            )
            done_rows = rows[is_done]
            shortlist = (
                estimates[is_done]
                >= np.maximum(cutoff[is_done], np.finfo(float).min)[:, None]
            )
            matches = _rescore_candidates(
                shortlist,
                queries[done_rows],
                ids[:n_scanned],
                candidates[:n_scanned],
                k,
                rounded,
            )
            results.append(matches._replace(rows=done_rows[matches.rows]))
            is_pending[done_rows] = False
        n_scanned *= _GROWTH_FACTOR
    rows, ids, scores = map(np.concatenate, zip(*results))
    by_row = np.argsort(rows, kind="stable")
    return Matches(rows[by_row], ids[by_row], scores[by_row])


def merge_top_k(partial_matches: list[Matches], k: int, rounded: bool) -> Matches:
    """Merge partial results into the top ``k`` matches per row, sorted by row, descending score and ascending id."""
    rows, ids, scores = map(np.concatenate, zip(*partial_matches))
    order = np.lexsort((ids, -sort_key(scores, rounded), rows))
    counts = np.bincount(rows)
    ranks = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    top_indices = order[ranks < k]
    return Matches(rows[top_indices], ids[top_indices], scores[top_indices])


def sort_key(scores: np.ndarray, rounded: bool) -> np.ndarray:
    """Return the scores or, if ``rounded``, a sort key that treats scores equal to nine decimals as ties."""
    return np.rint(scores * COMPARISON_SCALE) if rounded else scores


def matches_to_lists(
    query_ids: np.ndarray, matches: Matches, fields: dict
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the ids of queries that have matches and, for each, a list with one struct of ``fields`` per match."""
    counts = np.bincount(matches.rows, minlength=len(query_ids))
    return query_ids[counts > 0], to_list_array(
        pa.record_batch(fields).to_struct_array(), counts[counts > 0]
    )


def _estimate_scores(
    queries: np.ndarray,
    is_pending: np.ndarray,
    candidates: np.ndarray,
    barred: CellIndices,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of pending query rows with scores estimated by a fast matrix product; ``barred`` pairs are -inf."""
    pending_rows = np.flatnonzero(is_pending)
    in_scope = is_pending[barred[0]] & (barred[1] < len(candidates))
    excluded_rows = np.searchsorted(pending_rows, barred[0][in_scope])
    excluded_columns = barred[1][in_scope]
    chunk_size = max(1, _CELLS_PER_CHUNK // len(candidates))
    for start in range(0, len(pending_rows), chunk_size):
        rows = pending_rows[start : start + chunk_size]
        scores = queries[rows] @ candidates.T
        in_chunk = slice(*np.searchsorted(excluded_rows, (start, start + chunk_size)))
        scores[excluded_rows[in_chunk] - start, excluded_columns[in_chunk]] = -np.inf
        yield rows, scores


def _kth_score_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's k-th best score: the k-th largest of its column groups' maxima."""
    n_rows, n_columns = scores.shape
    if n_columns < k:
        return np.full(n_rows, -np.inf)
    n_groups = min(n_columns, max(32, 4 * k))
    maxima = (
        scores[:, : n_columns - n_columns % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    return np.partition(maxima, n_groups - k, axis=1)[:, n_groups - k]


def _rescore_candidates(
    shortlist: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
    rounded: bool,
) -> Matches:
    """Compute exact scores for the cells in the ``shortlist`` mask and keep each query's top ``k``."""
    if np.count_nonzero(shortlist) > len(queries) * max(4 * k, len(ids) // 16):
        # Many candidates tie at the cutoff (e.g. duplicate vectors). Only the lowest tied ids need to be sorted.
        by_id = np.argsort(ids)
        shortlist = shortlist[:, by_id]
        ids = ids[by_id]
        candidates = candidates[by_id]
        keys = np.where(
            shortlist,
            sort_key(exact_dot_products(queries[:, None], candidates), rounded),
            -np.inf,
        )
        kth_best = np.partition(keys, -k, axis=1)[:, -k, None]
        ties = keys == kth_best
        shortlist &= (keys > kth_best) | (ties & (np.cumsum(ties, axis=1) <= k))
    rows, columns = np.divmod(np.flatnonzero(shortlist), len(ids))
    return merge_top_k(
        [
            Matches(
                rows,
                ids[columns],
                exact_dot_products(queries[rows], candidates[columns]),
            )
        ],
        k,
        rounded,
    )
