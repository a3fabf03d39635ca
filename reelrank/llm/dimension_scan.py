"""Blockwise scan of vector lists with early candidate pruning (based on Gao and Long, 2023).

To beat a query's k-th best inner product, a candidate's unit vector must lie within some radius of the query's.
Under a random rotation, the fraction of a squared distance contributed by the first d of D dimensions follows a
Beta(d/2, (D-d)/2) distribution. After each block, the hypothesis that the candidate lies within the radius is
tested against this distribution. If it is rejected, the candidate's remaining blocks are skipped.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelrank.llm.text import run_positions
from reelrank.operators.scale.arrays import exact_dot_products

_TILE_QUERIES = 128
_TILE_CANDIDATES = 256

# Upper bound on the float32 rounding error of a squared distance between unit vectors.
_TOLERANCE = 1e-4

_SENTINEL_ID = np.iinfo(np.int64).max


class VectorSet(NamedTuple):
    """Queries or candidates: their ids, original vectors, norms, and rotated unit vectors split into blocks."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    blocks: list[np.ndarray]


def compute_critical_values(
    block_ends: Iterable[int], dims: int, significance: float
) -> list[float]:
    """Return, for each block end, the squared-distance fraction that is exceeded with probability ``significance``."""
    angles = (np.arange(20_000) + 0.5) * (np.pi / 2 / 20_000)
    critical_values = []
    for end in block_ends:
        # The fraction is the squared sine of an angle whose density has no singularities, so summing gives the CDF.
        log_density = (end - 1) * np.log(np.sin(angles)) + (dims - end - 1) * np.log(
            np.cos(angles)
        )
        cdf = np.cumsum(np.exp(log_density - log_density.max()))
        angle = angles[np.searchsorted(cdf, (1 - significance) * cdf[-1])]
        critical_values.append(float(np.sin(angle) ** 2) if end < dims else 1.0)
    return critical_values


@dataclass
class Scan:
    """Tracks the running top-k candidates for a set of queries. ``floors`` holds each query's score threshold."""

    queries: VectorSet
    floors: np.ndarray
    shares: list[float]
    k: int

    def __post_init__(self):
        self.scores = np.full((len(self.floors), self.k), -np.inf)
        self.ids = np.full(self.scores.shape, _SENTINEL_ID)
        self.blocks_read = 0

    @property
    def found(self) -> np.ndarray:
        """Boolean mask of the populated entries in ``scores`` and ``ids``."""
        return (self.ids != _SENTINEL_ID) | (self.scores > -np.inf)

    def visit(
        self, query_rows: np.ndarray, candidates: VectorSet, candidate_rows: np.ndarray
    ) -> None:
        """Scan one inverted list, given by ``candidate_rows``, and update the top-k of the queries that probe it."""
        for candidate_start in range(0, len(candidate_rows), _TILE_CANDIDATES):
            candidate_tile = candidate_rows[
                candidate_start : candidate_start + _TILE_CANDIDATES
            ]
            for query_start in range(0, len(query_rows), _TILE_QUERIES):
                query_idx, candidate_idx = self._survivors(
                    query_rows[query_start:][:_TILE_QUERIES], candidates, candidate_tile
                )
                scores = exact_dot_products(
                    self.queries.vectors[query_idx], candidates.vectors[candidate_idx]
                )
                is_eligible = (scores >= self.floors[query_idx]) & (
                    self.queries.ids[query_idx] != candidates.ids[candidate_idx]
                )
                self._admit(
                    query_idx[is_eligible],
                    candidates.ids[candidate_idx[is_eligible]],
                    scores[is_eligible],
                )

    def _survivors(
        self, query_rows: np.ndarray, candidates: VectorSet, candidate_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        min_cosines = (self.floors[query_rows] / self.queries.lengths[query_rows])[
            :, None
        ] / candidates.lengths[candidate_rows]
        sq_radii = (
            (2 - 2 * np.clip(min_cosines, -1e6, 2) + _TOLERANCE)
            .astype(np.float32)
            .ravel()
        )
        # Every pair needs the first block, so compute its distances with a matrix product.
        q_block = self.queries.blocks[0][query_rows]
        c_block = candidates.blocks[0][candidate_rows]
        sq_dists = (
            (q_block * q_block).sum(axis=1)[:, None]
            + (c_block * c_block).sum(axis=1)
            - 2 * q_block @ c_block.T
        ).ravel()
        self.blocks_read += len(sq_dists)
        active = np.flatnonzero(sq_dists <= self.shares[0] * sq_radii)
        query_idx = query_rows[active // len(candidate_rows)]
        candidate_idx = candidate_rows[active % len(candidate_rows)]
        for q_block, c_block, critical_value in zip(
            self.queries.blocks[1:], candidates.blocks[1:], self.shares[1:]
        ):
            diffs = q_block.take(query_idx, axis=0) - c_block.take(
                candidate_idx, axis=0
            )
            sq_dists = sq_dists[active] + np.einsum("ij,ij->i", diffs, diffs)
            sq_radii = sq_radii[active]
            self.blocks_read += len(sq_dists)
            active = np.flatnonzero(sq_dists <= critical_value * sq_radii)
            query_idx = query_idx[active]
            candidate_idx = candidate_idx[active]
        return query_idx, candidate_idx

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        query_rows, counts = np.unique(query_idx, return_counts=True)
        ids = np.append(ids, self.ids[query_rows])
        scores = np.append(scores, self.scores[query_rows])
        order = np.lexsort(
            (ids, -scores, np.append(query_idx, np.repeat(query_rows, self.k)))
        )
        top_k = order[run_positions(counts + self.k) < self.k].reshape(-1, self.k)
        self.ids[query_rows], self.scores[query_rows] = ids[top_k], scores[top_k]
        self.floors[query_rows] = np.maximum(
            self.floors[query_rows], self.scores[query_rows, -1]
        )
