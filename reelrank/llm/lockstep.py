"""Vectorize a recurrence across many sequences, so that each time step is a single array operation."""

from itertools import pairwise

import numpy as np

from reelrank.llm.text import run_bounds, run_positions


class TimeMajorLayout:
    """Time-major ordering of variable-length sequences: all first elements, then all second elements, and so on.

    ``steps`` holds one slice per time step. Within each slice, sequences are sorted by descending length, so those
    that continue to the next step always form a prefix of the current one.
    """

    def __init__(self, lengths: np.ndarray):
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        bounds = run_bounds(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
        self.steps = [slice(start, stop) for start, stop in pairwise(bounds.tolist())]
        self._places = bounds[run_positions(lengths)] + np.repeat(length_ranks, lengths)

    def by_step(self, values: np.ndarray) -> np.ndarray:
        """Reorder values from sequence-major to time-major order."""
        ordered = np.empty_like(values)
        ordered[self._places] = values
        return ordered

    def by_sequence(self, values: np.ndarray) -> np.ndarray:
        """Restore sequence-major order. This is the inverse of ``by_step``."""
        return values.take(self._places)
