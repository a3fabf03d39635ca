"""Keyed permutation of an arbitrary integer range, computed without a lookup table or a sort."""

import hashlib
from dataclasses import dataclass

import numpy as np

from reelrank.llm.text import mix64

_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random bijection of ``range(size)``. Intended for shuffling; not cryptographically secure.

    The network permutes the smallest domain with an even bit width that holds ``size`` values. Out-of-range
    outputs are permuted again until they are in range (cycle walking), which takes under four steps on average.
    """

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Apply the permutation to each value."""
        return self._walk(values, self._round_keys())

    def backward(self, values: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each value."""
        return self._walk(values, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
