"""Compute shingle sets and min-max hash signatures for texts (Ji et al., 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity,
and the same holds for the maximum. Keeping both gives two unbiased samples per permutation. Because they are
drawn without replacement, their mean has lower variance than that of two minima.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from reelrank.llm.text import (
    SMALL_SLICE_BYTES,
    Kernel,
    as_bytes,
    mix64,
    run_bounds,
    split_words,
    make_struct_array,
    apply_text_kernel,
)
from reelrank.operators.scale.arrays import to_list_array

# Number of shingles permuted per batch, small enough to fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hashing with configurable shingling and locality-sensitive hashing (LSH) bands.

    Each band holds the minimum and maximum of ``band_permutations`` permutations. With the defaults, the probability
    that two texts share no band is about 1 in 7,000 at similarity 0.8, and 1 in 4 million at 0.85.
    """

    shingle_words: int = 5
    bands: int = 48
    band_permutations: int = 4
    seed: int = 0

    def shingles(self, text: Column | str) -> Column:
        """Return the sorted 64-bit hashes of the full text's distinct shingles, after ASCII lowercasing.

        A text shorter than ``shingle_words`` words yields one shingle. A null text or one with no words yields none.
        """

        def kernel(texts: pa.Array) -> pa.Array:
            shingle_sets = self.shingle_sets(texts)
            return to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                np.array([*map(len, shingle_sets)]),
            )

        return apply_text_kernel(
            text, lambda: kernel, "array<bigint>", SMALL_SLICE_BYTES
        )

    def sketch(self, text: Column | str) -> Column:
        """Return a struct with the shingle set's ``size``, 128-bit ``digest`` and LSH ``buckets`` (one per band)."""
        sketch_type = "struct<size: bigint, digest: binary, buckets: array<bigint>>"
        return apply_text_kernel(text, self._sketcher, sketch_type, SMALL_SLICE_BYTES)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Compute ``shingles`` for a batch of texts on an executor."""
        words = split_words(pc.ascii_lower(texts))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(words.distinct)), np.uint64
        ).take(words.codes)
        # Zero-pad each text so that shingles never cross into the next text and short texts get one full shingle.
        bounds = run_bounds(words.counts)
        pad_width = self.shingle_words - 1
        hashes = np.insert(hashes, np.repeat(bounds[1:], pad_width), 0)
        shingles = np.zeros(len(hashes) - pad_width, np.uint64)
        for offset in range(self.shingle_words):
            shingles = mix64(shingles + hashes[offset : offset + len(shingles)])
        starts = bounds[:-1] + pad_width * np.arange(len(texts))
        counts = np.maximum(words.counts - pad_width, words.counts > 0)
        return [
            _deduplicate_sorted(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the minimum and maximum for each set and permutation. Permutations are affine maps of 32-bit hashes."""
        n_permutations = self.bands * self.band_permutations
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, n_permutations, 1), dtype=np.uint32
        )
        multipliers |= 1
        signatures = np.full(
            (len(shingle_sets), n_permutations, 2),
            [np.iinfo(np.uint32).max, 0],
            np.uint32,
        )
        for shingles, (min_hashes, max_hashes) in zip(
            shingle_sets, signatures.transpose(0, 2, 1)
        ):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                permuted += offsets
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
                np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return signatures

    def _sketcher(self) -> Kernel:
        def kernel(texts: pa.Array) -> pa.Array:
            shingle_sets = self.shingle_sets(texts)
            buckets = np.arange(self.bands, dtype=np.uint64) << 32
            for values in (
                self.signatures(shingle_sets)
                .reshape(len(shingle_sets), self.bands, -1)
                .transpose(2, 0, 1)
            ):
                buckets = mix64(buckets + values)
            return make_struct_array(
                size=np.array([*map(len, shingle_sets)]),
                digest=pa.array(
                    [*map(xxhash.xxh3_128_digest, shingle_sets)], pa.binary()
                ),
                buckets=to_list_array(
                    buckets.view(np.int64).ravel(),
                    np.full(len(shingle_sets), self.bands),
                ),
            )

        return kernel


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))
