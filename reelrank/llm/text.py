"""Vectorized helpers for processing batches of text as numpy arrays on executors.

A word is a run of characters other than the space and U+0009 to U+000D. Natural text repeats its words,
so each batch is dictionary-encoded into its distinct words and one code per occurrence. Expensive operations
then run once per distinct word.
"""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from reelrank.llm.task_memory import release_memory_after

Kernel = Callable[[pa.Array], pa.Array]

# Target input size per kernel call. A kernel's intermediate arrays are tens of times larger.
SLICE_BYTES = 4 << 20

# For kernels that gain little from larger slices.
SMALL_SLICE_BYTES = 1 << 20

# UTF-8 byte classes. _MAYBE_SPACE is ambiguous: the last byte of a Unicode whitespace character can also end a letter.
_SPACE, _MAYBE_SPACE, _LETTER, _MARK, _OTHER = range(5)
_BYTE_KINDS = np.full(256, _OTHER, np.uint8)
_BYTE_KINDS[
    [
        chr(codepoint).encode()[-1]
        for codepoint in range(0x3001)
        if chr(codepoint).isspace()
    ]
] = _MAYBE_SPACE
_BYTE_KINDS[list(string.whitespace.encode())] = _SPACE
_BYTE_KINDS[list(string.ascii_letters.encode())] = _LETTER
# Punctuation that tokenizers split from letters and that doesn't occur in their special tokens.
_BYTE_KINDS[list(b'!"#$%&()*+,.:;=?@')] = _MARK

# A byte at or above this value is never followed by the last byte of a whitespace character.
_MIN_LETTER_LEAD_BYTE = 0xC3


class Words(NamedTuple):
    """Dictionary-encoded text segments: ``codes`` index ``distinct``, and ``counts`` is the number of codes per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum over the words of each text, given one value per distinct word."""
        return run_sums(word_values.take(self.codes), self.counts)


def apply_text_kernel(
    text: Column | str,
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to a text column, treating nulls as empty strings."""
    return apply_kernel(sanitize_text(text), kernel_factory, result_type, slice_bytes)


def apply_kernel(
    values: Column,
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel, created once per task, to a non-null string or binary column in size-bounded slices."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            yield apply_in_slices(kernel, batch, slice_bytes)

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(process_batches(batches))

    return arrow_udf(run_kernel, result_type)(values)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_slices(
    values: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield row indices and values in slices of about ``slice_bytes``, grouping values of similar length."""
    sizes = pc.binary_length(values).to_numpy()
    sorted_rows = np.argsort(-sizes, kind="stable")
    slice_ids = run_bounds(sizes[sorted_rows])[:-1] // slice_bytes
    for slice_rows in np.split(sorted_rows, np.flatnonzero(np.diff(slice_ids)) + 1):
        yield slice_rows, values.take(slice_rows)


def apply_in_slices(
    kernel: Kernel, values: pa.Array, slice_bytes: int = SLICE_BYTES
) -> pa.Array:
    """Apply a kernel slice by slice and return one result per value, in input order."""
    row_indices, results = zip(
        *(
            (rows, kernel(slice_values))
            for rows, slice_values in iter_slices(values, slice_bytes)
        )
    )
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(row_indices)))


def split_words(texts: pa.Array) -> Words:
    """Split each text into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return dictionary_encode_lists(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def dictionary_encode_lists(lists: pa.Array) -> Words:
    """Dictionary-encode lists of strings, treating null lists as empty."""
    encoded = lists.flatten().dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lists.value_lengths().fill_null(0).to_numpy(),
    )


def split_chunks(texts: pa.Array) -> Words:
    """Split each text into byte chunks at word ends and where punctuation follows a letter.

    The split is lossless: whitespace stays attached to the following word, as it does in a tokenizer.
    """
    data, text_offsets = to_raw_bytes(texts)
    kinds = _classify_bytes(data)
    prev_kinds, next_kinds = kinds[:-1], kinds[1:]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = ((next_kinds == _SPACE) & (prev_kinds > _MAYBE_SPACE)) | (
        (next_kinds == _MARK) & (prev_kinds == _LETTER)
    )
    is_start[2:-1] |= (kinds[2:] == _SPACE) & (data[:-2] >= _MIN_LETTER_LEAD_BYTE)
    is_start[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_start)
    encoded = from_raw_bytes(data, chunk_offsets).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(chunk_offsets, text_offsets)),
    )


def word_start_offsets(texts: pa.Array) -> np.ndarray:
    """Return the character offset of every word within its text."""
    data, text_offsets = to_raw_bytes(texts)
    is_space = _classify_bytes(data) == _SPACE
    follows_separator = np.concatenate(([True], is_space))
    follows_separator[text_offsets] = True
    starts = np.flatnonzero(follows_separator[:-1] & ~is_space)
    continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
    word_counts = np.diff(np.searchsorted(starts, text_offsets))
    starts, text_offsets = (
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in (starts, text_offsets)
    )
    return starts - np.repeat(text_offsets[:-1], word_counts)


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of Python ``bytes``."""
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array over ``data`` without copying it. ``offsets`` are in elements, not bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def concatenate_runs(values: pa.Array, run_lengths: np.ndarray) -> pa.Array:
    """Concatenate each consecutive run of binary values into a single value."""
    data, offsets = to_raw_bytes(values)
    return from_raw_bytes(data, offsets[run_bounds(run_lengths)])


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words and each word's length in code points."""
    joined = to_raw_bytes(words)[0].tobytes().decode()
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        pc.utf8_length(words).to_numpy(),
    )


def character_mask(
    codepoints: np.ndarray, predicate: Callable[[str], bool]
) -> np.ndarray:
    """Return a mask of the code points that satisfy ``predicate``, calling it once per distinct character."""
    lookup_table = np.bincount(codepoints) > 0
    distinct = np.flatnonzero(lookup_table)
    lookup_table[distinct] = [predicate(chr(codepoint)) for codepoint in distinct]
    return lookup_table.take(codepoints)


def run_bounds(run_lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(run_lengths, dtype=np.int64)))


def run_indices(run_lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(run_lengths)), run_lengths)


def run_positions(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run."""
    offsets = run_bounds(run_lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], run_lengths)


def run_sums(values: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run using a 64-bit type. An empty run sums to zero."""
    sums = np.zeros(
        len(run_lengths), np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = run_lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, run_bounds(run_lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
