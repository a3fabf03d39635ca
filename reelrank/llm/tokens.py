"""Encode texts as token ids using a ``tokenizers`` or ``tiktoken`` vocabulary.

Throughout this package, a text's token ids are stored as one binary value of little-endian unsigned 32-bit integers.
Spark shuffles, slices and hashes that far faster than an array. Read it with ``numpy.frombuffer(ids, "<u4")``.
"""

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from reelrank.llm.text import (
    Kernel,
    as_bytes,
    concatenate_runs,
    from_raw_bytes,
    to_raw_bytes,
    run_indices,
    run_positions,
    split_chunks,
)

ID_TYPE = np.dtype("<u4")

# Pre-tokenization regex for byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maps a batch of UTF-8 strings to the token ids of each.
Encode = Callable[[Sequence[bytes]], pa.Array]

# Size limit of the per-task cache of encoded chunks, and the approximate overhead per entry.
_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 120

# Latin and Cyrillic letters, all of which are non-combining.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x180), *range(0x400, 0x460)]))
)

# Synthetic text covering the whitespace and punctuation that tokenizers handle differently.
_PROBE_TEXT = "It's  one\ttext,\n\n  of 12 words.\nSee,e.g.,example.org \r\nÉtë \xa0 là f(x)=a+b*c&d@e#f$g%h\" fin !\n"


def resolve_tokenizer_file(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ChunkEncoder:
    """A kernel that encodes texts as token ids, caching the result for each distinct chunk from ``split_chunks``."""

    def __init__(self, encode: Encode):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._held_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._held_bytes > _CACHE_BYTES:
            self._known, self._held_bytes = {}, 0
        chunks = split_chunks(texts)
        distinct = as_bytes(chunks.distinct)
        cache = self._known
        if uncached := [chunk for chunk in distinct if chunk not in cache]:
            encoded = self._encode(uncached)
            cache.update(zip(uncached, as_bytes(encoded)))
            self._held_bytes += 2 * encoded.nbytes + _CACHE_ENTRY_BYTES * len(uncached)
        ids = pa.array([cache[chunk] for chunk in distinct], pa.binary())
        return concatenate_runs(ids.take(chunks.codes), chunks.counts)


@dataclass(frozen=True)
class Vocabulary:
    """A serializable tokenizer factory, with its vocabulary size and end-of-document token id."""

    start_tokenizer: Callable[[], Encode]
    size: int
    end_id: int
    by_chunk: bool = True

    @classmethod
    def from_json(cls, path: str, end_id: int) -> "Vocabulary":
        """Load a ``tokenizers`` file. Falls back to encoding whole texts if tokens span chunk boundaries."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        encode = _create_tokenizers_encoder(definition)
        probe = _PROBE_TEXT + " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        by_chunk = ChunkEncoder(encode)(pa.array([probe])) == encode([probe.encode()])
        size = max(tokenizer.get_vocab_size(), end_id + 1)
        return cls(
            partial(_create_tokenizers_encoder, definition), size, end_id, by_chunk
        )

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a BPE rank file, using the id after the highest rank as the end-of-document token."""
        ranks = read_ranks(path)
        end_id = max(ranks.values()) + 1
        return cls(partial(_create_tiktoken_encoder, ranks), end_id + 1, end_id)

    def encoder(self) -> Kernel:
        """Create a kernel that encodes each text, adding ``end_id`` as the only special token. Runs on executors."""
        encode = self.start_tokenizer()
        chunk_encoder = ChunkEncoder(encode)

        def encode_with_end_id(texts: pa.Array) -> pa.Array:
            ids, offsets = flatten_token_ids(
                chunk_encoder(texts) if self.by_chunk else encode(as_bytes(texts))
            )
            return from_raw_bytes(
                np.insert(ids, offsets[1:], self.end_id),
                offsets + np.arange(len(offsets)),
            )

        return encode_with_end_id


class Pieces(NamedTuple):
    """Consecutive document pieces, each with its document's row index, its start offset within it, and its length."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def split_at_multiples(
    lengths: np.ndarray, offsets: np.ndarray, block_size: int
) -> Pieces:
    """Split documents that start at the given stream ``offsets`` at every multiple of ``block_size`` in the stream."""
    offsets_in_block = offsets % block_size
    piece_counts = (offsets_in_block + lengths + block_size - 1) // block_size
    rows = run_indices(piece_counts)
    block_starts = run_positions(piece_counts) * block_size - offsets_in_block[rows]
    starts = np.maximum(block_starts, 0)
    return Pieces(
        rows, starts, np.minimum(block_starts + block_size, lengths[rows]) - starts
    )


def flatten_token_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of a binary array and the offsets that delimit its values."""
    data, byte_offsets = to_raw_bytes(ids)
    return data.view(ID_TYPE), byte_offsets // ID_TYPE.itemsize


def _create_tokenizers_encoder(definition: str) -> Encode:
    # Avoid oversubscription: Spark allocates one core per task and already runs tasks on the other cores.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize, (prefix, char_map) = tokenizer.model.tokenize, _infer_pretokenization_map(
        tokenizer
    )
    ignores_whitespace = (
        len(
            {
                _pretokenize_word(tokenizer, f"{sep}a")
                for sep in ("", " ", "  ", "\n", "\n\n", " \n ")
            }
        )
        == 1
    )
    sep = "[ \n]*" if ignores_whitespace else " "
    is_plain_word = re.compile(
        f"{sep}[{''.join(map(chr, char_map))}]+" if char_map else "(?!)"
    ).fullmatch

    def encode(text: str) -> list[int]:
        if is_plain_word(text):
            return [
                token.id
                for token in tokenize(prefix + text.lstrip().translate(char_map))
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return lambda texts: _as_binary(map(encode, map(bytes.decode, texts)))


def _infer_pretokenization_map(tokenizer: Tokenizer) -> tuple[str, dict[int, str]]:
    """Infer the prefix and character map that reproduce pre-tokenization of a space followed by letters.

    Most chunks have this form, and normalizing and pre-tokenizing them takes three times as long as the model
    itself. The map is empty if the tokenizer does more than a per-character substitution.
    """

    def pretokenize(letters: str) -> str:
        return _pretokenize_word(tokenizer, f" {letters}")

    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    prefix = pretokenize("a").removesuffix("a")
    char_map = {
        ord(letter): word.removeprefix(prefix)
        for letter in _PLAIN_LETTERS
        if (word := pretokenize(letter))
    }
    probe = "".join(map(chr, [*char_map, *reversed(char_map)]))
    is_per_char = pretokenize(probe) == prefix + probe.translate(char_map)
    return prefix, (
        char_map
        if is_per_char
        and not any(token.isalpha() or not token for token in added_tokens)
        else {}
    )


def _pretokenize_word(tokenizer: Tokenizer, text: str) -> str:
    """Normalize and pre-tokenize ``text``. Return an empty string unless the result is exactly one word."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    words = (
        tokenizer.pre_tokenizer.pre_tokenize_str(text)
        if tokenizer.pre_tokenizer
        else []
    )
    return words[0][0] if len(words) == 1 else ""


def _create_tiktoken_encoder(ranks: dict[bytes, int]) -> Encode:
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda texts: _as_binary(
        map(encoding.encode_ordinary, map(bytes.decode, texts))
    )


def _as_binary(encoded: Iterable[list[int]]) -> pa.Array:
    flat_ids, offsets = array("I"), [0]
    for token_ids in encoded:
        flat_ids.fromlist(token_ids)
        offsets.append(len(flat_ids))
    return from_raw_bytes(np.array(flat_ids, ID_TYPE), np.array(offsets))
