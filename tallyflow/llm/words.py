"""Vectorized word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tallyflow.llm.batches import flatten_to_bytes, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()

# Words up to this length use a vectorized hash that mixes eight bytes at a time with the SplitMix64 multipliers.
_SHORT_WORD_BYTES = 32
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened into a single array.

    Attributes:
        values: The bytes of each word.
        bounds: Text boundaries. The words of text `i` are `values[bounds[i] : bounds[i + 1]]`.
        starts, lengths: The byte offset and byte length of each word in its source text.
    """

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in `vocabulary`."""
        return self._encoded.indices.to_numpy()


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into maximal runs of non-separator bytes, lowercasing ASCII letters. Null texts yield no words."""
    data, offsets = flatten_to_bytes(texts)
    is_word_byte = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    lengths = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1 - starts
    word_bytes = data.translate(_LOWER_CASE, separators)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(word_bytes),
    ]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    bounds = np.searchsorted(starts, offsets)
    starts -= np.repeat(offsets[:-1], np.diff(bounds))
    return Words(values, bounds, starts, lengths)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 63-bit hash of each word."""
    hashes = [
        _hash_word_batch(words[start : start + _HASH_BATCH_SIZE])
        for start in range(0, len(words) + 1, _HASH_BATCH_SIZE)
    ]
    return (np.concatenate(hashes) >> 1).view(np.int64)


def _hash_word_batch(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(words)
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), 0, (1,))
    lengths = np.diff(offsets)
    hashes, active = lengths.view(np.uint64) * _MULTIPLIERS[0], slice(None)
    for block_start in range(0, _SHORT_WORD_BYTES, 8):
        excess_bits = 8 * np.clip(block_start + 8 - lengths[active], 0, 8).view(
            np.uint64
        )
        mixed = (
            hashes[active] ^ blocks[offsets[:-1][active] + block_start] << excess_bits
        )
        for multiplier in _MULTIPLIERS:
            mixed ^= mixed >> 30
            mixed *= multiplier
        hashes[active] = mixed ^ mixed >> 31
        active = np.flatnonzero(lengths > block_start + 8)
    hashes[active] = [
        xxhash.xxh3_64_intdigest(data[offsets[row] : offsets[row + 1]])
        for row in active
    ]
    return hashes
