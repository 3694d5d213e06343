"""Byte-level and word-level sliding windows, with a common interface for substring deduplication.

`symbols` holds the concatenated texts as integer IDs, one per distinct byte or word, and `offsets` marks the text
boundaries. `sketch` encodes the texts with one byte per symbol, using a mapping that is consistent across tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyflow.llm.batches import flatten_to_bytes
from tallyflow.llm.words import WHITE_SPACE, hash_words, split_words


class ByteWindows:
    """Sliding windows of `length` bytes."""

    def __init__(self, texts: pa.Array, length: int):
        self.length, self.sketch = length, texts
        self._data, self.offsets = flatten_to_bytes(texts)
        self.symbols = np.frombuffer(self._data, np.uint8)

    @staticmethod
    def name_bytes(length: int) -> int:
        """Return the byte size of a window's comparison key, which is the window itself."""
        return length

    def extents(
        self, text_idx: np.ndarray, first: np.ndarray, count: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and size of `count` consecutive windows of a text, starting at window `first`."""
        return first, count + (self.length - 1)

    def sorted_names(self, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the window starts and their comparison keys, both sorted by key. `starts` must be in suffix order."""
        return starts, pa.array(
            [self._data[start : start + self.length] for start in starts.tolist()],
            pa.binary(),
        )


class WordWindows:
    """Sliding windows of `length` words, ignoring whitespace differences and ASCII case."""

    def __init__(self, texts: pa.Array, length: int):
        self._words = split_words(texts, WHITE_SPACE)
        self.length, self.offsets = length, self._words.bounds

    @property
    def symbols(self) -> np.ndarray:
        return self._words.ids

    @property
    def sketch(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets),
            pa.py_buffer(hash_words(self._words.values).astype(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    @staticmethod
    def name_bytes(length: int) -> int:
        """Return the byte size of a window's comparison key. Words vary in length, so the key is a SHA-256 digest."""
        return hashlib.sha256().digest_size

    def extents(
        self, text_idx: np.ndarray, first: np.ndarray, count: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._words.starts
        first_word = self.offsets[text_idx] + first
        last_word = first_word + count + (self.length - 2)
        return (
            starts[first_word],
            starts[last_word] + self._words.lengths[last_word] - starts[first_word],
        )

    def sorted_names(self, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        word_bytes, bounds = flatten_to_bytes(self._words.values)
        sizes = self._words.lengths.astype("<i4")

        def hash_window(start: int, end: int) -> bytes:
            return hashlib.sha256(
                sizes[start:end].tobytes() + word_bytes[bounds[start] : bounds[end]]
            ).digest()

        digests = pa.array(
            [hash_window(start, start + self.length) for start in starts.tolist()],
            pa.binary(),
        )
        order = pc.sort_indices(digests).to_numpy()
        return starts[order], digests.take(order)


WindowType = type[ByteWindows] | type[WordWindows]
