"""Memory-mapped Elias-Fano trie (Pibiri and Venturini, 2017) that stores one shard of an n-gram model.

N-grams are stored in reverse, from the predicted word back through its history, so one traversal finds the longest
match. Words are identified by hash, and a word's id is the rank of its hash within the shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs

from tallyflow import files
from tallyflow.llm.batches import lengths_to_offsets, flag_run_starts
from tallyflow.llm.elias_fano import EliasFano, PackedIntegers


def lexicographic_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that sort rows lexicographically, first column first. Values must be integers >= -1."""
    key = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 2
        if (int(key.max(initial=0)) + 1) * radix >> 63:
            key = np.unique(key, return_inverse=True)[1]
        key *= radix
        key += column + 1
    return np.argsort(key)


@dataclass(frozen=True)
class TrieLevel:
    """The trie nodes at one depth, sorted by parent and then by word.

    Attributes:
        pointers: Start offset of each parent node's children, followed by the final end offset.
        words: A leading 0, then each node's word id + 1, added to the entry preceding its first sibling. This keeps
            the sequence increasing and encodes each word relative to its context.
        codes: Each node's quantised log probability.
    """

    pointers: EliasFano
    words: EliasFano
    codes: PackedIntegers

    @classmethod
    def of(
        cls,
        parents: np.ndarray,
        parent_count: int,
        words: np.ndarray,
        codes: np.ndarray,
    ) -> TrieLevel:
        pointers = lengths_to_offsets(np.bincount(parents, minlength=parent_count))
        deltas = np.where(
            flag_run_starts(parents), words + 1, np.diff(words, prepend=0)
        )
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(lengths_to_offsets(deltas)),
            PackedIntegers.of(codes),
        )

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each parent's child for the given word, or -1. Consecutive equal parents share a pointer lookup."""
        is_run_start = flag_run_starts(parents)
        run_parents = parents[is_run_start]
        run_ids = np.cumsum(is_run_start) - 1
        base = self.words[self.pointers[run_parents]]
        end = self.pointers[run_parents + 1]
        indices, is_match = self.words.successor(base[run_ids] + words + 1)
        return np.where(is_match & (indices <= end[run_ids]), indices - 1, -1)

    def to_arrays(self) -> list[np.ndarray]:
        return [
            *self.pointers.to_arrays(),
            *self.words.to_arrays(),
            *self.codes.to_arrays(),
        ]

    @classmethod
    def from_arrays(cls, arrays: Iterator[np.ndarray]) -> TrieLevel:
        return cls(
            EliasFano.from_arrays(arrays),
            EliasFano.from_arrays(arrays),
            PackedIntegers.from_arrays(arrays),
        )


@dataclass(frozen=True)
class NgramTrie:
    """A shard's trie: sorted word `hashes`, unigram `counts` for the first level, and the trie `levels`."""

    hashes: EliasFano
    counts: PackedIntegers
    levels: Sequence[TrieLevel]

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Return the word id for each hash, or -1 if it is not in this shard."""
        sort_indices = np.argsort(hashes)
        ranks, is_known = self.hashes.successor(hashes[sort_indices])
        ids = np.empty(len(hashes), np.int32)
        ids[sort_indices] = np.where(is_known, ranks, -1)
        return ids

    def look_up(
        self, ngrams: Sequence[np.ndarray], unknown_code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match's code and the predicted word's count for n-grams given as word id columns."""
        rows = lexicographic_argsort(ngrams)
        codes = np.full(len(rows), unknown_code)
        counts = np.zeros(len(rows), np.int64)
        nodes = np.zeros(len(rows), np.int64)
        for level, column in zip(self.levels, ngrams, strict=True):
            words = column[rows]
            rows, nodes, words = (values[words >= 0] for values in (rows, nodes, words))
            is_run_start = flag_run_starts(nodes, words)
            nodes = level.children(nodes[is_run_start], words[is_run_start])[
                np.cumsum(is_run_start) - 1
            ]
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            codes[rows] = level.codes[nodes]
            if level is self.levels[0]:
                counts[rows] = self.counts[nodes]
        return codes, counts

    def save(self, uri: str) -> None:
        """Atomically write the trie as an Arrow file with one uint64 list per array."""
        arrays = [
            array
            for part in (self.hashes, self.counts, *self.levels)
            for array in part.to_arrays()
        ]
        batch = pa.record_batch({"words": pa.array(arrays, pa.large_list(pa.uint64()))})
        with files.publishing(
            *files.resolve_arrow_filesystem(uri)
        ) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write_batch(batch)

    @classmethod
    def open(cls, uri: str, order: int) -> NgramTrie:
        """Memory-map a saved trie, or read it into memory if it is not on the local filesystem."""
        filesystem, path = files.resolve_arrow_filesystem(uri)
        is_local = isinstance(filesystem, pyarrow.fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            lists = pa.ipc.open_file(source).get_batch(0)["words"]
        arrays = (words.values.to_numpy() for words in lists)
        hashes = EliasFano.from_arrays(arrays)
        counts = PackedIntegers.from_arrays(arrays)
        return cls(
            hashes, counts, [TrieLevel.from_arrays(arrays) for _ in range(order)]
        )
