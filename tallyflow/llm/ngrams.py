"""Extract n-grams from texts and partition them across model shards.

N-grams are partitioned by predicted word, which co-locates them with their suffixes. A hot suffix that is too frequent
for one shard, such as "the" or "of the", is salted with the preceding word to spread it over several shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyflow.llm.batches import lengths_to_indices, flag_run_starts
from tallyflow.llm.ngram_trie import lexicographic_argsort
from tallyflow.llm.words import WHITE_SPACE, hash_words, split_words

# Start- and end-of-text tokens. They are space-terminated like words, but uppercase so they cannot collide with one.
START, END = b"S ", b"E "

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _split_at_offsets(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), data],
    )


def _unpack_words(ngrams: pa.Array) -> pa.Array:
    """Split packed n-grams into space-terminated words without copying the data buffer."""
    _, offsets, data = ngrams.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [ngrams.offset, ngrams.offset + len(ngrams)]
    ]
    space_indices = np.flatnonzero(np.frombuffer(data, np.uint8)[start:end] == ord(" "))
    return _split_at_offsets(data, start + np.append(0, space_indices + 1))


@dataclass(frozen=True)
class Ngrams:
    """Dictionary-encoded n-grams. `columns` index into `hashes`: the predicted word, the preceding word, and so on.

    N-grams that have not been serialised yet also carry the `vocabulary` that corresponds to the hashes.
    """

    hashes: np.ndarray
    columns: Sequence[np.ndarray]
    vocabulary: pa.Array | None = None

    @classmethod
    def of_texts(cls, texts: pa.Array, order: int) -> tuple[Ngrams, np.ndarray]:
        """Return one n-gram per word and end token, along with the index of each n-gram's source text."""
        words = split_words(texts, WHITE_SPACE)
        word_ids = (
            pa.array(hash_words(words.values)).dictionary_encode().indices.to_numpy()
        )
        distinct_words = words.values.filter(
            flag_run_starts(np.maximum.accumulate(word_ids))
        )
        start_id = len(distinct_words)
        end_id = len(distinct_words) + 1
        tokens = np.insert(word_ids, words.bounds[1:], end_id)
        text_indices, positions = lengths_to_indices(words.counts + 1)
        columns = [
            np.where(positions >= lag, np.roll(tokens, lag), start_id)
            for lag in range(order)
        ]
        terminated_words = pc.binary_join_element_wise(
            distinct_words.cast(pa.binary()), b"", b" "
        )
        vocabulary = pa.concat_arrays([terminated_words, pa.array([START, END])])
        return cls(hash_words(vocabulary), columns, vocabulary), text_indices

    @classmethod
    def of_records(cls, records: pa.Table, order: int) -> Ngrams:
        hashes = pa.chunked_array(
            hash_words(_unpack_words(chunk)) for chunk in records["ngram"].chunks
        )
        encoded_chunks = hashes.dictionary_encode().chunks
        indices_by_chunk = [chunk.indices.to_numpy() for chunk in encoded_chunks]
        columns = [
            np.concatenate([indices[lag::order] for indices in indices_by_chunk])
            for lag in range(order)
        ]
        return cls(encoded_chunks[-1].dictionary.to_numpy(), columns)

    def to_records(self, **extra_columns: np.ndarray) -> pa.Table:
        """Pack each `ngram` into a string of space-terminated words, which compresses far better than word columns."""
        words = self.vocabulary.take(np.column_stack(self.columns).ravel())
        _, offsets, data = words.buffers()
        ngram_offsets = np.frombuffer(offsets, np.int32, len(words) + 1)[
            :: len(self.columns)
        ]
        return pa.table(
            {"ngram": _split_at_offsets(data, ngram_offsets), **extra_columns}
        )

    def take(self, rows: np.ndarray | slice) -> Ngrams:
        return replace(self, columns=[column[rows] for column in self.columns])

    def counted(self) -> tuple[Ngrams, np.ndarray]:
        """Return the distinct n-grams and their counts."""
        sorted_ngrams = self.take(lexicographic_argsort(self.columns))
        run_starts = np.flatnonzero(flag_run_starts(*sorted_ngrams.columns))
        return sorted_ngrams.take(run_starts), np.diff(
            run_starts, append=len(self.columns[0])
        ).astype(np.int32)

    def ends(self) -> np.ndarray:
        """Return a mask of the n-grams that predict the end-of-text token."""
        return (self.hashes == hash_words(pa.array([END])))[self.columns[0]]

    def ending_keys(self) -> Iterator[np.ndarray]:
        """Yield suffix hashes for each n-gram: its last word, then its last two words, and so on."""
        keys = np.zeros(1, np.int64)
        for column in self.columns:
            yield (keys := extend_suffix_keys(keys, self.hashes[column]))


def extend_suffix_keys(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Extend each suffix key by one word, given the hashes of the added words."""
    return (keys.view(np.uint64) * _MULTIPLIER >> 1).view(np.int64) ^ hashes


def find_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is absent."""
    return pc.index_in(values, pa.array(value_set, pa.int64())).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class NgramPartitioner:
    """Partitions n-grams across `shards`, salting `hot_keys` to about `part_tokens` occurrences per shard."""

    shards: int
    part_tokens: int
    hot_keys: Sequence[int]
    hot_counts: Sequence[int]

    def corpus_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each hot suffix, or 0 for suffixes that are not hot."""
        return np.array([*self.hot_counts, 0])[find_indices(keys, self.hot_keys)]

    def shard_of(self, ngrams: Ngrams) -> np.ndarray:
        hashes = ngrams.hashes
        keys = hashes[ngrams.columns[0]]
        shards, rows = (hashes % self.shards)[ngrams.columns[0]], np.arange(len(keys))
        for column in ngrams.columns[1:]:
            counts = self.corpus_counts(keys)
            rows, keys, counts = (values[counts > 0] for values in (rows, keys, counts))
            keys = extend_suffix_keys(keys, hashes[column[rows]])
            shards[rows] = (
                shards[rows] + keys % -(-counts // self.part_tokens)
            ) % self.shards
        return shards.astype(np.int32)

    def addressed(self, ngrams: Ngrams, **extra_columns: np.ndarray) -> pa.Table:
        """Return the n-grams as records with a `shard` column, sorted by shard."""
        shards = self.shard_of(ngrams)
        indices = np.argsort(
            shards.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        return ngrams.take(indices).to_records(
            shard=shards[indices],
            **{name: col[indices] for name, col in extra_columns.items()},
        )
