"""Byte-level BPE encoding and decoding, implemented as queries on a per-task DuckDB database.

Texts are split into words, and each word that the task has not cached is exploded into one row per byte. A recursive
query joins those rows to the merges table and merges each word's leftmost lowest-rank pair until no mergeable pair
remains. Decoding joins the token ids to their bytes and concatenates them in order. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import count, islice
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tallyflow.llm.batches import (
    BatchFunction,
    lengths_to_offsets,
    lengths_to_indices,
    with_computed_columns,
)

# Pre-tokenizes text into words that are encoded independently: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of the letters and digits added after Unicode 16.0. tiktoken treats them as symbols, while `regex` may
# already classify them as letters or digits.
NEWER_UNICODE_LETTERS = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_LETTER_PATTERN = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_UNICODE_LETTERS
    )
    + "]"
)

# The recursive query runs one iteration per merge, so its cost is quadratic in word length. Words longer than this
# use an equivalent heap-based algorithm.
LONG_WORD_BYTES = 256

# A task clears its encoding cache once it exceeds this many words.
_REMEMBERED_WORDS = 400_000

# Each row is one token of a word: its byte range [`start`, `stop`) and the next token (`follower`). Candidate pairs
# are bit-packed as (rank, start, stop), so the minimum is the leftmost lowest-rank pair. A merge drops the pair's
# first row, replaces its second with the merged token, and updates `follower` in the preceding row.
MERGE_TO_FIXPOINT_SQL = """
WITH RECURSIVE state(word, start, stop, token, follower, settled) AS (
    SELECT word, start, start + 1, token, follower, false FROM word_bytes
    UNION ALL
    SELECT word,
           CASE WHEN start = middle THEN opening ELSE start END,
           stop,
           CASE WHEN start = middle THEN merged ELSE token END,
           CASE WHEN stop = opening THEN merged ELSE follower END,
           merged IS NULL
    FROM state LEFT JOIN (
        SELECT word, (pair >> 32)::INT AS merged, (pair >> 16 & 65535)::INT AS opening, (pair & 65535)::INT AS middle
        FROM (
            SELECT word, min(rank * 4294967296 + start * 65536 + stop) AS pair
            FROM state JOIN merges USING (token, follower)
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND start IS DISTINCT FROM opening
)
SELECT word, token FROM state WHERE settled ORDER BY word, start
"""

CONCATENATE_TOKENS_SQL = """
SELECT text, unhex(string_agg(digits, '' ORDER BY place)) AS bytes, count(*) AS tokens
FROM text_tokens JOIN tokens USING (token)
GROUP BY text
"""


class Vocabulary:
    """A byte-level BPE vocabulary: token ranks, which double as token ids, and the pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = pattern
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self.merges = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "follower", "rank"],
        )
        self.tokens = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "digits": list(map(bytes.hex, ranks)),
            }
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a `.tiktoken` file with one Base64 token and its rank per line. Executors do not need the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class Codec:
    """A per-task BPE encoder and decoder with its own DuckDB database and cache of word encodings."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._word = regex.compile(vocabulary.pattern)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary.merges).create("merges")
        self._database.from_arrow(vocabulary.tokens).create("tokens")
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = defaultdict(count().__next__)
        self._encodings = pa.array([], pa.list_(pa.int32()))

    def _query(
        self, sql: str, view_name: str, columns: Mapping[str, Sequence]
    ) -> pa.Table:
        return (
            self._database.register(view_name, pa.table(columns))
            .sql(sql)
            .to_arrow_table()
        )

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Split each text into words, treating `NEWER_UNICODE_LETTERS` as symbols when finding word boundaries."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"")
        has_newer_letters = pc.match_substring_regex(
            raw_texts.view(pa.large_string()), _NEWER_UNICODE_LETTER_PATTERN
        )
        for raw_text, needs_masking in zip(
            raw_texts.to_pylist(), has_newer_letters.to_pylist()
        ):
            text = raw_text.decode(errors="replace")
            if needs_masking:
                masked_text = regex.sub(
                    _NEWER_UNICODE_LETTER_PATTERN, "\N{REPLACEMENT CHARACTER}", text
                )
                yield [
                    text[match.start() : match.end()]
                    for match in self._word.finditer(masked_text)
                ]
            else:
                yield self._word.findall(text, concurrent=False)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        if len(self._numbers) > _REMEMBERED_WORDS:
            self._forget()
        word_ids, offsets = [], [0]
        for words in self._split(texts):
            word_ids.extend(map(self._numbers.__getitem__, words))
            offsets.append(len(word_ids))
        uncached_words = [
            word.encode() for word in islice(self._numbers, len(self._encodings), None)
        ]
        self._encodings = pa.concat_arrays(
            [self._encodings, self._encode_words(uncached_words)]
        )
        encoded_words = self._encodings.take(np.array(word_ids, np.int32))
        return pa.ListArray.from_arrays(
            encoded_words.offsets.take(offsets), encoded_words.values
        )

    def _encode_words(self, words: Sequence[bytes]) -> pa.Array:
        """Encode each word. A word in the vocabulary maps directly to its token, even if no merges produce it."""
        ranks = self._vocabulary.ranks
        skip_sql = np.array(
            [word in ranks or len(word) > LONG_WORD_BYTES for word in words], bool
        )
        sql_ids = self._merge_in_database([words[i] for i in np.flatnonzero(~skip_sql)])
        skipped_words = (words[i] for i in np.flatnonzero(skip_sql))
        python_ids = pa.array(
            [[ranks[w]] if w in ranks else self._merge_long(w) for w in skipped_words],
            sql_ids.type,
        )
        return pa.concat_arrays([sql_ids, python_ids]).take(
            np.argsort(np.argsort(skip_sql, kind="stable"))
        )

    def _merge_in_database(self, words: Sequence[bytes]) -> pa.Array:
        word_indices, starts = lengths_to_indices(
            np.fromiter(map(len, words), np.int64)
        )
        tokens = self._vocabulary.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = np.roll(np.where(starts > 0, tokens, -1), -1)
        columns = {
            "word": word_indices,
            "start": starts,
            "token": tokens,
            "follower": next_tokens,
        }
        merged = self._query(MERGE_TO_FIXPOINT_SQL, "word_bytes", columns)
        offsets = lengths_to_offsets(
            np.bincount(merged["word"].to_numpy(), minlength=len(words))
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), merged["token"].combine_chunks()
        )

    @cached_property
    def _merge_ranks(self) -> dict[tuple[int, int], int]:
        tokens, next_tokens, ranks = self._vocabulary.merges.to_pydict().values()
        return dict(zip(zip(tokens, next_tokens), ranks))

    def _merge_long(self, word: bytes) -> list[int]:
        tokens: list[int | None] = [
            *self._vocabulary.byte_tokens[np.frombuffer(word, np.uint8)].tolist(),
            None,
        ]
        prev_pos = list(range(-1, len(word)))
        next_pos = [*range(1, len(word) + 1), len(word)]

        def get_pair_rank(start: int) -> int | None:
            return self._merge_ranks.get((tokens[start], tokens[next_pos[start]]))

        heap = sorted(
            (rank, start)
            for start in range(len(word))
            if (rank := get_pair_rank(start)) is not None
        )
        while heap:
            rank, start = heapq.heappop(heap)
            if get_pair_rank(start) == rank:
                tokens[start], tokens[next_pos[start]] = rank, None
                next_pos[start] = next_pos[next_pos[start]]
                prev_pos[next_pos[start]] = start
                for affected_pos in (prev_pos[start], start):
                    if (rank := get_pair_rank(affected_pos)) is not None:
                        heapq.heappush(heap, (rank, affected_pos))
        return [token for token in tokens if token is not None]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        text_indices, positions = lengths_to_indices(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        columns = {"text": text_indices, "place": positions, "token": ids.flatten()}
        decoded = self._query(CONCATENATE_TOKENS_SQL, "text_tokens", columns)
        if decoded["tokens"].to_numpy().sum() != len(text_indices):
            raise ValueError("some token ids are null or not in the vocabulary")
        result_indices = pc.index_in(
            np.arange(len(ids), dtype=np.int32), decoded["text"].combine_chunks()
        )
        return decoded["bytes"].combine_chunks().take(result_indices).fill_null(b"")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each text without special tokens and append `token_ids` to the `keep` columns (all by default).

    With `round_trip`, the same task also decodes the ids into a binary `decoded` column. Null and empty texts
    produce no tokens, and malformed UTF-8 is encoded as U+FFFD. Rows are encoded independently.
    """

    def make_encoder() -> BatchFunction:
        codec = Codec(vocabulary)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)] if round_trip else [ids]

        return encode_batch

    output_schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return with_computed_columns(docs, [text_col], make_encoder, output_schema, keep)


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode token ids into a `decoded` column. Null or empty lists yield empty bytes; unknown ids raise an error."""

    def make_decoder() -> BatchFunction:
        codec = Codec(vocabulary)
        return lambda ids: [codec.decode(ids)]

    return with_computed_columns(df, [ids_col], make_decoder, "decoded binary", keep)
