"""Detect and remove benchmark passages that have leaked into training documents.

Benchmark items are compiled into a generalised suffix automaton over normalised words, and documents are scanned
within their partitions, without a shuffle. A benchmark that is too large for one automaton is split into parts of
bounded size, each requiring one scan of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, collect_list, flatten, length, lit

from tallyflow.llm.automaton import SuffixAutomaton
from tallyflow.llm.batches import (
    lengths_to_indices,
    find_run_bounds,
    with_computed_columns,
)
from tallyflow.llm.frames import KEY, Corpus, materialize
from tallyflow.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words

MIN_WORDS = 10

# An automaton uses about 100 bytes of worker memory per byte of benchmark text.
PART_BYTES = 1 << 20

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, items array<string>, clean_text binary"

Span = tuple[int, int]


class _Matcher:
    """Matches texts against one part of a benchmark using a suffix automaton."""

    def __init__(self, items: Sequence[Row], min_words: int, item_coverage: float):
        words = split_words(
            pa.array([item.text for item in items], pa.large_binary()),
            ASCII_NON_ALPHANUMERIC,
        )
        patterns = [
            (
                item.name,
                symbols.tolist(),
                min(min_words, math.ceil(item_coverage * len(symbols))),
            )
            for item, symbols in zip(items, np.split(words.ids, words.bounds[1:-1]))
            if len(symbols)
        ]
        self._vocabulary = words.vocabulary
        self._narrowest = min(
            (window_size for _, _, window_size in patterns), default=min_words
        )
        self._automaton = SuffixAutomaton(patterns)

    def search(self, words: Words) -> Iterator[tuple[int, Span, set]]:
        """Yield (text index, word span, item ids) for every matching window.

        An out-of-vocabulary word would reset the automaton, so only sufficiently long runs of known words are scanned.
        """
        symbols = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        text_indices, positions = lengths_to_indices(words.counts)
        bounds = find_run_bounds(text_indices, symbols >= 0)
        for run in np.flatnonzero(
            (symbols[bounds[:-1]] >= 0) & (np.diff(bounds) >= self._narrowest)
        ):
            run_start = bounds[run]
            text_index = int(text_indices[run_start])
            offset = int(positions[run_start])
            for start, end, item_ids in self._automaton.windows_in(
                symbols[run_start : bounds[run + 1]].tolist()
            ):
                yield text_index, (offset + start, offset + end), item_ids


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    text: bytes | None, spans: Sequence[Span], words: Words, word_offset: int
) -> bytes | None:
    if not spans:
        return text
    segments, position = [], 0
    for start, end in spans:
        segments.append(text[position : words.starts[word_offset + start]])
        position = (
            words.starts[word_offset + end - 1] + words.lengths[word_offset + end - 1]
        )
    return b"".join([*segments, text[position:]])


def _scan_for_matches(
    df: DataFrame, matcher: _Matcher, keep: Sequence[str]
) -> DataFrame:
    """Scan each `text` and merge its matches with the row's `spans` and `items` from previous benchmark parts."""

    def scan_batch(
        texts: pa.Array, prior_spans: pa.Array, prior_items: pa.Array
    ) -> list:
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        matched_spans = [
            [(span["start"], span["end"]) for span in spans or ()]
            for spans in prior_spans.to_pylist()
        ]
        matched_items = [set(item_ids or ()) for item_ids in prior_items.to_pylist()]
        for text_index, span, item_ids in matcher.search(words):
            matched_spans[text_index].append(span)
            matched_items[text_index] |= item_ids
        merged = list(map(_merge_spans, matched_spans))
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return [
            words.counts,
            [sum(end - start for start, end in spans) for spans in merged],
            merged,
            [sorted(item_ids - {None}) for item_ids in matched_items],
            [
                _remove_spans(text, spans, words, offset)
                for text, spans, offset in zip(raw_texts, merged, words.bounds)
            ],
        ]

    return with_computed_columns(
        df, ["text", "spans", "items"], lambda: scan_batch, _RESULT_SCHEMA, keep
    )


def _iter_benchmark_parts(items: DataFrame, part_bytes: int) -> Iterator[list[Row]]:
    """Fetch benchmark items to the driver one part at a time. Only a single-item part can exceed `part_bytes`."""
    part: list[Row] = []
    size = 0
    for item in items.filter(length("text") > 0).toLocalIterator():
        if part and size + len(item.text) > part_bytes:
            yield part
            part, size = [], 0
        part.append(item)
        size += len(item.text)
    yield part


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    item_coverage: float = 1.0,
    part_bytes: int = PART_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every row, with passages matching `benchmark` (item_id, text) removed from its text.

    A match must span at least `min_words` words or the fraction `item_coverage` of its item. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Matching runs on the original input text.

    Adds `n_words`, `n_hit` (the number of matched words), `spans` (maximal runs of matched words, as half-open word
    index ranges) and `items` (the matched item ids as sorted strings). Null and empty texts have no words and are
    left unchanged. Items without words never match, duplicate item ids are listed once, and an item with a null id
    is removed but not listed. Rows are processed independently, so document ids may be null or duplicated.
    """
    if min_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and item_coverage above 0 and at most 1"
        )
    corpus = Corpus(docs, id_col, text=text_col)
    items = benchmark.select(
        col("item_id").cast("string").alias("name"), col("text").cast("binary")
    )
    matchers = (
        _Matcher(part, min_words, item_coverage)
        for part in _iter_benchmark_parts(items, part_bytes)
    )
    match_defaults = {
        "spans": lit(None).cast(_SPANS_TYPE),
        "items": lit(None).cast("array<string>"),
    }

    prior_matches, matcher = [], next(matchers)
    for next_matcher in matchers:
        matches = _scan_for_matches(
            corpus.texts().withColumns(match_defaults), matcher, KEY
        ).filter(col("n_hit") > 0)
        prior_matches.append(
            materialize(matches.select(*KEY, *match_defaults).distinct())
        )
        matcher = next_matcher

    df = corpus.rows.withColumns(match_defaults)
    if prior_matches:
        agg_exprs = (flatten(collect_list(name)).alias(name) for name in match_defaults)
        df = corpus.joined(
            reduce(DataFrame.union, prior_matches).groupBy(*KEY).agg(*agg_exprs)
        )
    scanned_df = _scan_for_matches(
        df, matcher, [name for name in corpus.rows.columns if name != "text"]
    )
    result_cols = {name: col(name) for name in ("n_words", "n_hit", "spans", "items")}
    return corpus.restore(
        scanned_df.withColumn("text", col("clean_text").cast("string")), **result_cols
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.5,
    min_words: int = MIN_WORDS,
    item_coverage: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the passages matched by `find_contamination` and return the documents with their original columns.

    A document is dropped entirely if its fraction of matched words exceeds `max_hit_share`. Documents without
    matches, including null and empty ones, are left unchanged.
    """
    corpus = Corpus(docs, id_col, text=text_col)
    scanned_df = find_contamination(
        corpus.rows, benchmark, min_words, item_coverage, id_col="id"
    )
    return corpus.restore(
        scanned_df.filter(col("n_hit") <= max_hit_share * col("n_words"))
    )
