"""Deduplicate runs of lines across a corpus, such as navigation blocks, licences and copied sections.

Texts are split by content-defined chunking, using a rolling hash over line hashes. Boundaries depend only on nearby
lines, so a passage is chunked the same way wherever it appears. However, a passage rarely starts or ends on a boundary,
and a short one may contain no complete chunk. Each non-blank line therefore also starts an overlapping chunk that
extends to the next non-blank line. These line pairs cover any duplicate run from its first line to its last.

Chunks are first grouped by 64-bit hash, and only those with a duplicate hash are shuffled as bytes. Both stages use
map-side partial aggregation, so even a chunk that occurs in a third of the corpus causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    isnull,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyflow.functions.binding import bind
from tallyflow.llm.frames import KEY, Corpus, materialize

WINDOW_LINES = 2
CUT_ONE_IN = 2


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _get_chunk_text(lines: Column, chunk: Column) -> Column:
    return array_join(F.slice(lines, chunk["first"] + 1, chunk["lines"]), "\n")


def _digest(content: Column) -> Column:
    return xxhash64(content)


def _trim_whitespace(content: Column) -> Column:
    return btrim(content, lit(" \t\r\n"))


def _apply_set_operation(
    operation: Callable[[Column, Column], Column], left: Column, right: Column
) -> Column:
    """Apply a set operation to chunk arrays, packed as integers to avoid Spark's quadratic comparison of structs."""

    def pack_chunks(chunks: Column) -> Column:
        packed = transform(
            chunks,
            lambda chunk: shiftleft(chunk["first"].cast("bigint"), 32) + chunk["lines"],
        )
        return coalesce(packed, array())

    def unpack_chunk(packed: Column) -> Column:
        return struct(shiftright(packed, 32), packed % 2**32).cast(
            "struct<first: int, lines: int>"
        )

    return transform(operation(pack_chunks(left), pack_chunks(right)), unpack_chunk)


def chunk_lines(
    lines: Column, window_lines: int = WINDOW_LINES, cut_one_in: int = CUT_ONE_IN
) -> Column:
    """Split an array of lines into content-defined chunks: structs of `first` (start index) and `lines` (length).

    A line is a candidate boundary if the cyclic polynomial hash of the `window_lines` lines ending with it is a
    multiple of `cut_one_in`. A candidate starts a new chunk unless the previous line is also a candidate or the split
    would leave a single line at either end. As a result, only a one-line text produces a one-line chunk.
    """
    if not 1 <= window_lines < 64 or cut_one_in < 2:
        raise ValueError("window_lines must be from 1 to 63, and cut_one_in at least 2")

    def rotate_left(value: Column, bits: int) -> Column:
        return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))

    def flag_candidates(hashes: Column) -> Column:
        def is_candidate(_: Column, index: Column) -> Column:
            window = (
                rotate_left(coalesce(get(hashes, index - lag), lit(0)), lag)
                for lag in range(window_lines)
            )
            return (
                reduce(lambda left, right: left.bitwiseXOR(right), window) % cut_one_in
                == 0
            )

        return transform(hashes, is_candidate)

    def find_starts(flags: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return (
                index.between(2, size(flags) - 2)
                & get(flags, index)
                & ~get(flags, index - 1)
            )

        return F.filter(
            sequence(lit(0), size(flags) - 1),
            lambda index: (index == 0) | is_boundary(index),
        )

    def build_chunks(starts: Column) -> Column:
        def build_chunk(start: Column, index: Column) -> Column:
            end = coalesce(get(starts, index + 1), size(lines))
            return struct(start.alias("first"), (end - start).alias("lines"))

        return transform(starts, build_chunk)

    return bind(
        bind(
            bind(transform(lines, lambda line: xxhash64(line)), flag_candidates),
            find_starts,
        ),
        build_chunks,
    )


def _line_pair_chunks(lines: Column) -> Column:
    """Return overlapping chunks that span each pair of consecutive non-blank lines."""

    def build_pairs(non_blank_indices: Column) -> Column:
        def build_pair(last: Column, index: Column) -> Column:
            first = get(non_blank_indices, index)
            return struct(first.alias("first"), (last - first + 1).alias("lines"))

        return transform(
            F.slice(non_blank_indices, 2, size(non_blank_indices)), build_pair
        )

    return bind(
        array_compact(
            transform(lines, lambda line, i: when(_trim_whitespace(line) != "", i))
        ),
        build_pairs,
    )


def _explode_chunks(
    texts: DataFrame,
    chunk_fn: Callable[[Column], Column],
    value_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return one (`KEY`, chunk, value) row for each chunk that `chunk_fn` produces from a text's lines."""

    def build_entries(lines: Column) -> Column:
        return transform(
            chunk_fn(lines),
            lambda chunk: struct(
                chunk.alias("chunk"),
                value_fn(_get_chunk_text(lines, chunk)).alias("value"),
            ),
        )

    return texts.select(*KEY, inline(bind(_split_lines(col("text")), build_entries)))


def _find_candidate_chunks(
    corpus: Corpus, window_lines: int, cut_one_in: int
) -> DataFrame:
    """Return (`KEY`, suspects): each document's multi-line chunks whose hash occurs more than once in the corpus."""
    hashed_chunks = _explode_chunks(
        corpus.texts(),
        lambda lines: _apply_set_operation(
            array_union,
            chunk_lines(lines, window_lines, cut_one_in),
            _line_pair_chunks(lines),
        ),
        lambda content: when(
            _trim_whitespace(content).contains("\n"), _digest(content)
        ),
    )
    occurrences = materialize(hashed_chunks.filter(col("value").isNotNull()))
    # Materialise the aggregate so that it joins as a plain table, which lets AQE split skewed partitions.
    duplicate_hashes = materialize(
        occurrences.groupBy("value").count().filter(col("count") > 1).select("value")
    )
    candidates = occurrences.join(duplicate_hashes, "value", "left_semi")
    return materialize(
        candidates.groupBy(*KEY).agg(collect_set("chunk").alias("suspects"))
    )


def _find_first_occurrences(corpus: Corpus, candidates: DataFrame) -> DataFrame:
    """Return (`KEY`, originals): the candidate chunks that are the first occurrence of their exact bytes."""
    texts = corpus.joined(candidates).withColumn("row_hash", corpus.row_hash)
    contents = _explode_chunks(
        texts, lambda _: col("suspects"), lambda content: content
    )
    sort_key = struct(isnull("id"), "id", "row_hash", "chunk")
    originals = (
        contents.groupBy(col("value").cast("binary"))
        .agg(F.min(sort_key).alias("place"))
        .select("place.*")
    )
    return originals.groupBy(*KEY).agg(collect_list("chunk").alias("originals"))


def _covered_line_indices(chunks: Column) -> Column:
    """Return the distinct indices of the lines covered by the chunks."""
    indices = transform(
        chunks,
        lambda chunk: sequence(chunk["first"], chunk["first"] + chunk["lines"] - 1),
    )
    return array_distinct(flatten(indices))


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    """Rebuild the text without the lines at `removed_indices`."""
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")


def _count_affected_chunks(chunks: Column, line_indices: Column) -> Column:
    """Count the chunks that contain any of `line_indices`. The chunks must partition the text."""
    chunk_ids = flatten(
        transform(chunks, lambda chunk: array_repeat(chunk["first"], chunk["lines"]))
    )
    return bind(
        chunk_ids,
        lambda ids: size(
            array_distinct(transform(line_indices, lambda i: get(ids, i)))
        ),
    )


def remove_repeated_chunks(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    cut_one_in: int = CUT_ONE_IN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove runs of two or more lines that are byte-for-byte duplicates of an earlier run, keeping every row.

    Adds `n_removed_chunks` (the number of `chunk_lines` chunks fully or partly removed) and `n_removed_lines`.
    Occurrences are ordered by document id (nulls last, ties broken by row hash), then by position in the document.
    Rows that are identical in all columns count as one document and get the same result. Lines are split on U+000A.
    A run needs two non-blank lines, and its leading or trailing blank lines are removed only as part of a whole chunk.
    Null, empty and one-line texts are thus unchanged, while a full duplicate of a longer text keeps at most blank lines.
    """
    corpus = Corpus(docs, id_col, text=text_col)
    candidates = _find_candidate_chunks(corpus, window_lines, cut_one_in)
    duplicates = _apply_set_operation(array_except, col("suspects"), col("originals"))
    annotated = corpus.joined(
        candidates, _find_first_occurrences(corpus, candidates)
    ).withColumn("removed", _covered_line_indices(duplicates))
    text, removed = col("text"), col("removed")

    def when_changed(lines_fn: Callable[[Column], Column]) -> Column:
        return when(size(removed) > 0, bind(_split_lines(text), lines_fn))

    deduplicated_text = when_changed(
        lambda lines: _remove_lines(lines, removed)
    ).otherwise(text)
    n_affected = when_changed(
        lambda lines: _count_affected_chunks(
            chunk_lines(lines, window_lines, cut_one_in), removed
        )
    )
    return corpus.restore(
        annotated.withColumns(
            {"text": deduplicated_text, "touched": n_affected.otherwise(0)}
        ),
        n_removed_chunks=col("touched").cast("bigint"),
        n_removed_lines=size(removed).cast("bigint"),
    )


def drop_repeated_chunks(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    cut_one_in: int = CUT_ONE_IN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply `remove_repeated_chunks`, drop the rows it empties, and return only the input columns."""
    corpus = Corpus(docs, id_col, text=text_col)
    deduplicated = remove_repeated_chunks(
        corpus.rows, window_lines, cut_one_in, id_col="id"
    )
    return corpus.restore(
        deduplicated.filter((col("n_removed_lines") == 0) | (col("text") != ""))
    )
