"""Exact substring deduplication: remove long repeated byte strings from a corpus using per-shard suffix arrays.

Merging the suffix arrays of arbitrary shards would require comparing all pairs of shards. Sharding by content instead
keeps the work linear without missing any matches:

1. Winnowing assigns each window a key, and equal windows get the same key. Windows whose key occurs once are pruned.
2. The remaining windows are shuffled to their key's shard as text segments. The keys of a passage mostly map to the
   same shard, so the passage is shuffled as one segment. Hot keys are salted across multiple shards.
3. Each shard builds a suffix array and uses longest common prefixes (LCP) to find its duplicate windows.
4. For salted keys, each shard emits its distinct windows in suffix order, and these sorted runs are merged using
   binary search.

Keys only determine partitioning. Window equality is always decided by comparing bytes.

The same steps find repeated word sequences, using a word-level suffix array per shard. Word windows vary in byte
size, so step 4 compares their SHA-256 digests instead.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    floor,
    get,
    inline,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyflow.functions.binding import bind
from tallyflow.llm.batches import (
    flatten_to_bytes,
    lengths_to_offsets,
    split_batches,
    lengths_to_indices,
    find_run_bounds,
    flag_run_starts,
    rebatch_by_group,
    with_computed_columns,
)
from tallyflow.llm.frames import KEY, Corpus, materialize
from tallyflow.llm.suffix_array import group_equal_windows
from tallyflow.llm.windows import ByteWindows, WindowType, WordWindows
from tallyflow.llm.winnowing import RANGES_PER_BYTE, compute_keyed_ranges
from tallyflow.schemas import as_struct
from tallyflow.session import defaults, shuffle_partitions, tracked_scratch

MIN_BYTES = 400
SHARD_BYTES = 1 << 20

# A key is salted if its segments would exceed this fraction of a shard.
_HOT_KEY_FRACTION = 1 / 8

# Approximate number of window bytes that a task merges at a time.
_MERGE_BYTES = 16 << 20

# Lets AQE split skewed join partitions even if that adds a shuffle to the next step.
_SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# A byte range (`start`, `size`) covered by consecutive windows of a document.
_RANGES_SCHEMA = "row_hash bigint, id bigint, start int, size int"

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = f"n_bytes bigint, spans {_SPANS_TYPE}, kept binary"
_RESULT_WITH_PASSAGES_SCHEMA = (
    f"{_RESULT_SCHEMA}, passages {_SPANS_TYPE}, remainder binary"
)

# Maps each search's result column name to its window type and window length.
SearchSpecs = dict[str, tuple[WindowType, int]]


def _build_range_batch(
    docs: pa.RecordBatch, start: np.ndarray, size: np.ndarray, **extra: pa.Array
) -> pa.RecordBatch:
    key_cols = {name: docs[name] for name in KEY}
    return pa.record_batch(
        {
            **key_cols,
            "start": start.astype(np.int32),
            "size": size.astype(np.int32),
            **extra,
        }
    )


def _assign_groups(ranges_df: DataFrame, group_bytes: float) -> DataFrame:
    """Add each range's shard partitioning key, `group`, and a `spread` flag for keys salted across multiple groups.

    Unsalted keys are grouped by the text block of their first occurrence, which colocates the keys of a repeated
    passage. More frequent keys use smaller blocks, which keeps each group close to `group_bytes`.
    """
    num_salts = ceil(col("key_bytes") / group_bytes)
    salted_df = ranges_df.withColumns(
        {
            "spread": num_salts > 1,
            "part": pmod(xxhash64("row_hash", "start"), num_salts),
        }
    )
    first_range = F.min(struct("row_hash", "start", "size")).over(
        Window.partitionBy("key", "part")
    )
    # Round up to a power of four so that adjacent keys usually get the same frequency.
    freq = F.pow(4, floor(log(4.0, col("key_bytes") / col("first.size"))) + 1)
    block = floor(col("first.start") * freq * RANGES_PER_BYTE / group_bytes)
    group = when(col("spread"), xxhash64("key", "part")).otherwise(
        xxhash64("first.row_hash", freq, block)
    )
    return salted_df.withColumn("first", first_range).withColumn("group", group)


def _merge_ranges(ranges: Column) -> Column:
    """Merge a text's sorted ranges wherever they share a group and have no missing windows between them."""

    def find_boundaries(step: int) -> Column:
        def is_boundary(current: Column, index: Column) -> Column:
            other = get(ranges, index + step)
            return (
                other.isNull()
                | (other["number"] != current["number"] + step)
                | (other["group"] != current["group"])
            )

        return F.filter(ranges, is_boundary)

    def merge_endpoints(first: Column, last: Column) -> Column:
        return first.withField(
            "size", last["start"] + last["size"] - first["start"]
        ).dropFields("number")

    return zip_with(find_boundaries(-1), find_boundaries(1), merge_endpoints)


def _find_candidate_ranges(
    corpus: Corpus, window_type: WindowType, length: int, shard_bytes: int
) -> DataFrame:
    """Return (`KEY`, candidates): each row's number of `copies` and its `ranges` whose keys occur more than once."""

    def winnow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            windows = window_type(batch["text"], length)
            text_idx, first, count, key, anchors = compute_keyed_ranges(
                windows.sketch, length
            )
            extra = {
                "number": lengths_to_indices(np.bincount(text_idx))[1],
                "key": key,
                "anchors": anchors,
            }
            yield _build_range_batch(
                batch.select(KEY).take(text_idx),
                *windows.extents(text_idx, first, count),
                **extra,
            )

    ranges_df = materialize(
        corpus.texts().mapInArrow(
            winnow, f"{_RANGES_SCHEMA}, number int, key bigint, anchors bigint"
        )
    )
    counts_df = ranges_df.groupBy("key").agg(
        F.sum("anchors").alias("anchors"), F.sum("size").alias("key_bytes")
    )
    # Materialize the counts so that they join as a plain table, which lets AQE split the hot keys.
    matched_df = ranges_df.join(
        materialize(counts_df.filter(col("anchors") > 1).drop("anchors")).hint(
            "shuffle_hash"
        ),
        "key",
    )
    sorted_ranges = sort_array(
        collect_set(struct("number", "start", "size", "group", "spread"))
    )
    grouped_df = _assign_groups(matched_df, shard_bytes * _HOT_KEY_FRACTION)
    doc_ranges_df = grouped_df.groupBy(*KEY).agg(
        sorted_ranges.alias("ranges"), F.count("*").alias("seen")
    )
    copies = (col("seen") / F.size("ranges")).cast("bigint")
    candidates = struct(
        copies.alias("copies"), _merge_ranges(col("ranges")).alias("ranges")
    )
    with defaults(doc_ranges_df.sparkSession, _SKEW_JOIN_CONF):
        return materialize(doc_ranges_df.select(*KEY, candidates.alias("candidates")))


def _with_candidates(corpus: Corpus, searches: SearchSpecs, shard_bytes: int) -> Corpus:
    """Add a candidates column for each search. The join is materialized so that all later steps can reuse it."""
    with tracked_scratch() as scratch_dirs:
        candidate_dfs = [
            _find_candidate_ranges(corpus, *spec, shard_bytes).toDF(*KEY, name)
            for name, spec in searches.items()
        ]
    joined_df = materialize(corpus.joined(*candidate_dfs))
    for scratch_dir in scratch_dirs:
        scratch_dir.remove()
    return corpus.with_rows(joined_df)


def _extract_segments(corpus: Corpus, candidates: Column) -> DataFrame:
    """Extract the bytes of each candidate range, along with its `group` and `spread` flag."""
    fields = (candidates[name].alias(name) for name in ("copies", "ranges"))
    df = corpus.rows.select(
        corpus.row_hash.alias("row_hash"), col("id").cast("bigint"), "text", *fields
    )
    # Only rows with multiple copies need to be shuffled for deduplication.
    deduped_df = df.filter(col("copies") == 1).unionByName(
        df.filter(col("copies") > 1).dropDuplicates(list(KEY))
    )

    def slice_segment(data: Column, span: Column) -> Column:
        return span.withField(
            "segment", substring(data, span["start"] + 1, span["size"])
        ).dropFields("size")

    segments = bind(
        col("text").cast("binary"),
        lambda data: transform("ranges", lambda span: slice_segment(data, span)),
    )
    return deduped_df.select(*KEY, "copies", inline(segments))


def _search_shard(
    shard: pa.RecordBatch, window_type: WindowType, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of windows duplicated within the shard, then its sorted run for the cross-shard merge."""
    encoded = shard["segment"].dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    start = shard["start"].to_numpy()
    windows = window_type(encoded.dictionary, length)
    symbols = windows.symbols
    offsets = windows.offsets
    segment, position = lengths_to_indices(np.diff(offsets))
    starts, window_ids = group_equal_windows(
        symbols, position + length <= np.diff(offsets)[segment], length
    )

    copies = np.bincount(segment_ids, shard["copies"].to_numpy())
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[starts] = (
        np.bincount(window_ids, copies[segment[starts]])[window_ids] > 1
    )
    bounds = find_run_bounds(is_repeated, segment)
    range_starts, counts = (
        values[is_repeated[bounds[:-1]]] for values in (bounds[:-1], np.diff(bounds))
    )
    byte_offset, size = windows.extents(
        segment[range_starts], position[range_starts], counts
    )
    ranges_per_segment = np.bincount(segment[range_starts], minlength=len(copies))
    row, ordinal = lengths_to_indices(ranges_per_segment[segment_ids])
    range_idx = lengths_to_offsets(ranges_per_segment)[segment_ids[row]] + ordinal
    run_col_types = {"run": pa.int64(), "place": pa.int64(), "window": pa.binary()}
    nulls = {name: pa.nulls(len(row), dtype) for name, dtype in run_col_types.items()}
    yield _build_range_batch(
        shard.select(KEY).take(row),
        start[row] + byte_offset[range_idx],
        size[range_idx],
        **nulls,
    )

    first_row = np.unique(segment_ids, return_index=True)[1]
    unique_starts = starts[flag_run_starts(window_ids)]
    unique_starts = unique_starts[
        shard["spread"].to_numpy(zero_copy_only=False)[
            first_row[segment[unique_starts]]
        ]
    ]
    for chunk in np.array_split(
        np.arange(len(unique_starts)),
        1 + len(unique_starts) * window_type.name_bytes(length) // _MERGE_BYTES,
    ):
        indices, keys = windows.sorted_names(unique_starts[chunk])
        row = first_row[segment[indices]]
        run_id = np.full(
            len(indices), zlib.crc32(flatten_to_bytes(encoded.dictionary)[0])
        )
        byte_offset, size = windows.extents(
            segment[indices], position[indices], np.ones_like(indices)
        )
        yield _build_range_batch(
            shard.select(KEY).take(row),
            start[row] + byte_offset,
            size,
            run=run_id,
            place=chunk,
            window=keys,
        )


def _window_keys(run: pa.RecordBatch, length: int) -> np.ndarray:
    return np.frombuffer(flatten_to_bytes(run["window"])[0], f"S{length}")


def _merge_runs(
    runs: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield windows found in multiple strictly increasing runs, merging and deduplicating runs of similar size."""
    stack: list[pa.RecordBatch] = []

    def merge_top() -> pa.RecordBatch:
        small, large = stack.pop(), stack.pop()
        probe_keys = _window_keys(small, length)
        keys = _window_keys(large, length)
        positions = np.searchsorted(keys, probe_keys)
        is_duplicate = keys[np.minimum(positions, len(keys) - 1)] == probe_keys
        order = np.insert(
            np.arange(len(keys)),
            positions[~is_duplicate],
            len(keys) + np.flatnonzero(~is_duplicate),
        )
        stack.append(pa.concat_batches([large, small]).take(order))
        return pa.concat_batches(
            [large.take(positions[is_duplicate]), small.filter(is_duplicate)]
        )

    for run in runs:
        stack.append(run)
        while len(stack) > 1 and 2 * len(stack[-1]) >= len(stack[-2]):
            yield merge_top()
    while len(stack) > 1:
        yield merge_top()


def _find_cross_shard_duplicates(runs_df: DataFrame, length: int) -> DataFrame:
    """Return the ranges of windows emitted by multiple shards. Runs are hash-partitioned to colocate equal windows."""

    def split_sorted_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _window_keys(batch, length)
            run_ids = np.cumsum(np.append(0, keys[1:] <= keys[:-1]))
            yield from (
                batch[start:end]
                for start, end in pairwise(
                    find_run_bounds(run_ids, batch["bucket"].to_numpy())
                )
            )

    def merge_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(
            split_sorted_runs(batches), key=lambda run: run["bucket"][0].as_py()
        ):
            yield from (
                matches.select([*KEY, "start", "size"])
                for matches in _merge_runs(runs, length)
                if len(matches)
            )

    num_buckets = max(
        runs_df.count() * length // _MERGE_BYTES,
        4 * shuffle_partitions(runs_df.sparkSession),
    )
    bucketed_df = runs_df.withColumn(
        "bucket", pmod(xxhash64("window"), lit(num_buckets))
    ).repartition("bucket")
    return bucketed_df.sortWithinPartitions("bucket", "run", "place").mapInArrow(
        merge_buckets, _RANGES_SCHEMA
    )


def _find_repeated_ranges(
    segments_df: DataFrame, window_type: WindowType, length: int, shard_bytes: int
) -> DataFrame:
    """Return (`KEY`, repeated): the ranges of each document's duplicate windows. Only this result stays on disk."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_group(
            batches, ["group"], shard_bytes, uneven="segment"
        ):
            yield from _search_shard(shard, window_type, length)

    with tracked_scratch() as scratch_dirs:
        shards_df = segments_df.repartition(
            shuffle_partitions(segments_df.sparkSession), "group"
        ).sortWithinPartitions("group")
        results_df = materialize(
            shards_df.mapInArrow(
                search_partition,
                f"{_RANGES_SCHEMA}, run bigint, place bigint, window binary",
            )
        )
    in_shard_df = results_df.filter(col("run").isNull()).select(*KEY, "start", "size")
    repeated_df = in_shard_df.union(
        _find_cross_shard_duplicates(
            results_df.filter(col("run").isNotNull()), window_type.name_bytes(length)
        )
    )
    doc_ranges_df = materialize(
        repeated_df.groupBy(*KEY).agg(
            collect_set(struct("start", "size")).alias("repeated")
        )
    )
    for scratch_dir in scratch_dirs:
        scratch_dir.remove()
    return doc_ranges_df


def _ranges_to_spans(ranges: pa.Array) -> list[list[tuple[int, int]]]:
    spans = [[] for _ in range(len(ranges))]
    for row in np.flatnonzero(ranges.is_valid()):
        starts, sizes = (field.to_numpy() for field in ranges[row].values.flatten())
        starts, ends = np.sort(starts), np.sort(starts + sizes)
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        spans[row] = list(
            zip(
                starts[np.append(0, gaps + 1)].tolist(),
                ends[np.append(gaps, -1)].tolist(),
            )
        )
    return spans


def _remove_spans(text: bytes, *spans: list[tuple[int, int]]) -> bytes:
    """Return `text` with all spans removed. Spans may overlap."""
    starts, ends = (
        sorted(span[endpoint] for span in chain(*spans)) for endpoint in (0, 1)
    )
    return b"".join(text[start:end] for start, end in zip([0, *ends], [*starts, None]))


def _remove_repeated_ranges(
    texts: pa.Array, repeated: pa.Array, repeated_words: pa.Array | None = None
) -> list:
    text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    spans = _ranges_to_spans(repeated)
    results = [
        list(map(len, text_bytes)),
        spans,
        list(map(_remove_spans, text_bytes, spans)),
    ]
    if repeated_words is not None:
        passages = _ranges_to_spans(repeated_words)
        results += [passages, list(map(_remove_spans, text_bytes, spans, passages))]
    return results


def remove_repeated_substrings(
    docs_df: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` bytes that occur more than once in the corpus, keeping every row.

    All occurrences are removed, including overlapping ones and repeats within a single text. Texts are compared as
    UTF-8, and matches never cross document boundaries. Adds `n_bytes`, `spans` (the maximal removed ranges, as
    end-exclusive byte offsets) and `kept` (the remaining bytes); a removal may split a multi-byte character. Null text
    is treated as empty. IDs may be null or duplicated, and a duplicate row counts as another occurrence of its text.
    `shard_bytes` bounds task memory and does not affect the result.

    A passage of many short words can be smaller than `min_bytes`. Set `min_words` to also find repeated sequences of
    that many words, ignoring whitespace differences and ASCII case. This leaves the columns above unchanged and adds
    `passages` (byte offsets, like `spans`) and `remainder` (the bytes outside both `spans` and `passages`).
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if min_words is not None and min_words < 2:
        raise ValueError("min_words must be at least 2")
    searches, schema = {"in_bytes": (ByteWindows, min_bytes)}, _RESULT_SCHEMA
    if min_words is not None:
        searches, schema = (
            searches | {"in_words": (WordWindows, min_words)},
            _RESULT_WITH_PASSAGES_SCHEMA,
        )
    corpus = _with_candidates(
        Corpus(docs_df, id_col, text=text_col), searches, shard_bytes
    )
    repeated_dfs = [
        _find_repeated_ranges(
            _extract_segments(corpus, col(name)), *spec, shard_bytes
        ).toDF(*KEY, name)
        for name, spec in searches.items()
    ]
    # Rows without candidates have no repeats, so they skip the join to avoid shuffling their text again.
    has_candidates = coalesce(*(col(name)["copies"] for name in searches)).isNotNull()
    candidate_df, unique_df = (
        corpus.rows.filter(cond).drop(*searches)
        for cond in (has_candidates, ~has_candidates)
    )
    combined_df = (
        corpus.with_rows(candidate_df)
        .joined(*repeated_dfs)
        .unionByName(unique_df, allowMissingColumns=True)
    )
    deduped_df = with_computed_columns(
        combined_df,
        ["text", *searches],
        lambda: _remove_repeated_ranges,
        schema,
        unique_df.columns,
    )
    return corpus.restore(
        deduped_df, **{name: col(name) for name in as_struct(schema).names}
    )
