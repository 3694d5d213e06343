from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from tallyflow.llm.batches import rebatch_by_group
from tallyflow.llm.frames import Corpus
from tallyflow.llm.queries import deduplicated_substrings
from tallyflow.llm.substring_dedup import (
    _find_candidate_ranges,
    remove_repeated_substrings,
)
from tallyflow.llm.suffix_array import build_lcp_array, build_suffix_array
from tallyflow.llm.windows import ByteWindows
from tallyflow.llm.winnowing import compute_keyed_ranges
from tests.counters import find_shuffles_with_column
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_columns_pass_through,
    digest,
    docs_frame,
    edge_case_docs,
    make_line,
    read_stored_docs,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes)
repetitive_bytes = st.builds(
    lambda pattern, repeats, suffix: pattern * repeats + suffix,
    small_alphabet_bytes,
    st.integers(1, 9),
    small_alphabet_bytes,
)


def remove_duplicate_substrings_reference(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[offset : offset + min_bytes]
        for text in texts
        for offset in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for offset in range(len(text) - min_bytes + 1):
            if counts[text[offset : offset + min_bytes]] > 1:
                mask[offset : offset + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        yield doc_id, len(text), tuple(
            match.span() for match in re.finditer(b"x+", mask)
        ), kept_bytes


def remove_duplicate_passages_reference(rows, min_bytes, min_words):
    texts = [(text or "").encode() for _, text in rows]

    def iter_word_windows(text):
        words = text.lower().split()
        word_spans = [match.span() for match in re.finditer(rb"\S+", text)]
        for i in range(len(words) - min_words + 1):
            yield b" ".join(words[i : i + min_words]), word_spans[i][0], word_spans[
                i + min_words - 1
            ][1]

    counts = Counter(
        window for text in texts for window, _, _ in iter_word_windows(text)
    )
    for (doc_id, _, spans, _), text in zip(
        remove_duplicate_substrings_reference(rows, min_bytes), texts
    ):
        mask = bytearray(len(text))
        for window, start, end in iter_word_windows(text):
            if counts[window] > 1:
                mask[start:end] = b"x" * (end - start)
        passages = tuple(match.span() for match in re.finditer(b"x+", mask))
        for start, end in spans:
            mask[start:end] = b"x" * (end - start)
        yield doc_id, passages, bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )


def make_short_words(seed, count):
    """Return `count` random three-letter words separated by spaces."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=3)) for _ in range(count))


def collect_passage_results(result_df):
    rows = result_df.select("doc_id", "passages", "remainder").collect()
    return Counter(
        (doc_id, tuple(map(tuple, passages)), bytes(remainder))
        for doc_id, passages, remainder in rows
    )


def outcome(result_df):
    rows = result_df.select("doc_id", "n_bytes", "spans", "kept").collect()
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, size, spans, kept_bytes in rows
    )


@settings(deadline=None)
@given(repetitive_bytes, st.integers(1, 300))
def test_suffix_and_lcp_arrays_match_naive_sort(data, limit):
    text = np.frombuffer(data, np.uint8)
    suffix_array, rank = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    assert rank[suffix_array].tolist() == list(range(len(data)))
    suffixes = [data[start:] for start in suffix_array]
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(text, suffix_array, rank, limit).tolist() == expected_lcp


@settings(deadline=None)
@given(repetitive_bytes, st.sampled_from([2, 1 << 16, 1 << 23]))
def test_suffix_array_matches_for_word_ids_and_bytes_with_same_ordering(data, factor):
    text = np.frombuffer(data, np.uint8)
    word_ids = text.astype(np.int32) * factor
    suffix_array, rank = build_suffix_array(word_ids)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    assert (
        build_lcp_array(word_ids, suffix_array, rank, 51).tolist()
        == build_lcp_array(text, suffix_array, rank, 51).tolist()
    )


@settings(deadline=None)
@given(st.lists(repetitive_bytes, max_size=4), st.integers(1, 24))
def test_winnowing_covers_each_window_once_without_missing_duplicates(texts, length):
    covered = []
    keys_by_window = defaultdict(list)
    anchor_counts = Counter()
    for text_index, start, num_windows, key, count in zip(
        *compute_keyed_ranges(pa.array(texts, pa.binary()), length)
    ):
        anchor_counts[key] += count
        for offset in range(start, start + num_windows):
            covered.append((text_index, offset))
            keys_by_window[texts[text_index][offset : offset + length]].append(key)
    assert covered == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]
    assert all(
        len(set(window_keys)) == 1 and anchor_counts[window_keys[0]] >= len(window_keys)
        for window_keys in keys_by_window.values()
    )


def test_boundary_lengths_and_edge_case_rows(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=1500))
    rows = [
        (1, f"1{passage[:400]}1 and 1{passage[500:899]}1"),
        (2, f"22{passage[:400]}2 and 2{passage[500:899]}2"),
        (3, f"{make_line(3, 80)} between {make_line(3, 80)}"),
        (4, passage[1000:1250]),
        (5, passage[1250:]),
        (6, passage[1000:]),
        (7, "z" * 400),
        (8, "y" * 401),
        (9, "é" + make_line(9, 80)),
        (10, "ĩ" + make_line(9, 80)),
        *edge_case_docs(),
    ]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(docs_frame(spark, rows))
    )
    expected = list(remove_duplicate_substrings_reference(rows, 400))
    assert [row[2] for row in expected[:2]] == [((1, 401),), ((2, 402),)]
    assert outcome(result_df) == Counter(expected)
    assert_columns_pass_through(result_df, replaced=["spans"])


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_finds_duplicate_substrings_across_hot_key_shards(spark):
    rng = random.Random(2)

    def make_padding():
        return "".join(rng.choices("\x00ab", k=12))

    rows = [
        (doc_id, f"{make_padding()}a common middle part{make_padding()}")
        for doc_id in range(300)
    ]
    result_df = remove_repeated_substrings(
        docs_frame(spark, rows), min_bytes=28, shard_bytes=2048
    )
    expected = list(remove_duplicate_substrings_reference(rows, 28))
    assert 0 < sum(bool(spans) for _, _, spans, _ in expected) < len(rows)
    assert outcome(result_df) == Counter(expected)


def test_empty_table(spark):
    assert remove_repeated_substrings(docs_frame(spark, [])).count() == 0


def test_query_reports_removed_and_kept_content(spark, small_dir):
    docs = read_stored_docs(small_dir)
    expected = zip(
        remove_duplicate_substrings_reference(docs, 400),
        remove_duplicate_passages_reference(docs, 400, 51),
    )
    assert collect_sorted_rows(deduplicated_substrings(spark, small_dir)) == [
        (doc_id, size, size - len(kept_bytes), len(spans), digest(kept_bytes))
        + (
            sum(end - start for start, end in passages),
            len(passages),
            digest(remainder),
        )
        for (doc_id, size, spans, kept_bytes), (_, passages, remainder) in expected
    ]


def test_query_detects_passages_over_50_words_and_under_400_bytes(spark, tmp_path):
    texts = [
        f"{marker} {make_short_words(count, count)} {marker}"
        for count in (50, 51)
        for marker in ("one", "two")
    ]
    docs_frame(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    original_digests = [digest(text.encode()) for text in texts]
    assert collect_sorted_rows(deduplicated_substrings(spark, str(tmp_path))) == [
        (0, 207, 0, 0, original_digests[0], 0, 0, original_digests[0]),
        (1, 207, 0, 0, original_digests[1], 0, 0, original_digests[1]),
        (2, 211, 0, 0, original_digests[2], 203, 1, digest(b"one  one")),
        (3, 211, 0, 0, original_digests[3], 203, 1, digest(b"two  two")),
    ]


def test_passages_ignore_case_and_whitespace_without_affecting_byte_dedup(spark):
    rows = [
        (1, f"é {make_short_words(1, 60)} é"),
        (2, make_short_words(1, 60).upper().replace(" ", "\r\n\t")),
        (3, f"{make_short_words(3, 51)} between {make_short_words(3, 51)}"),
        (4, make_short_words(4, 30)),
        (5, make_short_words(5, 30)),
        (6, f"{make_short_words(4, 30)} {make_short_words(5, 30)}"),
        (7, "z " * 51),
        (8, "y " * 52),
        (9, f"{'x' * 399}9 {make_short_words(9, 50)} {make_line(9, 80)}9"),
        (10, f"1{'x' * 399}9 {make_short_words(9, 50)}  {make_line(9, 80)}10"),
        *edge_case_docs(),
    ]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(docs_frame(spark, rows)), min_words=51
    )
    expected = list(remove_duplicate_passages_reference(rows, 400, 51))
    assert [len(passages) for _, passages, _ in expected[:10]] == [
        1,
        1,
        2,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    assert collect_passage_results(result_df) == Counter(expected)
    assert outcome(result_df) == Counter(
        remove_duplicate_substrings_reference(rows, 400)
    )
    assert_columns_pass_through(result_df, replaced=["spans"])


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_finds_duplicate_passages_across_hot_key_shards(spark):
    rng = random.Random(3)

    def make_padding():
        return " ".join(rng.choices(["a", "b", "ab", "ba", "\x00"], k=6))

    rows = [
        (doc_id, f"{make_padding()} {make_short_words(0, 14)} {make_padding()}")
        for doc_id in range(300)
    ]
    result_df = remove_repeated_substrings(
        docs_frame(spark, rows), shard_bytes=2048, min_words=20
    )
    expected = list(remove_duplicate_passages_reference(rows, 400, 20))
    assert 0 < sum(bool(passages) for _, passages, _ in expected) < len(rows)
    assert collect_passage_results(result_df) == Counter(expected)


def test_texts_without_words_have_no_passages(spark):
    result_df = remove_repeated_substrings(
        docs_frame(spark, [(1, None), (2, ""), (3, " \n")]), min_words=2
    )
    assert collect_passage_results(result_df) == Counter(
        [(1, (), b""), (2, (), b""), (3, (), b" \n")]
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_only_duplicate_candidates_are_shuffled_twice(spark):
    rows = [*((n, make_line(n, 100)) for n in range(50)), (50, make_line(0, 100))]
    shuffles = find_shuffles_with_column(
        "text",
        lambda: remove_repeated_substrings(
            create_df(spark, rows, DOCS_SCHEMA), min_words=51
        ),
    )
    assert sum(shuffle.rows for shuffle in shuffles) == len(rows) + 2


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_shuffle_joins_preserve_null_and_duplicate_rows(spark):
    word_duplicates = [(n, f"{n} {make_short_words(0, 51)}") for n in (1, 2)]
    byte_duplicates = [(n, make_line(3, 100).replace(" ", "")) for n in (3, 4)]
    rows = [
        *word_duplicates,
        *byte_duplicates,
        *[(None, make_line(5, 100))] * 300,
        *[(6, "short")] * 2,
        *edge_case_docs(),
    ]
    result_df = remove_repeated_substrings(docs_frame(spark, rows), min_words=51)
    assert outcome(result_df) == Counter(
        remove_duplicate_substrings_reference(rows, 400)
    )
    assert collect_passage_results(result_df) == Counter(
        remove_duplicate_passages_reference(rows, 400, 51)
    )


def test_segment_shuffle_size_stays_close_to_input_size(spark):
    rows = [(n, f"{n} {make_line(n % 10, 800)}") for n in range(20)]
    (shuffle,) = find_shuffles_with_column(
        "segment",
        lambda: remove_repeated_substrings(create_df(spark, rows, DOCS_SCHEMA)),
    )
    assert shuffle.size < 1.5 * sum(len(text.encode()) for _, text in rows)


@pytest.mark.parametrize("shard_bytes", [1 << 13, 1 << 20])
def test_overlapping_and_nearly_adjacent_duplicates_match_reference(spark, shard_bytes):
    rng, source = random.Random(4), make_line(4, 3000)

    def make_noisy_excerpt():
        start = rng.randrange(len(source))
        return "".join(
            char if rng.random() > 0.01 else "#" for char in source[start : start + 300]
        )

    rows = [
        (doc_id, "".join(make_noisy_excerpt() for _ in range(3)))
        for doc_id in range(60)
    ]
    result_df = remove_repeated_substrings(
        docs_frame(spark, rows), 40, shard_bytes, min_words=6
    )
    assert outcome(result_df) == Counter(
        remove_duplicate_substrings_reference(rows, 40)
    )
    assert collect_passage_results(result_df) == Counter(
        remove_duplicate_passages_reference(rows, 40, 6)
    )


def test_long_duplicate_texts_do_not_skew_group_sizes(spark):
    rows = [
        *((n, make_line(0, 20_000)) for n in range(3)),
        *((n, make_line(1, 20_000)) for n in range(3, 18)),
    ]
    shard_bytes = 1 << 18
    candidates_df = _find_candidate_ranges(
        Corpus(docs_frame(spark, rows), "doc_id", text="text"),
        ByteWindows,
        400,
        shard_bytes,
    )
    group_sizes_df = (
        candidates_df.select(inline("candidates.ranges")).groupBy("group").sum("size")
    )
    assert (
        max(size for _, size in collect_sorted_rows(group_sizes_df)) < shard_bytes / 4
    )


def test_shards_are_split_by_actual_segment_size():
    batch = pa.record_batch(
        {"group": range(1010), "segment": [b"x" * 5000] * 10 + [b"x"] * 1000}
    )
    shards = list(rebatch_by_group([batch], ["group"], 10_000, uneven="segment"))
    assert pa.concat_batches(shards) == batch
    assert max(shard.nbytes for shard in shards) < 16_000
