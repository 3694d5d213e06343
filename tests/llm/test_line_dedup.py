from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise
from unittest import mock

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from tallyflow.llm import line_dedup
from tallyflow.llm.line_dedup import remove_repeated_chunks
from tallyflow.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    assert_columns_pass_through,
    docs_frame,
    edge_case_docs,
    make_paragraphs,
    read_stored_docs,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, get_physical_plan, collect_sorted_rows

PASSAGE = make_paragraphs(7, 40)


def reference_chunks(text):
    lines = text.split("\n")
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    is_candidate = [
        (line_hash ^ prev_hash >> 63) % 2 == 0
        for prev_hash, line_hash in zip([0, *hashes], hashes)
    ]
    boundaries = [
        0,
        *(
            i
            for i in range(2, len(lines) - 1)
            if is_candidate[i] and not is_candidate[i - 1]
        ),
        len(lines),
    ]
    return [tuple(lines[start:end]) for start, end in zip(boundaries, boundaries[1:])]


def reference_deduplicate(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, line_chunk_ids, spans, removed_indices = (
            text.split("\n"),
            [],
            set(),
            set(),
        )
        for chunk_id, chunk in enumerate(reference_chunks(text)):
            spans.add((len(line_chunk_ids), len(line_chunk_ids) + len(chunk)))
            line_chunk_ids += [chunk_id] * len(chunk)
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        for start, end in sorted(
            spans | {(first, last + 1) for first, last in pairwise(non_blank_indices)}
        ):
            span_lines = tuple(lines[start:end])
            if (
                span_lines in seen
                and sum(bool(line.strip(" \t\r")) for line in span_lines) > 1
            ):
                removed_indices.update(range(start, end))
            seen.add(span_lines)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, deduplicated_text, len(
            {line_chunk_ids[i] for i in removed_indices}
        ), len(removed_indices)


@pytest.fixture(scope="module")
def rows():
    shifted_rows = [
        (n, f"{make_paragraphs(100 + n, n)}\n{PASSAGE}\n{make_paragraphs(200 + n, 3)}")
        for n in range(1, 9)
    ]
    return [
        *shifted_rows,
        (20, make_paragraphs(8, 6)),
        (21, make_paragraphs(8, 6)),
        (22, f"{make_paragraphs(9, 30)}\n{make_paragraphs(9, 30)}"),
        (23, "one line"),
        (24, "one line"),
        (25, "one line\n"),
        (26, "one line\n"),
        (27, make_paragraphs(8, 6).upper()),
    ]


def test_matches_sequential_reference(spark, rows):
    assert collect_sorted_rows(remove_repeated_chunks(docs_frame(spark, rows))) == list(
        reference_deduplicate(rows)
    )


def test_removes_duplicate_passage_at_any_offset_and_preserves_other_lines(spark, rows):
    texts = dict(
        collect_sorted_rows(
            remove_repeated_chunks(docs_frame(spark, rows)).select("doc_id", "text")
        )
    )
    passage_lines = set(PASSAGE.split("\n"))
    assert PASSAGE in texts[1]
    for doc_id, text in rows[1:8]:
        removed_lines = set(text.split("\n")) - set(texts[doc_id].split("\n"))
        assert removed_lines == passage_lines
    assert (texts[21], texts[24], texts[26]) == ("", "one line", "one line\n")


@pytest.mark.parametrize("gap", ["\n", "\n\n \n"])
def test_fully_removes_short_duplicate_passages_at_any_offset(spark, gap):
    rng, rows, expected = random.Random(1), [], []
    for n in range(70):
        passage = make_paragraphs(1000 + n, 2 + n % 7).replace("\n", gap).split("\n")
        for copy_index in range(3):
            doc_id = 3 * n + copy_index
            unique_lines = make_paragraphs(2000 + doc_id, rng.randint(1, 12)).split(
                "\n"
            )
            offset = rng.randint(0, len(unique_lines))
            rows.append(
                (
                    doc_id,
                    "\n".join(unique_lines[:offset] + passage + unique_lines[offset:]),
                )
            )
            expected.append(
                (doc_id, "\n".join(unique_lines), len(passage))
                if copy_index
                else (*rows[-1], 0)
            )
    assert (
        collect_sorted_rows(
            remove_repeated_chunks(docs_frame(spark, rows)).drop("n_removed_chunks")
        )
        == expected
    )


def test_overlapping_duplicates_keep_first_occurrence_of_each_line(spark):
    rows = [
        (1, "a\nb\nx\na\nb\ny"),
        (2, "c\nc\nc\nc"),
        (3, "b\nz\na"),
        (4, "w\na\nb\nz"),
    ]
    result = remove_repeated_chunks(docs_frame(spark, rows)).drop("n_removed_chunks")
    assert collect_sorted_rows(result) == [
        (1, "a\nb\nx\ny", 2),
        (2, "c", 3),
        (3, "b\nz\na", 0),
        (4, "w", 3),
    ]


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, rows):
    with mock.patch.object(
        line_dedup, "_digest", lambda content: xxhash64(content) % 2
    ):
        assert collect_sorted_rows(
            remove_repeated_chunks(docs_frame(spark, rows))
        ) == list(reference_deduplicate(rows))


def test_edge_case_rows(spark):
    result = remove_repeated_chunks(
        with_conflicting_columns(docs_frame(spark, edge_case_docs()))
    )
    # Only the copies with a null id sort after an identical text. Fully duplicate rows count as one document.
    expected = [
        (doc_id, "" if doc_id is None and text else text)
        for doc_id, text in edge_case_docs()
    ]
    assert collect_row_counts(result.select("doc_id", "text")) == Counter(expected)
    assert_columns_pass_through(result)


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_large_inputs_shuffle_text_once(spark, rows, tmp_path):
    docs_frame(spark, rows).withColumn("lang", lit("xx")).write.parquet(
        path := str(tmp_path / "docs")
    )
    result = remove_repeated_chunks(spark.read.parquet(path)).drop("lang")
    assert sorted(map(tuple, result.collect())) == list(reference_deduplicate(rows))
    assert (
        get_physical_plan(result)
        .partition("== Initial Plan ==")[0]
        .count("FileScan parquet [doc_id")
        == 1
    )


def test_empty_table(spark):
    assert remove_repeated_chunks(docs_frame(spark, [])).count() == 0


def test_query_matches_reference_on_full_table(spark, small_dir):
    assert collect_sorted_rows(deduplicated_lines(spark, small_dir)) == list(
        reference_deduplicate(read_stored_docs(small_dir))
    )
