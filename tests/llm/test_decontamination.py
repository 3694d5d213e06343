from __future__ import annotations

import re
from collections import Counter

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_join

from tallyflow.llm.automaton import SuffixAutomaton
from tallyflow.llm.decontamination import decontaminate, find_contamination
from tallyflow.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.llm.corpora import (
    assert_columns_pass_through,
    docs_frame,
    edge_case_docs,
    make_line,
    with_conflicting_columns,
)
from tests.support import (
    collect_row_counts,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"
LONG_ITEM = " ".join(f"w{number}" for number in range(30))

BENCHMARK = [
    (2, LONG_ITEM),
    (10, f"Another start, {LONG_ITEM[:60]}"),
    (3, "A short item"),
    (3, "same id twice"),
    (4, "one"),
    (None, "item without id"),
    (5, None),
    (6, "?!"),
    (7, edge_case_docs()[7][1]),
]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK:
        item_tokens = tokenize(item_text)
        width = min(10, len(item_tokens))
        windows = {
            tuple(item_tokens[start : start + width])
            for start in range(len(item_tokens) - width + 1)
            if item_tokens
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in windows:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        ",".join(sorted(map(str, matched_ids - {None}))),
    )


def item_words(start, end):
    return " ".join(LONG_ITEM.split()[start:end])


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_df(spark, BENCHMARK, ITEMS_SCHEMA)


sequences = st.lists(st.integers(0, 2), max_size=14)


@given(st.lists(st.tuples(sequences, st.integers(1, 5)), max_size=4), sequences)
def test_automaton_finds_every_window_and_longest_match(items, stream):
    automaton = SuffixAutomaton(
        [(item_id, symbols, width) for item_id, (symbols, width) in enumerate(items)]
    )
    spans = [(start, end) for end in range(len(stream) + 1) for start in range(end)]
    substring_matches = {
        (start, end, item_id)
        for start, end in spans
        for item_id, (symbols, _) in enumerate(items)
        if bytes(stream[start:end]) in bytes(symbols)
    }
    actual = {
        (start, end, item_id)
        for start, end, item_ids in automaton.windows_in(stream)
        for item_id in item_ids
    }
    assert actual == {
        (start, end, item_id)
        for start, end, item_id in substring_matches
        if end - start == items[item_id][1]
    }
    for position, (_, length) in enumerate(automaton.longest_matches(stream), 1):
        assert length == max(
            (end - start for start, end, _ in substring_matches if end == position),
            default=0,
        )


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_matches_brute_force_reference(spark, benchmark, part_bytes):
    rows = [
        (1, f"{make_line(1, 20)} {LONG_ITEM.upper()} {make_line(2, 20)}"),
        (2, f"{item_words(0, 9)} gap {item_words(9, 18)}"),
        (3, f"{item_words(20, 30)}; {item_words(2, 12).replace(' ', '-')}"),
        (4, "a SHORT_item, same id twice and an item without id"),
        (5, item_words(0, 5)),
        (6, item_words(5, 10)),
        *edge_case_docs(),
    ]
    result = find_contamination(
        docs_frame(spark, rows), benchmark, part_bytes=part_bytes
    )
    assert collect_row_counts(
        result.select("doc_id", "n_words", "n_hit", array_join("items", ","))
    ) == Counter((doc_id, *reference_contamination(text)) for doc_id, text in rows)


def test_removes_contaminated_spans_without_a_shuffle(spark, benchmark):
    docs = create_df(
        spark,
        [(1, f"Süß: «x» {item_words(3, 15)}. Then (a short item) ends.")],
        "doc_id bigint, text string",
    )
    result = find_contamination(docs, benchmark)
    assert result.select("text", "spans").collect() == [
        ("Süß: «x» . Then () ends.", [(2, 14), (15, 18)])
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_short_match_counts_when_it_meets_item_coverage_threshold(spark, benchmark):
    docs = docs_frame(spark, [(1, item_words(24, 30)), (2, item_words(25, 30))])
    result = find_contamination(
        docs, benchmark.filter("item_id = 2"), item_coverage=0.2
    )
    assert collect_sorted_rows(result.select("doc_id", "n_hit")) == [(1, 6), (2, 0)]


def test_drops_mostly_contaminated_documents_and_preserves_clean_ones(spark, benchmark):
    rows = [
        (1, f"{LONG_ITEM} {make_line(1, 29)}"),
        (2, f"{LONG_ITEM} {make_line(1, 30)}"),
        *edge_case_docs(),
    ]
    docs = with_conflicting_columns(docs_frame(spark, rows))
    result = decontaminate(docs, benchmark.filter("item_id = 2"))
    assert result.columns == docs.columns
    assert collect_row_counts(result.select("doc_id", "text")) == Counter(
        [(2, f" {make_line(1, 30)}"), *edge_case_docs()]
    )
    assert_columns_pass_through(result)


def test_empty_tables(spark, benchmark):
    assert find_contamination(docs_frame(spark, []), benchmark).count() == 0
    result = find_contamination(
        docs_frame(spark, [(1, LONG_ITEM)]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(result) == [(1, LONG_ITEM, 30, 0, [], [])]


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = sorted(connection.sql(BENCHMARK_CONTAMINATION_SQL).fetchall())
    assert collect_sorted_rows(benchmark_contamination(spark, medium_dir)) == expected
    assert any(row[-1] for row in expected)
