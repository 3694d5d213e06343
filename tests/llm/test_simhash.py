from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, combinations_with_replacement

import pytest
import xxhash

from tallyflow.llm.queries import simhash_groups
from tallyflow.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    assert_columns_pass_through,
    docs_frame,
    edge_case_docs,
    make_line,
    read_stored_docs,
    with_conflicting_columns,
)
from tests.llm.graphs import reference_connected_components
from tests.support import collect_row_counts, create_df, collect_sorted_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_fingerprint_reference(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def group_near_duplicates_reference(rows):
    fingerprints = [compute_fingerprint_reference(text) for _, text in rows]
    roots = reference_connected_components(
        pair
        for pair in combinations_with_replacement(fingerprints, 2)
        if hamming_distance(*pair) <= 2
    )
    root_doc_pairs = [
        (roots[value], doc_id)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    group_ids = dict(sorted(root_doc_pairs, reverse=True))
    return [
        (doc_id, value, group_ids.get(roots[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (100 + step, f"{make_line(1, 900)} {make_line(2, 6 * step)}")
        for step in range(25)
    ]
    unique_docs = [(doc_id, make_line(50 + doc_id, 40)) for doc_id in range(20)]
    return [
        *near_duplicates,
        *unique_docs,
        (30, "Two WORDS"),
        (31, "two\twords"),
        (None, "alone"),
        *edge_case_docs(),
    ]


def test_groups_match_brute_force_reference(spark, rows):
    expected = group_near_duplicates_reference(rows)
    assert collect_row_counts(
        find_near_duplicate_groups(docs_frame(spark, rows))
    ) == Counter(expected)
    transitive_matches = (
        a[2] == b[2] and hamming_distance(a[1], b[1]) > 2
        for a, b in combinations(expected, 2)
    )
    assert any(
        transitive_matches
    ), "the rows must hold a group that only a chain of links connects"


def test_fingerprint_bit_is_zero_on_tie():
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b c", b"b c d")]
    assert fingerprint(b"a b c d") == to_signed_int64(hashes[0] & hashes[1])


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"ha " * 70_000) == fingerprint(b"ha ha ha")


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_ball_hashing_finds_exactly_the_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)
    values = {
        to_signed_int64(
            sum(1 << bit for bit in (0, 7, 8, 31, 32, 62, 63) if rng.random() < 0.5)
        )
        for _ in range(40)
    }
    pairs_df = find_near_duplicate_pairs(
        create_df(spark, [(value,) for value in values], "fingerprint bigint"),
        max_distance,
    )
    assert collect_sorted_rows(pairs_df) == [
        pair
        for pair in combinations(sorted(values), 2)
        if hamming_distance(*pair) <= max_distance
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    docs_df = with_conflicting_columns(docs_frame(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_columns_pass_through(deduplicated_df)
    # doc_id -8 appears twice because it has two different texts, each ranked first in its own group.
    assert collect_row_counts(deduplicated_df.select("doc_id")) == Counter(
        {(group_id,) for _, _, group_id in group_near_duplicates_reference(rows)}
    ) + Counter([(-8,)])


def test_empty_table(spark):
    assert find_near_duplicate_groups(docs_frame(spark, [])).count() == 0
    assert drop_near_duplicates(docs_frame(spark, [])).count() == 0


def test_query_returns_hex_fingerprints(spark, small_dir):
    groups = group_near_duplicates_reference(read_stored_docs(small_dir))
    expected = [
        (doc_id, f"{value % 2**64:016x}", group_id)
        for doc_id, value, group_id in groups
    ]
    assert collect_sorted_rows(simhash_groups(spark, small_dir)) == expected
