from __future__ import annotations

from dataclasses import replace

import pytest

from tallyflow.jobs import hash_store, wide_column
from tests.odd_rows import encode_int64
from tests.support import write_input_file, collect_sorted_rows, sentence

STORED_CELLS = [
    ("a", "cf", "count", 1, encode_int64(1)),
    ("a", "cf", "count", 2, encode_int64(10)),
    ("a", "meta", "note", 1, b"kept"),
    ("narrow", "cf", "count", 1, b"\0\0\0\1"),
]


@pytest.fixture
def job(job):
    write_input_file(job.input, "wide_cells", STORED_CELLS)
    return replace(job, whole_batches=True)


def _cells(job):
    return collect_sorted_rows(
        job.store().read("cells").select("row_key", "qualifier", "cell_bytes").dropna()
    )


def test_completes_partially_written_batch_and_quarantines_malformed_entries(job):
    # The entry for "c" is deliberately truncated.
    write_input_file(
        job.input,
        "hash_entries",
        [("wc", "a", "[1,5]"), ("wc", "b", "[0,5]"), ("wc", "c", "[0,5")],
    )
    for _ in range(2):
        write_input_file(job.input, "sentences", [sentence(1, "a b c")])
        entries_df = hash_store.count_into_hash(job).select("word", "entry")
        assert collect_sorted_rows(entries_df) == [
            ("a", "[1,5]"),
            ("b", "[1,6]"),
            ("c", "[1,1]"),
        ]
    assert collect_sorted_rows(job.store().read("quarantine")) == [("c", "[0,5")]


def test_old_batch_is_skipped_only_if_already_applied(job):
    write_input_file(job.input, "hash_entries", [])
    write_input_file(
        job.input, "sentences", [sentence(1, "a"), sentence(3, "a", txid=3)]
    )
    hash_store.count_into_hash(job)
    write_input_file(
        job.input,
        "sentences",
        [sentence(1, "a"), sentence(2, "a", txid=2), sentence(4, "a", txid=4)],
    )
    assert collect_sorted_rows(
        hash_store.count_into_hash(replace(job, set_aside_stale=True)).select("entry")
    ) == [("[4,3]",)]
    assert collect_sorted_rows(job.store().read("stale").select("sentence_id")) == [
        (2,)
    ]


def test_last_write_wins_and_other_cells_are_unchanged(job):
    deltas = [
        (1, 1, 1, "a", 3),
        (2, 1, 1, "a", 4),
        (3, 1, 1, "narrow", None),
        (4, 1, 1, "", 1),
    ]
    write_input_file(job.input, "word_deltas", deltas)
    results = collect_sorted_rows(wide_column.write_and_look_up(job, sample_rate=1.0))
    assert results == [(1, 1, 1, "a", "count", 4), (1, 1, 2, "a", "count", 4)]
    assert collect_sorted_rows(job.store().read("log")) == results
    assert _cells(job) == [
        ("a", "count", encode_int64(4)),
        ("a", "note", b"kept"),
        ("narrow", "count", b"\0\0\0\1"),
    ]
    quarantined = collect_sorted_rows(
        job.store().read("quarantine").select("word", "reason")
    )
    assert quarantined == [
        ("", "unwritable"),
        ("narrow", "unwritable"),
        ("narrow", "wrong_width"),
    ]


def test_rolled_back_attempt_leaves_counters_unchanged(job):
    write_input_file(
        job.input,
        "word_deltas",
        [(n, 1, 1, word, 5) for n, word in enumerate(["a", "narrow", "new"])],
    )
    assert collect_sorted_rows(wide_column.add_to_counters(job).drop("cell_hex")) == [
        ("a", 15),
        ("narrow", 5),
        ("new", 5),
    ]
    write_input_file(job.input, "word_deltas", [(9, 1, 2, None, 5)])
    assert collect_sorted_rows(wide_column.add_to_counters(job)) == [
        ("a", 10, "000000000000000A")
    ]
    assert _cells(job) == [
        ("a", "count", encode_int64(10)),
        ("a", "note", b"kept"),
        ("narrow", "count", b"\0\0\0\1"),
    ]
    assert collect_sorted_rows(job.store().read("skipped_rows")) == [(9, 1, 2, None, 5)]
    assert collect_sorted_rows(job.store().read("bad_counters").select("word")) == [
        ("narrow",)
    ]


def test_put_fields_accepts_arbitrary_fields_and_row_key(job):
    fields = [(1, "é", 5), (2, "x", None)]
    tuples = [
        (tuple_id, 1, "parse", 0, "main", tag, a, 1, None, None, None)
        for tuple_id, tag, a in fields
    ]
    write_input_file(job.input, "stream_tuples", tuples)
    cells_df = wide_column.put_fields(
        job, row_key="a", family="f", fields=["tag", "b", "c"]
    )
    assert collect_sorted_rows(cells_df.drop("txid", "tuple_id")) == [
        ("5", "f", "b", encode_int64(1)),
        ("5", "f", "tag", "é".encode()),
    ]
    assert collect_sorted_rows(job.store().read("quarantine").select("tuple_id")) == [
        (2,)
    ]


def test_fetches_entire_column_family(job):
    write_input_file(job.input, "word_deltas", [(1, 1, 1, "a", 3)])
    assert collect_sorted_rows(wide_column.enrich_from_cells(job, columns=["cf"])) == [
        (1, 1, 1, "a", "count", 10)
    ]
