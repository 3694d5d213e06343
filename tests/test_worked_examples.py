"""Test reports and audits on small datasets, with hand-computed results and exact boundary values."""

from __future__ import annotations

from datetime import timedelta

from tallyflow.plans import delivery, offsets, state, stores, words
from tests.odd_rows import encode_int64
from tests.support import (
    write_input_file,
    at_hour,
    message,
    collect_sorted_rows,
    sentence,
)

ONE_MICROSECOND = timedelta(microseconds=1)


def _make_commit_row(commit_id, partition, offset, run_id="relay-3", consumer="relay"):
    body = f'{{"topology":{{"id":"{run_id}"}},"offset":{offset},"broker":{{"host":"a","host":"b"}}}}'
    return commit_id, consumer, "lines", partition, at_hour(0), body


def _make_log_row(offset, timestamp, partition=0, key=b"key", payload=b"text"):
    return "lines", partition, offset, timestamp, key, payload


def _write_deliveries(job, rows_by_delivery):
    rows = [
        (row[0], *delivery_key, *row[1:])
        for delivery_key, deltas in rows_by_delivery.items()
        for row in deltas
    ]
    write_input_file(job.input, "word_deltas", rows)


def test_lag_counts_distinct_offsets_from_latest_commit_only(spark, job):
    log = [
        _make_log_row(1, at_hour(1)),
        _make_log_row(5, at_hour(4)),
        _make_log_row(5, at_hour(4)),
        _make_log_row(9, at_hour(3)),
    ]
    write_input_file(
        job.input,
        "topic_log",
        [*log, _make_log_row(2, None, partition=1), message(0, b"", topic="other")],
    )
    commits = [
        _make_commit_row(1, 0, 9),
        _make_commit_row(2, 0, 5),
        _make_commit_row(3, 1, 3),
        _make_commit_row(4, 1, '"3"'),
    ]
    write_input_file(
        job.input,
        "offset_commits",
        [*commits, _make_commit_row(5, 0, 10, consumer="tally")],
    )
    assert collect_sorted_rows(
        offsets.consumer_lag(spark, job.input).drop("topic")
    ) == [
        ("relay", 0, 5, 10, 2, at_hour(3)),
        ("relay", 1, None, 3, 1, None),
        ("tally", 0, 10, 10, 0, None),
        ("tally", 1, None, 3, 1, None),
    ]


def test_rewind_requires_offset_strictly_below_previous_valid_commit(spark, job):
    history = [(50, "a"), (50, "a"), (49, "a"), ("null", "a"), (48, "A"), (60, "A")]
    commits = [
        _make_commit_row(commit_id, 0, *entry)
        for commit_id, entry in enumerate(history)
    ]
    write_input_file(job.input, "offset_commits", [*commits, _make_commit_row(9, 1, 0)])
    rewinds_df = offsets.offset_rewinds(spark, job.input).select(
        "commit_id", "from_offset", "to_offset", "new_run"
    )
    assert collect_sorted_rows(rewinds_df) == [(2, 50, 49, False), (4, 49, 48, True)]


def test_redeployed_consumer_resumes_at_lag_of_exactly_1000(spark, job):
    write_input_file(
        job.input,
        "topic_log",
        [
            *(_make_log_row(4999, None, partition) for partition in range(5)),
            _make_log_row(9, None, 5),
        ],
    )
    commits = [
        _make_commit_row(0, 0, 4000),
        _make_commit_row(1, 1, 3999),
        _make_commit_row(2, 2, 7000),
        _make_commit_row(3, 3, 1, "relay-2"),
    ]
    write_input_file(job.input, "offset_commits", [*commits, _make_commit_row(5, 5, 0)])
    assert collect_sorted_rows(offsets.topic_redeploy_positions(spark, job.input)) == [
        (0, 4000, "resumed", 4000),
        (1, 3999, "too_far_behind", 5000),
        (2, 7000, "resumed", 7000),
        (3, 1, "other_run", 5000),
        (4, None, "no_commit", 5000),
        (5, 0, "too_far_behind", 10),
    ]


def test_start_time_is_inclusive_and_handles_out_of_order_timestamps(spark, job):
    start_time = at_hour(36)
    log = [
        _make_log_row(3, start_time - ONE_MICROSECOND),
        _make_log_row(4, None),
        _make_log_row(6, start_time),
        _make_log_row(6, start_time),
        _make_log_row(8, at_hour(1)),
    ]
    write_input_file(
        job.input, "topic_log", [*log, _make_log_row(2, None, partition=1)]
    )
    assert collect_sorted_rows(
        offsets.topic_start_position(spark, job.input).drop("topic")
    ) == [
        (0, "earliest", 3, 4),
        (0, "latest", 9, 0),
        (0, "timestamp", 6, 2),
        (1, "earliest", 2, 1),
        (1, "latest", 3, 0),
        (1, "timestamp", 3, 0),
    ]


def test_coverage_counts_committed_ranges_with_exclusive_end_offsets(spark, job):
    write_input_file(
        job.input,
        "topic_log",
        [
            _make_log_row(offset, None, partition)
            for offset in range(8)
            for partition in range(3)
        ],
    )
    ranges = [
        (1, 1, 0, 0, 8),
        (1, 1, 2, 3, 4),
        (1, 2, 0, 1, 3),
        (2, 1, 0, 2, 4),
        (3, 1, 0, 5, 7),
    ]
    ranges += [(1, 2, 1, 0, 4), (2, 1, 1, 4, 4), (3, 1, 1, 4, 8)]
    write_input_file(
        job.input,
        "batch_ranges",
        [(txid, attempt, "lines", *rest) for txid, attempt, *rest in ranges],
    )
    actual = collect_sorted_rows(
        offsets.range_coverage_audit(spark, job.input).drop("topic")
    )
    assert actual == [(0, 0, 0, "skipped"), (0, 2, 2, "repeated"), (0, 4, 0, "skipped")]


def test_replay_audit_classifies_batches_by_guarantee(spark, job):
    ids_by_delivery = {
        (1, 1): [1, 2],
        (1, 2): [1, 2],
        (2, 1): [3, 4],
        (2, 2): [3, 5],
        (2, 5): [3, 5],
        (3, 1): [4, 6],
        (4, 1): [6],
    }
    _write_deliveries(
        job,
        {
            delivery_key: [(n, "w", delivery_key[1]) for n in ids]
            for delivery_key, ids in ids_by_delivery.items()
        },
    )
    assert collect_sorted_rows(state.replay_guarantee_audit(spark, job.input)) == [
        (1, 2, 2, 0, 0, 0, "transactional"),
        (2, 3, 2, 1, 1, 0, "opaque"),
        (3, 1, 2, 0, 0, 1, "non_transactional"),
        (4, 1, 1, 0, 0, 1, "non_transactional"),
    ]


def test_only_words_in_replayed_batches_drift(spark, job):
    single_attempt_rows = [(1, "a", 1), (2, "steady", 9)]
    replayed = {(2, 1): [(3, "a", 10), (4, "nothing", None)], (2, 2): [(3, "a", 100)]}
    _write_deliveries(
        job,
        {
            (1, 1): single_attempt_rows,
            **replayed,
            (3, 1): [(5, "lost", 7)],
            (3, 2): [(6, None, 1)],
        },
    )
    assert collect_sorted_rows(state.delivery_mode_drift(spark, job.input)) == [
        ("a", 101, 111, 1),
        ("lost", 0, 7, 0),
    ]


def test_store_reconciliation_compares_latest_values_and_flags_malformed_ones(
    spark, job
):
    # The hash entry for "e" and the cell for "f" are intentionally malformed.
    entries = {"a": "[1,5]", "b": "[1,5]", "c": "[1,5]", "e": "[1, 5]", "f": "[1,5]"}
    write_input_file(
        job.input,
        "hash_entries",
        [*(("wc", *entry) for entry in entries.items()), ("other", "z", "[1,1]")],
    )
    cells = [
        ("a", 1, encode_int64(4)),
        ("a", 2, encode_int64(5)),
        ("b", 1, encode_int64(-5)),
        ("d", 1, encode_int64(1)),
        ("f", 1, b"5"),
    ]
    write_input_file(
        job.input, "wide_cells", [(word, "cf", "count", *rest) for word, *rest in cells]
    )
    assert collect_sorted_rows(stores.store_reconciliation(spark, job.input)) == [
        ("a", 5, 5, "equal"),
        ("b", 5, -5, "different"),
        ("c", 5, None, "hash_only"),
        ("d", None, 1, "cell_only"),
        ("e", None, None, "unreadable"),
        ("f", 5, None, "unreadable"),
    ]


def test_state_grows_by_the_new_words_of_each_batch(spark, job):
    texts = [(1, "a b a"), (1, "b "), (2, None), (5, "b  c"), (9, "A")]
    write_input_file(
        job.input,
        "sentences",
        [sentence(n, text, txid) for n, (txid, text) in enumerate(texts)],
    )
    assert collect_sorted_rows(words.state_growth(spark, job.input)) == [
        (1, 2, 2, 2),
        (2, 0, 0, 2),
        (5, 3, 2, 4),
        (9, 1, 1, 5),
    ]


def test_outcome_at_exactly_30_seconds_does_not_time_out(spark, job):
    sent_at = at_hour(1)
    deadline = at_hour(1) + timedelta(seconds=30)
    write_input_file(
        job.input,
        "tracked_messages",
        [(msg_id, None, sent_at, None) for msg_id in range(5)],
    )
    outcomes = [
        (0, 1, deadline),
        (1, 1, deadline + ONE_MICROSECOND),
        (2, 1, at_hour(0)),
        (3, 1, None),
    ]
    outcomes += [(4, 2, sent_at), (9, 1, None)]
    write_input_file(
        job.input,
        "delivery_outcomes",
        [
            (msg_id, attempt, False, timestamp)
            for msg_id, attempt, timestamp in outcomes
        ],
    )
    actual = collect_sorted_rows(delivery.delivery_timeouts(spark, job.input))
    assert actual == [
        (1, deadline, "late"),
        (3, deadline, "untimed"),
        (4, deadline, "no_report"),
    ]


def test_broadcast_requests_return_partial_sums_for_every_slot(spark, job):
    write_input_file(
        job.input,
        "sentences",
        [sentence(1, "a b"), sentence(17, "a"), sentence(17, "a"), sentence(-1, "b c")],
    )
    write_input_file(
        job.input,
        "word_requests",
        [(1, None, at_hour(0), "a a b"), (2, None, at_hour(0), None)],
    )
    partial_sums = {(1, 1): 7, (1, 15): 1}
    expected = [
        (request_id, slot, partial_sums.get((request_id, slot), 0))
        for request_id in (1, 2)
        for slot in range(16)
    ]
    assert collect_sorted_rows(words.broadcast_requests(spark, job.input)) == expected


def test_running_count_is_ordered_by_batch_then_sentence_then_position(spark, job):
    rows = [
        sentence(1, "a b", txid=2),
        sentence(3, "a"),
        sentence(2, "b a a"),
        sentence(2, "b a a"),
    ]
    write_input_file(job.input, "sentences", rows)
    expected = [
        (1, 0, "a", 4),
        (1, 1, "b", 2),
        (2, 0, "b", 1),
        (2, 1, "a", 1),
        (2, 2, "a", 2),
        (3, 0, "a", 3),
    ]
    assert (
        collect_sorted_rows(words.running_count_in_order(spark, job.input)) == expected
    )
