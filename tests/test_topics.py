from __future__ import annotations

import json
import random

from pyspark.sql.functions import col

from tallyflow.jobs import consumers
from tallyflow.operators import offsets, ranges
from tests.odd_rows import LONG_MAX, LONG_MIN
from tests.support import (
    write_input_file,
    at_hour,
    create_df,
    message,
    collect_sorted_rows,
)


def _make_commit_row(commit_id, body, partition=0):
    return commit_id, "relay", "lines", partition, at_hour(0), body


def _make_receipt_row(offset, outcome, consumer="relay"):
    return consumer, "lines", 0, offset, at_hour(0), outcome, None


def test_range_join_matches_expected_messages_for_any_range_length(spark):
    rng = random.Random(2)

    def generate_random_int():
        return rng.randrange(2 ** rng.choice([3, 3, 3, 6, 12, 13, 21, 40, 61]))

    log_offsets = {generate_random_int() * rng.choice([1, 1, -1]) for _ in range(300)}
    offset_ranges = [
        (start, start + generate_random_int())
        for start in rng.sample(sorted(log_offsets), 60)
    ] + [(LONG_MIN, LONG_MAX)]
    log_df = create_df(
        spark,
        [("t", 0, offset) for offset in log_offsets],
        "topic string, partition_id bigint, log_offset bigint",
    )
    schema = "topic string, partition_id bigint, start_offset bigint, end_offset bigint"
    joined_df = ranges.join_messages_to_ranges(
        log_df,
        create_df(spark, [("t", 0, *bounds) for bounds in offset_ranges], schema),
    )
    expected = [
        (start, end, offset)
        for start, end in offset_ranges
        for offset in log_offsets
        if start <= offset < end
    ]
    assert collect_sorted_rows(
        joined_df.select("start_offset", "end_offset", "log_offset")
    ) == sorted(expected)


def test_consumer_resumes_from_saved_offsets(job):
    body = json.dumps({"topology": {"id": "relay-1"}, "offset": 2})
    write_input_file(
        job.input,
        "offset_commits",
        [_make_commit_row(1, body), _make_commit_row(2, body[:-1], partition=1)],
    )
    write_input_file(
        job.input,
        "topic_log",
        [message(offset, b"", partition=p) for offset in (1, 2) for p in (0, 1)],
    )
    consumers.resume(job)
    write_input_file(job.input, "topic_log", [message(5, b"")])
    assert collect_sorted_rows(
        consumers.resume(job).select("partition_id", "log_offset")
    ) == [(0, 2), (0, 5), (1, 1), (1, 2)]
    assert collect_sorted_rows(job.store().read("offsets")) == [
        ("relay", "lines", 0, 6),
        ("relay", "lines", 1, 3),
    ]
    assert collect_sorted_rows(job.store().read("bad_commits").select("commit_id")) == [
        (2,)
    ]


def test_offset_commit_documents_round_trip(job):
    write_input_file(
        job.input,
        "log_receipts",
        [
            _make_receipt_row(0, "ack"),
            _make_receipt_row(1, None),
            _make_receipt_row(2, "ack"),
        ],
    )
    commits_df = consumers.commit_progress(job, run="relay-4")
    assert json.loads(commits_df.first().body) == {
        "topology": {"id": "relay-4", "name": "relay"},
        "offset": 1,
        "partition": 0,
        "topic": "lines",
    }
    assert collect_sorted_rows(
        offsets.parse_commits(commits_df).select("run", "saved_offset")
    ) == [("relay-4", 1)]


def test_redelivery_output_is_partitioned_by_consumer(spark, job):
    write_input_file(job.input, "topic_log", [message(1, b"again")])
    write_input_file(
        job.input,
        "log_receipts",
        [
            _make_receipt_row(1, "fail"),
            _make_receipt_row(1, "ack", "tally"),
            _make_receipt_row(0, None, "slow"),
        ],
    )
    assert collect_sorted_rows(
        consumers.redeliver(job).filter(~col("in_log")).select("consumer")
    ) == [("slow",)]
    redelivered_df = spark.read.parquet(
        job.output_path("redelivery/*/in_log=true/folder=relay")
    )
    assert collect_sorted_rows(redelivered_df.select("consumer", "payload")) == [
        ("relay", b"again")
    ]


def test_consumer_without_saved_offset_can_start_from_timestamp(job):
    write_input_file(job.input, "offset_commits", [])
    write_input_file(
        job.input,
        "topic_log",
        [("lines", 0, n, at_hour(hour), None, b"") for n, hour in enumerate([1, 2, 0])],
    )
    assert collect_sorted_rows(
        consumers.resume(job, start="2025-03-03T02:00").select("log_offset")
    ) == [(1,), (2,)]
