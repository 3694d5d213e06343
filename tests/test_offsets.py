"""Test lag for many consumers against a pure Python reference calculation."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from tallyflow.plans.offsets import consumer_lag
from tests.support import write_input_file, at_hour, collect_row_counts, settings


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_consumer_lag_for_offsets_before_within_and_beyond_log(
    spark, job, broadcast_limit
):
    rng = random.Random(0)
    timestamps = [None, *map(at_hour, range(40))]
    logs = [
        {offset: rng.choice(timestamps) for offset in rng.sample(range(10, 50), 25)}
        for _ in range(3)
    ]
    rows = [
        ("lines", partition, offset, ts, None, b"")
        for partition, log in enumerate(logs)
        for offset, ts in log.items()
    ]
    commits, expected = [], Counter()
    for consumer in map(str, range(60)):
        for partition, log in enumerate(logs):
            committed_offset = rng.choice(
                [None, None, -(2**63), 2**63 - 1, *range(0, 60, 3)]
            )
            body = json.dumps({"topology": {"id": "run"}, "offset": committed_offset})
            commits.append(
                (len(commits), consumer, "lines", partition, at_hour(0), body)
            )
            unread_timestamps = [
                ts
                for offset, ts in log.items()
                if committed_offset is None or offset >= committed_offset
            ]
            oldest_unread = min(filter(None, unread_timestamps), default=None)
            expected[
                consumer,
                "lines",
                partition,
                committed_offset,
                max(log) + 1,
                len(unread_timestamps),
                oldest_unread,
            ] += 1
    write_input_file(job.input, "topic_log", rows + rows[::4])
    write_input_file(job.input, "offset_commits", commits)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert collect_row_counts(consumer_lag(spark, job.input)) == expected
