from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st
from tallyflow.operators import fetching, folds
from tallyflow.operators.ranges import join_messages_to_ranges
from tallyflow.plans import offsets
from tests.support import write_input_file, assert_matches_sql

RANGE_COLUMNS = [
    "partition_id",
    "log_txid",
    "start_offset",
    "end_offset",
    "messages",
    "bytes",
]
message_sizes = st.lists(st.sampled_from([0, 0, 1, 3, 5, 10, 11]), max_size=12)


def _write_topic_log(job, sizes_by_offset, partition=0):
    rows = [
        ("lines", partition, offset, None, None, b"x" * size)
        for offset, size in sizes_by_offset.items()
    ]
    write_input_file(job.input, "topic_log", rows + rows[:1])


@given(message_sizes, message_sizes.filter(bool), st.sampled_from([None, -7]))
def test_segment_summary_matches_sequential_processing(
    prefix_sizes, segment_sizes, recorded_end
):
    planner = fetching._make_range_planner(10, 1)
    rows = [
        (3 * index, size) for index, size in enumerate(prefix_sizes + segment_sizes)
    ]
    states = [(1, recorded_end, recorded_end, 0, 0)]
    for row in rows:
        states.append(planner.step(states[-1], *row)[0])
    summary = planner.shortcut.summarize(iter(rows[len(prefix_sizes) :]))
    assert planner.shortcut.apply(states[len(prefix_sizes)], summary) == states[-1]


def test_parallel_range_planning_matches_sql_for_large_partition(
    spark, job, monkeypatch
):
    monkeypatch.setattr(folds, "HOT_KEY_ROWS", 50)
    rng = random.Random(0)
    _write_topic_log(
        job,
        {
            offset: rng.choice([0, 100, 2048, 5000])
            for offset in rng.sample(range(1000), 200)
        },
    )
    assert_matches_sql(
        offsets.topic_range_recording(spark, job.input),
        offsets.TOPIC_RANGE_RECORDING_SQL,
        job.input,
    )
