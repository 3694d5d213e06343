"""Streaming jobs give the one-pass result when their input comes in pieces and they are stopped on the way."""

from __future__ import annotations

import random
from dataclasses import replace
from operator import itemgetter
from pathlib import Path
from unittest import mock

import pytest

from tallyflow.plans import aggregates, state, stores, streams, words
from tallyflow.streaming.job import Job
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    write_input_file,
    assert_matches_sql,
    uncommit_last_micro_batch,
    run_checks_concurrently,
    stopped_before_commit,
)

NUM_CHUNKS = 3

# The fields by which each table is in batch order.
BATCH_SORT_KEYS = {
    "sentences": itemgetter(1),
    "word_deltas": itemgetter(1, 2),
    "stream_tuples": itemgetter(1),
}

BATCH_ORDERED_JOBS = [
    (words, "persistent_aggregate", ["sentences"]),
    (words, "live_word_query_job", ["sentences", "word_requests"]),
    (streams, "batch_join", ["stream_tuples"]),
    (streams, "batch_join_out_of_step", ["sentences", "word_deltas"]),
    (streams, "dedup_replays", ["sentences"]),
    (streams, "late_sentence_routing", ["sentences"]),
    (aggregates, "reducer_aggregate", ["stream_tuples"]),
    (aggregates, "user_stateful_function", ["sentences"]),
    (state, "transactional_upsert", ["word_deltas"]),
    (state, "opaque_upsert", ["word_deltas"]),
    (state, "partition_persist", ["word_deltas"]),
    (stores, "word_count_hash_store_job", ["sentences"]),
    (stores, "wide_column_job", ["word_deltas"]),
    (stores, "wide_column_counters", ["word_deltas"]),
]

# The job that a ready-made query runs in place of its one-pass backfill, by input folder.
_jobs: dict[str, Job] = {}


def _run_in_pieces(job, module, name, streamed, ordered):
    tables = generate_edge_case_tables(seed=2)
    for table, rows in tables.items():
        random.Random(0).shuffle(rows)
        if ordered and table in BATCH_SORT_KEYS:
            rows.sort(key=BATCH_SORT_KEYS[table])
        if table not in streamed:
            write_input_file(job.input, table, rows)

    def arrive(piece: int) -> None:
        """Pieces are equally long, so they end in the middle of batches."""
        for table in streamed:
            size = len(tables[table])
            write_input_file(
                job.input,
                table,
                tables[table][
                    size * piece // NUM_CHUNKS : size * (piece + 1) // NUM_CHUNKS
                ],
            )

    def run(**pace):
        _jobs[job.input] = replace(job, files_per_trigger=1, **pace)
        return getattr(module, name)(job.spark, job.input)

    arrive(0)
    run(leave_open=True)
    uncommit_last_micro_batch(job.output)
    arrive(1)
    if Path(job.output, "_commits").exists():
        with stopped_before_commit(job):
            run(leave_open=True)
    arrive(2)
    assert_matches_sql(
        run(ended=True), getattr(module, f"{name.upper()}_SQL"), job.input
    )


def _run_shuffled(job, module, name, streamed):
    for table, rows in generate_edge_case_tables(seed=3).items():
        random.Random(1).shuffle(rows)
        pieces = NUM_CHUNKS if table in streamed else 1
        for piece in range(pieces):
            write_input_file(job.input, table, rows[piece::pieces])
    _jobs[job.input] = replace(job, files_per_trigger=1, ended=True)
    assert_matches_sql(
        getattr(module, name)(job.spark, job.input),
        getattr(module, f"{name.upper()}_SQL"),
        job.input,
    )


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("restarts")

    def run(name, feed=_run_in_pieces, **case):
        own = folder / feed.__name__.strip("_") / name
        feed(Job(spark, str(own / "in put"), str(own / "out put")), name=name, **case)

    with mock.patch.object(Job, "backfill", lambda _, data_dir: _jobs[data_dir]):
        yield from run_checks_concurrently(request, run)


@pytest.mark.parametrize(
    ("module", "name", "streamed", "feed"),
    [pytest.param(*case, _run_shuffled, id=case[1]) for case in BATCH_ORDERED_JOBS],
)
def test_files_in_no_order_give_the_same_result_one_at_a_time(
    request, runs, module, name, streamed, feed
):
    runs[request.node.name].result()
