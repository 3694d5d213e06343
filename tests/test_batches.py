from __future__ import annotations

import queue
import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyflow.jobs.totals import word_totals
from tallyflow.streaming.batches import BY_DELIVERY, ReplayPolicy, commit_batches
from tallyflow.streaming.join import Side, join_streams
from tests.support import (
    write_input_file,
    collect_sorted_rows,
    sentence,
    stopped_before_commit,
)


def _write_deliveries(job, *deliveries):
    write_input_file(
        job.input,
        "word_deltas",
        [(0, txid, attempt, "w", 1) for txid, attempt in deliveries],
    )


def _collect_step_inputs(job, replay_policy=ReplayPolicy.NONE):
    """Run the job once and return the (deliveries, replayed txid) input of each non-empty step."""
    step_inputs = []

    def record_step_input(commit, batches):
        if batches.last_txid is not None:
            step_inputs.append(
                (
                    collect_sorted_rows(batches.rows.select(*BY_DELIVERY)),
                    batches.replayed_txid,
                )
            )

    commit_batches(
        job, job.stream("word_deltas"), record_step_input, BY_DELIVERY, replay_policy
    )
    return step_inputs


def test_bounded_triggers_apply_complete_batches_in_txid_order_regardless_of_file_order(
    job,
):
    for deliveries in ([(3, 1), (4, 1)], [(3, 1)], [(2, 1)], [(1, 1), (3, 1)]):
        _write_deliveries(job, *deliveries)
    steps = _collect_step_inputs(replace(job, files_per_trigger=1))
    assert [rows for rows, _ in steps] == [[(1, 1), (2, 1)], [(3, 1)] * 3, [(4, 1)]]


def test_failure_between_slices_preserves_earlier_commits(job):
    job = replace(job, files_per_trigger=1)
    for txid in (3, 1, 2):
        _write_deliveries(job, (txid, 1))
    with stopped_before_commit(job, after=4):
        word_totals(job)
    assert collect_sorted_rows(job.store().read("state").select("total", "txid")) == [
        (1, 1)
    ]
    _write_deliveries(job, (3, 1))
    assert collect_sorted_rows(word_totals(job)) == [("w", 4, 2, 3)]


def test_open_batch_is_buffered_across_runs(job):
    _write_deliveries(job, (1, 1))
    assert _collect_step_inputs(replace(job, leave_open=True)) == []
    _write_deliveries(job, (1, 1))
    assert _collect_step_inputs(job) == [([(1, 1), (1, 1)], None)]
    assert _collect_step_inputs(job) == []


def test_replaying_latest_batch_sets_replayed_txid(job):
    job = replace(job, whole_batches=True)
    _write_deliveries(job, (1, 1), (2, 1))
    assert _collect_step_inputs(job) == [([(1, 1), (2, 1)], None)]
    _write_deliveries(job, (2, 2), (3, 1))
    assert _collect_step_inputs(job) == [([(2, 2), (3, 1)], 2)]


@pytest.mark.parametrize(
    ("replays", "late"),
    [
        (ReplayPolicy.NONE, (2, 2)),
        (ReplayPolicy.NEWEST, (2, 1)),
        (ReplayPolicy.NEWEST, (1, 9)),
    ],
)
def test_stale_batch_fails_job_until_quarantined(job, replays, late):
    job = replace(job, whole_batches=True)
    _write_deliveries(job, (2, 2))
    _collect_step_inputs(job, replays)
    _write_deliveries(job, late, (3, 1))
    with pytest.raises(StreamingQueryException, match="StaleBatchError"):
        _collect_step_inputs(job, replays)
    assert _collect_step_inputs(replace(job, set_aside_stale=True), replays) == [
        ([(3, 1)], None)
    ]
    assert collect_sorted_rows(job.store().read("stale").select(*BY_DELIVERY)) == [late]


def test_job_without_input_produces_empty_tables(job):
    Path(job.input_path("word_deltas")).mkdir(parents=True)
    assert collect_sorted_rows(word_totals(job)) == []
    _write_deliveries(job, (1, 1))
    assert collect_sorted_rows(word_totals(job)) == [("w", 1, 0, 1)]


def test_join_waits_for_lagging_stream(job):
    def run_join(right_ended=False, **job_overrides):
        left = Side(job.stream("word_deltas").select("txid", "word"), ["word"])
        right = Side(
            job.stream("sentences").select("txid", "sentence", "sentence_id"),
            ["sentence"],
            ended=right_ended,
        )
        return collect_sorted_rows(
            join_streams(replace(job, **job_overrides), left, right, ["word", "id"])
        )

    _write_deliveries(job, (1, 1), (2, 1), (3, 1))
    write_input_file(job.input, "sentences", [])
    assert run_join() == []
    write_input_file(
        job.input, "sentences", [sentence(10, "w", txid=1), sentence(20, "w", txid=2)]
    )
    assert run_join() == [(1, "w", 10)]
    assert collect_sorted_rows(job.store().read("_held").select("txid").distinct()) == [
        (2,),
        (3,),
    ]
    write_input_file(
        job.input, "sentences", [sentence(21, "w", txid=2), sentence(30, "w", txid=3)]
    )
    assert run_join(right_ended=True) == [(1, "w", 10), (2, "w", 20), (2, "w", 21)]
    assert run_join(ended=True)[3:] == [(3, "w", 30)]
    assert "_held" not in job.store()


def test_resume_fails_when_checkpoint_is_missing(job, tmp_path):
    _write_deliveries(job, (1, 1))
    _collect_step_inputs(job)
    output_copy = shutil.copytree(
        job.output, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(FileNotFoundError, match="is gone"):
        _collect_step_inputs(replace(job, output=str(output_copy)))


def test_interval_trigger_keeps_consuming_input_and_leaves_latest_batch_open(
    spark, job
):
    applied_txids = queue.Queue()
    interval_job = replace(job, interval="100 milliseconds")
    _write_deliveries(job, (1, 1), (2, 1))
    stream = job.stream("word_deltas")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            commit_batches,
            interval_job,
            stream,
            lambda _, batches: applied_txids.put(batches.last_txid),
        )
        try:
            assert applied_txids.get(timeout=120) == 1
            _write_deliveries(job, (3, 1))
            assert applied_txids.get(timeout=120) == 2
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result().read("_held").select("txid")) == [(3,)]
