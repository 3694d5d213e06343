from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from tallyflow.jobs.totals import persist_deltas, word_totals
from tallyflow.streaming.persist import (
    ParquetFolderWriter,
    PartitionWriter,
    committed_receipts,
    persist_batches,
    read_persisted,
)
from tests.support import write_input_file, collect_sorted_rows, stopped_before_commit


@pytest.fixture
def job(job):
    return replace(job, whole_batches=True)


def _write_word_deltas(job, txid, attempt, **deltas):
    write_input_file(
        job.input,
        "word_deltas",
        [(n, txid, attempt, *pair) for n, pair in enumerate(deltas.items())],
    )


@pytest.mark.parametrize(
    ("level", "expected"),
    [
        ("plain", [(3,), (5,), (7,), (11,), (12,)]),
        ("transactional", [(3, 1), (5, 2), (5, 2), (5, 2), (6, 3)]),
        ("opaque", [(3, 0, 1), (5, 3, 2), (5, 3, 2), (7, 3, 2), (8, 7, 3)]),
    ],
)
def test_state_after_each_delivery(job, level, expected):
    deliveries = [(1, 1, 3), (2, 1, 2), (2, 2, 2), (2, 3, 4), (3, 1, 1)]
    for (txid, attempt, delta), expected_state in zip(deliveries, expected):
        _write_word_deltas(job, txid, attempt, key=delta)
        assert collect_sorted_rows(word_totals(job, level=level)) == [
            ("key", *expected_state)
        ]


def test_opaque_state_rolls_back_words_missing_from_replay(job):
    _write_word_deltas(job, 1, 1, old=1)
    _write_word_deltas(job, 2, 1, old=2)
    _write_word_deltas(job, 3, 1, old=4, new=8)
    assert collect_sorted_rows(word_totals(job)) == [("new", 8, 0, 3), ("old", 7, 3, 3)]
    _write_word_deltas(job, 3, 2, other=16)
    assert collect_sorted_rows(word_totals(job)) == [
        ("old", 3, 1, 2),
        ("other", 16, 0, 3),
    ]
    _write_word_deltas(job, 3, 3, new=32)
    _write_word_deltas(job, 4, 1, old=64, new=1)
    assert collect_sorted_rows(word_totals(job)) == [
        ("new", 33, 32, 4),
        ("old", 67, 3, 4),
    ]


def test_uncommitted_write_is_discarded_even_if_replay_differs(job):
    _write_word_deltas(job, 1, 1, a=1, b=1)
    with stopped_before_commit(job):
        word_totals(job)
    _write_word_deltas(job, 1, 2, a=5)
    assert collect_sorted_rows(word_totals(job)) == [("a", 5, 0, 1)]


def test_transactional_state_inserts_word_present_only_in_replay(job):
    _write_word_deltas(job, 1, 1, a=1)
    word_totals(job, level="transactional")
    _write_word_deltas(job, 1, 2, a=5, b=7)
    assert collect_sorted_rows(word_totals(job, level="transactional")) == [
        ("a", 1, 1),
        ("b", 7, 1),
    ]


def test_replay_overwrites_persisted_batch_idempotently(job):
    _write_word_deltas(job, 1, 1, a=1, b=2)
    persist_deltas(job)
    for _ in range(2):
        _write_word_deltas(job, 1, 2, c=3)
        assert collect_sorted_rows(persist_deltas(job)) == [(0, 1, 2, "c", 3)]


@pytest.mark.parametrize(
    "run", [word_totals, partial(word_totals, level="transactional"), persist_deltas]
)
def test_late_rows_of_applied_delivery_are_not_treated_as_replay(job, run):
    job = replace(job, whole_batches=False)
    write_input_file(job.input, "word_deltas", [(1, 1, 1, "a", 5)])
    initial_rows = collect_sorted_rows(run(job))
    write_input_file(job.input, "word_deltas", [(2, 1, 1, "a", 5)])
    with pytest.raises(StreamingQueryException, match="StaleBatchError"):
        run(job)
    assert collect_sorted_rows(run(replace(job, set_aside_stale=True))) == initial_rows
    assert job.store().read("stale").count() == 1


def test_custom_writer_writes_between_begin_and_commit(job, tmp_path):
    @dataclass
    class JournalingWriter(PartitionWriter):
        path: Path

        def note(self, line):
            with self.path.open("a") as file:
                file.write(f"{line}\n")

        def begin(self, first_txid, last_txid):
            self.note(f"begin {first_txid}-{last_txid}")

        def write(self, txid, batches):
            self.note("write")
            return f"{sum(batch.num_rows for batch in batches)} rows"

        def commit(self, first_txid, last_txid):
            self.note(f"commit {first_txid}-{last_txid}")

    _write_word_deltas(job, 1, 1, a=1, b=2)
    _write_word_deltas(job, 2, 1, c=3)
    writer = JournalingWriter(tmp_path / "journal")
    store = persist_batches(job, job.stream("word_deltas"), writer)
    assert writer.path.read_text().splitlines() == [
        "begin 1-2",
        "write",
        "write",
        "commit 1-2",
    ]
    assert collect_sorted_rows(committed_receipts(store)) == [
        (1, "2 rows"),
        (2, "1 rows"),
    ]


def test_output_of_failed_task_attempt_is_ignored(job, tmp_path):
    class FailOnceWriter(ParquetFolderWriter):
        def write(self, txid, batches):
            receipt = super().write(txid, batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost after writing")
            return receipt

    _write_word_deltas(job, 1, 1, a=1)
    writer = FailOnceWriter((tmp_path / "files").as_uri())
    deltas_df = job.stream("word_deltas")
    assert collect_sorted_rows(
        read_persisted(
            persist_batches(job, deltas_df, writer), writer, deltas_df.schema
        )
    ) == [(0, 1, 1, "a", 1)]
    assert len(list((tmp_path / "files").iterdir())) == 2
