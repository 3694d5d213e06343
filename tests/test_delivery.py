from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tallyflow.jobs import delivery
from tallyflow.operators.delivery import resolve_delivery_status
from tallyflow.streaming.resending import RetryingSource, send_with_retries
from tests.support import (
    write_input_file,
    at_hour,
    create_df,
    collect_sorted_rows,
    stopped_before_commit,
)

# Outcomes per message, starting at attempt 1: "y" = success, "n" = failure, "." = not reported.
ATTEMPT_HISTORIES = ["y", "ny", "nn", "nny", "n", ".y", "nnn.y"]


def _make_outcome_rows(histories):
    return [
        (msg_id, attempt, outcome == "y", None)
        for msg_id, history in enumerate(histories)
        for attempt, outcome in enumerate(history, 1)
        if outcome != "."
    ]


def _write_tracked_messages(job, *ids):
    write_input_file(
        job.input,
        "tracked_messages",
        [(msg_id, "r", at_hour(0), f"payload {msg_id}") for msg_id in ids],
    )


def _read_message_ids(job, table):
    return [
        msg_id
        for (msg_id,) in collect_sorted_rows(job.store().read(table).select("msg_id"))
    ]


@pytest.mark.parametrize(
    ("max_fails", "expected"),
    [
        (1, "delivered 1, dead 1, dead 1, dead 1, dead 1, pending 0, dead 1"),
        (2, "delivered 1, delivered 2, dead 2, dead 2, pending 1, pending 0, dead 2"),
        (
            5,
            "delivered 1, delivered 2, pending 2, delivered 3, pending 1, pending 0, pending 3",
        ),
    ],
)
def test_outcome_counts_only_if_prior_attempts_failed_and_within_max_fails(
    spark, max_fails, expected
):
    outcomes_df = create_df(
        spark,
        _make_outcome_rows(ATTEMPT_HISTORIES) * 2,
        "msg_id bigint, attempt bigint, ok boolean, at timestamp",
    )
    status_rows = collect_sorted_rows(
        resolve_delivery_status(
            spark.range(len(ATTEMPT_HISTORIES)).toDF("msg_id"), outcomes_df, max_fails
        )
    )
    assert (
        ", ".join(f"{status} {attempts}" for _, attempts, status in status_rows)
        == expected
    )


def test_tracking_and_redrive_move_messages_between_tables(job):
    write_input_file(
        job.input, "delivery_outcomes", _make_outcome_rows(ATTEMPT_HISTORIES)
    )
    _write_tracked_messages(job, 0, 2, 3, 4, 5, 6)
    delivery.track_deliveries(job)
    assert collect_sorted_rows(job.store().read("unknown_failures")) == [(1, 1)]
    assert collect_sorted_rows(job.store().read("pending").select("payload")) == [
        ("payload 4",),
        ("payload 5",),
    ]

    _write_tracked_messages(job, 1)
    write_input_file(
        job.input, "delivery_outcomes", [(4, 2, False, None), (0, 9, False, None)]
    )
    delivery.track_deliveries(job)
    tables = ("delivered", "dead_letters", "pending", "unknown_failures")
    assert [_read_message_ids(job, table) for table in tables] == [
        [0, 1],
        [2, 3, 4, 6],
        [5],
        [],
    ]

    redriven_df = delivery.redrive_dead_letters(job).select(
        "msg_id", "status", "resends"
    )
    assert collect_sorted_rows(redriven_df) == [
        (2, "waiting", 1),
        (3, "delivered", 1),
        (4, "waiting", 1),
        (6, "waiting", 2),
    ]
    assert [_read_message_ids(job, table) for table in tables] == [
        [0, 1, 3],
        [2, 4, 6],
        [5],
        [],
    ]


def test_retry_step_isolates_row_errors_and_skips_committed_attempts(
    spark, job, tmp_path
):
    def step(attempt, row_id):
        with (tmp_path / f"calls-{attempt}").open("a") as call_log:
            call_log.write("x")
        return 1 / row_id and attempt >= row_id

    with stopped_before_commit(job, after=1):
        delivery.retry_step(job.store(), spark.range(5), ["id"], step, max_fails=3)
    result = collect_sorted_rows(
        delivery.retry_step(job.store(), spark.range(5), ["id"], step, max_fails=3)
    )
    assert result[0][:3] == (0, 3, "dead") and "ZeroDivisionError" in result[0][3]
    assert result[1:] == [
        *((n, n, "delivered", None) for n in (1, 2, 3)),
        (4, 3, "dead", None),
    ]
    assert (tmp_path / "calls-1").read_text() == "x" * 5


def test_source_restores_failure_counts_and_reads_new_messages_after_restart(job):
    notifications = set()

    def run():
        source = RetryingSource(
            job.stream("tracked_messages"),
            "msg_id",
            3,
            lambda df: notifications.update(collect_sorted_rows(df)),
        )
        return send_with_retries(
            job,
            source,
            ["msg_id"],
            lambda attempt, msg_id: 1 / msg_id and attempt >= msg_id,
        )

    _write_tracked_messages(job, 0, 1, 3)
    with stopped_before_commit(job, after=1):
        run()
    _write_tracked_messages(job, 1, 2)
    actions = {
        0: "resend resend give_up",
        1: "done",
        2: "resend done",
        3: "resend resend done",
    }
    expected = [
        (msg_id, attempt, "ack" if action == "done" else "fail", action)
        for msg_id, history in actions.items()
        for attempt, action in enumerate(history.split(), 1)
    ]
    assert (
        collect_sorted_rows(run().select("msg_id", "attempt", "notice", "action"))
        == sorted(notifications)
        == expected
    )
    assert collect_sorted_rows(
        job.store().read("given_up").select("msg_id", "failures")
    ) == [(0, 3)]


def test_failure_notification_for_unknown_message_raises(spark, job):
    sent_df = create_df(spark, [(1, 1)], "msg_id bigint, attempt int")
    notifications_df = create_df(
        spark, [(1, "ack"), (7, "fail")], "msg_id bigint, notice string"
    )
    with pytest.raises(
        PySparkException, match="unknown message 7"
    ), job.store().commit() as commit:
        RetryingSource(sent_df, "msg_id").tell(commit, sent_df, notifications_df)
