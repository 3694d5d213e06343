"""Jobs that see tracked messages through to delivery or to the dead-letter table."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, when

from tallyflow.operators import delivery
from tallyflow.operators.delivery import DEAD, DELIVERED, MAX_FAILS, PENDING, WAITING
from tallyflow.operators.sizing import cached, materialize
from tallyflow.streaming.feeds import source_feed, table_source
from tallyflow.streaming.ingest import ingest
from tallyflow.streaming.job import Job
from tallyflow.streaming.resending import RetryingSource, send_with_retries
from tallyflow.streaming.sinks import commit_micro_batches, materialize_aggregate
from tallyflow.streaming.store import DELETED, Commit, JobStore


def _filter_by_status(messages: DataFrame, status: str) -> DataFrame:
    return messages.filter(col("status") == status)


def _aggregate_by_message(rows: DataFrame) -> DataFrame:
    """All that is known of each id. `open` tells that its message, with the `payload`, still has to be filed."""
    flags = (bool_or(name).alias(name) for name in ("tracked", "open"))
    return rows.groupBy("msg_id").agg(
        *delivery.merge_outcome_masks(), *flags, F.max("payload").alias("payload")
    )


def _route_messages(commit: Commit, known: DataFrame, max_fails: int) -> None:
    """Move the new and the pending messages to the tables that their verdicts call for."""
    judged = delivery.with_delivery_status(known.filter("open"), max_fails).select(
        "msg_id", "payload", "attempts", "status"
    )
    is_settled = col("status") != PENDING
    table = when(col("status") == DELIVERED, "delivered").otherwise("dead_letters")
    commit.append_split(["delivered", "dead_letters"], judged.filter(is_settled), table)
    waiting = judged.withColumns(
        {"payload": when(~is_settled, col("payload")), DELETED: is_settled}
    )
    commit.upsert(
        "pending",
        waiting if "pending" in commit.store else waiting.filter(~is_settled),
        ["msg_id"],
    )


def _upsert_unknown_failures(
    commit: Commit, outcomes: DataFrame, ledger: DataFrame
) -> None:
    tracked = ledger.filter("tracked").select("msg_id")
    failures = outcomes.filter(~col("ok")).select("msg_id", "attempt")
    explained = commit.store.read("unknown_failures", failures.schema, matching=tracked)
    unknown = failures.join(tracked, "msg_id", "left_anti").distinct()
    changes = unknown.withColumn(DELETED, lit(False)).union(
        explained.withColumn(DELETED, lit(True))
    )
    commit.upsert("unknown_failures", changes, failures.columns)


def track_deliveries(job: Job, *, max_fails: int = MAX_FAILS) -> DataFrame:
    """Track each message until it is acknowledged, and give it up at failure number `max_fails`.

    Reads `tracked_messages` and `delivery_outcomes` as streams, in any order. Appends to `delivered` and
    `dead_letters`, and keeps the messages still to be resent in `pending`. `ledger` has every id's outcomes as
    two bit masks, and `unknown_failures` the failures of ids that are not, or not yet, tracked.
    """

    def step(commit: Commit, rows: DataFrame) -> None:
        store = commit.store
        with cached(
            _aggregate_by_message(
                rows.withColumns(
                    {"open": col("tracked"), **delivery.outcome_masks(max_fails)}
                )
            )
        ) as news:
            known = news
            if "ledger" in store:
                pending = store.read("pending", matching=news).select(
                    "msg_id", "payload", lit(True).alias("open")
                )
                stored = store.read("ledger", matching=news).unionByName(
                    pending, allowMissingColumns=True
                )
                known = materialize(_aggregate_by_message(news.unionByName(stored)))
            ledger = commit.upsert("ledger", known.drop("open", "payload"), ["msg_id"])
            _route_messages(commit, known, max_fails)
        _upsert_unknown_failures(commit, rows, ledger)

    messages = job.stream("tracked_messages").select(
        "msg_id", "payload", lit(True).alias("tracked")
    )
    reports = job.stream("delivery_outcomes").select("msg_id", "attempt", "ok")
    store = commit_micro_batches(
        job, messages.unionByName(reports, allowMissingColumns=True), step
    )
    return (
        store.read("delivered")
        .union(store.read("dead_letters"))
        .union(store.read("pending"))
    )


def redrive_dead_letters(job: Job, *, max_fails: int = MAX_FAILS) -> DataFrame:
    """Send dead letters again until each is delivered or waits for an outcome, and say how often that took.

    Reads `delivery_outcomes`, and `dead_letters` in the output of a tracking job that is not running. In a new
    output, the dead letters are first worked out from `tracked_messages`. Delivered messages move to `delivered`
    and waiting ones stay. Replaces `redriven`, the account of this run.
    """
    store = job.store()
    outcomes = job.table("delivery_outcomes")
    if "dead_letters" not in store:
        settled = delivery.resolve_delivery_status(
            job.table("tracked_messages").select("msg_id", "payload"),
            outcomes,
            max_fails,
        )
        with store.commit() as commit:
            commit.append("dead_letters", _filter_by_status(settled, DEAD))
    dead_letters = store.read("dead_letters").select("msg_id", "payload")
    is_waiting = col("status") == WAITING
    reported = (
        (col("resends") + max_fails - is_waiting.cast("int"))
        .cast("int")
        .alias("attempts")
    )
    status = when(is_waiting, DEAD).otherwise(DELIVERED).alias("status")
    with store.commit() as commit:
        redriven = commit.replace(
            "redriven", delivery.redrive(dead_letters, outcomes, max_fails)
        )
        messages = redriven.select("msg_id", "payload", reported, status)
        commit.append("delivered", _filter_by_status(messages, DELIVERED))
        commit.replace("dead_letters", _filter_by_status(messages, DEAD))
    return redriven


def retry_step(
    store: JobStore,
    rows: DataFrame,
    inputs: Sequence[str],
    step: Callable[..., bool],
    max_fails: int = MAX_FAILS,
) -> DataFrame:
    """Call `step(attempt, *inputs)` on every row, and again on those that failed, up to `max_fails` times.

    Rows end in `delivered` or `dead_letters` with their `attempts`, `status` and last `error`. Each pass is
    committed before the next, so a further run continues after it, and reading the results never calls the step.
    A lost task is repeated, however, so the step must be safe to call twice for one attempt. This settles one
    fixed table; for rows that keep arriving, use `send_with_retries`.
    """
    if max_fails < 1:
        raise ValueError("the failure limit must be at least 1")

    def finished(tried: DataFrame, attempt: int, status: str) -> DataFrame:
        return tried.select(
            *rows.columns,
            lit(attempt).alias("attempts"),
            lit(status).alias("status"),
            "error",
        )

    while "dead_letters" not in store:
        attempt = store.marks.get("passes", 0) + 1
        due = (
            rows
            if attempt == 1
            else store.read("last_pass").filter(~col("ok")).select(rows.columns)
        )
        with store.commit() as commit:
            tried = commit.replace(
                "last_pass", delivery.try_step(due, inputs, partial(step, attempt))
            )
            commit.append("delivered", finished(tried.filter("ok"), attempt, DELIVERED))
            if attempt >= max_fails:
                commit.append(
                    "dead_letters", finished(tried.filter(~col("ok")), attempt, DEAD)
                )
            commit.marks["passes"] = attempt
    return store.read("delivered").union(store.read("dead_letters"))


def find_timeouts(job: Job, *, timeout_seconds: int = 30) -> DataFrame:
    """Find the messages whose first attempt was not answered in time.

    Reads `tracked_messages` and `delivery_outcomes` as streams. Both fold into one row per id, so either may come
    first. Keeps `timeouts`, which a report that turns up late corrects.
    """
    sent = job.stream("tracked_messages").select(
        "msg_id", "created_at", lit(False).alias("reported")
    )
    reports = job.stream("delivery_outcomes").filter(col("attempt") == 1)
    reports = reports.select("msg_id", lit(True).alias("reported"), "reported_at")
    matched = (
        sent.unionByName(reports, allowMissingColumns=True)
        .groupBy("msg_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("created_at", "reported", "reported_at")
            )
        )
    )
    verdicts = delivery.timeouts(
        matched, timedelta(seconds=timeout_seconds)
    ).withColumn(DELETED, isnull("reason"))
    return materialize_aggregate(job, verdicts, "timeouts", ["msg_id"])


def receive_messages(job: Job, *, splits_per_batch: int | None = None) -> DataFrame:
    """Receive the tracked messages through a Python source, in parallel and exactly once.

    Reads `tracked_messages`. Appends to the folder `received`.
    """
    source = table_source(job, "tracked_messages", ["msg_id", "created_at", "payload"])
    return ingest(job, source, "received", splits_per_batch)


def send_messages(
    job: Job, *, step: str = "tallyflow.examples:fussy_send", max_fails: int = MAX_FAILS
) -> DataFrame:
    """Pass each message of a source through a step that can fail, and have the source resend it or give it up.

    `step` names a function of (attempt, msg_id, payload) as `module:function`. Reads `tracked_messages` through a
    Python source, unless the job has a feed for it. Appends to `sendings` and `given_up`, and keeps `pending`.
    """
    name = "tracked_messages"
    fields = ["msg_id", "payload"]
    if name not in job.feeds:
        job = replace(
            job, feeds={name: source_feed(job, table_source(job, name, fields))}
        )
    source = RetryingSource(job.stream(name), "msg_id", max_fails)
    return send_with_retries(job, source, fields, pkgutil.resolve_name(step))
