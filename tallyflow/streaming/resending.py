"""Message delivery that retries each message until it is acknowledged or reaches the failure limit."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from tallyflow.operators.delivery import MAX_FAILS, try_step
from tallyflow.operators.joins import prune_state
from tallyflow.operators.offsets import ACK
from tallyflow.schemas import empty_frame
from tallyflow.session import short_lived_scratch
from tallyflow.streaming.job import Job
from tallyflow.streaming.sinks import commit_micro_batches
from tallyflow.streaming.store import Commit, JobStore

FAIL = "fail"
DONE = "done"
RESEND = "resend"
GIVE_UP = "give_up"


@dataclass(frozen=True)
class RetryingSource:
    """A message stream that tracks delivery attempts and their results.

    Delivery state is kept in the job's store: `sendings` logs every attempt with its `notice` and `action`,
    `pending` holds the messages to retry, and `given_up` holds dead-lettered messages with their `failures` count.

    Attributes:
        id_field: The message ID column.
        max_fails: The number of failures at which a message is dead-lettered.
        listener: Callback that receives each commit's (id, attempt, notice, action) rows to forward to the upstream
            source. The last commit's rows are redelivered after a restart.
    """

    stream: DataFrame
    id_field: str
    max_fails: int = MAX_FAILS
    listener: Callable[[DataFrame], None] = lambda results_df: None

    def __post_init__(self) -> None:
        if self.max_fails < 1:
            raise ValueError("the failure limit must be at least 1")

    def due(self, store: JobStore, batch_df: DataFrame) -> DataFrame:
        """Return pending retries and previously unsent messages, each with its `attempt` number."""
        id_cols = [self.id_field]
        new_df = batch_df.dropDuplicates(id_cols).withColumn("attempt", lit(1))
        sent_ids_df = prune_state(
            store.read("sendings", new_df.schema).select(id_cols), batch_df, id_cols
        )
        return store.read("pending", new_df.schema).unionByName(
            new_df.join(sent_ids_df, id_cols, "left_anti")
        )

    def tell(self, commit: Commit, sent_df: DataFrame, results_df: DataFrame) -> None:
        """Record each message's `notice` ('ack' or 'fail'). A failure for an ID not in `sent_df` raises an error."""
        attempt = col("attempt")
        is_acked = col("notice") == ACK
        unknown_id_error = concat(
            lit("a failure was reported for the unknown message "), col(self.id_field)
        )
        action = (
            when(attempt.isNull(), raise_error(unknown_id_error))
            .when(is_acked, DONE)
            .when(attempt < self.max_fails, RESEND)
            .otherwise(GIVE_UP)
        )
        joined_df = results_df.join(sent_df, self.id_field, "left").filter(
            attempt.isNotNull() | ~is_acked
        )
        attempts_df = commit.append(
            "sendings",
            joined_df.select(*sent_df.columns, "notice", action.alias("action")),
        )
        retry_df = attempts_df.filter(col("action") == RESEND).select(sent_df.columns)
        commit.replace("pending", retry_df.withColumn("attempt", attempt + 1))
        dead_letter_df = attempts_df.filter(col("action") == GIVE_UP).select(
            sent_df.columns
        )
        commit.append(
            "given_up", dead_letter_df.withColumnRenamed("attempt", "failures")
        )
        commit.then(lambda: self.pass_on(commit.store))

    def pass_on(self, store: JobStore) -> None:
        """Notify the listener of the last commit's delivery results."""
        if "sendings" in store:
            self.listener(
                store.read_newest("sendings").select(
                    self.id_field, "attempt", "notice", "action"
                )
            )


def send_with_retries(
    job: Job,
    source: RetryingSource,
    input_cols: Sequence[str],
    handler: Callable[..., bool],
) -> DataFrame:
    """Call `handler(attempt, *input_cols)` for each attempt, record the result, and return the `sendings` table.

    An attempt fails if the handler returns false or raises. Failed messages are retried with the next micro-batch,
    or on their own once the input is exhausted. Spark reruns lost tasks, so the handler must be idempotent for a
    given attempt.
    """

    def send(commit: Commit, batch_df: DataFrame) -> None:
        due_df = source.due(commit.store, batch_df)
        attempts_df = commit.stage(
            "tried", try_step(due_df, ["attempt", *input_cols], handler)
        )
        notice = when(col("ok"), ACK).otherwise(FAIL).alias("notice")
        source.tell(
            commit,
            attempts_df.select(due_df.columns),
            attempts_df.select(source.id_field, notice),
        )

    def drain_pending(store: JobStore) -> None:
        while not store.read("pending").isEmpty():
            with short_lived_scratch(), store.commit() as commit:
                send(commit, empty_frame(job.spark, source.stream.schema))

    def process_micro_batch(commit: Commit, batch_df: DataFrame) -> None:
        send(commit, batch_df)
        if (
            job.interval
        ):  # Retry right away, since the next micro-batch may be delayed indefinitely.
            commit.then(lambda: drain_pending(commit.store))

    source.pass_on(job.store())
    store = commit_micro_batches(job, source.stream, process_micro_batch)
    drain_pending(store)
    return store.read("sendings")
