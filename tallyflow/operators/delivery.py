"""Delivery status of tracked messages, derived from reported attempt outcomes (msg_id, attempt, ok)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    try_add,
    try_divide,
    when,
)

from tallyflow.functions.clock import shift_timestamp
from tallyflow.operators.python_rows import RowFunction, apply_row_function

DELIVERED = "delivered"
DEAD = "dead"
PENDING = "pending"
WAITING = "waiting"

# Number of failed attempts after which a message is dead-lettered.
MAX_FAILS = 2

_MASK_BITS = 62


def outcome_masks(max_failures: int = MAX_FAILS) -> dict[str, Column]:
    """Encode the outcomes of attempts 1 to `max_failures` as bit `attempt` - 1 of the `succeeded` or `failed` bitmask.

    Masks are merged with bitwise OR, so duplicate and out-of-order reports need no special handling.
    """
    if not 1 <= max_failures <= _MASK_BITS:
        raise ValueError(
            f"the failure limit must lie between 1 and {_MASK_BITS}, not {max_failures}"
        )
    attempt_bit = when(
        col("attempt").between(1, max_failures), expr("shiftleft(1L, int(attempt) - 1)")
    )
    return {
        "succeeded": when(col("ok"), attempt_bit),
        "failed": when(~col("ok"), attempt_bit),
    }


def merge_outcome_masks() -> list[Column]:
    return [bit_or(mask).alias(mask) for mask in ("succeeded", "failed")]


def with_delivery_status(
    masks_df: DataFrame, max_failures: int = MAX_FAILS
) -> DataFrame:
    """Add each message's `attempts` and `status`. An outcome counts only if all earlier attempts failed."""
    failed_mask = coalesce("failed", lit(0))
    # The lowest unset bit of `failed_mask` marks the first attempt that is not known to have failed.
    lowest_unset_bit = bitwise_not(failed_mask).bitwiseAND(failed_mask + 1)
    failure_count = bit_count(lowest_unset_bit - 1)
    is_delivered = coalesce("succeeded", lit(0)).bitwiseAND(lowest_unset_bit) != 0
    status = (
        when(is_delivered, DELIVERED)
        .when(failure_count >= max_failures, DEAD)
        .otherwise(PENDING)
    )
    return masks_df.withColumns(
        {"attempts": failure_count + is_delivered.cast("int"), "status": status}
    )


def resolve_delivery_status(
    messages: DataFrame, outcomes: DataFrame, max_failures: int = MAX_FAILS
) -> DataFrame:
    """Return each message with its number of counted `attempts` and its `status`: delivered, dead or pending."""
    eligible_df = outcomes.filter(col("attempt") <= max_failures).withColumns(
        outcome_masks(max_failures)
    )
    masks_df = eligible_df.groupBy("msg_id").agg(*merge_outcome_masks())
    return with_delivery_status(
        messages.join(masks_df, "msg_id", "left"), max_failures
    ).drop("succeeded", "failed")


def build_failure_report(messages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count the messages per `receiver` that were delivered on the first attempt or on retry, or are dead or pending."""
    status = col("status")
    attempts = col("attempts")
    counts_df = (
        resolve_delivery_status(messages.select("msg_id", "receiver"), outcomes)
        .groupBy("receiver")
        .agg(
            count("*").alias("messages"),
            count_if((status == DELIVERED) & (attempts == 1)).alias("first_try"),
            count_if((status == DELIVERED) & (attempts == 2)).alias("second_try"),
            count_if(status == DEAD).alias("dead"),
            count_if(status == PENDING).alias("pending"),
        )
    )
    return counts_df.withColumn(
        "dead_share", try_divide("dead", col("messages") - col("pending"))
    )


def redrive(
    dead_letters: DataFrame, outcomes: DataFrame, max_failures: int = MAX_FAILS
) -> DataFrame:
    """Add each dead letter's redrive `status` ('delivered', or 'waiting' for an outcome) and number of `resends`.

    Each failure schedules another attempt, and retries stop at the first scheduled attempt that has not failed.
    Two aggregations find that attempt, so more resends do not require more passes over the data.
    """
    attempt, ok = col("attempt"), col("ok")
    retries_df = outcomes.filter(attempt > max_failures).select(
        "msg_id", "attempt", "ok"
    )
    first_due_df = dead_letters.select("msg_id", lit(max_failures + 1).alias("attempt"))
    due_df = first_due_df.union(
        retries_df.filter(~ok).select("msg_id", try_add(attempt, lit(1)))
    )
    status_df = (
        retries_df.unionByName(
            due_df.withColumn("due", lit(True)), allowMissingColumns=True
        )
        .groupBy("msg_id", "attempt")
        .agg(F.max("ok").alias("ok"), F.max("due").alias("due"))
        .filter(col("due") & ~ok.eqNullSafe(False))
        .groupBy("msg_id")
        .agg(
            when(min_by(ok, attempt), DELIVERED).otherwise(WAITING).alias("status"),
            (F.min(attempt) - max_failures).alias("resends"),
        )
    )
    return dead_letters.join(status_df, "msg_id")


def timeouts(first_attempts: DataFrame, timeout: timedelta) -> DataFrame:
    """Compute the `deadline` for each (msg_id, created_at, reported, reported_at) row, with a `reason` if it was missed."""
    deadline = shift_timestamp(col("created_at"), timeout)
    reason = (
        when(~col("reported"), "no_report")
        .when(col("reported_at").isNull(), "untimed")
        .when(col("reported_at") > deadline, "late")
    )
    return first_attempts.select(
        "msg_id", deadline.alias("deadline"), reason.alias("reason")
    ).dropna(subset="deadline")


def try_step(
    df: DataFrame, inputs: Sequence[str], step: Callable[..., bool]
) -> DataFrame:
    """Call `step(*inputs)` on each row and add the result as `ok`. An exception fails the row and is recorded in `error`."""

    def call_safely(_, *values):
        try:
            return [(bool(step(*values)), None)]
        except Exception as error:
            return [(False, ascii(error))]

    return apply_row_function(
        df, RowFunction(inputs, "ok boolean, error string", call_safely)
    )
