"""Example implementations of each extension point."""

from __future__ import annotations

import hashlib
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

from pyspark.sql.functions import coalesce, col, lit, pmod, struct

from tallyflow.operators.aggregates import Combiner
from tallyflow.operators.folds import KeyedFunction, SegmentSummarizer, fold
from tallyflow.operators.python_rows import RowFunction, Rows

# `flaky_send` succeeds only when its hash bucket (0 to 99) exceeds this threshold.
FAILURE_THRESHOLD = 80


def make_bigram_function(text_col: str) -> RowFunction:
    """Build a row function that emits the word bigrams of `text_col`."""

    def generate_bigrams(_, sentence: str | None) -> Iterator[tuple]:
        tokens = (sentence or "").rstrip(" ").split(" ")
        return zip(range(len(tokens)), tokens, tokens[1:])

    return RowFunction(
        [text_col],
        "position int, first_word string, second_word string",
        generate_bigrams,
    )


def make_checksum_combiner(value_col: str, prime: int = 1_000_000_007) -> Combiner:
    """Build an order-independent checksum combiner that multiplies non-zero residues modulo `prime`."""
    residue = coalesce(pmod(col(value_col).cast("bigint"), lit(prime - 1)), lit(0)) + 1
    return Combiner(residue, lambda left, right: left * right % prime, zero=1)


def count_and_peak(value_col: str) -> Combiner:
    """Build a combiner that computes the row count and the maximum non-null value of `value_col`."""

    def combine(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], max(
            (value for _, value in (left, right) if value is not None), default=None
        )

    count_and_max = struct(
        lit(1).cast("bigint").alias("count"), col(value_col).alias("peak")
    )
    return Combiner(count_and_max, combine, zero=(0, None))


def make_clamped_sum_fold(delta_col: str, top: int) -> KeyedFunction:
    """Build a fold that counts rows and sums `delta_col`, clamping the sum to [0, `top`] after each row."""

    def add_clamped(total: int, delta: int | None) -> int:
        return min(max(total + (delta or 0), 0), top)

    def update_state(state: tuple, delta: int | None) -> tuple:
        total, count = state
        return add_clamped(total, delta), count + 1

    # A segment adds its net delta to the incoming total, bounded by the results of starting from 0 and from `top`.
    def summarize(rows: Rows) -> tuple:
        net_delta = 0
        lower_bound = 0
        upper_bound = top
        segment_count = 0
        for (delta,) in rows:
            net_delta = net_delta + (delta or 0)
            segment_count = segment_count + 1
            lower_bound = add_clamped(lower_bound, delta)
            upper_bound = add_clamped(upper_bound, delta)
        return net_delta, lower_bound, upper_bound, segment_count

    def apply_summary(state: tuple, summary: tuple) -> tuple:
        (total, count), (net_delta, lower_bound, upper_bound, segment_count) = (
            state,
            summary,
        )
        return (
            min(max(total + net_delta, lower_bound), upper_bound),
            count + segment_count,
        )

    return fold(
        [delta_col],
        "level bigint, folded bigint",
        (0, 0),
        update_state,
        SegmentSummarizer(summarize, apply_summary),
    )


def make_running_max_aggregator(id_col: str, value_col: str) -> KeyedFunction:
    """Build an aggregator that emits each new running maximum of `value_col`, then the final row count."""

    def is_new_max(value: int | None, current_max: int | None) -> bool:
        return value is not None and (current_max is None or value > current_max)

    def update_state(state: tuple, row_id: int, value: int | None) -> tuple:
        current_max, count = state
        if is_new_max(value, current_max):
            return (value, count + 1), [("record", row_id, value)]
        return (current_max, count + 1), ()

    def summarize(rows: Rows) -> tuple:
        state = (None, 0)
        for row in rows:
            state, _ = update_state(state, *row)
        return state

    def apply_summary(state: tuple, summary: tuple) -> tuple:
        (current_max, count), (segment_max, segment_count) = state, summary
        return (
            segment_max if is_new_max(segment_max, current_max) else current_max
        ), count + segment_count

    return KeyedFunction(
        inputs=[id_col, value_col],
        state="best bigint, count bigint",
        output=f"kind string, {id_col} bigint, value bigint",
        start=lambda: (None, 0),
        step=update_state,
        finish=lambda state: [("count", None, state[1])],
        shortcut=SegmentSummarizer(summarize, apply_summary),
    )


def make_flushing_buffer(id_col: str, size_col: str, capacity: int) -> KeyedFunction:
    """Build a stateful function that buffers rows and emits a flush when the sum of `size_col` reaches `capacity`."""

    def update_state(state: tuple, row_id: int, row_size: int) -> tuple:
        flush_count, buffered_rows, buffered_bytes = state
        if buffered_bytes + row_size < capacity:
            return (flush_count, buffered_rows + 1, buffered_bytes + row_size), ()
        return (flush_count + 1, 0, 0), [
            (flush_count + 1, row_id, buffered_rows + 1, buffered_bytes + row_size)
        ]

    # A segment can start with any of `capacity` buffer sizes, so the summary precomputes the result for each.
    def summarize(rows: Rows) -> list[tuple]:
        prefix_sums = array(
            "q", accumulate((row_size for _, row_size in rows), initial=0)
        )

        @cache
        def simulate_flushes(next_flush_idx: int) -> tuple:
            flush_count, last_flush_idx = 0, 0
            while next_flush_idx < len(prefix_sums):
                flush_count = flush_count + 1
                last_flush_idx = next_flush_idx
                next_flush_idx = bisect_left(
                    prefix_sums, prefix_sums[last_flush_idx] + capacity, last_flush_idx
                )
            return (
                flush_count,
                len(prefix_sums) - 1 - last_flush_idx,
                prefix_sums[-1] - prefix_sums[last_flush_idx],
            )

        return [
            simulate_flushes(bisect_left(prefix_sums, capacity - buffered_bytes))
            for buffered_bytes in range(capacity)
        ]

    def apply_summary(state: tuple, summary: list[tuple]) -> tuple:
        flush_count, buffered_rows, buffered_bytes = state
        segment_flush_count, remaining_rows, remaining_bytes = summary[buffered_bytes]
        if segment_flush_count:
            return flush_count + segment_flush_count, remaining_rows, remaining_bytes
        return (
            flush_count,
            buffered_rows + remaining_rows,
            buffered_bytes + remaining_bytes,
        )

    return KeyedFunction(
        inputs=[id_col, size_col],
        state="flushes bigint, buffered bigint, bytes bigint",
        output=f"flush_no bigint, last_{id_col} bigint, buffered bigint, bytes bigint",
        start=lambda: (0, 0, 0),
        step=update_state,
        shortcut=SegmentSummarizer(summarize, apply_summary),
    )


def flaky_send(attempt: int, msg_id: int) -> bool:
    """Simulate a delivery that fails about 80% of the time, deterministically for each message and attempt."""
    digest = hashlib.md5(
        f"{msg_id}:{attempt}".encode(), usedforsecurity=False
    ).hexdigest()
    return int(digest[:8], 16) % 100 > FAILURE_THRESHOLD


def fussy_send(attempt: int, msg_id: int, payload: str | None) -> bool:
    """Simulate a delivery like `flaky_send`, but raise ValueError if the payload is null."""
    if payload is None:
        raise ValueError(f"message {msg_id} has no payload")
    return flaky_send(attempt, msg_id)
