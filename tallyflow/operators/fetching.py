"""Split a message log into numbered batches that each fetch a bounded number of bytes per partition.

Each batch boundary depends on the previous one, so planning a partition is a sequential fold. Large partitions are
still planned in parallel: each segment precomputes its result for every possible position of its first boundary.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyflow.functions.codecs import byte_count
from tallyflow.operators.folds import (
    KeyedFunction,
    SegmentSummarizer,
    get_emitted_rows,
    run_keyed,
)
from tallyflow.operators.joins import skew_join
from tallyflow.operators.log import PARTITION_KEYS, POSITION_KEYS
from tallyflow.operators.python_rows import Rows
from tallyflow.operators.sizing import materialize, materialize_for_join

_RANGE_STATE_SCHEMA = "log_txid bigint, start_offset bigint, end_offset bigint, messages bigint, bytes bigint"
RANGES_SCHEMA = f"topic string, partition_id bigint, {_RANGE_STATE_SCHEMA}"


def _make_range_planner(fetch_bytes: int, first_txid: int) -> KeyedFunction:
    """Build a keyed function over (log_offset, size) rows whose state is the currently open offset range."""

    def step(open_range: tuple, offset: int, size: int) -> tuple:
        txid, start, end, num_messages, num_bytes = open_range
        if num_messages and num_bytes + size > fetch_bytes:
            return (txid + 1, end, offset + 1, 1, size), [open_range]
        return (
            txid,
            offset if start is None else start,
            offset + 1,
            num_messages + 1,
            num_bytes + size,
        ), ()

    def summarize_segment(rows: Rows) -> tuple:
        offsets, prefix_sums = array("q"), array("q", [0])
        for offset, size in rows:
            offsets.append(offset)
            prefix_sums.append(prefix_sums[-1] + size)
        num_rows = len(offsets)
        # For a split before row i: the number of splits from there on, and the index of the row after the last split.
        split_counts = array("q", [0]) * (num_rows + 1)
        last_split = array("q", [0]) * (num_rows + 1)
        for i in reversed(range(num_rows)):
            next_split = max(
                bisect_right(prefix_sums, prefix_sums[i] + fetch_bytes, i) - 1, i + 1
            )
            split_counts[i], last_split[i] = (
                split_counts[next_split] + 1,
                last_split[next_split] or i,
            )

        def get_split_outcome(i: int) -> tuple:
            tail = last_split[i]
            return (
                prefix_sums[i],
                split_counts[i],
                offsets[tail - 1] + 1 if tail else None,
                num_rows - tail,
                prefix_sums[-1] - prefix_sums[tail],
            )

        longest_prefix_by_size = {
            prefix_sums[i]: i for i in range(bisect_right(prefix_sums, fetch_bytes))
        }
        return (
            offsets[0],
            offsets[-1] + 1,
            [get_split_outcome(i) for i in (0, *longest_prefix_by_size.values())],
        )

    def apply_summary(open_range: tuple, summary: tuple) -> tuple:
        (txid, start, end, num_messages, num_bytes), (
            first_offset,
            end_offset,
            outcomes,
        ) = (open_range, summary)
        outcome_index = (
            bisect_right(outcomes, fetch_bytes - num_bytes, 1, key=itemgetter(0)) - 1
            if num_messages
            else 0
        )
        _, num_splits, tail_start, tail_messages, tail_bytes = outcomes[outcome_index]
        if (
            not num_messages
        ):  # The split before the first row opens a range without closing one.
            txid = txid - 1
            end = first_offset if start is None else start
        if not num_splits:
            return (
                txid,
                start,
                end_offset,
                num_messages + tail_messages,
                num_bytes + tail_bytes,
            )
        return (
            txid + num_splits,
            end if tail_start is None else tail_start,
            end_offset,
            tail_messages,
            tail_bytes,
        )

    return KeyedFunction(
        inputs=["log_offset", "size"],
        state=_RANGE_STATE_SCHEMA,
        output=_RANGE_STATE_SCHEMA,
        start=lambda: (first_txid, None, None, 0, 0),
        step=step,
        finish=lambda open_range: [open_range] if open_range[3] else [],
        shortcut=SegmentSummarizer(summarize_segment, apply_summary),
    )


def plan_next_ranges(
    log: DataFrame, recorded_ranges: DataFrame, fetch_bytes: int
) -> DataFrame:
    """Plan offset ranges for the unread messages, continuing from the offsets and batch ids in `recorded_ranges`.

    Each batch takes as many consecutive messages per partition as fit in `fetch_bytes` (keys plus payloads), and always
    at least one. Duplicates in `log` are counted once. Each range starts at the previous range's end offset.
    """
    if fetch_bytes < 1:
        raise ValueError("the fetch size must be at least 1")
    first_txid = (recorded_ranges.agg(F.max("log_txid")).first()[0] or 0) + 1
    end_offsets_df = materialize_for_join(
        recorded_ranges.groupBy(PARTITION_KEYS).agg(
            F.max("end_offset").alias("end_offset")
        )
    )
    size = byte_count(col("msg_key")) + byte_count(col("payload"))
    joined_df = skew_join(
        log.select(*POSITION_KEYS, size.alias("size")),
        end_offsets_df,
        PARTITION_KEYS,
        "left",
    )
    unread_df = joined_df.filter(
        col("end_offset").isNull() | (col("log_offset") >= col("end_offset"))
    )
    empty_range = {
        "log_txid": first_txid,
        "start_offset": col("end_offset"),
        "messages": 0,
        "bytes": 0,
    }
    initial_states_df = end_offsets_df.withColumns(
        {name: lit(value).cast("bigint") for name, value in empty_range.items()}
    )
    messages_df = materialize(unread_df.drop("end_offset").distinct())
    result_df = run_keyed(
        messages_df,
        PARTITION_KEYS,
        ["log_offset"],
        _make_range_planner(fetch_bytes, first_txid),
        initial_states_df,
    )
    return get_emitted_rows(result_df, PARTITION_KEYS).drop("emit_no")
