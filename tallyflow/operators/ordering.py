"""Skew-resistant row numbering, running aggregates and lag.

A plain window sends all rows of a key to one task. These operators split the sort order into segments instead: each
segment is sorted independently, and only one or two rows per segment are combined to carry values across boundaries.
A segment is any column that is non-decreasing in the sort order. `id_block` derives one from a dense sequence column,
`segment_hot_keys` from any sequence column, and `split_into_sorted_runs` from any sort order. The segment may be None,
or null for individual keys, where keys are known to have few rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyflow.operators.sizing import materialize
from tallyflow.session import shuffle_partitions

RUN = "_run"
INDEX_IN_RUN = "_place_in_run"

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

_BLOCK_BITS = 14
IDS_PER_BLOCK = 1 << _BLOCK_BITS

_SAMPLES_PER_TASK = 100


def id_block(sequence_col: str) -> Column:
    """Bucket offsets, batch numbers or similar IDs into segments of `IDS_PER_BLOCK` consecutive values."""
    return shiftright(sequence_col, _BLOCK_BITS)


def segment_hot_keys(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> Column | None:
    """Return a column that splits hot keys into segments of similar row counts, even if `sequence_col` is sparse.

    A key is hot if it has at least one shuffle partition's share of the rows. Other keys get null, and if no key is hot
    the result is None. Hot keys and boundaries come from a fixed-size sample, which only affects where rows are sorted.
    """
    row_count = df.count()
    num_partitions = shuffle_partitions(df.sparkSession)
    if row_count <= IDS_PER_BLOCK:
        return None
    key_hash = xxhash64(*keys)
    sample = (
        df.sample(min(_SAMPLES_PER_TASK * num_partitions / row_count, 1.0), seed=0)
        .select(key_hash, sequence_col)
        .dropna()
        .collect()
    )
    hot_keys = {
        key
        for key, count in Counter(key for key, _ in sample).items()
        if count * num_partitions >= len(sample)
    }
    boundaries = sorted(value for key, value in sample if key in hot_keys)[
        :: _SAMPLES_PER_TASK // 4
    ]
    if not boundaries:
        return None
    boundary_array = lit(np.array(boundaries, np.int64))
    strides = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) <= col(sequence_col), index + stride
        ).otherwise(index)

    return when(
        key_hash.isin(*hot_keys), aggregate(strides, lit(0), binary_search_step)
    )


def split_into_sorted_runs(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into one sorted run per shuffle partition, adding the `RUN` and `INDEX_IN_RUN` columns.

    Runs are roughly equal in size regardless of skew: ties are broken by source partition ID, which is stable
    across task retries. Range boundaries are sampled, so the result is materialized to ensure that all
    downstream steps see the same runs.
    """
    sorted_df = (
        df.withColumn("_tie", spark_partition_id())
        .repartitionByRange(shuffle_partitions(df.sparkSession), *order_by, "_tie")
        .sortWithinPartitions(*order_by)
    )
    index_in_run = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        sorted_df.select(
            *df.columns,
            spark_partition_id().alias(RUN),
            index_in_run.alias(INDEX_IN_RUN),
        )
    )


def add_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index sorted by `order_by`. Return the indexed DataFrame and its row count."""
    runs = split_into_sorted_runs(df, order_by)
    run_lengths = dict(
        runs.groupBy(RUN).count().collect()
    )  # Collects only one count per shuffle partition
    run_offsets = [
        0,
        *accumulate(
            run_lengths.get(run, 0) for run in range(max(run_lengths, default=0) + 1)
        ),
    ]
    run_offset = get(lit(run_offsets).cast("array<bigint>"), col(RUN))
    return (
        runs.select(*df.columns, (run_offset + col(INDEX_IN_RUN)).alias(output_col)),
        run_offsets[-1],
    )


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    segment: Column | None,
    value_col: str,
    agg_func: Callable[[str], Column],
    up_to: int,
) -> DataFrame:
    """Replace `value_col` with its running aggregate per key, over a frame ending `up_to` rows from the current row.

    The aggregate of all earlier segments is prepended to each segment as one carry-over row.
    """

    def aggregate_over_window(
        partition_cols: Sequence[str], sort_cols: Sequence[str], frame_end: int
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return agg_func(value_col).over(window)

    if segment is None:
        return df.withColumn(value_col, aggregate_over_window(keys, order_by, up_to))
    segmented = df.withColumns({"_segment": segment, "_in_body": lit(True)})
    carry_over = (
        segmented.groupBy(*keys, "_segment")
        .agg(agg_func(value_col).alias(value_col))
        .withColumns(
            {
                value_col: aggregate_over_window(keys, ["_segment"], -1),
                "_in_body": lit(False),
            }
        )
        .filter(col(value_col).isNotNull())
    )
    return (
        segmented.unionByName(carry_over, allowMissingColumns=True)
        .withColumn(
            value_col,
            aggregate_over_window([*keys, "_segment"], ["_in_body", *order_by], up_to),
        )
        .filter("_in_body")
        .drop("_segment", "_in_body")
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    segment: Column | None,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of `value` per key, including the current row."""
    return _running_aggregate(
        df.withColumn(output_col, value),
        keys,
        order_by,
        segment,
        output_col,
        F.sum,
        up_to=0,
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    segment: Column | None,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of `value` per key, including the current row."""
    return _running_aggregate(
        df.withColumn(output_col, value),
        keys,
        order_by,
        segment,
        output_col,
        F.max,
        up_to=0,
    )


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    segment: Column | None,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum `value` over the key's preceding rows, or null if there are none."""
    return _running_aggregate(
        df.withColumn(output_col, value),
        keys,
        order_by,
        segment,
        output_col,
        F.max,
        up_to=-1,
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    segment: Column | None,
    fields: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of the `fields` of the key's preceding row. It is null for a key's first row."""

    def lag_over_window(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        return lag("previous").over(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        )

    lag_input = df.withColumn("previous", struct(*fields))
    if segment is None:
        return lag_input.withColumn("previous", lag_over_window(keys, order_by))
    # Prepend the last row of each segment to the next segment as a carry-over row.
    lag_input = lag_input.withColumns({"_segment": segment, "_in_body": lit(True)})
    carry_over = (
        lag_input.filter(col("_segment").isNotNull())
        .groupBy(*keys, "_segment")
        .agg(max_by("previous", struct(*order_by)).alias("previous"))
        .withColumns(
            {"previous": lag_over_window(keys, ["_segment"]), "_in_body": lit(False)}
        )
    )
    return (
        lag_input.unionByName(carry_over, allowMissingColumns=True)
        .withColumn(
            "previous", lag_over_window([*keys, "_segment"], ["_in_body", *order_by])
        )
        .filter("_in_body")
        .drop("_segment", "_in_body")
    )
