"""Range joins between log messages and offset ranges (topic, partition_id, start_offset, end_offset).

Ranges are start-inclusive and end-exclusive. Joining on the partition alone would compare each of its
messages with each of its ranges in one task. Instead, offsets are bucketed into blocks about the size of a typical
range, so each message is compared only with the ranges that overlap its block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    log2,
    percentile_approx,
    sequence,
    shiftright,
    struct,
    try_subtract,
    when,
)

from tallyflow.operators.joins import find_distinct_matches, skew_join
from tallyflow.operators.log import PARTITION_KEYS, POSITION_KEYS, is_in_range
from tallyflow.operators.ordering import segment_hot_keys, running_sum, with_previous
from tallyflow.operators.sizing import fits_broadcast, materialize, materialize_for_join

# Blocks hold between 2**4 and 2**16 offsets.
_MIN_BLOCK_BITS, _MAX_BLOCK_BITS = 4, 16

# A range explodes into at most about 2**8 blocks. Longer ranges use coarser blocks.
_FAN_OUT_BITS = 8

# Catalyst's size estimates ignore fan-out. Above 2**2 blocks per range, the exploded ranges are materialized so
# that the broadcast decision uses their actual size.
_UNMEASURED_FAN_OUT_BITS = 2

_MIN_OFFSET = -(2**63)


def _length_bits() -> Column:
    length = try_subtract("end_offset", "start_offset")
    return coalesce(ceil(log2(length)), lit(64))


def _first_and_last_block(block_bits: int) -> tuple[Column, Column]:
    return shiftright("start_offset", block_bits), shiftright(
        col("end_offset") - 1, block_bits
    )


def _explode_blocks(block_bits: int) -> Column:
    return explode(sequence(*_first_and_last_block(block_bits)))


def join_messages_to_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each range to the messages it contains, keeping the columns of both. Duplicates in `log` count once."""
    ranges = ranges.filter(col("start_offset") < col("end_offset"))
    if not fits_broadcast(ranges):
        # The log must be shuffled, so first prune the topics and offsets outside the ranges' overall bounds.
        bound_aggregates = [
            F.min("start_offset").alias("start_offset"),
            F.max("end_offset").alias("end_offset"),
        ]
        bounds = materialize_for_join(
            ranges.groupBy(PARTITION_KEYS).agg(*bound_aggregates)
        )
        if fits_broadcast(bounds):
            log = (
                log.join(bounds, PARTITION_KEYS)
                .filter(is_in_range())
                .select(log.columns)
            )
    return find_distinct_matches(log, ranges, _join_by_block)


def _join_by_block(log: DataFrame, ranges: DataFrame) -> DataFrame:
    length_stats = ranges.agg(
        percentile_approx(_length_bits(), 0.5, 100), F.max(_length_bits())
    ).first()
    median_length_bits, max_length_bits = (stat or 0 for stat in length_stats)
    block_bits = min(max(median_length_bits, _MIN_BLOCK_BITS), _MAX_BLOCK_BITS)
    bucketed_log = log.withColumn("_block", shiftright("log_offset", block_bits))
    is_short = _length_bits() <= block_bits + _FAN_OUT_BITS
    range_blocks = ranges.filter(is_short).withColumn(
        "_block", _explode_blocks(block_bits)
    )
    if max_length_bits > block_bits + _FAN_OUT_BITS:
        occupied_blocks = bucketed_log.select(*PARTITION_KEYS, "_block").distinct()
        range_blocks = range_blocks.unionByName(
            _join_occupied_blocks(
                ranges.filter(~is_short), occupied_blocks, block_bits, max_length_bits
            )
        )
    if max_length_bits > block_bits + _UNMEASURED_FAN_OUT_BITS:
        range_blocks = materialize(range_blocks)
    return (
        bucketed_log.join(range_blocks, [*PARTITION_KEYS, "_block"])
        .filter(is_in_range())
        .drop("_block")
    )


def _join_occupied_blocks(
    ranges: DataFrame, occupied_blocks: DataFrame, block_bits: int, max_length_bits: int
) -> DataFrame:
    """Join long ranges to their non-empty blocks only, since a range may span trillions of mostly empty blocks."""
    scales = range(block_bits + _FAN_OUT_BITS, max_length_bits, _FAN_OUT_BITS)
    ranges_by_scale = [
        ranges.filter(_length_bits().between(scale + 1, scale + _FAN_OUT_BITS)).select(
            "*", lit(scale).alias("_scale"), _explode_blocks(scale).alias("_coarse")
        )
        for scale in scales
    ]
    parent_blocks = [
        struct(lit(scale), shiftright("_block", scale - block_bits)) for scale in scales
    ]
    blocks_with_parents = materialize(
        occupied_blocks.select(
            "*", inline(array(*parent_blocks)).alias("_scale", "_coarse")
        )
    )
    joined = skew_join(
        blocks_with_parents,
        materialize(reduce(DataFrame.union, ranges_by_scale)),
        [*PARTITION_KEYS, "_scale", "_coarse"],
    )
    return joined.filter(
        col("_block").between(*_first_and_last_block(block_bits))
    ).select(*ranges.columns, "_block")


def compute_coverage_intervals(ranges: DataFrame) -> DataFrame:
    """Split each partition, up to its maximum range end, into disjoint intervals and count the `batches` covering each.

    Uses a sweep line (+1 at each range start, -1 at each end), which avoids a self-join however much ranges overlap.
    """
    edges = array(
        struct(
            least("start_offset", "end_offset").alias("edge"), lit(1).alias("change")
        ),
        struct(col("end_offset").alias("edge"), lit(-1).alias("change")),
    )
    endpoints = ranges.select(*PARTITION_KEYS, inline(edges))
    net_changes = endpoints.groupBy(*PARTITION_KEYS, "edge").agg(
        F.sum("change").alias("net")
    )
    segment = segment_hot_keys(endpoints, PARTITION_KEYS, "edge")
    overlap_counts = running_sum(
        net_changes, PARTITION_KEYS, ["edge"], segment, col("net"), "depth"
    )
    return with_previous(
        overlap_counts, PARTITION_KEYS, ["edge"], segment, ["edge", "depth"]
    ).select(
        *PARTITION_KEYS,
        coalesce("previous.edge", lit(_MIN_OFFSET)).alias("start_offset"),
        col("edge").alias("end_offset"),
        coalesce("previous.depth", lit(0)).alias("batches"),
    )


def find_coverage_errors(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the messages 'skipped' or 'repeated' by `ranges`, below their partition's maximum range end."""
    invalid_intervals = materialize(
        compute_coverage_intervals(ranges).filter(col("batches") != 1)
    )
    finding = when(col("batches") == 0, "skipped").otherwise("repeated")
    return join_messages_to_ranges(log.select(POSITION_KEYS), invalid_intervals).select(
        *POSITION_KEYS, "batches", finding.alias("finding")
    )
