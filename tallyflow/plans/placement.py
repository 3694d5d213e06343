"""Partitioning strategies. Each result includes the row's physical partition ID in the `slot` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyflow.operators import placement
from tallyflow.operators.aggregates import count_and_total
from tallyflow.sources.tables import read_table

PARTITIONS = 16


def repartition_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute sentences evenly using round-robin partitioning."""
    sentences = read_table(spark, data_dir, "sentences").select(
        "sentence_id", "feed_id", "sentence"
    )
    return placement.with_partition_id(
        placement.repartition_round_robin(sentences, PARTITIONS)
    )


def repartition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the word deltas by word."""
    return placement.with_partition_id(
        placement.partition_by_key(
            read_table(spark, data_dir, "word_deltas"), PARTITIONS, ["word"]
        )
    )


def repartition_partial_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salt the word key to split each word's deltas across two partitions, halving the load of a hot key."""
    deltas = read_table(spark, data_dir, "word_deltas")
    return placement.with_partition_id(
        placement.partition_by_salted_key(deltas, PARTITIONS, ["word"], ways=2)
    )


def repartition_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition tuples by `txid` so that each batch is in a single partition."""
    tuples = read_table(spark, data_dir, "stream_tuples").select(
        "tuple_id", "txid", "tag", "c"
    )
    return placement.with_partition_id(
        placement.partition_by_key(tuples, PARTITIONS, ["txid"])
    )


def repartition_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition tuples using column `c` to choose the target partition ID."""
    tuples = read_table(spark, data_dir, "stream_tuples").select("tuple_id", "tag", "c")
    return placement.with_partition_id(
        placement.partition_by_expression(tuples, PARTITIONS, col("c"))
    )


REPARTITION_CUSTOM_SQL = (
    "SELECT tuple_id, tag, c, coalesce(c & 15, 0) AS slot FROM stream_tuples"
)


def repartition_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each batch's row count and sum of `c` into a single partition."""
    tuples = read_table(spark, data_dir, "stream_tuples")
    return placement.with_partition_id(
        placement.aggregate_to_single_partition(tuples, ["txid"], *count_and_total("c"))
    )


REPARTITION_GLOBAL_SQL = """
SELECT txid, count(*) AS count, coalesce(sum(c), 0)::BIGINT AS sum, 0 AS slot FROM stream_tuples GROUP BY txid
"""


def broadcast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate every request to all partitions."""
    requests = read_table(spark, data_dir, "word_requests").select("request_id", "args")
    return placement.with_partition_id(
        placement.replicate_to_all_partitions(requests, PARTITIONS)
    )


BROADCAST_ROWS_SQL = (
    "SELECT request_id, args, unnest(range(16))::INT AS slot FROM word_requests"
)
