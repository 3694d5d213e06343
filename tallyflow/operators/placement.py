"""Explicit partitioning strategies.

Use these for steps that depend on physical partitioning, such as a writer with one connection per partition. Joins
and aggregations handle their own partitioning and can split hot keys, which `partition_by_key` inherently cannot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from tallyflow.functions.chance import row_hash


def repartition_round_robin(df: DataFrame, num_partitions: int) -> DataFrame:
    """Distribute rows round-robin across partitions, regardless of their values."""
    return df.repartition(num_partitions)


def partition_by_key(
    df: DataFrame, num_partitions: int, keys: Sequence[str]
) -> DataFrame:
    """Hash-partition rows by `keys`. A key's partition depends only on the key and `num_partitions`."""
    return df.repartition(num_partitions, *keys)


def partition_by_salted_key(
    df: DataFrame, num_partitions: int, keys: Sequence[str], ways: int = 2
) -> DataFrame:
    """Spread each key across `ways` adjacent partitions, using the row hash as the salt."""
    return partition_by_expression(
        df, num_partitions, F.hash(*keys) + pmod(row_hash(df), lit(ways))
    )


def partition_by_expression(
    df: DataFrame, num_partitions: int, partition_expr: Column
) -> DataFrame:
    """Assign each row to partition `partition_expr` modulo `num_partitions`, or to partition 0 if that is null."""
    partition_id = coalesce(pmod(partition_expr, lit(num_partitions)), lit(0))
    return df.repartitionById(num_partitions, partition_id.cast("int"))


def replicate_to_all_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Replicate every row to every partition. The replicas are shuffled, so they need not fit in memory."""
    replicated = df.withColumn(
        "_target", explode(sequence(lit(0), lit(num_partitions - 1)))
    )
    return partition_by_expression(replicated, num_partitions, col("_target")).drop(
        "_target"
    )


def aggregate_to_single_partition(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate in parallel, then shuffle only the results into a single partition."""
    return df.groupBy(*keys).agg(*aggregates).repartition(1)


def with_partition_id(df: DataFrame) -> DataFrame:
    """Add each row's Spark partition ID as `slot`."""
    return df.withColumn("slot", spark_partition_id())
