"""Streaming sources that replace a table's files in any job: cyclic replay, random sampling or a custom source.

Pass them to a job as `Job(..., feeds={"sentences": feed})`. Each tracks its offset in the job's checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyflow import files
from tallyflow.sources import replay
from tallyflow.sources.custom import ParquetSource, Source, stream_source
from tallyflow.streaming.job import Feed, Job

SPLIT_JOURNAL = "_admitted_splits"

# The micro-batch size defaults to the size of the table, capped at this many batches or sampled rows.
_MAX_TICKS = 1_000_000_000


def replay_feed(
    df: DataFrame,
    order_by: Sequence[str],
    batch_size: int,
    cycles: int | None = None,
    per_trigger: int | None = None,
) -> Feed:
    """Create a feed that replays the rows in ordered batches numbered by `txid`, `cycles` times or indefinitely."""
    batches_per_cycle = math.ceil(df.count() / batch_size)
    per_trigger = per_trigger or min(max(batches_per_cycle, 1), _MAX_TICKS)
    stream = replay.stream_in_batches(
        df.drop("txid"), order_by, batch_size, per_trigger
    )
    if cycles is None:
        return Feed(stream.withColumnRenamed("batch_id", "txid"))
    stream = stream.filter(col("cycle") < cycles).withColumnRenamed("batch_id", "txid")
    return Feed(stream, math.ceil(cycles * batches_per_cycle / per_trigger))


def random_feed(
    df: DataFrame,
    order_by: Sequence[str],
    seed: int,
    draws: int | None = None,
    per_trigger: int | None = None,
) -> Feed:
    """Create a feed of `draws` uniformly sampled rows, unbounded if None. `txid` is the micro-batch number."""
    per_trigger = per_trigger or min(max(df.count(), 1), _MAX_TICKS)
    draws_df = replay.stream_ticks(df.sparkSession, per_trigger).toDF("draw_no")
    if draws is not None:
        draws_df = draws_df.filter(col("draw_no") < draws)
    stream = replay.sample_with_replacement(df, order_by, draws_df, seed).withColumn(
        "txid", expr(f"draw_no div {per_trigger}")
    )
    return Feed(stream, None if draws is None else math.ceil(draws / per_trigger))


def source_feed(job: Job, source: Source, splits_per_batch: int | None = None) -> Feed:
    """Create a feed that emits each row of a user-defined source once."""
    return Feed(
        stream_source(
            job.spark, source, job.output_path(SPLIT_JOURNAL), splits_per_batch
        )
    )


def table_source(job: Job, name: str, columns: Sequence[str]) -> ParquetSource:
    """Create a `ParquetSource` over selected columns of an input table, with splits sized to use every core."""
    path, store = job.input_path(name), job.store()
    if "split_bytes" not in store.marks:
        # Processed files are tracked by their splits, so the split size is computed once and persisted.
        bytes_per_core = math.ceil(
            files.get_total_bytes(job.spark, path)
            / job.spark.sparkContext.defaultParallelism
        )
        with store.commit() as commit:
            commit.marks["split_bytes"] = (
                min(bytes_per_core, ParquetSource.split_bytes)
                or ParquetSource.split_bytes
            )
    schema = job.table(name).select(*columns).schema
    return ParquetSource(
        files.to_uri(job.spark, path), schema, store.marks["split_bytes"]
    )
