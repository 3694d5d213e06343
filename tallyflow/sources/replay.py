"""Replay a stored table as a feed of random samples or repeating numbered batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, expr, lit, sequence

from tallyflow.functions.chance import seeded_randint
from tallyflow.operators.ordering import add_row_index

# Maximum number of batch IDs per micro-batch for which a broadcast join is used.
_MAX_BROADCAST_TICKS = 100_000


def sample_with_replacement(
    df: DataFrame, order_by: Sequence[str], draws: int | DataFrame, seed: int
) -> DataFrame:
    """Sample rows uniformly with replacement, tagging each with its `draw_no`.

    `draws` is the sample size or a DataFrame of `draw_no` values, such as one from `stream_draw_numbers`. `order_by`
    must break all ties between distinct rows, so that the sample depends on the seed and not on the storage layout.
    """
    if isinstance(draws, int):
        draws = df.sparkSession.range(draws).toDF("draw_no")
    indexed_df, num_rows = add_row_index(df, order_by, "_row")
    sample_indices_df = draws.withColumn(
        "_row", seeded_randint(max(num_rows, 1), seed, "draw_no")
    )
    return sample_indices_df.join(indexed_df, "_row").drop("_row")


def stream_draw_numbers(spark: SparkSession, rows_per_second: int) -> DataFrame:
    """Return an unbounded stream of `draw_no` values for `sample_with_replacement`."""
    rate_df = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    return rate_df.select(col("value").alias("draw_no"))


def _assign_batches(
    df: DataFrame, order_by: Sequence[str], batch_size: int
) -> tuple[DataFrame, int]:
    """Return the rows with their per-cycle `_batch` and per-batch `position`, and the number of batches per cycle."""
    if batch_size < 1:
        raise ValueError("the batch size must be at least 1")
    indexed_df, num_rows = add_row_index(df, order_by, "_row")
    batch_cols = {
        "_batch": expr(f"_row div {batch_size}"),
        "position": (col("_row") % batch_size).cast("int"),
    }
    return indexed_df.withColumns(batch_cols), (num_rows + batch_size - 1) // batch_size


def replay_in_batches(
    df: DataFrame, order_by: Sequence[str], batch_size: int, cycles: int = 1
) -> DataFrame:
    """Replay the rows `cycles` times in `order_by` order, prepending `cycle`, `batch_id` and `position` columns.

    Every cycle starts a new batch, so only its last batch may have fewer than `batch_size` rows.
    """
    if cycles < 1:
        raise ValueError("the number of cycles must be at least 1")
    batched_df, batches_per_cycle = _assign_batches(df, order_by, batch_size)
    batch_id = col("cycle").cast("bigint") * batches_per_cycle + col("_batch")
    replayed_df = batched_df.withColumn(
        "cycle", explode(sequence(lit(0), lit(cycles - 1)))
    )
    return replayed_df.select(
        "cycle", batch_id.alias("batch_id"), "position", *df.columns
    )


def stream_ticks(spark: SparkSession, per_trigger: int) -> DataFrame:
    """Return an unbounded stream whose `value` counts up from 0, with `per_trigger` rows per micro-batch."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", per_trigger)
        .load()
        .select("value")
    )


def stream_in_batches(
    df: DataFrame, order_by: Sequence[str], batch_size: int, per_trigger: int = 1
) -> DataFrame:
    """Stream rows as in `replay_in_batches`, cycling indefinitely with `per_trigger` batches per micro-batch."""
    batched_df, batches_per_cycle = _assign_batches(df, order_by, batch_size)
    ticks_df = stream_ticks(df.sparkSession, per_trigger).select(
        expr(f"value div {max(batches_per_cycle, 1)}").alias("cycle"),
        col("value").alias("batch_id"),
        (col("value") % max(batches_per_cycle, 1)).alias("_batch"),
    )
    replayed_df = batched_df.join(
        broadcast(ticks_df) if per_trigger <= _MAX_BROADCAST_TICKS else ticks_df,
        "_batch",
    )
    return replayed_df.select("cycle", "batch_id", "position", *df.columns)
