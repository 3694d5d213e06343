"""Size-aware helpers for materializing, caching and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallyflow.files import OwnedPath
from tallyflow.session import create_scratch_dir, shuffle_partitions, tracked_scratch

# Below this size, the shuffle costs more than the extra parallelism saves.
_MIN_REPARTITION_BYTES = 1024 * 1024


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the frame is within `spark.sql.autoBroadcastJoinThreshold`, by Catalyst's estimate."""
    return _estimated_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates its lineage, keeps its contents stable after executor loss, and gives Catalyst its actual size.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def superseding() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function whose output is deleted after the next write or when the context exits."""
    current_paths: list[OwnedPath] = []

    def remove_current_version() -> None:
        while current_paths:
            current_paths.pop().remove()

    def materialize_version(rows: DataFrame) -> DataFrame:
        with tracked_scratch() as new_paths:
            materialized = materialize(rows)
        remove_current_version()
        current_paths.extend(new_paths)
        return materialized

    try:
        yield materialize_version
    finally:
        remove_current_version()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize_for_join(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate before joining it back to its source table, unless it can already be broadcast.

    Catalyst estimates an aggregate to be about as large as its input, and would shuffle the table for the join.
    Materializing exposes the actual size, so a small aggregate is broadcast instead.
    """
    return agg_df if fits_broadcast(agg_df) else materialize(agg_df)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table with few files across all cores, ahead of expensive per-row work.

    Spark cannot split a row group, so such a table may be read by a single task. Tiny and large tables are unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_mid_sized = (
        _MIN_REPARTITION_BYTES
        < _estimated_bytes(df)
        < cores * _get_sql_conf(df).filesMaxPartitionBytes()
    )
    return (
        df.repartition(cores) if is_mid_sized and len(df.inputFiles()) < cores else df
    )


def with_task_group(rows: DataFrame) -> DataFrame:
    """Add a task group column, `team`: the partition ID modulo the number of shuffle partitions.

    Used for two-stage aggregation when each task builds a large partial result, such as a sketch. Merging within
    task groups first avoids merging every partial result in one task, without reducing scan parallelism.
    """
    return rows.withColumn(
        "team", spark_partition_id() % shuffle_partitions(rows.sparkSession)
    )
