"""Built-in and user-defined aggregations over batches, partitions and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyflow import examples
from tallyflow.functions.codecs import byte_count
from tallyflow.operators import aggregates
from tallyflow.operators.folds import get_emitted_rows, run_keyed
from tallyflow.operators.rows import drop_nulls
from tallyflow.sources.tables import read_table
from tallyflow.streaming.job import Job
from tallyflow.streaming.state import combine_stream, emit_from_stream, fold_stream


def partition_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum `b` for each of the 16 partitions in each batch, including empty partitions."""
    return aggregates.sum_per_partition(
        read_table(spark, data_dir, "stream_tuples"), "txid", "task_no", 16, "b"
    )


PARTITION_AGGREGATE_SQL = """
SELECT txid, task_no, coalesce(sum(b), 0)::BIGINT AS sum
FROM (SELECT txid, unnest(range(16))::INT AS task_no FROM (SELECT DISTINCT txid FROM stream_tuples))
FULL JOIN stream_tuples USING (txid, task_no) GROUP BY txid, task_no
"""


def chained_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tuples and sum `c` per batch and tag."""
    return (
        read_table(spark, data_dir, "stream_tuples")
        .groupBy("txid", "tag")
        .agg(*aggregates.count_and_total("c"))
    )


CHAINED_AGGREGATE_SQL = """
SELECT txid, tag, count(*) AS count, coalesce(sum(c), 0)::BIGINT AS sum FROM stream_tuples GROUP BY txid, tag
"""


def combiner_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum of `c` for every stream in every batch with a user-defined combiner."""
    tuples = read_table(spark, data_dir, "stream_tuples")
    keys = ["txid", "stream_name"]
    groups = aggregates.build_group_grid(tuples, *keys)
    return aggregates.combine_groups(
        tuples, keys, examples.make_checksum_combiner("c"), "checksum", groups
    )


_CHECKSUM = """list_reduce(
    list(coalesce((c::BIGINT % 1000000006 + 1000000006) % 1000000006, 0) + 1), lambda x, y: x * y % 1000000007)"""

COMBINER_AGGREGATE_SQL = f"""
SELECT txid, stream_name, {_CHECKSUM} AS checksum
FROM (SELECT txid, unnest((SELECT list(DISTINCT stream_name) FROM stream_tuples)) AS stream_name
      FROM (SELECT DISTINCT txid FROM stream_tuples))
LEFT JOIN stream_tuples USING (txid, stream_name) GROUP BY txid, stream_name
"""


def persistent_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum of `c` per tag across the stream with a user-defined combiner and persistent state."""
    job = Job.backfill(spark, data_dir)
    return combine_stream(
        job,
        job.stream("stream_tuples"),
        ["tag"],
        examples.make_checksum_combiner("c"),
        "checksum",
    )


PERSISTENT_COMBINER_SQL = (
    f"SELECT tag, {_CHECKSUM} AS checksum FROM stream_tuples GROUP BY tag"
)


def reducer_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag's level between 0 and 1000 after all its changes, from a caller's fold."""
    job = Job.backfill(spark, data_dir)
    tuples = drop_nulls(job.stream("stream_tuples"), ["tag"])
    return fold_stream(
        job,
        tuples,
        ["tag"],
        ["tuple_id"],
        examples.make_clamped_sum_fold("c", top=1000),
    )


REDUCER_AGGREGATE_SQL = """
SELECT tag,
    list_reduce(list(coalesce(c, 0)::BIGINT ORDER BY txid, tuple_id),
                lambda so_far, change: least(greatest(so_far + change, 0), 1000), 0::BIGINT) AS level,
    count(*) AS folded
FROM stream_tuples WHERE tag IS NOT NULL GROUP BY tag
"""


def general_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each new maximum of `c` and the row count per batch and partition with a user-defined aggregator."""
    tuples = read_table(spark, data_dir, "stream_tuples")
    keys = ["txid", "task_no"]
    return get_emitted_rows(
        run_keyed(
            tuples,
            keys,
            ["tuple_id"],
            examples.make_running_max_aggregator("tuple_id", "c"),
        ),
        keys,
    )


GENERAL_AGGREGATE_SQL = """
WITH emitted AS (
    SELECT txid, task_no, 'record' AS kind, tuple_id, c::BIGINT AS value FROM stream_tuples WHERE c IS NOT NULL
    QUALIFY coalesce(c > max(c) OVER (
        PARTITION BY txid, task_no ORDER BY tuple_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
    UNION ALL SELECT txid, task_no, 'count', NULL, count(*) FROM stream_tuples GROUP BY txid, task_no
)
SELECT txid, task_no, row_number() OVER (PARTITION BY txid, task_no ORDER BY tuple_id NULLS LAST) - 1 AS emit_no,
    kind, tuple_id, value
FROM emitted
"""


def user_stateful_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one row per flush of each feed's 200-byte buffer with a user-defined stateful function."""
    job = Job.backfill(spark, data_dir)
    sentences = drop_nulls(job.stream("sentences"), ["feed_id"]).withColumn(
        "size", byte_count(col("sentence"))
    )
    buffer = examples.make_flushing_buffer("sentence_id", "size", capacity=200)
    return emit_from_stream(job, sentences, ["feed_id"], ["sentence_id"], buffer)


USER_STATEFUL_FUNCTION_SQL = """
WITH RECURSIVE filled AS MATERIALIZED (
    SELECT feed_id, sentence_id, row_number() OVER in_order AS place,
        (sum(coalesce(strlen(sentence), 0)) OVER in_order)::BIGINT AS so_far
    FROM sentences WHERE feed_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY feed_id ORDER BY txid, sentence_id ROWS UNBOUNDED PRECEDING)
), flushes (feed_id, flush_no, last_sentence_id, buffered, bytes, place, so_far) AS (
    SELECT DISTINCT feed_id, 0::BIGINT, NULL::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM filled
    UNION ALL
    SELECT f.feed_id, f.flush_no + 1, arg_min(n.sentence_id, n.place), min(n.place - f.place),
        min(n.so_far - f.so_far), min(n.place), min(n.so_far)
    FROM flushes f JOIN filled n ON n.feed_id = f.feed_id AND n.so_far >= f.so_far + 200
    GROUP BY f.feed_id, f.flush_no
)
SELECT feed_id, flush_no, last_sentence_id, buffered, bytes FROM flushes WHERE flush_no > 0
"""
