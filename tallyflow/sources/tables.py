"""Input table schemas and readers. Schemas are never inferred, so planning a read does not open any files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tallyflow.files import is_file

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "sentences": (
        "sentence_id bigint, txid bigint, feed_id bigint, channel string, emitted_at timestamp, "
        "sentence string"
    ),
    "word_requests": "request_id bigint, seen_txid bigint, requested_at timestamp, args string",
    "word_deltas": "delta_id bigint, txid bigint, attempt bigint, word string, amount int",
    "hash_entries": "hash_name string, field string, entry string",
    "wide_cells": "row_key string, family string, qualifier string, cell_version bigint, cell_bytes binary",
    "topic_log": (
        "topic string, partition_id bigint, log_offset bigint, logged_at timestamp, msg_key binary, "
        "payload binary"
    ),
    "log_receipts": (
        "consumer string, topic string, partition_id bigint, log_offset bigint, sent_at timestamp, "
        "outcome string, answered_at timestamp"
    ),
    "offset_commits": (
        "commit_id bigint, consumer string, topic string, partition_id bigint, committed_at timestamp, "
        "body string"
    ),
    "batch_ranges": (
        "log_txid bigint, attempt bigint, topic string, partition_id bigint, start_offset bigint, "
        "end_offset bigint"
    ),
    "tracked_messages": "msg_id bigint, receiver string, created_at timestamp, payload string",
    "delivery_outcomes": "msg_id bigint, attempt bigint, ok boolean, reported_at timestamp",
    "stream_tuples": (
        "tuple_id bigint, txid bigint, component string, task_no int, stream_name string, tag string, "
        "a int, b int, c int, anchor_id bigint, other_anchor_id bigint"
    ),
}

# By default, Spark ignores files over a week older than the latest one. Raise the limit so late files are not lost.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's default path, which may be a Parquet file or a directory of Parquet files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read Parquet files as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, path):
        # The file source only accepts directories and globs, so wrap a single filename in a glob.
        directory, filename = posixpath.split(path)
        path = posixpath.join(directory, "{" + filename + "}")
    return reader.parquet(path)
