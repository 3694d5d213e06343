"""Operators for subscribing to, decoding and deduplicating a partitioned message log.

The log schema is (topic, partition_id, log_offset, logged_at, msg_key, payload). A message may have been fetched
more than once; rows at the same position are exact duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    sha2,
    shiftright,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from tallyflow.functions.clock import to_microseconds
from tallyflow.functions.codecs import (
    byte_count,
    decode_utf8,
    encode_utf8,
    is_malformed_utf8,
)
from tallyflow.functions.documents import read_document
from tallyflow.functions.text import RELAY_TEMPLATE, fill_template
from tallyflow.operators.joins import join_state
from tallyflow.operators.ordering import segment_hot_keys, with_previous
from tallyflow.schemas import Schema, as_struct, require_fields

PARTITION_KEYS = ["topic", "partition_id"]
POSITION_KEYS = [*PARTITION_KEYS, "log_offset"]

# Reversed for sort-based operations, which are much faster when the leading column has high cardinality.
POSITION_SORT_KEYS = POSITION_KEYS[::-1]

BLOCK_KEYS = [*PARTITION_KEYS, "block"]
BLOCKS_SCHEMA = (
    "topic string, partition_id bigint, block bigint, offsets bigint, first_offset bigint, next_offset bigint, "
    "payload_bytes bigint"
)


def subscribe(log: DataFrame, *topics: str) -> DataFrame:
    return log.filter(col("topic").isin(*topics))


def subscribe_pattern(log: DataFrame, pattern: str) -> DataFrame:
    """Filter the log to topics whose name fully matches the regular expression `pattern`."""
    return log.filter(col("topic").rlike(rf"(?s)\A(?:{pattern})\z"))


def messages(log: DataFrame, *fields: str | Column) -> DataFrame:
    """Select the position and `fields` of each distinct message. Expressions are evaluated before the shuffle."""
    return log.select(*POSITION_KEYS, *fields).distinct()


def is_in_range() -> Column:
    """Check whether `log_offset` is between `start_offset` (inclusive) and `end_offset` (exclusive)."""
    return (col("log_offset") >= col("start_offset")) & (
        col("log_offset") < col("end_offset")
    )


def payload_text() -> Column:
    return decode_utf8(col("payload"))


def _drop_tombstones(log: DataFrame) -> DataFrame:
    """Drop rows with a null payload, which mark deletions and have nothing to decode."""
    return log.filter(col("payload").isNotNull())


def select_raw_payloads(log: DataFrame) -> DataFrame:
    return _drop_tombstones(log).select(col("payload").alias("bytes"))


def decode_keys_and_values(log: DataFrame) -> DataFrame:
    """Return (topic, key, value), with the key and value decoded as UTF-8 strings."""
    return _drop_tombstones(log).select(
        "topic", decode_utf8(col("msg_key")).alias("key"), payload_text().alias("value")
    )


def decode_messages(log: DataFrame) -> DataFrame:
    """Return each distinct message's position, its decoded text as `msg`, and a `malformed` UTF-8 flag."""
    is_malformed = is_malformed_utf8(col("payload")).alias("malformed")
    return messages(_drop_tombstones(log), "payload").select(
        *POSITION_KEYS, payload_text().alias("msg"), is_malformed
    )


def parse_records(log: DataFrame, record_schema: Schema) -> DataFrame:
    """Parse each distinct message as a JSON array of `records`. Invalid payloads are kept in `bad_payload`."""
    parsed = _drop_tombstones(log).withColumn(
        "records", read_document(payload_text(), ArrayType(as_struct(record_schema)))
    )
    bad_payload = when(col("records").isNull(), col("payload"))
    return messages(parsed, "records", bad_payload.alias("bad_payload"))


def unpack_records(parsed: DataFrame) -> DataFrame:
    """Explode `parse_records` output to one row per record: message position, record `position` and record fields."""
    records = parsed.select(
        *POSITION_KEYS, posexplode("records").alias("position", "record")
    )
    return records.select(*POSITION_KEYS, "position", "record.*")


def totals_per_key(log: DataFrame) -> DataFrame:
    """Count `messages` and sum `payload_bytes` per message key, hex-encoded as `key_hex`.

    Partial aggregation emits one row per key from each task, so the work for even a heavily skewed key is spread
    across all tasks. Salting would only add a second shuffle.
    """
    payload_size = byte_count(col("payload"))
    totals = log.groupBy("msg_key").agg(
        count("*").alias("messages"), F.sum(payload_size).alias("payload_bytes")
    )
    return totals.select(F.hex("msg_key").alias("key_hex"), "messages", "payload_bytes")


def with_block(log: DataFrame) -> DataFrame:
    """Add each row's `block` ID. A block tracks 64 consecutive offsets in a bitmap instead of one row per offset."""
    return log.withColumn("block", shiftright("log_offset", 6))


def find_unseen_blocks(message_sizes: DataFrame, seen_blocks: DataFrame) -> DataFrame:
    """Return a single-offset block for each message (position, block, payload_bytes) not in `seen_blocks`."""
    offset_mask = expr("shiftleft(1L, int(log_offset & 63))")
    return (
        join_state(
            message_sizes.distinct(),
            seen_blocks.select(*BLOCK_KEYS, "offsets"),
            BLOCK_KEYS,
        )
        .filter(coalesce("offsets", lit(0)).bitwiseAND(offset_mask) == 0)
        .withColumns(
            {
                "offsets": offset_mask,
                "first_offset": col("log_offset"),
                "next_offset": col("log_offset") + 1,
            }
        )
        .select(seen_blocks.columns)
    )


def _extent() -> list[Column]:
    return [
        F.min("first_offset").alias("first_offset"),
        F.max("next_offset").alias("next_offset"),
        F.sum("payload_bytes").alias("payload_bytes"),
    ]


def merge_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(BLOCK_KEYS).agg(
        bit_or("offsets").alias("offsets"), *_extent()
    )


def partition_totals(blocks: DataFrame) -> DataFrame:
    """Aggregate blocks into each partition's `messages` count, offset range and total `payload_bytes`."""
    return blocks.groupBy(PARTITION_KEYS).agg(
        F.sum(bit_count("offsets")).alias("messages"), *_extent()
    )


def find_duplicate_positions(log: DataFrame, dedup_window: timedelta) -> DataFrame:
    """Return the positions of messages within `dedup_window` of the previous one with the same key and payload.

    Messages are compared by SHA-256 digest, so only narrow rows are sorted.
    """
    # Length prefixes make the key/payload boundary unambiguous and distinguish null from empty.
    parts = [col("msg_key"), col("payload")]
    length_prefix = concat_ws(
        ":", *(coalesce(octet_length(part), lit(-1)) for part in parts), lit("")
    )
    content = concat(
        length_prefix.cast("binary"), *(coalesce(part, lit(b"")) for part in parts)
    )
    hashed = log.withColumns(
        {"digest": unhex(sha2(content, 256)), "time": unix_micros("logged_at")}
    )
    segment = segment_hot_keys(
        log, [*PARTITION_KEYS, "msg_key", "payload"], "log_offset"
    )
    lagged = with_previous(
        hashed,
        ["digest", *PARTITION_KEYS],
        ["log_offset"],
        segment,
        ["log_offset", "time"],
    )
    # If a message was fetched more than once, only its first row is preceded by a different message.
    candidates = lagged.filter(col("previous.log_offset") < col("log_offset"))
    return candidates.filter(
        F.abs(col("time") - col("previous.time")) <= to_microseconds(dedup_window)
    ).select(POSITION_KEYS)


def deduplicate_messages(log: DataFrame, dedup_window: timedelta) -> DataFrame:
    """Deduplicate messages by position and drop the resends found by `find_duplicate_positions`."""
    duplicates = find_duplicate_positions(log, dedup_window)
    return (
        log.dropDuplicates(POSITION_SORT_KEYS)
        .join(duplicates, POSITION_SORT_KEYS, "left_anti")
        .select(log.columns)
    )


def to_records(
    df: DataFrame,
    topic: Column,
    key_field: str | None,
    message_field: str,
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Serialize rows as UTF-8 (topic, key, value) records for publishing. Without a `key_field`, keys are null."""
    require_fields(df, filter(None, [key_field, message_field]))
    key = encode_utf8(col(key_field) if key_field else lit(None))
    return df.select(
        topic.alias("topic"),
        key.alias("key"),
        encode_utf8(col(message_field)).alias("value"),
        *keep,
    )


def decode_published_records(records: DataFrame) -> DataFrame:
    """Decode the key and value of published records into the string columns `msg_key` and `message`."""
    decoded = records.withColumns(
        {name: decode_utf8(col(name)) for name in ("key", "value")}
    )
    return decoded.withColumnsRenamed({"key": "msg_key", "value": "message"})


def build_relay_records(
    log: DataFrame, result_topic: str, template: str = RELAY_TEMPLATE
) -> DataFrame:
    """Wrap each payload in `template` and return it as a keyless record with its source partition and offset."""
    wrapped = _drop_tombstones(log).withColumn(
        "message", fill_template(template, payload_text())
    )
    source_cols = [
        col("partition_id").alias("source_partition"),
        col("log_offset").alias("source_offset"),
    ]
    return to_records(wrapped, lit(result_topic), None, "message", source_cols)
