"""Message log offset queries: consumer start and resume positions, lag, and batch offset ranges."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyflow.jobs import consumers, topics
from tallyflow.operators import log, offsets, ranges
from tallyflow.operators.sketches import ack_latency
from tallyflow.operators.state import filter_final_attempts
from tallyflow.plans.fragments import (
    MESSAGES,
    final_attempts_sql,
    decode_utf8_sql,
    split_words_sql,
)
from tallyflow.sources.tables import read_table
from tallyflow.streaming.job import Job

_PAYLOAD_TEXT = decode_utf8_sql("payload")
_VALID_COMMITS = """(
    SELECT * EXCLUDE (document), try_cast(document ->> 'offset' AS BIGINT) AS saved_offset,
        document ->> '$.topology.id' AS run
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM offset_commits)
    WHERE json_type(document, '$.offset') LIKE '%BIGINT' AND saved_offset IS NOT NULL
        AND json_type(document, '$.topology.id') = 'VARCHAR')"""
_SAVED_OFFSETS = f"""(
    SELECT * FROM {_VALID_COMMITS}
    WHERE commit_id IN (SELECT max(commit_id) FROM offset_commits GROUP BY consumer, topic, partition_id))"""
_RELAY_PARTITIONS = f"""(
    SELECT * FROM (SELECT topic, partition_id, min(log_offset) AS first_offset, max(log_offset) + 1 AS end_offset
                   FROM topic_log WHERE topic = 'lines' GROUP BY ALL)
    LEFT JOIN (SELECT * FROM {_SAVED_OFFSETS} WHERE consumer = 'relay') USING (topic, partition_id))"""
_COMMITTED_RANGES = final_attempts_sql("batch_ranges", "log_txid")
_IN_RANGE = """m.topic = r.topic AND m.partition_id = r.partition_id
    AND m.log_offset >= r.start_offset AND m.log_offset < r.end_offset"""


def topic_start_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new consumer's start offsets per partition: earliest, latest and at 2025-03-04 12:00 UTC."""
    return offsets.get_start_positions(
        read_table(spark, data_dir, "topic_log"), datetime(2025, 3, 4, 12, tzinfo=UTC)
    )


TOPIC_START_POSITION_SQL = """
WITH starts AS (
    SELECT topic, partition_id, min(log_offset) AS earliest, max(log_offset) + 1 AS latest,
        coalesce(min(log_offset) FILTER (logged_at >= TIMESTAMPTZ '2025-03-04 12:00:00+00'), latest) AS "timestamp"
    FROM topic_log GROUP BY topic, partition_id
)
SELECT topic, partition_id, start_mode, start_offset,
    count(DISTINCT log_offset) FILTER (log_offset >= start_offset) AS messages
FROM (UNPIVOT starts ON earliest, latest, "timestamp" INTO NAME start_mode VALUE start_offset)
JOIN topic_log USING (topic, partition_id) GROUP BY ALL
"""


def topic_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that consumer 'relay' reads from topic 'lines' when it resumes."""
    return consumers.resume(
        Job.backfill(spark, data_dir), topic="lines", consumer="relay"
    ).drop("topic")


TOPIC_RESUME_SQL = f"""
SELECT partition_id, log_offset,
    CASE WHEN saved_offset > 0 AND saved_offset BETWEEN first_offset AND end_offset THEN saved_offset
         ELSE first_offset END AS start_offset,
    {_PAYLOAD_TEXT} AS msg
FROM {MESSAGES} JOIN {_RELAY_PARTITIONS} USING (topic, partition_id) WHERE log_offset >= start_offset
"""


def topic_redeploy_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return start offsets for run 'relay-3', resuming only from its own commits with a lag of at most 1000."""
    lines = log.subscribe(read_table(spark, data_dir, "topic_log"), "lines")
    commits = read_table(spark, data_dir, "offset_commits").filter(
        col("consumer") == "relay"
    )
    policy = offsets.ResumePolicy(
        offsets.LATEST, only_run="relay-3", max_behind=1000, within_log=False
    )
    return offsets.get_resume_positions(
        lines, offsets.get_latest_commits(commits), policy
    ).drop("topic", "end_offset")


TOPIC_REDEPLOY_POSITIONS_SQL = f"""
SELECT partition_id, saved_offset,
    CASE WHEN saved_offset IS NULL THEN 'no_commit' WHEN run <> 'relay-3' THEN 'other_run'
         WHEN saved_offset <= 0 OR saved_offset < end_offset - 1000 THEN 'too_far_behind' ELSE 'resumed' END AS reason,
    CASE WHEN reason = 'resumed' THEN saved_offset ELSE end_offset END AS start_offset
FROM {_RELAY_PARTITIONS}
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unread messages per consumer and partition."""
    return offsets.consumer_lag(
        read_table(spark, data_dir, "topic_log"),
        read_table(spark, data_dir, "offset_commits"),
    )


CONSUMER_LAG_SQL = f"""
SELECT consumer, topic, partition_id, saved_offset, max(log_offset) + 1 AS end_offset,
    count(*) FILTER (coalesce(log_offset >= saved_offset, true)) AS waiting,
    min(logged_at) FILTER (coalesce(log_offset >= saved_offset, true)) AS oldest_waiting_at
FROM (SELECT DISTINCT consumer, topic FROM offset_commits) JOIN {MESSAGES} USING (topic)
LEFT JOIN {_SAVED_OFFSETS} USING (consumer, topic, partition_id) GROUP BY consumer, topic, partition_id, saved_offset
"""


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that moved a consumer's offset backwards within a partition."""
    return offsets.find_offset_rewinds(read_table(spark, data_dir, "offset_commits"))


OFFSET_REWINDS_SQL = f"""
SELECT commit_id, consumer, topic, partition_id, lag(saved_offset) OVER reader AS from_offset,
    saved_offset AS to_offset, run <> lag(run) OVER reader AS new_run
FROM {_VALID_COMMITS} WINDOW reader AS (PARTITION BY consumer, topic, partition_id ORDER BY commit_id)
QUALIFY to_offset < from_offset
"""


def consumer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset that each consumer can safely commit in each partition."""
    return consumers.commit_progress(Job.backfill(spark, data_dir)).drop("body")


CONSUMER_PROGRESS_SQL = """
SELECT consumer, topic, partition_id, max(log_offset) + 1 AS read_offset,
    count(DISTINCT log_offset) FILTER (acks = 0) AS pending,
    coalesce(min(log_offset) FILTER (acks = 0), read_offset) AS safe_offset
FROM (SELECT *, count(*) FILTER (outcome = 'ack') OVER (PARTITION BY consumer, topic, partition_id, log_offset) AS acks
      FROM log_receipts)
GROUP BY consumer, topic, partition_id
"""


def unacked_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-read each consumer's unacknowledged messages from the log."""
    return consumers.redeliver(Job.backfill(spark, data_dir))


UNACKED_REDELIVERY_SQL = f"""
SELECT pending.*, m.topic IS NOT NULL AS in_log, {_PAYLOAD_TEXT} AS msg
FROM (SELECT consumer, topic, partition_id, log_offset, count(*) AS tries FROM (SELECT DISTINCT * FROM log_receipts)
      GROUP BY ALL HAVING count(*) FILTER (outcome = 'ack') = 0) pending
LEFT JOIN {MESSAGES} m USING (topic, partition_id, log_offset)
"""


def approx_ack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 acknowledgement latency per consumer and topic."""
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    return ack_latency(
        read_table(spark, data_dir, "log_receipts"), ["consumer", "topic"], quantiles
    )


def topic_range_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the whole log into batch offset ranges, using per-partition fetch sizes of 1 MiB and 4 KiB."""

    def record_ranges(fetch_bytes: int) -> DataFrame:
        batch_ranges = topics.record_ranges(
            Job.backfill(spark, data_dir), fetch_bytes=fetch_bytes
        )
        size = lit(fetch_bytes).cast("bigint").alias("fetch_bytes")
        return batch_ranges.select(
            size,
            "log_txid",
            *log.PARTITION_KEYS,
            "start_offset",
            "end_offset",
            "messages",
            "bytes",
        )

    return record_ranges(1 << 20).union(record_ranges(1 << 12))


TOPIC_RANGE_RECORDING_SQL = f"""
WITH RECURSIVE numbered AS (
    SELECT topic, partition_id, log_offset,
        coalesce(octet_length(msg_key), 0) + coalesce(octet_length(payload), 0) AS size,
        row_number() OVER (PARTITION BY topic, partition_id ORDER BY log_offset) AS place
    FROM {MESSAGES}
), taken AS (
    SELECT unnest([1048576, 4096]) AS fetch_bytes, topic, partition_id, place, log_offset, 1 AS log_txid, size AS filled
    FROM numbered WHERE place = 1
    UNION ALL
    SELECT fetch_bytes, topic, partition_id, n.place, n.log_offset, log_txid + (filled + size > fetch_bytes)::INT,
        size + CASE WHEN filled + size > fetch_bytes THEN 0 ELSE filled END
    FROM taken t JOIN numbered n USING (topic, partition_id) WHERE n.place = t.place + 1
)
SELECT fetch_bytes::BIGINT AS fetch_bytes, log_txid::BIGINT AS log_txid, topic, partition_id,
    lag(max(log_offset) + 1, 1, min(log_offset)) OVER (PARTITION BY fetch_bytes, topic, partition_id ORDER BY log_txid)
        AS start_offset,
    max(log_offset) + 1 AS end_offset, count(*) AS messages, max(filled) AS bytes
FROM taken GROUP BY fetch_bytes, log_txid, topic, partition_id
"""


def topic_range_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages read by each batch attempt."""
    messages = read_table(spark, data_dir, "topic_log").select(
        *log.POSITION_KEYS, "payload"
    )
    batch_messages = ranges.join_messages_to_ranges(
        messages, read_table(spark, data_dir, "batch_ranges")
    )
    return batch_messages.select(
        "log_txid", "attempt", *log.POSITION_KEYS, log.payload_text().alias("msg")
    )


TOPIC_RANGE_REPLAY_SQL = f"""
SELECT log_txid, attempt, m.topic, m.partition_id, log_offset, {_PAYLOAD_TEXT} AS msg
FROM {MESSAGES} m JOIN batch_ranges r ON {_IN_RANGE}
"""


def topic_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across all messages read by committed batches."""
    return topics.count_words_in_ranges(Job.backfill(spark, data_dir))


TOPIC_WORD_COUNT_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT log_txid, {_PAYLOAD_TEXT} AS text FROM {MESSAGES} m JOIN {_COMMITTED_RANGES} r ON {_IN_RANGE}
)
SELECT word, count(*) AS count, count(*) FILTER (log_txid < newest) AS previous, newest AS log_txid
FROM (SELECT *, max(log_txid) OVER (PARTITION BY word) AS newest FROM {split_words_sql("texts", "text")})
GROUP BY word, newest
"""


def range_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that committed batches skipped or read more than once."""
    committed_ranges = filter_final_attempts(
        read_table(spark, data_dir, "batch_ranges"), "log_txid"
    )
    return ranges.find_coverage_errors(
        read_table(spark, data_dir, "topic_log"), committed_ranges
    )


RANGE_COVERAGE_AUDIT_SQL = f"""
WITH ends AS (SELECT topic, partition_id, max(end_offset) AS audited_to FROM {_COMMITTED_RANGES} GROUP BY ALL)
SELECT m.topic, m.partition_id, log_offset, count(log_txid) AS batches,
    CASE WHEN batches = 0 THEN 'skipped' ELSE 'repeated' END AS finding
FROM (SELECT * FROM {MESSAGES} JOIN ends USING (topic, partition_id) WHERE log_offset < audited_to) m
LEFT JOIN {_COMMITTED_RANGES} r ON {_IN_RANGE}
GROUP BY m.topic, m.partition_id, log_offset HAVING batches <> 1
"""
