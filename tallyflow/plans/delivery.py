"""Queries for tracked message delivery: retries, dead letters and timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyflow import examples
from tallyflow.jobs import delivery
from tallyflow.operators.delivery import build_failure_report
from tallyflow.sources.tables import read_table
from tallyflow.streaming.job import Job

_TWO_ATTEMPTS = """(
    SELECT *, CASE WHEN one THEN 'first_try' WHEN NOT one AND two THEN 'second_try'
                   WHEN NOT one AND NOT two THEN 'dead' ELSE 'pending' END AS fate
    FROM tracked_messages
    LEFT JOIN (SELECT msg_id, bool_or(ok) FILTER (attempt = 1) AS one, bool_or(ok) FILTER (attempt = 2) AS two
               FROM delivery_outcomes GROUP BY msg_id) USING (msg_id))"""


def retry_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's status: delivered, dead-lettered after two failures, or pending."""
    return delivery.track_deliveries(Job.backfill(spark, data_dir))


RETRY_DELIVERY_JOB_SQL = f"""
SELECT msg_id, payload, CASE WHEN one IS NULL THEN 0 WHEN one OR two IS NULL THEN 1 ELSE 2 END AS attempts,
    CASE WHEN fate LIKE '%try' THEN 'delivered' ELSE fate END AS status
FROM {_TWO_ATTEMPTS}
"""


def delivery_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each receiver's messages by outcome: delivered on the first attempt or on retry, dead, or pending."""
    messages, outcomes = (
        read_table(spark, data_dir, name)
        for name in ("tracked_messages", "delivery_outcomes")
    )
    return build_failure_report(messages, outcomes)


DELIVERY_FAILURE_REPORT_SQL = f"""
SELECT receiver, count(*) AS messages, count(*) FILTER (fate = 'first_try') AS first_try,
    count(*) FILTER (fate = 'second_try') AS second_try, count(*) FILTER (fate = 'dead') AS dead,
    count(*) FILTER (fate = 'pending') AS pending, dead / nullif(messages - pending, 0) AS dead_share
FROM {_TWO_ATTEMPTS} GROUP BY receiver
"""


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive dead letters and return each message's status and resend count."""
    redriven = delivery.redrive_dead_letters(Job.backfill(spark, data_dir))
    return redriven.select(
        "msg_id", "payload", "status", col("resends").cast("int").alias("rounds")
    )


DEAD_LETTER_REDRIVE_SQL = f"""
WITH RECURSIVE outcomes AS (SELECT DISTINCT msg_id, attempt, ok FROM delivery_outcomes), sent AS (
    SELECT msg_id, 0 AS resends, false AS ok FROM {_TWO_ATTEMPTS} WHERE fate = 'dead'
    UNION ALL
    SELECT s.msg_id, resends + 1, o.ok
    FROM sent s LEFT JOIN outcomes o ON o.msg_id = s.msg_id AND o.attempt = resends + 3 WHERE NOT s.ok
)
SELECT msg_id, payload, CASE WHEN ok THEN 'delivered' ELSE 'waiting' END AS status, resends AS rounds
FROM sent JOIN tracked_messages USING (msg_id) WHERE ok IS DISTINCT FROM false
"""


def retry_failing_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's status after at most two attempts at a flaky user-defined step."""
    job = Job.backfill(spark, data_dir)
    messages = job.table("tracked_messages").select("msg_id", "payload")
    return delivery.retry_step(
        job.store(), messages, ["msg_id"], examples.flaky_send, max_fails=2
    ).drop("error")


RETRY_FAILING_STEP_SQL = """
SELECT msg_id, payload, CASE WHEN ok[1] THEN 1 ELSE 2 END AS attempts,
    CASE WHEN ok[1] OR ok[2] THEN 'delivered' ELSE 'dead' END AS status
FROM (SELECT *, list_transform([1, 2], lambda n: ('0x' || md5(msg_id || ':' || n)[:8])::BIGINT % 100 > 80) AS ok
      FROM tracked_messages)
"""


def stream_retry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each send attempt through a flaky step, with its ack/fail notice and the action the source took."""
    attempts = delivery.send_messages(Job.backfill(spark, data_dir), max_fails=2)
    return attempts.select("msg_id", "attempt", "payload", "notice", "action")


STREAM_RETRY_JOB_SQL = """
SELECT msg_id, attempt, payload, CASE WHEN ok[attempt] THEN 'ack' ELSE 'fail' END AS notice,
    CASE WHEN ok[attempt] THEN 'done' WHEN attempt = 1 THEN 'resend' ELSE 'give_up' END AS action
FROM (SELECT *, unnest([1, 2]) AS attempt, list_transform([1, 2],
          lambda n: payload IS NOT NULL AND ('0x' || md5(msg_id || ':' || n)[:8])::BIGINT % 100 > 80) AS ok
      FROM tracked_messages)
WHERE attempt = 1 OR NOT ok[1]
"""


def delivery_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose first attempt got no response within 30 seconds."""
    return delivery.find_timeouts(Job.backfill(spark, data_dir), timeout_seconds=30)


DELIVERY_TIMEOUTS_SQL = """
SELECT m.msg_id, created_at + INTERVAL 30 SECOND AS deadline,
    CASE WHEN o.msg_id IS NULL THEN 'no_report' WHEN reported_at IS NULL THEN 'untimed' ELSE 'late' END AS reason
FROM tracked_messages m LEFT JOIN (SELECT DISTINCT * FROM delivery_outcomes WHERE attempt = 1) o USING (msg_id)
WHERE coalesce(reported_at > deadline, true)
"""


def user_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages from a user-defined Python source."""
    return delivery.receive_messages(Job.backfill(spark, data_dir)).withColumnRenamed(
        "payload", "message"
    )


USER_SOURCE_SQL = "SELECT msg_id, created_at, payload AS message FROM tracked_messages"
