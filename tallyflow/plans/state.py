"""Replay-safe stateful aggregations and batch replay audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyflow.jobs import totals
from tallyflow.operators import audits
from tallyflow.plans.fragments import final_attempts_sql
from tallyflow.sources.tables import read_table
from tallyflow.streaming.job import Job

_COMMITTED = final_attempts_sql("word_deltas", "txid")


def plain_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts per word across all batch attempts, including replays."""
    return totals.word_totals(Job.backfill(spark, data_dir), level="plain")


PLAIN_UPSERT_SQL = """
SELECT word, coalesce(sum(amount), 0)::BIGINT AS total FROM word_deltas WHERE word IS NOT NULL GROUP BY word
"""


def transactional_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts per word, skipping replays of batches already applied to that word."""
    return totals.word_totals(Job.backfill(spark, data_dir), level="transactional")


TRANSACTIONAL_UPSERT_SQL = """
SELECT word, coalesce(sum(amount), 0)::BIGINT AS total, max(txid) AS txid
FROM (SELECT * FROM word_deltas QUALIFY attempt = min(attempt) OVER (PARTITION BY txid, word))
WHERE word IS NOT NULL GROUP BY word
"""


def opaque_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts per word, with each replay replacing the batch's previous attempt."""
    return totals.word_totals(Job.backfill(spark, data_dir), level="opaque")


OPAQUE_UPSERT_SQL = f"""
SELECT word, sum(amount)::BIGINT AS total, (sum(amount) - arg_max(amount, txid))::BIGINT AS previous, max(txid) AS txid
FROM (SELECT word, txid, coalesce(sum(amount), 0) AS amount FROM {_COMMITTED} WHERE word IS NOT NULL GROUP BY ALL)
GROUP BY word
"""


def replay_safe_aggregate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row count and maximum amount per word in a key-value store, at each replay-safe level."""

    def aggregate_at_level(level: str) -> DataFrame:
        entries = totals.aggregate_in_store(Job.backfill(spark, data_dir), level=level)
        previous_cols = (
            col(f"previous.{name}").alias(f"previous_{name}")
            for name in ("count", "peak")
        )
        return entries.select(
            lit(level).alias("level"), "word", "value.*", "txid", *previous_cols
        )

    return aggregate_at_level("transactional").union(aggregate_at_level("opaque"))


REPLAY_SAFE_AGGREGATE_JOB_SQL = f"""
SELECT 'transactional' AS level, word, count(*) AS count, max(amount) AS peak, max(txid) AS txid,
    NULL::BIGINT AS previous_count, NULL::INT AS previous_peak
FROM (SELECT * FROM word_deltas QUALIFY attempt = min(attempt) OVER (PARTITION BY txid, word))
WHERE word IS NOT NULL GROUP BY word
UNION ALL
SELECT 'opaque', word, count(*), max(amount), max(txid), count(*) FILTER (earlier), max(amount) FILTER (earlier)
FROM (SELECT *, txid < max(txid) OVER (PARTITION BY word) AS earlier FROM {_COMMITTED})
WHERE word IS NOT NULL GROUP BY word
"""


def partition_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist every batch attempt under its batch ID and return the stored rows."""
    return totals.persist_deltas(Job.backfill(spark, data_dir))


PARTITION_PERSIST_SQL = f"SELECT * FROM {_COMMITTED}"


def replay_guarantee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's attempts and report which state type gives exactly-once results for it."""
    return audits.audit_replay_guarantees(
        read_table(spark, data_dir, "word_deltas"), "delta_id"
    )


REPLAY_GUARANTEE_AUDIT_SQL = f"""
WITH final AS {_COMMITTED}, deliveries AS (SELECT DISTINCT txid, attempt FROM word_deltas), counts AS (
    SELECT txid, count(*)::INT AS attempts,
        (SELECT count(*) FROM final f WHERE f.txid = b.txid) AS committed,
        (SELECT count(DISTINCT delta_id) FROM word_deltas d ANTI JOIN final USING (txid, delta_id)
         WHERE d.txid = b.txid) AS dropped,
        (SELECT count(DISTINCT delta_id)
         FROM (SELECT txid, delta_id, e.attempt FROM final JOIN deliveries e USING (txid)) f
         ANTI JOIN word_deltas USING (txid, delta_id, attempt) WHERE f.txid = b.txid) AS added,
        (SELECT count(*) FROM final f SEMI JOIN final o ON o.delta_id = f.delta_id AND o.txid <> f.txid
         WHERE f.txid = b.txid) AS shared
    FROM deliveries b GROUP BY txid
)
SELECT *, CASE WHEN shared > 0 THEN 'non_transactional' WHEN dropped + added > 0 THEN 'opaque'
               ELSE 'transactional' END AS guarantee
FROM counts
"""


def delivery_mode_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose at-least-once or at-most-once total differs from the exactly-once total."""
    return audits.find_delivery_drift(
        read_table(spark, data_dir, "word_deltas"), "word"
    )


DELIVERY_MODE_DRIFT_SQL = """
SELECT word, coalesce(sum(amount) FILTER (attempt = highest), 0)::BIGINT AS exactly_once,
    coalesce(sum(amount), 0)::BIGINT AS at_least_once,
    coalesce(sum(amount) FILTER (lowest = highest), 0)::BIGINT AS at_most_once
FROM (SELECT *, min(attempt) OVER batch AS lowest, max(attempt) OVER batch AS highest
      FROM word_deltas WINDOW batch AS (PARTITION BY txid))
WHERE word IS NOT NULL GROUP BY word HAVING exactly_once <> at_least_once OR exactly_once <> at_most_once
"""
