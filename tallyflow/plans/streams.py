"""Stream routing, unions, joins, sampling and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyflow.jobs import routing, words
from tallyflow.plans.fragments import SENTENCE_WORDS, final_attempts_sql
from tallyflow.streaming.job import Job
from tallyflow.streaming.join import Side, join_streams


def route_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route sentences by channel and return each with its output stream ID."""
    return routing.route_by_channel(Job.backfill(spark, data_dir))


ROUTE_STREAMS_SQL = """
SELECT CASE WHEN sentence IS NULL THEN 'rejected' ELSE coalesce(nullif(channel, ''), 'default') END AS stream_id,
    sentence_id, sentence
FROM sentences
"""


def merge_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union sentences, requests and messages into one stream."""
    return routing.merge_texts(Job.backfill(spark, data_dir))


MERGE_STREAMS_SQL = """
SELECT sentence_id, emitted_at, sentence FROM sentences
UNION ALL SELECT request_id, requested_at, args FROM word_requests
UNION ALL SELECT msg_id, created_at, payload FROM tracked_messages
"""


def batch_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the main and side streams on `tag` within each batch."""
    job = Job.backfill(spark, data_dir)
    tuples = job.stream("stream_tuples")
    # Include tuple_id so that rows with a skewed join key can be distinguished and distributed across tasks.
    main = tuples.filter(col("stream_name") == "main").select(
        "txid", "tag", "a", "b", "tuple_id"
    )
    side = tuples.filter(col("stream_name") == "side").select(
        "txid", "tag", "a", "tuple_id"
    )
    return join_streams(
        job,
        Side(main, ["tag"]),
        Side(side, ["tag"]),
        ["tag", "a", "b", None, "c", None],
    )


BATCH_JOIN_SQL = """
SELECT txid, tag, l.a, l.b, r.a AS c FROM stream_tuples l JOIN stream_tuples r USING (txid, tag)
WHERE l.stream_name = 'main' AND r.stream_name = 'side'
"""


def batch_join_out_of_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each batch's word counts to the same batch's committed word deltas from a separate stream."""
    return words.match_counts_with_deltas(Job.backfill(spark, data_dir))


BATCH_JOIN_OUT_OF_STEP_SQL = f"""
SELECT txid, word, occurrences, delta_id, amount
FROM (SELECT txid, word, count(*) AS occurrences FROM {SENTENCE_WORDS} GROUP BY ALL)
JOIN {final_attempts_sql("word_deltas", "txid")} USING (txid, word)
"""


def sampled_log_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a 1% sample of the word deltas and return the logged rows."""
    return routing.log_sample(Job.backfill(spark, data_dir), rate=0.01, seed=42)


def dedup_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sentence stream by sentence ID."""
    return routing.drop_replays(Job.backfill(spark, data_dir))


DEDUP_REPLAYS_SQL = "SELECT DISTINCT * FROM sentences"


def late_sentence_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sentence as on time, more than three hours late, or missing an event time."""
    routed = routing.route_by_lateness(Job.backfill(spark, data_dir), hours=3)
    return routed.select("sentence_id", "txid", "clock", "route")


LATE_SENTENCE_ROUTING_SQL = """
SELECT sentence_id, txid, clock,
    CASE WHEN emitted_at IS NULL THEN 'untimed' WHEN emitted_at < clock - INTERVAL 3 HOUR THEN 'late'
         ELSE 'on_time' END AS route
FROM (SELECT *, max(emitted_at) OVER (ORDER BY txid RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
      FROM (SELECT DISTINCT * FROM sentences))
"""


def learned_channel_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sentence's channel with a model trained on the labelled sentences."""
    predictions = routing.route_by_model(
        Job.backfill(spark, data_dir), hold_out_every=5
    )
    return predictions.select("sentence_id", "role", "predicted_channel")
