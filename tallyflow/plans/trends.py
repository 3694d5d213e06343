"""Windowed word counts and sketch-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.jobs import sketches, trends
from tallyflow.plans.fragments import SENTENCE_WORDS
from tallyflow.streaming.job import Job

_HOUR = "time_bucket(INTERVAL 1 HOUR, emitted_at, 'UTC')"


def hourly_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per channel and UTC hour, including late-arriving sentences."""
    return trends.hourly_word_counts(Job.backfill(spark, data_dir))


HOURLY_WORD_COUNTS_SQL = f"""
SELECT {_HOUR} AS hour_start, channel, word, count(*) AS count
FROM {SENTENCE_WORDS} WHERE emitted_at IS NOT NULL GROUP BY ALL
"""


def rolling_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent words in each three-hour sliding window."""
    return trends.rolling_top_words(Job.backfill(spark, data_dir), hours=3, limit=10)


ROLLING_TOP_WORDS_SQL = f"""
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word))::INT AS rank,
    word, count(*) AS count
FROM (SELECT {_HOUR} - to_hours(unnest([0, 1, 2])) AS window_start, word FROM {SENTENCE_WORDS})
WHERE window_start IS NOT NULL GROUP BY window_start, word QUALIFY rank <= 10
"""


def state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the stream's last three hourly event-time buckets."""
    return trends.recent_word_counts(Job.backfill(spark, data_dir), hours=3)


STATE_EXPIRY_SQL = f"""
SELECT word, count(*) AS count, max(emitted_at) AS last_seen FROM {SENTENCE_WORDS}
WHERE emitted_at >= (SELECT max({_HOUR}) - INTERVAL 2 HOUR FROM sentences) GROUP BY word
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per channel and overall."""
    return sketches.vocabulary_size(Job.backfill(spark, data_dir))


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for heavy hitters: words that make up at least 0.1% of the stream."""
    return sketches.heavy_words(Job.backfill(spark, data_dir), share=0.001)


def approx_word_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an upper-bound estimate of the total count of each request's words."""
    return sketches.estimated_word_query(Job.backfill(spark, data_dir))
