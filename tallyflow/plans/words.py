"""Sentence tokenization, word counts and word count lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyflow.jobs import words as jobs
from tallyflow.operators import words
from tallyflow.operators.rows import drop_nulls
from tallyflow.operators.sizing import spread
from tallyflow.plans.fragments import (
    REQUEST_WORDS,
    SENTENCE_WORDS,
    WORD_COUNTS,
    split_words_sql,
)
from tallyflow.sources.tables import read_table
from tallyflow.streaming.job import Job


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return words.count_words(spread(read_table(spark, data_dir, "documents")), "text")


WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM {split_words_sql('documents', 'text')} GROUP BY word"


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each sentence into one row per word, with its position."""
    return words.split_words(
        read_table(spark, data_dir, "sentences"), "sentence", ["sentence_id"]
    )


SPLIT_WORDS_SQL = f"SELECT sentence_id, position, word FROM {SENTENCE_WORDS}"


def running_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count at each occurrence of a word in the sentence stream."""
    return jobs.running_word_count(Job.backfill(spark, data_dir))


RUNNING_WORD_COUNT_JOB_SQL = f"""
SELECT word, count, word || ' -> ' || count AS line
FROM (SELECT word, row_number() OVER (PARTITION BY word) AS count FROM {SENTENCE_WORDS})
"""


def running_count_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute running word counts in stream order from the deduplicated stored sentences."""
    order_cols = ["txid", "sentence_id"]
    sentences = (
        read_table(spark, data_dir, "sentences")
        .select(*order_cols, "sentence")
        .distinct()
    )
    return words.running_word_counts(sentences, "sentence", order_cols).drop("txid")


RUNNING_COUNT_IN_ORDER_SQL = f"""
SELECT sentence_id, position, word, row_number() OVER (PARTITION BY word ORDER BY txid, sentence_id, position) AS count
FROM {split_words_sql("(SELECT DISTINCT * FROM sentences)", "sentence")}
"""


def persistent_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word counts updated by each batch of sentences."""
    return jobs.word_count_history(Job.backfill(spark, data_dir))


PERSISTENT_AGGREGATE_SQL = f"""
SELECT txid, word, count(*) AS added, (sum(count(*)) OVER (PARTITION BY word ORDER BY txid))::BIGINT AS count
FROM {SENTENCE_WORDS} GROUP BY txid, word
"""


def word_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counts of each request's words after all sentences have been processed."""
    return jobs.word_query(Job.backfill(spark, data_dir))


WORD_QUERY_JOB_SQL = f"""
SELECT request_id, coalesce(sum(count), 0)::BIGINT AS sum
FROM word_requests LEFT JOIN {REQUEST_WORDS} USING (request_id) LEFT JOIN {WORD_COUNTS} USING (word)
GROUP BY request_id
"""


def live_word_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counts of each request's words as of the latest committed batch when the request arrived."""
    return jobs.live_word_query(Job.backfill(spark, data_dir))


LIVE_WORD_QUERY_JOB_SQL = f"""
SELECT r.request_id, r.seen_txid, coalesce(sum(added), 0)::BIGINT AS sum
FROM word_requests r
LEFT JOIN {REQUEST_WORDS} asked USING (request_id)
LEFT JOIN (SELECT word, txid, count(*) AS added FROM {SENTENCE_WORDS} GROUP BY ALL) counted
    ON counted.word = asked.word AND counted.txid <= r.seen_txid
GROUP BY ALL
"""


def state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored count of each requested word, returning null for unseen words."""
    return jobs.word_lookup(Job.backfill(spark, data_dir))


STATE_LOOKUP_SQL = f"SELECT request_id, position, word, count FROM {REQUEST_WORDS} LEFT JOIN {WORD_COUNTS} USING (word)"


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested words and drop those with no stored count."""
    return drop_nulls(state_lookup(spark, data_dir), ["count"])


FILTER_NULL_SQL = f"SELECT request_id, position, word, count FROM {REQUEST_WORDS} JOIN {WORD_COUNTS} USING (word)"


def broadcast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's partial sum from each of 16 word count shards."""
    requests, sentences = (
        read_table(spark, data_dir, name) for name in ("word_requests", "sentences")
    )
    return words.sum_request_counts_per_shard(
        requests, sentences, "sentence", "sentence_id", shards=16
    )


BROADCAST_REQUESTS_SQL = f"""
SELECT request_id, slot, coalesce(sum(count), 0)::BIGINT AS sum
FROM (SELECT request_id, unnest(range(16))::INT AS slot FROM word_requests)
LEFT JOIN {REQUEST_WORDS} USING (request_id)
LEFT JOIN (SELECT word, (sentence_id & 15)::INT AS slot, count(*) AS count FROM {SENTENCE_WORDS} GROUP BY ALL)
    USING (word, slot)
GROUP BY ALL
"""


def top_words_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per channel, with their share of the channel's total word count."""
    counts = words.count_words(
        read_table(spark, data_dir, "sentences"), "sentence", ["channel"]
    )
    return words.top_words(counts, "channel", limit=20)


TOP_WORDS_BY_CHANNEL_SQL = f"""
SELECT channel, (row_number() OVER (PARTITION BY channel ORDER BY count(*) DESC, word))::INT AS rank, word,
    count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM {SENTENCE_WORDS} GROUP BY channel, word QUALIFY rank <= 20
"""


def state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-batch growth in the number of distinct words held in state."""
    return words.vocabulary_growth(read_table(spark, data_dir, "sentences"), "sentence")


STATE_GROWTH_SQL = f"""
WITH touched AS (
    SELECT txid, word, txid = min(txid) OVER (PARTITION BY word) AS is_new FROM {SENTENCE_WORDS} GROUP BY txid, word
), batches AS (
    SELECT txid, count(word) AS touched_words, count(*) FILTER (is_new) AS new_words
    FROM (SELECT DISTINCT txid FROM sentences) LEFT JOIN touched USING (txid) GROUP BY txid
)
SELECT *, (sum(new_words) OVER (ORDER BY txid))::BIGINT AS state_words FROM batches
"""


def source_fed_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words from three sentence sources: a single pass, a two-pass replay and a double-size random sample."""
    sources = {
        "caller_count": "table",
        "replay_count": "replay",
        "random_count": "random",
    }
    counts = (
        jobs.count_from_source(
            Job.backfill(spark, data_dir), source=source, passes=2
        ).withColumn("of", lit(name))
        for name, source in sources.items()
    )
    return (
        reduce(DataFrame.union, counts)
        .groupBy("word")
        .pivot("of", list(sources))
        .sum("count")
        .fillna(0)
    )
