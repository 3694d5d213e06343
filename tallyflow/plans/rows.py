"""Row-level transformations and table replay sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyflow import examples
from tallyflow.functions.text import upper_case, words
from tallyflow.operators import rows
from tallyflow.operators.lineage import trace_lineage
from tallyflow.operators.python_rows import apply_row_function
from tallyflow.operators.sizing import spread
from tallyflow.plans.fragments import REQUEST_WORDS, SENTENCE_WORDS, split_words_sql
from tallyflow.sources import replay
from tallyflow.sources.tables import read_table


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select columns `b` and `tag` from the tuples."""
    return rows.project(read_table(spark, data_dir, "stream_tuples"), ["b", "tag"])


PROJECT_FIELDS_SQL = "SELECT b, tag FROM stream_tuples"


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuples where `b` is 1 and `a` is 2."""
    tuples = read_table(spark, data_dir, "stream_tuples")
    filtered = rows.filter_by_fields(
        tuples, ["b", "a"], lambda b, a: (b == 1) & (a == 2)
    )
    return filtered.select("tuple_id", "txid", "tag", "a", "b", "c")


FILTER_ROWS_SQL = (
    "SELECT tuple_id, txid, tag, a, b, c FROM stream_tuples WHERE b = 1 AND a = 2"
)


def range_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each tuple into one row per `d` from 0 to `b - 1`."""
    tuples = read_table(spark, data_dir, "stream_tuples").select(
        "tuple_id", "a", "b", "c"
    )
    return rows.expand_range(tuples, "b", "d")


RANGE_EXPAND_SQL = "SELECT tuple_id, a, b, c, unnest(range(b))::INT AS d FROM stream_tuples WHERE b > 0"


def each_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request into one row per word, appending `word` to the input columns."""
    return rows.flat_map_append(
        read_table(spark, data_dir, "word_requests"), ["args"], words, ["word"]
    )


EACH_APPEND_SQL = f"SELECT * EXCLUDE (position) FROM {REQUEST_WORDS}"


def flat_map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each sentence into one row per word, dropping the input columns."""
    return rows.flat_map(
        read_table(spark, data_dir, "sentences"), words(col("sentence")), ["word"]
    )


FLAT_MAP_ROWS_SQL = f"SELECT word FROM {SENTENCE_WORDS}"


def map_upper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each delta's word to upper case."""
    return read_table(spark, data_dir, "word_deltas").select(
        upper_case(col("word")).alias("word")
    )


def row_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source location and reader task ID of each sentence, request and message."""
    id_cols = {
        "sentences": "sentence_id",
        "word_requests": "request_id",
        "tracked_messages": "msg_id",
    }
    tagged = (
        rows.with_provenance(read_table(spark, data_dir, name), name, id_col)
        for name, id_col in id_cols.items()
    )
    columns = [
        "component",
        "stream_id",
        "message_id",
        "source_file",
        "row_in_file",
        "task_id",
    ]
    return rows.merge(*(df.select(columns) for df in tagged))


def provenance_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each tuple's lineage to its source rows, with the minimum hop count to each."""
    tuples = read_table(spark, data_dir, "stream_tuples")
    return trace_lineage(
        tuples,
        "tuple_id",
        ["anchor_id", "other_anchor_id"],
        col("component") == "intake",
    )


PROVENANCE_ROOTS_SQL = """
WITH RECURSIVE links AS (SELECT tuple_id AS child, unnest([anchor_id, other_anchor_id]) AS parent FROM stream_tuples),
reached (tuple_id, root_id, hops) USING KEY (tuple_id, root_id) AS (
    SELECT tuple_id, tuple_id, 0 FROM stream_tuples WHERE component = 'intake'
    UNION ALL
    SELECT DISTINCT child, r.root_id, r.hops + 1 FROM reached r JOIN links ON parent = r.tuple_id
    ANTI JOIN recurring.reached known ON known.tuple_id = child AND known.root_id = r.root_id
)
SELECT * FROM reached
"""


def user_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bigrams from each sentence with a user-defined row function."""
    sentences = spread(
        read_table(spark, data_dir, "sentences").select("sentence_id", "sentence")
    )
    return apply_row_function(
        sentences, examples.make_bigram_function("sentence"), keep=["sentence_id"]
    )


USER_ROW_FUNCTION_SQL = f"""
SELECT sentence_id, position, word AS first_word, lead(word) OVER (PARTITION BY copy ORDER BY position) AS second_word
FROM {split_words_sql("(SELECT *, row_number() OVER () AS copy FROM sentences)", "sentence")}
QUALIFY second_word IS NOT NULL
"""


def sentence_sample_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample sentences with replacement, drawing twice the input row count."""
    sentences = read_table(spark, data_dir, "sentences").select(
        "sentence_id", "sentence"
    )
    return replay.sample_with_replacement(
        sentences, ["sentence_id"], draws=2 * sentences.count(), seed=42
    )


def batch_replay_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sentences twice, in batches of three."""
    sentences = read_table(spark, data_dir, "sentences").select(
        "sentence_id", "sentence"
    )
    return replay.replay_in_batches(sentences, ["sentence_id"], batch_size=3, cycles=2)


BATCH_REPLAY_SOURCE_SQL = """
SELECT cycle, cycle * ((size + 2) // 3) + place // 3 AS batch_id, (place % 3)::INT AS position, sentence_id, sentence
FROM (SELECT *, unnest([0, 1]) AS cycle
      FROM (SELECT *, row_number() OVER (ORDER BY sentence_id) - 1 AS place, count(*) OVER () AS size FROM sentences))
"""
