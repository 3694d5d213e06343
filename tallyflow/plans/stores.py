"""Queries over key-value hashes and wide-column tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyflow.jobs import hash_store, wide_column
from tallyflow.operators import audits, cells
from tallyflow.plans.fragments import (
    CURRENT_CELLS,
    SENTENCE_WORDS,
    final_attempts_sql,
    long_to_hex_sql,
    decode_long_sql,
)
from tallyflow.sources.tables import read_table
from tallyflow.streaming.job import Job

_HASH_COUNTS = r"""(
    SELECT field AS word, try_cast(regexp_extract(entry, '^\[([0-9]{1,18}),[0-9]{1,18}\]$', 1) AS BIGINT) AS txid,
        try_cast(regexp_extract(entry, '^\[[0-9]{1,18},([0-9]{1,18})\]$', 1) AS BIGINT) AS count
    FROM hash_entries WHERE hash_name = 'wc')"""
_CELL_COUNTS = f"""(
    SELECT row_key AS word, {decode_long_sql("cell_bytes")} AS count
    FROM {CURRENT_CELLS} WHERE family = 'cf' AND qualifier = 'count')"""


def word_count_hash_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sentences' word counts into the hash store exactly once and return the updated hash."""
    return hash_store.count_into_hash(Job.backfill(spark, data_dir))


WORD_COUNT_HASH_STORE_JOB_SQL = f"""
WITH stored AS (SELECT * FROM {_HASH_COUNTS} WHERE txid IS NOT NULL)
SELECT 'wc' AS hash_name, word, sum(n)::BIGINT AS count, max(txid) AS txid,
    format('[{{}},{{}}]', max(txid), sum(n)) AS entry
FROM (SELECT word, txid, count AS n FROM stored
      UNION ALL
      SELECT word, txid, 1 FROM {SENTENCE_WORDS} w ANTI JOIN stored s ON s.word = w.word AND s.txid >= w.txid)
GROUP BY word
"""


def hash_store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every hash entry with its state type and parsed values."""
    return hash_store.export_hashes(Job.backfill(spark, data_dir))


HASH_STORE_EXPORT_SQL = r"""
SELECT hash_name, word, coalesce(['plain', 'transactional', 'opaque'][len(n)], 'malformed') AS state_kind,
    CASE WHEN len(n) > 1 THEN n[1] END AS txid, coalesce(n[2], n[1]) AS count, n[3] AS previous
FROM (SELECT hash_name, field AS word,
          CASE WHEN regexp_full_match(entry, '[0-9]{1,18}|\[[0-9]{1,18}(,[0-9]{1,18}){1,2}\]')
               THEN regexp_extract_all(entry, '[0-9]+')::BIGINT[] END AS n
      FROM hash_entries)
"""


def user_store_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each delta with its word's entry using bulk lookups in a key-value store."""
    return hash_store.enrich_from_store(Job.backfill(spark, data_dir)).drop("amount")


USER_STORE_LOOKUP_SQL = """
SELECT delta_id, txid, attempt, word, entry FROM word_deltas LEFT JOIN hash_entries ON hash_name = 'wc' AND field = word
"""


def wide_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch attempt to the wide-column table, then read back the cell for each delta's word."""
    return wide_column.write_and_look_up(Job.backfill(spark, data_dir))


WIDE_COLUMN_JOB_SQL = f"""
SELECT txid, attempt, delta_id, word, 'count' AS column_name,
    coalesce((max(CASE WHEN word <> '' AND amount IS NOT NULL THEN [txid, attempt, delta_id, amount] END)
              OVER (PARTITION BY word ORDER BY txid, attempt))[4], count) AS column_value
FROM word_deltas LEFT JOIN {_CELL_COUNTS} USING (word) QUALIFY column_value IS NOT NULL
"""


def wide_column_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment the binary counters by the committed amounts and return the updated counters."""
    return wide_column.add_to_counters(Job.backfill(spark, data_dir))


WIDE_COLUMN_COUNTERS_SQL = f"""
SELECT word, total, {long_to_hex_sql("total")} AS cell_hex
FROM (SELECT word, ((sum(count) + 3 * (1::HUGEINT << 63)) % (1::HUGEINT << 64) - (1::HUGEINT << 63))::BIGINT AS total
      FROM (SELECT * FROM {_CELL_COUNTS}
            UNION ALL SELECT word, amount FROM {final_attempts_sql("word_deltas", "txid")} WHERE word <> '')
      WHERE count IS NOT NULL GROUP BY word)
"""


def wide_column_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert columns `a`, `b` and `c` of each tuple with `tag` as the row key and return the resulting cells."""
    written = wide_column.put_fields(
        Job.backfill(spark, data_dir),
        row_key="tag",
        family="cf",
        fields=["a", "b", "c"],
    )
    return written.select(
        *cells.CELL_KEY, F.hex("cell_bytes").alias("cell_hex"), "txid"
    )


WIDE_COLUMN_PUT_SQL = f"""
SELECT tag AS row_key, 'cf' AS family, qualifier, {long_to_hex_sql("value")} AS cell_hex, txid
FROM (UNPIVOT stream_tuples ON a, b, c INTO NAME qualifier VALUE value) WHERE tag <> ''
QUALIFY row_number() OVER (PARTITION BY tag, qualifier ORDER BY txid DESC, tuple_id DESC) = 1
"""


def wide_column_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored count and peak for each delta's word."""
    return wide_column.enrich_from_cells(
        Job.backfill(spark, data_dir), columns=["cf:count", "cf:peak"]
    )


WIDE_COLUMN_LOOKUP_SQL = f"""
SELECT delta_id, txid, attempt, word, qualifier AS column_name, {decode_long_sql("cell_bytes")} AS column_value
FROM word_deltas JOIN {CURRENT_CELLS} ON row_key = word
WHERE family = 'cf' AND qualifier IN ('count', 'peak') AND octet_length(cell_bytes) = 8
"""


def decode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the latest version of each cell into a column name and, for 8-byte cells, a long value."""
    return cells.decode_cells(
        cells.get_latest_cells(read_table(spark, data_dir, "wide_cells"))
    )


DECODE_CELLS_SQL = f"""
SELECT row_key, family, qualifier AS column_name, cell_version, octet_length(cell_bytes)::INT AS width,
    {decode_long_sql("cell_bytes")} AS column_value
FROM {CURRENT_CELLS}
"""


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile word counts between the hash store and the wide-column table."""
    entries = read_table(spark, data_dir, "hash_entries").filter(
        col("hash_name") == hash_store.WORD_COUNT_HASH
    )
    counters = cells.get_latest_cells(
        read_table(spark, data_dir, "wide_cells"), [wide_column.COUNT_COLUMN]
    )
    return audits.reconcile_counts(entries, counters)


STORE_RECONCILIATION_SQL = f"""
SELECT coalesce(h.word, c.word) AS word, h.count AS hash_count, c.count AS cell_count,
    CASE WHEN (h.word IS NOT NULL AND h.count IS NULL) OR (c.word IS NOT NULL AND c.count IS NULL) THEN 'unreadable'
         WHEN c.word IS NULL THEN 'hash_only' WHEN h.word IS NULL THEN 'cell_only'
         WHEN h.count = c.count THEN 'equal' ELSE 'different' END AS status
FROM {_HASH_COUNTS} h FULL JOIN {_CELL_COUNTS} c ON h.word = c.word
"""
