"""Audit reports for replay guarantees and consistency between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyflow.functions.codecs import decode_int64
from tallyflow.functions.entries import parse_transactional
from tallyflow.operators.aggregates import total
from tallyflow.operators.joins import skew_join
from tallyflow.operators.state import attempts_per_batch


def audit_replay_guarantees(deltas: DataFrame, id_field: str) -> DataFrame:
    """Compare the attempts of each batch and classify its replay `guarantee`.

    `dropped` counts ids that were attempted but not committed, `added` ids that were committed but missing from an
    earlier attempt, and `shared` ids that another batch also committed. A batch is 'transactional' if its replays are
    identical and 'opaque' if they differ. Shared ids make it 'non_transactional': no state type gives exact results.
    """
    id_attempts_df = deltas.groupBy("txid", id_field).agg(
        count("*").alias("tries"), F.max("attempt").alias("last_try")
    )
    is_committed = col("last_try") == col("final_attempt")
    # Each window partition has one row per batch that attempted the id.
    commit_count = count_if(is_committed).over(Window.partitionBy(id_field))
    counts_df = (
        skew_join(id_attempts_df, attempts_per_batch(deltas), ["txid"])
        .withColumn("commits", commit_count)
        .groupBy("txid", col("attempts").cast("int").alias("attempts"))
        .agg(
            count_if(is_committed).alias("committed"),
            count_if(~is_committed).alias("dropped"),
            count_if(is_committed & (col("tries") < col("attempts"))).alias("added"),
            count_if(is_committed & (col("commits") > 1)).alias("shared"),
        )
    )
    guarantee = (
        when(col("shared") > 0, "non_transactional")
        .when(col("dropped") + col("added") > 0, "opaque")
        .otherwise("transactional")
    )
    return counts_df.withColumn("guarantee", guarantee)


def find_delivery_drift(deltas: DataFrame, key: str) -> DataFrame:
    """Return the keys whose totals differ between exactly-once, at-least-once and at-most-once delivery."""
    amount = col("amount")
    totals_df = (
        skew_join(
            deltas.filter(col(key).isNotNull()), attempts_per_batch(deltas), ["txid"]
        )
        .groupBy(key)
        .agg(
            total(when(col("attempt") == col("final_attempt"), amount)).alias(
                "exactly_once"
            ),
            total(amount).alias("at_least_once"),
            total(when(col("attempts") == 1, amount)).alias("at_most_once"),
        )
    )
    exactly_once = col("exactly_once")
    return totals_df.filter(
        (col("at_least_once") != exactly_once) | (col("at_most_once") != exactly_once)
    )


def reconcile_counts(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """Reconcile per-word counts between the entries of one hash and the latest cells of one column."""
    hash_counts_df = entries.select(
        col("field").alias("word"),
        parse_transactional(col("entry"))["count"].alias("hash_count"),
        lit(True).alias("in_hash"),
    )
    cell_counts_df = cells.select(
        col("row_key").alias("word"),
        decode_int64(col("cell_bytes")).alias("cell_count"),
        lit(True).alias("in_cells"),
    )
    hash_count = col("hash_count")
    cell_count = col("cell_count")
    status = (
        when(
            (col("in_hash") & hash_count.isNull())
            | (col("in_cells") & cell_count.isNull()),
            "unreadable",
        )
        .when(cell_count.isNull(), "hash_only")
        .when(hash_count.isNull(), "cell_only")
        .when(hash_count == cell_count, "equal")
        .otherwise("different")
    )
    return hash_counts_df.join(cell_counts_df, "word", "full").select(
        "word", hash_count, cell_count, status.alias("status")
    )
