"""Merge batches into per-key totals, with three levels of replay protection.

plain          stores only the total, so a replayed batch is double-counted;
transactional  also stores the batch ID and skips replays, which is exact if replays are identical;
opaque         also stores the total before that batch and reapplies replays, which is exact even if they differ.

Each merge accepts any number of batches at once and returns only the changed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, min_by, when
from pyspark.sql.types import StructType

from tallyflow.operators.aggregates import total
from tallyflow.operators.joins import join_state, skew_join, null_safe_semi_join
from tallyflow.operators.rows import drop_nulls
from tallyflow.operators.sizing import materialize_for_join
from tallyflow.schemas import as_struct

TRANSACTIONAL_FIELDS = "total bigint, txid bigint"

# The undo fields hold the prior `previous` and `txid`, so a key missing from a replay can be rolled back.
OPAQUE_FIELDS = (
    "total bigint, previous bigint, txid bigint, undo_previous bigint, undo_txid bigint"
)


def state_schema(
    df: DataFrame, keys: Sequence[str], fields: StructType | str
) -> StructType:
    """Build a state table schema from the key columns of `df`, followed by `fields`."""
    return StructType([*(df.schema[key] for key in keys), *as_struct(fields)])


def attempts_per_batch(df: DataFrame, batch_col: str = "txid") -> DataFrame:
    """Return each batch's number of distinct `attempts` and its committed attempt, `final_attempt`."""
    attempts = df.select(batch_col, "attempt").distinct()
    return materialize_for_join(
        attempts.groupBy(batch_col).agg(
            count("*").alias("attempts"), F.max("attempt").alias("final_attempt")
        )
    )


def filter_final_attempts(df: DataFrame, batch_col: str = "txid") -> DataFrame:
    """Keep only the rows from the latest attempt of each batch."""
    final_attempts = materialize_for_join(
        df.groupBy(batch_col).agg(F.max("attempt").alias("attempt"))
    )
    return skew_join(df, final_attempts, [batch_col, "attempt"]).select(df.columns)


def batch_sums(
    deltas: DataFrame, keys: Sequence[str], batch_cols: Sequence[str] = ("txid",)
) -> DataFrame:
    """Sum `amount` per key and batch. Rows with a null key are dropped, and null amounts count as 0."""
    return (
        drop_nulls(deltas, keys)
        .groupBy(*keys, *batch_cols)
        .agg(total("amount").alias("amount"))
    )


def first_delivered_sums(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `batch_sums`, but use only the first attempt containing each key, as transactional state does."""
    attempt_sums = batch_sums(deltas, keys, ["txid", "attempt"])
    return attempt_sums.groupBy(*keys, "txid").agg(
        min_by("amount", "attempt").alias("amount")
    )


def merge_transactional(
    state: DataFrame, sums: DataFrame, keys: Sequence[str], many_batches: bool = True
) -> DataFrame:
    """Merge (keys, txid, amount) rows into `state`, skipping batches at or before a key's stored `txid`."""
    current_state = state.select(
        *keys, col("total").alias("_total"), col("txid").alias("_txid")
    )
    return (
        join_state(sums, current_state, keys, many_batches)
        .filter(col("_txid").isNull() | (col("txid") > col("_txid")))
        .groupBy(*keys)
        .agg(
            (coalesce(F.max("_total"), lit(0)) + F.sum("amount")).alias("total"),
            F.max("txid").alias("txid"),
        )
    )


def merge_opaque(
    state: DataFrame,
    sums: DataFrame,
    keys: Sequence[str],
    last_txid: int | None,
    replayed_txid: int | None = None,
) -> DataFrame:
    """Roll back batch `replayed_txid`, then merge (keys, txid, amount) rows into `state`.

    `last_txid` is the latest batch being applied, and so the only one that can still be replayed. A key that
    appeared only in the rolled-back batch is returned with a null `txid`; `opaque_totals` filters these out.
    """
    txid, amount = col("txid"), col("amount")
    is_replayed = coalesce(txid == lit(replayed_txid), lit(False))
    rolled_back = state.filter(is_replayed).select(
        *keys,
        col("previous").alias("total"),
        col("undo_previous").alias("previous"),
        col("undo_txid").alias("txid"),
    )
    matched_state = null_safe_semi_join(
        state.filter(~is_replayed), sums.select(*keys).distinct(), keys
    ).select(rolled_back.columns)
    # Represent each state row as the delta of its last batch, with the total of all earlier batches in `older`.
    history = rolled_back.union(matched_state).select(
        *keys,
        "txid",
        (col("total") - col("previous")).alias("amount"),
        col("previous").alias("older"),
    )
    is_finalized = txid < coalesce(lit(last_txid), txid + 1)
    aggregated = (
        history.unionByName(sums, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            (total("older") + total(when(is_finalized, amount))).alias("settled"),
            F.max(when(is_finalized, txid)).alias("settled_txid"),
            max_by(amount, when(is_finalized, txid)).alias("settled_amount"),
            F.sum(when(~is_finalized, amount)).alias("newest"),
        )
    )
    in_last_batch = col("newest").isNotNull()
    finalized_total = col("settled")
    finalized_previous = col("settled") - col("settled_amount")
    return aggregated.select(
        *keys,
        (finalized_total + coalesce("newest", lit(0))).alias("total"),
        when(in_last_batch, finalized_total)
        .otherwise(finalized_previous)
        .alias("previous"),
        when(in_last_batch, lit(last_txid))
        .otherwise(col("settled_txid"))
        .alias("txid"),
        when(in_last_batch, finalized_previous).alias("undo_previous"),
        when(in_last_batch, col("settled_txid")).alias("undo_txid"),
    )


def opaque_totals(state: DataFrame) -> DataFrame:
    """Return (keys, total, previous, txid) from opaque state, excluding keys removed by a rollback."""
    return state.filter(col("txid").isNotNull()).drop("undo_previous", "undo_txid")
