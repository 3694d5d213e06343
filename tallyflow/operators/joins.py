"""Equi-joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyflow.functions.chance import row_hash
from tallyflow.operators.sizing import fits_broadcast, materialize
from tallyflow.schemas import require_fields
from tallyflow.session import shuffle_partitions

# Target number of rows per salt bucket of a hot key, on each side of the join.
STRIPE_ROWS = 2_000

# Maximum number of hot keys to salt, most expensive first, which bounds the broadcast size. Any hot key
# beyond this limit is joined unsalted and accounts for less than 1 / STRIPED_KEYS of the work.
STRIPED_KEYS = 10_000

_SIDES = ("left", "right")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    unique: Sequence[str] = (),
) -> DataFrame:
    """Compute `left.join(right, keys, how)`, spreading the rows of hot keys across tasks.

    If one side is small enough, it is broadcast to avoid shuffling the other. Otherwise hot keys are salted on each
    side, and every pair of left and right salt values becomes a separate join key. A row's salt is a hash of its
    columns, so include a column that distinguishes rows with the same key.

    Adaptive query execution also splits skewed joins, but not when one side is aggregated on the join key, as
    state usually is. `how` must be "inner" or "left".

    `unique` lists the sides, "left" or "right", that have one row per key. Hot key detection skips them, which
    avoids recomputing them. Listing a side incorrectly can leave the join skewed but does not change the result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"only inner and left joins can be striped, not {how!r}")
    if fits_broadcast(right):
        return left.join(broadcast(right), list(keys), how)
    if how == "inner" and fits_broadcast(left):
        return broadcast(left).join(right, list(keys))
    right = prune_state(right, left, keys)
    dfs_to_scan = (
        df.limit(0) if side in unique else df for side, df in zip(_SIDES, (left, right))
    )
    salt_counts_df = _compute_salt_counts(*dfs_to_scan, keys)
    if unique:
        # Both sides join to the salt counts, which Spark would compute twice if the scanned side is cached.
        salt_counts_df = materialize(salt_counts_df)
    if how == "left":
        # Left rows must not be replicated, or every replica without a match would produce an unmatched row.
        salt_counts_df = salt_counts_df.withColumn("_right_stripes", lit(1))
    salt_columns = [f"_{side}_stripe" for side in _SIDES]
    salted_left = _salt_and_replicate(
        left, salt_counts_df, keys, own="left", other="right"
    )
    salted_right = _salt_and_replicate(
        right, salt_counts_df, keys, own="right", other="left"
    )
    # Catalyst's size estimates ignore the replicas, so force a sort-merge join to avoid broadcasting a salted side.
    return salted_left.join(
        salted_right.hint("merge"), [*keys, *salt_columns], how
    ).drop(*salt_columns)


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the number of salt buckets per side for the hottest keys. Keys are hashed, so null keys are included."""
    max_salts = 4 * shuffle_partitions(left.sparkSession)

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            xxhash64(*keys).alias("_key"),
            *(lit(int(s == side)).alias(s) for s in _SIDES),
        )

    def get_salt_count(side: str) -> Column:
        required_salts = ceil(col(side) / STRIPE_ROWS)
        return (
            greatest(lit(1), least(required_salts, lit(max_salts)))
            .cast("int")
            .alias(f"_{side}_stripes")
        )

    counts_df = (
        tag_side(left, "left")
        .union(tag_side(right, "right"))
        .groupBy("_key")
        .agg(*(F.sum(s).alias(s) for s in _SIDES))
    )
    join_cost = (col("left") + 1.0) * (col("right") + 1.0)
    hot_keys_df = (
        counts_df.filter(greatest(*_SIDES) > STRIPE_ROWS)
        .orderBy(join_cost.desc(), "_key")
        .limit(STRIPED_KEYS)
    )
    return hot_keys_df.select("_key", *map(get_salt_count, _SIDES))


def _salt_and_replicate(
    df: DataFrame, salt_counts_df: DataFrame, keys: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign each row a salt for its `own` side, and replicate it for every salt value of the `other` side."""
    own_salt_count, other_salt_count = (
        coalesce(f"_{side}_stripes", lit(1)) for side in (own, other)
    )
    return df.join(
        broadcast(salt_counts_df), xxhash64(*keys) == col("_key"), "left"
    ).select(
        *df.columns,
        pmod(row_hash(df), own_salt_count).cast("int").alias(f"_{own}_stripe"),
        explode(sequence(lit(0), other_salt_count - 1)).alias(f"_{other}_stripe"),
    )


def find_distinct_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    match: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return `match(df, lookup_df)`, counting duplicate rows in `df` once.

    If the lookup can be broadcast, matching runs first to reduce the shuffle size. Otherwise `df` is deduplicated
    first, because salting cannot separate identical rows.
    """
    return (
        match(df, lookup_df).distinct()
        if fits_broadcast(lookup_df)
        else match(df.distinct(), lookup_df)
    )


def _filter_by_keys(
    df: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys_df = others.select([col(key).alias(f"_other_{key}") for key in keys])
    return df.join(
        other_keys_df, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )


def null_safe_semi_join(
    df: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in `others`. Null keys compare equal, as in `groupBy`."""
    return _filter_by_keys(df, others, keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `others`. Null keys compare equal, as in `groupBy`."""
    return _filter_by_keys(df, others, keys, "left_anti")


def prune_state(state: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter `state` to the keys in `df`, if those keys can be broadcast and `state` cannot.

    An outer join cannot broadcast its outer side, so without pruning a small batch would shuffle all of a large state.
    """
    keys_df = df.select(*keys).distinct()
    return (
        state
        if fits_broadcast(state) or not fits_broadcast(keys_df)
        else null_safe_semi_join(state, keys_df, keys)
    )


def join_state(
    df: DataFrame, state: DataFrame, keys: Sequence[str], handle_skew: bool = False
) -> DataFrame:
    """Left-join stored state to aggregated rows.

    Aggregated rows have hot keys only if they are also grouped by batch and there are very many batches. Set
    `handle_skew` only in that case, since detecting hot keys takes an extra pass.
    """
    if handle_skew:
        return skew_join(df, state, keys, "left")
    return df.join(prune_state(state, df, keys), list(keys), "left")


def join_within_batches(
    left: DataFrame,
    left_keys: Sequence[str],
    right: DataFrame,
    right_keys: Sequence[str],
    output: Sequence[str | None],
    batch_col: str = "txid",
    unique: Sequence[str] = (),
) -> DataFrame:
    """Inner-join rows that belong to the same batch. Null keys never match.

    The result has the batch id, the join keys, then the remaining left and right columns. Because the sides may
    share column names, `output` names every column except the batch id by position. A column
    named None is dropped. `unique` lists the sides with one row per batch and key, as in `skew_join`.
    """
    if len(left_keys) != len(right_keys):
        raise ValueError("both sides need the same number of key fields")
    keys = [f"_key_{i}" for i in range(len(left_keys))]

    def rename_for_join(
        df: DataFrame, side_keys: Sequence[str], side: str
    ) -> DataFrame:
        require_fields(df, [batch_col, *side_keys])
        value_columns = [
            name for name in df.columns if name not in (batch_col, *side_keys)
        ]
        return df.select(batch_col, *side_keys, *value_columns).toDF(
            batch_col, *keys, *(f"_{side}_field_{name}" for name in value_columns)
        )

    left_df = rename_for_join(left, left_keys, "left")
    right_df = rename_for_join(right, right_keys, "right")
    if fits_broadcast(left_df) and fits_broadcast(right_df):
        # Repartition because two small inputs can produce too many matches for the few tasks that read them.
        left_df = left_df.repartition(
            left_df.sparkSession.sparkContext.defaultParallelism
        )
    joined_df = skew_join(left_df, right_df, [batch_col, *keys], unique=unique)
    if len(output) != len(joined_df.columns) - 1:
        raise ValueError(
            f"the join has {len(joined_df.columns) - 1} fields, but {len(output)} names were given"
        )
    return joined_df.select(
        batch_col,
        *(
            col(column).alias(name)
            for column, name in zip(joined_df.columns[1:], output)
            if name
        ),
    )
