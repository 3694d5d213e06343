"""Build training shards that preserve the corpus's source distribution, using proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. The row with rank r out of n gets the fraction
(r + 1/2) / n, so sorting all rows by that fraction spaces every source evenly. Any contiguous range of that order,
including a shard or part of one, contains each source proportionally. Both rankings use range-partitioned sorts, which
distribute a large source across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, xxhash64

from tallyflow.llm.frames import KEY, Corpus, materialize
from tallyflow.operators.joins import skew_join
from tallyflow.operators.ordering import add_row_index


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Assign each row a zero-based `shard` and a `slot`, its zero-based position within that shard.

    Shard row counts differ by at most one, and the result depends only on the rows and the seed. Null sources form
    their own stratum. Rows with null or duplicate ids are ordered by row hash, and duplicate rows each get a slot.
    Identical texts are not co-located.

    All columns go through two sorts. For wide rows, use `write_shards`, which sorts only their keys.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    corpus = Corpus(df, id_col, source=source_col)
    keyed = corpus.rows.withColumns(
        {
            "stratum": struct(
                "source"
            ),  # Wrap in a struct to make the join key null-safe
            "lot": xxhash64(
                lit(seed), coalesce(col("id").cast("bigint"), corpus.row_hash)
            ),
            "row_hash": corpus.row_hash,
        }
    )
    ranked, num_rows = add_row_index(
        materialize(keyed), ["stratum", "lot", "row_hash"], "rank"
    )
    strata = materialize(
        ranked.groupBy("stratum").agg(
            F.min("rank").alias("first"), count("*").alias("members")
        )
    )
    fraction = (col("rank") - col("first") + 0.5) / col("members")
    normalised = skew_join(ranked, strata, ["stratum"]).select(
        *corpus.rows.columns, "rank", fraction.alias("fraction")
    )
    interleaved, _ = add_row_index(normalised, ["fraction", "rank"], "place")
    sharded = interleaved.withColumn(
        "shard", expr(f"place * {num_shards} div {max(num_rows, 1)}")
    )
    shard_offset = expr(f"(shard * {num_rows} + {num_shards - 1}) div {num_shards}")
    return corpus.restore(
        sharded, shard=col("shard").cast("int"), slot=col("place") - shard_offset
    )


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> None:
    """Write the rows and their `slot` to a new Parquet directory, with one `shard=N` partition per shard.

    Reading a shard's files in name order yields its rows in slot order. Large shards are written by multiple tasks.
    """
    corpus = Corpus(df, id_col, source=source_col)
    keyed = corpus.rows.withColumn("row_hash", corpus.row_hash).withColumn(
        "key", struct(*KEY)
    )
    slots = materialize(
        assign_shards(keyed.select("key", "id", "source"), num_shards, seed, "id").drop(
            "id", "source"
        )
    )
    sharded = slots.join(keyed.dropDuplicates(["key"]), "key")
    result = corpus.restore(sharded, shard=col("shard"), slot=col("slot"))
    ordered = result.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
