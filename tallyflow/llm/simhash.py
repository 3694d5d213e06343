"""Near-duplicate document detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within distance d if and only if their Hamming balls of radius d/2 intersect. Each distinct
fingerprint emits every variant in its ball, and a self-join on the variant finds all close pairs. The join has no hot
keys: the number of fingerprints per variant is bounded by the ball size (65 for d = 2), regardless of how many
duplicates the corpus contains.
"""

from __future__ import annotations

from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, explode, isnull, lit, struct

from tallyflow.llm.batches import with_computed_columns
from tallyflow.llm.components import connected_components
from tallyflow.llm.frames import KEY, Corpus, materialize
from tallyflow.operators.joins import skew_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_BITS = 64
_VOTE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    votes = np.zeros(_BITS, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(SEED)), _VOTE_BATCH_SIZE
    ):
        votes += (
            np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            .reshape(-1, _BITS)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * votes > len(words) - width + 1).tobytes(), signed=True
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all (low, high) pairs of distinct `fingerprint` values within Hamming distance `max_distance`."""
    if max_distance < 0:
        raise ValueError("max_distance cannot be negative")
    radius = (max_distance + 1) // 2
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(_BITS), count)
    ]
    ball = fingerprints.select(
        "fingerprint",
        explode(lit(np.array(masks, np.uint64).view(np.int64))).alias("flip"),
    )
    variants = ball.select("fingerprint", col("fingerprint").bitwiseXOR(col("flip")))
    # Force a sort-merge join: Catalyst's size estimate ignores the exploded variants, so it might broadcast them.
    candidates = variants.toDF("low", "variant").join(
        variants.toDF("high", "variant").hint("merge"), "variant"
    )
    pairs = candidates.filter(col("low") < col("high")).select("low", "high").distinct()
    return pairs.filter(bit_count(col("low").bitwiseXOR(col("high"))) <= max_distance)


def _cluster_by_fingerprint(
    corpus: Corpus, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each fingerprint's component `root`, and each component's first row (`leader`)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_batch(texts: pa.Array) -> list:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    fingerprints = materialize(
        with_computed_columns(
            corpus.texts(), ["text"], lambda: hash_batch, "fingerprint bigint", keep=KEY
        )
    )
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(isnull("id"), "id", "row_hash")).alias("row")
        )
    )
    roots = connected_components(
        find_near_duplicate_pairs(vertices, max_distance)
    ).toDF("fingerprint", "root")
    clustered = materialize(
        vertices.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    return (
        fingerprints,
        clustered.drop("row"),
        clustered.groupBy("root").agg(F.min("row").alias("leader")),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint 0 and are clustered normally. Rows with a null id are also clustered,
    but `component_id` is null only if every id in the component is null. Duplicate rows each get a result.
    """
    fingerprints, roots, representatives = _cluster_by_fingerprint(
        Corpus(docs, id_col, text=text_col), shingle_words, max_distance
    )
    component_ids = materialize(
        representatives.select("root", col("leader.id").alias("component_id"))
    )
    labels = materialize(skew_join(roots, component_ids, ["root"]).drop("root"))
    return skew_join(fingerprints, labels, ["fingerprint"]).select(
        col("id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with null ids sorted last and ties broken by row hash. Exact duplicates of
    that row are dropped.
    """
    corpus = Corpus(docs, id_col, text=text_col)
    representatives = _cluster_by_fingerprint(corpus, shingle_words, max_distance)[
        2
    ].select("leader.*")
    key = {
        "row_hash": corpus.row_hash,
        "known_id": coalesce(col("id").cast("bigint"), lit(0)),
    }
    keep_keys = representatives.select("row_hash", key["known_id"].alias("known_id"))
    # Deduplicate and join on the same key so that the texts are shuffled only once, after map-side deduplication.
    return corpus.restore(
        corpus.rows.withColumns(key)
        .dropDuplicates(list(key))
        .join(keep_keys, list(key), "left_semi")
    )
