"""Preprocess a corpus: filter toxic text, deduplicate lines and documents, decontaminate, then tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `labels` and `benchmark` tables. All stages but
the last preserve the input columns and recompute `n_chars` if they modify the text. See the operators for how they
handle null or empty text, null or duplicate ids, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tallyflow.llm import bpe, decontamination, line_dedup, simhash, toxicity
from tallyflow.llm.frames import materialize
from tallyflow.llm.inputs import in_fold, load_multilingual_vocabulary, read
from tallyflow.operators.sizing import spread


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with toxicity below 0.5. Null text is scored as empty; duplicates are kept or dropped together."""
    docs = spread(docs)
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read(spark, sf_dir, "labels").filter(~in_fold(0, 5)))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence. Drop documents with no remaining lines."""
    return _recompute_n_chars(line_dedup.drop_repeated_chunks(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from documents. Drop documents that consist mostly of such passages."""
    return _recompute_n_chars(
        decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether the ids decode to the text). Null text has no tokens."""
    encoded_df = bpe.encode(docs, load_multilingual_vocabulary(), round_trip=True)
    round_trips = col("decoded") == coalesce("text", lit("")).cast("binary")
    result_df = encoded_df.withColumns(
        {"n_tokens": size("token_ids").cast("bigint"), "round_trips": round_trips}
    )
    return result_df.drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
