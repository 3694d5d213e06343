"""Predefined queries. Each applies one operator to a full table and summarises the result for every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    transform,
)

from tallyflow.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    language_model,
    line_dedup,
    sanitisation,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from tallyflow.llm.inputs import in_fold, load_multilingual_vocabulary, read, read_texts
from tallyflow.llm.personal_data import PII_ENTITY_TYPES

SHARDS = 24
PASSAGE_WORDS = 51


def _list_digest(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines seen earlier in the corpus, returning each document's text and the amount removed."""
    return line_dedup.remove_repeated_chunks(read_texts(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 6/7 of the corpus."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(2, 7)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 400-byte substrings, and hash the remaining bytes.

    Also counts the bytes in duplicated passages of over 50 words, regardless of byte length, and hashes the bytes
    that remain after both removals.
    """
    deduped = substring_dedup.remove_repeated_substrings(
        read_texts(spark, data_dir), min_words=PASSAGE_WORDS
    )
    passage_bytes = aggregate(
        "passages", lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
        F.size("passages").cast("bigint").alias("n_passages"),
        sha2("remainder", 256).alias("remainder_sha256"),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of equal row count, stratified by source."""
    text = coalesce(col("text"), lit("")).cast("binary")
    size = length(text).cast("bigint") + 8  # Text bytes plus an 8-byte id
    docs = read(spark, data_dir, "documents")
    rows = docs.select(
        "doc_id", "source", size.alias("size"), crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(rows, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a fifth of the labels for evaluation."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(0, 5)
    model = toxicity.train(docs, read(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    scored = toxicity.score(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of PII and disclosive terms in each document, with a digest of its sanitised text."""

    def format_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return transform(
            matching_spans,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    pii_spans = concat(*(format_spans(kind.name) for kind in PII_ENTITY_TYPES))
    return sanitisation.sanitise(read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(format_spans(kind.name)).cast("bigint").alias(f"n_{kind.name}")
            for kind in PII_ENTITY_TYPES
        ),
        _list_digest(pii_spans).alias("base_sha256"),
        array_join(concat(pii_spans, format_spans(sanitisation.TERM.name)), ",").alias(
            "spans"
        ),
        sha2(coalesce("text", lit("")), 256).alias("sanitised_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    overlaps = decontamination.find_contamination(
        read_texts(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _list_digest(col("items")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item, least(len(words), 10) AS width,
        unnest([array_to_string(words[s:s + width - 1], ' ') FOR s IN range(1, len(words) - width + 2)]) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[s:s + width - 1], ' ') FOR s IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, len(list_distinct(flatten(list(range(start, start + width))))) AS hit, list(DISTINCT item) AS items
    FROM stretches JOIN windows USING (width, passage) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at a cosine similarity of at least 0.95."""
    return embedding_dedup.find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and connected component at a Hamming distance of at most 2."""
    groups = simhash.find_near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    encoded = bpe.encode(
        read_texts(spark, data_dir),
        load_multilingual_vocabulary(),
        keep=["doc_id"],
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _list_digest(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
