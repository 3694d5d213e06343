"""Jobs for a key-value hash whose entries store a count and its transaction ID (txid)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyflow.functions.codecs import decode_utf8
from tallyflow.functions.entries import format_entry, parse_entry, parse_transactional
from tallyflow.operators.state import merge_transactional
from tallyflow.operators.words import count_words
from tallyflow.sources import stores
from tallyflow.streaming import outbox
from tallyflow.streaming.batches import Batches, ReplayPolicy, commit_batches
from tallyflow.streaming.job import Job
from tallyflow.streaming.store import Commit

WORD_COUNT_HASH = "wc"


def _read_hash_entries(job: Job, hash_name: str) -> DataFrame:
    entries = job.table("hash_entries").filter(col("hash_name") == hash_name)
    return entries.select(col("field").alias("word"), "entry")


def _validate_entries(commit: Commit, entries: DataFrame) -> DataFrame:
    """Parse (word, entry) rows into (word, total, txid), appending malformed rows to `quarantine`."""
    parsed = parse_transactional(col("entry"))
    commit.append("quarantine", entries.filter(parsed.isNull()))
    valid_entries = entries.filter(parsed.isNotNull())
    return valid_entries.select(
        "word", parsed["count"].alias("total"), parsed["txid"].alias("txid")
    )


def _read_sentences(job: Job) -> DataFrame:
    """Read the sentence stream, including `sentence_id` if present to distinguish replays from new sentences."""
    stream = job.stream("sentences")
    return stream.select("txid", "sentence", *{"sentence_id"} & set(stream.columns))


def _count_words_per_batch(sentences: DataFrame) -> DataFrame:
    return count_words(sentences, "sentence", ["txid"]).withColumnRenamed(
        "count", "amount"
    )


def _with_entry(state: DataFrame) -> DataFrame:
    return state.withColumn("entry", format_entry(col("txid"), col("total")))


def count_into_hash(job: Job, *, hash_name: str = WORD_COUNT_HASH) -> DataFrame:
    """Merge streamed word counts exactly once into an existing hash.

    For each word, batches up to and including its stored txid are skipped, so a partially applied batch can be
    resumed and replays are not double-counted. Reads `sentences` in batch order. The `hash` table is initialised
    from the `hash_name` rows of `hash_entries`. Malformed entries go to `quarantine` and are treated as missing.
    """
    store = job.store()
    if "hash" not in store:
        with store.commit() as commit:
            commit.upsert(
                "hash",
                _with_entry(
                    _validate_entries(commit, _read_hash_entries(job, hash_name))
                ),
                ["word"],
            )

    def process_batches(commit: Commit, batches: Batches) -> None:
        counts = _count_words_per_batch(batches.rows)
        updates = merge_transactional(
            commit.store.read_for("hash", counts), counts, ["word"], batches.are_many
        )
        commit.upsert("hash", _with_entry(updates), ["word"])

    store = commit_batches(
        job, _read_sentences(job), process_batches, replays=ReplayPolicy.EXACT
    )
    return store.read("hash").select(
        lit(hash_name).alias("hash_name"),
        "word",
        col("total").alias("count"),
        "txid",
        "entry",
    )


def count_into_service(
    job: Job, *, address: str, hash_name: str = WORD_COUNT_HASH
) -> DataFrame:
    """Merge streamed word counts exactly once into a hash in the key-value service at `address`.

    Reads `sentences` in batch order. Stores the counted words in `words` and malformed entries in `quarantine`, and
    writes through an `outbox`. Returns the service's current entry for each counted word.
    """
    service = stores.open_store(job.spark, address, hash_name)
    outbox.resend_last_commit(job.store(), service)

    def fetch_entries(words: DataFrame) -> DataFrame:
        entries = stores.multi_get(service, words)
        return entries.select(
            col("key").alias("word"), decode_utf8(col("value")).alias("entry")
        )

    def process_batches(commit: Commit, batches: Batches) -> None:
        counts = commit.stage("counts", _count_words_per_batch(batches.rows))
        words = commit.upsert("words", counts.select("word").distinct(), ["word"])
        updates = merge_transactional(
            _validate_entries(commit, fetch_entries(words)),
            counts,
            ["word"],
            batches.are_many,
        )
        outbox.send_after_commit(
            commit, service, _with_entry(updates).select("word", "entry")
        )

    store = commit_batches(
        job, _read_sentences(job), process_batches, replays=ReplayPolicy.EXACT
    )
    return fetch_entries(store.read("words"))


def export_hashes(job: Job) -> DataFrame:
    """Export plain, transactional and opaque state from JSON entries to typed columns.

    Reads `hash_entries`. Overwrites `exported`.
    """
    parsed = job.table("hash_entries").withColumn("parsed", parse_entry(col("entry")))
    with job.store().commit() as commit:
        return commit.replace(
            "exported",
            parsed.select("hash_name", col("field").alias("word"), "parsed.*"),
        )


def enrich_from_store(
    job: Job,
    *,
    address: str | None = None,
    hash_name: str = WORD_COUNT_HASH,
    keys_per_call: int = stores.KEYS_PER_CALL,
) -> DataFrame:
    """Bulk load a hash into a key-value store and enrich each (word, amount) pair with its stored `entry`.

    Reads `hash_entries` and `word_deltas`. If `address` is omitted, the store is a new directory under `stores`.
    Overwrites `enriched`.
    """
    with job.store().commit() as commit:
        address = address or stores.FOLDER_PREFIX + job.output_path(
            f"stores/{commit.tag}"
        )
        service = stores.open_store(job.spark, address, hash_name)
        stores.put_all(service, _read_hash_entries(job, hash_name), keys_per_call)
        enriched = stores.enrich(
            job.table("word_deltas"), "word", service, "entry", keys_per_call
        )
        return commit.replace(
            "enriched", enriched.withColumn("entry", decode_utf8(col("entry")))
        )
