"""Distributed n-gram language model, sharded into Elias-Fano tries so that no machine has to hold all of it.

Training counts all n-grams without pruning and writes one trie file per shard to shared storage. Scoring routes each
text's n-grams to the task that has their shard memory-mapped, then aggregates the partial scores.

Smoothing interpolates the counts of all orders. For a history h of length k, with lower-order history h',

    p(w | h) = q(h w) / z(h),    q(h w) = c(h w) + b[k] q(h' w),    z(h) = c(h) + b[k] z(h'),

with base case q(w) = c(w) / (N + 1) and z = 1; unknown words share the remaining 1 / (N + 1). Every word ends the
history of exactly one token, so z is applied one step early, to the word itself (Heafield et al., 2012). Each node
then depends only on the counts along its own path and stores one value, and scoring a token touches only one shard.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tallyflow import files
from tallyflow.llm.batches import coalesce_tables, split_batches, flag_run_starts
from tallyflow.llm.elias_fano import EliasFano, PackedIntegers
from tallyflow.llm.frames import named, materialize
from tallyflow.llm.ngram_trie import TrieLevel, NgramTrie, lexicographic_argsort
from tallyflow.llm.ngrams import (
    Ngrams,
    NgramPartitioner,
    extend_suffix_keys,
    find_indices,
)
from tallyflow.llm.routing import BLOCK_SCHEMA, ShardRouter
from tallyflow.operators.joins import skew_join
from tallyflow.session import create_scratch_dir

# Smoothing weights b[1] and b[2], giving a trigram model.
PRIOR_WEIGHTS = (1000.0, 0.3)

# Approximate bytes of input text per shard.
SHARD_BYTES = 10 << 20

# Quantisation step for log10 probabilities. Each stored value takes 11 or 12 bits.
QUANTUM = 1 / 256

# Cap on salted suffixes, which bounds the lookup table sent to every task. Any other suffix stays in a single shard.
MAX_HOT_SUFFIXES = 1 << 18

# Number of sequential scoring waves. Each wave's shuffle is released before the next starts, which bounds disk usage.
WAVES = 2

_CHUNK_BYTES = 6 << 20
_QUERY_BATCH_SIZE = 400_000
_PARTS_PER_SHARD = 24
_SAMPLES_PER_PART = 64

# Composite key of a text: its id (or its hash if the id is null) and its checksum.
_TEXT_KEY = ["label", "checksum"]
_SUM_COLUMN_TYPES = {
    "copies": "bigint",
    "n_tokens": "bigint",
    "n_known": "bigint",
    "code": "bigint",
    "log_counts": "double",
}


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on `tokens` tokens from `texts` texts, with a vocabulary size of `distinct_tokens`."""

    uri: str
    prior_weights: Sequence[float]
    placement: NgramPartitioner
    texts: int
    tokens: int
    distinct_tokens: int = 0
    empty_shards: Sequence[int] = ()

    @property
    def order(self) -> int:
        return len(self.prior_weights) + 1

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load the model that `train` wrote to `path`."""
        fields = json.loads(files.read_text(spark, f"{path}/model.json"))
        return cls(
            **fields
            | {
                "uri": files.to_uri(spark, path),
                "placement": NgramPartitioner(**fields["placement"]),
            }
        )

    def shard_uri(self, shard: int) -> str:
        return f"{self.uri}/shard-{shard:08d}.arrow"

    def code(
        self, depth: int, mass: np.ndarray | float, normaliser: np.ndarray | float
    ) -> np.ndarray:
        """Return the quantised log10(q / z) for an n-gram whose longest match has `depth` words."""
        scaled = mass * math.prod(self.prior_weights[depth - 1 :])
        return np.rint(np.log10(scaled / normaliser) / QUANTUM).astype(np.int64)

    @property
    def unknown_code(self) -> int:
        return int(self.code(1, 1 / (self.tokens + 1), math.prod(self.prior_weights)))

    @property
    def start_cost(self) -> float:
        """log10 z of the start-of-text history, which is not included in any word's code."""
        normaliser = 1.0
        for weight in self.prior_weights:
            normaliser = self.texts + weight * normaliser
        # With no training data the end token is unknown, so its code already includes z for a history that never follows.
        return math.log10(normaliser) if self.texts else 0.0


def _plan_partitioning(
    texts: DataFrame, order: int, shard_bytes: int
) -> tuple[NgramPartitioner, int, int]:
    """Return the n-gram partitioner, the text count and the token count.

    Hot suffixes are detected by sampling tokens and then counted exactly, so sampling does not affect probabilities.
    """
    n_texts, total_bytes = texts.agg(
        count("*"), F.sum(octet_length("text") + 1)
    ).first()
    n_shards = max(math.ceil((total_bytes or 0) / shard_bytes), 1)
    part_tokens = max(shard_bytes // _PARTS_PER_SHARD // 8, 1)
    stride = max(part_tokens // _SAMPLES_PER_PART, 1) | 1

    def sample_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ngrams = Ngrams.of_texts(batch["text"], order)[0].take(
                slice(None, None, stride)
            )
            yield from (
                pa.record_batch({"key": keys})
                for keys in islice(ngrams.ending_keys(), order - 1)
            )

    frequent = (
        texts.mapInArrow(sample_suffixes, "key bigint")
        .groupBy("key")
        .count()
        .filter(col("count") * stride > part_tokens)
    )
    hot_keys = sorted(
        row.key
        for row in frequent.orderBy(desc("count"), "key")
        .limit(MAX_HOT_SUFFIXES)
        .collect()
    )

    def count_hot_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(hot_keys) + 1, np.int64)
        for batch in split_batches(batches, "text"):
            ngrams, text_indices = Ngrams.of_texts(batch["text"], order)
            counts[-1] += len(text_indices)
            for keys in islice(ngrams.ending_keys(), order - 1):
                counts[:-1] += np.bincount(
                    find_indices(keys, hot_keys) + 1, minlength=len(counts)
                )[1:]
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = dict(
        texts.mapInArrow(count_hot_keys, "place bigint, count bigint")
        .groupBy("place")
        .sum("count")
        .collect()
    )
    partitioner = NgramPartitioner(
        n_shards, part_tokens, hot_keys, [totals[i] for i in range(len(hot_keys))]
    )
    return partitioner, n_texts, totals.get(len(hot_keys), 0)


def _sort_ngrams(tables: Iterable[pa.Table], order: int) -> tuple[np.ndarray, ...]:
    """Return a shard's sorted word hashes, then the counts, end-of-text flags and word ids of its sorted n-grams."""
    records = pa.concat_tables(tables)
    ngrams = Ngrams.of_records(records, order)
    counts = records["count"].to_numpy()
    del records
    pa.default_memory_pool().release_unused()
    hashes, word_ids = np.unique(ngrams.hashes, return_inverse=True)
    columns = [word_ids.astype(np.int32)[column] for column in ngrams.columns]
    sort_indices = lexicographic_argsort(columns)
    return hashes, *(
        values[sort_indices] for values in (counts, ngrams.ends(), *columns)
    )


def _build_shard_trie(
    model: LanguageModel, tables: Iterable[pa.Table]
) -> tuple[NgramTrie, np.ndarray]:
    """Build a trie from a shard's n-gram counts and return it with the hashes of its predicted words."""
    hashes, counts, is_end, *columns = _sort_ngrams(tables, model.order)
    levels = []
    node_ids = np.zeros(len(counts), np.int32)
    keys = np.zeros(1, np.int64)
    normaliser = np.ones(1)
    for depth, column in enumerate(columns, 1):
        is_run_start = flag_run_starts(node_ids, column)
        parents = node_ids[is_run_start]
        words = column[is_run_start]
        parent_count = len(keys)
        node_counts = np.add.reduceat(
            counts, np.flatnonzero(is_run_start), dtype=np.int64
        )
        node_ids = np.cumsum(is_run_start, dtype=np.int32) - 1
        normaliser = normaliser[parents]
        if depth < model.order:
            keys = extend_suffix_keys(keys[parents], hashes[words])
            node_counts = np.maximum(node_counts, model.placement.corpus_counts(keys))
            normaliser = node_counts + model.prior_weights[depth - 1] * normaliser
        if depth == 1:
            mass = node_counts / (model.tokens + 1)
            word_counts = node_counts
            predicted_hashes = hashes[words]
        else:
            mass = node_counts + model.prior_weights[depth - 2] * mass[parents]
        next_normaliser = np.where(
            is_end[is_run_start], 1, normaliser * math.prod(model.prior_weights[depth:])
        )
        levels.append(
            TrieLevel.of(
                parents, parent_count, words, model.code(depth, mass, next_normaliser)
            )
        )
    return (
        NgramTrie(EliasFano.of(hashes), PackedIntegers.of(word_counts), levels),
        predicted_hashes,
    )


def train(
    docs: DataFrame,
    path: str | None = None,
    prior_weights: Sequence[float] = PRIOR_WEIGHTS,
    shard_bytes: int = SHARD_BYTES,
    text_col: str = "text",
) -> LanguageModel:
    """Train a model on all texts and write it to the new directory `path`, or to scratch space by default.

    The model order is `len(prior_weights) + 1`. Texts are tokenised on ASCII whitespace, with A-Z lowercased and an
    end token appended, so a null or empty text is one token. Duplicate rows are counted each time. If `docs` is
    empty, every token is unknown. `shard_bytes` bounds per-task memory and does not affect probabilities.
    """
    if min(prior_weights, default=1) <= 0:
        raise ValueError("prior weights must be positive")
    spark = docs.sparkSession
    order = len(prior_weights) + 1
    path = files.OwnedPath(spark, path).path if path else create_scratch_dir(spark)
    texts = docs.select(coalesce(named(text_col).cast("string"), lit("")).alias("text"))
    model = LanguageModel(
        files.to_uri(spark, path),
        list(prior_weights),
        *_plan_partitioning(texts, order, shard_bytes),
    )
    router = ShardRouter(model.placement.shards)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            ngrams, counts = Ngrams.of_texts(batch["text"], order)[0].counted()
            yield router.pack(model.placement.addressed(ngrams, count=counts))

    def build_shard(shard: int, tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        trie, word_hashes = _build_shard_trie(model, tables)
        trie.save(model.shard_uri(shard))
        # Hot words span several shards, so emit their hashes to deduplicate them in the vocabulary count.
        hot_hashes = word_hashes[model.placement.corpus_counts(word_hashes) > 0]
        yield pa.record_batch(
            {
                "shard": [shard],
                "hot": [hot_hashes],
                "others": [len(word_hashes) - len(hot_hashes)],
            }
        )

    blocks = texts.mapInArrow(count_ngrams, BLOCK_SCHEMA)
    shard_stats = materialize(
        router.deliver(
            blocks, build_shard, "shard bigint, hot array<bigint>, others bigint"
        )
    )
    distinct_tokens = shard_stats.select(explode("hot")).distinct().count() + (
        shard_stats.agg(F.sum("others")).first()[0] or 0
    )
    empty_shards = sorted(
        row.id
        for row in spark.range(router.shards)
        .subtract(shard_stats.select("shard"))
        .collect()
    )
    trained_model = replace(
        model, distinct_tokens=distinct_tokens, empty_shards=empty_shards
    )
    files.write_text_atomically(
        spark, f"{path}/model.json", json.dumps(asdict(trained_model))
    )
    return trained_model


def _score_queries(
    model: LanguageModel, trie: NgramTrie | None, queries: pa.Table
) -> pa.Table:
    """Score n-grams and compute the `_SUM_COLUMN_TYPES` columns for each consecutive run from the same text."""
    ngrams = Ngrams.of_records(queries, model.order)
    codes = np.full(queries.num_rows, model.unknown_code)
    counts = np.zeros(queries.num_rows, np.int64)
    if trie:
        word_ids = trie.word_ids(ngrams.hashes)
        codes, counts = trie.look_up(
            [word_ids[column] for column in ngrams.columns], model.unknown_code
        )
    run_starts = np.flatnonzero(
        flag_run_starts(*(queries[name].to_numpy() for name in _TEXT_KEY))
    )
    terms = ngrams.ends(), counts >= 0, counts > 0, codes, np.log10(counts + 1)
    sums = {
        name: np.add.reduceat(term, run_starts)
        for name, term in zip(_SUM_COLUMN_TYPES, terms, strict=True)
    }
    return pa.table({name: queries[name].take(run_starts) for name in _TEXT_KEY} | sums)


def _merge_partial_sums(_: int, tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    for table in coalesce_tables(tables, _QUERY_BATCH_SIZE):
        sums = table.group_by(_TEXT_KEY, use_threads=False).aggregate(
            [(name, "sum") for name in _SUM_COLUMN_TYPES]
        )
        yield from sums.rename_columns([*_TEXT_KEY, *_SUM_COLUMN_TYPES]).to_batches()


def _compute_text_sums(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Aggregate the `_SUM_COLUMN_TYPES` columns over the tokens of each text."""
    router = ShardRouter(model.placement.shards)

    def build_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            ngrams, text_indices = Ngrams.of_texts(batch["text"], model.order)
            key_columns = {
                name: batch[name].to_numpy()[text_indices] for name in _TEXT_KEY
            }
            yield router.pack(model.placement.addressed(ngrams, **key_columns))

    def score_shard(shard: int, tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        trie = (
            None
            if shard in model.empty_shards
            else NgramTrie.open(model.shard_uri(shard), model.order)
        )
        results = (
            _score_queries(model, trie, queries)
            for queries in coalesce_tables(tables, _QUERY_BATCH_SIZE)
        )
        for sums in coalesce_tables(results, _QUERY_BATCH_SIZE):
            target_shards = (
                sums["label"].to_numpy() ^ sums["checksum"].to_numpy()
            ) % router.shards
            yield router.pack(sums.append_column("shard", pa.array(target_shards)))

    score_blocks = router.deliver(
        texts.drop("id").mapInArrow(build_queries, BLOCK_SCHEMA),
        score_shard,
        BLOCK_SCHEMA,
        divisible=True,
    )
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (
            dict.fromkeys(_TEXT_KEY, "bigint") | _SUM_COLUMN_TYPES
        ).items()
    )
    partial_sums = router.deliver(
        score_blocks, _merge_partial_sums, schema, divisible=True
    )
    # Duplicate rows are summed under one key. Each has one end token, so divide by that count to get per-row values.
    agg_exprs = [
        (F.sum(name) / F.sum("copies")).alias(name)
        for name in _SUM_COLUMN_TYPES
        if name != "copies"
    ]
    return partial_sums.groupBy(*_TEXT_KEY).agg(*agg_exprs)


def score(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_tokens`, `n_known` (tokens seen in training), `unigram_score` and `score`.

    `score` is the log10 probability of the whole text, accurate to half a `QUANTUM` per token. `unigram_score` is a
    baseline from a unigram model with add-one smoothing. A null or empty text is scored as just the end token. Ids
    may be null or duplicated, and duplicate rows each get the same result.
    """
    text = coalesce(named(text_col).cast("string"), lit(""))
    text_id = coalesce(named(id_col).cast("bigint"), xxhash64(text))
    texts = docs.select(named(id_col), text_id, crc32(text), text).toDF(
        "id", *_TEXT_KEY, "text"
    )
    waves = (
        texts.filter(pmod(xxhash64("label"), lit(WAVES)) == wave)
        for wave in range(WAVES)
    )
    sums = reduce(
        DataFrame.union,
        (materialize(_compute_text_sums(wave, model)) for wave in waves),
    )
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    return skew_join(materialize(texts.drop("text")), sums, _TEXT_KEY).select(
        col("id").alias(id_col),
        col("n_tokens").cast("bigint"),
        col("n_known").cast("bigint"),
        (col("log_counts") - col("n_tokens") * log_total).alias("unigram_score"),
        (col("code") * QUANTUM - model.start_cost).alias("score"),
    )
