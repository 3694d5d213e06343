"""Mine lexicons of class-predictive words and stems from labelled examples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, log, try_divide, when

from tallyflow.llm.batches import split_batches, lengths_to_indices
from tallyflow.llm.frames import materialize
from tallyflow.llm.voters import (
    STRONG,
    Lexicon,
    Voter,
    count_hits,
    tokenize_words,
    hits_to_votes,
)
from tallyflow.llm.words import Words

STEM_BYTES = range(4, 9)
MIN_PRECISION = 0.7
MAX_ENTRIES = 5_000

_GROUPS = ("clean", "caught", "missed")


def _iter_term_occurrences(
    words: Words, stem_bytes: Sequence[int]
) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Yield (kind, terms, text indices, term indices), with one index pair per distinct term in each text.

    Every word counts. A stem counts only if several distinct words in the text share it often enough for a strong vote.
    """
    vocab_size = max(len(words.vocabulary), 1)
    pairs, hits = np.unique(
        lengths_to_indices(words.counts)[0] * np.int64(vocab_size) + words.ids,
        return_counts=True,
    )
    text_indices, word_ids = np.divmod(pairs, vocab_size)
    yield "total", pa.array([b""]), np.arange(len(words.counts)), np.zeros(
        len(words.counts), np.int64
    )
    yield "word", words.vocabulary, text_indices, word_ids
    for length in stem_bytes:
        stems = pc.binary_slice(words.vocabulary, 0, length).dictionary_encode()
        pairs, pair_ids = np.unique(
            text_indices * vocab_size + stems.indices.to_numpy()[word_ids],
            return_inverse=True,
        )
        is_strong = (
            hits_to_votes(
                np.bincount(pair_ids, hits), words.counts[pairs // vocab_size]
            )
            == STRONG
        )
        yield "stem", stems.dictionary, *np.divmod(
            pairs[is_strong & (np.bincount(pair_ids) > 1)], vocab_size
        )


def _log_likelihood_ratio(
    positives: Column, total_positives: int, total_negatives: int
) -> Column:
    """Return the log-likelihood ratio of a term's positive rate against the base rate, or 0 if it is not higher."""
    if not total_positives or not total_negatives:
        return lit(0.0)
    base_rate = total_positives / (total_positives + total_negatives)
    negatives = col("clean")
    rate = try_divide(positives, positives + negatives)
    llr = positives * log(rate / base_rate) + when(
        negatives > 0, negatives * log((1 - rate) / (1 - base_rate))
    ).otherwise(0)
    return when(rate > base_rate, llr).otherwise(0.0)


def _score_terms(
    examples: DataFrame, lexicons: Sequence[Lexicon], stem_bytes: Sequence[int]
) -> DataFrame:
    """Return (kind, term, evidence) for terms that occur mostly in positive examples.

    The evidence must exceed a significance threshold corrected for the number of terms tested. It is also computed
    using only the positives that `lexicons` miss, which helps detect the vocabulary of rare languages.
    """

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = tokenize_words(batch["text"])
            is_missed = (
                hits_to_votes(
                    count_hits(lexicons, batch["text"], words).sum(1), words.counts
                )
                != STRONG
            )
            group_ids = batch["label"].to_numpy() * (1 + is_missed)
            for kind, terms, text_indices, term_indices in _iter_term_occurrences(
                words, stem_bytes
            ):
                term_ids, inverse = np.unique(term_indices, return_inverse=True)
                counts = [
                    np.bincount(
                        inverse[group_ids[text_indices] == i], minlength=len(term_ids)
                    )
                    for i in range(len(_GROUPS))
                ]
                columns = [
                    pa.repeat(kind, len(term_ids)),
                    terms.take(term_ids).cast(pa.binary()),
                    *counts,
                ]
                yield pa.record_batch(columns, names=["kind", "term", *_GROUPS])

    partial_counts = examples.mapInArrow(
        count_terms,
        "kind string, term binary, clean bigint, caught bigint, missed bigint",
    )
    term_counts = partial_counts.groupBy("kind", "term").agg(
        *(F.sum(name).alias(name) for name in _GROUPS)
    )
    positives = col("caught") + col("missed")
    terms = materialize(term_counts.filter(positives + col("clean") > 1))
    summary = terms.groupBy("kind").agg(count("*"), *map(F.sum, _GROUPS))
    by_kind = {kind: stats for kind, *stats in summary.collect()}
    _, n_clean, n_caught, n_missed = by_kind.get("total", [0] * 4)
    llr = greatest(
        _log_likelihood_ratio(positives, n_caught + n_missed, n_clean),
        _log_likelihood_ratio(col("missed"), n_missed, n_clean),
    )
    n_tests = when(col("kind") == "stem", by_kind.get("stem", [1])[0]).otherwise(
        by_kind.get("word", [1])[0]
    )
    precise_terms = terms.filter(
        positives >= MIN_PRECISION * (positives + col("clean"))
    )
    return precise_terms.select("kind", "term", llr.alias("evidence")).filter(
        col("evidence") > log(n_tests) + 1
    )


def _collect_top_terms(terms: DataFrame, kind: str, limit: int) -> list[bytes]:
    ranked = terms.filter(col("kind") == kind).orderBy(desc("evidence"), "term")
    return [bytes(row.term) for row in ranked.limit(limit).collect()]


def mine_lexicons(
    examples: DataFrame, existing_voters: Sequence[Voter]
) -> list[Lexicon]:
    """Mine a word lexicon and a stem lexicon significantly associated with label 1 in (text, label) examples."""
    lexicons = [voter for voter in existing_voters if isinstance(voter, Lexicon)]
    terms = _score_terms(examples, lexicons, STEM_BYTES)
    return [
        Lexicon("mined words", words=_collect_top_terms(terms, "word", MAX_ENTRIES)),
        Lexicon("mined stems", stems=_collect_top_terms(terms, "stem", MAX_ENTRIES)),
    ]


def mine_cue_words(examples: DataFrame, limit: int) -> list[bytes]:
    """Return up to `limit` words most strongly associated with label 1."""
    return _collect_top_terms(_score_terms(examples, [], []), "word", limit)
