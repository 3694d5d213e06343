"""Information-theoretic sanitisation (Sánchez and Batet, 2016), using only DataFrame operations.

Masking an address is not enough if a nearby name discloses it. Each piece of PII is a protected entity c with
information content IC(c) = -log p(c), where p(c) is the fraction of corpus words in its context windows. A term t
discloses the pointwise mutual information PMI(c; t) = log(p(c | t) / p(c)). A term that exceeds the disclosure
threshold for any entity is generalised to its prefix, or removed if the prefix also exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    left,
    length,
    lit,
    log,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyflow.functions.binding import bind
from tallyflow.functions.text import upper_case
from tallyflow.llm.frames import KEY, Corpus, to_valid_utf8, materialize
from tallyflow.llm.personal_data import PII_ENTITY_TYPES, EntityType
from tallyflow.operators.joins import skew_join
from tallyflow.session import shuffle_partitions

MAX_DISCLOSURE = 0.9
CONTEXT_WORDS = 5
MIN_TEXTS = 1

TERM = EntityType("term", r"[\p{L}\p{M}\p{N}]++")

_GENERALISED_PREFIX_LENGTH = 3
_MENTION_SORT_KEYS = ("start", "kind")
_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, replacement: string>>"
)


def _terms(text: Column) -> Column:
    return TERM.matches(upper_case(to_valid_utf8(text)))


def _generalise_term(term: Column) -> Column:
    """Return the term's prefix followed by `*`, or null if the term is no longer than the prefix."""
    return when(
        length(term) > _GENERALISED_PREFIX_LENGTH,
        concat(left(term, lit(_GENERALISED_PREFIX_LENGTH)), lit("*")),
    )


def _explode_term_forms(term: Column) -> Column:
    return explode(array_compact(array(term, _generalise_term(term))))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Drop duplicate rows, checking the keys first to avoid shuffling the texts when there are no duplicates."""
    duplicate_keys = texts.groupBy(*KEY).count().filter(col("count") > 1)
    return texts if duplicate_keys.isEmpty() else texts.distinct()


def _extract_mentions(texts: DataFrame, kinds: Sequence[EntityType]) -> DataFrame:
    """Extract entities and the terms outside them, with `start` and `end` offsets in code points.

    The result is partitioned by `KEY` and sorted by `_MENTION_SORT_KEYS`, so a window with the same partitioning and
    ordering needs no further shuffle or sort.
    """
    partitioned = _deduplicate_texts(texts).repartition(
        shuffle_partitions(texts.sparkSession), *KEY
    )
    matches = bind(
        to_valid_utf8(col("text")),
        lambda text: concat(*(kind.steps(text) for kind in [*kinds, TERM])),
    )
    offset_window = (
        Window.partitionBy(*KEY, "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = (
        partitioned.withColumn("text_hash", xxhash64("text"))
        .select(*KEY, "text_hash", inline(matches))
        .withColumn("end", F.sum("advance").over(offset_window))
        .filter("is_valid")
        .withColumns(
            {"start": col("end") - length("value"), "is_term": col("kind") == TERM.name}
        )
        .sortWithinPartitions(*KEY, *_MENTION_SORT_KEYS)
    )
    overlap_window = (
        Window.partitionBy(*KEY)
        .orderBy("start")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    max_entity_end = F.max(when(~col("is_term"), col("end")).otherwise(0)).over(
        overlap_window
    )
    mentions = spans.withColumn("is_outside", col("end") > max_entity_end).filter(
        "is_outside OR NOT is_term"
    )
    return mentions.select(
        *KEY, "text_hash", "kind", "is_term", "value", "start", "end"
    )


def _with_context(mentions: DataFrame, context_words: int) -> DataFrame:
    """Add an `around` column containing the terms in each entity's context window."""
    window = Window.partitionBy(*KEY).orderBy(*_MENTION_SORT_KEYS)
    terms = mentions.withColumn("term", when(col("is_term"), struct("value", "start")))
    context = array(
        *(
            F.lag("term", lag).over(window)
            for lag in range(-context_words, context_words + 1)
            if lag
        )
    )
    return terms.withColumn("around", when(~col("is_term"), context)).drop("term")


def _extract_cooccurrences(mentions: DataFrame) -> DataFrame:
    """Return one (entity, term, text_hash) row per occurrence of a term in an entity's context window."""
    entities = mentions.filter("NOT is_term")
    entity = xxhash64("kind", upper_case(col("value"))).alias("entity")
    pairs = entities.select(*KEY, "text_hash", entity, "around").withColumn(
        "near", explode(array_compact("around"))
    )
    return (
        pairs.drop("around")
        .distinct()
        .select("entity", upper_case(col("near.value")).alias("term"), "text_hash")
    )


def _count_terms(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return (term, general, count) for all words. Terms not in `candidates` are set to null and grouped by prefix."""
    term_counts = (
        texts.select(explode(_terms(col("text"))).alias("term")).groupBy("term").count()
    )
    candidate_flags = (
        candidates.select("term").distinct().withColumn("is_wanted", lit(True))
    )
    # The counts are already partitioned by term, so the vocabulary is reduced before the next shuffle.
    flagged_counts = term_counts.join(
        candidate_flags.hint("shuffle_hash"), "term", "left"
    )
    keys = when(col("is_wanted"), col("term")).alias("term"), _generalise_term(
        col("term")
    ).alias("general")
    return flagged_counts.groupBy(*keys).agg(F.sum("count").alias("count"))


def _find_disclosive_terms(
    texts: DataFrame, cooccurrences: DataFrame, max_disclosure: float, min_texts: int
) -> DataFrame:
    """Return the terms and generalisations whose PMI with any entity exceeds `max_disclosure` times its IC."""
    term_counts = materialize(_count_terms(texts, cooccurrences))
    total_words = term_counts.agg(F.sum("count")).first()[0] or 1
    form = explode(array_compact(array("term", "general")))
    form_counts = (
        term_counts.withColumn("form", form)
        .groupBy("form")
        .agg(F.sum("count").alias("n_t"))
    )
    context_counts = cooccurrences.groupBy("entity").agg(count("*").alias("n_c"))
    pair_counts = (
        cooccurrences.withColumn("form", _explode_term_forms(col("term")))
        .groupBy("entity", "form")
        .agg(count("*").alias("n_ct"), count_distinct("text_hash").alias("texts"))
        .filter(col("texts") >= min_texts)
    )
    # Salting would require another pass over the forms. Materializing both sides and the result lets AQE split the
    # skewed partitions instead.
    counts = materialize(
        skew_join(materialize(pair_counts), context_counts, ["entity"])
    ).join(materialize(form_counts), "form")
    information_content = -log(col("n_c") / total_words)
    pmi = log(col("n_ct") / col("n_t")) + information_content
    return materialize(
        counts.filter(pmi > max_disclosure * information_content).select("form")
    ).distinct()


def _find_texts_with_terms(texts: DataFrame, disclosive_terms: DataFrame) -> DataFrame:
    """Return (`KEY`, holds_term) for texts with a disclosive term. Much cheaper than computing every word's offsets."""
    words = texts.select(
        *KEY, explode(array_distinct(_terms(col("text")))).alias("form")
    )
    return (
        skew_join(words, disclosive_terms, ["form"])
        .select(*KEY, lit(True).alias("holds_term"))
        .distinct()
    )


def _build_redaction_spans(
    mentions: DataFrame, disclosive_terms: DataFrame
) -> DataFrame:
    """Return (`KEY`, spans, edits). Edits are the spans that end after all earlier spans, so their ends increase."""
    flags = disclosive_terms.select(
        col("form").alias("general"), lit(True).alias("still_reveals")
    )
    lookup = skew_join(
        disclosive_terms.withColumn("general", _generalise_term(col("form"))),
        flags,
        ["general"],
        "left",
    )
    words = mentions.filter("is_term").withColumn("form", upper_case(col("value")))
    terms = skew_join(words, materialize(lookup), ["form"])
    replacement = coalesce(
        when(isnull("still_reveals"), _generalise_term(col("value"))), lit("")
    )
    entities = mentions.filter("NOT is_term").withColumn(
        "replacement", format_string("[%S]", "kind")
    )
    spans = entities.unionByName(
        terms.withColumn("replacement", replacement).select(entities.columns)
    )
    window = (
        Window.partitionBy(*KEY)
        .orderBy("start", desc("end"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("start", "end", "kind", "replacement")
    edits = spans.withColumn(
        "edit", when(col("end") > coalesce(F.max("end").over(window), lit(0)), span)
    )
    aggregations = {"spans": collect_list(span), "edits": collect_list("edit")}
    return edits.groupBy(*KEY).agg(
        *(sort_array(values).alias(name) for name, values in aggregations.items())
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply `edits` to `text`, using a character array because each UTF-8 substring would rescan from the start."""

    def rewrite(chars: Column) -> Column:
        def gap_before(index: Column, end: Column) -> Column:
            start = coalesce(get(edits, index - 1)["end"], lit(0))
            return array_join(
                F.slice(chars, start + 1, greatest(end - start, lit(0))), ""
            )

        parts = transform(
            edits,
            lambda edit, index: concat(
                gap_before(index, edit["start"]), edit["replacement"]
            ),
        )
        return concat(array_join(parts, ""), gap_before(size(edits), size(chars)))

    return bind(split(text, ""), rewrite)


def sanitise(
    docs: DataFrame,
    kinds: Sequence[EntityType] = PII_ENTITY_TYPES,
    max_disclosure: float = MAX_DISCLOSURE,
    context_words: int = CONTEXT_WORDS,
    min_texts: int = MIN_TEXTS,
    everywhere: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every row with entities of the given `kinds` masked and disclosive terms generalised or removed.

    A term co-occurs with an entity if it is within `context_words` words of it. Most PII occurs only once, so every
    such pair is scored by default; raise `min_texts` to require a pair to appear in several distinct texts. Terms are
    compared case-insensitively and counted over the whole corpus. They are redacted in all documents or, if
    `everywhere` is false, only in documents that contain an entity.

    Adds `spans`: (start, end, kind, replacement) sorted by start, with end-exclusive offsets in code points of the
    input. Spans of different kinds may overlap. Null and empty texts have no spans and are unchanged. Ids may be null
    or duplicated, and duplicate rows get the same result.
    """
    corpus = Corpus(docs, id_col, text=text_col)
    text = to_valid_utf8(col("text"))
    has_pii = bind(
        text,
        lambda value: reduce(
            or_, (kind.occurs_in(value) for kind in kinds), lit(False)
        ),
    )
    pii_docs = corpus.with_rows(materialize(corpus.rows.filter(has_pii)))
    mentions_with_context = materialize(
        _with_context(_extract_mentions(pii_docs.texts(), kinds), context_words)
    )
    mentions = mentions_with_context.drop("around")
    cooccurrences = materialize(_extract_cooccurrences(mentions_with_context))
    disclosive_terms = materialize(
        _find_disclosive_terms(corpus.rows, cooccurrences, max_disclosure, min_texts)
    )
    affected = pii_docs
    unaffected = corpus.rows.filter(~has_pii)
    if everywhere:
        non_pii_docs = corpus.with_rows(unaffected)
        matched_keys = materialize(
            _find_texts_with_terms(non_pii_docs.texts(), disclosive_terms)
        )
        matched_docs = corpus.with_rows(
            materialize(
                corpus.joined(matched_keys).filter("holds_term").drop("holds_term")
            )
        )
        mentions = mentions.unionByName(
            materialize(_extract_mentions(matched_docs.texts(), kinds=()))
        )
        affected = corpus.with_rows(pii_docs.rows.unionByName(matched_docs.rows))
        unaffected = (
            non_pii_docs.joined(matched_keys)
            .filter(isnull("holds_term"))
            .drop("holds_term")
        )
    rewritten = when(
        col("edits").isNotNull(), _apply_edits(text, col("edits"))
    ).otherwise(col("text"))
    redacted = (
        affected.joined(materialize(_build_redaction_spans(mentions, disclosive_terms)))
        .withColumn("text", rewritten)
        .drop("edits")
    )
    rows = redacted.unionByName(unaffected, allowMissingColumns=True)
    return corpus.restore(rows, spans=coalesce("spans", array().cast(_SPANS_TYPE)))
