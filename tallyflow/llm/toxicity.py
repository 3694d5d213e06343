"""Toxicity scoring using weak supervision (Ratner et al., 2017).

1. Voters (labelling functions) vote on every text: general lexicons and patterns, plus lexicons mined from labelled
   examples.
2. A label model learns the voters' accuracies and correlations from the frequency of each vote combination.
3. A logistic regression is fitted to the label model's posteriors. The words most associated with those posteriors are
   added as features, so it can learn signals that no voter covers.

Only vote combination counts and bounded samples are shuffled. A score depends only on the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from tallyflow.functions.chance import is_sampled
from tallyflow.llm.batches import (
    lengths_to_indices,
    flag_run_starts,
    with_computed_columns,
)
from tallyflow.llm.frames import Corpus, named, to_valid_utf8, materialize
from tallyflow.llm.label_model import LabelModel
from tallyflow.llm.lexicon_mining import mine_lexicons, mine_cue_words
from tallyflow.llm.ngrams import Ngrams
from tallyflow.llm.voters import (
    GENERAL_VOTERS,
    STRONG,
    Lexicon,
    Voter,
    count_hits,
    tokenize_words,
    hits_to_votes,
)

# Maximum number of labelled rows used to mine lexicons. The classifier is trained on those rows plus a corpus sample
# of roughly this size.
SAMPLE_ROWS = 20_000

THRESHOLD = 0.5

# With three possible votes per voter, this caps the combinations that the label model holds in memory at 1.6 million.
MAX_VOTERS = 13

# Maximum number of words used as individual classifier features.
CUE_WORDS = 256

_SATURATION_DENSITY = 0.02
_SATURATION_HITS = 4
_CUE_VALUE = 0.5
_L2_PENALTY = 0.3
_NEWTON_STEPS = 25


def _features(
    voters: Sequence[Voter], cues: Sequence[bytes], texts: pa.Array
) -> np.ndarray:
    """Build the feature matrix, with one row per text.

    The columns are an intercept, three hit metrics (for each voter, all lexicons combined and all cues combined), and
    a presence indicator for each cue.
    """
    words = tokenize_words(texts)
    hits = count_hits(voters, texts, words)
    lengths = np.maximum(words.counts, 1)[:, None]
    lexicon_hits = hits[:, [isinstance(voter, Lexicon) for voter in voters]].sum(1)
    hits = np.column_stack(
        [hits, lexicon_hits, Lexicon("cues", cues).hits(texts, words)]
    )
    metrics = [
        hits_to_votes(hits, lengths) == STRONG,
        hits / _SATURATION_HITS,
        hits / lengths / _SATURATION_DENSITY,
    ]
    cue_idx = (
        pc.index_in(words.vocabulary, pa.array(cues, pa.large_binary()))
        .fill_null(-1)
        .to_numpy()[words.ids]
    )
    cue_features = np.zeros((len(texts), len(cues)), np.float32)
    cue_features[
        lengths_to_indices(words.counts)[0][cue_idx >= 0], cue_idx[cue_idx >= 0]
    ] = _CUE_VALUE
    return np.minimum(
        np.hstack([np.ones_like(lengths), *metrics, cue_features], dtype=np.float32), 1
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularized weights to soft targets in [0, 1] using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights.astype(np.float32))
        scaled = features * np.sqrt(probs * (1 - probs))[:, None]
        gradient = (probs - targets).astype(
            np.float32
        ) @ features + _L2_PENALTY * weights
        step = np.linalg.solve(
            scaled.T @ scaled + _L2_PENALTY * np.eye(len(weights)), gradient
        )
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the voters, their fitted label model, and the linear classifier's cue words and weights."""

    voters: Sequence[Voter]
    label_model: LabelModel
    cues: Sequence[bytes]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        # Unlike a matrix product, a row-wise sum rounds the same way regardless of a text's position in the batch.
        return _sigmoid(
            (_features(self.voters, self.cues, texts) * self.weights).sum(1)
        )


def _sample_labelled_examples(
    texts_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Sample (text, label) for at most `limit` labelled IDs. MinHash drops near-duplicates so they don't dominate."""
    id_labels_df = materialize(
        labels_df.dropna().groupBy("id").agg(F.max("label").alias("label"))
    )
    sample_df = id_labels_df.filter(
        is_sampled(min(limit / max(id_labels_df.count(), 1), 1), 0, "id")
    )
    labelled_df = texts_df.join(
        broadcast(sample_df.orderBy(xxhash64("id")).limit(limit)), "id"
    )

    def compute_minhash(texts: pa.Array) -> list:
        shingles, text_idx = Ngrams.of_texts(texts, 5)
        *_, keys = shingles.ending_keys()
        return [np.minimum.reduceat(keys, np.flatnonzero(flag_run_starts(text_idx)))]

    minhash_df = with_computed_columns(
        labelled_df, ["text"], lambda: compute_minhash, "sketch bigint"
    )
    return materialize(
        minhash_df.groupBy("sketch", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )


def _apply_voters(voters: Sequence[Voter], texts: pa.Array) -> np.ndarray:
    words = tokenize_words(texts)
    return hits_to_votes(count_hits(voters, texts, words), words.counts[:, None])


def _fit_label_model(df: DataFrame, voters: Sequence[Voter]) -> tuple[LabelModel, int]:
    """Fit the label model to the votes on all (text, label) rows, and return it with the unlabelled row count."""
    radix_powers = (STRONG + 1) ** np.arange(len(voters))

    def encode_votes(texts: pa.Array) -> list:
        return [_apply_voters(voters, texts) @ radix_powers]

    votes_df = with_computed_columns(
        df, ["text"], lambda: encode_votes, "ballot bigint", keep=["label"]
    )
    codes, labels, counts = (
        column.to_numpy()
        for column in votes_df.groupBy("ballot", "label").count().toArrow().columns
    )
    model = LabelModel.fit(
        codes[:, None] // radix_powers % (STRONG + 1), counts, labels.astype(float)
    )
    return model, int(counts[np.isnan(labels)].sum())


def _fit_classifier(
    df: DataFrame, voters: Sequence[Voter], label_model: LabelModel
) -> ToxicityModel:
    """Fit the classifier on a bounded (text, label) sample. The target is the label if present, else the posterior."""

    def compute_posteriors(texts: pa.Array) -> list:
        return [label_model.posterior(_apply_voters(voters, texts))]

    posteriors_df = with_computed_columns(
        df, ["text"], lambda: compute_posteriors, "posterior double"
    )
    train_df = materialize(
        posteriors_df.select("text", coalesce("label", "posterior").alias("target"))
    )
    cues = mine_cue_words(
        train_df.select("text", F.round("target").cast("int").alias("label")), CUE_WORDS
    )

    def featurize(texts: pa.Array) -> list:
        return [list(_features(voters, cues, texts))]

    table = with_computed_columns(
        train_df, ["text"], lambda: featurize, "features array<float>", keep=["target"]
    ).toArrow()
    # Add an empty text as a non-toxic example so that the training set is never empty.
    empty_row = _features(voters, cues, pa.array([""]))
    features = np.vstack(
        [
            empty_row,
            pc.list_flatten(table["features"]).to_numpy().reshape(-1, empty_row.size),
        ]
    )
    weights = _fit_logistic_regression(
        features, np.append(0, table["target"].to_numpy())
    )
    return ToxicityModel(voters, label_model, cues, weights)


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    voters: Sequence[Voter] = GENERAL_VOTERS,
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on all of `docs_df`, given `labels_df` (ID, 0 or 1) for a subset of them. See `SAMPLE_ROWS`.

    Labels that are null, have a null ID or match no document are ignored. An ID with conflicting labels is treated as
    toxic. Without labels, training relies only on `voters`. Empty input yields a model that scores all texts below 0.5.
    """
    if len(voters) + 2 > MAX_VOTERS:
        raise ValueError(
            f"beside the two mined lexicons there is room for {MAX_VOTERS - 2} voters"
        )
    join_key = named(id_col).cast("bigint").alias("id")
    texts_df = docs_df.select(join_key, to_valid_utf8(named(text_col)).alias("text"))
    label = named(label_col).cast("boolean").cast("int").alias("label")
    examples_df = _sample_labelled_examples(
        texts_df, labels_df.select(join_key, label), sample_rows
    )
    voters = [*voters, *mine_lexicons(examples_df, voters)]
    unlabelled_df = texts_df.select("text", lit(None).cast("int").alias("label"))
    label_model, num_docs = _fit_label_model(unlabelled_df.union(examples_df), voters)
    sample_df = unlabelled_df.filter(
        is_sampled(min(sample_rows / max(num_docs, 1), 1), 0, "text")
    ).distinct()
    return _fit_classifier(sample_df.union(examples_df), voters, label_model)


def score(
    docs_df: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the columns in `keep` (all by default) plus `score`, the probability that the text is toxic.

    Null text is scored as an empty string. Rows are scored independently, so IDs may be null or duplicated.
    """

    def score_batch(texts: pa.Array) -> list:
        return [model.scores(texts)]

    return with_computed_columns(
        docs_df,
        [to_valid_utf8(named(text_col))],
        lambda: score_batch,
        "score double",
        keep,
    )


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with their original columns and values."""
    corpus = Corpus(docs_df, id_col, text=text_col)
    return corpus.restore(score(corpus.rows, model).filter(col("score") < threshold))
