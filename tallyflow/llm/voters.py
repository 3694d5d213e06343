"""Lexicon and regex voters: noisy labelling functions for toxicity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyflow.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words

# A voter with no hits abstains. Its vote is strong if both the count and density thresholds are met, otherwise weak.
ABSTAIN, WEAK, STRONG = range(3)
STRONG_HITS = 2
STRONG_DENSITY = 0.005


@dataclass(frozen=True)
class Lexicon:
    """A voter that matches words listed in `words` or starting with one of `stems`. Entries are lowercase UTF-8."""

    name: str
    words: Sequence[bytes] = ()
    stems: Sequence[bytes] = ()

    @classmethod
    def of(cls, name: str, entries: str) -> Lexicon:
        """Parse a lexicon from whitespace-separated entries. A trailing `*` marks a stem."""
        terms = entries.lower().encode().split()
        stems = [term[:-1] for term in terms if term.endswith(b"*")]
        return cls(name, [term for term in terms if not term.endswith(b"*")], stems)

    def hits(self, texts: pa.Array, words: Words) -> np.ndarray:
        is_match = pc.is_in(words.vocabulary, pa.array(self.words, pa.large_binary()))
        for length in set(map(len, self.stems)):
            prefixes = pc.binary_slice(words.vocabulary, 0, length)
            is_match = pc.or_(
                is_match, pc.is_in(prefixes, pa.array(self.stems, pa.large_binary()))
            )
        positions = np.flatnonzero(is_match.to_numpy(zero_copy_only=False)[words.ids])
        return np.diff(np.searchsorted(positions, words.bounds))


@dataclass(frozen=True)
class Pattern:
    """A voter that counts matches of an RE2 regular expression. Matching runs in linear time."""

    name: str
    expression: str

    def hits(self, texts: pa.Array, words: Words) -> np.ndarray:
        return pc.count_substring_regex(texts, self.expression).to_numpy()


Voter = Lexicon | Pattern

# Common abusive words and phrases. Corpus- and language-specific terms are mined from labelled examples.
GENERAL_VOTERS = (
    Lexicon.of(
        "name calling",
        "bastard* clown* creep cretin* dumbass* fool fools idiot* imbecile* jerk loser* moron*",
    ),
    Lexicon.of(
        "contempt",
        "brainless disgusting dumb ignorant pathetic repulsive stupid* ugly useless vile worthless",
    ),
    Lexicon.of(
        "dehumanising",
        "filth garbage maggot* parasite* scum* subhuman* swine trash vermin",
    ),
    Lexicon.of(
        "profanity",
        "arschloch asshole* bitch* bullshit connard* fuck* merde mierda puta putain scheiß* shit*",
    ),
    Pattern(
        "threat",
        r"(?i)(i will|i'll|gonna) (beat|destroy|hurt|kill) you|hope you die|kill yourself",
    ),
    Pattern(
        "dismissal",
        r"(?i)drop dead|get lost|go to hell|i hate you|nobody likes you|screw you|shut up",
    ),
    Pattern("masked word", r"[A-Za-z][*#$%]{2,}[A-Za-z]"),
    Pattern("shouting", r"[A-Z]{4,}!"),
)


def tokenize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return split_words(normalized, ASCII_NON_ALPHANUMERIC)


def count_hits(voters: Sequence[Voter], texts: pa.Array, words: Words) -> np.ndarray:
    """Return a matrix of hit counts, with one row per text and one column per voter."""
    return (
        np.array([voter.hits(texts, words) for voter in voters], np.int64)
        .reshape(len(voters), len(texts))
        .T
    )


def hits_to_votes(hits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Convert hit counts to votes, given each text's word count."""
    is_strong = (hits >= STRONG_HITS) & (hits >= STRONG_DENSITY * word_counts)
    return np.select([is_strong, hits > 0], [STRONG, WEAK], ABSTAIN)
