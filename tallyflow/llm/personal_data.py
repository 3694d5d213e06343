"""Column expressions for detecting PII: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exists,
    forall,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from tallyflow.functions.binding import bind


@dataclass(frozen=True)
class EntityType:
    """An entity type, detected as the leftmost non-overlapping matches of a Java regex `pattern` that pass `is_valid`.

    `clue` is a cheap prefilter regex that every valid match must contain. Texts that do not match it are skipped.
    """

    name: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = lambda match: lit(True)

    def matches(self, text: Column) -> Column:
        return regexp_extract_all(text, lit(self.pattern), 0)

    def occurs_in(self, text: Column) -> Column:
        return when(
            text.rlike(self.clue), exists(self.matches(text), self.is_valid)
        ).otherwise(False)

    def steps(self, text: Column) -> Column:
        """Return an array with one struct per match, including invalid matches.

        `value` is the matched text, `number` is its index, and `advance` is the distance from the end of the previous
        match to the end of this one.
        """

        def build_match_struct(gaps: Column, match: Column, index: Column) -> Column:
            return struct(
                lit(self.name).alias("kind"),
                match.alias("value"),
                index.alias("number"),
                (length(get(gaps, index)) + length(match)).alias("advance"),
                self.is_valid(match).alias("is_valid"),
            )

        return bind(
            split(text, self.pattern),
            lambda gaps: transform(
                self.matches(text),
                lambda match, index: build_match_struct(gaps, match, index),
            ),
        )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    """Check that the match has 16 to 19 digits and a valid Luhn checksum."""
    reversed_digits = reverse(split(_extract_digits(match), "")).cast("array<int>")
    weighted = transform(reversed_digits, lambda digit, index: digit * (1 + index % 2))
    checksum = aggregate(
        weighted,
        lit(0),
        lambda total, value: total + value - when(value > 9, 9).otherwise(0),
    )
    return when(
        length(_extract_digits(match)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic backtracking and stack
# overflows on long runs of letters or digits.
PII_ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        _is_ipv4_address,
    ),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9][0-9 -]{15}", _is_card_number),
    EntityType("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone_number),
)
