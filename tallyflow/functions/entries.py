"""Parse and format state entries in a key-value store: `count`, `[txid,count]` or `[txid,count,previous]`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, split_part, struct, when

PLAIN = "plain"
TRANSACTIONAL = "transactional"
OPAQUE = "opaque"
MALFORMED = "malformed"

# Limit numbers to 18 digits so they always fit in a bigint.
_NUMBER = "[0-9]{1,18}"
_ENTRY_PATTERNS = {
    PLAIN: rf"\A{_NUMBER}\z",
    TRANSACTIONAL: rf"\A\[{_NUMBER},{_NUMBER}\]\z",
    OPAQUE: rf"\A\[{_NUMBER},{_NUMBER},{_NUMBER}\]\z",
}


def _parse_entry_field(entry: Column, position: int) -> Column:
    return split_part(btrim(entry, lit("[]")), lit(","), lit(position)).try_cast(
        "bigint"
    )


def parse_entry(entry: Column) -> Column:
    """Parse an entry of any format into a struct (state_kind, txid, count, previous). Missing fields are null."""
    is_plain, is_transactional, is_opaque = (
        entry.rlike(_ENTRY_PATTERNS[kind]) for kind in (PLAIN, TRANSACTIONAL, OPAQUE)
    )
    state_kind = (
        when(is_plain, PLAIN)
        .when(is_transactional, TRANSACTIONAL)
        .when(is_opaque, OPAQUE)
        .otherwise(MALFORMED)
    )
    return struct(
        state_kind.alias("state_kind"),
        when(is_transactional | is_opaque, _parse_entry_field(entry, 1)).alias("txid"),
        when(is_plain, _parse_entry_field(entry, 1))
        .when(is_transactional | is_opaque, _parse_entry_field(entry, 2))
        .alias("count"),
        when(is_opaque, _parse_entry_field(entry, 3)).alias("previous"),
    )


def parse_transactional(entry: Column) -> Column:
    """Parse a `[txid,count]` entry into a struct (txid, count). Return null for any other format."""
    parsed = struct(
        _parse_entry_field(entry, 1).alias("txid"),
        _parse_entry_field(entry, 2).alias("count"),
    )
    return when(entry.rlike(_ENTRY_PATTERNS[TRANSACTIONAL]), parsed)


def format_entry(txid: Column, count: Column) -> Column:
    """Serialize a batch id and count as a single `[txid,count]` value, so the store writes them atomically."""
    return concat(
        lit("["), txid.cast("string"), lit(","), count.cast("string"), lit("]")
    )
