"""Conversions between stored bytes and typed values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    conv,
    is_valid_utf8,
    lit,
    lpad,
    make_valid_utf8,
    octet_length,
    pmod,
    try_add,
    unhex,
    when,
)

INT64_WIDTH = 8


def decode_utf8(data: Column) -> Column:
    """Decode UTF-8, replacing each invalid byte or truncated sequence with one U+FFFD instead of failing the job."""
    return make_valid_utf8(data.cast("string"))


def is_malformed_utf8(data: Column) -> Column:
    return ~is_valid_utf8(data.cast("string"))


def encode_utf8(value: Column) -> Column:
    """Cast a value to a string and encode it as UTF-8."""
    return value.cast("string").cast("binary")


def encode_int64(number: Column) -> Column:
    """Encode an integer as eight big-endian two's-complement bytes."""
    return unhex(lpad(F.hex(number.cast("bigint")), 2 * INT64_WIDTH, "0"))


def is_int64(data: Column) -> Column:
    return octet_length(data) == INT64_WIDTH


def decode_int64(data: Column) -> Column:
    """Decode the output of `encode_int64`. Return null unless the input is exactly eight bytes."""
    return when(is_int64(data), conv(F.hex(data), 16, -10).cast("bigint"))


def wrapping_add(left: Column, right: Column) -> Column:
    """Add two signed 64-bit integers, wrapping around on overflow."""
    sign_offset = lit(Decimal(2**63))
    modulus = lit(Decimal(2**64))
    wrapped_sum = (
        pmod(left.cast("decimal(20,0)") + right + sign_offset, modulus) - sign_offset
    )
    return coalesce(try_add(left, right), wrapped_sum.cast("bigint"))


def byte_count(data: Column) -> Column:
    """Return the byte length of a binary or string value, or 0 for null."""
    return coalesce(octet_length(data), lit(0)).cast("bigint")
