"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

# Matches hex-encoded bytes: the longest valid prefix of a UTF-8 sequence at each position, or else a single byte.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_SEQUENCE_PATTERN = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}"
    f"|(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE})(?:{_UTF8_CONTINUATION_BYTE})?"
    f"|(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_BYTE})(?:{_UTF8_CONTINUATION_BYTE}){{0,2}}"
    "|.."
)


def split_words_sql(table: str, text_col: str) -> str:
    """Build a subquery with one row per word, containing the table's columns, `position` and `word`."""
    return f"""(
    SELECT * EXCLUDE (pieces), (generate_subscripts(pieces, 1) - 1)::INT AS position, unnest(pieces) AS word
    FROM (SELECT *, string_split(regexp_replace({text_col}, ' +$', ''), ' ') AS pieces FROM {table}
          WHERE NOT regexp_full_match({text_col}, ' +')))"""


def decode_utf8_sql(expr: str) -> str:
    """Build an expression that decodes UTF-8, replacing each invalid byte or truncated sequence with U+FFFD."""
    return f"""coalesce(try(decode({expr})), decode(unhex(array_to_string(list_transform(
    regexp_extract_all(hex({expr}), '{_UTF8_SEQUENCE_PATTERN}'),
    lambda piece: CASE WHEN try(decode(unhex(piece))) IS NULL THEN 'EFBFBD' ELSE piece END), ''))))"""


def decode_long_sql(expr: str) -> str:
    """Build an expression that decodes eight big-endian bytes as a BIGINT, or null for any other length."""
    return f"CASE WHEN octet_length({expr}) = 8 THEN {expr}::BIT::BIGINT END"


def long_to_hex_sql(expr: str) -> str:
    return f"lpad(hex({expr}::BIGINT), 16, '0')"


def final_attempts_sql(table: str, batch_col: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY attempt = max(attempt) OVER (PARTITION BY {batch_col}))"


SENTENCE_WORDS = split_words_sql("sentences", "sentence")
REQUEST_WORDS = split_words_sql("word_requests", "args")
WORD_COUNTS = f"(SELECT word, count(*) AS count FROM {SENTENCE_WORDS} GROUP BY word)"
MESSAGES = "(SELECT DISTINCT * FROM topic_log)"
CURRENT_CELLS = """(
    SELECT * FROM wide_cells QUALIFY cell_version = max(cell_version) OVER (PARTITION BY row_key, family, qualifier))"""
