"""Text tokenization and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    lit,
    rtrim,
    sha2,
    split,
    when,
)

# Output formats for relayed messages and running word counts.
RELAY_TEMPLATE = "I'm %s !"
COUNT_SEPARATOR = " -> "


def words(text: Column) -> Column:
    """Split text into an array of words.

    U+0020 is the only delimiter. Empty tokens are kept unless they are trailing. An empty string
    yields one empty token, while null or a string of only spaces yields an empty array.
    """
    trimmed = rtrim(text)
    return when((trimmed != "") | (text == ""), split(trimmed, " ")).otherwise(array())


def upper_case(text: Column) -> Column:
    """Convert text to uppercase using locale-independent full Unicode case mapping."""
    # `format_string` uses a fixed locale. `upper` uses the JVM locale and takes seconds to initialize per executor.
    return when(text.isNotNull(), format_string("%S", text))


def fill_template(template: str, text: Column) -> Column:
    """Substitute `text` for the single `%s` placeholder in `template`. Return null if `text` is null."""
    if template.count("%s") != 1:
        raise ValueError(f"a template needs exactly one %s: {template!r}")
    prefix, suffix = template.split("%s")
    return concat(lit(prefix), text, lit(suffix))


def format_count_line(word: Column, count: Column) -> Column:
    """Format a word and its count as a log line, such as `moon -> 3`."""
    return concat(word, lit(COUNT_SEPARATOR), count.cast("string"))


def has_text(text: Column) -> Column:
    """Return true if the text is neither null nor empty. The result is never null, so it is safe to negate."""
    return text.isNotNull() & (text != "")


def folder_name(name: Column) -> Column:
    """Return a portable directory name: `name` itself if it is safe, otherwise `~` plus its SHA-256 digest.

    Safe names must be short and lowercase, which avoids collisions on case-insensitive file systems.
    """
    is_safe = name.rlike(r"\A[a-z0-9][a-z0-9._-]{0,99}\z")
    return when(is_safe, name).otherwise(concat(lit("~"), sha2(name, 256)))
