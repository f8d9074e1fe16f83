"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes. Invalid byte sequences become the replacement character."""
    return make_valid_utf8(text_or_empty(column)).cast("binary")


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def null_safe_key(column: str | Column) -> Column:
    """Build a non-null join key in which null values match only each other."""
    value = col(column) if isinstance(column, str) else column
    return coalesce(concat(lit("="), value.cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside an array function it would be evaluated per element."""
    return transform(array(value), body)[0]


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)
