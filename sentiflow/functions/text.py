"""Whitespace and blank-text predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: str | Column) -> Column:
    """True for an empty string or one made only of ASCII whitespace; null for null."""
    return _col(text).rlike(f"^{WHITESPACE_CLASS}*\\z")


# The same six characters, as a trim set.
WHITESPACE_CHARS = " \t\n\r\f\x0b"


def strip_whitespace(text: str | Column) -> Column:
    """Remove ASCII whitespace from both ends (``trim`` alone removes only spaces)."""
    return F.btrim(_col(text), F.lit(WHITESPACE_CHARS))
