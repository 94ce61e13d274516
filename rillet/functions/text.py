"""Text column functions.  All are built-in Spark expressions, no Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace set that separates words: space, tab, LF, VT, FF and CR.
WHITESPACE_RUN = "[ \\t\\n\\u000B\\f\\r]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_full(c: str | Column) -> Column:
    """Upper case with full Unicode mapping ("ß" becomes "SS"); null stays null."""
    return F.upper(_col(c))


def remove_spaces(c: str | Column) -> Column:
    """Remove every U+0020; tabs, line breaks and no-break spaces stay."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def affix(c: str | Column, prefix: str = "", suffix: str = "") -> Column:
    """``prefix + text(value) + suffix``; a null value gives null."""
    return F.concat(F.lit(prefix), _col(c).cast("string"), F.lit(suffix))


def codepoint_length(c: str | Column) -> Column:
    """Length in Unicode code points: an emoji counts 1, a combining accent 1 more."""
    return F.char_length(_col(c))


def contains_literal(c: str | Column, needle: str) -> Column:
    """Case-sensitive substring test with no normalisation."""
    return _col(c).contains(F.lit(needle))


def split_whitespace(c: str | Column) -> Column:
    """Pieces between maximal whitespace runs; empty pieces at the edges are kept.

    ``" a  b "`` gives ``["", "a", "b", ""]`` and ``""`` gives ``[""]``.
    """
    return F.split(_col(c), WHITESPACE_RUN, -1)


def split_spaces(c: str | Column) -> Column:
    """Pieces between single U+0020 characters, with empty pieces dropped.

    Tabs and line breaks stay inside the pieces.
    """
    return F.array_remove(F.split(_col(c), " ", -1), "")
