"""Strict parsing of comma-separated payloads.

An integer field is valid only when it is an optional ``+`` or ``-`` followed
by ASCII digits, with nothing else (no blanks, dot or line break), and lies in
the 32-bit signed range.  Spark's own casts are more lenient (they trim
blanks), so every parse is guarded by a pattern first.  Arithmetic on parsed
values is done in 64 bits so products and sums never wrap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, anchored at the very start and end.
INT_TEXT = r"\A[+-]?[0-9]+\z"
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int_valid(text: Column) -> Column:
    """True when ``text`` is a strict 32-bit integer, false otherwise (never null)."""
    wide = text.try_cast("long")
    return F.coalesce(text.rlike(INT_TEXT) & wide.between(INT32_MIN, INT32_MAX), F.lit(False))


def strict_int(c: str | Column) -> Column:
    """The value of a strict 32-bit integer text as INT, else null."""
    text = _col(c)
    return F.when(strict_int_valid(text), text.try_cast("long").cast("int"))


def comma_field(c: str | Column, index: int) -> Column:
    """The ``index``-th comma-separated field (0-based), untrimmed; null if absent."""
    return F.get(F.split(_col(c), ",", -1), index)


def trailing_empty_dropped(c: str | Column) -> Column:
    """Comma items of a text with the empty items at its end removed.

    ``"1,2,,"`` gives ``["1", "2"]``, ``","`` gives ``[]``; empty items
    elsewhere stay, so ``"1,,2"`` still holds an empty item.
    """
    stripped = F.regexp_replace(_col(c), ",+\\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(stripped, ",", -1))


def strict_int_list_sum(c: str | Column) -> tuple[Column, Column]:
    """(ok, sum) for a comma list of strict integers, trailing empty items ignored.

    ``ok`` is false for a null or empty text or any bad item; ``sum`` is the
    64-bit total when ``ok`` and null otherwise.
    """
    text = _col(c)
    items = trailing_empty_dropped(text)
    all_valid = F.forall(items, lambda x: strict_int_valid(x))
    ok = F.coalesce(text.isNotNull() & (text != F.lit("")) & all_valid, F.lit(False))
    total = F.aggregate(items, F.lit(0).cast("long"), lambda acc, x: acc + x.try_cast("long"))
    return ok, F.when(ok, total)
