"""Number parsing for counts that the extracts deliver as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.text import col_of

# An integer written as an optional sign followed by one or more ASCII digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def is_integer_text(c: str | Column) -> Column:
    """True when the text, trimmed of spaces, is an optional sign and digits."""
    return F.trim(col_of(c)).rlike(INTEGER_TEXT)


def cast_int(c: str | Column) -> Column:
    """Parse integer text strictly: the trimmed text must be a sign and digits.

    Anything else (``NA``, empty, decimals, NULL) gives NULL instead of an error,
    whatever the session's ANSI setting.
    """
    trimmed = F.trim(col_of(c))
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))


def cast_count(c: str | Column) -> Column:
    """:func:`cast_int` as BIGINT, for counts that are added up."""
    trimmed = F.trim(col_of(c))
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))


def add_columns(a: str | Column, b: str | Column) -> Column:
    """``a + b``; NULL when either side is NULL."""
    return col_of(a) + col_of(b)
