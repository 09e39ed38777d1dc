"""Column expressions over free text and labels.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  Label matching in the analyses is exact: case and spaces
matter unless a function here normalizes them on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space recognised by the normalizing functions: ASCII space, tab,
# line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = " \t\n\x0b\f\r"
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def string_like(c: str | Column, pattern: str) -> Column:
    """SQL ``LIKE`` with ``%`` and ``_`` wildcards; case-sensitive, NULL for NULL."""
    return col_of(c).like(pattern)


def contains_text(c: str | Column, text: str) -> Column:
    """Case-sensitive, untrimmed substring test; NULL input never matches."""
    return col_of(c).contains(text)


def contains_text_ignore_case(c: str | Column, text: str) -> Column:
    """Substring test ignoring letter case."""
    return F.upper(col_of(c)).contains(text.upper())


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def normalize_label(c: str | Column) -> Column:
    """Trim surrounding white space and upper-case, so ``' male '`` becomes ``MALE``."""
    return F.upper(strip_whitespace(c))


def normalize_free_text(c: str | Column) -> Column:
    """Trim, collapse inner white-space runs to one space and upper-case.

    Text that is empty after trimming becomes NULL.
    """
    collapsed = F.regexp_replace(strip_whitespace(c), f"{WHITESPACE_CLASS}+", " ")
    return F.when(collapsed != "", F.upper(collapsed))


def is_blank(c: str | Column) -> Column:
    """True for an empty string or white space only; NULL for NULL."""
    return strip_whitespace(c) == F.lit("")
