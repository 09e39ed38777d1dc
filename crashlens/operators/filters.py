"""Row predicates with SQL three-valued logic made explicit.

A filter keeps a row only when its predicate is TRUE, so a NULL comparison
drops the row.  The helpers below name that behaviour instead of relying on
the reader to remember it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import col_of


def filter_sql(df: DataFrame, predicate: str) -> DataFrame:
    """Filter with a predicate written as SQL text, e.g. ``"PRSN_GNDR_ID = 'MALE'"``."""
    return df.where(predicate)


def equal(c: str | Column, value) -> Column:
    """Exact, case-sensitive equality; NULL never matches."""
    return col_of(c) == F.lit(value)


def not_equal(c: str | Column, value) -> Column:
    """``c <> value``: true only for a known value other than ``value``, so NULL is dropped."""
    return col_of(c) != F.lit(value)


def one_of(c: str | Column, *values) -> Column:
    """``c IN (values)``; NULL never matches."""
    return col_of(c).isin(*values)


def none_of(c: str | Column, *values) -> Column:
    """``c NOT IN (values)``: a known value outside ``values``; NULL is dropped."""
    return ~col_of(c).isin(*values)


def greater_than(c: str | Column, value) -> Column:
    return col_of(c) > F.lit(value)


def at_most(c: str | Column, value) -> Column:
    return col_of(c) <= F.lit(value)


def between(c: str | Column, low, high) -> Column:
    """Inclusive range test."""
    return col_of(c).between(low, high)


def is_null(c: str | Column) -> Column:
    return col_of(c).isNull()


def is_not_null(c: str | Column) -> Column:
    return col_of(c).isNotNull()


def all_of(*predicates: Column) -> Column:
    """Conjunction of predicates (three-valued AND)."""
    out = predicates[0]
    for p in predicates[1:]:
        out = out & p
    return out


def any_of(*predicates: Column) -> Column:
    """Disjunction of predicates (three-valued OR)."""
    out = predicates[0]
    for p in predicates[1:]:
        out = out | p
    return out
