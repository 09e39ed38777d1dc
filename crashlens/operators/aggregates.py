"""Grouped counts and sums.

Spark runs each of these as a partial aggregate inside every map task and a
final aggregate after the shuffle, so a group holding a third of all rows is
reduced to one row per task before anything moves.  Exact distinct counts are
planned as two such rounds (first on the group and value, then on the group),
which keeps that property.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_list(keys: str | Sequence[str]) -> list[str]:
    """One key name or a sequence of them, as a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def group_count(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; NULL is a group of its own."""
    return df.groupBy(*key_list(keys)).agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values: always one row, 0 on empty input."""
    return df.agg(F.count_distinct(F.col(column)).alias(name or f"count(DISTINCT {column})"))


def group_count_distinct(
    df: DataFrame, keys: str | Sequence[str], column: str, name: str | None = None
) -> DataFrame:
    """Exact distinct non-NULL values of ``column`` per group."""
    return df.groupBy(*key_list(keys)).agg(F.count_distinct(F.col(column)).alias(name or f"count(DISTINCT {column})"))


def group_sum(df: DataFrame, keys: str | Sequence[str], column: str | Column, name: str) -> DataFrame:
    """Sum per group, skipping NULL; an all-NULL group sums to NULL."""
    value = F.col(column) if isinstance(column, str) else column
    return df.groupBy(*key_list(keys)).agg(F.sum(value).alias(name))


def sum_or_zero(column: str | Column) -> Column:
    """Aggregate: sum skipping NULL, 0 when no value is known."""
    value = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def count_where(predicate: Column) -> Column:
    """Aggregate: rows for which ``predicate`` is true."""
    return F.count(F.when(predicate, F.lit(1))).cast("long")


def count_distinct_where(predicate: Column, *columns: str | Column) -> Column:
    """Aggregate: distinct non-NULL values of ``columns`` among rows where ``predicate`` holds."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    if len(cols) == 1:
        return F.count_distinct(F.when(predicate, cols[0]))
    return F.count_distinct(F.when(predicate, F.struct(*cols)))


def distinct_with_flag(
    df: DataFrame,
    keys: Sequence[str],
    distinct: Sequence[str],
    flag: Column,
    count_name: str,
    flagged_name: str,
) -> DataFrame:
    """Per group: distinct ``distinct`` tuples, and how many of them have a row where ``flag`` holds.

    A NULL inside a tuple counts as a value here, so use it on key columns
    that are never NULL.

    Two rounds of partial-then-final aggregation (per tuple, then per group)
    instead of two distinct aggregates in one, which Spark would plan by
    duplicating every input row.
    """
    per_tuple = df.groupBy(*keys, *distinct).agg(F.max(F.coalesce(flag, F.lit(False))).alias("_flag"))
    return per_tuple.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count(F.when(F.col("_flag"), F.lit(1))).alias(flagged_name),
    )


def count_distinct_nested(
    df: DataFrame, keys: Sequence[str], outer: str, inner: Sequence[str], inner_name: str, outer_name: str
) -> DataFrame:
    """Per group: distinct ``(outer, *inner)`` tuples, and distinct values of ``outer``.

    For key columns that are never NULL.  Counting within each ``outer`` value
    first needs one distinct aggregate at a time; two in one aggregation would
    duplicate every input row.
    """
    per_outer = df.groupBy(*keys, outer).agg(F.count_distinct(*inner).alias("_inner"))
    return per_outer.groupBy(*keys).agg(F.sum("_inner").alias(inner_name), F.count(F.col(outer)).alias(outer_name))
