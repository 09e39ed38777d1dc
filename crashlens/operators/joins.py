"""Equi-joins on the crash key.

``CRASH_ID`` ties every extract together, but nothing ties a person or a
charge to one vehicle, so plain joins are many-to-many within a crash.  The
analyses therefore prefer semi- and anti-joins (existence tests that never
multiply rows) and pre-aggregate each side per crash before a join whose
multiplicity matters.

No join here is hinted: Spark's adaptive execution turns a sort-merge join into
a broadcast join at run time when a side's measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

CRASH_KEY = ("CRASH_ID",)
UNIT_KEY = ("CRASH_ID", "UNIT_NBR")


def join_inner(left: DataFrame, right: DataFrame, on: Sequence[str] = CRASH_KEY) -> DataFrame:
    """Many-to-many inner join; NULL keys never match."""
    return left.join(right, list(on), "inner")


def join_left_outer(left: DataFrame, right: DataFrame, on: Sequence[str] = CRASH_KEY) -> DataFrame:
    """Left outer join: unmatched left rows are padded with NULL."""
    return left.join(right, list(on), "left")


def _distinct_keys(right: DataFrame, on: Sequence[str]) -> DataFrame:
    """The right side's keys, each once.

    Only existence matters to a semi- or anti-join, so duplicates are removed
    first: partial aggregation collapses a key repeated millions of times to
    one row per task, and the shuffle it needs is the one the join reuses.
    """
    return right.select(*on).distinct()


def join_semi(left: DataFrame, right: DataFrame, on: Sequence[str] = CRASH_KEY) -> DataFrame:
    """Left rows that have at least one match; never multiplies rows."""
    return left.join(_distinct_keys(right, on), list(on), "left_semi")


def join_anti(left: DataFrame, right: DataFrame, on: Sequence[str] = CRASH_KEY) -> DataFrame:
    """Left rows without any match (``NOT EXISTS``, not ``NOT IN``)."""
    return left.join(_distinct_keys(right, on), list(on), "left_anti")


def join_three_way(
    first: DataFrame, second: DataFrame, third: DataFrame, on: Sequence[str] = CRASH_KEY
) -> DataFrame:
    """Chained inner joins on one key."""
    return first.join(second, list(on), "inner").join(third, list(on), "inner")


def join_small(left: DataFrame, small: DataFrame, on: Sequence[str] = CRASH_KEY, how: str = "inner") -> DataFrame:
    """Join with a side expected to be small; adaptive execution broadcasts it if its measured bytes allow."""
    return left.join(small, list(on), how)
