"""Ranks, rank bands and top-k.

Rank here is SQL ``RANK``: 1 plus the number of rows with a strictly greater
measure, so ties share a rank and leave gaps, and NULL measures rank after all
known ones.

Two plans are used depending on what the caller keeps:

* Only the best ranks (a top-k or a rank band): ``rank()`` over a window
  followed directly by a filter on the rank.  Spark inserts a group limit
  before the shuffle, so each map task forwards at most ``k`` rows per group
  and an unpartitioned window never sees more than ``k`` rows per task.
* Every rank (:func:`rank_desc`): the rows are first reduced to their distinct
  measure values with multiplicities.  For counts and sums of non-negative
  numbers there are at most ``sqrt(2 * total)`` such values, so only that small
  table goes through the one ordered pass; ranks are joined back by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.aggregates import key_list


def sort_desc(df: DataFrame, measure: str, *tiebreak: str) -> DataFrame:
    """Sort by ``measure`` descending (NULLs last), then ``tiebreak`` ascending (NULLs last)."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tiebreak])


def top_k(df: DataFrame, measure: str, k: int, *tiebreak: str) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``tiebreak`` ascending.

    ``orderBy`` directly followed by ``limit`` plans as a per-task top-k and a
    final merge, never as a full sort.
    """
    return sort_desc(df, measure, *tiebreak).limit(k)


def top_one(df: DataFrame, measure: str, *tiebreak: str) -> DataFrame:
    """The single row with the largest ``measure``; no row on empty input."""
    return top_k(df, measure, 1, *tiebreak)


def _rank_expr(measure: str, partition: Sequence[str] = ()) -> Column:
    window = Window.orderBy(F.col(measure).desc_nulls_last())
    if partition:
        window = Window.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_last())
    return F.rank().over(window)


def rank_band(df: DataFrame, measure: str, low: int, high: int, name: str = "Rank") -> DataFrame:
    """Rows whose global descending rank lies in ``[low, high]``."""
    ranked = df.withColumn(name, _rank_expr(measure))
    return ranked.where((F.col(name) >= low) & (F.col(name) <= high))


def top_per_group(
    df: DataFrame, keys: str | Sequence[str], measure: str, n: int, name: str = "rank"
) -> DataFrame:
    """Rows whose descending rank within their group is at most ``n``, ties kept."""
    ranked = df.withColumn(name, _rank_expr(measure, key_list(keys)))
    return ranked.where(F.col(name) <= n)


def rank_partitioned(df: DataFrame, keys: str | Sequence[str], measure: str, name: str = "rank") -> DataFrame:
    """Descending rank of every row within its group."""
    return df.withColumn(name, _rank_expr(measure, key_list(keys)))


def rank_desc(df: DataFrame, measure: str, name: str = "rank") -> DataFrame:
    """Descending rank of every row over the whole DataFrame, NULLs last.

    Ranks are computed on the distinct values of ``measure`` (with their row
    counts) and joined back, so the single ordered pass handles only as many
    rows as there are distinct values.
    """
    levels = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_rows_at_level"))
    above = Window.orderBy(F.col(measure).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        F.col(measure).alias("_level"),
        (F.coalesce(F.sum("_rows_at_level").over(above), F.lit(0)) + F.lit(1)).cast("int").alias(name),
    )
    joined = df.join(levels, F.col(measure).eqNullSafe(F.col("_level")), "inner")
    return joined.drop("_level")


def frequent_values(
    df: DataFrame,
    column: str,
    exclude: Sequence[str] = (),
    n: int | None = None,
    count_name: str = "rows",
) -> DataFrame:
    """Known values of ``column`` outside ``exclude``, with row counts.

    With ``n``, only values ranking at most ``n`` by row count are kept (ties at
    the cut all kept).  The result is a DataFrame, meant for a semi-join, so no
    value list ever travels through the driver.
    """
    kept = df.where(F.col(column).isNotNull())
    if exclude:
        kept = kept.where(~F.col(column).isin(*exclude))
    counts = kept.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    if n is None:
        return counts
    return top_per_group(counts, (), count_name, n, name="_value_rank").drop("_value_rank")
