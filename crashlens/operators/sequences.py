"""Order-dependent values within groups of any size.

A window over a whole group would sort all of it in one task, and a group may
hold a third of all rows.  Here a group is cut into slices along its order, by
month for example.  Windows run within slices; what crosses a cut comes from a
summary of one row per slice, whose number depends on the span of the order
and not on the number of rows.

``df`` must have a column ``_slice``, added by :func:`sliced`.  NULL keys form
groups like any other value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sliced(df: DataFrame, keys: Sequence[str], part: Column) -> DataFrame:
    """Add ``_slice``: the group and the number of the slice in it; ``part`` must not fall along the order."""
    return df.withColumn("_slice", F.struct(F.struct(*keys).alias("group"), part.cast("long").alias("part")))


def _across(summary: DataFrame) -> Window:
    return Window.partitionBy("_slice.group").orderBy("_slice.part")


def with_place(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the place of each row in its group from 1 without gaps; equal rows share one."""
    ranked = df.withColumn("_place", F.dense_rank().over(Window.partitionBy("_slice").orderBy(*order)))
    slices = ranked.groupBy("_slice").agg(F.max("_place").cast("long").alias("_places"))
    before = F.sum("_places").over(_across(slices).rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select("_slice", F.coalesce(before, F.lit(0)).alias("_before"))
    return ranked.join(slices, "_slice").withColumn(name, (F.col("_before") + F.col("_place")).cast("int")).drop("_before", "_place")


def with_neighbour(df: DataFrame, order: Sequence[str], value: Column, name: str, following: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the row just before in the group, or just after; NULL where there is none.

    ``order`` names columns that tell all rows of a group apart, NULL first.
    """
    edge, step = (F.min_by, F.lead) if following else (F.max_by, F.lag)
    inside = Window.partitionBy("_slice").orderBy(*order)
    wrapped = F.struct(value.alias("value"))
    slices = df.groupBy("_slice").agg(edge(wrapped, F.struct(*order)).alias("_edge"))
    slices = slices.select("_slice", step("_edge").over(_across(slices)).alias("_edge"))
    return df.withColumn("_own", step(wrapped).over(inside)).join(slices, "_slice").withColumn(
        name, F.coalesce("_own", "_edge")["value"]
    ).drop("_own", "_edge")


def with_latest(df: DataFrame, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the last known ``value`` of the group up to and including the row."""
    valued = df.withColumn("_value", value)
    inside = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    slices = valued.groupBy("_slice").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_last"))
    carried = F.last("_last", ignorenulls=True).over(_across(slices).rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select("_slice", carried.alias("_carried"))
    own = F.last("_value", ignorenulls=True).over(inside)
    return valued.withColumn("_own", own).join(slices, "_slice").withColumn(name, F.coalesce("_own", "_carried")).drop(
        "_value", "_own", "_carried"
    )
