"""Crashes linked by vehicles: connected components over shared VINs.

Two crashes are linked when a valid VIN appears in both; groups are the
connected components of that relation.  Pairing every crash of a VIN with
every other would be quadratic in the crashes of a popular VIN, so each VIN
contributes a star instead: an edge from each of its crashes to its smallest
crash.  The components of the star graph are the same.

Components are found with the alternating Large-Star / Small-Star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014),
which converges in O(log^2 n) rounds.  Each round is a few aggregations and
joins on the node key; every round's edges are written to the shared folder
so lineage stays short and a lost executor only costs the current round.
When done, every node points at the smallest node of its component.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.codes import valid_vin
from crashlens.storage import fresh_shared_path, remove_own_path


def vin_crash_edges(units: DataFrame) -> DataFrame:
    """Star edges ``(src, dst)``: each crash of a valid VIN to that VIN's smallest other crash."""
    vins = units.select(valid_vin("VIN").alias("vin"), "CRASH_ID").where(F.col("vin").isNotNull()).distinct()
    anchors = vins.groupBy("vin").agg(F.min("CRASH_ID").alias("anchor"))
    edges = vins.join(anchors, "vin").where(F.col("CRASH_ID") != F.col("anchor"))
    return edges.select(F.col("CRASH_ID").alias("src"), F.col("anchor").alias("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(smallest, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = down.join(smallest, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    centres = smallest.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return neighbours.unionByName(centres).where(F.col("src") != F.col("dst")).distinct()


def _converged(edges: DataFrame) -> bool:
    """True when the edges form stars: one edge per source and no edge into a source."""
    multi = edges.groupBy("src").count().where(F.col("count") > 1)
    chained = edges.join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
    return multi.limit(1).count() == 0 and chained.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` to the smallest node of its component.

    Returns ``(node, component)`` for nodes that have at least one edge.  Each
    round's edges are written to a folder of this run under the shared folder
    and read back, which cuts the lineage; a round's folder is removed once
    the next round is written, and the last one backs the result.
    """
    spark = edges.sparkSession
    root = fresh_shared_path(spark, "components")

    def materialize(df: DataFrame, round_no: int) -> DataFrame:
        path = f"{root}/round-{round_no}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    current = materialize(edges.select("src", "dst").where(F.col("src") != F.col("dst")), 0)
    for round_no in count(1):
        current = materialize(_small_star(_large_star(current)), round_no)
        remove_own_path(spark, f"{root}/round-{round_no - 1}")
        if _converged(current):
            break
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return members.unionByName(roots)


def linked_vehicle_crash_groups(units: DataFrame) -> DataFrame:
    """One row per crash in a group of at least two crashes linked by shared valid VINs."""
    components = connected_components(vin_crash_edges(units))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("CRASH_ID"), F.col("component").alias("group_id"), "group_size"
    )
