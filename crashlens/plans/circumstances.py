"""Circumstances of road, weather, vehicles and drivers that come together more often than chance explains."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.plans.timeline import latest_versions
from crashlens.storage import ensure_checkpoint_dir

CRASH_CIRCUMSTANCES = ("WTHR_COND_ID", "LIGHT_COND_ID", "CRASH_SPEED_LIMIT")
UNIT_CIRCUMSTANCES = ("UNIT_DESC_ID", "VEH_BODY_STYL_ID", "CONTRIB_FACTR_1_ID")
PERSON_CIRCUMSTANCES = ("PRSN_ALC_RSLT_ID", "DRVR_LIC_TYPE_ID")


def _named_values(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``CRASH_ID`` and ``found``, the row's known values as ``NAME=value``."""
    known = [F.when(F.col(c).cast("string") != "NA", F.concat(F.lit(f"{c}="), F.col(c).cast("string"))) for c in columns]
    return rows.select("CRASH_ID", F.array_compact(F.array(*known)).alias("found"))


def circumstances_by_crash(crashes: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """Each crash with a report and its different circumstances: ``CRASH_ID``, ``circumstances``.

    The report's latest version counts.  A crash with very many units or persons
    costs one row per task and different value.
    """
    latest = latest_versions(crashes.select("CRASH_ID", "LAST_UPDT_TS", *CRASH_CIRCUMSTANCES))
    parts = [
        _named_values(latest, CRASH_CIRCUMSTANCES).withColumn("reported", F.lit(True)),
        _named_values(units, UNIT_CIRCUMSTANCES).withColumn("reported", F.lit(False)),
        _named_values(persons, PERSON_CIRCUMSTANCES).withColumn("reported", F.lit(False)),
    ]
    values = reduce(DataFrame.unionByName, parts).select("CRASH_ID", "reported", F.explode_outer("found").alias("value"))
    gathered = values.groupBy("CRASH_ID").agg(F.max("reported").alias("reported"), F.collect_set("value").alias("circumstances"))
    return gathered.where("reported").select("CRASH_ID", "circumstances")


def frequent_numbers(values: str, names: Column) -> Column:
    """The places, from 1, that ``values`` have in ``names``; others are left out.

    The miner keeps every crash in memory, where numbers take a fraction of the room of text.
    """
    return F.array_remove(F.transform(values, lambda value: F.array_position(names, value)), 0)


def crash_circumstance_sets(crashes: DataFrame, units: DataFrame, persons: DataFrame, percent: int = 1) -> DataFrame:
    """Every set of two or more circumstances that at least ``percent`` of all crashes have together.

    ``lift`` is the set's share of crashes divided by the product of the shares of
    its members: above 1, they come together more often than if they were
    independent.

    Single circumstances that are frequent enough number at most 100 / ``percent``
    times the average crash's circumstances; their counts pass through the driver.
    """
    ensure_checkpoint_dir(crashes.sparkSession)
    by_crash = circumstances_by_crash(crashes, units, persons).checkpoint()
    total = by_crash.count()
    least = -(-total * percent // 100)
    single = by_crash.select(F.explode("circumstances").alias("value")).groupBy("value").count().where(F.col("count") >= least)
    shares = {row["value"]: row["count"] / total for row in single.collect()}
    if not shares:
        return by_crash.select("circumstances", F.lit(0).cast("long").alias("crashes"), F.lit(0.0).alias("lift")).limit(0)
    # Half a crash below the limit, so that rounding the share can not lose a set.
    miner = FPGrowth(itemsCol="numbers", minSupport=max(least - 0.5, 0.5) / total)
    names = F.array(*map(F.lit, shares))
    sets = miner.fit(by_crash.select(frequent_numbers("circumstances", names).alias("numbers"))).freqItemsets.where(F.size("items") > 1)
    found = sets.select(F.transform("items", lambda number: F.element_at(names, number.cast("int"))).alias("items"), "freq")
    share_of = F.create_map(*(F.lit(part) for pair in shares.items() for part in pair))
    by_chance = F.aggregate("items", F.lit(1.0), lambda product, item: product * F.element_at(share_of, item))
    return found.select(
        F.array_sort("items").alias("circumstances"), F.col("freq").alias("crashes"), (F.col("freq") / total / by_chance).alias("lift")
    )
