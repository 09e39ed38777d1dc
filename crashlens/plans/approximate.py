"""Approximate answers for extracts too large to count exactly in one pass.

* Distinct crash counts use theta sketches: exact up to ``2 ** SKETCH_LOG_ENTRIES``
  values per group, with a relative standard error of about 0.8% above.  Every
  group gets one sketch of bounded size, merged partially in every task.
* Age quartiles use Spark's percentile sketch (``percentile_approx``) with an
  accuracy of 10,000, i.e. a rank error of at most 0.01% of the group size.
* Heavy-hitter makes are counted exactly: makes are few next to units, and every
  task sends one partial count per make.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import contains_text
from crashlens.plans.analyses import non_female_state_rows

# Base-2 logarithm of the values that a distinct-count sketch keeps.
SKETCH_LOG_ENTRIES = 14
# Accuracy parameter of percentile_approx (rank error <= n / accuracy).
QUANTILE_ACCURACY = 10_000
QUARTILES = (0.25, 0.5, 0.75)


def approx_distinct(value: str) -> Column:
    """Aggregate: the estimated number of distinct non-NULL ``value``s, 0 when there are none."""
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_LOG_ENTRIES))
    return F.coalesce(estimate, F.lit(0)).cast("long")


def approx_two_wheeler_crashes(units: DataFrame) -> DataFrame:
    """Estimated distinct crashes with a motorcycle body style (case-sensitive)."""
    motorcycles = units.where(contains_text("VEH_BODY_STYL_ID", "MOTORCYCLE"))
    return motorcycles.agg(approx_distinct("CRASH_ID").alias("Two_Wheeler_Acccident_Count"))


def approx_state_crash_counts(persons: DataFrame) -> DataFrame:
    """Estimated distinct crashes per licence state over non-female person rows; the state set is exact."""
    rows = non_female_state_rows(persons)
    return rows.groupBy("DRVR_LIC_STATE_ID").agg(approx_distinct("CRASH_ID").alias("Crash_Count"))


def approx_make_crash_counts(units: DataFrame) -> DataFrame:
    """Per make: estimated distinct crashes and the exact unit row count."""
    return units.groupBy("VEH_MAKE_ID").agg(
        approx_distinct("CRASH_ID").alias("crashes"), F.count(F.lit(1)).alias("units")
    )


def approx_driver_age_quantiles(persons: DataFrame) -> DataFrame:
    """Per gender value: the exact number of known ages and approximate quartiles taken from the data."""
    ages = persons.where(F.col("PRSN_AGE") >= 1)
    q = F.percentile_approx("PRSN_AGE", list(QUARTILES), QUANTILE_ACCURACY)
    out = ages.groupBy("PRSN_GNDR_ID").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "PRSN_GNDR_ID",
        "n",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("p25", "p50", "p75"))],
    )


def approx_top_makes(units: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` makes by unit rows; NULL makes are ignored."""
    totals = units.where(F.col("VEH_MAKE_ID").isNotNull()).groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("units"))
    return totals.orderBy(F.col("units").desc(), F.col("VEH_MAKE_ID").asc()).limit(top)
