"""Crashes of each month once all late reports are in.

Reports arrive up to years after the crash, so recent months always look safer
than they were.  How much earlier months grew from one month of delay to the
next tells how much the recent ones still will.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.time import utc_month
from crashlens.plans.timeline import latest_versions

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

EXPECTED_MONTHLY_CRASHES_SQL = f"""
WITH known AS (
  SELECT * FROM crashes
  WHERE greatest(CRASH_TS, RPT_RECEIVED_TS, LAST_UPDT_TS) < TIMESTAMPTZ '{AS_OF.isoformat()}'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY LAST_UPDT_TS DESC) = 1
), counted AS (
  SELECT CAST(date_trunc('month', CRASH_TS AT TIME ZONE 'UTC') AS DATE) AS month,
         greatest(date_diff('month', CRASH_TS AT TIME ZONE 'UTC', RPT_RECEIVED_TS AT TIME ZONE 'UTC'), 0) AS delay,
         date_diff('month', month, (TIMESTAMPTZ '{AS_OF.isoformat()}' AT TIME ZONE 'UTC') - INTERVAL 1 MICROSECOND) AS age
  FROM known
), growth AS (
  SELECT k, COALESCE(COUNT(*) FILTER (WHERE delay <= k) / NULLIF(COUNT(*) FILTER (WHERE delay <= k - 1), 0), 1) AS factor
  FROM counted JOIN (SELECT unnest(range(1, (SELECT MAX(age) + 1 FROM counted))) AS k) ON age >= k
  GROUP BY k
)
SELECT month, COUNT(*) AS reported, COUNT(*) * COALESCE((SELECT product(factor) FROM growth WHERE k > age), 1) AS expected
FROM counted GROUP BY month, age
"""


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def expected_monthly_crashes(crashes: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per UTC month: the crashes reported before ``as_of``, and how many there will be in the end.

    A month's age is its distance from the last month before ``as_of``.  For each
    delay k, months of age k or more show by what factor reports with that delay
    raise a count; a month is multiplied by the factors of all delays it has not
    reached yet.  Factors are never below 1.

    All crashes are reduced to one count per month and delay first; what follows
    depends on the number of months only.
    """
    moment = F.lit(as_of)
    columns = ("CRASH_TS", "RPT_RECEIVED_TS", "LAST_UPDT_TS")
    known = crashes.select("CRASH_ID", *columns).where(F.greatest(*columns) < moment)
    month, received = utc_month("CRASH_TS"), utc_month("RPT_RECEIVED_TS")
    last_month = utc_month(F.timestamp_micros(F.unix_micros(moment) - 1))
    counts = (
        latest_versions(known)
        .groupBy(month.alias("month"), F.greatest(_month_number(received) - _month_number(month), F.lit(0)).alias("delay"))
        .agg(F.count(F.lit(1)).alias("crashes"))
        .withColumn("age", _month_number(last_month) - _month_number(F.col("month")))
    )
    # A count belongs to the growth of every delay that its month has reached.
    by_delay = counts.where("age > 0").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("age")))).groupBy("k")
    up_to, before = (F.sum(F.when(F.col("delay") <= F.col("k") - less, F.col("crashes"))) for less in (0, 1))
    growth = by_delay.agg(F.coalesce(up_to / before, F.lit(1.0)).alias("factor"))
    still_to_come = (
        growth.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("k") - 1))).groupBy("age").agg(F.product("factor").alias("factor"))
    )
    reported = counts.groupBy("month", "age").agg(F.sum("crashes").alias("reported"))
    expected = F.col("reported") * F.coalesce("factor", F.lit(1.0))
    return reported.join(still_to_come, "age", "left").select("month", "reported", expected.alias("expected"))
