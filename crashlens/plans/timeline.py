"""Crash-report versions and time-based profiles.

A crash report may be sent several times: amendments carry a later
``LAST_UPDT_TS`` and re-sent copies repeat a version exactly.  Every profile
here works on the latest version of each crash.  Calendar parts are taken in
UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import contains_text_ignore_case
from crashlens.functions.time import utc_hour, utc_month, utc_weekday, utc_year
from crashlens.operators.aggregates import count_where, sum_or_zero
from crashlens.operators.joins import UNIT_KEY

FATAL_SEVERITY = "K - FATAL INJURY"
# A report is late when it arrives more than this many hours after the crash.
LATE_REPORT_HOURS = 720

LATEST_CRASHES_SQL = """
SELECT * FROM crashes
QUALIFY ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY LAST_UPDT_TS DESC) = 1
"""

# The curated table as plain rows, timestamps given as UTC wall-clock values.
CRASH_LATEST_VERSION_SQL = f"""
SELECT * REPLACE (
  CRASH_TS AT TIME ZONE 'UTC' AS CRASH_TS,
  RPT_RECEIVED_TS AT TIME ZONE 'UTC' AS RPT_RECEIVED_TS,
  LAST_UPDT_TS AT TIME ZONE 'UTC' AS LAST_UPDT_TS
) FROM ({LATEST_CRASHES_SQL})
"""


def latest_versions(crashes: DataFrame, key: str = "CRASH_ID", version: str = "LAST_UPDT_TS") -> DataFrame:
    """The row with the greatest ``version`` per ``key``, all columns unchanged.

    Planned as one aggregation whose value is the maximum of a struct that
    starts with the version, so each task keeps only its newest row per key
    before the shuffle (a crash amended thousands of times costs one row per
    task).  Ties on the version compare the remaining columns, which makes the
    choice independent of row order even if copies were not identical.
    """
    others = [c for c in crashes.columns if c not in (key, version)]
    newest = crashes.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_newest"))
    return newest.select(*[F.col(key) if c == key else F.col(f"_newest.{c}").alias(c) for c in crashes.columns])


def crash_latest_version(crashes: DataFrame) -> DataFrame:
    """Curated crash table: the latest version of every crash report."""
    return latest_versions(crashes)


def _latest(crashes: DataFrame, *columns: str) -> DataFrame:
    """Latest versions restricted to ``columns``.

    The projection comes first so that wide columns such as the narrative never
    enter the shuffle of a profile that does not use them.
    """
    return latest_versions(crashes.select("CRASH_ID", "LAST_UPDT_TS", *columns))


# --- monthly_crash_trend ------------------------------------------------------

MONTHLY_CRASH_TREND_SQL = f"""
WITH latest AS ({LATEST_CRASHES_SQL})
SELECT CAST(date_trunc('month', CRASH_TS AT TIME ZONE 'UTC') AS DATE) AS month,
       COUNT(*) AS crashes,
       COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'K - FATAL INJURY') AS fatal_crashes,
       CAST(COALESCE(SUM(DEATH_CNT), 0) AS BIGINT) AS deaths,
       CAST(COALESCE(SUM(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries
FROM latest GROUP BY 1
"""


def monthly_crash_trend(crashes: DataFrame) -> DataFrame:
    """Crashes, fatal crashes, deaths and injuries per UTC calendar month of the crash."""
    latest = _latest(crashes, "CRASH_TS", "CRASH_SEV_ID", "DEATH_CNT", "TOT_INJRY_CNT")
    return latest.groupBy(utc_month("CRASH_TS").alias("month")).agg(
        F.count(F.lit(1)).alias("crashes"),
        count_where(F.col("CRASH_SEV_ID") == FATAL_SEVERITY).alias("fatal_crashes"),
        sum_or_zero("DEATH_CNT").alias("deaths"),
        sum_or_zero("TOT_INJRY_CNT").alias("injuries"),
    )


# --- late_report_counts -------------------------------------------------------

LATE_REPORT_COUNTS_SQL = f"""
WITH latest AS ({LATEST_CRASHES_SQL})
SELECT CAST(date_trunc('month', CRASH_TS AT TIME ZONE 'UTC') AS DATE) AS month,
       COUNT(*) AS crashes,
       COUNT(*) FILTER (WHERE epoch_us(RPT_RECEIVED_TS) - epoch_us(CRASH_TS) > CAST({LATE_REPORT_HOURS} AS BIGINT) * 3600 * 1000000) AS late_crashes,
       COUNT(*) FILTER (WHERE epoch_us(RPT_RECEIVED_TS) - epoch_us(CRASH_TS) > CAST({LATE_REPORT_HOURS} AS BIGINT) * 3600 * 1000000)
         / COUNT(*) AS late_share
FROM latest GROUP BY 1
"""


def late_report_counts(crashes: DataFrame, late_hours: int = LATE_REPORT_HOURS) -> DataFrame:
    """Per crash month: crashes, those reported more than ``late_hours`` after the crash, and the share."""
    latest = _latest(crashes, "CRASH_TS", "RPT_RECEIVED_TS")
    delay = F.unix_micros("RPT_RECEIVED_TS") - F.unix_micros("CRASH_TS")
    counts = latest.groupBy(utc_month("CRASH_TS").alias("month")).agg(
        F.count(F.lit(1)).alias("crashes"),
        count_where(delay > F.lit(late_hours * 3600 * 1_000_000)).alias("late_crashes"),
    )
    return counts.withColumn("late_share", F.col("late_crashes") / F.col("crashes"))


# --- hourly_crash_profile -----------------------------------------------------

HOURLY_CRASH_PROFILE_SQL = f"""
WITH latest AS ({LATEST_CRASHES_SQL})
SELECT CAST(isodow(CRASH_TS AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(CRASH_TS AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       COUNT(*) AS crashes,
       COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'K - FATAL INJURY') AS fatal_crashes
FROM latest GROUP BY 1, 2
"""


def hourly_crash_profile(crashes: DataFrame) -> DataFrame:
    """Crashes and fatal crashes per UTC weekday (1 = Monday) and hour."""
    latest = _latest(crashes, "CRASH_TS", "CRASH_SEV_ID")
    return latest.groupBy(utc_weekday("CRASH_TS").alias("weekday"), utc_hour("CRASH_TS").alias("hour")).agg(
        F.count(F.lit(1)).alias("crashes"),
        count_where(F.col("CRASH_SEV_ID") == FATAL_SEVERITY).alias("fatal_crashes"),
    )


# --- crash_geo_grid_counts ----------------------------------------------------

CRASH_GEO_GRID_COUNTS_SQL = f"""
WITH latest AS ({LATEST_CRASHES_SQL})
SELECT CAST(floor(10 * LATITUDE) AS INTEGER) AS lat_cell, CAST(floor(10 * LONGITUDE) AS INTEGER) AS lon_cell,
       COUNT(*) AS crashes, CAST(COALESCE(SUM(DEATH_CNT), 0) AS BIGINT) AS deaths
FROM latest
WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0 AND LONGITUDE = 0)
GROUP BY 1, 2
"""


def crash_geo_grid_counts(crashes: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Crashes and reported deaths per grid cell of ``1 / cells_per_degree`` degrees."""
    latest = _latest(crashes, "LATITUDE", "LONGITUDE", "DEATH_CNT").where(
        F.col("LATITUDE").isNotNull()
        & F.col("LONGITUDE").isNotNull()
        & ~((F.col("LATITUDE") == 0) & (F.col("LONGITUDE") == 0))
    )
    scale = F.lit(float(cells_per_degree))
    return latest.groupBy(
        F.floor(scale * F.col("LATITUDE")).cast("int").alias("lat_cell"),
        F.floor(scale * F.col("LONGITUDE")).cast("int").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("crashes"), sum_or_zero("DEATH_CNT").alias("deaths"))


# --- speeding_crashes_by_county -----------------------------------------------

SPEEDING_CRASHES_BY_COUNTY_SQL = f"""
WITH latest AS ({LATEST_CRASHES_SQL}),
speeding AS (SELECT DISTINCT CRASH_ID FROM charges WHERE upper(CHARGE) LIKE '%SPEED%')
SELECT l.CNTY_NAME, COUNT(*) AS crashes, COUNT(s.CRASH_ID) AS speeding_crashes,
       COUNT(s.CRASH_ID) / COUNT(*) AS speeding_share
FROM latest l LEFT JOIN speeding s ON s.CRASH_ID = l.CRASH_ID
GROUP BY l.CNTY_NAME
"""


def speeding_crashes_by_county(crashes: DataFrame, charges: DataFrame) -> DataFrame:
    """Per county: crashes, crashes with a speed-related charge (any case), and their share."""
    latest = _latest(crashes, "CNTY_NAME").select("CRASH_ID", "CNTY_NAME")
    speeding = (
        charges.where(contains_text_ignore_case("CHARGE", "SPEED"))
        .select("CRASH_ID")
        .distinct()
        .withColumn("_speeding", F.lit(True))
    )
    flagged = latest.join(speeding, "CRASH_ID", "left")
    counts = flagged.groupBy("CNTY_NAME").agg(
        F.count(F.lit(1)).alias("crashes"), F.count("_speeding").alias("speeding_crashes")
    )
    return counts.withColumn("speeding_share", F.col("speeding_crashes") / F.col("crashes"))


# --- crash_severity_mismatch --------------------------------------------------

CRASH_SEVERITY_MISMATCH_SQL = f"""
WITH latest AS ({LATEST_CRASHES_SQL}),
killed AS (
  SELECT CRASH_ID, COUNT(DISTINCT (UNIT_NBR, PRSN_NBR)) AS killed_persons
  FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY CRASH_ID
)
SELECT l.CRASH_ID, l.CRASH_SEV_ID, l.DEATH_CNT AS header_deaths, COALESCE(k.killed_persons, 0) AS killed_persons
FROM latest l LEFT JOIN killed k ON k.CRASH_ID = l.CRASH_ID
WHERE (l.CRASH_SEV_ID IS NOT DISTINCT FROM 'K - FATAL INJURY') <> (COALESCE(k.killed_persons, 0) > 0)
"""


def crash_severity_mismatch(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes whose latest fatal-severity header disagrees with the killed persons recorded."""
    latest = _latest(crashes, "CRASH_SEV_ID", "DEATH_CNT").select(
        "CRASH_ID", "CRASH_SEV_ID", F.col("DEATH_CNT").alias("header_deaths")
    )
    killed = (
        persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED")
        .groupBy("CRASH_ID")
        .agg(F.count_distinct("UNIT_NBR", "PRSN_NBR").alias("killed_persons"))
    )
    joined = latest.join(killed, "CRASH_ID", "left").withColumn(
        "killed_persons", F.coalesce(F.col("killed_persons"), F.lit(0)).cast("long")
    )
    fatal_header = F.coalesce(F.col("CRASH_SEV_ID") == FATAL_SEVERITY, F.lit(False))
    return joined.where(fatal_header != (F.col("killed_persons") > 0)).select(
        "CRASH_ID", "CRASH_SEV_ID", "header_deaths", "killed_persons"
    )


# --- fatal_makes_by_year ------------------------------------------------------

FATAL_MAKES_BY_YEAR_SQL = f"""
WITH latest AS ({LATEST_CRASHES_SQL}),
killed AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED'),
unit_make AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units)
SELECT CAST(year(l.CRASH_TS AT TIME ZONE 'UTC') AS INTEGER) AS crash_year, u.VEH_MAKE_ID,
       COUNT(DISTINCT (k.CRASH_ID, k.UNIT_NBR, k.PRSN_NBR)) AS killed
FROM killed k
JOIN unit_make u ON u.CRASH_ID = k.CRASH_ID AND u.UNIT_NBR = k.UNIT_NBR
JOIN latest l ON l.CRASH_ID = k.CRASH_ID
GROUP BY 1, 2
"""


def fatal_makes_by_year(crashes: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """Killed persons per UTC crash year and make of the unit they belonged to."""
    killed = persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").select(*UNIT_KEY, "PRSN_NBR").distinct()
    unit_make = units.select(*UNIT_KEY, "VEH_MAKE_ID").distinct()
    years = _latest(crashes, "CRASH_TS").select(
        "CRASH_ID", utc_year("CRASH_TS").alias("crash_year")
    )
    credited = killed.join(unit_make, list(UNIT_KEY), "inner").join(years, "CRASH_ID", "inner")
    return credited.groupBy("crash_year", "VEH_MAKE_ID").agg(
        F.count_distinct(*UNIT_KEY, "PRSN_NBR").alias("killed")
    )


# --- county_month_crash_trend -------------------------------------------------

COUNTY_MONTH_CRASH_TREND_SQL = f"""
WITH latest AS ({LATEST_CRASHES_SQL}),
speeding AS (SELECT DISTINCT CRASH_ID FROM charges WHERE upper(CHARGE) LIKE '%SPEED%')
SELECT l.CNTY_NAME, CAST(date_trunc('month', l.CRASH_TS AT TIME ZONE 'UTC') AS DATE) AS month,
       COUNT(*) AS crashes,
       COUNT(*) FILTER (WHERE l.CRASH_SEV_ID = 'K - FATAL INJURY') AS fatal_crashes,
       CAST(COALESCE(SUM(l.DEATH_CNT), 0) AS BIGINT) AS deaths,
       COUNT(s.CRASH_ID) AS speeding_crashes
FROM latest l LEFT JOIN speeding s ON s.CRASH_ID = l.CRASH_ID
GROUP BY 1, 2
"""


def county_month_crash_trend(crashes: DataFrame, charges: DataFrame) -> DataFrame:
    """Per county (NULL its own row) and UTC crash month: crashes, fatal crashes, deaths and speeding crashes.

    Latest report versions only; a crash is speeding when any of its charges
    mentions speed in any letter case.  The speeding crash keys are reduced
    to distinct keys before the join, so the join never multiplies crashes.
    """
    latest = _latest(crashes, "CNTY_NAME", "CRASH_TS", "CRASH_SEV_ID", "DEATH_CNT")
    speeding = (
        charges.where(contains_text_ignore_case("CHARGE", "SPEED"))
        .select("CRASH_ID")
        .distinct()
        .withColumn("_speeding", F.lit(True))
    )
    flagged = latest.join(speeding, "CRASH_ID", "left")
    return flagged.groupBy("CNTY_NAME", utc_month("CRASH_TS").alias("month")).agg(
        F.count(F.lit(1)).alias("crashes"),
        count_where(F.col("CRASH_SEV_ID") == FATAL_SEVERITY).alias("fatal_crashes"),
        sum_or_zero("DEATH_CNT").alias("deaths"),
        F.count("_speeding").alias("speeding_crashes"),
    )
