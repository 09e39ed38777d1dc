"""What happened in which order: report versions, a vehicle's crashes, crashes that follow others on a road.

All three sort within groups that can be very large, so they work on time slices
(see :mod:`crashlens.operators.sequences`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.codes import valid_vin
from crashlens.functions.text import normalize_free_text
from crashlens.operators.sequences import sliced, with_latest, with_neighbour, with_place
from crashlens.plans.timeline import LATEST_CRASHES_SQL, latest_versions
from crashlens.sources.schemas import CRASHES

DAY_SECONDS = 86_400


def _days(timestamp: str, days: int) -> Column:
    """Number of the period of ``days`` that a time falls into."""
    return F.floor(F.unix_seconds(timestamp) / (days * DAY_SECONDS))


# --- crash_report_history -----------------------------------------------------

_COMPARED = sorted(set(CRASHES.fieldNames()) - {"CRASH_ID", "LAST_UPDT_TS"})

CRASH_REPORT_HISTORY_SQL = f"""
WITH versions AS (
  SELECT DISTINCT ON (CRASH_ID, LAST_UPDT_TS) * FROM crashes
), ordered AS (
  SELECT *, ROW_NUMBER() OVER w AS version_nbr, LEAD(LAST_UPDT_TS) OVER w AS valid_to,
         {", ".join(f"LAG({c}) OVER w AS previous_{c}" for c in _COMPARED)}
  FROM versions WINDOW w AS (PARTITION BY CRASH_ID ORDER BY LAST_UPDT_TS)
)
SELECT {", ".join(f"{c} AT TIME ZONE 'UTC' AS {c}" if c.endswith("_TS") else c for c in CRASHES.fieldNames())},
       CAST(version_nbr AS INTEGER) AS version_nbr, valid_to AT TIME ZONE 'UTC' AS valid_to,
       CASE WHEN version_nbr = 1 THEN [] ELSE [x FOR x IN [
         {", ".join(f"CASE WHEN {c} IS DISTINCT FROM previous_{c} THEN '{c}' END" for c in _COMPARED)}
       ] IF x IS NOT NULL] END AS changed_columns
FROM ordered
"""


def crash_report_history(crashes: DataFrame) -> DataFrame:
    """Every version of every crash report, when it held, and which columns it changed.

    At any instant T the rows with ``LAST_UPDT_TS`` <= T and ``valid_to`` NULL or
    later than T are the reports as known then.  ``changed_columns`` compares
    with the version before, NULL equal to NULL; it is empty for the first one.

    Most crashes have one version.  Only the keys of the others are put in order,
    and of the reports only those that a later version replaced move a second time.
    """
    compared = [name for name in sorted(crashes.columns) if name not in ("CRASH_ID", "LAST_UPDT_TS")]
    version = F.struct("CRASH_ID", "LAST_UPDT_TS").alias("version")
    reports = crashes.groupBy(version).agg(F.min(F.struct(*compared)).alias("report"))

    keys = crashes.select("CRASH_ID", "LAST_UPDT_TS").distinct()
    amended = keys.groupBy(F.col("CRASH_ID").alias("amended_id")).count().where("count > 1")
    order = keys.join(amended, F.col("CRASH_ID").eqNullSafe(F.col("amended_id")), "left_semi")
    order = sliced(order, ["CRASH_ID"], F.coalesce(_days("LAST_UPDT_TS", 30), F.lit(-(1 << 40))))
    order = with_place(order, [F.col("LAST_UPDT_TS")], "version_nbr")
    order = with_neighbour(order, ["LAST_UPDT_TS"], F.col("LAST_UPDT_TS"), "valid_to", following=True)
    order = order.select(version, "version_nbr", "valid_to")

    next_version = F.struct("version.CRASH_ID", F.col("valid_to").alias("LAST_UPDT_TS")).alias("version")
    replaced = reports.join(order.where(F.col("valid_to").isNotNull()), "version")
    previous = replaced.select(next_version, F.col("report").alias("previous"))
    rows = reports.join(order, "version", "left").join(previous, "version", "left")
    changed = [F.when(~F.col(f"report.{name}").eqNullSafe(F.col(f"previous.{name}")), F.lit(name)) for name in compared]
    listed = F.when(F.col("version_nbr") > 1, F.array_compact(F.array(*changed))).otherwise(F.array().cast("array<string>"))
    columns = [F.col(f"{'report' if name in compared else 'version'}.{name}").alias(name) for name in crashes.columns]
    return rows.select(*columns, F.coalesce("version_nbr", F.lit(1)).alias("version_nbr"), "valid_to", listed.alias("changed_columns"))


# --- vehicle_crash_history ----------------------------------------------------

VEHICLE_CRASH_HISTORY_SQL = f"""
WITH latest AS ({LATEST_CRASHES_SQL}), involved AS (
  SELECT DISTINCT upper(trim(VIN)) AS vin, CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_DMAG_SCL_1_ID
  FROM units
  WHERE regexp_full_match(upper(trim(VIN)), '[0-9A-HJ-NPR-Z]{{17}}') AND upper(trim(VIN)) <> repeat('0', 17)
)
SELECT vin, CAST(DENSE_RANK() OVER (PARTITION BY vin ORDER BY l.CRASH_TS ASC NULLS LAST, i.CRASH_ID) AS INTEGER) AS crash_nbr,
       i.CRASH_ID, UNIT_NBR, l.CRASH_TS AT TIME ZONE 'UTC' AS CRASH_TS, VEH_MAKE_ID, VEH_DMAG_SCL_1_ID
FROM involved i LEFT JOIN latest l ON l.CRASH_ID = i.CRASH_ID
"""


def vehicle_crash_history(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """Per valid VIN its crashes in time order, with the make and damage recorded each time.

    Units of one crash with the same VIN share their ``crash_nbr``; crashes
    without a known time come last.
    """
    keys = ["vin", "CRASH_ID", "UNIT_NBR"]
    recorded = F.min(F.struct("VEH_MAKE_ID", "VEH_DMAG_SCL_1_ID")).alias("recorded")
    involved = units.withColumn("vin", valid_vin("VIN")).where(F.col("vin").isNotNull()).groupBy(*keys).agg(recorded)
    times = latest_versions(crashes.select("CRASH_ID", "LAST_UPDT_TS", "CRASH_TS")).select("CRASH_ID", "CRASH_TS")
    rows = sliced(involved.join(times, "CRASH_ID", "left"), ["vin"], F.coalesce(_days("CRASH_TS", 30), F.lit(1 << 40)))
    rows = with_place(rows, [F.col("CRASH_TS").asc_nulls_last(), F.col("CRASH_ID")], "crash_nbr")
    return rows.select("vin", "crash_nbr", "CRASH_ID", "UNIT_NBR", "CRASH_TS", "recorded.*")


# --- secondary_crashes --------------------------------------------------------

SECONDARY_CRASHES_SQL = f"""
WITH latest AS ({LATEST_CRASHES_SQL}), roads AS (
  SELECT CRASH_ID, CRASH_TS, CNTY_NAME,
         upper(regexp_replace(trim(RPT_STREET_NAME, ' \t\n\x0b\f\r'), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')) AS street
  FROM latest WHERE CNTY_NAME IS NOT NULL
), ordered AS (
  SELECT *, LAG(CRASH_ID) OVER w AS previous_crash_id, LAG(CRASH_TS) OVER w AS previous_ts
  FROM roads WHERE street <> '' WINDOW w AS (PARTITION BY CNTY_NAME, street ORDER BY CRASH_TS, CRASH_ID)
), flagged AS (
  SELECT *, COALESCE(CRASH_TS - previous_ts <= INTERVAL 2 HOURS, FALSE) AS continues FROM ordered
), series AS (
  SELECT *, LAST_VALUE(CASE WHEN NOT continues THEN CRASH_ID END IGNORE NULLS)
            OVER (PARTITION BY CNTY_NAME, street ORDER BY CRASH_TS, CRASH_ID) AS first_crash_id
  FROM flagged
)
SELECT CRASH_ID, first_crash_id, previous_crash_id FROM series WHERE continues
"""


def secondary_crashes(crashes: DataFrame, within_seconds: int = 7200) -> DataFrame:
    """Crashes at most ``within_seconds`` after the one before on the same road, and the first of their series.

    A road is a county and a street name, whatever its case and spacing.  Crashes
    without a county, a street or a time are left out.
    """
    latest = latest_versions(crashes.select("CRASH_ID", "LAST_UPDT_TS", "CRASH_TS", "CNTY_NAME", "RPT_STREET_NAME"))
    roads = latest.select("CRASH_ID", "CRASH_TS", "CNTY_NAME", normalize_free_text("RPT_STREET_NAME").alias("street")).dropna()
    rows = sliced(roads, ["CNTY_NAME", "street"], _days("CRASH_TS", 1))
    order = ["CRASH_TS", "CRASH_ID"]
    rows = with_neighbour(rows, order, F.struct(*order), "previous")
    gap = F.unix_micros("CRASH_TS") - F.unix_micros("previous.CRASH_TS")
    rows = rows.withColumn("continues", F.coalesce(gap <= within_seconds * 1_000_000, F.lit(False)))
    rows = with_latest(rows, order, F.when(~F.col("continues"), F.col("CRASH_ID")), "first_crash_id")
    return rows.where("continues").select("CRASH_ID", "first_crash_id", F.col("previous.CRASH_ID").alias("previous_crash_id"))
