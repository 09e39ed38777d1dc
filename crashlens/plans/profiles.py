"""Profiles of crashes, vehicles and persons: counts per label, shares and ranks.

These complement the ten analyses with the full distributions behind them
(all makes with their casualty rank, all licence states, every body style).
Distinct counts of persons use the person key ``(CRASH_ID, UNIT_NBR,
PRSN_NBR)``, so re-sent copies of a record count once.  Every aggregate is
partial-then-final, and the all-groups ranks use the value-level ranking of
:func:`crashlens.operators.ranking.rank_desc`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.codes import age_band, valid_vin, zip5
from crashlens.functions.numbers import cast_count
from crashlens.functions.text import normalize_free_text, normalize_label
from crashlens.operators.aggregates import count_distinct_nested, distinct_with_flag, sum_or_zero
from crashlens.operators.filters import not_equal
from crashlens.operators.joins import UNIT_KEY, join_anti, join_semi
from crashlens.operators.ranking import rank_desc
from crashlens.plans.analyses import licence_charge_crashes, non_female_state_rows
from crashlens.storage import ensure_checkpoint_dir

PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
KILLED = "KILLED"
# Person types counted as drivers.
DRIVER_TYPES = ("DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE")


# --- crash_summary ------------------------------------------------------------

CRASH_SUMMARY_SQL = """
WITH ids AS (
  SELECT CRASH_ID FROM crashes UNION SELECT CRASH_ID FROM units UNION SELECT CRASH_ID FROM persons
  UNION SELECT CRASH_ID FROM charges UNION SELECT CRASH_ID FROM damages
), u AS (
  SELECT CRASH_ID, COUNT(DISTINCT UNIT_NBR) AS units_n,
         BOOL_OR(COALESCE(upper(VEH_BODY_STYL_ID) LIKE '%MOTORCYCLE%', FALSE)) AS motorcycle,
         BOOL_OR(COALESCE(VEH_HNR_FL = 'Y', FALSE)) AS hit_and_run
  FROM units GROUP BY CRASH_ID
), p AS (
  SELECT CRASH_ID, COUNT(DISTINCT (UNIT_NBR, PRSN_NBR)) AS persons_n,
         COUNT(DISTINCT CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN (UNIT_NBR, PRSN_NBR) END) AS killed
  FROM persons GROUP BY CRASH_ID
), c AS (
  SELECT CRASH_ID, COUNT(*) AS charges_n FROM (SELECT DISTINCT * FROM charges) GROUP BY CRASH_ID
), d AS (
  SELECT CRASH_ID, COUNT(*) AS damages_n FROM (SELECT DISTINCT * FROM damages) GROUP BY CRASH_ID
)
SELECT ids.CRASH_ID,
       ids.CRASH_ID IN (SELECT CRASH_ID FROM crashes) AS has_header,
       COALESCE(u.units_n, 0) AS units_n, COALESCE(p.persons_n, 0) AS persons_n,
       COALESCE(c.charges_n, 0) AS charges_n, COALESCE(d.damages_n, 0) AS damages_n,
       COALESCE(p.killed, 0) AS killed,
       COALESCE(u.motorcycle, FALSE) AS motorcycle, COALESCE(u.hit_and_run, FALSE) AS hit_and_run
FROM ids
LEFT JOIN u ON u.CRASH_ID = ids.CRASH_ID LEFT JOIN p ON p.CRASH_ID = ids.CRASH_ID
LEFT JOIN c ON c.CRASH_ID = ids.CRASH_ID LEFT JOIN d ON d.CRASH_ID = ids.CRASH_ID
"""

_SUMMARY_COUNTS = ("units_n", "persons_n", "charges_n", "damages_n", "killed")
_SUMMARY_FLAGS = ("has_header", "motorcycle", "hit_and_run")


def _summary_part(df: DataFrame, **values) -> DataFrame:
    cols = [F.col("CRASH_ID")]
    for name in _SUMMARY_COUNTS:
        cols.append((values.get(name, F.lit(0))).cast("long").alias(name))
    for name in _SUMMARY_FLAGS:
        cols.append((values.get(name, F.lit(False))).cast("boolean").alias(name))
    return df.select(cols)


def crash_summary(
    crashes: DataFrame, units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame
) -> DataFrame:
    """One row per crash key found in any extract, with its counts and flags.

    Each extract is reduced to one row per crash first (partial aggregation in
    every task), then the five per-crash rows are unioned and combined by one
    more aggregation, instead of a chain of full outer joins.
    """
    header = crashes.groupBy("CRASH_ID").agg(F.lit(True).alias("has_header"))
    unit_part = units.groupBy("CRASH_ID").agg(
        F.count_distinct("UNIT_NBR").alias("units_n"),
        F.max(F.coalesce(F.upper("VEH_BODY_STYL_ID").contains("MOTORCYCLE"), F.lit(False))).alias("motorcycle"),
        F.max(F.coalesce(F.col("VEH_HNR_FL") == "Y", F.lit(False))).alias("hit_and_run"),
    )
    person_part = distinct_with_flag(
        persons, ["CRASH_ID"], ["UNIT_NBR", "PRSN_NBR"], F.col("PRSN_INJRY_SEV_ID") == KILLED, "persons_n", "killed"
    )
    charge_part = charges.distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("charges_n"))
    damage_part = damages.distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("damages_n"))
    parts = [
        _summary_part(header, has_header=F.col("has_header")),
        _summary_part(
            unit_part, units_n=F.col("units_n"), motorcycle=F.col("motorcycle"), hit_and_run=F.col("hit_and_run")
        ),
        _summary_part(person_part, persons_n=F.col("persons_n"), killed=F.col("killed")),
        _summary_part(charge_part, charges_n=F.col("charges_n")),
        _summary_part(damage_part, damages_n=F.col("damages_n")),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.groupBy("CRASH_ID").agg(
        *[F.sum(c).cast("long").alias(c) for c in _SUMMARY_COUNTS],
        *[F.max(c).alias(c) for c in _SUMMARY_FLAGS],
    ).select("CRASH_ID", "has_header", *_SUMMARY_COUNTS, "motorcycle", "hit_and_run")


# --- make_casualty_totals -----------------------------------------------------

MAKE_CASUALTY_TOTALS_SQL = """
WITH parsed AS (
  SELECT VEH_MAKE_ID, CRASH_ID,
         CASE WHEN regexp_full_match(trim(DEATH_CNT), '[+-]?[0-9]+') THEN TRY_CAST(trim(DEATH_CNT) AS INTEGER) END AS d,
         CASE WHEN regexp_full_match(trim(TOT_INJRY_CNT), '[+-]?[0-9]+') THEN TRY_CAST(trim(TOT_INJRY_CNT) AS INTEGER) END AS i
  FROM units
), totals AS (
  SELECT VEH_MAKE_ID, COUNT(*) AS units, COUNT(DISTINCT CRASH_ID) AS crashes,
         CAST(COALESCE(SUM(d), 0) AS BIGINT) AS deaths, CAST(COALESCE(SUM(i), 0) AS BIGINT) AS injuries
  FROM parsed GROUP BY VEH_MAKE_ID
)
SELECT *, CAST(RANK() OVER (ORDER BY deaths + injuries DESC) AS INTEGER) AS casualty_rank FROM totals
"""


def make_casualty_totals(units: DataFrame) -> DataFrame:
    """Per make (NULL one row): units, distinct crashes, deaths, injuries and casualty rank over all makes.

    Ranking reads the totals twice, so they are checkpointed: the units are read once.
    """
    ensure_checkpoint_dir(units.sparkSession)
    totals = units.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("CRASH_ID").alias("crashes"),
        sum_or_zero(cast_count("DEATH_CNT")).alias("deaths"),
        sum_or_zero(cast_count("TOT_INJRY_CNT")).alias("injuries"),
    ).checkpoint()
    ranked = rank_desc(totals.withColumn("_casualties", F.col("deaths") + F.col("injuries")), "_casualties", "casualty_rank")
    return ranked.select("VEH_MAKE_ID", "units", "crashes", "deaths", "injuries", "casualty_rank")


# --- licence_state_crash_counts -----------------------------------------------

LICENCE_STATE_CRASH_COUNTS_SQL = """
WITH counts AS (
  SELECT DRVR_LIC_STATE_ID, COUNT(DISTINCT CRASH_ID) AS Crash_Count
  FROM persons
  WHERE PRSN_GNDR_ID <> 'FEMALE' AND DRVR_LIC_STATE_ID NOT IN ('NA', 'OTHER', 'Unknown')
  GROUP BY DRVR_LIC_STATE_ID
)
SELECT *, CAST(RANK() OVER (ORDER BY Crash_Count DESC) AS INTEGER) AS "Rank" FROM counts
"""


def licence_state_crash_counts(persons: DataFrame) -> DataFrame:
    """Every known licence state with its distinct crashes over non-female person rows, ranked."""
    counts = (
        non_female_state_rows(persons)
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count_distinct("CRASH_ID").alias("Crash_Count"))
    )
    return rank_desc(counts, "Crash_Count", "Rank")


# --- alcohol_positive_zip_counts ----------------------------------------------

ALCOHOL_POSITIVE_ZIP_COUNTS_SQL = """
WITH pos AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR,
         CASE WHEN regexp_full_match(trim(DRVR_ZIP), '[0-9]{5}(-[0-9]{4})?') THEN substr(trim(DRVR_ZIP), 1, 5) END AS zip5
  FROM persons
  WHERE upper(trim(PRSN_ALC_RSLT_ID)) = 'POSITIVE'
)
SELECT zip5, COUNT(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS positive_persons,
       COUNT(DISTINCT CRASH_ID) AS positive_crashes
FROM pos WHERE zip5 IS NOT NULL GROUP BY zip5
"""


def alcohol_positive_zip_counts(persons: DataFrame) -> DataFrame:
    """Per cleaned five-digit ZIP: distinct alcohol-positive persons and their crashes."""
    positive = persons.where(F.upper(F.trim("PRSN_ALC_RSLT_ID")) == "POSITIVE").withColumn("zip5", zip5("DRVR_ZIP"))
    known = positive.where(F.col("zip5").isNotNull())
    return count_distinct_nested(
        known, ["zip5"], "CRASH_ID", ["UNIT_NBR", "PRSN_NBR"], "positive_persons", "positive_crashes"
    )


# --- charge_text_frequency ----------------------------------------------------

CHARGE_TEXT_FREQUENCY_SQL = r"""
WITH n AS (
  SELECT CRASH_ID,
         upper(regexp_replace(regexp_replace(CHARGE, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                              '[ \t\n\x0B\f\r]+', ' ', 'g')) AS charge
  FROM charges
)
SELECT charge, COUNT(*) AS "rows", COUNT(DISTINCT CRASH_ID) AS crashes
FROM n WHERE charge IS NOT NULL AND charge <> '' GROUP BY charge
"""


def charge_text_frequency(charges: DataFrame) -> DataFrame:
    """Rows and distinct crashes per normalized charge text (trimmed, spaces collapsed, upper case)."""
    normalized = charges.select("CRASH_ID", normalize_free_text("CHARGE").alias("charge"))
    return (
        normalized.where(F.col("charge").isNotNull())
        .groupBy("charge")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("CRASH_ID").alias("crashes"))
    )


# --- body_style_crash_counts --------------------------------------------------

BODY_STYLE_CRASH_COUNTS_SQL = """
SELECT VEH_BODY_STYL_ID, COUNT(*) AS units, COUNT(DISTINCT CRASH_ID) AS crashes
FROM units GROUP BY VEH_BODY_STYL_ID
"""


def body_style_crash_counts(units: DataFrame) -> DataFrame:
    """Unit rows and distinct crashes per exact body style (NULL one row)."""
    return units.groupBy("VEH_BODY_STYL_ID").agg(
        F.count(F.lit(1)).alias("units"), F.count_distinct("CRASH_ID").alias("crashes")
    )


# --- hit_and_run_by_vehicle_state ---------------------------------------------

HIT_AND_RUN_BY_VEHICLE_STATE_SQL = """
SELECT u.VEH_LIC_STATE_ID, COUNT(DISTINCT u.CRASH_ID) AS HNR_CRASH
FROM units u
WHERE u.VEH_HNR_FL = 'Y'
  AND NOT EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.CHARGE LIKE '%LICENSE%')
GROUP BY u.VEH_LIC_STATE_ID
"""


def hit_and_run_by_vehicle_state(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Hit-and-run crashes without a licence charge, per plate state of the hit-and-run unit."""
    hnr = units.where(F.col("VEH_HNR_FL") == "Y").select("CRASH_ID", "VEH_LIC_STATE_ID").distinct()
    kept = join_anti(hnr, licence_charge_crashes(charges))
    return kept.groupBy("VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("HNR_CRASH"))


# --- airbag_severity_counts ---------------------------------------------------

AIRBAG_SEVERITY_COUNTS_SQL = """
SELECT PRSN_AIRBAG_ID, PRSN_INJRY_SEV_ID, COUNT(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS persons
FROM persons GROUP BY PRSN_AIRBAG_ID, PRSN_INJRY_SEV_ID
"""


def airbag_severity_counts(persons: DataFrame) -> DataFrame:
    """Distinct persons per (airbag outcome, injury severity), NULL its own value."""
    return persons.groupBy("PRSN_AIRBAG_ID", "PRSN_INJRY_SEV_ID").agg(
        F.count_distinct(*PERSON_KEY).alias("persons")
    )


# --- vehicle_color_frequency --------------------------------------------------

VEHICLE_COLOR_FREQUENCY_SQL = """
WITH c AS (SELECT VEH_COLOR_ID, COUNT(*) AS units FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY VEH_COLOR_ID)
SELECT *, CAST(RANK() OVER (ORDER BY units DESC) AS INTEGER) AS "rank" FROM c
"""


def vehicle_color_frequency(units: DataFrame) -> DataFrame:
    """Known colours other than ``NA`` by unit rows, ranked over all colours."""
    counts = units.where(not_equal("VEH_COLOR_ID", "NA")).groupBy("VEH_COLOR_ID").agg(F.count(F.lit(1)).alias("units"))
    return rank_desc(counts, "units", "rank")


# --- unlicensed_driver_share_by_state -----------------------------------------

UNLICENSED_DRIVER_SHARE_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(DISTINCT CRASH_ID) AS crashes,
       COUNT(DISTINCT CASE WHEN DRVR_LIC_TYPE_ID = 'UNLICENSED' THEN CRASH_ID END) AS unlicensed_crashes,
       COUNT(DISTINCT CASE WHEN DRVR_LIC_TYPE_ID = 'UNLICENSED' THEN CRASH_ID END) / COUNT(DISTINCT CRASH_ID) AS unlicensed_share
FROM persons WHERE DRVR_LIC_STATE_ID IS NOT NULL GROUP BY DRVR_LIC_STATE_ID
"""


def unlicensed_driver_share_by_state(persons: DataFrame) -> DataFrame:
    """Per licence state (sentinels included): crashes, crashes with an unlicensed driver, share."""
    counts = distinct_with_flag(
        persons.where(F.col("DRVR_LIC_STATE_ID").isNotNull()),
        ["DRVR_LIC_STATE_ID"],
        ["CRASH_ID"],
        F.col("DRVR_LIC_TYPE_ID") == "UNLICENSED",
        "crashes",
        "unlicensed_crashes",
    )
    return counts.withColumn("unlicensed_share", F.col("unlicensed_crashes") / F.col("crashes"))


# --- damage_level_by_make -----------------------------------------------------

DAMAGE_LEVEL_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, VEH_DMAG_SCL_1_ID, COUNT(*) AS units, COUNT(DISTINCT CRASH_ID) AS crashes
FROM units GROUP BY VEH_MAKE_ID, VEH_DMAG_SCL_1_ID
"""


def damage_level_by_make(units: DataFrame) -> DataFrame:
    """Unit rows and distinct crashes per (make, primary damage level)."""
    return units.groupBy("VEH_MAKE_ID", "VEH_DMAG_SCL_1_ID").agg(
        F.count(F.lit(1)).alias("units"), F.count_distinct("CRASH_ID").alias("crashes")
    )


# --- crash_size_distribution --------------------------------------------------

CRASH_SIZE_DISTRIBUTION_SQL = """
SELECT unit_count, COUNT(*) AS crashes FROM (
  SELECT CRASH_ID, COUNT(DISTINCT UNIT_NBR) AS unit_count FROM units GROUP BY CRASH_ID
) GROUP BY unit_count
"""


def crash_size_distribution(units: DataFrame) -> DataFrame:
    """Number of crashes per count of distinct units in the crash."""
    sizes = units.groupBy("CRASH_ID").agg(F.count_distinct("UNIT_NBR").cast("long").alias("unit_count"))
    return sizes.groupBy("unit_count").agg(F.count(F.lit(1)).alias("crashes"))


# --- motorcycle_helmet_fatalities ---------------------------------------------

MOTORCYCLE_HELMET_FATALITIES_SQL = """
WITH riders AS (
  SELECT DISTINCT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_HELMET_ID, p.PRSN_INJRY_SEV_ID
  FROM persons p
  WHERE EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
                AND upper(trim(u.VEH_BODY_STYL_ID)) LIKE '%MOTORCYCLE%')
)
SELECT PRSN_HELMET_ID, COUNT(*) AS riders,
       COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
       COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') / COUNT(*) AS killed_share
FROM riders GROUP BY PRSN_HELMET_ID
"""


def motorcycle_helmet_fatalities(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Motorcycle riders per helmet status, how many were killed, and the killed share."""
    motorcycles = units.where(normalize_label("VEH_BODY_STYL_ID").contains("MOTORCYCLE")).select(*UNIT_KEY)
    riders = join_semi(persons, motorcycles, UNIT_KEY)
    counts = distinct_with_flag(
        riders, ["PRSN_HELMET_ID"], list(PERSON_KEY), F.col("PRSN_INJRY_SEV_ID") == KILLED, "riders", "killed"
    )
    return counts.withColumn("killed_share", F.col("killed") / F.col("riders"))


# --- driver_age_band_severity -------------------------------------------------

DRIVER_AGE_BAND_SEVERITY_SQL = """
WITH d AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID,
         CASE WHEN PRSN_AGE IS NULL OR PRSN_AGE < 1 THEN 'unknown'
              WHEN PRSN_AGE <= 15 THEN '1-15' WHEN PRSN_AGE <= 24 THEN '16-24'
              WHEN PRSN_AGE <= 44 THEN '25-44' WHEN PRSN_AGE <= 64 THEN '45-64' ELSE '65+' END AS age_band
  FROM persons WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
)
SELECT age_band, PRSN_INJRY_SEV_ID, COUNT(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS drivers
FROM d GROUP BY age_band, PRSN_INJRY_SEV_ID
"""


def driver_age_band_severity(persons: DataFrame) -> DataFrame:
    """Distinct drivers per age band and injury severity."""
    drivers = persons.where(F.col("PRSN_TYPE_ID").isin(*DRIVER_TYPES)).withColumn("age_band", age_band("PRSN_AGE"))
    return drivers.groupBy("age_band", "PRSN_INJRY_SEV_ID").agg(F.count_distinct(*PERSON_KEY).alias("drivers"))


# --- repeat_vehicle_crashes ---------------------------------------------------

VALID_VIN_SQL = (
    "CASE WHEN regexp_full_match(upper(trim(VIN)), '[0-9A-HJ-NPR-Z]{17}') "
    "AND upper(trim(VIN)) <> '00000000000000000' THEN upper(trim(VIN)) END"
)

REPEAT_VEHICLE_CRASHES_SQL = f"""
SELECT vin, COUNT(DISTINCT CRASH_ID) AS crashes, MIN(CRASH_ID) AS first_crash_id, MAX(CRASH_ID) AS last_crash_id
FROM (SELECT {VALID_VIN_SQL} AS vin, CRASH_ID FROM units)
WHERE vin IS NOT NULL
GROUP BY vin HAVING COUNT(DISTINCT CRASH_ID) >= 2
"""


def repeat_vehicle_crashes(units: DataFrame) -> DataFrame:
    """Valid VINs found in at least two distinct crashes, with the first and last crash key."""
    vins = units.select(valid_vin("VIN").alias("vin"), "CRASH_ID").where(F.col("vin").isNotNull())
    counts = vins.groupBy("vin").agg(
        F.count_distinct("CRASH_ID").alias("crashes"),
        F.min("CRASH_ID").alias("first_crash_id"),
        F.max("CRASH_ID").alias("last_crash_id"),
    )
    return counts.where(F.col("crashes") >= 2)


# --- endorsement_restriction_summary ------------------------------------------

ENDORSEMENT_RESTRICTION_SUMMARY_SQL = """
WITH codes AS (
  SELECT 'endorsement' AS kind, DRVR_LIC_ENDORS_ID AS code, CRASH_ID, UNIT_NBR FROM endorsements
  UNION ALL
  SELECT 'restriction' AS kind, DRVR_LIC_RESTRIC_ID AS code, CRASH_ID, UNIT_NBR FROM restrictions
)
SELECT kind, code, COUNT(DISTINCT (CRASH_ID, UNIT_NBR)) AS units, COUNT(DISTINCT CRASH_ID) AS crashes
FROM codes GROUP BY kind, code
"""


def endorsement_restriction_summary(endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Distinct units and crashes per licence endorsement or restriction code."""
    codes = endorsements.select(
        F.lit("endorsement").alias("kind"), F.col("DRVR_LIC_ENDORS_ID").alias("code"), *UNIT_KEY
    ).unionByName(
        restrictions.select(F.lit("restriction").alias("kind"), F.col("DRVR_LIC_RESTRIC_ID").alias("code"), *UNIT_KEY)
    )
    return count_distinct_nested(codes, ["kind", "code"], "CRASH_ID", ["UNIT_NBR"], "units", "crashes")


