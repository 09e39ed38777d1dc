"""What fatal crashes have in common: recorded circumstances, and words of the investigators.

Each value is compared with all other crashes: the risk ratio is the fatal share
of the crashes that have it divided by the fatal share of those that do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.aggregates import count_where
from crashlens.plans.timeline import FATAL_SEVERITY, LATEST_CRASHES_SQL, latest_versions

_RISK_RATIO_SQL = """
  CASE WHEN (SELECT COUNT(*) FROM used) > crashes AND (SELECT COUNT(*) FILTER (WHERE fatal) FROM used) > fatal_crashes
       THEN fatal_crashes / crashes
            / (((SELECT COUNT(*) FILTER (WHERE fatal) FROM used) - fatal_crashes)
               / ((SELECT COUNT(*) FROM used) - crashes)) END AS risk_ratio"""


def with_risk_ratio(counted: DataFrame, used: DataFrame) -> DataFrame:
    """Add ``risk_ratio`` to rows with ``crashes`` and ``fatal_crashes``; NULL if no other crash is fatal.

    ``used`` has one row per crash and the column ``fatal``.
    """
    total = used.agg(F.count(F.lit(1)).alias("crashes"), count_where(F.col("fatal")).alias("fatal")).first()
    others = F.lit(total["crashes"]) - F.col("crashes")
    fatal_others = F.lit(total["fatal"]) - F.col("fatal_crashes")
    ratio = F.col("fatal_crashes") / F.col("crashes") / (fatal_others / others)
    return counted.withColumn("risk_ratio", F.when((others > 0) & (fatal_others > 0), ratio))


def _counted(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("crashes"), count_where(F.col("fatal")).alias("fatal_crashes"))


def _latest_with_outcome(crashes: DataFrame, *columns: str) -> DataFrame:
    latest = latest_versions(crashes.select("CRASH_ID", "LAST_UPDT_TS", "CRASH_SEV_ID", *columns))
    fatal = F.coalesce(F.col("CRASH_SEV_ID") == FATAL_SEVERITY, F.lit(False))
    return latest.select("CRASH_ID", fatal.alias("fatal"), *columns)


# --- fatal_crash_risk_factors -------------------------------------------------

#: Circumstances recorded once per crash.
CRASH_FACTORS = ("WTHR_COND_ID", "LIGHT_COND_ID", "CRASH_SPEED_LIMIT")

FATAL_CRASH_RISK_FACTORS_SQL = f"""
WITH latest AS ({LATEST_CRASHES_SQL}), used AS (
  SELECT *, COALESCE(CRASH_SEV_ID = 'K - FATAL INJURY', FALSE) AS fatal FROM latest
), valued AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS factor, CAST({c} AS VARCHAR) AS value, fatal FROM used" for c in CRASH_FACTORS)}
  UNION ALL
  SELECT 'CONTRIB_FACTR_1_ID', CONTRIB_FACTR_1_ID, fatal
  FROM (SELECT DISTINCT CRASH_ID, CONTRIB_FACTR_1_ID FROM units) JOIN used USING (CRASH_ID)
), counted AS (
  SELECT factor, value, COUNT(*) AS crashes, COUNT(*) FILTER (WHERE fatal) AS fatal_crashes FROM valued GROUP BY factor, value
)
SELECT *, {_RISK_RATIO_SQL} FROM counted
"""


def fatal_crash_risk_factors(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and risk ratio per value of weather, light, speed limit and contributing factor.

    A crash counts once under each different contributing factor of its units.
    NULL is a value of its own.
    """
    used = _latest_with_outcome(crashes, *CRASH_FACTORS)
    pairs = [F.struct(F.lit(name).alias("factor"), F.col(name).cast("string").alias("value")) for name in CRASH_FACTORS]
    of_crash = used.select("fatal", F.inline(F.array(*pairs)))
    of_units = units.select("CRASH_ID", F.col("CONTRIB_FACTR_1_ID").alias("value")).distinct().join(used.select("CRASH_ID", "fatal"), "CRASH_ID")
    of_units = of_units.select("fatal", F.lit("CONTRIB_FACTR_1_ID").alias("factor"), "value")
    return with_risk_ratio(_counted(of_crash.unionByName(of_units), "factor", "value"), used)


# --- fatal_narrative_words ----------------------------------------------------

FATAL_NARRATIVE_WORDS_SQL = f"""
WITH latest AS ({LATEST_CRASHES_SQL}), used AS (
  SELECT CRASH_ID, INVESTIGATOR_NARRATIVE AS narrative, COALESCE(CRASH_SEV_ID = 'K - FATAL INJURY', FALSE) AS fatal
  FROM latest WHERE INVESTIGATOR_NARRATIVE IS NOT NULL
), words AS (
  SELECT DISTINCT CRASH_ID, fatal, upper(unnest(regexp_extract_all(narrative, '\\p{{L}}+'))) AS word FROM used
), counted AS (
  SELECT word, COUNT(*) AS crashes, COUNT(*) FILTER (WHERE fatal) AS fatal_crashes FROM words GROUP BY word
)
SELECT *, {_RISK_RATIO_SQL} FROM counted
"""


def fatal_narrative_words(crashes: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and risk ratio per word of the latest narratives.

    Words are runs of letters of any script, upper-cased; each crash counts once
    per word.  Crashes without a narrative are not among the others.
    """
    used = _latest_with_outcome(crashes, "INVESTIGATOR_NARRATIVE").where(F.col("INVESTIGATOR_NARRATIVE").isNotNull())
    words = F.regexp_extract_all("INVESTIGATOR_NARRATIVE", F.lit(r"\p{L}+"), F.lit(0))
    said = used.select("fatal", F.explode(F.array_distinct(F.transform(words, F.upper))).alias("word"))
    return with_risk_ratio(_counted(said, "word"), used)
