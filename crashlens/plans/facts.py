"""One wide row per person, with their own unit, crash, charges and licence codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans.timeline import LATEST_CRASHES_SQL, latest_versions

PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
UNIT_FACTS = (
    "UNIT_DESC_ID", "VEH_MAKE_ID", "VEH_MOD_YEAR", "VEH_BODY_STYL_ID", "VEH_HNR_FL", "VEH_DMAG_SCL_1_ID", "CONTRIB_FACTR_1_ID",
)
CRASH_FACTS = ("CRASH_TS", "CRASH_SEV_ID", "CNTY_NAME", "CRASH_SPEED_LIMIT", "WTHR_COND_ID", "LIGHT_COND_ID")


def _sorted_list_sql(table: str, column: str, keys: tuple[str, ...]) -> str:
    match = " AND ".join(f"x.{key} = p.{key}" for key in keys)
    return f"COALESCE((SELECT list(DISTINCT {column} ORDER BY {column}) FROM {table} x WHERE {match} AND {column} IS NOT NULL), [])"


PERSON_CRASH_FACTS_SQL = f"""
WITH latest AS ({LATEST_CRASHES_SQL}), people AS (SELECT DISTINCT * FROM persons), involved AS (SELECT DISTINCT * FROM units)
SELECT p.*, {", ".join(f"u.{c}" for c in UNIT_FACTS)}, l.CRASH_TS AT TIME ZONE 'UTC' AS CRASH_TS,
       {", ".join(f"l.{c}" for c in CRASH_FACTS[1:])},
       {_sorted_list_sql("charges", "CHARGE", PERSON_KEY)} AS charges,
       {_sorted_list_sql("endorsements", "DRVR_LIC_ENDORS_ID", UNIT_KEY)} AS endorsements,
       {_sorted_list_sql("restrictions", "DRVR_LIC_RESTRIC_ID", UNIT_KEY)} AS restrictions
FROM people p
LEFT JOIN involved u ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
LEFT JOIN latest l ON l.CRASH_ID = p.CRASH_ID
"""


def _gathered(keys: tuple[str, ...], rows: DataFrame, lists: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``rows`` once per key, as ``record``, and per list the different values that another table has for the key.

    All tables meet in one aggregation.  Repeats collapse in the tasks that read
    them, and a key with many values never multiplies rows.
    """
    record = F.struct(*(name for name in rows.columns if name not in keys))
    empty = rows.select(record.alias("record")).schema["record"].dataType
    parts = [rows.select(*keys, record.alias("record"), *(F.lit(None).cast("string").alias(name) for name in lists))]
    for own, (table, column) in lists.items():
        values = (F.col(column).alias(name) if name == own else F.lit(None).cast("string").alias(name) for name in lists)
        parts.append(table.dropna(subset=[*keys, column]).select(*keys, F.lit(None).cast(empty).alias("record"), *values))
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.groupBy(*keys).agg(F.max("record").alias("record"), *(F.array_sort(F.collect_set(name)).alias(name) for name in lists))


def person_crash_facts(
    crashes: DataFrame, units: DataFrame, persons: DataFrame, charges: DataFrame, endorsements: DataFrame, restrictions: DataFrame
) -> DataFrame:
    """One row per person key, all persons columns unchanged.

    Columns of a unit or crash that has no row are NULL.  ``charges``,
    ``endorsements`` and ``restrictions`` are sorted lists of different values,
    empty where there are none.
    """
    people = _gathered(PERSON_KEY, persons, {"charges": (charges, "CHARGE")}).where(F.col("record").isNotNull())
    people = people.select(*PERSON_KEY, "record.*", "charges")
    licence_codes = {"endorsements": (endorsements, "DRVR_LIC_ENDORS_ID"), "restrictions": (restrictions, "DRVR_LIC_RESTRIC_ID")}
    involved = _gathered(UNIT_KEY, units.select(*UNIT_KEY, *UNIT_FACTS), licence_codes)
    involved = involved.select(*UNIT_KEY, *(F.col(f"record.{name}").alias(name) for name in UNIT_FACTS), *licence_codes)
    latest = latest_versions(crashes.select("CRASH_ID", "LAST_UPDT_TS", *CRASH_FACTS)).drop("LAST_UPDT_TS")
    none = F.array().cast("array<string>")
    return (
        people.join(involved, list(UNIT_KEY), "left")
        .join(latest, "CRASH_ID", "left")
        .select(
            *persons.columns, *UNIT_FACTS, *CRASH_FACTS, "charges", *(F.coalesce(name, none).alias(name) for name in licence_codes)
        )
    )
