"""Person records fit for publication: nobody stands out by the traits that outsiders may know."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.codes import zip5
from crashlens.functions.time import utc_year
from crashlens.plans.facts import PERSON_KEY
from crashlens.plans.timeline import LATEST_CRASHES_SQL, latest_versions

TRAITS = ("crash_year", "CNTY_NAME", "age_from", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "zip3")
#: Traits in the order in which they are given up for persons who would stand out.
HIDDEN_IN_TURN = ("zip3", "CNTY_NAME", "PRSN_ETHNICITY_ID", "age_from", "PRSN_GNDR_ID")
RELEASED_FACTS = ("PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID")
#: Persons who must share a combination of traits before it is published.
GROUP_SIZE = 10


def _release_sql() -> str:
    """One step per round: who is released, and who goes on with a trait less."""
    steps, columns = [], ", ".join((*TRAITS, *RELEASED_FACTS))
    for turn in range(len(HIDDEN_IN_TURN) + 1):
        hidden = f" REPLACE (NULL AS {HIDDEN_IN_TURN[turn - 1]})" if turn else ""
        source = f"(SELECT *{hidden} FROM round{turn - 1} WHERE alike < {GROUP_SIZE})" if turn else "described"
        steps.append(f"round{turn} AS MATERIALIZED (SELECT {columns}, COUNT(*) OVER (PARTITION BY {', '.join(TRAITS)}) AS alike FROM {source})")
    released = " UNION ALL ".join(f"SELECT * EXCLUDE (alike) FROM round{turn} WHERE alike >= {GROUP_SIZE}" for turn in range(len(steps)))
    return f"""
WITH latest AS ({LATEST_CRASHES_SQL}), people AS (SELECT DISTINCT ON ({", ".join(PERSON_KEY)}) * FROM persons), described AS (
  SELECT CAST(year(l.CRASH_TS AT TIME ZONE 'UTC') AS INTEGER) AS crash_year, l.CNTY_NAME,
         CASE WHEN PRSN_AGE >= 1 THEN CAST(PRSN_AGE // 10 * 10 AS INTEGER) END AS age_from, PRSN_GNDR_ID, PRSN_ETHNICITY_ID,
         CASE WHEN regexp_full_match(trim(DRVR_ZIP), '[0-9]{{5}}(-[0-9]{{4}})?') THEN left(trim(DRVR_ZIP), 3) END AS zip3,
         {", ".join(RELEASED_FACTS)}
  FROM people p LEFT JOIN latest l ON l.CRASH_ID = p.CRASH_ID
), {", ".join(steps)}
{released}
"""


PUBLIC_PERSON_RELEASE_SQL = _release_sql()


def described_persons(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Each person once, with the traits that outsiders may know and the facts to publish, without identifiers."""
    latest = latest_versions(crashes.select("CRASH_ID", "LAST_UPDT_TS", "CRASH_TS", "CNTY_NAME"))
    where_and_when = latest.select("CRASH_ID", utc_year("CRASH_TS").alias("crash_year"), "CNTY_NAME")
    age = F.when(F.col("PRSN_AGE") >= 1, F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int")
    people = persons.dropDuplicates(list(PERSON_KEY)).withColumns({"age_from": age, "zip3": F.substring(zip5("DRVR_ZIP"), 1, 3)})
    return people.join(where_and_when, "CRASH_ID", "left").select(*TRAITS, *RELEASED_FACTS)


def public_traits(combinations: DataFrame, size: int = GROUP_SIZE) -> DataFrame:
    """What may be published of each combination of traits; combinations to withhold are left out.

    ``combinations`` has the traits and ``persons``, how many have them.  Returns
    the traits and ``public``, a struct of those that may be shown.  In each round
    combinations shared by ``size`` persons are settled, and the others give up
    one trait more.

    Windows stay small: in a round, fewer than ``size`` persons are left for each
    value of the trait given up, and settled combinations keep to themselves.
    """
    shown = [f"_{trait}" for trait in TRAITS]
    rows = combinations.withColumns({f"_{trait}": F.col(trait) for trait in TRAITS} | {"_settled": F.col("persons") >= size})
    for hidden in HIDDEN_IN_TURN:
        rows = rows.withColumn(f"_{hidden}", F.when(F.col("_settled"), F.col(f"_{hidden}")))
        alike = F.sum("persons").over(Window.partitionBy("_settled", *shown))
        rows = rows.withColumn("_settled", F.col("_settled") | (alike >= size))
    return rows.where("_settled").select(*TRAITS, F.struct(*(F.col(f"_{trait}").alias(trait) for trait in TRAITS)).alias("public"))


def public_person_release(described: DataFrame, size: int = GROUP_SIZE) -> DataFrame:
    """Persons with at least ``size`` - 1 others who look the same; traits are hidden until that is so.

    ``described`` is read twice (see :func:`described_persons`), so store it first.
    Persons who stand out even by the year alone are withheld.
    """
    public = public_traits(described.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("persons")), size)
    public = public.select(*(F.col(trait).alias(f"_{trait}") for trait in TRAITS), "public")
    same = reduce(lambda a, b: a & b, (F.col(trait).eqNullSafe(F.col(f"_{trait}")) for trait in TRAITS))
    return described.join(public, same).select("public.*", *RELEASED_FACTS)
