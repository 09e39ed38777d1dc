"""The ten crash analyses and their variants.

Each analysis is a pure function from extract DataFrames to one result
DataFrame, with the output columns and names of the published report.  Label
tests are exact and case-sensitive; sentinels such as ``NA`` are ordinary
values unless an analysis excludes them; top-k ties are broken by the group
key ascending.

Plans are written for partitioned data of any size:

* existence conditions (a licence charge, a damage record, a speeding charge)
  are semi- or anti-joins on ``CRASH_ID`` and never multiply rows;
* analyses whose answer counts same-crash person/unit pairs aggregate each side
  per crash first and multiply the counts, so a crash with ``p`` persons and
  ``u`` units contributes ``p * u`` without materialising the pairs;
* top-k is ``orderBy`` + ``limit`` and rank bands filter the rank directly, so
  no global sort or single-task window over all groups is needed.

Each ``*_SQL`` constant states the same result as plain SQL over tables named
``persons``, ``units``, ``charges`` and ``damages``; the tests run it on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.numbers import cast_count
from crashlens.functions.text import contains_text
from crashlens.operators.aggregates import count_distinct
from crashlens.operators.filters import none_of, not_equal, one_of
from crashlens.operators.joins import CRASH_KEY, UNIT_KEY, join_anti, join_semi
from crashlens.operators.ranking import frequent_values, rank_band, top_k, top_per_group

# Damage scale values that count as heavy damage.
HEAVY_DAMAGE = ("DAMAGED 4", "DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")
# Licence states left out of the state ranking.
EXCLUDED_LICENCE_STATES = ("NA", "OTHER", "Unknown")
# Plate states treated as unknown.
EXCLUDED_PLATE_STATES = ("NA", "98")


# --- 1: crashes with a male person row recording more than two deaths --------

MALE_FATAL_CRASHES_SQL = """
SELECT CRASH_ID, COUNT(DISTINCT CRASH_ID) AS "count(DISTINCT CRASH_ID)"
FROM persons
WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2
GROUP BY CRASH_ID
"""


def male_fatal_crashes(persons: DataFrame, death_threshold: int = 2) -> DataFrame:
    """One row per crash having a single ``MALE`` person row with ``DEATH_CNT`` above the threshold.

    The threshold applies to one person row, not to the crash total, and the
    second column, a distinct count of the grouping key, is always 1.  The
    crash-total reading is :func:`male_fatal_crashes_by_total`.
    """
    kept = persons.where((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") > death_threshold))
    return kept.groupBy("CRASH_ID").agg(F.count_distinct("CRASH_ID").alias("count(DISTINCT CRASH_ID)"))


MALE_FATAL_CRASHES_BY_TOTAL_SQL = """
SELECT CRASH_ID, CAST(SUM(DEATH_CNT) AS BIGINT) AS MALE_DEATH_CNT
FROM persons
WHERE PRSN_GNDR_ID = 'MALE'
GROUP BY CRASH_ID
HAVING SUM(DEATH_CNT) > 2
"""


def male_fatal_crashes_by_total(persons: DataFrame, death_threshold: int = 2) -> DataFrame:
    """Crashes whose ``MALE`` person rows together record more than ``death_threshold`` deaths."""
    totals = (
        persons.where(F.col("PRSN_GNDR_ID") == "MALE")
        .groupBy("CRASH_ID")
        .agg(F.sum("DEATH_CNT").cast("long").alias("MALE_DEATH_CNT"))
    )
    return totals.where(F.col("MALE_DEATH_CNT") > death_threshold)


# --- 2: crashes with a motorcycle ---------------------------------------------

TWO_WHEELER_CRASHES_SQL = """
SELECT COUNT(DISTINCT CRASH_ID) AS Two_Wheeler_Acccident_Count
FROM units
WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'
"""


def two_wheeler_crashes(units: DataFrame, body_text: str = "MOTORCYCLE") -> DataFrame:
    """Distinct crashes with a unit whose body style contains ``body_text`` (case-sensitive)."""
    motorcycles = units.where(contains_text("VEH_BODY_STYL_ID", body_text))
    return count_distinct(motorcycles, "CRASH_ID", "Two_Wheeler_Acccident_Count")


# --- 3: makes paired with killed persons whose airbag did not deploy ----------

NO_AIRBAG_DEATH_MAKES_SQL = """
SELECT u.VEH_MAKE_ID, COUNT(*) AS TOT_DTH
FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID
WHERE p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND u.VEH_MAKE_ID <> 'NA'
GROUP BY u.VEH_MAKE_ID
ORDER BY TOT_DTH DESC, u.VEH_MAKE_ID ASC
LIMIT 5
"""

NO_AIRBAG_DEATH_MAKES_SAME_UNIT_SQL = """
SELECT u.VEH_MAKE_ID, COUNT(*) AS TOT_DTH
FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND u.VEH_MAKE_ID <> 'NA'
GROUP BY u.VEH_MAKE_ID
ORDER BY TOT_DTH DESC, u.VEH_MAKE_ID ASC
LIMIT 5
"""


def _pair_counts(
    persons: DataFrame,
    units: DataFrame,
    person_key: str | None,
    unit_key: str,
    on: tuple[str, ...],
    name: str,
) -> DataFrame:
    """Number of joined person/unit pairs per (unit_key[, person_key]) without building the pairs.

    Each side is counted per join key and label first; the join then pairs
    those counts and the product is summed.  The join fans out by distinct
    labels per crash, not by rows, so a crash with thousands of rows stays
    small.
    """
    p_keys = list(on) + ([person_key] if person_key else [])
    p_side = persons.groupBy(*p_keys).agg(F.count(F.lit(1)).alias("_p"))
    u_side = units.groupBy(*on, unit_key).agg(F.count(F.lit(1)).alias("_u"))
    out_keys = [unit_key] + ([person_key] if person_key else [])
    return (
        p_side.join(u_side, list(on), "inner")
        .groupBy(*out_keys)
        .agg(F.sum(F.col("_p") * F.col("_u")).cast("long").alias(name))
    )


def no_airbag_death_makes(persons: DataFrame, units: DataFrame, k: int = 5, same_unit: bool = False) -> DataFrame:
    """Top ``k`` makes by same-crash pairs with killed persons whose airbag did not deploy.

    A death in a three-vehicle crash is credited to all three vehicles, and
    repeated rows pair again.  With ``same_unit`` a person pairs only with the
    unit they belong to.
    """
    killed = persons.where((F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED") & (F.col("PRSN_INJRY_SEV_ID") == "KILLED"))
    makes = units.where(not_equal("VEH_MAKE_ID", "NA"))
    on = UNIT_KEY if same_unit else CRASH_KEY
    totals = _pair_counts(killed, makes, None, "VEH_MAKE_ID", on, "TOT_DTH")
    return top_k(totals, "TOT_DTH", k, "VEH_MAKE_ID")


def no_airbag_death_makes_same_unit(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """:func:`no_airbag_death_makes` with each person credited only to their own unit."""
    return no_airbag_death_makes(persons, units, k=k, same_unit=True)


# --- 4: hit-and-run crashes without a licence charge --------------------------

HIT_AND_RUN_CRASHES_SQL = """
SELECT COUNT(DISTINCT u.CRASH_ID) AS HNR_CRASH
FROM units u
WHERE u.VEH_HNR_FL = 'Y'
  AND NOT EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.CHARGE LIKE '%LICENSE%')
"""


def licence_charge_crashes(charges: DataFrame, charge_text: str = "LICENSE") -> DataFrame:
    """Crash keys having a charge whose text contains ``charge_text`` (case-sensitive)."""
    return charges.where(contains_text("CHARGE", charge_text)).select("CRASH_ID")


def hit_and_run_crashes(units: DataFrame, charges: DataFrame, charge_text: str = "LICENSE") -> DataFrame:
    """Distinct crashes with a ``VEH_HNR_FL = 'Y'`` unit and no charge mentioning a licence."""
    hnr = units.where(F.col("VEH_HNR_FL") == "Y").select("CRASH_ID").distinct()
    kept = join_anti(hnr, licence_charge_crashes(charges, charge_text))
    return kept.agg(F.count("CRASH_ID").alias("HNR_CRASH"))


# --- 5: licence state with most crashes among non-female person rows ----------

TOP_NON_FEMALE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(DISTINCT CRASH_ID) AS Crash_Count
FROM persons
WHERE PRSN_GNDR_ID <> 'FEMALE' AND DRVR_LIC_STATE_ID NOT IN ('NA', 'OTHER', 'Unknown')
GROUP BY DRVR_LIC_STATE_ID
ORDER BY Crash_Count DESC, DRVR_LIC_STATE_ID ASC
LIMIT 1
"""


def non_female_state_rows(persons: DataFrame) -> DataFrame:
    """Person rows of known, non-female gender with a known licence state."""
    return persons.where(
        not_equal("PRSN_GNDR_ID", "FEMALE") & none_of("DRVR_LIC_STATE_ID", *EXCLUDED_LICENCE_STATES)
    )


def top_non_female_state(persons: DataFrame) -> DataFrame:
    """The licence state with most distinct crashes over non-female person rows."""
    counts = (
        non_female_state_rows(persons)
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count_distinct("CRASH_ID").alias("Crash_Count"))
    )
    return top_k(counts, "Crash_Count", 1, "DRVR_LIC_STATE_ID")


# --- 6: makes ranked third to fifth by casualties -----------------------------

CASUALTY_RANK_MAKES_SQL = """
WITH parsed AS (
  SELECT VEH_MAKE_ID,
         CASE WHEN regexp_full_match(trim(DEATH_CNT), '[+-]?[0-9]+') THEN TRY_CAST(trim(DEATH_CNT) AS INTEGER) END
       + CASE WHEN regexp_full_match(trim(TOT_INJRY_CNT), '[+-]?[0-9]+') THEN TRY_CAST(trim(TOT_INJRY_CNT) AS INTEGER) END
         AS casualties
  FROM units
), totals AS (
  SELECT VEH_MAKE_ID, CAST(SUM(casualties) AS BIGINT) AS TOT_PRSN FROM parsed GROUP BY VEH_MAKE_ID
), ranked AS (
  SELECT VEH_MAKE_ID, TOT_PRSN, CAST(RANK() OVER (ORDER BY TOT_PRSN DESC NULLS LAST) AS INTEGER) AS "Rank"
  FROM totals
)
SELECT * FROM ranked WHERE "Rank" BETWEEN 3 AND 5
"""


def casualty_rank_makes(units: DataFrame, low: int = 3, high: int = 5) -> DataFrame:
    """Makes whose rank by total deaths plus injuries lies in ``[low, high]``.

    Counts are parsed strictly (``NA`` and blanks give NULL); a NULL in either
    count voids that row's total; the ``NA`` and NULL makes take part.
    """
    casualties = cast_count("DEATH_CNT") + cast_count("TOT_INJRY_CNT")
    totals = units.groupBy("VEH_MAKE_ID").agg(F.sum(casualties).cast("long").alias("TOT_PRSN"))
    return rank_band(totals, "TOT_PRSN", low, high, name="Rank")


# --- 7: the ethnicity most often paired with each make ------------------------

TOP_ETHNICITY_BY_MAKE_SQL = """
WITH pairs AS (
  SELECT u.VEH_MAKE_ID, p.PRSN_ETHNICITY_ID, COUNT(*) AS n
  FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID
  GROUP BY u.VEH_MAKE_ID, p.PRSN_ETHNICITY_ID
), ranked AS (
  SELECT *, RANK() OVER (PARTITION BY VEH_MAKE_ID ORDER BY n DESC) AS r FROM pairs
)
SELECT VEH_MAKE_ID, PRSN_ETHNICITY_ID FROM ranked WHERE r = 1
"""

TOP_ETHNICITY_BY_MAKE_SAME_UNIT_SQL = """
WITH pairs AS (
  SELECT u.VEH_MAKE_ID, p.PRSN_ETHNICITY_ID, COUNT(*) AS n
  FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  GROUP BY u.VEH_MAKE_ID, p.PRSN_ETHNICITY_ID
), ranked AS (
  SELECT *, RANK() OVER (PARTITION BY VEH_MAKE_ID ORDER BY n DESC) AS r FROM pairs
)
SELECT VEH_MAKE_ID, PRSN_ETHNICITY_ID FROM ranked WHERE r = 1
"""

TOP_ETHNICITIES_PER_MAKE_SQL = """
WITH pairs AS (
  SELECT u.VEH_MAKE_ID, p.PRSN_ETHNICITY_ID, COUNT(*) AS pair_count
  FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID
  GROUP BY u.VEH_MAKE_ID, p.PRSN_ETHNICITY_ID
), ranked AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY VEH_MAKE_ID ORDER BY pair_count DESC) AS INTEGER) AS "rank" FROM pairs
)
SELECT VEH_MAKE_ID, PRSN_ETHNICITY_ID, pair_count, "rank" FROM ranked WHERE "rank" <= 3
"""


def ethnicity_pair_counts(persons: DataFrame, units: DataFrame, same_unit: bool = False) -> DataFrame:
    """Same-crash (or same-unit) person/unit pairs per make and ethnicity, NULL a group on both sides."""
    on = UNIT_KEY if same_unit else CRASH_KEY
    return _pair_counts(persons, units, "PRSN_ETHNICITY_ID", "VEH_MAKE_ID", on, "pair_count")


def top_ethnicities_per_make(persons: DataFrame, units: DataFrame, n: int = 3, same_unit: bool = False) -> DataFrame:
    """Per make, the ethnicities ranked at most ``n`` by pair count, ties kept."""
    pairs = ethnicity_pair_counts(persons, units, same_unit)
    return top_per_group(pairs, "VEH_MAKE_ID", "pair_count", n, name="rank")


def top_ethnicity_by_make(persons: DataFrame, units: DataFrame, same_unit: bool = False) -> DataFrame:
    """Per make, every ethnicity with the make's largest pair count (ties give several rows)."""
    return top_ethnicities_per_make(persons, units, 1, same_unit).select("VEH_MAKE_ID", "PRSN_ETHNICITY_ID")


def top_ethnicity_by_make_same_unit(persons: DataFrame, units: DataFrame) -> DataFrame:
    """:func:`top_ethnicity_by_make` pairing each person only with their own unit."""
    return top_ethnicity_by_make(persons, units, same_unit=True)


# --- 8: ZIP codes with most alcohol-positive person rows ----------------------

ALCOHOL_ZIP_CODES_SQL = """
SELECT DRVR_ZIP FROM (
  SELECT DRVR_ZIP, COUNT(*) AS n
  FROM persons
  WHERE PRSN_ALC_RSLT_ID = 'Positive' AND DRVR_ZIP IS NOT NULL
  GROUP BY DRVR_ZIP
  ORDER BY n DESC, DRVR_ZIP ASC
  LIMIT 5
)
"""


def alcohol_positive_rows(persons: DataFrame) -> DataFrame:
    """Person rows with an exact ``Positive`` alcohol result and a known ZIP."""
    return persons.where((F.col("PRSN_ALC_RSLT_ID") == "Positive") & F.col("DRVR_ZIP").isNotNull())


def alcohol_zip_counts(persons: DataFrame) -> DataFrame:
    """Positive person rows per exact ZIP text (repeats counted again)."""
    return alcohol_positive_rows(persons).groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("positive_rows"))


def alcohol_zip_codes(persons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` ZIP texts with most alcohol-positive person rows; the count is not output."""
    return top_k(alcohol_zip_counts(persons), "positive_rows", k, "DRVR_ZIP").select("DRVR_ZIP")


# --- 9: insured, heavily damaged crashes without a damage record --------------

NO_DAMAGE_RECORD_CRASHES_SQL = """
SELECT COUNT(DISTINCT u.CRASH_ID) AS NO_DAMAGE_CRASH
FROM units u
WHERE u.FIN_RESP_TYPE_ID <> 'NA'
  AND u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 4', 'DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
  AND NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID)
"""

NO_DAMAGE_RECORD_CRASHES_BOTH_SCALES_SQL = """
SELECT COUNT(DISTINCT u.CRASH_ID) AS NO_DAMAGE_CRASH
FROM units u
WHERE u.FIN_RESP_TYPE_ID <> 'NA'
  AND (u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 4', 'DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
       OR u.VEH_DMAG_SCL_2_ID IN ('DAMAGED 4', 'DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
  AND NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID)
"""


def no_damage_record_crashes(
    units: DataFrame,
    damages: DataFrame,
    damage_columns: tuple[str, ...] = ("VEH_DMAG_SCL_1_ID",),
) -> DataFrame:
    """Distinct insured crashes with heavy damage on a unit and no ``damages`` row at all.

    ``damage_columns`` lists the damage scales tested; a unit qualifies when any
    of them holds a heavy-damage value.
    """
    heavy = one_of(damage_columns[0], *HEAVY_DAMAGE)
    for column in damage_columns[1:]:
        heavy = heavy | one_of(column, *HEAVY_DAMAGE)
    insured = units.where(not_equal("FIN_RESP_TYPE_ID", "NA") & heavy).select("CRASH_ID").distinct()
    return join_anti(insured, damages).agg(F.count("CRASH_ID").alias("NO_DAMAGE_CRASH"))


def no_damage_record_crashes_both_scales(units: DataFrame, damages: DataFrame) -> DataFrame:
    """:func:`no_damage_record_crashes` testing both damage scales."""
    return no_damage_record_crashes(units, damages, ("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"))


# --- 10: makes in speeding crashes with a licensed person ---------------------

SPEEDING_MAKES_SQL = """
SELECT u.VEH_MAKE_ID, COUNT(DISTINCT u.CRASH_ID) AS Crash_Count
FROM units u
JOIN persons p ON p.CRASH_ID = u.CRASH_ID
JOIN charges c ON c.CRASH_ID = u.CRASH_ID
WHERE c.CHARGE LIKE '%SPEED%'
  AND u.VEH_COLOR_ID <> 'NA'
  AND u.VEH_LIC_STATE_ID NOT IN ('NA', '98')
  AND p.DRVR_LIC_TYPE_ID <> 'UNLICENSED'
GROUP BY u.VEH_MAKE_ID
ORDER BY Crash_Count DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""

SPEEDING_MAKES_TOP_COLORS_STATES_SQL = """
WITH colors AS (
  SELECT VEH_COLOR_ID FROM (
    SELECT VEH_COLOR_ID, RANK() OVER (ORDER BY COUNT(*) DESC) AS r
    FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY VEH_COLOR_ID
  ) WHERE r <= 10
), states AS (
  SELECT VEH_LIC_STATE_ID FROM (
    SELECT VEH_LIC_STATE_ID, RANK() OVER (ORDER BY COUNT(*) DESC) AS r
    FROM units WHERE VEH_LIC_STATE_ID NOT IN ('NA', '98') GROUP BY VEH_LIC_STATE_ID
  ) WHERE r <= 25
)
SELECT u.VEH_MAKE_ID, COUNT(DISTINCT u.CRASH_ID) AS Crash_Count
FROM units u
JOIN persons p ON p.CRASH_ID = u.CRASH_ID
JOIN charges c ON c.CRASH_ID = u.CRASH_ID
WHERE c.CHARGE LIKE '%SPEED%'
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colors)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
  AND p.DRVR_LIC_TYPE_ID <> 'UNLICENSED'
GROUP BY u.VEH_MAKE_ID
ORDER BY Crash_Count DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""


def speeding_makes(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    k: int = 5,
    top_colors: int | None = None,
    top_states: int | None = None,
) -> DataFrame:
    """Top ``k`` makes by distinct crashes with a speeding charge and a licensed person.

    The unit must have a known colour and plate state; the charge and the
    licensed person may belong to any unit of the crash.  ``top_colors`` and
    ``top_states`` further restrict units to the most frequent colours and plate
    states (ranked by unit rows, ties at the cut kept).  All conditions are
    semi-joins inside one lazy plan: no value list is collected.
    """
    candidates = units.where(
        not_equal("VEH_COLOR_ID", "NA") & none_of("VEH_LIC_STATE_ID", *EXCLUDED_PLATE_STATES)
    ).select("CRASH_ID", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
    if top_colors is not None:
        colors = frequent_values(units, "VEH_COLOR_ID", ("NA",), top_colors)
        candidates = join_semi(candidates, colors, ("VEH_COLOR_ID",))
    if top_states is not None:
        states = frequent_values(units, "VEH_LIC_STATE_ID", EXCLUDED_PLATE_STATES, top_states)
        candidates = join_semi(candidates, states, ("VEH_LIC_STATE_ID",))
    speeding = charges.where(contains_text("CHARGE", "SPEED")).select("CRASH_ID")
    licensed = persons.where(not_equal("DRVR_LIC_TYPE_ID", "UNLICENSED")).select("CRASH_ID")
    crash_makes = candidates.select("CRASH_ID", "VEH_MAKE_ID").distinct()
    qualifying = join_semi(join_semi(crash_makes, speeding), licensed)
    counts = qualifying.groupBy("VEH_MAKE_ID").agg(F.count("CRASH_ID").alias("Crash_Count"))
    return top_k(counts, "Crash_Count", k, "VEH_MAKE_ID")


def speeding_makes_top_colors_states(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """:func:`speeding_makes` restricted to the ten most frequent colours and 25 most frequent plate states."""
    return speeding_makes(units, persons, charges, top_colors=10, top_states=25)
