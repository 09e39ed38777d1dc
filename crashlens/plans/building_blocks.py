"""The building blocks of the report analyses, each run on its own over the extracts.

Every function applies one table operation (a filter, a join, an aggregate, a
rank, a sort, a scalar function) to whole extract tables, exactly as one of
the ten analyses uses it, so each step can be checked and timed separately.
Each has a ``*_SQL`` statement of its result over tables named after the
extracts.  The ``run_*`` functions read the tables from a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.numbers import add_columns, cast_count, cast_int
from crashlens.functions.text import string_like
from crashlens.operators import aggregates as G
from crashlens.operators import filters as P
from crashlens.operators import joins as J
from crashlens.operators import ranking as R
from crashlens.plans.analyses import EXCLUDED_LICENCE_STATES, HEAVY_DAMAGE, alcohol_zip_counts, licence_charge_crashes
from crashlens.sources.csv import load_csv, write_csv
from crashlens.sources.tables import read_extract
from crashlens.storage import fresh_shared_path

_PARSED = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"
)
_DEATHS_SQL = _PARSED.format(c="DEATH_CNT")
_INJURIES_SQL = _PARSED.format(c="TOT_INJRY_CNT")


# --- projections --------------------------------------------------------------

PROJECT_SQL = "SELECT CRASH_ID, PRSN_GNDR_ID, DRVR_LIC_STATE_ID FROM persons"


def project(persons: DataFrame) -> DataFrame:
    """Keep the columns the licence-state analysis needs, repeats and all."""
    return persons.select("CRASH_ID", "PRSN_GNDR_ID", "DRVR_LIC_STATE_ID")


DERIVE_COLUMN_SQL = f"SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, {_DEATHS_SQL} + {_INJURIES_SQL} AS TOT_INJRY_DTH_CNT FROM units"


def derive_column(units: DataFrame) -> DataFrame:
    """Add each unit's casualties (deaths plus injuries, NULL if either is unknown)."""
    casualties = add_columns(cast_int("DEATH_CNT"), cast_int("TOT_INJRY_CNT"))
    return units.withColumn("TOT_INJRY_DTH_CNT", casualties).select(
        "CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "TOT_INJRY_DTH_CNT"
    )


RENAME_COLUMN_SQL = "SELECT VEH_MAKE_ID, COUNT(*) AS TOT_UNITS FROM units GROUP BY VEH_MAKE_ID"


def rename_column(units: DataFrame) -> DataFrame:
    """Name an aggregate: unit rows per make as ``TOT_UNITS``."""
    return units.groupBy("VEH_MAKE_ID").count().withColumnRenamed("count", "TOT_UNITS")


# --- filters --------------------------------------------------------------------

FILTER_SQL_SQL = "SELECT * FROM persons WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2"


def filter_sql(persons: DataFrame) -> DataFrame:
    """A predicate written as SQL text: male person rows recording more than two deaths."""
    return P.filter_sql(persons, "PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2")


FILTER_EQUAL_SQL = "SELECT * FROM units WHERE VEH_HNR_FL = 'Y'"


def filter_equal(units: DataFrame) -> DataFrame:
    """Exact equality: hit-and-run units."""
    return units.where(P.equal("VEH_HNR_FL", "Y"))


FILTER_NOT_EQUAL_SQL = "SELECT * FROM units WHERE VEH_MAKE_ID <> 'NA'"


def filter_not_equal(units: DataFrame) -> DataFrame:
    """Inequality, which also drops NULL: units with a make other than ``NA``."""
    return units.where(P.not_equal("VEH_MAKE_ID", "NA"))


FILTER_RANGE_SQL = "SELECT * FROM persons WHERE DEATH_CNT > 2 OR PRSN_AGE <= 3 OR (PRSN_AGE BETWEEN 16 AND 24)"


def filter_range(persons: DataFrame) -> DataFrame:
    """Ranges: persons recording more than two deaths, or aged at most 3 or 16 to 24 inclusive."""
    return persons.where(P.greater_than("DEATH_CNT", 2) | P.at_most("PRSN_AGE", 3) | P.between("PRSN_AGE", 16, 24))


FILTER_IN_SQL = (
    "SELECT * FROM units WHERE VEH_DMAG_SCL_1_ID IN ('DAMAGED 4', 'DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')"
)


def filter_in(units: DataFrame) -> DataFrame:
    """Membership: units with heavy primary damage."""
    return units.where(P.one_of("VEH_DMAG_SCL_1_ID", *HEAVY_DAMAGE))


FILTER_NOT_IN_SQL = "SELECT * FROM persons WHERE DRVR_LIC_STATE_ID NOT IN ('NA', 'OTHER', 'Unknown')"


def filter_not_in(persons: DataFrame) -> DataFrame:
    """Exclusion of sentinels, which also drops NULL: persons with a known licence state."""
    return persons.where(P.none_of("DRVR_LIC_STATE_ID", *EXCLUDED_LICENCE_STATES))


FILTER_NULL_SQL = "SELECT * FROM persons WHERE DRVR_ZIP IS NULL AND PRSN_ALC_RSLT_ID IS NOT NULL"


def filter_null(persons: DataFrame) -> DataFrame:
    """NULL tests: persons with an alcohol result but no ZIP."""
    return persons.where(P.is_null("DRVR_ZIP") & P.is_not_null("PRSN_ALC_RSLT_ID"))


FILTER_BOOLEAN_SQL = f"""
SELECT * FROM units
WHERE FIN_RESP_TYPE_ID <> 'NA'
  AND (VEH_DMAG_SCL_1_ID IN {HEAVY_DAMAGE} OR VEH_DMAG_SCL_2_ID IN {HEAVY_DAMAGE})
"""


def filter_boolean(units: DataFrame) -> DataFrame:
    """Three-valued AND and OR: insured units heavily damaged on either scale."""
    return units.where(
        P.all_of(
            P.not_equal("FIN_RESP_TYPE_ID", "NA"),
            P.any_of(P.one_of("VEH_DMAG_SCL_1_ID", *HEAVY_DAMAGE), P.one_of("VEH_DMAG_SCL_2_ID", *HEAVY_DAMAGE)),
        )
    )


# --- joins ----------------------------------------------------------------------

JOIN_INNER_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_INJRY_SEV_ID, u.VEH_MAKE_ID
FROM persons p JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units) u
  ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""


def join_inner(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Inner join: each person row with the make of their own unit; NULL keys never match."""
    unit_make = units.select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID").distinct()
    people = persons.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_INJRY_SEV_ID")
    return J.join_inner(people, unit_make, J.UNIT_KEY)


JOIN_LEFT_OUTER_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, d.CRASH_ID AS DAMAGE_CRASH_ID
FROM units u LEFT JOIN (SELECT DISTINCT CRASH_ID FROM damages) d ON d.CRASH_ID = u.CRASH_ID
"""


def join_left_outer(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Left outer join: every unit, with its crash's damage-record key or NULL."""
    recorded = damages.select(F.col("CRASH_ID"), F.col("CRASH_ID").alias("DAMAGE_CRASH_ID")).distinct()
    return J.join_left_outer(units.select("CRASH_ID", "UNIT_NBR"), recorded)


JOIN_ANTI_SQL = """
SELECT * FROM units u WHERE NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID)
"""


def join_anti(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Anti-join: units of crashes without any damage record."""
    return J.join_anti(units, damages)


JOIN_BROADCAST_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_LIC_STATE_ID
FROM units u
JOIN (SELECT VEH_LIC_STATE_ID FROM units WHERE VEH_LIC_STATE_ID NOT IN ('NA', '98')
      GROUP BY VEH_LIC_STATE_ID QUALIFY RANK() OVER (ORDER BY COUNT(*) DESC) <= 25) s
  ON s.VEH_LIC_STATE_ID = u.VEH_LIC_STATE_ID
"""


def join_broadcast(units: DataFrame) -> DataFrame:
    """Join with a small side that adaptive execution can broadcast: units whose plate state is among the 25 most frequent."""
    states = R.frequent_values(units, "VEH_LIC_STATE_ID", ("NA", "98"), 25).select("VEH_LIC_STATE_ID")
    joined = J.join_small(units.select("CRASH_ID", "UNIT_NBR", "VEH_LIC_STATE_ID"), states, ("VEH_LIC_STATE_ID",))
    return joined.select("CRASH_ID", "UNIT_NBR", "VEH_LIC_STATE_ID")


JOIN_THREE_WAY_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID
FROM units u
JOIN (SELECT DISTINCT CRASH_ID FROM charges WHERE CHARGE LIKE '%SPEED%') c ON c.CRASH_ID = u.CRASH_ID
JOIN (SELECT DISTINCT CRASH_ID FROM persons WHERE DRVR_LIC_TYPE_ID <> 'UNLICENSED') p ON p.CRASH_ID = u.CRASH_ID
"""


def join_three_way(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Chained inner joins on the crash key: units of crashes with a speeding charge and a licensed person.

    Each side is reduced to distinct crash keys first, so the chain never
    pairs the rows of one crash with each other.
    """
    speeding = charges.where(string_like("CHARGE", "%SPEED%")).select("CRASH_ID").distinct()
    licensed = persons.where(P.not_equal("DRVR_LIC_TYPE_ID", "UNLICENSED")).select("CRASH_ID").distinct()
    return J.join_three_way(units.select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID"), speeding, licensed)


JOIN_SEMI_SQL = """
SELECT * FROM units u WHERE EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.CHARGE LIKE '%LICENSE%')
"""


def join_semi(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Semi-join: units of crashes with a charge mentioning a licence."""
    return J.join_semi(units, licence_charge_crashes(charges))


# --- aggregates -----------------------------------------------------------------

GROUP_COUNT_SQL = "SELECT VEH_COLOR_ID, VEH_LIC_STATE_ID, COUNT(*) AS count FROM units GROUP BY 1, 2"


def group_count(units: DataFrame) -> DataFrame:
    """Rows per group on two keys, NULL a group: units per colour and plate state."""
    return G.group_count(units, ["VEH_COLOR_ID", "VEH_LIC_STATE_ID"])


COUNT_DISTINCT_SQL = 'SELECT COUNT(DISTINCT CRASH_ID) AS "count(DISTINCT CRASH_ID)" FROM units'


def count_distinct(units: DataFrame) -> DataFrame:
    """Exact distinct crashes in the units extract (one row, 0 when empty)."""
    return G.count_distinct(units, "CRASH_ID")


GROUP_COUNT_DISTINCT_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(DISTINCT CRASH_ID) AS "count(DISTINCT CRASH_ID)" FROM persons GROUP BY 1
"""


def group_count_distinct(persons: DataFrame) -> DataFrame:
    """Exact distinct crashes per licence state, NULL a group."""
    return G.group_count_distinct(persons, "DRVR_LIC_STATE_ID", "CRASH_ID")


GROUP_SUM_SQL = f"""
SELECT VEH_MAKE_ID, CAST(SUM({_DEATHS_SQL} + {_INJURIES_SQL}) AS BIGINT) AS TOT_PRSN FROM units GROUP BY 1
"""


def group_sum(units: DataFrame) -> DataFrame:
    """Sum per group skipping NULL (all NULL gives NULL): casualties per make."""
    return G.group_sum(units, "VEH_MAKE_ID", cast_count("DEATH_CNT") + cast_count("TOT_INJRY_CNT"), "TOT_PRSN").withColumn(
        "TOT_PRSN", F.col("TOT_PRSN").cast("long")
    )


# --- ranks ----------------------------------------------------------------------

_UNITS_PER_MAKE_SQL = "SELECT VEH_MAKE_ID, COUNT(*) AS units FROM units GROUP BY VEH_MAKE_ID"

RANK_GLOBAL_SQL = f"""
SELECT VEH_MAKE_ID, units, CAST(RANK() OVER (ORDER BY units DESC) AS INTEGER) AS "rank" FROM ({_UNITS_PER_MAKE_SQL})
"""


def _units_per_make(units: DataFrame) -> DataFrame:
    return units.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("units"))


def rank_global(units: DataFrame) -> DataFrame:
    """Descending rank with gaps over all groups: every make by unit rows."""
    return R.rank_desc(_units_per_make(units), "units", "rank")


RANK_PARTITIONED_SQL = """
SELECT VEH_MAKE_ID, VEH_BODY_STYL_ID, units,
       CAST(RANK() OVER (PARTITION BY VEH_MAKE_ID ORDER BY units DESC) AS INTEGER) AS "rank"
FROM (SELECT VEH_MAKE_ID, VEH_BODY_STYL_ID, COUNT(*) AS units FROM units GROUP BY 1, 2)
"""


def _units_per_make_and_style(units: DataFrame) -> DataFrame:
    return units.groupBy("VEH_MAKE_ID", "VEH_BODY_STYL_ID").agg(F.count(F.lit(1)).alias("units"))


def rank_partitioned(units: DataFrame) -> DataFrame:
    """Descending rank within each group: body styles of each make by unit rows."""
    return R.rank_partitioned(_units_per_make_and_style(units), "VEH_MAKE_ID", "units", "rank")


RANK_BAND_SQL = f"""
SELECT * FROM (
  SELECT VEH_MAKE_ID, units, CAST(RANK() OVER (ORDER BY units DESC) AS INTEGER) AS "Rank" FROM ({_UNITS_PER_MAKE_SQL})
) WHERE "Rank" BETWEEN 3 AND 5
"""


def rank_band(units: DataFrame) -> DataFrame:
    """Rows whose rank lies in an inclusive band: makes ranked 3 to 5 by unit rows."""
    return R.rank_band(_units_per_make(units), "units", 3, 5, "Rank")


TOP_PER_GROUP_SQL = f"""
SELECT * FROM ({RANK_PARTITIONED_SQL}) WHERE "rank" <= 2
"""


def top_per_group(units: DataFrame) -> DataFrame:
    """The best ranks per group with ties: each make's two most frequent body styles."""
    return R.top_per_group(_units_per_make_and_style(units), "VEH_MAKE_ID", "units", 2, "rank")


# --- sorts and top-k --------------------------------------------------------------

SORT_DESC_SQL = _UNITS_PER_MAKE_SQL


def sort_desc(units: DataFrame) -> DataFrame:
    """Descending sort, NULLs last, key as tie-break: makes by unit rows (a range-partitioned sort)."""
    return R.sort_desc(_units_per_make(units), "units", "VEH_MAKE_ID")


TOP_K_SQL = f"{_UNITS_PER_MAKE_SQL} ORDER BY units DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5"


def top_k(units: DataFrame) -> DataFrame:
    """Sort then limit without a full sort: the five makes with most unit rows."""
    return R.top_k(_units_per_make(units), "units", 5, "VEH_MAKE_ID")


TOP_ONE_SQL = f"{_UNITS_PER_MAKE_SQL} ORDER BY units DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 1"


def top_one(units: DataFrame) -> DataFrame:
    """The single largest group: the make with most unit rows."""
    return R.top_one(_units_per_make(units), "units", "VEH_MAKE_ID")


FREQUENT_VALUES_SQL = """
SELECT VEH_COLOR_ID, "rows" FROM (
  SELECT VEH_COLOR_ID, COUNT(*) AS "rows", RANK() OVER (ORDER BY COUNT(*) DESC) AS r
  FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY VEH_COLOR_ID
) WHERE r <= 10
"""


def frequent_values(units: DataFrame) -> DataFrame:
    """Non-sentinel values ranked at most n by frequency: the ten most frequent colours, ties kept."""
    return R.frequent_values(units, "VEH_COLOR_ID", ("NA",), 10)


# --- scalar functions -------------------------------------------------------------

STRING_LIKE_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'"


def string_like_rows(units: DataFrame) -> DataFrame:
    """Case-sensitive ``LIKE '%text%'``: units whose body style names a motorcycle."""
    return units.where(string_like("VEH_BODY_STYL_ID", "%MOTORCYCLE%")).select("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID")


CAST_INT_SQL = f"SELECT CRASH_ID, UNIT_NBR, DEATH_CNT, {_DEATHS_SQL} AS DEATH_CNT_INT FROM units"


def cast_int_rows(units: DataFrame) -> DataFrame:
    """Strict integer parsing of text counts; malformed text gives NULL."""
    return units.select("CRASH_ID", "UNIT_NBR", "DEATH_CNT", cast_int("DEATH_CNT").alias("DEATH_CNT_INT"))


ADD_COLUMNS_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DEATH_CNT + TOT_INJRY_CNT AS CASUALTIES FROM persons"


def add_columns_rows(persons: DataFrame) -> DataFrame:
    """Integer addition, NULL if either side is NULL: each person's deaths plus injuries."""
    return persons.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", add_columns("DEATH_CNT", "TOT_INJRY_CNT").alias("CASUALTIES"))


# --- CSV sink ---------------------------------------------------------------------

CSV_SINK_SQL = """
SELECT DRVR_ZIP, COUNT(*) AS positive_rows FROM persons
WHERE PRSN_ALC_RSLT_ID = 'Positive' AND DRVR_ZIP IS NOT NULL GROUP BY DRVR_ZIP
"""


def run_csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write alcohol-positive rows per ZIP as CSV with a header and read the folder back by header name."""
    persons = read_extract(spark, data_dir, "persons")
    path = out_dir or fresh_shared_path(spark, "csv_sink")
    write_csv(alcohol_zip_counts(persons), path)
    schema = T.StructType([T.StructField("DRVR_ZIP", T.StringType()), T.StructField("positive_rows", T.LongType())])
    return load_csv(spark, path, schema)


# --- jobs over a folder of extracts ---------------------------------------------------


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_extract(spark, data_dir, n) for n in names]


def run_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(*_read(spark, data_dir, "persons"))


def run_derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_column(*_read(spark, data_dir, "units"))


def run_rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_column(*_read(spark, data_dir, "units"))


def run_filter_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_sql(*_read(spark, data_dir, "persons"))


def run_filter_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_equal(*_read(spark, data_dir, "units"))


def run_filter_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_not_equal(*_read(spark, data_dir, "units"))


def run_filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_range(*_read(spark, data_dir, "persons"))


def run_filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_in(*_read(spark, data_dir, "units"))


def run_filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_not_in(*_read(spark, data_dir, "persons"))


def run_filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_null(*_read(spark, data_dir, "persons"))


def run_filter_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_boolean(*_read(spark, data_dir, "units"))


def run_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_inner(*_read(spark, data_dir, "persons", "units"))


def run_join_left_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_left_outer(*_read(spark, data_dir, "units", "damages"))


def run_join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_anti(*_read(spark, data_dir, "units", "damages"))


def run_join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_broadcast(*_read(spark, data_dir, "units"))


def run_join_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_three_way(*_read(spark, data_dir, "units", "persons", "charges"))


def run_join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_semi(*_read(spark, data_dir, "units", "charges"))


def run_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_count(*_read(spark, data_dir, "units"))


def run_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_distinct(*_read(spark, data_dir, "units"))


def run_group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_count_distinct(*_read(spark, data_dir, "persons"))


def run_group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_sum(*_read(spark, data_dir, "units"))


def run_rank_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_global(*_read(spark, data_dir, "units"))


def run_rank_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_partitioned(*_read(spark, data_dir, "units"))


def run_rank_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_band(*_read(spark, data_dir, "units"))


def run_top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_per_group(*_read(spark, data_dir, "units"))


def run_sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_desc(*_read(spark, data_dir, "units"))


def run_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k(*_read(spark, data_dir, "units"))


def run_top_one(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_one(*_read(spark, data_dir, "units"))


def run_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_values(*_read(spark, data_dir, "units"))


def run_string_like(spark: SparkSession, data_dir: str) -> DataFrame:
    return string_like_rows(*_read(spark, data_dir, "units"))


def run_cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_int_rows(*_read(spark, data_dir, "units"))


def run_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_columns_rows(*_read(spark, data_dir, "persons"))
