"""All extracts cleaned together, with an account of every row.

Each cleaned table holds every different row once.  Rows whose crash or unit has
no record are set aside with the reason, in tables of their own.  All of them are
published at once (see :mod:`crashlens.sources.versions`), so a re-run replaces
everything or, if it fails, nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.curation import write_table
from crashlens.plans.timeline import latest_versions
from crashlens.sources.schemas import EXTRACT_NAMES
from crashlens.sources.versions import publish_tables, read_published
from crashlens.storage import fresh_shared_path, remove_own_path

#: Extracts whose rows belong to a unit, not only to a crash.
UNIT_CHILDREN = ("persons", "charges", "endorsements", "restrictions")
ACCOUNT_COLUMNS = "table_name string, rows_in long, repeated long, superseded long, no_crash long, no_unit long, rows_out long"


def _account_sql(name: str) -> str:
    no_crash = "NOT EXISTS (SELECT 1 FROM crashes c WHERE c.CRASH_ID = d.CRASH_ID)"
    no_unit = f"NOT ({no_crash}) AND NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = d.CRASH_ID AND u.UNIT_NBR = d.UNIT_NBR)"
    different = f"(SELECT DISTINCT * FROM {name}) d"
    superseded = f"(SELECT COUNT(*) FROM {different}) - (SELECT COUNT(*) FROM (SELECT DISTINCT CRASH_ID FROM crashes))" if name == "crashes" else "0"
    orphans = f"(SELECT COUNT(*) FROM {different} WHERE {no_crash})" if name != "crashes" else "0"
    unitless = f"(SELECT COUNT(*) FROM {different} WHERE {no_unit})" if name in UNIT_CHILDREN else "0"
    return (
        f"SELECT *, rows_in - repeated - superseded - no_crash - no_unit AS rows_out FROM (SELECT '{name}' AS table_name, "
        f"(SELECT COUNT(*) FROM {name}) AS rows_in, (SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM {different}) AS repeated, "
        f"CAST({superseded} AS BIGINT) AS superseded, CAST({orphans} AS BIGINT) AS no_crash, CAST({unitless} AS BIGINT) AS no_unit)"
    )


CURATE_EXTRACTS_SQL = "\nUNION ALL\n".join(map(_account_sql, EXTRACT_NAMES))


def missing_parents(name: str, rows: DataFrame, crashes: DataFrame, units: DataFrame) -> DataFrame:
    """The keys in ``rows`` of extract ``name`` whose crash or unit has no record: ``_key`` and the ``reason``.

    Only keys are compared, so no whole row moves for it.
    """
    keys = ["CRASH_ID", "UNIT_NBR"] if name in UNIT_CHILDREN else ["CRASH_ID"]
    different = rows.select(*keys).distinct()
    reported = crashes.select("CRASH_ID").dropna().distinct().withColumn("_has_crash", F.lit(True))
    reason = F.when(F.col("_has_crash").isNull(), "no_crash")
    judged = different.join(reported, "CRASH_ID", "left")
    if name in UNIT_CHILDREN:
        known = units.select(*keys).dropna().distinct().withColumn("_has_unit", F.lit(True))
        judged = judged.join(known, keys, "left")
        reason = reason.when(F.col("_has_unit").isNull(), "no_unit")
    return judged.select(F.struct(*keys).alias("_key"), reason.alias("reason")).where(F.col("reason").isNotNull())


def split_rows(rows: DataFrame, missing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The different rows whose parents exist, and the others with the ``reason``."""
    same_key = [F.col(key).eqNullSafe(F.col(f"_key.{key}")) for key in missing.schema["_key"].dataType.fieldNames()]
    return rows.distinct().join(missing, same_key, "left_anti"), rows.join(missing, same_key).select(*rows.columns, "reason").distinct()


def curate_extracts(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Publish the cleaned extracts under ``root`` and return the account, one row per extract.

    Read the result with ``read_published(spark, root, name)``; the rows set
    aside are in ``<name>_set_aside``.  Of a crash only the newest version stays.
    ``rows_in`` is the sum of the other counts.

    Keys without a parent are stored first.  They are few as a rule, and Spark
    then sends them to the rows instead of moving the rows.
    """
    published = {"crashes": latest_versions(tables["crashes"])}
    working = fresh_shared_path(spark, "missing_parents")
    try:
        for name in tables:
            if name != "crashes":
                missing = write_table(missing_parents(name, tables[name], tables["crashes"], tables["units"]), f"{working}/{name}")
                published[name], published[f"{name}_set_aside"] = split_rows(tables[name], missing)
        publish_tables(spark, root, published)
    finally:
        remove_own_path(spark, working)

    account = []
    for name, table in tables.items():
        rows_in, rows_out, reasons, superseded = table.count(), read_published(spark, root, name).count(), {}, 0
        if name == "crashes":
            superseded = table.distinct().count() - rows_out
        else:
            aside = read_published(spark, root, f"{name}_set_aside").groupBy("reason").count()
            reasons = {row["reason"]: row["count"] for row in aside.collect()}
        kept = (superseded, reasons.get("no_crash", 0), reasons.get("no_unit", 0), rows_out)
        account.append((name, rows_in, rows_in - sum(kept), *kept))
    return spark.createDataFrame(account, ACCOUNT_COLUMNS)
