"""Data-quality checks over the raw extracts.

The extracts are delivered unvalidated: records are re-sent as exact copies,
child rows may name crashes or units that have no row, counts arrive as text
and labels vary in case and spacing.  These checks measure each problem so it
can be tracked per delivery.  Each check reads every row of the tables it
covers; several of them compute all their columns in one aggregation pass per
table and unpivot the one-row result with ``stack``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.codes import ZIP_CLASSES, zip_class
from crashlens.functions.numbers import is_integer_text
from crashlens.functions.text import is_blank, normalize_label
from crashlens.operators.aggregates import count_where, sum_or_zero
from crashlens.operators.joins import CRASH_KEY, UNIT_KEY


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# --- exact_duplicate_rows -----------------------------------------------------


def exact_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULL equal to NULL) and repeated rows."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    return _union_all(parts)


def exact_duplicate_rows_sql(tables: list[str]) -> str:
    """The result of :func:`exact_duplicate_rows` stated in SQL, over the named tables."""
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS \"rows\", "
        f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
        f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
        for t in tables
    )


# --- dedup_units --------------------------------------------------------------

DEDUP_UNITS_SQL = "SELECT DISTINCT * FROM units"


def dedup_units(units: DataFrame) -> DataFrame:
    """Every different units row exactly once; rows differing only in case or spaces both stay."""
    return units.distinct()


# --- orphan_child_rows --------------------------------------------------------

# Child tables checked against the crash headers, then against the units.
NO_CRASH_CHECKED = ("units", "persons", "charges", "damages", "endorsements", "restrictions")
NO_UNIT_CHECKED = ("persons", "charges", "endorsements", "restrictions")


def _rows_without_parent(
    tables: Mapping[str, DataFrame], names: Sequence[str], parent: str, key: Sequence[str], check: str
) -> DataFrame:
    """Per child table, the rows whose ``key`` no row of ``parent`` has.

    Parents and children meet in one aggregation per key.  Its partial step
    reduces a key repeated millions of times to one row per task.
    """
    stacked = tables[parent].dropna(subset=list(key)).select(*key, F.lit(None).cast("string").alias("_child"))
    for name in names:
        stacked = stacked.unionByName(tables[name].select(*key, F.lit(name).alias("_child")))
    per_key = stacked.groupBy(*key).agg(
        F.max(F.col("_child").isNull()).alias("_has_parent"), *(count_where(F.col("_child") == n).alias(n) for n in names)
    )
    orphans = per_key.where(~F.col("_has_parent")).agg(*(sum_or_zero(n).alias(n) for n in names))
    return orphans.unpivot([], list(names), "table_name", "rows").select("table_name", F.lit(check).alias("check"), "rows")


def orphan_child_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose crash has no crash report, or whose unit has no units row; NULL keys have neither."""
    return _rows_without_parent(tables, NO_CRASH_CHECKED, "crashes", CRASH_KEY, "no_crash").unionByName(
        _rows_without_parent(tables, NO_UNIT_CHECKED, "units", UNIT_KEY, "no_unit")
    )


ORPHAN_CHILD_ROWS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, 'no_crash' AS \"check\", COUNT(*) AS \"rows\" FROM {t} c "
        f"WHERE NOT EXISTS (SELECT 1 FROM crashes p WHERE p.CRASH_ID = c.CRASH_ID)"
        for t in NO_CRASH_CHECKED
    ]
    + [
        f"SELECT '{t}' AS table_name, 'no_unit' AS \"check\", COUNT(*) AS \"rows\" FROM {t} c "
        f"WHERE NOT EXISTS (SELECT 1 FROM units p WHERE p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR)"
        for t in NO_UNIT_CHECKED
    ]
)


# --- count_text_cast_failures -------------------------------------------------

# Unit columns that carry counts as text.
COUNT_TEXT_COLUMNS = ("DEATH_CNT", "TOT_INJRY_CNT")

COUNT_TEXT_CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, COUNT(*) AS \"rows\" FROM units "
    f"WHERE {c} IS NOT NULL AND NOT regexp_full_match(trim({c}), '[+-]?[0-9]+') GROUP BY {c}"
    for c in COUNT_TEXT_COLUMNS
)


def count_text_cast_failures(units: DataFrame, columns: tuple[str, ...] = COUNT_TEXT_COLUMNS) -> DataFrame:
    """Per count column and raw text: unit rows whose non-NULL value is not integer text."""
    stacked = _union_all(
        [units.select(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns]
    )
    failures = stacked.where(F.col("raw_value").isNotNull() & ~is_integer_text("raw_value"))
    return failures.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


# --- zip_code_check -----------------------------------------------------------

ZIP_CODE_CHECK_SQL = """
WITH c AS (
  SELECT CASE WHEN DRVR_ZIP IS NULL THEN 'null'
              WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}') THEN 'zip5'
              WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}-[0-9]{4}') THEN 'zip9'
              WHEN regexp_full_match(trim(DRVR_ZIP), '[0-9]{5}(-[0-9]{4})?') THEN 'padded'
              ELSE 'other' END AS zip_class
  FROM persons
), k AS (SELECT unnest(['null', 'zip5', 'zip9', 'padded', 'other']) AS zip_class)
SELECT k.zip_class, COUNT(c.zip_class) AS "rows" FROM k LEFT JOIN c ON c.zip_class = k.zip_class GROUP BY k.zip_class
"""


def _unpivot(one_row: DataFrame, labels: list[tuple[str, ...]], label_names: tuple[str, ...], values: list[list[str]], value_names: tuple[str, ...]) -> DataFrame:
    """Turn a one-row aggregate into one row per label with ``stack``."""
    parts = []
    for label, cols in zip(labels, values):
        parts.extend(_sql_string(x) for x in label)
        parts.extend(f"`{c}`" for c in cols)
    columns = ", ".join(list(label_names) + list(value_names))
    expr = f"stack({len(labels)}, {', '.join(parts)}) AS ({columns})"
    return one_row.selectExpr(expr)


def zip_code_check(persons: DataFrame) -> DataFrame:
    """Person rows per ZIP format class, all five classes listed (zero counts included)."""
    cls = zip_class("DRVR_ZIP")
    counts = persons.agg(*[count_where(cls == F.lit(k)).alias(f"_n_{k}") for k in ZIP_CLASSES])
    return _unpivot(counts, [(k,) for k in ZIP_CLASSES], ("zip_class",), [[f"_n_{k}"] for k in ZIP_CLASSES], ("rows",))


# --- sentinel_profile ---------------------------------------------------------


def _profile_columns(df: DataFrame, name: str) -> DataFrame:
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    labels, values = [], []
    for i, field in enumerate(df.schema.fields):
        col = F.col(f"`{field.name}`")
        aggs.append(count_where(col.isNull()).alias(f"_null_{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(count_where(col == "NA").alias(f"_na_{i}"))
            aggs.append(count_where(is_blank(col)).alias(f"_blank_{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_na_{i}"))
            aggs.append(F.lit(0).cast("long").alias(f"_blank_{i}"))
        labels.append((name, field.name))
        values.append(["_rows", f"_null_{i}", f"_na_{i}", f"_blank_{i}"])
    one_row = df.agg(*aggs)
    return _unpivot(
        one_row, labels, ("table_name", "column_name"), values, ("rows", "null_rows", "na_rows", "blank_rows")
    )


def sentinel_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of every table: rows, NULLs, exact ``NA`` values and blank strings.

    One aggregation pass per table computes every column's counts.
    """
    return _union_all([_profile_columns(df, name) for name, df in tables.items()])


def sentinel_profile_sql(schemas: Mapping[str, T.StructType]) -> str:
    """The result of :func:`sentinel_profile` stated in SQL, over tables with the given schemas."""
    parts = []
    for t, schema in schemas.items():
        for f in schema.fields:
            c = f'"{f.name}"'
            if isinstance(f.dataType, T.StringType):
                na = f"COUNT(*) FILTER (WHERE {c} = 'NA')"
                blank = f"COUNT(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\n\\x0B\\f\\r]*'))"
            else:
                na = blank = "0"
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, COUNT(*) AS \"rows\", "
                f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows, CAST({na} AS BIGINT) AS na_rows, "
                f"CAST({blank} AS BIGINT) AS blank_rows FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


# --- case_variant_values ------------------------------------------------------

# The label columns the analyses filter on, per table.
LABEL_COLUMNS = {
    "units": ("VEH_MAKE_ID", "VEH_BODY_STYL_ID"),
    "persons": ("PRSN_GNDR_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_STATE_ID"),
    "charges": ("CHARGE",),
}


def case_variant_values(
    tables: Mapping[str, DataFrame], columns: Mapping[str, tuple[str, ...]] = LABEL_COLUMNS
) -> DataFrame:
    """Label groups whose raw values differ only in case or surrounding white space.

    All label columns are stacked into one (table, column, raw value) relation
    so a single two-level aggregation handles them: first per raw value (partial
    aggregation collapses repeats), then per normalized form.
    """
    stacked = _union_all(
        [
            tables[t].select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("raw"))
            for t, cols in columns.items()
            for c in cols
        ]
    ).where(F.col("raw").isNotNull())
    per_raw = stacked.groupBy("table_name", "column_name", "raw").agg(F.count(F.lit(1)).alias("_rows"))
    groups = per_raw.groupBy("table_name", "column_name", normalize_label("raw").alias("normalized")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_rows").cast("long").alias("rows")
    )
    return groups.where(F.col("variants") >= 2)


CASE_VARIANT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"upper(regexp_replace({c}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS normalized, "
    f"COUNT(DISTINCT {c}) AS variants, COUNT(*) AS \"rows\" FROM {t} WHERE {c} IS NOT NULL GROUP BY 3 "
    f"HAVING COUNT(DISTINCT {c}) >= 2"
    for t, cols in LABEL_COLUMNS.items()
    for c in cols
)
