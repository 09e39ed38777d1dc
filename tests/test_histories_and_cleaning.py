"""Sequences over time slices, report history, road series and the cleaned extracts.  Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from helpers import data_dir, duckdb_rows, rows_of
from pyspark.sql import functions as F

from crashlens.operators.sequences import sliced, with_latest, with_neighbour, with_place
from crashlens.plans import cleaning
from crashlens.plans.cleaning import curate_extracts
from crashlens.plans.histories import crash_report_history, secondary_crashes
from crashlens.sources.schemas import CRASHES, EXTRACT_NAMES
from crashlens.sources.versions import read_published, version_numbers

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def crash_rows(spark, rows):
    """Crashes from dictionaries; a report is updated when the crash happened unless stated."""
    filled = [dict.fromkeys(CRASHES.fieldNames()) | {"LAST_UPDT_TS": row["CRASH_TS"]} | row for row in rows]
    return spark.createDataFrame([tuple(row[name] for name in CRASHES.fieldNames()) for row in filled], CRASHES)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_slices_do_not_show_in_the_results(spark, width):
    values = [(group, at, None if at % 3 else at) for group in ("a", None) for at in range(0, 60, 2)] + [("b", 5, None)]
    rows = sliced(spark.createDataFrame(values, "key string, at int, known int"), ["key"], F.floor(F.col("at") / width))
    rows = with_place(rows, [F.col("at")], "place")
    rows = with_neighbour(rows, ["at"], F.col("known"), "before")
    rows = with_neighbour(rows, ["at"], F.col("at"), "after", following=True)
    rows = with_latest(rows, ["at"], F.col("known"), "latest")
    for row in rows.collect():
        group = [value for value in values if value[0] == row["key"]]
        place = [at for _, at, _ in group].index(row["at"])
        assert row["place"] == place + 1
        assert row["before"] == (group[place - 1][2] if place else None)
        assert row["after"] == (group[place + 1][1] if place + 1 < len(group) else None)
        assert row["latest"] == max((known for _, _, known in group[: place + 1] if known is not None), default=None)


def test_series_on_a_busy_road_cross_midnight(spark):
    # Every 100 minutes for three days, then a gap of exactly two hours, then one of a minute more.
    minutes = [100 * n for n in range(44)]
    minutes += [minutes[-1] + 120, minutes[-1] + 241]
    busy = [{"CRASH_ID": 1000 - n, "CRASH_TS": START + dt.timedelta(minutes=m), "CNTY_NAME": "A", "RPT_STREET_NAME": " Main \t st"} for n, m in enumerate(minutes)]
    others = [
        {"CRASH_ID": 1, "CRASH_TS": START, "CNTY_NAME": "B", "RPT_STREET_NAME": "MAIN ST"},
        {"CRASH_ID": 2, "CRASH_TS": START, "CNTY_NAME": "A", "RPT_STREET_NAME": "  "},
        {"CRASH_ID": 3, "CRASH_TS": START, "CNTY_NAME": None, "RPT_STREET_NAME": "MAIN ST"},
    ]
    found = secondary_crashes(crash_rows(spark, busy + others + busy[:9]))
    assert sorted(map(tuple, found.collect())) == sorted((1000 - n, 1000, 1001 - n) for n in range(1, 45))


def test_history_reproduces_the_reports_of_any_instant(spark, sf001):
    crashes = sf001["crashes"]
    history = crash_report_history(crashes).cache()
    for instant in ("2021-06-01", "2023-01-15 12:00:00", "2026-01-01"):
        at = F.lit(instant).cast("timestamp")
        known = history.where((F.col("LAST_UPDT_TS") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        from crashlens.plans.timeline import latest_versions

        assert rows_of(known.select(crashes.columns)) == rows_of(latest_versions(crashes.where(F.col("LAST_UPDT_TS") <= at)))


def test_history_lists_what_changed(spark):
    days = [START + dt.timedelta(days=n) for n in (0, 1, 90)]
    report = {"CRASH_ID": 1, "CRASH_TS": START, "DEATH_CNT": None, "CITY_NAME": "x"}
    rows = [report, report | {"LAST_UPDT_TS": days[1], "DEATH_CNT": 0, "CITY_NAME": "X"}, report | {"LAST_UPDT_TS": days[2], "DEATH_CNT": 0, "CITY_NAME": "X"}]
    found = {row["version_nbr"]: row["changed_columns"] for row in crash_report_history(crash_rows(spark, rows + rows)).collect()}
    assert found == {1: [], 2: ["CITY_NAME", "DEATH_CNT"], 3: []}


def test_history_of_reports_without_a_number_or_an_update_time(spark):
    # Reports without a crash number count as versions of one crash; one without an update time is its first version.
    days = [START + dt.timedelta(days=n) for n in range(3)]
    rows = [{"CRASH_ID": None, "CRASH_TS": START, "LAST_UPDT_TS": at, "DEATH_CNT": n} for n, at in enumerate([None, *days[1:]])]
    rows += [{"CRASH_ID": 1, "CRASH_TS": START, "LAST_UPDT_TS": None}, {"CRASH_ID": 2, "CRASH_TS": START}]
    found = crash_report_history(crash_rows(spark, rows + rows)).select(
        "CRASH_ID", "DEATH_CNT", "version_nbr", F.datediff("valid_to", F.lit(START)).alias("held"), "changed_columns"
    )
    expected = [(None, 0, 1, 1, []), (None, 1, 2, 2, ["DEATH_CNT"]), (None, 2, 3, None, ["DEATH_CNT"]), (1, None, 1, None, []), (2, None, 1, None, [])]
    assert rows_of(found) == sorted(expected, key=repr)


def test_history_orders_keys_without_their_reports(spark, sf001):
    execution = crash_report_history(sf001["crashes"])._jdf.queryExecution()
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(execution, "formatted")
    ordering = [step for step in plan.split("\n\n") if "hashpartitioning(_slice" in step]
    assert ordering and not [step for step in ordering if "report#" in step]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaned_extracts_account_for_every_row(spark, scratch_dir, request, scale):
    tables = request.getfixturevalue({"sf0.01": "sf001", "odd": "odd"}[scale])
    root = os.path.join(scratch_dir, f"cleaned-{uuid.uuid4().hex}")
    account = curate_extracts(spark, tables, root)
    assert rows_of(account) == duckdb_rows(data_dir(scale), cleaning.CURATE_EXTRACTS_SQL)
    for name in EXTRACT_NAMES:
        cleaned = read_published(spark, root, name)
        assert cleaned.columns == tables[name].columns and cleaned.count() == cleaned.distinct().count()
        if name != "crashes":
            aside = read_published(spark, root, f"{name}_set_aside")
            assert rows_of(cleaned.unionByName(aside.drop("reason"))) == rows_of(tables[name].distinct())


def test_cleaning_moves_whole_rows_once(spark, scratch_dir, sf001, monkeypatch):
    plans, publish = {}, cleaning.publish_tables

    def keep_plans(session, root, tables):
        plans.update({name: table._jdf.queryExecution().executedPlan().toString() for name, table in tables.items()})
        publish(session, root, tables)

    monkeypatch.setattr(cleaning, "publish_tables", keep_plans)
    curate_extracts(spark, sf001, os.path.join(scratch_dir, f"cleaned-{uuid.uuid4().hex}"))
    assert {name: plan.count("Exchange hashpartitioning") for name, plan in plans.items()} == dict.fromkeys(plans, 1)


def test_failed_cleaning_keeps_the_earlier_output(spark, scratch_dir, odd):
    root = os.path.join(scratch_dir, f"cleaned-{uuid.uuid4().hex}")
    curate_extracts(spark, odd, root)
    before = rows_of(read_published(spark, root, "damages"))
    broken = odd | {"restrictions": odd["restrictions"].withColumn("CRASH_ID", F.raise_error(F.lit("lost")).cast("long"))}
    with pytest.raises(Exception):
        curate_extracts(spark, broken | {"damages": odd["damages"].limit(0)}, root)
    assert version_numbers(spark, root) == [1] and rows_of(read_published(spark, root, "damages")) == before
    curate_extracts(spark, odd | {"damages": odd["damages"].limit(0)}, root)
    assert read_published(spark, root, "damages").count() == 0
