"""Circumstance sets, protection scores, expected counts and the public release on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.fpm import FPGrowth
from helpers import data_dir

from crashlens import jobs
from crashlens.plans.circumstances import circumstances_by_crash, crash_circumstance_sets
from crashlens.plans.forecast import expected_monthly_crashes
from crashlens.plans.protection import bradley_terry_scores, make_matches, make_protection_scores
from crashlens.plans.release import GROUP_SIZE, TRAITS, public_traits


@pytest.mark.parametrize("percent", [20, 45])
def test_circumstance_sets_equal_brute_force(odd, percent):
    tables = odd["crashes"], odd["units"], odd["persons"]
    crashes = [sorted(row["circumstances"]) for row in circumstances_by_crash(*tables).collect()]
    counted = Counter(group for found in crashes for size in (1, 2, 3) for group in combinations(found, size))
    total = len(crashes)
    expected = {group: n for group, n in counted.items() if len(group) > 1 and 100 * n >= percent * total}
    found = {tuple(row["circumstances"]): row for row in crash_circumstance_sets(*tables, percent=percent).collect()}
    assert {group: row["crashes"] for group, row in found.items() if len(group) <= 3} == expected
    for group, row in found.items():
        assert row["lift"] == pytest.approx(row["crashes"] / total / np.prod([counted[(value,)] / total for value in group]))


def test_circumstances_are_mined_as_numbers(odd, monkeypatch):
    mined, fit = [], FPGrowth.fit
    monkeypatch.setattr(FPGrowth, "fit", lambda self, rows: mined.append(rows.dtypes) or fit(self, rows))
    crash_circumstance_sets(odd["crashes"], odd["units"], odd["persons"], percent=45)
    assert mined == [[("numbers", "array<bigint>")]]


def test_circumstances_of_no_crashes(odd):
    assert crash_circumstance_sets(*(odd[name].limit(0) for name in ("crashes", "units", "persons"))).count() == 0


def test_scores_balance_wins_and_expected_wins(spark, sf001):
    scores = {row["VEH_MAKE_ID"]: row for row in make_protection_scores(sf001["units"], sf001["persons"]).collect()}
    expected = {make: 2 * row["score"] / (row["score"] + 1) for make, row in scores.items()}
    for match in make_matches(sf001["units"], sf001["persons"]).collect():
        a, b = scores[match["winner"]]["score"], scores[match["loser"]]["score"]
        expected[match["winner"]] += match["crashes"] * a / (a + b)
        expected[match["loser"]] += match["crashes"] * b / (a + b)
    assert scores
    for make, row in scores.items():
        assert expected[make] == pytest.approx(row["wins"] + 1, rel=1e-9)


def test_scores_of_uneven_and_missing_matches(sf001):
    one_sided = bradley_terry_scores(np.array([0]), np.array([1]), np.array([10**9]), 2)
    assert one_sided[0] > 1 > one_sided[1] > 0 and one_sided[0] * one_sided[1] == pytest.approx(1)
    assert make_protection_scores(sf001["units"].limit(0), sf001["persons"]).count() == 0


def test_recent_months_grow_as_earlier_ones_did(spark):
    def report(number, month, received, updated=None):
        at = [dt.datetime(2024, m, 10, tzinfo=dt.timezone.utc) for m in (month, received, updated or received)]
        return (number, *at)

    # October: two reports at once and two a month later; November: one at once, one later; December: three at once.
    rows = [report(1, 10, 10), report(2, 10, 10), report(3, 10, 11), report(4, 10, 11), report(5, 11, 11), report(6, 11, 12)]
    rows += [report(n, 12, 12) for n in (7, 8, 9)] + [report(1, 10, 10, 12), report(9, 12, 12)]
    crashes = spark.createDataFrame(rows, "CRASH_ID long, CRASH_TS timestamp, RPT_RECEIVED_TS timestamp, LAST_UPDT_TS timestamp")
    found = {row["month"].month: (row["reported"], row["expected"]) for row in expected_monthly_crashes(crashes).collect()}
    assert found == {10: (4, 4.0), 11: (2, 2.0), 12: (3, 6.0)}
    earlier = expected_monthly_crashes(crashes, dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)).collect()
    assert {row["month"].month: (row["reported"], row["expected"]) for row in earlier} == {10: (4, 4.0), 11: (1, 2.0)}


def test_traits_are_given_up_in_turn(spark):
    person = (2024, "TRAVIS", 30, "MALE", "WHITE")
    rows = [(*person, "787", 12), (*person, "786", 6), (*person, None, 4), (2024, "BEXAR", 30, "MALE", "WHITE", "782", 9), (2023, None, None, None, None, None, 9)]
    combinations_of_traits = spark.createDataFrame(rows, "crash_year int, CNTY_NAME string, age_from int, PRSN_GNDR_ID string, PRSN_ETHNICITY_ID string, zip3 string, persons long")
    found = {(row["CNTY_NAME"], row["zip3"]): tuple(row["public"]) for row in public_traits(combinations_of_traits).collect()}
    without_zip = (*person, None)
    assert [name for name in TRAITS] == combinations_of_traits.columns[:-1]
    assert found == {("TRAVIS", "787"): (*person, "787"), ("TRAVIS", "786"): without_zip, ("TRAVIS", None): without_zip}


def test_nobody_stands_out_in_the_release(spark):
    released = jobs.run_public_person_release(spark, data_dir("sf0.001"))
    groups = released.groupBy(*TRAITS).count().collect()
    assert groups and min(row["count"] for row in groups) >= GROUP_SIZE
