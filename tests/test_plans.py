"""Physical plans: pushed-down scans, no Python in the hot path, no Cartesian products.

These check the plan shapes the analyses rely on for large inputs.
"""

from __future__ import annotations

import pytest

from crashlens.plans import analyses as A
from crashlens.plans import profiles as P
from crashlens.plans import timeline as TL


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ANALYSES = {
    "male_fatal_crashes": lambda t: A.male_fatal_crashes(t["persons"]),
    "two_wheeler_crashes": lambda t: A.two_wheeler_crashes(t["units"]),
    "no_airbag_death_makes": lambda t: A.no_airbag_death_makes(t["persons"], t["units"]),
    "hit_and_run_crashes": lambda t: A.hit_and_run_crashes(t["units"], t["charges"]),
    "top_non_female_state": lambda t: A.top_non_female_state(t["persons"]),
    "casualty_rank_makes": lambda t: A.casualty_rank_makes(t["units"]),
    "top_ethnicity_by_make": lambda t: A.top_ethnicity_by_make(t["persons"], t["units"]),
    "alcohol_zip_codes": lambda t: A.alcohol_zip_codes(t["persons"]),
    "no_damage_record_crashes": lambda t: A.no_damage_record_crashes(t["units"], t["damages"]),
    "speeding_makes": lambda t: A.speeding_makes(t["units"], t["persons"], t["charges"]),
    "speeding_makes_top_colors_states": lambda t: A.speeding_makes_top_colors_states(t["units"], t["persons"], t["charges"]),
    "crash_summary": lambda t: P.crash_summary(t["crashes"], t["units"], t["persons"], t["charges"], t["damages"]),
    "monthly_crash_trend": lambda t: TL.monthly_crash_trend(t["crashes"]),
}


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_no_python_and_no_cartesian(name, sf001):
    text = plan_text(ANALYSES[name](sf001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in text, operator


def test_filters_and_columns_reach_the_scan(sf001):
    text = sf001["units"].where("VEH_HNR_FL = 'Y'").select("CRASH_ID")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(VEH_HNR_FL), EqualTo(VEH_HNR_FL,Y)]" in text
    assert "ReadSchema: struct<CRASH_ID:bigint,VEH_HNR_FL:string>" in text


def test_top_k_is_not_a_full_sort(sf001):
    text = plan_text(A.alcohol_zip_codes(sf001["persons"]))
    assert "TakeOrderedAndProject" in text


def test_rank_band_limits_rows_before_the_global_window(sf001):
    df = A.casualty_rank_makes(sf001["units"])
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_existence_conditions_are_semi_and_anti_joins(sf001):
    t = sf001
    hnr = plan_text(A.hit_and_run_crashes(t["units"], t["charges"]))
    assert "LeftAnti" in hnr and "LeftOuter" not in hnr
    speeding = plan_text(A.speeding_makes(t["units"], t["persons"], t["charges"]))
    assert "LeftSemi" in speeding and "Inner" not in speeding


def test_latest_version_shuffle_carries_only_needed_columns(sf001):
    text = sf001["crashes"]._jdf.queryExecution().toString()
    assert "INVESTIGATOR_NARRATIVE" in text
    monthly = TL.monthly_crash_trend(sf001["crashes"])._jdf.queryExecution().executedPlan().toString()
    assert "INVESTIGATOR_NARRATIVE" not in monthly
