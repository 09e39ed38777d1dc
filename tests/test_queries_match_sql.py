"""Every query with a SQL statement of its result matches DuckDB on the same tables.

The SQL is written in the plain-join form (pairs materialised, NOT EXISTS for
anti-joins), so it checks the rewritten Spark plans independently.  Both the
sf0.01 tables and the small odd tables (NULLs, repeated rows and keys) are
used.
"""

from __future__ import annotations

import pytest
from helpers import data_dir, duckdb_rows, rows_of

from crashlens.plans import analyses as A
from crashlens.plans import facts, fatal_risk, forecast, histories, protection, release
from crashlens.plans import profiles as P
from crashlens.plans import quality as Q
from crashlens.plans import timeline as TL
from crashlens.sources.schemas import EXTRACT_NAMES, EXTRACT_SCHEMAS

CASES = {
    "male_fatal_crashes": (lambda t: A.male_fatal_crashes(t["persons"]), A.MALE_FATAL_CRASHES_SQL),
    "male_fatal_crashes_by_total": (
        lambda t: A.male_fatal_crashes_by_total(t["persons"]),
        A.MALE_FATAL_CRASHES_BY_TOTAL_SQL,
    ),
    "two_wheeler_crashes": (lambda t: A.two_wheeler_crashes(t["units"]), A.TWO_WHEELER_CRASHES_SQL),
    "no_airbag_death_makes": (
        lambda t: A.no_airbag_death_makes(t["persons"], t["units"]),
        A.NO_AIRBAG_DEATH_MAKES_SQL,
    ),
    "no_airbag_death_makes_same_unit": (
        lambda t: A.no_airbag_death_makes_same_unit(t["persons"], t["units"]),
        A.NO_AIRBAG_DEATH_MAKES_SAME_UNIT_SQL,
    ),
    "hit_and_run_crashes": (lambda t: A.hit_and_run_crashes(t["units"], t["charges"]), A.HIT_AND_RUN_CRASHES_SQL),
    "top_non_female_state": (lambda t: A.top_non_female_state(t["persons"]), A.TOP_NON_FEMALE_STATE_SQL),
    "casualty_rank_makes": (lambda t: A.casualty_rank_makes(t["units"]), A.CASUALTY_RANK_MAKES_SQL),
    "top_ethnicity_by_make": (
        lambda t: A.top_ethnicity_by_make(t["persons"], t["units"]),
        A.TOP_ETHNICITY_BY_MAKE_SQL,
    ),
    "top_ethnicity_by_make_same_unit": (
        lambda t: A.top_ethnicity_by_make_same_unit(t["persons"], t["units"]),
        A.TOP_ETHNICITY_BY_MAKE_SAME_UNIT_SQL,
    ),
    "top_ethnicities_per_make": (
        lambda t: A.top_ethnicities_per_make(t["persons"], t["units"]),
        A.TOP_ETHNICITIES_PER_MAKE_SQL,
    ),
    "alcohol_zip_codes": (lambda t: A.alcohol_zip_codes(t["persons"]), A.ALCOHOL_ZIP_CODES_SQL),
    "no_damage_record_crashes": (
        lambda t: A.no_damage_record_crashes(t["units"], t["damages"]),
        A.NO_DAMAGE_RECORD_CRASHES_SQL,
    ),
    "no_damage_record_crashes_both_scales": (
        lambda t: A.no_damage_record_crashes_both_scales(t["units"], t["damages"]),
        A.NO_DAMAGE_RECORD_CRASHES_BOTH_SCALES_SQL,
    ),
    "speeding_makes": (lambda t: A.speeding_makes(t["units"], t["persons"], t["charges"]), A.SPEEDING_MAKES_SQL),
    "speeding_makes_top_colors_states": (
        lambda t: A.speeding_makes_top_colors_states(t["units"], t["persons"], t["charges"]),
        A.SPEEDING_MAKES_TOP_COLORS_STATES_SQL,
    ),
    "crash_summary": (
        lambda t: P.crash_summary(t["crashes"], t["units"], t["persons"], t["charges"], t["damages"]),
        P.CRASH_SUMMARY_SQL,
    ),
    "make_casualty_totals": (lambda t: P.make_casualty_totals(t["units"]), P.MAKE_CASUALTY_TOTALS_SQL),
    "licence_state_crash_counts": (
        lambda t: P.licence_state_crash_counts(t["persons"]),
        P.LICENCE_STATE_CRASH_COUNTS_SQL,
    ),
    "alcohol_positive_zip_counts": (
        lambda t: P.alcohol_positive_zip_counts(t["persons"]),
        P.ALCOHOL_POSITIVE_ZIP_COUNTS_SQL,
    ),
    "charge_text_frequency": (lambda t: P.charge_text_frequency(t["charges"]), P.CHARGE_TEXT_FREQUENCY_SQL),
    "body_style_crash_counts": (lambda t: P.body_style_crash_counts(t["units"]), P.BODY_STYLE_CRASH_COUNTS_SQL),
    "hit_and_run_by_vehicle_state": (
        lambda t: P.hit_and_run_by_vehicle_state(t["units"], t["charges"]),
        P.HIT_AND_RUN_BY_VEHICLE_STATE_SQL,
    ),
    "airbag_severity_counts": (lambda t: P.airbag_severity_counts(t["persons"]), P.AIRBAG_SEVERITY_COUNTS_SQL),
    "vehicle_color_frequency": (lambda t: P.vehicle_color_frequency(t["units"]), P.VEHICLE_COLOR_FREQUENCY_SQL),
    "unlicensed_driver_share_by_state": (
        lambda t: P.unlicensed_driver_share_by_state(t["persons"]),
        P.UNLICENSED_DRIVER_SHARE_BY_STATE_SQL,
    ),
    "damage_level_by_make": (lambda t: P.damage_level_by_make(t["units"]), P.DAMAGE_LEVEL_BY_MAKE_SQL),
    "crash_size_distribution": (lambda t: P.crash_size_distribution(t["units"]), P.CRASH_SIZE_DISTRIBUTION_SQL),
    "motorcycle_helmet_fatalities": (
        lambda t: P.motorcycle_helmet_fatalities(t["persons"], t["units"]),
        P.MOTORCYCLE_HELMET_FATALITIES_SQL,
    ),
    "driver_age_band_severity": (lambda t: P.driver_age_band_severity(t["persons"]), P.DRIVER_AGE_BAND_SEVERITY_SQL),
    "repeat_vehicle_crashes": (lambda t: P.repeat_vehicle_crashes(t["units"]), P.REPEAT_VEHICLE_CRASHES_SQL),
    "endorsement_restriction_summary": (
        lambda t: P.endorsement_restriction_summary(t["endorsements"], t["restrictions"]),
        P.ENDORSEMENT_RESTRICTION_SUMMARY_SQL,
    ),
    "crash_latest_version": (lambda t: TL.crash_latest_version(t["crashes"]), TL.CRASH_LATEST_VERSION_SQL),
    "monthly_crash_trend": (lambda t: TL.monthly_crash_trend(t["crashes"]), TL.MONTHLY_CRASH_TREND_SQL),
    "late_report_counts": (lambda t: TL.late_report_counts(t["crashes"]), TL.LATE_REPORT_COUNTS_SQL),
    "hourly_crash_profile": (lambda t: TL.hourly_crash_profile(t["crashes"]), TL.HOURLY_CRASH_PROFILE_SQL),
    "crash_geo_grid_counts": (lambda t: TL.crash_geo_grid_counts(t["crashes"]), TL.CRASH_GEO_GRID_COUNTS_SQL),
    "speeding_crashes_by_county": (
        lambda t: TL.speeding_crashes_by_county(t["crashes"], t["charges"]),
        TL.SPEEDING_CRASHES_BY_COUNTY_SQL,
    ),
    "crash_severity_mismatch": (
        lambda t: TL.crash_severity_mismatch(t["crashes"], t["persons"]),
        TL.CRASH_SEVERITY_MISMATCH_SQL,
    ),
    "fatal_makes_by_year": (
        lambda t: TL.fatal_makes_by_year(t["crashes"], t["units"], t["persons"]),
        TL.FATAL_MAKES_BY_YEAR_SQL,
    ),
    "county_month_crash_trend": (
        lambda t: TL.county_month_crash_trend(t["crashes"], t["charges"]),
        TL.COUNTY_MONTH_CRASH_TREND_SQL,
    ),
    "exact_duplicate_rows": (lambda t: Q.exact_duplicate_rows(t), Q.exact_duplicate_rows_sql(list(EXTRACT_NAMES))),
    "dedup_units": (lambda t: Q.dedup_units(t["units"]), Q.DEDUP_UNITS_SQL),
    "orphan_child_rows": (lambda t: Q.orphan_child_rows(t), Q.ORPHAN_CHILD_ROWS_SQL),
    "count_text_cast_failures": (lambda t: Q.count_text_cast_failures(t["units"]), Q.COUNT_TEXT_CAST_FAILURES_SQL),
    "zip_code_check": (lambda t: Q.zip_code_check(t["persons"]), Q.ZIP_CODE_CHECK_SQL),
    "sentinel_profile": (lambda t: Q.sentinel_profile(t), Q.sentinel_profile_sql(EXTRACT_SCHEMAS)),
    "case_variant_values": (lambda t: Q.case_variant_values(t), Q.CASE_VARIANT_VALUES_SQL),
    "crash_report_history": (lambda t: histories.crash_report_history(t["crashes"]), histories.CRASH_REPORT_HISTORY_SQL),
    "vehicle_crash_history": (
        lambda t: histories.vehicle_crash_history(t["crashes"], t["units"]),
        histories.VEHICLE_CRASH_HISTORY_SQL,
    ),
    "secondary_crashes": (lambda t: histories.secondary_crashes(t["crashes"]), histories.SECONDARY_CRASHES_SQL),
    "fatal_crash_risk_factors": (
        lambda t: fatal_risk.fatal_crash_risk_factors(t["crashes"], t["units"]),
        fatal_risk.FATAL_CRASH_RISK_FACTORS_SQL,
    ),
    "fatal_narrative_words": (lambda t: fatal_risk.fatal_narrative_words(t["crashes"]), fatal_risk.FATAL_NARRATIVE_WORDS_SQL),
    "expected_monthly_crashes": (lambda t: forecast.expected_monthly_crashes(t["crashes"]), forecast.EXPECTED_MONTHLY_CRASHES_SQL),
    "make_matches": (lambda t: protection.make_matches(t["units"], t["persons"]), protection.MAKE_MATCHES_SQL),
    "public_person_release": (
        lambda t: release.public_person_release(release.described_persons(t["crashes"], t["persons"])),
        release.PUBLIC_PERSON_RELEASE_SQL,
    ),
    "person_crash_facts": (
        lambda t: facts.person_crash_facts(*(t[name] for name in ("crashes", "units", "persons", "charges", "endorsements", "restrictions"))),
        facts.PERSON_CRASH_FACTS_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_at_sf001(name, sf001):
    build, sql = CASES[name]
    assert rows_of(build(sf001)) == duckdb_rows(data_dir("sf0.01"), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(name, odd):
    build, sql = CASES[name]
    assert rows_of(build(odd)) == duckdb_rows(data_dir("odd"), sql)


def test_flagship_at_smallest_scale(spark):
    from crashlens.jobs import run_no_airbag_death_makes

    result = run_no_airbag_death_makes(spark, data_dir("sf0.001"))
    assert result.columns == ["VEH_MAKE_ID", "TOT_DTH"]
    assert rows_of(result) == duckdb_rows(data_dir("sf0.001"), A.NO_AIRBAG_DEATH_MAKES_SQL)


@pytest.mark.parametrize("name", ["monthly_crash_trend", "hourly_crash_profile", "late_report_counts", "fatal_makes_by_year"])
def test_calendar_parts_ignore_session_time_zone(spark, sf001, name):
    build, sql = CASES[name]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = rows_of(build(sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == duckdb_rows(data_dir("sf0.01"), sql)
