"""Job entry points: each takes a session and the folder holding the extracts.

``data_dir`` contains one Parquet table per extract (``crashes``, ``units``,
``persons``, ``charges``, ``damages``, ``endorsements``, ``restrictions``;
see :mod:`crashlens.sources.tables`).  Every job reads the tables it needs,
builds one lazy plan and returns the result DataFrame; nothing is collected.

Jobs of the ten report analyses also write their result as CSV into
``<out_dir>/<n>`` when ``out_dir`` is given.  Jobs that produce curated tables
write them to ``table_path`` and return the written table; a re-run replaces it
at once or, if it fails, not at all.  Without a path they write to a new folder
under the session's shared checkpoint folder, so no earlier output is ever
replaced by accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import analyses as A
from crashlens.plans import approximate as AP
from crashlens.plans import circumstances, cleaning, facts, fatal_risk, forecast, histories, linkage, profiles, protection, quality, stations
from crashlens.plans import release, risk_model, timeline
from crashlens.plans.curation import merge_crash_extract, read_latest_crashes, write_table
from crashlens.plans.report import write_result
from crashlens.sources.csv import load_csv
from crashlens.sources.schemas import EXTRACT_NAMES
from crashlens.sources.tables import read_extract
from crashlens.sources.versions import publish_tables, read_published
from crashlens.storage import ensure_checkpoint_dir, fresh_shared_path


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_extract(spark, data_dir, n) for n in names]


def _all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: read_extract(spark, data_dir, n) for n in EXTRACT_NAMES}


def _report(result: DataFrame, out_dir: str | None, folder: str) -> DataFrame:
    """Write a result to its numbered CSV folder, replacing old contents, and return it read back.

    Without ``out_dir`` the folder lies in a new report of this run in the
    shared folder.
    """
    path = f"{(out_dir or fresh_shared_path(result.sparkSession, 'report')).rstrip('/')}/{folder}"
    write_result(result, path)
    return load_csv(result.sparkSession, path, result.schema, multiLine="true")


# --- the ten report analyses ---------------------------------------------------


def run_male_fatal_crashes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    (persons,) = _tables(spark, data_dir, "persons")
    return _report(A.male_fatal_crashes(persons), out_dir, "1")


def run_two_wheeler_crashes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    (units,) = _tables(spark, data_dir, "units")
    return _report(A.two_wheeler_crashes(units), out_dir, "2")


def run_no_airbag_death_makes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    persons, units = _tables(spark, data_dir, "persons", "units")
    return _report(A.no_airbag_death_makes(persons, units), out_dir, "3")


def run_hit_and_run_crashes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    units, charges = _tables(spark, data_dir, "units", "charges")
    return _report(A.hit_and_run_crashes(units, charges), out_dir, "4")


def run_top_non_female_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    (persons,) = _tables(spark, data_dir, "persons")
    return _report(A.top_non_female_state(persons), out_dir, "5")


def run_casualty_rank_makes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    (units,) = _tables(spark, data_dir, "units")
    return _report(A.casualty_rank_makes(units), out_dir, "6")


def run_top_ethnicity_by_make(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    persons, units = _tables(spark, data_dir, "persons", "units")
    return _report(A.top_ethnicity_by_make(persons, units), out_dir, "7")


def run_alcohol_zip_codes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    (persons,) = _tables(spark, data_dir, "persons")
    return _report(A.alcohol_zip_codes(persons), out_dir, "8")


def run_no_damage_record_crashes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    units, damages = _tables(spark, data_dir, "units", "damages")
    return _report(A.no_damage_record_crashes(units, damages), out_dir, "9")


def run_speeding_makes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    units, persons, charges = _tables(spark, data_dir, "units", "persons", "charges")
    return _report(A.speeding_makes(units, persons, charges), out_dir, "10")


# --- variants of the analyses ----------------------------------------------------


def run_male_fatal_crashes_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    (persons,) = _tables(spark, data_dir, "persons")
    return A.male_fatal_crashes_by_total(persons)


def run_no_airbag_death_makes_same_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    persons, units = _tables(spark, data_dir, "persons", "units")
    return A.no_airbag_death_makes_same_unit(persons, units)


def run_top_ethnicity_by_make_same_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    persons, units = _tables(spark, data_dir, "persons", "units")
    return A.top_ethnicity_by_make_same_unit(persons, units)


def run_top_ethnicities_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    persons, units = _tables(spark, data_dir, "persons", "units")
    return A.top_ethnicities_per_make(persons, units)


def run_no_damage_record_crashes_both_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    units, damages = _tables(spark, data_dir, "units", "damages")
    return A.no_damage_record_crashes_both_scales(units, damages)


def run_speeding_makes_top_colors_states(spark: SparkSession, data_dir: str) -> DataFrame:
    units, persons, charges = _tables(spark, data_dir, "units", "persons", "charges")
    return A.speeding_makes_top_colors_states(units, persons, charges)


# --- profiles ---------------------------------------------------------------------


def run_crash_summary(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Build the per-crash summary, write it as a table keyed by CRASH_ID and return it."""
    crashes, units, persons, charges, damages = _tables(
        spark, data_dir, "crashes", "units", "persons", "charges", "damages"
    )
    path = table_path or fresh_shared_path(spark, "tables", "crash_summary")
    summary = profiles.crash_summary(crashes, units, persons, charges, damages)
    return write_table(summary, path)


def run_make_casualty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    (units,) = _tables(spark, data_dir, "units")
    return profiles.make_casualty_totals(units)


def run_licence_state_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (persons,) = _tables(spark, data_dir, "persons")
    return profiles.licence_state_crash_counts(persons)


def run_alcohol_positive_zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (persons,) = _tables(spark, data_dir, "persons")
    return profiles.alcohol_positive_zip_counts(persons)


def run_charge_text_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    (charges,) = _tables(spark, data_dir, "charges")
    return profiles.charge_text_frequency(charges)


def run_body_style_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (units,) = _tables(spark, data_dir, "units")
    return profiles.body_style_crash_counts(units)


def run_hit_and_run_by_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    units, charges = _tables(spark, data_dir, "units", "charges")
    return profiles.hit_and_run_by_vehicle_state(units, charges)


def run_airbag_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (persons,) = _tables(spark, data_dir, "persons")
    return profiles.airbag_severity_counts(persons)


def run_vehicle_color_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    (units,) = _tables(spark, data_dir, "units")
    return profiles.vehicle_color_frequency(units)


def run_unlicensed_driver_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    (persons,) = _tables(spark, data_dir, "persons")
    return profiles.unlicensed_driver_share_by_state(persons)


def run_damage_level_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    (units,) = _tables(spark, data_dir, "units")
    return profiles.damage_level_by_make(units)


def run_crash_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    (units,) = _tables(spark, data_dir, "units")
    return profiles.crash_size_distribution(units)


def run_motorcycle_helmet_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    persons, units = _tables(spark, data_dir, "persons", "units")
    return profiles.motorcycle_helmet_fatalities(persons, units)


def run_driver_age_band_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    (persons,) = _tables(spark, data_dir, "persons")
    return profiles.driver_age_band_severity(persons)


def run_repeat_vehicle_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    (units,) = _tables(spark, data_dir, "units")
    return profiles.repeat_vehicle_crashes(units)


def run_endorsement_restriction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    endorsements, restrictions = _tables(spark, data_dir, "endorsements", "restrictions")
    return profiles.endorsement_restriction_summary(endorsements, restrictions)


# --- crash versions and time ------------------------------------------------------


def run_crash_latest_version(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the curated latest-version crash table and return it."""
    (crashes,) = _tables(spark, data_dir, "crashes")
    path = table_path or fresh_shared_path(spark, "tables", "crash_latest_version")
    merge_crash_extract(path, crashes)
    return read_latest_crashes(spark, path)


def run_crash_report_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write every version of every crash report with its period of validity and return the table."""
    (crashes,) = _tables(spark, data_dir, "crashes")
    path = table_path or fresh_shared_path(spark, "tables", "crash_report_history")
    publish_tables(spark, path, {"crash_report_history": histories.crash_report_history(crashes)})
    return read_published(spark, path, "crash_report_history")


def run_vehicle_crash_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.vehicle_crash_history(*_tables(spark, data_dir, "crashes", "units"))


def run_secondary_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.secondary_crashes(*_tables(spark, data_dir, "crashes"))


def run_fatal_crash_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return fatal_risk.fatal_crash_risk_factors(*_tables(spark, data_dir, "crashes", "units"))


def run_fatal_narrative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return fatal_risk.fatal_narrative_words(*_tables(spark, data_dir, "crashes"))


def run_person_crash_facts(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write one wide row per person and return the table."""
    tables = _tables(spark, data_dir, "crashes", "units", "persons", "charges", "endorsements", "restrictions")
    path = table_path or fresh_shared_path(spark, "tables", "person_crash_facts")
    publish_tables(spark, path, {"person_crash_facts": facts.person_crash_facts(*tables)})
    return read_published(spark, path, "person_crash_facts")


def run_curate_extracts(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write all cleaned extracts and the rows set aside; return the account of every row."""
    path = table_path or fresh_shared_path(spark, "tables", "curated_extracts")
    return cleaning.curate_extracts(spark, _all_tables(spark, data_dir), path)


def run_expected_monthly_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.expected_monthly_crashes(*_tables(spark, data_dir, "crashes"))


def run_ambulance_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.ambulance_station_sites(*_tables(spark, data_dir, "crashes"))


def run_make_protection_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return protection.make_protection_scores(*_tables(spark, data_dir, "units", "persons"))


def run_crash_circumstance_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return circumstances.crash_circumstance_sets(*_tables(spark, data_dir, "crashes", "units", "persons"))


def run_public_person_release(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the person records that may be published and return the table."""
    ensure_checkpoint_dir(spark)
    described = release.described_persons(*_tables(spark, data_dir, "crashes", "persons")).checkpoint()
    path = table_path or fresh_shared_path(spark, "tables", "public_person_release")
    publish_tables(spark, path, {"public_person_release": release.public_person_release(described)})
    return read_published(spark, path, "public_person_release")


def run_monthly_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    (crashes,) = _tables(spark, data_dir, "crashes")
    return timeline.monthly_crash_trend(crashes)


def run_late_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (crashes,) = _tables(spark, data_dir, "crashes")
    return timeline.late_report_counts(crashes)


def run_hourly_crash_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    (crashes,) = _tables(spark, data_dir, "crashes")
    return timeline.hourly_crash_profile(crashes)


def run_crash_geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (crashes,) = _tables(spark, data_dir, "crashes")
    return timeline.crash_geo_grid_counts(crashes)


def run_speeding_crashes_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    crashes, charges = _tables(spark, data_dir, "crashes", "charges")
    return timeline.speeding_crashes_by_county(crashes, charges)


def run_crash_severity_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    crashes, persons = _tables(spark, data_dir, "crashes", "persons")
    return timeline.crash_severity_mismatch(crashes, persons)


def run_county_month_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    crashes, charges = _tables(spark, data_dir, "crashes", "charges")
    return timeline.county_month_crash_trend(crashes, charges)


def run_fatal_makes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    crashes, units, persons = _tables(spark, data_dir, "crashes", "units", "persons")
    return timeline.fatal_makes_by_year(crashes, units, persons)


# --- data quality -----------------------------------------------------------------


def run_exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(_all_tables(spark, data_dir))


def run_dedup_units(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the units extract without exact repeats and return it."""
    (units,) = _tables(spark, data_dir, "units")
    path = table_path or fresh_shared_path(spark, "tables", "units_dedup")
    return write_table(quality.dedup_units(units), path)


def run_orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_child_rows(_all_tables(spark, data_dir))


def run_count_text_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    (units,) = _tables(spark, data_dir, "units")
    return quality.count_text_cast_failures(units)


def run_zip_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    (persons,) = _tables(spark, data_dir, "persons")
    return quality.zip_code_check(persons)


def run_sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sentinel_profile(_all_tables(spark, data_dir))


def run_case_variant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    units, persons, charges = _tables(spark, data_dir, "units", "persons", "charges")
    return quality.case_variant_values({"units": units, "persons": persons, "charges": charges})


# --- approximate answers ------------------------------------------------------------


def run_approx_two_wheeler_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    (units,) = _tables(spark, data_dir, "units")
    return AP.approx_two_wheeler_crashes(units)


def run_approx_state_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (persons,) = _tables(spark, data_dir, "persons")
    return AP.approx_state_crash_counts(persons)


def run_approx_make_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (units,) = _tables(spark, data_dir, "units")
    return AP.approx_make_crash_counts(units)


def run_approx_driver_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    (persons,) = _tables(spark, data_dir, "persons")
    return AP.approx_driver_age_quantiles(persons)


def run_approx_top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    (units,) = _tables(spark, data_dir, "units")
    return AP.approx_top_makes(units)


# --- linkage and models ---------------------------------------------------------------


def run_linked_vehicle_crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    (units,) = _tables(spark, data_dir, "units")
    return linkage.linked_vehicle_crash_groups(units)


def run_fatality_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    persons, units = _tables(spark, data_dir, "persons", "units")
    return risk_model.fatality_risk_model(persons, units)
