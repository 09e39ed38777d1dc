"""Hand-sized inputs with expected rows for profiles, timelines and quality checks.

Unspecified columns are NULL.  Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from helpers import assert_same_rows

from crashlens.plans import profiles as P
from crashlens.plans import quality as Q
from crashlens.plans import timeline as TL
from crashlens.sources.schemas import EXTRACT_NAMES, EXTRACT_SCHEMAS


def table(spark, name, rows):
    schema = EXTRACT_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def unit(crash, number, **more):
    return {"CRASH_ID": crash, "UNIT_NBR": number, **more}


def person(crash, number, person_number, **more):
    return {"CRASH_ID": crash, "UNIT_NBR": number, "PRSN_NBR": person_number, **more}


def test_orphans_count_rows_and_treat_null_keys_as_unknown(spark):
    rows = {
        "crashes": [{"CRASH_ID": 1}, {"CRASH_ID": 1}, {"CRASH_ID": None}],
        "units": [unit(1, 1), unit(2, 1), unit(2, 1), unit(1, None)],
        "persons": [person(1, 1, 1), person(1, 2, 1), person(1, None, 1), person(None, 1, 1)] + [person(9, 1, 1)] * 3,
        "charges": [unit(2, 1)],
    }
    tables = {name: table(spark, name, rows.get(name, [])) for name in EXTRACT_NAMES}
    assert_same_rows(
        Q.orphan_child_rows(tables),
        [
            ("units", "no_crash", 2), ("persons", "no_crash", 4), ("charges", "no_crash", 1),
            ("damages", "no_crash", 0), ("endorsements", "no_crash", 0), ("restrictions", "no_crash", 0),
            ("persons", "no_unit", 6), ("charges", "no_unit", 0), ("endorsements", "no_unit", 0), ("restrictions", "no_unit", 0),
        ],
    )


def test_alcohol_positive_persons_and_crashes_per_zip(spark):
    positive = {"PRSN_ALC_RSLT_ID": " positive ", "DRVR_ZIP": "78701-1234"}
    persons = table(
        spark,
        "persons",
        [person(1, 1, 1, **positive)] * 2
        + [person(1, 2, 1, **positive), person(2, 1, 1, **positive | {"DRVR_ZIP": "78701"})]
        + [person(3, 1, 1, **positive | {"DRVR_ZIP": "7870"}), person(4, 1, 1, PRSN_ALC_RSLT_ID="Negative", DRVR_ZIP="78701")],
    )
    assert_same_rows(P.alcohol_positive_zip_counts(persons), [("78701", 3, 2)])


def test_licence_codes_count_units_and_crashes(spark):
    endorsements = table(spark, "endorsements", [unit(1, n, DRVR_LIC_ENDORS_ID="NONE") for n in (1, 1, 2)] + [unit(2, 1)])
    restrictions = table(spark, "restrictions", [unit(c, 1, DRVR_LIC_RESTRIC_ID="NONE") for c in (1, 2)])
    assert_same_rows(
        P.endorsement_restriction_summary(endorsements, restrictions),
        [("endorsement", "NONE", 2, 1), ("endorsement", None, 1, 1), ("restriction", "NONE", 2, 2)],
    )


def test_casualty_totals_rank_ties_together(spark):
    units = table(
        spark,
        "units",
        [
            unit(1, 1, VEH_MAKE_ID="A", DEATH_CNT="2", TOT_INJRY_CNT="x"),
            unit(1, 2, VEH_MAKE_ID="A", DEATH_CNT=" 1 "),
            unit(2, 1, VEH_MAKE_ID="B", TOT_INJRY_CNT="3"),
            unit(3, 1, DEATH_CNT="1"),
        ],
    )
    assert_same_rows(
        P.make_casualty_totals(units), [("A", 2, 1, 3, 0, 1), ("B", 1, 1, 0, 3, 1), (None, 1, 1, 1, 0, 3)]
    )


def test_killed_persons_credit_their_own_units_make(spark):
    def version(crash, year, updated):
        return {
            "CRASH_ID": crash,
            "CRASH_TS": dt.datetime(year, 6, 1, tzinfo=dt.timezone.utc),
            "LAST_UPDT_TS": dt.datetime(2024, 1, updated, tzinfo=dt.timezone.utc),
        }

    crashes = table(spark, "crashes", [version(1, 2020, 1), version(1, 2021, 2), version(2, 2021, 1)])
    units = table(spark, "units", [unit(1, 1, VEH_MAKE_ID="A"), unit(1, 2, VEH_MAKE_ID="B"), unit(2, 1, VEH_MAKE_ID="A")])
    killed = {"PRSN_INJRY_SEV_ID": "KILLED"}
    persons = table(
        spark,
        "persons",
        [person(1, 1, 1, **killed)] * 2 + [person(2, 1, 1, **killed), person(1, 2, 1, PRSN_INJRY_SEV_ID="NOT INJURED")],
    )
    assert_same_rows(TL.fatal_makes_by_year(crashes, units, persons), [(2021, "A", 2)])


def test_repeated_rows_include_rows_of_nulls(spark):
    charges = table(spark, "charges", [unit(1, 1), unit(1, 1), unit(1, 2), {}, {}])
    assert_same_rows(Q.exact_duplicate_rows({"charges": charges}), [("charges", 5, 3, 2)])
