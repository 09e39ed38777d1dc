"""Hand-sized inputs for the corner cases of the ten analyses and their variants.

Rows are built in memory with the declared extract schemas; unspecified
columns are NULL.  Every row here is made up for the tests.
"""

from __future__ import annotations

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.sources.schemas import EXTRACT_SCHEMAS


def table(spark, name, rows):
    schema = EXTRACT_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_male_fatal_crashes_threshold_is_per_row(spark):
    persons = table(
        spark,
        "persons",
        [{"CRASH_ID": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 1}] * 3
        + [{"CRASH_ID": 2, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 3}] * 2
        + [{"CRASH_ID": 3, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 2}],
    )
    result = A.male_fatal_crashes(persons)
    assert result.columns == ["CRASH_ID", "count(DISTINCT CRASH_ID)"]
    assert_same_rows(result, [(2, 1)])


def test_male_fatal_crashes_by_total_sums_male_rows(spark):
    persons = table(
        spark,
        "persons",
        [{"CRASH_ID": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 1}] * 3
        + [{"CRASH_ID": 2, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 2}, {"CRASH_ID": 2, "PRSN_GNDR_ID": "male", "DEATH_CNT": 5}]
        + [{"CRASH_ID": 3, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": None}, {"CRASH_ID": 3, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": 3}],
    )
    assert_same_rows(A.male_fatal_crashes_by_total(persons), [(1, 3), (3, 3)])


def test_two_wheeler_matching_is_case_sensitive(spark):
    units = table(
        spark,
        "units",
        [
            {"CRASH_ID": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE"},
            {"CRASH_ID": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE"},
            {"CRASH_ID": 2, "VEH_BODY_STYL_ID": "POLICE MOTORCYCLE"},
            {"CRASH_ID": 3, "VEH_BODY_STYL_ID": "motorcycle"},
            {"CRASH_ID": 4, "VEH_BODY_STYL_ID": None},
        ],
    )
    assert_same_rows(A.two_wheeler_crashes(units), [(2,)])


def test_no_airbag_death_pairs_every_unit_of_the_crash(spark):
    persons = table(
        spark,
        "persons",
        [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_AIRBAG_ID": "NOT DEPLOYED", "PRSN_INJRY_SEV_ID": "KILLED"}],
    )
    units = table(
        spark,
        "units",
        [{"CRASH_ID": 1, "UNIT_NBR": n, "VEH_MAKE_ID": m} for n, m in enumerate(["FORD", "FORD", "DODGE", "NA", None], 1)],
    )
    assert_same_rows(A.no_airbag_death_makes(persons, units), [("FORD", 2), ("DODGE", 1)])
    assert_same_rows(A.no_airbag_death_makes_same_unit(persons, units), [("FORD", 1)])


def test_top_k_ties_break_by_key(spark):
    persons = table(
        spark,
        "persons",
        [{"CRASH_ID": c, "PRSN_AIRBAG_ID": "NOT DEPLOYED", "PRSN_INJRY_SEV_ID": "KILLED"} for c in range(1, 8)],
    )
    units = table(spark, "units", [{"CRASH_ID": c, "VEH_MAKE_ID": m} for c, m in enumerate("GFEDCBA", 1)])
    result = A.no_airbag_death_makes(persons, units)
    assert [r.VEH_MAKE_ID for r in result.collect()] == ["A", "B", "C", "D", "E"]


def test_hit_and_run_licence_charge_removes_crash(spark):
    units = table(spark, "units", [{"CRASH_ID": c, "VEH_HNR_FL": "Y"} for c in (1, 2, 3, 4)] + [{"CRASH_ID": 5, "VEH_HNR_FL": None}])
    charges = table(
        spark,
        "charges",
        [
            {"CRASH_ID": 2, "CHARGE": "SPEEDING"},
            {"CRASH_ID": 3, "CHARGE": "SPEEDING"},
            {"CRASH_ID": 3, "CHARGE": "NO LICENSE PLATE"},
            {"CRASH_ID": 4, "CHARGE": "no drivers license"},
            {"CRASH_ID": 4, "CHARGE": None},
        ],
    )
    assert_same_rows(A.hit_and_run_crashes(units, charges), [(3,)])


def test_top_non_female_state_counts_rows_not_crashes_without_females(spark):
    persons = table(
        spark,
        "persons",
        [
            {"CRASH_ID": 1, "PRSN_GNDR_ID": "MALE", "DRVR_LIC_STATE_ID": "Texas"},
            {"CRASH_ID": 1, "PRSN_GNDR_ID": "FEMALE", "DRVR_LIC_STATE_ID": "Texas"},
            {"CRASH_ID": 2, "PRSN_GNDR_ID": "UNKNOWN", "DRVR_LIC_STATE_ID": "Texas"},
            {"CRASH_ID": 3, "PRSN_GNDR_ID": None, "DRVR_LIC_STATE_ID": "Texas"},
            {"CRASH_ID": 4, "PRSN_GNDR_ID": "MALE", "DRVR_LIC_STATE_ID": "Other"},
            {"CRASH_ID": 5, "PRSN_GNDR_ID": "MALE", "DRVR_LIC_STATE_ID": "OTHER"},
        ],
    )
    assert_same_rows(A.top_non_female_state(persons), [("Texas", 2)])


def test_casualty_rank_has_gaps_and_null_totals(spark):
    totals = {"A": 9, "B": 8, "C": 8, "D": 7, "E": 6, "F": 6, "G": 5}
    rows = [{"CRASH_ID": i, "VEH_MAKE_ID": m, "DEATH_CNT": "0", "TOT_INJRY_CNT": str(v)} for i, (m, v) in enumerate(totals.items())]
    rows.append({"CRASH_ID": 99, "VEH_MAKE_ID": "A", "DEATH_CNT": None, "TOT_INJRY_CNT": "4"})
    rows.append({"CRASH_ID": 98, "VEH_MAKE_ID": "A", "DEATH_CNT": " 1", "TOT_INJRY_CNT": "NA"})
    units = table(spark, "units", rows)
    result = A.casualty_rank_makes(units)
    assert result.columns == ["VEH_MAKE_ID", "TOT_PRSN", "Rank"]
    assert_same_rows(result, [("D", 7, 4), ("E", 6, 5), ("F", 6, 5)])


def test_casualty_rank_parses_signed_and_padded_counts(spark):
    units = table(
        spark,
        "units",
        [
            {"CRASH_ID": 1, "VEH_MAKE_ID": m, "DEATH_CNT": d, "TOT_INJRY_CNT": i}
            for m, d, i in [("A", " 3 ", "+2"), ("B", "", "1"), ("C", "1.0", "1"), ("D", "-1", "2"), ("E", "0", "0"), ("F", None, None)]
        ],
    )
    assert_same_rows(A.casualty_rank_makes(units, 1, 10), [("A", 5, 1), ("D", 1, 2), ("E", 0, 3), ("B", None, 4), ("C", None, 4), ("F", None, 4)])


def test_top_ethnicity_keeps_ties_and_sentinel_makes(spark):
    persons = table(
        spark, "persons", [{"CRASH_ID": 1, "PRSN_ETHNICITY_ID": "WHITE"}, {"CRASH_ID": 1, "PRSN_ETHNICITY_ID": "BLACK"}]
    )
    units = table(spark, "units", [{"CRASH_ID": 1, "VEH_MAKE_ID": "NA"}])
    assert_same_rows(A.top_ethnicity_by_make(persons, units), [("NA", "WHITE"), ("NA", "BLACK")])


def test_top_ethnicity_null_is_a_group(spark):
    persons = table(
        spark,
        "persons",
        [{"CRASH_ID": 1, "PRSN_ETHNICITY_ID": None}] * 2 + [{"CRASH_ID": 1, "PRSN_ETHNICITY_ID": "WHITE"}],
    )
    units = table(spark, "units", [{"CRASH_ID": 1, "VEH_MAKE_ID": None}])
    assert_same_rows(A.top_ethnicity_by_make(persons, units), [(None, None)])


def test_alcohol_zip_codes_counts_rows_and_keeps_text(spark):
    persons = table(
        spark,
        "persons",
        [{"CRASH_ID": 1, "PRSN_ALC_RSLT_ID": "Positive", "DRVR_ZIP": "01234"}] * 3
        + [{"CRASH_ID": c, "PRSN_ALC_RSLT_ID": "Positive", "DRVR_ZIP": "78521"} for c in (2, 3)]
        + [{"CRASH_ID": 4, "PRSN_ALC_RSLT_ID": "POSITIVE", "DRVR_ZIP": "99999"}] * 5
        + [{"CRASH_ID": 5, "PRSN_ALC_RSLT_ID": "Positive", "DRVR_ZIP": None}] * 5
        + [{"CRASH_ID": 6, "PRSN_ALC_RSLT_ID": "Positive", "DRVR_ZIP": " 01234"}],
    )
    result = A.alcohol_zip_codes(persons)
    assert [r.DRVR_ZIP for r in result.collect()] == ["01234", "78521", " 01234"]


def test_no_damage_record_any_damage_row_excludes(spark):
    units = table(
        spark,
        "units",
        [
            {"CRASH_ID": 1, "FIN_RESP_TYPE_ID": "INSURED", "VEH_DMAG_SCL_1_ID": "DAMAGED 4"},
            {"CRASH_ID": 2, "FIN_RESP_TYPE_ID": "INSURED", "VEH_DMAG_SCL_1_ID": "DAMAGED 4"},
            {"CRASH_ID": 3, "FIN_RESP_TYPE_ID": "NA", "VEH_DMAG_SCL_1_ID": "DAMAGED 5"},
            {"CRASH_ID": 4, "FIN_RESP_TYPE_ID": "INSURED", "VEH_DMAG_SCL_1_ID": "DAMAGED 3", "VEH_DMAG_SCL_2_ID": "DAMAGED 6"},
            {"CRASH_ID": 5, "FIN_RESP_TYPE_ID": None, "VEH_DMAG_SCL_1_ID": "DAMAGED 7 HIGHEST"},
        ],
    )
    damages = table(spark, "damages", [{"CRASH_ID": 2, "DAMAGED_PROPERTY": "NONE"}, {"CRASH_ID": 2, "DAMAGED_PROPERTY": None}])
    assert_same_rows(A.no_damage_record_crashes(units, damages), [(1,)])
    assert_same_rows(A.no_damage_record_crashes_both_scales(units, damages), [(2,)])


def _speeding_tables(spark):
    colors = [f"C{i:02d}" for i in range(11)]
    units = [
        {"CRASH_ID": 100 + i, "VEH_MAKE_ID": "FILLER", "VEH_COLOR_ID": c, "VEH_LIC_STATE_ID": "TX"}
        for i, c in enumerate(colors)
        for _ in range(30 - 2 * i)
    ]
    units.append({"CRASH_ID": 1, "VEH_MAKE_ID": "RARE", "VEH_COLOR_ID": "C10", "VEH_LIC_STATE_ID": "TX"})
    units.append({"CRASH_ID": 1, "VEH_MAKE_ID": None, "VEH_COLOR_ID": "C00", "VEH_LIC_STATE_ID": "TX"})
    units.append({"CRASH_ID": 1, "VEH_MAKE_ID": "NOSTATE", "VEH_COLOR_ID": "C00", "VEH_LIC_STATE_ID": "98"})
    persons = [
        {"CRASH_ID": 1, "DRVR_LIC_TYPE_ID": "UNLICENSED"},
        {"CRASH_ID": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"},
    ]
    charges = [{"CRASH_ID": 1, "CHARGE": "SPEEDING"}, {"CRASH_ID": 1, "CHARGE": "SPEEDING"}]
    return table(spark, "units", units), table(spark, "persons", persons), table(spark, "charges", charges)


def test_speeding_makes_counts_rare_colours_by_default(spark):
    units, persons, charges = _speeding_tables(spark)
    result = A.speeding_makes(units, persons, charges)
    assert [tuple(r) for r in result.collect()] == [("RARE", 1), (None, 1)]


def test_speeding_makes_top_colours_drop_the_rarest(spark):
    units, persons, charges = _speeding_tables(spark)
    result = A.speeding_makes_top_colors_states(units, persons, charges)
    assert [tuple(r) for r in result.collect()] == [(None, 1)]


def test_speeding_needs_a_licensed_person(spark):
    units, _, charges = _speeding_tables(spark)
    persons = table(spark, "persons", [{"CRASH_ID": 1, "DRVR_LIC_TYPE_ID": "UNLICENSED"}, {"CRASH_ID": 1, "DRVR_LIC_TYPE_ID": None}])
    assert A.speeding_makes(units, persons, charges).count() == 0


@pytest.mark.parametrize(
    "build, expected",
    [
        (lambda t: A.two_wheeler_crashes(t["units"]), [(0,)]),
        (lambda t: A.hit_and_run_crashes(t["units"], t["charges"]), [(0,)]),
        (lambda t: A.no_damage_record_crashes(t["units"], t["damages"]), [(0,)]),
        (lambda t: A.male_fatal_crashes(t["persons"]), []),
        (lambda t: A.no_airbag_death_makes(t["persons"], t["units"]), []),
        (lambda t: A.top_non_female_state(t["persons"]), []),
        (lambda t: A.casualty_rank_makes(t["units"]), []),
        (lambda t: A.top_ethnicity_by_make(t["persons"], t["units"]), []),
        (lambda t: A.alcohol_zip_codes(t["persons"]), []),
        (lambda t: A.speeding_makes(t["units"], t["persons"], t["charges"]), []),
    ],
)
def test_empty_input(spark, build, expected):
    tables = {name: table(spark, name, []) for name in ("units", "persons", "charges", "damages")}
    assert_same_rows(build(tables), expected)


def test_repeated_persons_double_pair_counts_only(spark, sf001):
    persons, units, charges, damages = (sf001[n] for n in ("persons", "units", "charges", "damages"))
    doubled = persons.unionByName(persons)
    single = {r.VEH_MAKE_ID: r.TOT_DTH for r in A.no_airbag_death_makes(persons, units, k=1000).collect()}
    double = {r.VEH_MAKE_ID: r.TOT_DTH for r in A.no_airbag_death_makes(doubled, units, k=1000).collect()}
    assert double == {m: 2 * v for m, v in single.items()}
    for build in (
        lambda p: A.top_non_female_state(p),
        lambda p: A.top_ethnicity_by_make(p, units),
        lambda p: A.speeding_makes(units, p, charges),
        lambda p: A.alcohol_zip_codes(p),
    ):
        assert sorted(map(tuple, build(doubled).collect()), key=repr) == sorted(map(tuple, build(persons).collect()), key=repr)
    assert A.no_damage_record_crashes(units, damages).collect() == A.no_damage_record_crashes(units.repartition(3), damages).collect()


def test_small_join_keeps_matching_rows(spark):
    from crashlens.operators.joins import join_small

    big = spark.range(100).withColumnRenamed("id", "CRASH_ID")
    small = spark.createDataFrame([(1, "a"), (2, "b")], "CRASH_ID long, tag string")
    assert sorted(map(tuple, join_small(big, small).collect())) == [(1, "a"), (2, "b")]


def test_counts_and_codes_are_parsed_strictly(spark):
    from crashlens.functions.numbers import cast_count, is_integer_text
    from crashlens.plans.analyses import casualty_rank_makes

    texts = spark.createDataFrame([("12\n",), ("2147483648",), (" 7",)], "t string")
    assert [r[0] for r in texts.select(is_integer_text("t")).collect()] == [False, True, True]
    assert [r[0] for r in texts.select(cast_count("t")).collect()] == [None, 2147483648, 7]
    units = spark.createDataFrame([("M", "2147483647", "1")], "VEH_MAKE_ID string, DEATH_CNT string, TOT_INJRY_CNT string")
    assert casualty_rank_makes(units, 1, 1).first()["TOT_PRSN"] == 2147483648


def test_semi_and_anti_joins_ignore_repeated_keys(spark):
    from crashlens.operators.joins import join_anti, join_semi

    left = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "CRASH_ID long, v string")
    right = spark.createDataFrame([(1,)] * 50 + [(3,)], "CRASH_ID long")
    assert sorted(r.v for r in join_semi(left, right).collect()) == ["x", "z"]
    assert [r.v for r in join_anti(left, right).collect()] == ["y"]


def test_hot_crash_key_matches_plain_join(spark):
    # Made-up extracts where one crash holds a third of all person and unit rows.
    hot_persons = [
        {"CRASH_ID": 1, "UNIT_NBR": i % 40, "PRSN_NBR": i, "PRSN_ETHNICITY_ID": ("WHITE", "BLACK", "HISPANIC")[i % 3],
         "PRSN_AIRBAG_ID": "NOT DEPLOYED", "PRSN_INJRY_SEV_ID": "KILLED" if i % 7 == 0 else "NOT INJURED"}
        for i in range(2000)
    ]
    other_persons = [
        {"CRASH_ID": c, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_ETHNICITY_ID": "WHITE" if c % 2 else None,
         "PRSN_AIRBAG_ID": "NOT DEPLOYED", "PRSN_INJRY_SEV_ID": "KILLED"}
        for c in range(2, 4002)
    ]
    hot_units = [{"CRASH_ID": 1, "UNIT_NBR": i, "VEH_MAKE_ID": ("FORD", "NA", None, "DODGE")[i % 4]} for i in range(40)]
    other_units = [{"CRASH_ID": c, "UNIT_NBR": 1, "VEH_MAKE_ID": f"M{c % 13}"} for c in range(2, 82)]
    persons = table(spark, "persons", hot_persons + other_persons).repartition(8)
    units = table(spark, "units", hot_units + other_units).repartition(8)

    pairs = persons.join(units, "CRASH_ID")
    killed = pairs.where(
        (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED") & (F.col("PRSN_INJRY_SEV_ID") == "KILLED") & (F.col("VEH_MAKE_ID") != "NA")
    )
    plain_dth = killed.groupBy("VEH_MAKE_ID").count().orderBy(F.desc("count"), F.asc("VEH_MAKE_ID")).limit(5)
    assert_same_rows(A.no_airbag_death_makes(persons, units), [tuple(r) for r in plain_dth.collect()])

    counts = [tuple(r) for r in pairs.groupBy("VEH_MAKE_ID", "PRSN_ETHNICITY_ID").count().collect()]
    best = {}
    for make, _, n in counts:
        best[make] = max(best.get(make, 0), n)
    expected = [(make, eth) for make, eth, n in counts if n == best[make]]
    assert_same_rows(A.top_ethnicity_by_make(persons, units), expected)
