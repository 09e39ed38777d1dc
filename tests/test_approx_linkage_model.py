"""Approximate answers against exact ones, VIN linkage against union-find, and the risk model."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.functions.codes import valid_vin
from crashlens.plans import analyses as A
from crashlens.plans import approximate as AP
from crashlens.plans import linkage, risk_model
from crashlens.sources.schemas import UNITS


def test_approx_distinct_counts_within_five_percent(sf001):
    units, persons = sf001["units"], sf001["persons"]
    exact = A.two_wheeler_crashes(units).first()[0]
    approx = AP.approx_two_wheeler_crashes(units).first()[0]
    assert abs(approx - exact) <= 0.05 * exact

    exact_states = {
        r.DRVR_LIC_STATE_ID: r.n
        for r in A.non_female_state_rows(persons).groupBy("DRVR_LIC_STATE_ID").agg(F.count_distinct("CRASH_ID").alias("n")).collect()
    }
    approx_states = {r.DRVR_LIC_STATE_ID: r.Crash_Count for r in AP.approx_state_crash_counts(persons).collect()}
    assert approx_states.keys() == exact_states.keys()
    assert all(abs(approx_states[s] - n) <= 0.05 * n for s, n in exact_states.items())

    exact_makes = {
        r.VEH_MAKE_ID: (r.c, r.u)
        for r in units.groupBy("VEH_MAKE_ID").agg(F.count_distinct("CRASH_ID").alias("c"), F.count("*").alias("u")).collect()
    }
    approx_makes = {r.VEH_MAKE_ID: (r.crashes, r.units) for r in AP.approx_make_crash_counts(units).collect()}
    assert approx_makes.keys() == exact_makes.keys()
    for make, (c, u) in exact_makes.items():
        assert approx_makes[make][1] == u
        assert abs(approx_makes[make][0] - c) <= 0.05 * c


def test_approx_empty_input(spark):
    empty = spark.createDataFrame([], UNITS)
    assert AP.approx_two_wheeler_crashes(empty).first()[0] == 0


def test_age_quartiles_within_rank_error(sf001):
    persons = sf001["persons"]
    ages = {}
    for r in persons.where(F.col("PRSN_AGE") >= 1).select("PRSN_GNDR_ID", "PRSN_AGE").collect():
        ages.setdefault(r.PRSN_GNDR_ID, []).append(r.PRSN_AGE)
    result = AP.approx_driver_age_quantiles(persons).collect()
    assert {r.PRSN_GNDR_ID for r in result} == set(ages)
    for r in result:
        values = ages[r.PRSN_GNDR_ID]
        n = len(values)
        assert r.n == n
        for f, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in values
            assert sum(a <= v for a in values) >= (f - 0.01) * n
            assert sum(a < v for a in values) <= (f + 0.01) * n


def test_top_makes_have_their_exact_counts(spark, sf001):
    units = sf001["units"]
    exact = {r.VEH_MAKE_ID: r.u for r in units.where(F.col("VEH_MAKE_ID").isNotNull()).groupBy("VEH_MAKE_ID").agg(F.count("*").alias("u")).collect()}
    result = {r.VEH_MAKE_ID: r.units for r in AP.approx_top_makes(units.repartition(16)).collect()}
    assert result == dict(sorted(exact.items(), key=lambda item: (-item[1], item[0]))[:20])


def test_groups_larger_than_the_sketch(spark):
    # Made-up units: HOT has more crashes than a sketch keeps and a third of all rows, the rest are singletons.
    hot = spark.range(50_000).selectExpr("id AS CRASH_ID", "'HOT' AS VEH_MAKE_ID")
    others = spark.range(100_000).selectExpr("id AS CRASH_ID", "concat('M', id % 5000) AS VEH_MAKE_ID")
    units = hot.unionByName(others)
    result = {r.VEH_MAKE_ID: (r.crashes, r.units) for r in AP.approx_make_crash_counts(units).collect()}
    assert len(result) == 5001
    assert abs(result.pop("HOT")[0] - 50_000) <= 0.05 * 50_000
    assert set(result.values()) == {(20, 20)}
    assert AP.approx_top_makes(units).first().units == 50_000


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for vin, crash in pairs:
        find(crash)
        if vin in first:
            a, b = find(first[vin]), find(crash)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[vin] = crash
    members = {}
    for crash in list(parent):
        members.setdefault(find(crash), []).append(crash)
    return sorted((c, min(m), len(m)) for m in members.values() if len(m) >= 2 for c in m)


def test_linked_groups_match_union_find(sf001):
    units = sf001["units"]
    pairs = [(r.v, r.CRASH_ID) for r in units.select(valid_vin("VIN").alias("v"), "CRASH_ID").where("v IS NOT NULL").collect()]
    got = sorted(tuple(r) for r in linkage.linked_vehicle_crash_groups(units).collect())
    assert got == _union_find_groups(pairs)


def test_linked_groups_chain_and_invalid_vins(spark):
    # Made-up VINs: a chain of crashes 1-2-3-4 through three VINs, a padded lower-case copy,
    # an all-zero placeholder, a VIN with a forbidden letter, and a truncated one.
    a, b, c = "1HGCM82633A004352", "2HGCM82633A004353", "3HGCM82633A004354"
    rows = [
        (1, 1, a), (2, 1, a), (2, 2, b), (3, 1, b), (3, 2, c), (4, 1, f"  {c.lower()} "),
        (5, 1, "00000000000000000"), (6, 1, "00000000000000000"),
        (7, 1, "1HGCM82633A00435I"), (8, 1, "1HGCM82633A00435I"),
        (9, 1, "1HGCM8263"), (10, 1, "1HGCM8263"), (1, 1, a),
    ]
    units = spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, VIN string")
    got = sorted(tuple(r) for r in linkage.linked_vehicle_crash_groups(units).collect())
    assert got == [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4)]


def test_connected_components_on_a_long_path(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(1, 200)], "src long, dst long")
    comps = {r.node: r.component for r in linkage.connected_components(edges).collect()}
    assert set(comps) == set(range(1, 201)) and set(comps.values()) == {1}


def test_risk_model_scores_every_person_and_beats_chance(sf001):
    persons, units = sf001["persons"], sf001["units"]
    features = risk_model.person_features(persons, units)
    model = risk_model.train_fatality_model(features)
    assert model.holdout_auc > 0.65
    scored = risk_model.score_persons(model, features)
    distinct_persons = persons.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct().count()
    assert scored.count() == distinct_persons
    assert scored.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct().count() == distinct_persons
    bounds = scored.agg(F.min("kill_probability"), F.max("kill_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_risk_scores_after_observed_metrics(spark, sf001):
    from pyspark.sql import Observation

    observation = Observation()
    sf001["damages"].observe(observation, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert observation.get["n"] > 0
    scored = risk_model.fatality_risk_model(sf001["persons"], sf001["units"])
    assert scored.where(F.col("kill_probability").isNull()).count() == 0


def test_linkage_and_approximations_on_odd_rows(odd):
    units, persons = odd["units"], odd["persons"]
    pairs = [(r.v, r.CRASH_ID) for r in units.select(valid_vin("VIN").alias("v"), "CRASH_ID").where("v IS NOT NULL").collect()]
    assert sorted(tuple(r) for r in linkage.linked_vehicle_crash_groups(units).collect()) == _union_find_groups(pairs)

    exact = A.two_wheeler_crashes(units).first()[0]
    assert abs(AP.approx_two_wheeler_crashes(units).first()[0] - exact) <= 0.05 * exact

    exact_makes = {r[0]: (r[1], r[2]) for r in units.groupBy("VEH_MAKE_ID").agg(F.count_distinct("CRASH_ID"), F.count("*")).collect()}
    approx_makes = {r.VEH_MAKE_ID: (r.crashes, r.units) for r in AP.approx_make_crash_counts(units).collect()}
    assert approx_makes.keys() == exact_makes.keys()
    assert all(approx_makes[m][1] == u and abs(approx_makes[m][0] - c) <= 0.05 * c for m, (c, u) in exact_makes.items())

    n = units.count()
    tops = {r.VEH_MAKE_ID: r.units for r in AP.approx_top_makes(units).collect()}
    assert all(m in tops for m, (_, u) in exact_makes.items() if m is not None and u > 0.05 * n)
    assert all(0 <= exact_makes[m][1] - est <= 0.005 * n for m, est in tops.items())
