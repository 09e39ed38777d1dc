"""Column functions and ranks against plain-Python statements of the same rules, on generated input."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.functions.codes import age_band, valid_vin, zip5, zip_class
from crashlens.functions.numbers import cast_int
from crashlens.functions.text import normalize_free_text

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Text built from the characters that matter to the rules, plus a few others.
codes = st.text(alphabet="0123456789+- -AIOQZaz\t", max_size=20)
vins = st.one_of(
    codes,
    st.text(alphabet="0123456789ABCDEFGHJKLMNPRSTUVWXYZIOQ ", min_size=15, max_size=19),
    st.just("00000000000000000"),
)


def expected_int(text):
    if text is None:
        return None
    trimmed = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", trimmed):
        return None
    value = int(trimmed)
    return value if -(2**31) <= value < 2**31 else None


def expected_zip_class(text):
    if text is None:
        return "null"
    if re.fullmatch(r"[0-9]{5}", text):
        return "zip5"
    if re.fullmatch(r"[0-9]{5}-[0-9]{4}", text):
        return "zip9"
    if re.fullmatch(r"[0-9]{5}(-[0-9]{4})?", text.strip(" ")):
        return "padded"
    return "other"


def expected_zip5(text):
    if text is None:
        return None
    trimmed = text.strip(" ")
    return trimmed[:5] if re.fullmatch(r"[0-9]{5}(-[0-9]{4})?", trimmed) else None


def expected_vin(text):
    if text is None:
        return None
    vin = text.strip(" ").upper()
    if re.fullmatch(r"[0-9A-HJ-NPR-Z]{17}", vin) and vin != "0" * 17:
        return vin
    return None


def evaluate(spark, values, expression):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expression(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(st.one_of(st.none(), codes), min_size=1, max_size=30))
def test_cast_int(spark, values):
    assert evaluate(spark, values, cast_int) == [expected_int(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), codes), min_size=1, max_size=30))
def test_zip_rules(spark, values):
    assert evaluate(spark, values, zip_class) == [expected_zip_class(v) for v in values]
    assert evaluate(spark, values, zip5) == [expected_zip5(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), vins), min_size=1, max_size=30))
def test_valid_vin(spark, values):
    assert evaluate(spark, values, valid_vin) == [expected_vin(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=120)), min_size=1, max_size=30))
def test_age_band(spark, ages):
    def expected(age):
        if age is None or age < 1:
            return "unknown"
        for label, low, high in (("1-15", 1, 15), ("16-24", 16, 24), ("25-44", 25, 44), ("45-64", 45, 64)):
            if low <= age <= high:
                return label
        return "65+"

    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "i int, a int")
    got = [r[0] for r in df.orderBy("i").select(age_band(F.col("a"))).collect()]
    assert got == [expected(a) for a in ages]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab \t\nÉé-", max_size=12)), min_size=1, max_size=30))
def test_normalize_free_text(spark, values):
    def expected(text):
        if text is None:
            return None
        collapsed = re.sub(r"[ \t\n\x0b\f\r]+", " ", text.strip(" \t\n\x0b\f\r"))
        return collapsed.upper() if collapsed else None

    assert evaluate(spark, values, normalize_free_text) == [expected(v) for v in values]


def python_rank(values):
    known = [v for v in values if v is not None]
    return [
        1 + sum(1 for w in known if w > v) if v is not None else 1 + len(known)
        for v in values
    ]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=6)), min_size=1, max_size=40))
def test_rank_over_all_rows_and_rank_band(spark, measures):
    from crashlens.operators.ranking import rank_band, rank_desc

    df = spark.createDataFrame([(i, m) for i, m in enumerate(measures)], "i int, m long")
    ranks = python_rank(measures)
    got = {r.i: r.rank for r in rank_desc(df, "m", "rank").collect()}
    assert got == dict(enumerate(ranks))
    band = {r.i for r in rank_band(df, "m", 2, 4, "r").collect()}
    assert band == {i for i, r in enumerate(ranks) if 2 <= r <= 4}


@SETTINGS
@given(
    st.dictionaries(
        st.one_of(st.none(), st.text(alphabet="abcAB ", min_size=1, max_size=3)),
        st.integers(min_value=1, max_value=5),
        min_size=1,
        max_size=12,
    )
)
def test_top_k_ties_by_key_and_frequent_values_keep_ties(spark, counts):
    from crashlens.operators.ranking import frequent_values, top_k

    groups = spark.createDataFrame(list(counts.items()), "k string, n long")
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    assert [tuple(r) for r in top_k(groups, "n", 3, "k").collect()] == order[:3]

    rows = spark.createDataFrame([(k,) for k, n in counts.items() for _ in range(n)], "k string")
    known = {k: n for k, n in counts.items() if k is not None and k != "a"}
    kept = {r.k: r.rows for r in frequent_values(rows, "k", ("a",), 2).collect()}
    assert kept == {k: n for k, n in known.items() if 1 + sum(1 for m in known.values() if m > n) <= 2}
