"""Periodic runs of words against trying every start and period, on texts made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from crashlens.llm.periodic_runs import collapse_runs, find_runs, run_summary


def every_run(words, least_length, least_periods):
    """All maximal stretches with a period, each with its smallest, by trying all of them."""
    found, covered = [], {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least_length, least_periods * period) and (start, end + period) not in covered:
                covered[start, end + period] = period
                found.append((start, end - start + period, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_equal_brute_force(letters):
    rng = np.random.default_rng(letters)
    for _ in range(300):
        words = rng.integers(0, letters, rng.integers(1, 60))
        for _ in range(rng.integers(0, 3)):  # repeat some stretch a few times
            start, period, times = rng.integers(0, len(words)), rng.integers(1, 6), rng.integers(2, 8)
            words = np.concatenate([words[:start], np.tile(words[start : start + period], times), words[start:]])
        for least in ((6, 4), (2, 2), (10, 3)):
            assert find_runs(words, *least) == every_run(words.tolist(), *least)


def test_collapsed_texts_and_summary(spark):
    phrase = "a b c " * 5
    texts = [None, "", " \n", "one", "x " * 6, f"start {phrase}end", "no no no no no", "w " * 30_000, "é é é é é é é\x1f", f"start {phrase}end"]
    rows = [(n, text, "x", 7) for n, text in enumerate(texts)] + [(None, "y y y y y y y", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)
    collapsed = {row["doc_id"]: row for row in collapse_runs(docs).collect()}
    assert len(collapsed) == len(rows)
    assert [tuple(run) for run in collapsed[5]["runs"]] == [(1, 15, 3)] and collapsed[5]["text"] == "start a b c end"
    assert collapsed[4]["text"] == "x" and collapsed[6]["text"] == "no no no no no" and collapsed[7]["text"] == "w"
    assert collapsed[0]["text"] == collapsed[1]["text"] == "" and collapsed[8]["text"] == "é é\x1f" and collapsed[None]["text"] == "y"
    summary = {row["doc_id"]: row for row in run_summary(collapse_runs(docs)).collect()}
    row = summary[5]
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (1, 1, 15, 3, 5000)
    assert row["runs_sha256"] == hashlib.sha256(b"1,15,3\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"start a b c end").hexdigest()
    assert summary[0]["n_runs"] == 0 and summary[0]["start"] is None and summary[0]["runs_sha256"] == hashlib.sha256().hexdigest()


def test_longest_run_ties_go_to_the_first(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b x c c c c c c c c y d d d d d d d")], "doc_id long, text string")
    row = run_summary(collapse_runs(docs)).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"]) == (3, 0, 8, 2)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert run_summary(collapse_runs(docs)).count() == 0
