"""Curated crash table merges and the streaming jobs, including restarts."""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce

import pyarrow.parquet as pq
import pytest
from helpers import data_dir, duckdb_rows, rows_of
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans import curation
from crashlens.plans.curation import add_crash_extract, merge_crash_extract, read_latest_crashes
from crashlens.plans.timeline import LATEST_CRASHES_SQL, latest_versions
from crashlens.sources.versions import VersionConflict, publish_version, read_version, unused_folders

CUTOFF = 1704067200  # 2024-01-01 00:00 UTC


def fresh(scratch_dir: str, name: str) -> str:
    return os.path.join(scratch_dir, f"{name}-{uuid.uuid4().hex}")


def test_merge_equals_latest_over_everything_and_is_idempotent(spark, scratch_dir, sf001):
    crashes = sf001["crashes"]
    path = fresh(scratch_dir, "curated")
    merge_crash_extract(path, crashes.where(F.unix_seconds("LAST_UPDT_TS") < CUTOFF))
    extract = crashes.where(F.unix_seconds("LAST_UPDT_TS") >= CUTOFF)
    merge_crash_extract(path, extract)
    expected = duckdb_rows(data_dir("sf0.01"), LATEST_CRASHES_SQL)
    assert rows_of(read_latest_crashes(spark, path)) == expected
    merge_crash_extract(path, extract)
    assert rows_of(read_latest_crashes(spark, path)) == expected


def test_older_version_never_overwrites(spark, scratch_dir, sf001):
    crashes = sf001["crashes"]
    path = fresh(scratch_dir, "curated_newest")
    merge_crash_extract(path, crashes)
    older = crashes.withColumn("LAST_UPDT_TS", F.col("LAST_UPDT_TS") - F.expr("INTERVAL 400 DAYS")).withColumn(
        "CRASH_SEV_ID", F.lit("STALE")
    )
    merge_crash_extract(path, older)
    table = read_latest_crashes(spark, path)
    assert table.where(F.col("CRASH_SEV_ID") == "STALE").count() == 0
    assert rows_of(table) == rows_of(latest_versions(crashes))


def stored_rows(spark, path: str) -> int:
    """Rows in the files that the current version refers to, read without any merging."""
    _, manifest = read_version(spark, path)
    return sum(
        pq.read_table(os.path.join(path, folder, f"_bucket={bucket}"), columns=["CRASH_ID"]).num_rows
        for bucket, folder in manifest["folders"].items()
    )


def test_one_stored_row_per_crash_and_repeats_change_nothing(spark, scratch_dir, sf001):
    crashes = sf001["crashes"]
    path, expected = fresh(scratch_dir, "curated_keyed"), rows_of(latest_versions(crashes))
    assert read_latest_crashes(spark, path).count() == 0
    assert merge_crash_extract(path, crashes.limit(0)) and stored_rows(spark, path) == 0
    assert merge_crash_extract(path, crashes.where("CRASH_ID % 3 = 0"), bucket_rows=100)
    assert merge_crash_extract(path, crashes, bucket_rows=100)  # grows past the first number of buckets
    version = read_version(spark, path)
    assert version[1]["buckets"] > 1 and version[1]["rows"] == stored_rows(spark, path) == len(expected)
    assert not merge_crash_extract(path, crashes, bucket_rows=100) and not merge_crash_extract(path, crashes.limit(100))
    assert read_version(spark, path) == version and rows_of(read_latest_crashes(spark, path)) == expected


def test_small_merge_rewrites_only_its_buckets(spark, scratch_dir, sf001):
    crashes = latest_versions(sf001["crashes"])
    path = fresh(scratch_dir, "curated_buckets")
    merge_crash_extract(path, crashes, bucket_rows=200)
    before = read_version(spark, path)[1]["folders"]
    amended = crashes.limit(1).withColumn("LAST_UPDT_TS", F.col("LAST_UPDT_TS") + F.expr("INTERVAL 1 DAY"))
    assert merge_crash_extract(path, amended, bucket_rows=200)
    after = read_version(spark, path)[1]["folders"]
    assert len(before) > 4 and sum(before[bucket] != after[bucket] for bucket in before) == 1
    assert stored_rows(spark, path) == crashes.count()


def test_added_batches_seldom_rewrite_the_table(spark, scratch_dir, sf001):
    crashes, path, seen, rewrites = sf001["crashes"], fresh(scratch_dir, "curated_added"), [], set()
    for batch_id in range(9):
        batch = crashes.where(F.pmod(F.xxhash64("CRASH_ID", "LAST_UPDT_TS"), F.lit(9)) == batch_id)
        add_crash_extract(path, batch, "reports", batch_id)
        seen.append(batch)
        rewrites |= set(read_version(spark, path)[1]["folders"].values())
        if batch_id in (0, 4, 8):
            assert rows_of(read_latest_crashes(spark, path)) == rows_of(latest_versions(reduce(DataFrame.unionByName, seen)))
    assert len(rewrites) <= 4
    version = read_version(spark, path)
    add_crash_extract(path, batch, "reports", 8)  # the same batch again, as after a failure
    assert version[1]["waiting"] and read_version(spark, path) == version
    assert not set(unused_folders(spark, path)) & {f"{path}/{folder}" for folder in version[1]["waiting"]}
    assert not merge_crash_extract(path, crashes)  # nothing new, but what waited is stored now
    assert stored_rows(spark, path) == read_version(spark, path)[1]["rows"] == latest_versions(crashes).count()


def test_crashes_without_id_or_version_time(spark, scratch_dir, sf001):
    lost = sf001["crashes"].limit(1).withColumn("CRASH_ID", F.lit(None).cast("long"))
    undated = lost.withColumn("LAST_UPDT_TS", F.lit(None).cast("timestamp"))
    path = fresh(scratch_dir, "curated_nulls")
    assert merge_crash_extract(path, undated) and merge_crash_extract(path, lost)
    assert not merge_crash_extract(path, undated) and rows_of(read_latest_crashes(spark, path)) == rows_of(lost)


@pytest.mark.parametrize("step", ["write", "publish"])
def test_interrupted_merge_leaves_the_old_version(spark, scratch_dir, sf001, monkeypatch, step):
    crashes = sf001["crashes"]
    path = fresh(scratch_dir, "curated_failed")
    merge_crash_extract(path, crashes.where("CRASH_ID % 2 = 0"))
    before = rows_of(read_latest_crashes(spark, path))

    def fail(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        if step == "write":
            broken = F.udf(fail, "string")("CITY_NAME")
            with pytest.raises(Exception):
                merge_crash_extract(path, crashes.withColumn("CITY_NAME", broken))
        else:
            patch.setattr(curation, "publish_version", fail)
            with pytest.raises(RuntimeError):
                merge_crash_extract(path, crashes)
            assert len(unused_folders(spark, path)) == 1
    assert rows_of(read_latest_crashes(spark, path)) == before
    merge_crash_extract(path, crashes)
    assert rows_of(read_latest_crashes(spark, path)) == rows_of(latest_versions(crashes))


def test_only_one_of_two_jobs_publishes_a_version(spark, scratch_dir):
    path = fresh(scratch_dir, "conflict")
    publish_version(spark, path, 1, {"folders": {}, "from": "first"})
    with pytest.raises(VersionConflict):
        publish_version(spark, path, 1, {"folders": {}, "from": "second"})
    assert read_version(spark, path) == (1, {"folders": {}, "from": "first"})


def _stage(spark, df, path, slices):
    tagged = df.withColumn("_s", F.pmod(F.xxhash64(*df.columns[:2]), F.lit(slices)))
    for i in range(slices):
        tagged.where(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(path)


def test_rerunning_the_curated_table_job_leaves_it_unchanged(spark, scratch_dir):
    from crashlens.jobs import run_crash_latest_version

    path = fresh(scratch_dir, "latest_table")
    first = rows_of(run_crash_latest_version(spark, data_dir("sf0.01"), table_path=path))
    second = rows_of(run_crash_latest_version(spark, data_dir("sf0.01"), table_path=path))
    assert first == second == duckdb_rows(data_dir("sf0.01"), LATEST_CRASHES_SQL)


def test_results_ignore_partitioning_and_row_order(spark, sf001):
    shuffled = {name: df.repartition(7).orderBy(F.rand(seed=3)) for name, df in sf001.items()}
    from crashlens.plans import profiles as P
    from crashlens.plans import timeline as TL

    for build in (
        lambda t: A.top_ethnicity_by_make(t["persons"], t["units"]),
        lambda t: A.casualty_rank_makes(t["units"]),
        lambda t: A.speeding_makes(t["units"], t["persons"], t["charges"]),
        lambda t: P.make_casualty_totals(t["units"]),
        lambda t: TL.crash_latest_version(t["crashes"]),
    ):
        assert rows_of(build(shuffled)) == rows_of(build(sf001))
