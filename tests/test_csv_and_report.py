"""CSV loading by header name, CSV result folders and the batch report."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fresh(scratch_dir: str, name: str) -> str:
    return os.path.join(scratch_dir, f"{name}-{uuid.uuid4().hex}")


def write_text(path: str, text: str) -> str:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_report_values_may_hold_line_breaks(spark, scratch_dir):
    # A made-up ZIP text with a line break and a quote.
    from crashlens.jobs import run_alcohol_zip_codes
    from crashlens.sources.schemas import EXTRACT_SCHEMAS

    schema = EXTRACT_SCHEMAS["persons"]
    row = dict.fromkeys(schema.fieldNames()) | {"CRASH_ID": 1, "PRSN_ALC_RSLT_ID": "Positive", "DRVR_ZIP": 'a"\nb'}
    folder = f"{scratch_dir}/line-breaks"
    spark.createDataFrame([tuple(row.values())], schema).write.parquet(f"{folder}/persons.parquet")
    assert [tuple(found) for found in run_alcohol_zip_codes(spark, folder).collect()] == [('a"\nb',)]


def test_rows_without_crash_id_are_no_crash(spark, sf001):
    from crashlens.plans.analyses import hit_and_run_crashes

    units, charges = sf001["units"], sf001["charges"]
    lost = units.where("VEH_HNR_FL = 'Y'").limit(1).withColumn("CRASH_ID", F.lit(None).cast("long"))
    assert hit_and_run_crashes(units.unionByName(lost), charges).first() == hit_and_run_crashes(units, charges).first()
