"""The batch report: ten analyses from four CSV extracts into ten CSV folders.

The extracts are read once from CSV with declared types (bound by header name)
and staged as Parquet in the shared folder, so the ten analyses scan columnar
data with column pruning instead of re-parsing CSV for every analysis, and a
lost executor re-reads staged files rather than re-parsing text.  Each result
is written with a header to ``<out_dir>/<n>``, replacing earlier contents; an
empty result still gets its header line.  Row counts for the manifest are
taken with an observed metric during the write itself, so no result is
computed twice.  The staging folder is removed when the report is done.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.plans import analyses as A
from crashlens.sources.csv import load_extract_csv, write_csv
from crashlens.storage import fresh_shared_path, remove_own_path

REPORT_INPUTS = ("persons", "units", "charges", "damages")

Tables = Mapping[str, DataFrame]

# (folder, analysis name, function of the four extracts), in report order.
REPORT_ANALYSES: tuple[tuple[str, str, Callable[[Tables], DataFrame]], ...] = (
    ("1", "male_fatal_crashes", lambda t: A.male_fatal_crashes(t["persons"])),
    ("2", "two_wheeler_crashes", lambda t: A.two_wheeler_crashes(t["units"])),
    ("3", "no_airbag_death_makes", lambda t: A.no_airbag_death_makes(t["persons"], t["units"])),
    ("4", "hit_and_run_crashes", lambda t: A.hit_and_run_crashes(t["units"], t["charges"])),
    ("5", "top_non_female_state", lambda t: A.top_non_female_state(t["persons"])),
    ("6", "casualty_rank_makes", lambda t: A.casualty_rank_makes(t["units"])),
    ("7", "top_ethnicity_by_make", lambda t: A.top_ethnicity_by_make(t["persons"], t["units"])),
    ("8", "alcohol_zip_codes", lambda t: A.alcohol_zip_codes(t["persons"])),
    ("9", "no_damage_record_crashes", lambda t: A.no_damage_record_crashes(t["units"], t["damages"])),
    ("10", "speeding_makes", lambda t: A.speeding_makes(t["units"], t["persons"], t["charges"])),
)

_ANALYSIS_SQL = (
    ("1", "male_fatal_crashes", A.MALE_FATAL_CRASHES_SQL),
    ("2", "two_wheeler_crashes", A.TWO_WHEELER_CRASHES_SQL),
    ("3", "no_airbag_death_makes", A.NO_AIRBAG_DEATH_MAKES_SQL),
    ("4", "hit_and_run_crashes", A.HIT_AND_RUN_CRASHES_SQL),
    ("5", "top_non_female_state", A.TOP_NON_FEMALE_STATE_SQL),
    ("6", "casualty_rank_makes", A.CASUALTY_RANK_MAKES_SQL),
    ("7", "top_ethnicity_by_make", A.TOP_ETHNICITY_BY_MAKE_SQL),
    ("8", "alcohol_zip_codes", A.ALCOHOL_ZIP_CODES_SQL),
    ("9", "no_damage_record_crashes", A.NO_DAMAGE_RECORD_CRASHES_SQL),
    ("10", "speeding_makes", A.SPEEDING_MAKES_SQL),
)

# The manifest stated in SQL: each analysis's row count.
REPORT_MANIFEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{folder}' AS report, '{name}' AS analysis, (SELECT COUNT(*) FROM ({sql})) AS row_count"
    for folder, name, sql in _ANALYSIS_SQL
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType(), False),
        T.StructField("analysis", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


def write_result(df: DataFrame, path: str) -> int:
    """Write one result as CSV with a header and return the number of data rows written."""
    observation = Observation()
    write_csv(df.observe(observation, F.count(F.lit(1)).alias("rows")), path)
    return int(observation.get["rows"])


def run_analyses(tables: Tables, out_dir: str, concurrent_jobs: int = 4) -> list[tuple[str, str, int]]:
    """Run the ten analyses over ``tables`` and write each to its numbered folder.

    The ten writes are independent Spark jobs; up to ``concurrent_jobs`` of them
    are submitted at once from driver threads, so small analyses fill the
    cluster together instead of leaving it idle one after another.  The
    manifest keeps report order.
    """

    def run(entry: tuple[str, str, Callable[[Tables], DataFrame]]) -> tuple[str, str, int]:
        folder, name, analysis = entry
        return folder, name, write_result(analysis(tables), f"{out_dir.rstrip('/')}/{folder}")

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        return list(pool.map(run, REPORT_ANALYSES))


def crash_batch_report(
    spark: SparkSession,
    table_paths: Mapping[str, str],
    out_dir: str,
    concurrent_jobs: int = 4,
    **csv_options: str,
) -> DataFrame:
    """Read the four CSV extracts, write the ten results and return the manifest.

    ``table_paths`` maps ``persons``, ``units``, ``charges`` and ``damages`` to
    CSV files or folders.  The manifest has one row per analysis: its folder
    name, analysis name and the number of data rows written.
    """
    staging = fresh_shared_path(spark, "report-staging")

    def stage(name: str) -> tuple[str, DataFrame]:
        location = f"{staging}/{name}"
        load_extract_csv(spark, table_paths[name], name, **csv_options).write.parquet(location)
        return name, spark.read.parquet(location)

    try:
        with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
            staged = dict(pool.map(stage, REPORT_INPUTS))
        written = run_analyses(staged, out_dir, concurrent_jobs)
    finally:
        remove_own_path(spark, staging)
    return spark.createDataFrame(written, MANIFEST_SCHEMA)
