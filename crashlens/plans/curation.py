"""The curated crash table: one row per crash, its newest version, kept current by merges.

Rows are stored in buckets by a hash of CRASH_ID.  A merge compares the extract
with the ids and version times stored, rewrites only the buckets in which
something changes, and then switches readers to the new version at once (see
:mod:`crashlens.sources.versions`).  An extract that brings nothing new leaves
the table as it is.

Many small extracts, such as the batches of a stream, are added instead: their
rows wait beside the buckets and readers take the newest version of both.  Once
as many rows wait as are stored, the table is rewritten with them.  It has then
doubled or been amended as often as it has rows, so over time all rewriting
stays in proportion to the rows that came in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.timeline import latest_versions
from crashlens.sources.schemas import CRASHES
from crashlens.sources.versions import data_folder, publish_version, read_version
from crashlens.storage import fresh_shared_path, remove_own_path

#: Crashes per bucket, about; the number of buckets doubles as the table grows.
BUCKET_ROWS = 1_000_000
#: Added extracts that may wait; readers open the files of each.
MOST_WAITING = 1_000


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back; an empty table keeps its columns."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("CRASH_ID"), F.lit(buckets)).cast("int")


def _read_buckets(spark: SparkSession, path: str, folders: dict[str, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], CRASHES)
    return spark.read.schema(CRASHES).parquet(*(f"{path}/{folder}/_bucket={bucket}" for bucket, folder in folders.items()))


def _more_buckets(buckets: int, rows: int, bucket_rows: int) -> int:
    """The number of buckets for ``rows`` crashes: as it is until they are twice as full as meant."""
    return 1 << (rows // bucket_rows).bit_length() if rows > 2 * buckets * bucket_rows else buckets


def add_crash_extract(path: str, extract: DataFrame, stream: str, batch_id: int) -> None:
    """Add batch ``batch_id`` of ``stream`` to the curated crash table at ``path``; creates the table if there is none.

    Readers see the result of :func:`merge_crash_extract`, but what is stored is
    only rewritten from time to time.  A batch that was added before is left out.
    """
    spark = extract.sparkSession
    number, manifest = read_version(spark, path)
    batches = manifest.get("batches", {})
    if batch_id > batches.get(stream, -1):
        target = data_folder()
        rows = write_table(extract.select(CRASHES.fieldNames()), f"{path}/{target}").count()
        added = {"waiting": manifest.get("waiting", {}) | {target: rows}, "batches": batches | {stream: batch_id}}
        manifest = {"buckets": 1, "rows": 0, "folders": {}} | manifest | added
        publish_version(spark, path, number + 1, manifest)
    waiting = manifest.get("waiting", {})
    if sum(waiting.values()) > manifest["rows"] or len(waiting) > MOST_WAITING:
        store_waiting_rows(spark, path)


def store_waiting_rows(spark: SparkSession, path: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Rewrite the curated crash table at ``path`` with the rows that wait beside it, if there are any."""
    number, manifest = read_version(spark, path)
    if not manifest.get("waiting"):
        return
    buckets = _more_buckets(manifest["buckets"], manifest["rows"] + sum(manifest["waiting"].values()), bucket_rows)
    target = data_folder()
    table = read_latest_crashes(spark, path).withColumn("_bucket", _bucket(buckets))
    table.repartition("_bucket").write.partitionBy("_bucket").parquet(f"{path}/{target}")
    written = spark.read.schema("CRASH_ID long, _bucket int").parquet(f"{path}/{target}").groupBy("_bucket").count().collect()
    stored = {"buckets": buckets, "rows": sum(row["count"] for row in written), "folders": {str(row["_bucket"]): target for row in written}}
    publish_version(spark, path, number + 1, manifest | stored | {"waiting": {}})


def merge_crash_extract(path: str, extract: DataFrame, bucket_rows: int = BUCKET_ROWS) -> bool:
    """Bring the curated crash table at ``path`` up to date with ``extract``; creates the table if there is none.

    An incoming row replaces the stored one only if its ``LAST_UPDT_TS`` is
    greater; new crashes are inserted; nothing is deleted.  Returns whether
    anything changed.  If the merge fails, the table stays as it was.
    """
    spark = extract.sparkSession
    store_waiting_rows(spark, path, bucket_rows)
    number, manifest = read_version(spark, path)
    folders, buckets, rows = manifest.get("folders", {}), manifest.get("buckets", 1), manifest.get("rows", 0)

    stored = _read_buckets(spark, path, folders)
    known = stored.select(F.struct("CRASH_ID", "LAST_UPDT_TS").alias("_stored"))
    incoming = latest_versions(extract.select(CRASHES.fieldNames()))
    newer = (F.col("LAST_UPDT_TS") > F.col("_stored.LAST_UPDT_TS")) | (F.col("_stored.LAST_UPDT_TS").isNull() & F.col("LAST_UPDT_TS").isNotNull())
    is_new = F.col("_stored").isNull()
    compared = incoming.join(known, F.col("CRASH_ID").eqNullSafe(F.col("_stored.CRASH_ID")), "left").where(is_new | newer)
    working = fresh_shared_path(spark, "merge")
    try:
        changes = write_table(compared.withColumn("_new", is_new).drop("_stored"), working)
        changed = changes.groupBy(_bucket(buckets).alias("bucket")).agg(F.count_if("_new").alias("inserted")).collect()
        if not changed and number:
            return False
        rows += sum(row["inserted"] for row in changed)
        touched = {str(row["bucket"]) for row in changed}
        if buckets != (more := _more_buckets(buckets, rows, bucket_rows)):
            buckets, touched = more, set(folders)
        kept = _read_buckets(spark, path, {bucket: folder for bucket, folder in folders.items() if bucket in touched})
        changed_id = changes.select(F.struct("CRASH_ID").alias("_changed"))
        kept = kept.join(changed_id, F.col("CRASH_ID").eqNullSafe(F.col("_changed.CRASH_ID")), "left_anti")
        target = data_folder()
        merged = kept.unionByName(changes.drop("_new")).withColumn("_bucket", _bucket(buckets))
        merged.repartition("_bucket").write.partitionBy("_bucket").parquet(f"{path}/{target}")
        written = merged.select("_bucket").distinct().collect()
        folders = {bucket: folder for bucket, folder in folders.items() if bucket not in touched}
        folders |= {str(row["_bucket"]): target for row in written}
        publish_version(spark, path, number + 1, manifest | {"buckets": buckets, "rows": rows, "folders": folders})
        return True
    finally:
        remove_own_path(spark, working)


def read_latest_crashes(spark: SparkSession, path: str) -> DataFrame:
    """The curated table at ``path`` as it stands: one row per crash; no rows before the first merge."""
    _, manifest = read_version(spark, path)
    stored = _read_buckets(spark, path, manifest.get("folders", {}))
    if not manifest.get("waiting"):
        return stored
    waiting = spark.read.schema(CRASHES).parquet(*(f"{path}/{folder}" for folder in manifest["waiting"]))
    return latest_versions(stored.unionByName(waiting) if manifest["folders"] else waiting)
