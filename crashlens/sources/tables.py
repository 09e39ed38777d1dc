"""Reading the crash extracts as Parquet tables.

Extracts are addressed by a folder and a table name: ``<folder>/<name>.parquet``
may be one file or a folder of part files.  The declared schema is passed to
the reader so that a scan over thousands of files never has to reconcile
footers, and so that Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.schemas import EXTRACT_SCHEMAS


def extract_path(data_dir: str, name: str) -> str:
    """Location of extract ``name`` under ``data_dir`` (local or URI)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One crash extract, read with its declared schema."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(extract_path(data_dir, name))


def read_extracts(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Several extracts at once, in the order named."""
    return [read_extract(spark, data_dir, name) for name in names]
