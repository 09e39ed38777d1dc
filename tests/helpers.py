"""Comparison helpers: Spark results against DuckDB SQL or expected rows, order ignored."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

from crashlens.sources.schemas import EXTRACT_NAMES


def data_dir(scale: str) -> str:
    """A scale's folder below TEST_DATA_DIR, which holds sf0.001, sf0.01 and sf0.1."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in EXTRACT_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(df: DataFrame, expected: list[tuple]) -> None:
    got = rows_of(df)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    missing = [r for r in want if r not in got][:5]
    extra = [r for r in got if r not in want][:5]
    assert got == want, f"missing={missing} extra={extra} ({len(got)} rows vs {len(want)})"
