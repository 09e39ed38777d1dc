"""Columns packed into one compressed binary value, so that a block of rows travels as one row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq


def pack(**columns: pa.Array) -> bytes:
    """Columns of equal length as a small Parquet file in memory.

    Strings share prefixes with their neighbours and numbers are split by byte
    position, so sorted words and small codes take little room.
    """
    table = pa.table(columns)
    encodings = {}
    for name, column in columns.items():
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            encodings[name] = "DELTA_BYTE_ARRAY"
        elif pa.types.is_integer(column.type) and column.type.bit_width >= 32:
            encodings[name] = "BYTE_STREAM_SPLIT"
    sink = pa.BufferOutputStream()
    pq.write_table(
        table, sink, compression="zstd", use_dictionary=False, column_encoding=encodings or None, write_statistics=False
    )
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> dict[str, pa.Array]:
    table = pq.read_table(pa.BufferReader(packed))
    return {name: table[name].combine_chunks() for name in table.column_names}


def single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time: packed blocks are large."""
    return (row for batch in batches for place in range(batch.num_rows) for row in batch.slice(place, 1).to_pylist())
