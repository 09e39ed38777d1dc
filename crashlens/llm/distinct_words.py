"""A value for every word of every text, worked out once per distinct word.

Texts are long, vocabularies are not: a word recurs many times in a task's
texts and in most tasks.  Three steps use that.

1. Split: each block of texts becomes its distinct words plus, per text, the
   places of its words in that list.
2. Look up: the words meet by hash, so that all copies of a word reach one
   task, which works out its value once and answers every block that asked.
3. Join back: each block puts the values in the places of its words.

What crosses the network is the distinct words of each block and small coded
places, packed and compressed, rather than a row for each word of each text.
Block size is bounded, so memory does not grow with the input.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.packing import pack, single_rows, unpack

#: UTF-8 bytes of text that one block holds, unless a single text is longer.
BLOCK_BYTES = 24 << 20

#: Bytes of text for each bucket of words, so that the words of one fit in memory however large the corpus.
BUCKET_BYTES = 64 << 20

#: Words whose values are joined back at a time, unless a single text has more.
FINISHED_WORDS = 500_000

_EXCHANGED = "block long, bucket int, words binary, texts binary"


def bounded_slices(batches: Iterable[pa.RecordBatch], column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches where the strings in ``column`` reach ``most`` bytes."""
    for batch in batches:
        size = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        start, room = 0, most
        for row, n in enumerate(size.tolist()):
            if n > room and row > start:
                yield batch.slice(start, row - start)
                start, room = row, most
            room -= n
        if start < batch.num_rows:
            yield batch.slice(start)


def _code_order(words: pa.Array, counts: np.ndarray, frequent: int = 1 << 15) -> np.ndarray:
    """Frequent words first, then the rest by alphabet: small codes and similar neighbours compress well."""
    by_count = np.argsort(-counts, kind="stable")
    rest = np.sort(by_count[frequent:])
    by_alphabet = pa.compute.sort_indices(words.take(pa.array(rest))).to_numpy()
    return np.concatenate([by_count[:frequent], rest[by_alphabet]])


def with_word_values(
    docs: DataFrame,
    split: Callable[[str], list[str]],
    values: Callable[[list[str]], list],
    value_type: pa.DataType,
    finish: Callable[[np.ndarray, np.ndarray, pa.Array], dict[str, pa.Array]],
    returns: str,
) -> DataFrame:
    """Apply ``values`` to the distinct words of ``docs`` and ``finish`` to each block of texts.

    ``docs`` has ``doc_id`` and ``text``; a NULL text counts as empty.  ``split``
    cuts a text into words.  ``values`` gives one value of ``value_type`` per word.
    ``finish(offsets, places, values)`` gets, for a run of texts, where each
    starts and the last ends, the place of every word in ``values``, and the
    values; it returns one Arrow array per column of ``returns``, which follow
    ``doc_id`` in the result.  One row per row of ``docs``, repeats included.
    """
    session = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(session.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(bounded_slices(batches, "text")):
            numbered: defaultdict[str, int] = defaultdict()
            numbered.default_factory = numbered.__len__
            places, ends = array("I"), array("I")
            for text in batch["text"]:
                places.extend(map(numbered.__getitem__, split(text.as_py() or "")))
                ends.append(len(places))
            distinct = pa.array(numbered, pa.large_string())
            numbered.clear()
            order = _code_order(distinct, np.bincount(places, minlength=len(distinct)))
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order), dtype=np.uint32)
            distinct, places = distinct.take(pa.array(order)), rank[np.frombuffer(places, np.uint32)]
            bucket = (pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False) % buckets).astype(np.uint32)
            by_bucket = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
            rows = []
            for k in np.flatnonzero(np.diff(cuts)):
                own = distinct.take(pa.array(by_bucket[cuts[k] : cuts[k + 1]]))
                rows.append((first + number, int(k), pack(word=own), None))
            texts = pack(doc_id=batch["doc_id"], end=pa.array(np.frombuffer(ends, np.uint32)))
            coded = pack(place=pa.array(places)), pack(bucket=pa.array(bucket))
            block = pack(part=pa.array([texts, *coded]))
            rows.append((first + number, ((first >> 32) + 31 * number) % buckets, None, block))  # tasks begin at different buckets
            yield _rows(rows)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, known = -1, {}
        for row in single_rows(batches):
            if row["words"] is not None:
                if row["bucket"] != bucket:
                    bucket, known = row["bucket"], {}
                words = unpack(row["words"])["word"].to_pylist()
                new = [word for word in words if word not in known]
                known.update(zip(new, values(new)))
                row["words"] = pack(value=pa.array([known[word] for word in words], value_type))
            yield _rows([tuple(row.values())])

    def join_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers: dict[int, pa.Array] = {}
        for row in single_rows(batches):
            if row["words"] is not None:
                answers[row["bucket"]] = unpack(row["words"])["value"]
                continue
            texts, places, buckets = (unpack(part) for part in unpack(row["texts"])["part"].to_pylist())
            by_bucket = np.argsort(buckets["bucket"].to_numpy(), kind="stable")
            position = np.empty(len(by_bucket), np.uint32)
            position[by_bucket] = np.arange(len(by_bucket), dtype=np.uint32)
            places = position[places["place"].to_numpy()]
            answered = pa.concat_arrays([answers[k] for k in sorted(answers)]) if answers else pa.array([], value_type)
            answers = {}
            ends = np.concatenate([[0], texts["end"].to_numpy()]).astype(np.int64)
            start = 0
            while start < len(ends) - 1:
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + FINISHED_WORDS)) - 1)
                own = finish(ends[start : stop + 1] - ends[start], places[ends[start] : ends[stop]], answered)
                yield pa.record_batch([texts["doc_id"][start:stop], *own.values()], names=["doc_id", *own])
                start = stop

    return (
        docs.select("doc_id", "text")
        .mapInArrow(to_blocks, _EXCHANGED)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(look_up, _EXCHANGED)
        .repartition("block")
        .sortWithinPartitions("block", F.col("texts").isNotNull())
        .mapInArrow(join_back, f"doc_id {id_type}, {returns}")
    )


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (("block", pa.int64()), ("bucket", pa.int32()), ("words", pa.binary()), ("texts", pa.binary()))
    return pa.record_batch([pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), types)], names=[n for n, _ in types])
