"""Questions that blocks of texts ask about each other.

A block holds some megabytes of whole texts in one row.  It asks about 64-bit
keys; all blocks' questions about a key meet in one task, packed by bucket, and
each block gets one small number back per question.  Only keys and answers
travel between the blocks' own texts, and a block asks about each key once, so
a key that is everywhere costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.corpus import stage
from crashlens.llm.distinct_words import bounded_slices
from crashlens.llm.packing import pack, single_rows, unpack

BLOCK_BYTES = 12 << 20
#: Blocks for each bucket of keys, so that the questions of one bucket fit in memory however many blocks ask.
BUCKET_BLOCKS = 4


def text_blocks(docs: DataFrame, name: str, most: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) staged as blocks: ``block`` and ``texts``, a packed table."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(bounded_slices(batches, "text", most)):
            texts = pack(doc_id=batch["doc_id"], text=batch["text"].fill_null(""))
            yield pa.record_batch([pa.array([first + number]), pa.array([texts], pa.binary())], names=["block", "texts"])

    return stage(docs.select("doc_id", "text").mapInArrow(to_blocks, "block long, texts binary"), name)


def ask_other_blocks(
    blocks: DataFrame,
    questions: Callable[[dict[str, pa.Array]], tuple[np.ndarray, np.ndarray, Any]],
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray],
    finish: Callable[[dict[str, pa.Array], Any, np.ndarray], Iterable[pa.RecordBatch]],
    returns: str,
    same_questions: Callable[[dict[str, pa.Array]], tuple[np.ndarray, np.ndarray, Any]] | None = None,
) -> DataFrame:
    """Let blocks ask, and finish each with its answers.

    ``questions(block)`` gives distinct keys (uint64) and a number (int64) with
    each, and what it worked out for them, which ``finish`` gets too.  ``answer(keys, numbers)`` gets everything asked about a share of all
    keys and returns a uint8 per entry.  ``finish(block, worked_out, answers)`` gets the
    answers in the order of the questions and returns batches of ``returns``;
    ``block["block"]`` is the block's number.  ``same_questions`` may find the
    keys of ``questions`` again, in the same order, at less expense.
    """
    partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, blocks.count() // BUCKET_BLOCKS)
    message = "block long, bucket int, asked binary, texts binary"

    def by_bucket(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket = (keys % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        return order, np.searchsorted(bucket[order], np.arange(buckets + 1))

    def rows(columns: list[tuple]) -> pa.RecordBatch:
        kinds = {"block": pa.int64(), "bucket": pa.int32(), "asked": pa.binary(), "texts": pa.binary()}
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*columns), kinds.values())], names=list(kinds))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            keys, numbers = questions(unpack(row["texts"]))[:2]
            order, cuts = by_bucket(keys)
            for k in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[k] : cuts[k + 1]]
                yield rows([(row["block"], int(k), pack(key=pa.array(keys[own]), number=pa.array(numbers[own])), None)])

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, waiting = -1, []
        for row in _with_end(single_rows(batches)):
            if waiting and (row is None or row["bucket"] != bucket):
                keys, numbers = (np.concatenate(column) for column in zip(*(asked for _, asked in waiting)))
                answers = np.split(answer(keys, numbers), np.cumsum([len(asked[0]) for _, asked in waiting])[:-1])
                for (block, _), own in zip(waiting, answers):
                    yield rows([(block, bucket, pack(answer=pa.array(own, pa.uint8())), None)])
                waiting = []
            if row is not None:
                bucket, asked = row["bucket"], unpack(row["asked"])
                waiting.append((row["block"], (asked["key"].to_numpy(), asked["number"].to_numpy())))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers: list[np.ndarray] = []
        for row in single_rows(batches):
            if row["texts"] is None:
                answers.append(unpack(row["asked"])["answer"].to_numpy())
                continue
            block = unpack(row["texts"]) | {"block": row["block"]}
            given = np.concatenate([np.zeros(0, np.uint8), *answers])
            answers = []
            keys, _, worked_out = (same_questions or questions)(block)
            order, _ = by_bucket(keys)
            in_order = np.empty(len(order), np.uint8)
            in_order[order] = given
            yield from finish(block, worked_out, in_order)

    replies = blocks.mapInArrow(ask, message).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(reply, message)
    own = blocks.select("block", F.lit(None).cast("int").alias("bucket"), F.lit(None).cast("binary").alias("asked"), "texts")
    return (
        replies.unionByName(own)
        .repartition("block")
        .sortWithinPartitions("block", F.col("bucket").asc_nulls_last())
        .mapInArrow(close, returns)
    )


def _with_end(rows: Iterator[dict]) -> Iterator[dict | None]:
    yield from rows
    yield None
