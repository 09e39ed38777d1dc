"""Passages of words that repeat across documents, kept only where they come first.

A suffix tree of the corpus has an internal node for every repeated sequence of
words.  It never exists as a whole.

1. Short fingerprints of all passages tell which may occur twice.  Only those
   suffixes enter a tree.  Fingerprints decide nothing else.
2. Suffixes are split into groups that fit in memory, by the ``LANDMARK`` words
   with the smallest hash among their first ``width``.  Equal passages have the
   same landmark, and neighbours mostly share one, so a stretch of text travels
   once for several suffixes.
3. Each group's subtree is grown word by word, down to ``width`` words, since
   every longer repeat passes through a node there.  A node keeps the smallest
   document below it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.block_exchange import BUCKET_BLOCKS, ask_other_blocks, text_blocks
from crashlens.llm.corpus import read_table
from crashlens.llm.near_documents import scramble
from crashlens.llm.packing import pack, single_rows, unpack

#: Words that make a landmark: few enough for neighbours to share it, enough to be rare.
LANDMARK = 4

_MESSAGE = "block long, bucket int, asked binary, texts binary"


def _words(block: dict[str, pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a block, the place of every word in them, and where each text starts and ends."""
    numbered: defaultdict[bytes, int] = defaultdict()
    numbered.default_factory = numbered.__len__
    texts = [np.fromiter(map(numbered.__getitem__, t.as_py().encode().split()), np.uint32) for t in block["text"]]
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
    distinct = np.array([word.decode() for word in numbered] + [""], dtype=object)
    return distinct, np.concatenate([np.zeros(0, np.uint32), *texts]), bounds


def _deep_nodes(
    block: dict[str, pa.Array], distinct: np.ndarray, places: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Fingerprint of every window, where it starts, and its document's number."""
    hashed = pd.util.hash_array(distinct, categorize=False)[places]
    count = max(len(places) - width + 1, 0)
    nodes = np.zeros(count, np.uint64)
    for depth in range(width):
        nodes = scramble(nodes + hashed[depth : depth + count])
    del hashed
    text_of = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    starts = np.flatnonzero(text_of[:count] == text_of[width - 1 :][:count]).astype(np.int32)
    numbers = block["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
    return nodes[starts], starts, numbers[text_of[starts]]


def _first_documents(nodes: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct nodes, the smallest document below each, and every entry's place among them."""
    order = np.argsort(nodes).astype(np.int32)
    in_order = nodes[order]
    new = np.ones(len(nodes), bool)
    new[1:] = in_order[1:] != in_order[:-1]
    distinct = in_order[new]
    del in_order
    entry = np.empty(len(nodes), np.int32)
    entry[order] = np.cumsum(new, dtype=np.int32) - 1
    return distinct, np.minimum.reduceat(documents[order], np.flatnonzero(new)), entry


def _same_words(places: np.ndarray, one: np.ndarray, other: np.ndarray, width: int) -> np.ndarray:
    """Whether the suffixes that start at ``one`` and ``other`` share their first ``width`` words."""
    same = np.ones(len(one), bool)
    for depth in range(width):
        same &= places[one + depth] == places[other + depth]
    return same


def landmark_groups(distinct: np.ndarray, places: np.ndarray, starts: np.ndarray, width: int, groups: int) -> np.ndarray:
    """The group of each suffix; it depends on the first ``width`` words alone, so equal passages meet."""
    hashed = pd.util.hash_array(distinct, categorize=False)[places]
    length = min(LANDMARK, width)
    count = max(len(places) - length + 1, 0)
    marks = np.zeros(count, np.uint64)
    for depth in range(length):
        marks = scramble(marks + hashed[depth : depth + count])
    smallest = np.full(len(starts), np.iinfo(np.uint64).max)
    for depth in range(width - length + 1):
        np.minimum(smallest, marks[starts + depth], out=smallest)
    return (scramble(smallest) % np.uint64(groups)).astype(np.int32)


def _earlier_below(places: np.ndarray, starts: np.ndarray, documents: np.ndarray, width: int) -> np.ndarray:
    """Grow the subtree of the suffixes at ``starts``; whether a smaller document shares the first ``width`` words of each."""
    earlier = np.zeros(len(starts), bool)
    alive, node = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(width):
        _, node, size = np.unique(node << 32 | places[starts[alive] + depth], return_inverse=True, return_counts=True)
        inner = size[node] > 1
        alive, node = alive[inner], node[inner]
    _, smallest, entry = _first_documents(node, documents[alive])
    earlier[alive] = smallest[entry] < documents[alive]
    return earlier


def _subtrees(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Answer the suffixes of each group; notes that blocks left for themselves (buckets below 0) pass through."""
    for bucket, rows in groupby(single_rows(batches), key=lambda row: row["bucket"]):
        if bucket < 0:
            yield from (_message(row["block"], bucket, row["asked"], row["texts"]) for row in rows)
            continue
        blocks, documents, stretches = [], [], []
        for row in rows:
            blocks.append(row["block"])
            documents.append(unpack(row["asked"])["document"].to_numpy())
            stretches.append(unpack(row["texts"])["text"])
        _, places, bounds = _words({"text": pa.chunked_array(stretches)})
        inside = np.ones(len(places), bool)
        for back in range(1, width):
            inside[bounds[1:] - back] = False
        starts = np.flatnonzero(inside)
        earlier = _earlier_below(places, starts, np.concatenate(documents), width)
        for block, own in zip(blocks, np.split(earlier, np.cumsum([len(own) for own in documents])[:-1])):
            yield _message(block, bucket, pack(earlier=pa.array(own)), None)


def _message(block: int, bucket: int, asked: bytes, texts: bytes | None) -> pa.RecordBatch:
    columns = [pa.array([block], pa.int64()), pa.array([bucket], pa.int32()), pa.array([asked], pa.binary()), pa.array([texts], pa.binary())]
    return pa.record_batch(columns, names=["block", "bucket", "asked", "texts"])


def _without_words(block: dict[str, pa.Array], repeated: np.ndarray, width: int) -> pa.RecordBatch:
    """A block's texts without the words of the passages that start at ``repeated``, counted over the whole block."""
    texts = [text.as_py().encode().split() for text in block["text"]]
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
    size = bounds[-1] + width + 1
    removed = np.cumsum(np.bincount(repeated, minlength=size) - np.bincount(repeated + width, minlength=size)) > 0
    dropped = np.diff(np.concatenate([[0], np.cumsum(removed)])[bounds])
    kept = []
    for text, start, fewer in zip(texts, bounds, dropped):
        if fewer:
            text = [text[place] for place in np.flatnonzero(~removed[start : start + len(text)])]
        kept.append(b" ".join(text).decode())
    columns = [block["doc_id"], pa.array(np.diff(bounds)), pa.array(dropped), pa.array(kept, pa.string())]
    return pa.record_batch(columns, names=["doc_id", "n_words", "n_removed", "text"])


def without_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Drop the words of every passage of ``width`` words that a smaller ``doc_id`` has too.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; words are runs of
    anything but ASCII white space.  Returns one row per row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the kept words joined by a space.
    Passages are judged on the input.  NULL ids rank last; rows with the same
    id spare each other.
    """
    blocks = text_blocks(docs, "repeated-passages")
    count = blocks.count()
    groups = max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // BUCKET_BLOCKS)
    # Some 2 million passages a block: one in 64 that occur once is taken for a repeat, whatever the corpus size.
    short = np.uint64((1 << min(27 + count.bit_length(), 64)) - 1)

    def questions(block: dict[str, pa.Array]) -> tuple[np.ndarray, np.ndarray, tuple]:
        words = _words(block)
        nodes, starts, documents = _deep_nodes(block, *words, width)
        nodes &= short
        distinct, smallest, entry = _first_documents(nodes, documents)
        several = np.zeros(len(distinct), np.int64)
        several[entry[smallest[entry] < documents]] = 1
        return distinct, several, (*words[:2], starts, documents, entry)

    def answer(nodes: np.ndarray, several: np.ndarray) -> np.ndarray:
        _, entry, asked = np.unique(nodes, return_inverse=True, return_counts=True)
        again = asked > 1
        again[entry[several > 0]] = True
        return again[entry].astype(np.uint8)

    def suffixes(block: dict[str, pa.Array], found: tuple, again: np.ndarray) -> Iterator[pa.RecordBatch]:
        distinct, places, starts, documents, entry = found
        chosen = again[entry] > 0
        starts, documents, entry = starts[chosen], documents[chosen], entry[chosen]
        # A passage that the block has several times goes once, with its smallest document.
        first = np.zeros(len(again), np.int64)
        first[entry[::-1]] = starts[::-1]
        origin = np.where(_same_words(places, starts, first[entry], width), first[entry], starts)
        sent, smallest, entry = _first_documents(origin, documents)
        bucket = landmark_groups(distinct, places, sent, width, groups)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(groups + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[k] : cuts[k + 1]]
            ends = np.flatnonzero(np.diff(sent[own], append=-1) != 1)
            first, last = sent[own[np.concatenate([[0], ends[:-1] + 1])]], sent[own[ends]]
            stretches = [" ".join(distinct[places[a : b + width]]) for a, b in zip(first, last)]
            asked = pack(document=pa.array(smallest[own]))
            yield _message(block["block"], int(k), asked, pack(text=pa.array(stretches, pa.string())))
        # Starts and entries mostly rise by one, so their steps take little room.
        steps = {"start": np.diff(starts, prepend=0), "entry": np.diff(entry, prepend=0), "earlier": smallest[entry] < documents}
        notes = pack(**{name: pa.array(column) for name, column in steps.items()})
        yield _message(block["block"], -1 - block["block"] % groups, pack(bucket=pa.array(bucket)), notes)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(single_rows(batches), key=lambda row: row["block"]):
            notes = next(rows)
            bucket, steps = unpack(notes["asked"])["bucket"].to_numpy(), unpack(notes["texts"])
            earlier = np.zeros(len(bucket), bool)
            order, done = np.argsort(bucket, kind="stable"), 0
            for row in rows:
                if row["bucket"] is None:
                    start, entry = (np.cumsum(steps[name].to_numpy()) for name in ("start", "entry"))
                    here = steps["earlier"].to_numpy(zero_copy_only=False)
                    yield _without_words(unpack(row["texts"]), start[earlier[entry] | here], width)
                else:
                    given = unpack(row["asked"])["earlier"].to_numpy(zero_copy_only=False)
                    earlier[order[done : done + len(given)]] = given
                    done += len(given)

    answered = (
        ask_other_blocks(blocks, questions, answer, suffixes, _MESSAGE)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda batches: _subtrees(batches, width), _MESSAGE)
    )
    own = blocks.select("block", F.lit(None).cast("int").alias("bucket"), F.lit(None).cast("binary").alias("asked"), "texts")
    returns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string"
    return (
        answered.unionByName(own)
        .repartition("block")
        .sortWithinPartitions("block", F.col("bucket").asc_nulls_last())
        .mapInArrow(finish, returns)
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of ``documents`` without passages of 13 words that an earlier one has."""
    kept = without_repeated_passages(read_table(spark, folder, "documents"), width=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
