"""Long strings that occur more than once, removed byte by byte with suffix arrays.

Blocks of texts are the shards.  Sorting every suffix of a corpus would be
wasted on the many bytes that repeat nothing, so shards first rule those out:

1. Each window of ``width`` bytes is filed under the smallest fingerprint of
   the short strings in it.  Equal windows share it, and neighbours mostly do,
   so a run of windows is one entry.  An entry that no other text has is
   unique; one that is the same wherever it occurs repeats as a whole.
2. What is left, around the ends of repeats, gets a suffix array per shard:
   prefix ranks are refined from 8 bytes to ``width`` by doubling, as Larsson
   and Sadakane do, sorting again only suffixes that still tie.  Suffixes that
   tie at the end have a common prefix of ``width``.
3. The shards' sorted lists are merged by key range, and a binary search finds
   each entry's equals from other shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.block_exchange import ask_other_blocks, text_blocks
from crashlens.llm.corpus import read_table, stage
from crashlens.llm.near_documents import scramble
from crashlens.llm.packing import pack, unpack

#: Bytes of the short strings whose smallest fingerprint files a window.
ANCHOR_BYTES = 50
SHARD_BYTES = 6 << 20
_BASE = 0x9E3779B97F4A7C15
_MANY = np.int64(0)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(count, np.uint64)
    known = 1
    while known < count:
        more = min(known, count - known)
        powers[known : known + more] = powers[:more] * np.uint64(pow(base, known, 1 << 64))
        known += more
    return powers


class Fingerprints:
    """Fingerprints of any substrings of ``data`` from sums of its prefixes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(scramble(data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=self.sums[1:])
        self.scale = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return scramble((self.sums[ends] - self.sums[starts]) * self.scale[starts])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima of both directions."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    forwards = np.minimum.accumulate(rows, axis=1).ravel()
    backwards = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(backwards[:count], forwards[width - 1 : width - 1 + count])


class Shard:
    """The bytes of a block and the windows that lie within one text."""

    def __init__(self, texts: pa.Array, width: int):
        self.texts = [text.as_py().encode() for text in texts]
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(text) for text in self.texts])]).astype(np.int64)
        self.width = width
        self.prints = Fingerprints(self.data)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows filed under one anchor: first start, last start, anchor, fingerprint of their bytes.

        A run in which the anchor itself recurs may repeat its own windows; its
        fingerprint is 0.
        """
        count = len(self.data) - self.width + 1
        if count <= 0:
            return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
        anchors = self.prints.of(slice(0, len(self.data) - ANCHOR_BYTES + 1), slice(ANCHOR_BYTES, None))
        short, reach = anchors, self.width - ANCHOR_BYTES
        anchors = _sliding_minimum(short, reach + 1)
        text_of = np.repeat(np.arange(len(self.texts), dtype=np.int32), np.diff(self.bounds))
        within = text_of[:count] == text_of[self.width - 1 :]
        new = np.ones(count, bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (text_of[1:count] != text_of[: count - 1]) | (within[1:] != within[:-1])
        starts = np.flatnonzero(new)
        lasts = np.concatenate([starts[1:], [count]]) - 1
        low, high = np.full(len(starts), len(self.data)), np.full(len(starts), -1)
        for shift in (0, reach):
            windows = np.flatnonzero(short[shift : shift + count] == anchors)
            run = np.searchsorted(starts, windows, "right") - 1
            np.minimum.at(low, run, windows + shift)
            np.maximum.at(high, run, windows + shift)
        own, recurs = within[starts], low < high
        starts, lasts, recurs = starts[own], lasts[own], recurs[own]
        contents = scramble(self.prints.of(starts, lasts + self.width) + (lasts - starts).astype(np.uint64))
        contents = np.where(recurs, np.uint64(0), contents | np.uint64(1))
        return starts, lasts, anchors[starts], contents


def _anchor_questions(anchors: np.ndarray, contents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor once, with its content or the mark for several; every run's anchor; runs per anchor."""
    distinct, entry, runs = np.unique(anchors, return_inverse=True, return_counts=True)
    low, high = np.full(len(distinct), np.iinfo(np.uint64).max, np.uint64), np.zeros(len(distinct), np.uint64)
    np.minimum.at(low, entry, contents)
    np.maximum.at(high, entry, contents)
    return distinct, np.where(low == high, low.view(np.int64), _MANY), entry, runs


def _compare_contents(anchors: np.ndarray, contents: np.ndarray) -> np.ndarray:
    """Per entry: 0 if no other block has the anchor, 1 if all have one and the same content, 2 otherwise."""
    distinct, entry, blocks = np.unique(anchors, return_inverse=True, return_counts=True)
    low, high = np.full(len(distinct), np.iinfo(np.int64).max), np.full(len(distinct), np.iinfo(np.int64).min)
    np.minimum.at(low, entry, contents)
    np.maximum.at(high, entry, contents)
    same = (low == high) & (low != _MANY)
    return np.where(blocks == 1, 0, np.where(same, 1, 2)).astype(np.uint8)[entry]


def _positions(starts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """All numbers from each start to its last, joined."""
    lengths = lasts - starts + 1
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(int(lengths.sum()))


def suffix_ranks(data: np.ndarray, width: int) -> np.ndarray:
    """The rank of every suffix by its first ``width`` bytes (8 at least); equal prefixes share a rank.

    Each round doubles the compared length: a suffix that still ties is ranked
    by the suffix that starts where its compared part ends.
    """
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    keys = np.zeros(len(data) + width - 7, np.uint64)
    for place in range(8):
        keys = (keys << np.uint64(8)) | padded[place : place + len(keys)]
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    starts = np.flatnonzero(new)
    size = np.diff(np.append(starts, len(keys)))
    ranks, tied, compared = np.empty(len(keys), np.int64), np.empty(len(keys), bool), 8
    ranks[order], tied[order] = np.repeat(starts, size), np.repeat(size > 1, size)
    tied[len(data) :] = False
    while compared < width and tied.any():
        step = min(compared, width - compared)
        suffixes = np.flatnonzero(tied)
        both = (ranks[suffixes] << 32) | ranks[suffixes + step]
        order = np.argsort(both)
        suffixes, both = suffixes[order], both[order]
        group, follow = both >> 32, both & 0xFFFFFFFF
        new_group, new_rank = np.ones(len(group), bool), np.ones(len(group), bool)
        new_group[1:] = group[1:] != group[:-1]
        new_rank[1:] = both[1:] != both[:-1]
        place = np.arange(len(group))
        group_start = np.maximum.accumulate(np.where(new_group, place, 0))
        rank_start = np.maximum.accumulate(np.where(new_rank, place, 0))
        ranks[suffixes] = group + rank_start - group_start
        number = np.cumsum(new_rank) - 1
        tied[suffixes] = np.bincount(number)[number] > 1
        compared += step
    return ranks[: len(data)]


def _distinct_strings(shard: Shard, starts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Fingerprints of the different strings in what is left, one for each rank in its suffix array."""
    windows = _positions(starts, lasts)
    inside = np.zeros(len(shard.data) + 1, np.int32)
    np.add.at(inside, starts, 1)
    np.add.at(inside, lasts + shard.width, -1)
    inside = np.cumsum(inside[:-1]) > 0
    ranks = suffix_ranks(shard.data[inside], shard.width)[(np.cumsum(inside) - 1)[windows]]
    of_rank = np.full(int(inside.sum()) + shard.width, -1)
    of_rank[ranks] = windows
    first = of_rank[of_rank >= 0]
    return np.unique(shard.prints.of(first, first + shard.width))


def _found_elsewhere(strings: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Merge the shards' lists and look each string up by binary search: 1 if another shard has it."""
    merged = np.sort(strings)
    again = np.append(merged[1:] == merged[:-1], False)
    return again[np.searchsorted(merged, strings)].astype(np.uint8)


def without_repeated_strings(docs: DataFrame, width: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``width`` bytes that starts anywhere else too.

    ``docs`` has ``doc_id`` and ``text``, taken as UTF-8.  Strings never cross
    texts and are judged on the input; overlapping ones count.  Returns one row
    per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept`` (the remaining bytes).  NULL texts count as empty.
    """

    def parts(block: dict[str, pa.Array]) -> tuple[dict[str, pa.Array], dict[str, pa.Array]]:
        texts, runs = block["part"].to_pylist()
        return unpack(texts), unpack(runs)

    def ask_anchors(block: dict[str, pa.Array]) -> tuple[np.ndarray, np.ndarray, tuple]:
        starts, lasts, anchors, contents = Shard(block["text"], width).runs()
        distinct, content, entry, runs = _anchor_questions(anchors, contents)
        return distinct, content, (starts, lasts, content, entry, runs)

    def classify(block: dict[str, pa.Array], found: tuple, answers: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts, lasts, content, entry, runs = found
        one_content = content != _MANY
        repeated = one_content & ((answers == 1) | ((answers == 0) & (runs > 1)))
        unsure = ~one_content | (answers == 2)
        kind = np.where(repeated, 1, np.where(unsure, 2, 0)).astype(np.uint8)[entry]
        kept = kind > 0
        sorted_out = pack(start=pa.array(starts[kept]), last=pa.array(lasts[kept]), kind=pa.array(kind[kept]))
        texts = pack(doc_id=block["doc_id"], text=block["text"])
        packed = pa.array([pack(part=pa.array([texts, sorted_out]))], pa.binary())
        yield pa.record_batch([pa.array([block["block"]]), packed], names=["block", "texts"])

    def ask_strings(block: dict[str, pa.Array]) -> tuple[np.ndarray, np.ndarray, None]:
        texts, runs = parts(block)
        starts, lasts, kind = (runs[name].to_numpy() for name in ("start", "last", "kind"))
        strings = _distinct_strings(Shard(texts["text"], width), starts[kind == 2], lasts[kind == 2])
        return strings, np.zeros(len(strings), np.int64), None

    def find_strings(block: dict[str, pa.Array]) -> tuple[np.ndarray, np.ndarray, tuple]:
        texts, runs = parts(block)
        shard = Shard(texts["text"], width)
        starts, lasts, kind = (runs[name].to_numpy() for name in ("start", "last", "kind"))
        windows = _positions(starts[kind == 2], lasts[kind == 2])
        strings, entry, count = np.unique(shard.prints.of(windows, windows + width), return_inverse=True, return_counts=True)
        repeated = _positions(starts[kind == 1], lasts[kind == 1])
        return strings, count, (texts["doc_id"], shard, repeated, windows, entry, count)

    def remove(block: dict[str, pa.Array], found: tuple, elsewhere: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, shard, repeated, windows, entry, count = found
        repeated = np.concatenate([repeated, windows[((elsewhere > 0) | (count > 1))[entry]]])
        change = np.bincount(repeated, minlength=len(shard.data) + 1).astype(np.int32)
        change -= np.bincount(repeated + width, minlength=len(shard.data) + 1).astype(np.int32)
        removed = np.cumsum(change[:-1]) > 0
        rows = []
        for start, end in zip(shard.bounds[:-1], shard.bounds[1:]):
            own = removed[start:end]
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            rows.append((end - start, int(own.sum()), spans, shard.data[start:end][~own].tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        yield pa.record_batch([ids, *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    blocks = text_blocks(docs, "repeated-strings", SHARD_BYTES)
    runs = ask_other_blocks(blocks, ask_anchors, _compare_contents, classify, "block long, texts binary")
    returns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return ask_other_blocks(stage(runs, "repeated-strings"), ask_strings, _found_elsewhere, remove, returns, find_strings)


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of ``documents`` without 400-byte strings that occur more than once."""
    kept = without_repeated_strings(read_table(spark, folder, "documents"), width=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
