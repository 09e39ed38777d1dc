"""Documents packed into training sequences of a fixed number of tokens.

Sum-of-squares packing keeps count of the sequences that are open at each gap,
the tokens still free.  A piece goes where the sum of the squared counts
becomes smallest: that spreads the gaps over many sizes, so that whatever comes
next finds one that it fills exactly.  Large pieces go first.  The few sequences
that are not full at the end are taken apart once more, and each of their pieces
is placed into the smallest gap that holds it.

Pieces are dealt evenly over groups of bounded size, which are packed apart.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.corpus import read_table, stage
from crashlens.llm.distinct_words import bounded_slices

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Pieces that one task packs, on average.
GROUP_PIECES = 32_768


@cache
def byte_encoding(ranks: bytes, end_of_text: int) -> tiktoken.Encoding:
    """An encoding from the lines of a rank file: a token in base64 and its id."""
    merges = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: end_of_text})


def document_pieces(docs: DataFrame, ranks_path: str, capacity: int, end_id: int, end_of_text: int = 50256) -> DataFrame:
    """Every document's token ids, ``end_id`` behind them, in pieces of at most ``capacity``.

    ``docs`` has ``doc_id`` and ``text``.  Only longer documents are cut, into
    pieces of ``capacity`` tokens; what that leaves over is the first piece.
    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length`` and ``ids`` (unsigned 32-bit
    little-endian numbers).  NULL texts count as empty; ``<|endoftext|>`` in a
    text is the token ``end_of_text``.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(ranks, end_of_text)
        end = np.array([end_id], "<u4")
        for batch in bounded_slices(batches, "text"):
            rows, pieces = [], []
            for row, text in enumerate(batch["text"]):
                ids = np.concatenate([encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4"), end])
                first = (len(ids) - 1) % capacity + 1
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(stop - capacity, 0)
                    rows.append(row)
                    pieces.append((piece, start, stop - start, ids[start:stop].tobytes()))
            kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
            columns = [pa.array(column, kind) for column, kind in zip(zip(*pieces), kinds.values())]
            yield pa.record_batch([batch["doc_id"].take(pa.array(rows)), *columns], names=["doc_id", *kinds])

    kind = docs.schema["doc_id"].dataType.simpleString()
    returns = f"doc_id {kind}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, returns)


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence and the offset in it for each piece, in the order given."""
    open_at = np.zeros(capacity + 1, np.int64)  # sequences by gap
    waiting: defaultdict[int, list[int]] = defaultdict(list)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for piece, length in enumerate(lengths.tolist()):
        # Change of the sum of squares if the gap shrinks by the length; full sequences do not count.
        change = 2 * (open_at[: capacity - length] - open_at[length:capacity]) + 2
        if len(change):
            change[0] = 1 - 2 * open_at[length]
            change[open_at[length:capacity] == 0] = np.iinfo(np.int64).max
        rest = int(change.argmin()) if len(change) else 0
        if len(change) and change[rest] < 2 * open_at[capacity - length] + 1:
            chosen = waiting[rest + length].pop()
            open_at[rest + length] -= 1
        else:
            rest, chosen = capacity - length, opened
            opened += 1
        sequence[piece], offset[piece] = chosen, capacity - rest - length
        if rest:
            open_at[rest] += 1
            waiting[rest].append(chosen)
    return sequence, offset


def place_by_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest pieces first, each into the smallest gap that holds it."""
    open_at = np.zeros(capacity + 1, np.int64)
    waiting: defaultdict[int, list[int]] = defaultdict(list)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fitting = np.flatnonzero(open_at[length:])
        if len(fitting):
            gap = length + int(fitting[0])
            chosen = waiting[gap].pop()
            open_at[gap] -= 1
        else:
            gap, chosen = capacity, opened
            opened += 1
        sequence[piece], offset[piece] = chosen, capacity - gap
        if gap > length:
            open_at[gap - length] += 1
            waiting[gap - length].append(chosen)
    return sequence, offset


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence and the offset in it for each piece; sequences have no gaps but at the end."""
    largest_first = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sequence[largest_first], offset[largest_first] = place_by_squares(lengths[largest_first], capacity)
    filled = np.bincount(sequence, weights=lengths).astype(np.int64)
    loose = np.flatnonzero(filled[sequence] < capacity)
    again, offset[loose] = place_by_fit(lengths[loose], capacity)
    sequence[loose] = again + len(filled)
    return np.unique(sequence, return_inverse=True)[1], offset


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in a sequence of ``capacity`` tokens.

    ``pieces`` has ``length``, from 1 to ``capacity``; its other columns travel
    along, so drop what is large first.  It is read twice.  Rows are dealt
    evenly over groups whatever they hold, so that repeated rows and ids do not
    meet in one task.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if group is not None and group.num_rows:
            sequence, offset = pack_lengths(group["length"].to_numpy(), capacity)
            sequence += TaskContext.get().partitionId() << 32
            packed = group.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield from packed.to_batches()

    returns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    dealt = pieces.repartition(groups).sortWithinPartitions(F.xxhash64(*pieces.columns))
    return dealt.mapInArrow(pack, f"{returns}, sequence_id long, offset long")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and ``ids``, from packed pieces that still have their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def document_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, capacity: int = 1024) -> DataFrame:
    """Where each piece of ``documents`` lies in sequences of ``capacity`` tokens, with a check sum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = document_pieces(read_table(spark, folder, "documents"), path, capacity, end_id=2)
    placed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(stage(placed, "sequences"), capacity)
