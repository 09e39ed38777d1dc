"""Stretches of words that repeat with a period, such as a line or phrase said over and over.

Suffixes of a text that start alike are neighbours in its suffix array.  Taking
those neighbours by decreasing length of their common prefix, as Kruskal's
algorithm takes edges, unites the positions of every repeated phrase before
those of its shorter beginnings.  Classes are ordered sets of positions.  Two
positions that a union makes neighbours in such a set, at a distance of no more
than the common prefix, lie one period apart in a periodic stretch.  Each
stretch shows up once with its smallest period, at its first word.

Most texts repeat no phrase within themselves.  Fingerprints of the shortest
phrase that a stretch must repeat tell which do, and only those are sorted.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.distinct_words import bounded_slices
from crashlens.llm.near_documents import scramble

Run = tuple[int, int, int]


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; the compared length doubles each round."""
    count = len(words)
    _, ranks = np.unique(words, return_inverse=True)
    compared = 1
    while True:
        following = np.zeros(count, np.int64)
        following[: max(count - compared, 0)] = ranks[compared:] + 1
        keys = ranks * (count + 1) + following
        order = np.argsort(keys, kind="stable")
        new = np.ones(count, np.int64)
        new[1:] = keys[order[1:]] != keys[order[:-1]]
        ranks[order] = np.cumsum(new) - 1
        if compared >= count or new.all():
            return order
        compared *= 2


def common_prefixes(words: list[int], order: list[int]) -> list[int]:
    """Length of the common prefix of each suffix in ``order`` with the one before it (Kasai's algorithm)."""
    count = len(words)
    place = [0] * count
    for rank, start in enumerate(order):
        place[start] = rank
    common, length = [0] * count, 0
    for start in range(count):
        rank = place[start]
        if not rank:
            length = 0
            continue
        other = order[rank - 1]
        most = count - max(start, other)
        while length < most and words[start + length] == words[other + length]:
            length += 1
        common[rank] = length
        length = max(length - 1, 0)
    return common


def find_runs(words: np.ndarray, least_length: int, least_periods: int) -> list[Run]:
    """All ``(start, length, period)`` of at least that length and number of periods, by start, then period.

    A run cannot be extended on either side with its period, which is its
    smallest.
    """
    shortest = least_prefix(least_length, least_periods)
    order = suffix_array(words)
    common = np.array(common_prefixes(words.tolist(), order.tolist()))
    by_length = np.flatnonzero(common >= shortest)
    by_length = by_length[np.argsort(-common[by_length], kind="stable")]
    class_of: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    runs = []
    for rank in by_length.tolist():
        classes = []
        for start in order[rank - 1 : rank + 1].tolist():
            if start not in class_of:
                class_of[start], members[start] = start, [start]
            classes.append(class_of[start])
        small, large = sorted(classes, key=lambda name: len(members[name]))
        length, added, kept = int(common[rank]), members.pop(small), members[large]
        for number, start in enumerate(added):
            place = bisect(kept, start)
            if place and (not number or added[number - 1] < kept[place - 1]):
                runs.append((kept[place - 1], start, length))
            if place < len(kept) and (number + 1 == len(added) or added[number + 1] > kept[place]):
                runs.append((start, kept[place], length))
            class_of[start] = large
        if len(added) * 8 > len(kept):
            kept += added
            kept.sort()
        else:
            for start in added:
                insort(kept, start)
    found = []
    for start, again, length in runs:
        period = again - start
        whole = length + period
        first = not start or words[start - 1] != words[again - 1]
        if first and whole >= max(least_length, least_periods * period):
            found.append((start, whole, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def least_prefix(least_length: int, least_periods: int) -> int:
    """Words that a run's start has in common with its second period, at least."""
    return min(max(least_length, least_periods * period) - period for period in range(1, least_length + 1))


def repeats_phrase(words: np.ndarray, text_of: np.ndarray, width: int, texts: int) -> np.ndarray:
    """For each text, whether some phrase of ``width`` words may occur in it twice."""
    count = max(len(words) - width + 1, 0)
    prints = text_of[:count].astype(np.uint64)
    for place in range(width):
        prints = scramble(prints + words[place : place + count].astype(np.uint64))
    inside = np.flatnonzero(text_of[:count] == text_of[width - 1 :][:count])
    order = inside[np.argsort(prints[inside])]
    again = prints[order[1:]] == prints[order[:-1]]
    return np.bincount(text_of[order[1:][again]], minlength=texts) > 0


def collapse_runs(docs: DataFrame, least_length: int = 6, least_periods: int = 4) -> DataFrame:
    """Find periodic stretches of words in every text and keep one period of each.

    ``docs`` has ``doc_id`` and ``text``; words are runs of anything but ASCII
    white space.  A run has at least ``least_length`` words (2 or more) and
    ``least_periods`` periods (2 or more).  Returns one row per row, repeats
    included: ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in
    words, by start, then period) and ``text``, the words that no run contains
    after its first period, joined by a space.  NULL and blank texts have no
    runs and become empty.
    """
    width = least_prefix(least_length, least_periods)
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            numbered: defaultdict[bytes, int] = defaultdict()
            numbered.default_factory = numbered.__len__
            split = [(text.as_py() or "").encode().split() for text in batch["text"]]
            numbers = [np.fromiter(map(numbered.__getitem__, words), np.int64, len(words)) for words in split]
            text_of = np.repeat(np.arange(len(split)), [len(words) for words in split])
            open_texts = repeats_phrase(np.concatenate([np.zeros(0, np.int64), *numbers]), text_of, width, len(split))
            runs, texts = [], []
            for words, own, is_open in zip(split, numbers, open_texts):
                found = find_runs(own, least_length, least_periods) if is_open else []
                if found:
                    dropped = np.zeros(len(words), bool)
                    for start, length, period in found:
                        dropped[start + period : start + length] = True
                    words = [words[place] for place in np.flatnonzero(~dropped)]
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(b" ".join(words).decode())
            columns = [batch["doc_id"], pa.array(runs, pa.list_(run_type)), pa.array(texts, pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    returns = f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, text string"
    return docs.select("doc_id", "text").mapInArrow(collapse, returns)


def run_summary(collapsed: DataFrame) -> DataFrame:
    """One row per row of :func:`collapse_runs`: the number of runs, the longest one, and digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of
    periods in it) describe the longest run, of several the one with the
    smallest start, then period; NULL without runs.  ``runs_sha256`` covers
    every run as a line, ``collapsed_sha256`` the text.
    """
    by_length = F.transform(
        "runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("often"))
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (
        collapsed.withColumn("longest", F.array_max(by_length))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest")["before"]).alias("start"),
            F.col("longest")["length"].alias("length"),
            (-F.col("longest")["often"]).alias("period"),
            F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
        )
        .withColumn("exponent_milli", F.expr("1000 * length div period"))
    )
