"""Near-duplicate documents: MinHash bands propose, odd sketches filter, full sets decide.

A document is the set of its word shingles.  MinHash samples give band values
that similar sets tend to share, and fold into an odd sketch: a bitmap of
parities whose XOR with another's tells a high similarity precisely from few
bits.  Every link is confirmed on the full sets.

Groups of near copies can be huge, so members of a band bucket are first
compared with one of them only.  What that leaves in different components of
the same bucket is then compared in blocks of bounded size; pairs already
connected are skipped, since their links would change no component.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.corpus import read_table, stage
from crashlens.llm.distinct_words import bounded_slices
from crashlens.plans.linkage import connected_components

SAMPLES, SKETCH_BITS, BANDS, BAND_ROWS = 128, 256, 15, 4
#: Sketches this far below the threshold, over four standard errors, rule a pair out.
SKETCH_MARGIN = 0.15
#: Members of a bucket that one task compares with as many others.
BLOCK_MEMBERS = 500

_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, SAMPLES + 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    for shift in (np.uint64(32), np.uint64(29)):
        values = (values ^ (values >> shift)) * _FACTORS[-1]
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  Fewer
    than ``width`` words make one shingle; none make an empty set.
    """
    numbered: defaultdict[bytes, int] = defaultdict()
    numbered.default_factory = numbered.__len__
    numbers = [np.array([numbered[w] for w in (t.as_py() or "").encode().lower().split()], np.int64) for t in texts]
    hashed = pd.util.hash_array(np.array([word.decode() for word in numbered], dtype=object), categorize=False)
    for own in numbers:
        words = hashed[own]
        if len(words) < width:
            words = np.concatenate([words, np.full(width - len(words), len(words), np.uint64)]) if len(words) else words
        count = max(len(words) - width + 1, 0)
        mixed = np.zeros(count, np.uint64)
        for place in range(width):
            mixed = scramble(mixed + words[place : place + count])
        yield np.unique(mixed)


def signature(shingles: np.ndarray) -> tuple[int, bytes, np.ndarray]:
    """A set's id, odd sketch and band values."""
    lowest = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (shingles[start : start + 4096, None] * _FACTORS[:SAMPLES]).min(0))
    places = scramble(lowest + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    parity = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    bands = np.zeros(BANDS, np.uint64)
    for row in range(BAND_ROWS):
        bands = scramble(bands + lowest[row * BANDS : (row + 1) * BANDS])
    with np.errstate(over="ignore"):
        set_id = scramble(np.array([scramble(shingles).sum() + np.uint64(len(shingles))], np.uint64))[0]
    return int(set_id.view(np.int64)), np.packbits(parity.astype(np.uint8)).tobytes(), bands.view(np.int64)


def sketched_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity from the bits in which odd sketches differ."""
    different = np.bitwise_count(one ^ others).sum(-1)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(np.maximum(1 - 2 * different / SKETCH_BITS, 1e-9))


def sign_documents(docs: DataFrame, width: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            signed = [(len(s), *signature(s)) if len(s) else (0, None, None, None) for s in shingle_sets(batch["text"], width)]
            types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*signed), types)]
            yield pa.record_batch([batch["doc_id"], *columns], names=["doc_id", "n_shingles", "set_id", "sketch", "bands"])

    returns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long, sketch binary, bands array<long>"
    return docs.select("doc_id", "text").mapInArrow(sign, returns)


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            found = [(signature(s)[0], s.tobytes()) for s in shingle_sets(batch["text"], width) if len(s)]
            columns = zip(*found) if found else ([], [])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary()))], names=["set_id", "shingles"])

    return docs.select("text").mapInArrow(rebuild, "set_id long, shingles binary")


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(src, dst)`` whose sets share at least ``percent`` of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["one"], batch["other"]):
                one, other = (np.frombuffer(side.as_buffer(), np.uint64) for side in (one, other))
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(linked, pa.bool_()))

    one = sets.select(F.col("set_id").alias("src"), F.col("shingles").alias("one"))
    other = sets.select(F.col("set_id").alias("dst"), F.col("shingles").alias("other"))
    joined = pairs.join(one, "src").join(other, "dst").select("src", "dst", "one", "other")
    return joined.mapInArrow(confirm, "src long, dst long")


def links_across_components(members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``(src, dst)`` between different components that meet in a bucket.

    ``members`` has ``bucket``, ``band``, ``bucket_size``, ``set_id``,
    ``component``, ``sketch``, ``bands`` and ``shingles``.  A link merges its
    components for the rest of the block, so that a block yields a link per
    component, not per pair.  A pair that meets in several bands is compared in
    the first.
    """
    parts = ("set_id", "component", "sketch", "bands", "shingles")
    packed = (
        members.withColumn("block", F.pmod(F.col("set_id"), F.ceil(F.col("bucket_size") / BLOCK_MEMBERS)))
        .groupBy("bucket", "band", "block")
        .agg(F.collect_list(F.struct(*parts)).alias("members"))
    )
    others = packed.select("bucket", F.col("block").alias("other_block"), F.col("members").alias("others"))
    pairs = packed.join(others, "bucket").where(F.col("block") <= F.col("other_block")).select("band", "members", "others")

    def side(own: pa.StructArray) -> tuple[np.ndarray, ...]:
        sketches = np.frombuffer(b"".join(own.field("sketch").to_pylist()), np.uint64).reshape(len(own), -1)
        bands = own.field("bands").flatten().to_numpy().reshape(len(own), -1)
        sets = [np.frombuffer(one.as_buffer(), np.uint64) for one in own.field("shingles")]
        return own.field("set_id").to_numpy(), own.field("component").to_numpy().copy(), sketches, bands, sets

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(place, 1) for batch in batches for place in range(batch.num_rows)):
            band = row["band"][0].as_py()
            ids, components, sketches, bands, sets = side(row["members"][0].values)
            other_ids, other_components, other_sketches, other_bands, other_sets = side(row["others"][0].values)
            sizes = np.array([len(one) for one in other_sets])
            within = row["members"][0] == row["others"][0]
            links = []
            for k, own in enumerate(sets):
                fits = (other_components != components[k]) & ((other_ids > ids[k]) | (not within))
                fits &= 100 * np.minimum(len(own), sizes) >= percent * np.maximum(len(own), sizes)
                fits &= sketched_similarity(sketches[k], other_sketches) >= percent / 100 - SKETCH_MARGIN
                fits &= ~(other_bands[:, :band] == bands[k, :band]).any(1)
                partners = np.flatnonzero(fits)
                if not len(partners):
                    continue
                shingles = np.concatenate([other_sets[partner] for partner in partners])
                found = own[np.minimum(np.searchsorted(own, shingles), len(own) - 1)] == shingles
                common = np.add.reduceat(found, np.cumsum(sizes[partners]) - sizes[partners], dtype=np.int64)
                linked = partners[100 * common >= percent * (len(own) + sizes[partners] - common)]
                for component, first in zip(*np.unique(other_components[linked], return_index=True)):
                    links.append((ids[k], other_ids[linked[first]]))
                    components[components == component] = components[k]
                    other_components[other_components == component] = components[k]
            columns = zip(*links) if links else ([], [])
            yield pa.record_batch([pa.array(column, pa.int64()) for column in columns], names=["src", "dst"])

    return pairs.mapInArrow(compare, "src long, dst long")


def near_duplicate_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets share ``percent`` of their union.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per row: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest ``doc_id`` that links lead to)
    and ``kept`` (whether that is its own).  Documents without words, NULL
    texts included, link with nothing.  Rows may repeat ids and texts.
    """
    signed = stage(sign_documents(docs, width), "near-documents")
    sets = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(name).alias(name) for name in ("n_shingles", "sketch", "bands"))
    )
    sets = stage(sets, "near-documents")
    banded = sets.select("set_id", F.posexplode("bands").alias("band", "value"))
    banded = banded.select("set_id", "band", F.xxhash64("band", "value").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("set_id").alias("first_id"), F.count(F.lit(1)).alias("bucket_size"))
    members = stage(banded.join(shared.where("bucket_size > 1"), "bucket"), "near-documents")

    needed = sets.join(members.select("set_id").distinct(), "set_id", "left_semi").select("doc_id").distinct()
    contents = full_sets(docs.join(needed, "doc_id", "left_semi"), width)
    contents = stage(contents.groupBy("set_id").agg(F.first("shingles").alias("shingles")), "near-documents")

    nearest = members.groupBy(F.col("set_id").alias("src")).agg(F.min("first_id").alias("dst")).where("src != dst")
    links = stage(confirmed_links(nearest, contents, percent), "near-documents")
    components = connected_components(links)
    placed = (
        members.join(components, members["set_id"] == components["node"], "left")
        .select("bucket", "band", "bucket_size", "set_id", F.coalesce("component", "set_id").alias("component"))
    )
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_members = placed.join(mixed.where("low != high").select("bucket"), "bucket", "left_semi")
    open_members = open_members.join(sets.select("set_id", "sketch", "bands"), "set_id").join(contents, "set_id")
    more = stage(links_across_components(open_members, percent), "near-documents")

    components = connected_components(links.unionByName(more))
    placed = sets.join(components, sets["set_id"] == components["node"], "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "component").select(F.col("set_id").alias("placed_id"), "component_id")
    component_id = F.coalesce("component_id", "doc_id")
    return signed.join(named, signed["set_id"] == named["placed_id"], "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), component_id.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among ``documents``: three-word shingles, 85 % in common."""
    return near_duplicate_documents(read_table(spark, folder, "documents"), width=3, percent=85)
