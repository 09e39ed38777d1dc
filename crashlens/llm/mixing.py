"""Mixing sources to target weights with hash-threshold histograms.

Every source gets a word budget in proportion to its weight.  A source whose
budget exceeds its size is repeated; what is left after whole passes is filled
with the documents whose hash lies below a threshold.  The threshold comes from
histograms: words are summed by source and hash bucket, the running sum finds
the bucket in which the budget ends, and only that bucket's documents are
summed again by finer buckets, until a bucket holds a single hash value.  No
step sorts documents, and a smaller budget always takes a subset of what a
larger one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.corpus import read_table, stage, word_count

#: Bits of the 60-bit document hash that each histogram resolves, coarse to fine.
HISTOGRAM_BITS = (12, 16, 32)


def mix_hash(*columns: str) -> Column:
    """The document's place between 0 and 2^60; only rows equal in ``columns`` share one."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 4)


def cycled_weights(totals: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, by code point and NULL last, the ``weights`` in turn.

    ``totals`` has one row per source, so the single-partition window is small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return totals.withColumn("weight", F.get(cycle, place % len(weights)))


def source_targets(totals: DataFrame, max_repeats: float, budget: float | None = None) -> DataFrame:
    """Share ``budget`` words (default: all there are) among sources by weight.

    ``totals`` has ``source``, ``source_size`` and ``weight``, one row each.
    No target exceeds ``max_repeats`` times its source; the excess is shared
    again among the others by weight.  Taking sources by the multiple of their
    weight at which they are full, those at the front are full and the rest
    share what remains.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_fullness = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.lit(float(budget)) if budget is not None else F.sum("source_size").over(Window.partitionBy())
    left = total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    ranked = totals.withColumn("level", left / F.sum("weight").over(onwards)).withColumn(
        "full", limit / F.col("weight") <= F.col("level")
    )
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    return ranked.withColumn("target", F.when(F.col("full"), limit).otherwise(F.col("weight") * shared)).drop(
        "level", "full"
    )


def hash_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes over it, and the hash below which one more copy is taken.

    ``sized`` has ``source``, ``size`` and ``place`` (from :func:`mix_hash`).
    Documents of one place (exact repeats) are taken or left together,
    whichever ends nearer to the target.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("passes", passes.cast("int"))
    plan = stage(plan.withColumn("missing", F.col("target") - F.col("passes") * F.col("source_size")), "mix")
    open_budgets = plan.select("source", "missing")
    inside, shift = sized, 60
    for bits in HISTOGRAM_BITS:
        shift -= bits
        bucket = F.shiftright("place", shift)
        histogram = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        ends = (
            histogram.withColumn("through", running)
            .join(open_budgets.withColumnRenamed("source", "budget_source"), F.col("source").eqNullSafe(F.col("budget_source")))
            .where(F.col("through") > F.col("missing"))
            .groupBy("source")
            .agg(F.min_by(F.struct("bucket", "words", "through", "missing"), "bucket").alias("end"))
            .select(
                F.col("source").alias("budget_source"),
                F.col("end.bucket").alias("bucket"),
                F.col("end.words").alias("words"),
                (F.col("end.missing") - F.col("end.through") + F.col("end.words")).alias("missing"),
            )
        )
        ends = stage(ends, "mix")
        open_budgets = ends.select(F.col("budget_source").alias("source"), "missing")
        if shift:
            here = F.col("source").eqNullSafe(F.col("budget_source")) & (bucket == F.col("bucket"))
            inside = stage(inside.join(ends, here).select("source", "size", "place"), "mix")
    threshold = F.col("bucket") + F.when(2 * F.col("missing") >= F.col("words"), 1).otherwise(0)
    ends = ends.select("budget_source", threshold.alias("threshold"))
    return plan.join(ends, F.col("source").eqNullSafe(F.col("budget_source")), "left").select(
        "source", "source_size", "target", "passes", F.coalesce("threshold", F.lit(0)).alias("threshold")
    )


def plan_mix(sized: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Thresholds per source for a mix as large as the corpus, weights dealt by source name."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return hash_thresholds(sized, source_targets(cycled_weights(totals, weights), max_repeats))


def with_copies(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that have ``source`` and ``place``."""
    own = thresholds.withColumnRenamed("source", "budget_source")
    copies = F.col("passes") + F.when(F.col("place") < F.col("threshold"), 1).otherwise(0)
    return (
        rows.join(own, F.col("source").eqNullSafe(F.col("budget_source")))
        .withColumn("copies", copies)
        .drop("budget_source", "passes", "threshold")
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    """Each document's source, word count and place in the mix."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), mix_hash("doc_id", "text").alias("place"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as the mix takes it.

    Documents without words, NULL texts included, count nothing towards any
    target and follow the threshold of their source like all others; in a
    source without any words they are left out.
    """
    thresholds = plan_mix(stage(sized_documents(docs), "mix"), weights, max_repeats)
    place = mix_hash("doc_id", "text")
    own = thresholds.select(F.struct("source", "passes", "threshold").alias("_mix"))
    copies = F.col("_mix.passes") + F.when(place < F.col("_mix.threshold"), 1).otherwise(0)
    taken = docs.join(own, docs["source"].eqNullSafe(F.col("_mix.source"))).where(copies > 0)
    repeated = taken.withColumn("_mix", F.explode(F.array_repeat(F.lit(True), copies)))
    return repeated.drop("_mix")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What each document of ``documents`` contributes to a mix weighted 5, 2, 1 by source.

    One row per document: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (its source's words in the mix), ``taken`` (words the mix takes
    from the document, repeats counted) and ``copies``.
    """
    sized = stage(sized_documents(read_table(spark, folder, "documents")), "mix")
    mixed = with_copies(sized, plan_mix(sized, weights=(5, 2, 1), max_repeats=3))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
