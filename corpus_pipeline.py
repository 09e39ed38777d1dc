"""From raw documents to token ids: five stages, each over all that the one before kept.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the
last return the columns of ``docs``.  ``run`` writes each stage's result to the
shared folder and reads it back as the next one's input, so that a failure
costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.bpe import encode_documents
from crashlens.llm.corpus import read_table, stage
from crashlens.llm.mixing import mix_documents
from crashlens.llm.near_documents import near_duplicate_documents
from crashlens.llm.personal_data import sanitise_documents
from crashlens.llm.quality import fit_on_labelled, quality_score


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores 0.3 or more."""
    return docs.where(quality_score(fit_on_labelled(spark, folder, docs), "text") >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row, one with the smallest id, of each group of near duplicates; ids may repeat or be NULL."""
    rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "near-duplicates")
    groups = near_duplicate_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data, and words that reveal it, generalised; ``n_chars`` follows the new text."""
    return sanitise_documents(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources mixed to weights 5, 2, 1; rows repeat as often as the mix takes them, up to three times."""
    return mix_documents(docs, weights=(5, 2, 1), max_repeats=3)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids``."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
