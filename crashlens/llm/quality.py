"""Text quality from compression with two dictionaries.

One zstandard dictionary is built from text labelled good, one from text
labelled bad.  Text that the good dictionary compresses better than the bad one
resembles good text.  The difference in compressed size per byte, beside the
compressed size itself, is calibrated to a probability.

Fitting uses a bounded sample of labelled rows; scoring covers whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.corpus import read_table

#: Bytes compressed at a time, so that the dictionary matters throughout a long text.
CHUNK_BYTES = 2048


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the calibration."""

    good: bytes
    bad: bytes
    trained: bool
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        kind = zstandard.DICT_TYPE_FULLDICT if self.trained else zstandard.DICT_TYPE_RAWCONTENT
        return [
            zstandard.ZstdCompressor(
                level=3, dict_data=zstandard.ZstdCompressionDict(data, dict_type=kind),
                write_content_size=False, write_dict_id=False,
            )
            for data in (self.good, self.bad)
        ]


def compression_features(texts: pd.Series, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Per text: (bad size - good size) / bytes, and good size / bytes; zeros for empty texts."""
    features = np.zeros((len(texts), 2))
    for row, text in enumerate(texts):
        data = (text or "").encode()
        if data:
            chunks = [data[start : start + CHUNK_BYTES] for start in range(0, len(data), CHUNK_BYTES)]
            good, bad = (sum(len(c.compress(chunk)) for chunk in chunks) for c in compressors)
            features[row] = (bad - good) / len(data), good / len(data)
    return features


def _features_udf(model: QualityModel):
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = model.compressors()
        for texts in batches:
            yield pd.Series(list(compression_features(texts, compressors)))

    return features


def _train_dictionaries(good: list[bytes], bad: list[bytes], size: int) -> tuple[bytes, bytes, bool]:
    """Trained dictionaries, or the samples themselves where they are too few to train on."""
    try:
        return *(zstandard.train_dictionary(size, pieces).as_bytes() for pieces in (good, bad)), True
    except zstandard.ZstdError:
        return *(b"\n".join(pieces)[-size:].rjust(8) for pieces in (good, bad)), False


def _calibrate(features: np.ndarray, label: np.ndarray, share_good: float) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, each class weighted to its share among all labels."""
    inputs = np.column_stack([np.ones(len(features)), features])
    n_good = max(label.sum(), 1)
    weight = np.where(label == 1, share_good / n_good, (1 - share_good) / max(len(label) - n_good, 1)) * len(label)
    beta = np.zeros(3)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        slope = inputs.T @ (weight * (label - chance)) - 1e-2 * beta
        curve = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(3)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -50, 50)
    return tuple(float(b) for b in beta)


def fit_quality(
    docs: DataFrame, labels: DataFrame, per_class: int = 3000, piece_chars: int = 2000, dictionary_bytes: int = 110_000
) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of either class.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Half of the
    sample gives the dictionaries one piece of ``piece_chars`` characters per
    document, the other half, whole, the calibration.  Where either class has
    no text to learn from, every score is the share of good labels, or 0.5
    without labels.
    """
    labels = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    counts = {row["quality"]: row["count"] for row in labels.groupBy("quality").count().collect()}
    share_good = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    order = F.xxhash64("doc_id")
    sample = labels.where("quality = 1").orderBy(order).limit(per_class).unionByName(
        labels.where("quality = 0").orderBy(order).limit(per_class)
    )
    texts = docs.select("doc_id", "text").where(F.length("text") > 0).join(F.broadcast(sample), "doc_id")
    for_dictionary = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - piece_chars, F.lit(1)))
    pieces = texts.where(for_dictionary).select("quality", F.substring("text", start, F.lit(piece_chars)).alias("piece"))
    samples: dict[int, list[bytes]] = {0: [], 1: []}
    for row in pieces.orderBy(F.xxhash64("piece"), "piece").collect():
        samples[row["quality"]].append(row["piece"].encode())
    odds = float(np.log((share_good + 1e-9) / (1 - share_good + 1e-9)))
    if not samples[0] or not samples[1]:
        return QualityModel(b" " * 8, b" " * 8, False, (odds, 0.0, 0.0))
    model = QualityModel(*_train_dictionaries(samples[1], samples[0], dictionary_bytes))
    measured = texts.where(~for_dictionary).select("quality", _features_udf(model)("text").alias("features"))
    rows = sorted((row["quality"], *row["features"]) for row in measured.collect())
    if len({row[0] for row in rows}) < 2:
        return QualityModel(model.good, model.bad, model.trained, (odds, 0.0, 0.0))
    table = np.array(rows)
    return QualityModel(model.good, model.bad, model.trained, _calibrate(table[:, 1:], table[:, 0], share_good))


def quality_score(model: QualityModel, text: str | Column) -> Column:
    """Probability, 0 to 1, that a text is good; empty and NULL texts get the calibration's constant."""
    constant, difference, size = model.weights
    features = _features_udf(model)(text)
    return 1 / (1 + F.exp(-(constant + difference * features[0] + size * features[1])))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of all documents whose labels no model learns from."""
    remainder = F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5
    return F.coalesce(remainder == 0, F.lit(False))


def fit_on_labelled(spark: SparkSession, folder: str, docs: DataFrame) -> QualityModel:
    """The model for ``docs`` from the folder's ``labels``, without the held-out fifth."""
    return fit_quality(docs, read_table(spark, folder, "labels").where(~held_out()))


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """``score`` of every text of ``documents`` and ``predicted``: 1 from ``threshold`` on, else 0."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", quality_score(fit_on_labelled(spark, folder, docs), "text").alias("score"))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
