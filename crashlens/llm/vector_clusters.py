"""Centroid clustering of integer vectors, with stored pivot distances that rule centroids out.

Lloyd's algorithm compares every vector with every centroid in every round.  A
pivot table saves most of that work: each vector's distances to a few fixed
pivots are worked out once and stored with it.  By the triangle inequality, the
difference between a vector's and a centroid's distance to any pivot is a lower
bound of the distance between the two.  Only centroids whose bound does not
exceed the distance to the most promising one are compared exactly, in whole
numbers, so results do not depend on the order of the vectors.

The pivots are the first centroids: later ones stay near them, which keeps the
bounds tight.  What reaches the driver is one sum per centroid and round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.corpus import read_table, stage

#: Components from here on, after scaling, would let squared distances exceed 64 bits.
LARGEST_COMPONENT = 1 << 27
#: Covers the rounding of square roots when bounds are compared, relative to the distances.
ROUNDING = 1e-12


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: ``floor(scale * x)`` of each component of the usable embeddings.

    Embeddings of another length, NULL ones and those with a NULL, non-finite
    or too large component are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST_COMPONENT))
    kept = vectors.where((F.size("embedding") == size) & F.coalesce(usable, F.lit(False)))
    return kept.select("vec_id", scaled.cast("array<int>").alias("vector"))


def exact_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances in whole numbers."""
    return ((vectors - centroid) ** 2).sum(1)


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number on ties, and its squared distance."""
    between = np.sqrt(np.stack([exact_distances(centroids, pivot) for pivot in pivots], axis=1).astype(float))
    bounds = np.zeros((len(vectors), len(centroids)))
    for pivot in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, pivot, None] - between[:, pivot]), out=bounds)
    bounds -= ROUNDING * (to_pivots.max(1)[:, None] + between.max())
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    promising = bounds.argmin(1)
    for number, centroid in enumerate(centroids):
        own = np.flatnonzero(promising == number)
        distances[own, number] = exact_distances(vectors[own], centroid)
    within = np.sqrt(distances.min(1).astype(float)) * (1 + ROUNDING)
    for number, centroid in enumerate(centroids):
        surviving = np.flatnonzero((bounds[:, number] <= within) & (promising != number))
        distances[surviving, number] = exact_distances(vectors[surviving], centroid)
    nearest = distances.argmin(1)
    return nearest, distances[np.arange(len(vectors)), nearest]


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with ``to_pivots``, the distances to all pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch["vector"], pivots.shape[1]).astype(np.int64)
            distances = np.sqrt(np.stack([exact_distances(own, pivot) for pivot in pivots], axis=1).astype(float))
            ends = pa.array(np.arange(len(own) + 1) * len(pivots), pa.int32())
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, distances.ravel())], names=["vec_id", "vector", "to_pivots"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(measure, f"vec_id {kind}, vector array<int>, to_pivots array<double>")


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: str = "3"
) -> tuple[DataFrame, dict[int, tuple[int, ...]]]:
    """Assign every usable vector to one of ``clusters`` centroids after ``rounds`` of Lloyd's algorithm.

    ``vectors`` has ``vec_id`` and ``embedding``; components are taken as whole
    numbers, ``floor(scale * x)``.  The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id``.  A round assigns each vector to the
    nearest centroid, the smaller number on ties, and moves each centroid to
    the floor of its vectors' mean; one without vectors stays.

    Returns the assignments (``vec_id``, ``cluster``, ``distance``, squared),
    one row per usable row, repeats included, and the final centroids by
    number.  Unusable vectors are those of :func:`whole_vectors`.  Fewer
    vectors than ``clusters`` make as many centroids; none make none.
    """
    whole = whole_vectors(vectors, size, scale)
    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(chosen.asc_nulls_last(), "vector").limit(clusters).collect()
    pivots = np.array([row["vector"] for row in first], np.int64).reshape(-1, size)
    table = stage(with_pivot_distances(whole, pivots), "clusters")
    centroids = pivots.copy()

    def assigned(centroids: np.ndarray) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            own = _matrix(batch["vector"], size).astype(np.int64)
            return own, *nearest_centroids(own, _matrix(batch["to_pivots"], len(pivots)), centroids, pivots)

        return assign

    for _ in range(rounds):
        for number, mean in _means(table, assigned(centroids), size).items():
            centroids[number] = mean

    assign = assigned(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch for batch in batches if batch.num_rows):
            _, nearest, distance = assign(batch)
            yield pa.record_batch([batch["vec_id"], pa.array(nearest, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    placed = stage(table.mapInArrow(place, f"vec_id {kind}, cluster int, distance long"), "clusters")
    return placed, {number: tuple(centroid) for number, centroid in enumerate(centroids.tolist())}


def _means(table: DataFrame, assign: Callable, size: int) -> dict[int, list[int]]:
    """The floor of the mean of each centroid's vectors, by number; centroids without vectors are absent."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch for batch in batches if batch.num_rows):
            own, nearest, _ = assign(batch)
            numbers, counts = np.unique(nearest, return_counts=True)
            sums = [own[nearest == number].sum(0) for number in numbers]
            yield pa.record_batch(
                [pa.array(numbers, pa.int32()), pa.array(counts), pa.array(sums, pa.list_(pa.int64()))], names=["cluster", "vectors", "sums"]
            )

    partial = table.mapInArrow(add_up, "cluster int, vectors long, sums array<long>")
    totals = [F.sum(F.col("sums")[place].cast("decimal(38,0)")).alias(f"sum_{place}") for place in range(size)]
    rows = partial.groupBy("cluster").agg(F.sum("vectors").alias("vectors"), *totals).collect()
    return {row["cluster"]: [int(row[f"sum_{place}"]) // row["vectors"] for place in range(size)] for row in rows}


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All usable ``embeddings`` in eight clusters, with each cluster's and the whole table's inertia."""
    placed, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    inertia = {row[0]: int(row[1]) for row in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    described = [
        (number, inertia.get(number, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in centroids.items()
    ]
    clusters = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
