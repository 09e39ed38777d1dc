"""Near-duplicate embeddings with an inverted multi-index.

A vector in the cell of another centroid is at least as far away as the plane
halfway between the two centroids.  The cells are walked by the sum of those
squared distances for both halves.  The plane lies between the two vectors of a
pair, so the sums of their two walks add up to at most their squared distance,
2 - 2 * cosine for unit vectors.  One of the walks therefore meets the other
vector within 1 - cosine, and no link is lost, however the vectors are spread.
Found pairs are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.components import smallest_linked
from crashlens.llm.corpus import read_table, stage
from crashlens.llm.multi_index import (
    cell_sizes, codebook_size, fit_codebooks, matrix, nearest_cells, query_packs, sample_vectors, scored, search_blocks,
    squared_distances, stage_vectors, usable, vector_packs,
)
from crashlens.plans.linkage import connected_components

#: Added to the walk's limit, well above the rounding errors of the distances.
ROUNDING = 1e-6
#: Planes between centroids closer than this are too inexact to keep anything apart.
LEAST_APART = 1e-4


def least_squared_distance(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """How near (squared) any vector in each centroid's cell can be to each point."""
    to_centroids = squared_distances(points, centroids)
    nearest = to_centroids.argmin(1)
    apart = np.sqrt(squared_distances(centroids, centroids))[nearest]
    beyond = to_centroids - to_centroids[np.arange(len(points)), nearest][:, None]
    return (beyond / np.maximum(2 * apart, LEAST_APART) * (apart > LEAST_APART)) ** 2


def unit(vector: str) -> F.Column:
    """The vector at length 1.  The norm is an inner function's argument, so it is worked out once, not per component."""
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    return F.transform(F.array(norm), lambda length: F.transform(vector, lambda x: x.cast("double") / length))[0]


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.95, codewords: int = 64, sample_size: int = 20_000
) -> DataFrame:
    """Links between vectors of at least ``cosine``, and their connected components.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns one row per row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest ``vec_id`` that links lead to) and ``kept`` (whether that is its
    own).  Rows that repeat a vector are compared once and counted each.  NULL
    and zero vectors, vectors with NULL or non-finite components or of another
    length than most, and rows without an id link with nothing.

    The codebooks come from at most ``sample_size`` vectors; every vector is
    indexed and searched for, and every link is found.
    """
    rows = vectors.select("vec_id", "embedding")
    good = rows.where(usable("embedding") & F.col("vec_id").isNotNull())
    distinct = good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    distinct = stage_vectors(distinct, "near-vectors")
    units = distinct.select("vec_id", "copies", unit("embedding").alias("embedding"))
    books = fit_codebooks(sample_vectors(units, sample_size), codebook_size(distinct.count(), codewords))
    units = units.where(F.size("embedding") == books.size)
    farthest = 1 - cosine + ROUNDING

    def distances(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = books.halves(points)
        return least_squared_distance(first, books.first), least_squared_distance(second, books.second)

    def visits(asked: np.ndarray) -> np.ndarray:
        to_first, to_second = distances(asked)
        cells = np.zeros((len(asked), len(books.first), len(books.second)), bool)
        for query in range(len(asked)):
            cells[query][tuple(zip(*nearest_cells(to_first[query], to_second[query], farthest=farthest)))] = True
        return cells

    def link(asked: dict[str, pa.Array], stored: dict[str, pa.Array]) -> Iterator[pa.RecordBatch]:
        vector_ids, copies = stored["vec_id"].to_numpy(), stored["copies"].to_numpy()
        vectors = matrix(stored["embedding"], books.size)
        for chunk, scores in scored(asked, stored, books):
            query_ids = asked["vec_id"].to_numpy()[chunk]
            links = (scores >= cosine) & (query_ids[:, None] != vector_ids)
            some, others = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
            links = links[np.ix_(some, others)]
            first, second = books.cells(matrix(asked["embedding"], books.size)[chunk][some])
            to_first, to_second = distances(vectors[others])
            met_back = (to_first[:, first] + to_second[:, second]).T <= farthest
            counts = links @ copies[others]
            counts_back = asked["copies"].to_numpy()[chunk][some] @ (links & ~met_back)
            to_rows, to_columns = smallest_linked(links, query_ids[some], vector_ids[others])
            yield pa.record_batch(
                [
                    pa.array(np.concatenate([query_ids[some], vector_ids[others]])),
                    pa.array(np.concatenate([to_rows, to_columns])),
                    pa.array(np.concatenate([counts, counts_back])),
                ],
                names=["src", "dst", "links"],
            )

    packs = vector_packs(units, books), query_packs(units, books, visits)
    linked = search_blocks(*packs, cell_sizes(units, books), distinct.count(), link, "src long, dst long, links long")
    found = stage(linked, "near-vectors")
    counts = found.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("src", "dst").distinct())
    described = (
        distinct.join(counts, distinct["vec_id"] == counts["node"], "left")
        .drop("node")
        .join(components, distinct["vec_id"] == components["node"], "left")
        .select(
            F.col("embedding").alias("vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "vec_id").alias("component"),
        )
    )
    linked_rows = good.join(described, F.col("embedding") == F.col("vector")).select("vec_id", "links", "component")
    takes_part = usable("embedding") & F.col("vec_id").isNotNull()
    alone = rows.where(~takes_part).select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("component"))
    return linked_rows.unionByName(alone).select(
        "vec_id",
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all ``embeddings`` with a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"), cosine=0.95)
