"""Approximate nearest neighbours by inner product with an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.corpus import read_table
from crashlens.llm.multi_index import (
    Codebooks, cell_sizes, codebook_size, fit_codebooks, nearest_cells, query_packs, sample_vectors, scored, search_blocks,
    stage_vectors, usable, vector_packs,
)


def share_to_search(sample: np.ndarray, books: Codebooks, k: int, recall: float, probes: int = 256) -> float:
    """Share of the vectors that a search must look at to find ``recall`` of the true neighbours.

    Measured on the sample, whose vectors all differ: for ``probes`` of them, how
    many vectors lie in the cells walked up to the one that holds a true neighbour.
    """
    if len(sample) <= k + 1:
        return 1.0
    first, second = books.cells(sample)
    sizes = np.zeros((len(books.first), len(books.second)))
    np.add.at(sizes, (first, second), 1)
    queries = sample[:: max(1, len(sample) // probes)]
    truth = np.argsort(-(queries @ sample.T), axis=1)[:, : k + 1]
    to_first, to_second = (-half @ book.T for half, book in zip(books.halves(queries), (books.first, books.second)))
    distance = (to_first[:, :, None] + to_second[:, None, :]).reshape(len(queries), -1)
    order = distance.argsort(axis=1, kind="stable")
    held = np.empty_like(distance)
    np.put_along_axis(held, order, np.cumsum(sizes.ravel()[order], axis=1), axis=1)
    needed = np.take_along_axis(held, (first * len(books.second) + second)[truth], axis=1)
    return float(np.quantile(needed, recall)) / len(sample)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96, codewords: int = 32, sample_size: int = 20_000
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself left out.

    Both inputs have ``vec_id`` and ``embedding``; queries are rows of
    ``vectors``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score`` (in double precision); ties go to the smaller ``vec_id``.

    The codebooks and the share of vectors to search, set for ``recall``, come
    from at most ``sample_size`` different vectors; every vector is indexed.
    Copies find each other at once, so counting them would make the search look
    easier than it is for vectors without any.  Of equal
    vectors only the ``k + 1`` smallest ids can be among anyone's neighbours,
    so only those are indexed, and equal queries are searched once.  Rows that
    repeat an id are rows of their own, but never a neighbour of it.  NULL and
    zero vectors, NULL ids, vectors with NULL or non-finite components or of
    another length than most take no part.
    """
    good = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    smallest = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    indexed = stage_vectors(good.withColumn("copy", smallest).where(F.col("copy") <= k + 1), "nearest")
    different = indexed.where("copy = 1")
    sample = sample_vectors(different, sample_size)
    books = fit_codebooks(sample, codebook_size(different.count(), codewords))
    same_length = F.size("embedding") == books.size
    indexed = indexed.where(same_length)
    sizes = cell_sizes(indexed.where("copy = 1"), books)
    enough = share_to_search(sample, books, k, recall) * sizes.sum()

    def visits(asked: np.ndarray) -> np.ndarray:
        first, second = books.halves(asked)
        to_first, to_second = -first @ books.first.T, -second @ books.second.T
        cells = np.zeros((len(asked), *sizes.shape), bool)
        for query in range(len(asked)):
            cells[query][tuple(zip(*nearest_cells(to_first[query], to_second[query], sizes, enough)))] = True
        return cells

    def best(asked: dict[str, pa.Array], stored: dict[str, pa.Array]) -> Iterator[pa.RecordBatch]:
        query_ids, vector_ids = asked["vec_id"].to_numpy(), stored["vec_id"].to_numpy()
        for some, scores in scored(asked, stored, books):
            last = max(scores.shape[1] - k - 1, 0)
            good = (scores >= np.partition(scores, last, axis=1)[:, last, None]) & np.isfinite(scores)
            query, vector = np.nonzero(good)
            found = scores[query, vector]
            order = np.lexsort((vector_ids[vector], -found, query))
            query, vector, found = query[order], vector[order], found[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            kept = place <= k
            yield pa.record_batch(
                [pa.array(query_ids[some][query[kept]]), pa.array(vector_ids[vector[kept]]), pa.array(found[kept])],
                names=["searched_id", "vec_id", "score"],
            )

    asked = queries.where(usable("embedding") & F.col("vec_id").isNotNull() & same_length).select("vec_id", "embedding")
    searched = stage_vectors(asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")), "nearest")
    found = search_blocks(
        vector_packs(indexed.drop("copy"), books), query_packs(searched, books, visits), cell_sizes(indexed, books), searched.count(),
        best, "searched_id long, vec_id long, score double",
    )
    order = Window.partitionBy("searched_id").orderBy(F.desc("score"), "vec_id")
    lists = (
        found.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k + 1)
        .groupBy("searched_id")
        .agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    )
    by_vector = searched.withColumnRenamed("vec_id", "searched_id").join(lists, "searched_id").select("embedding", "found")
    others = F.slice(F.filter("found", lambda one: one["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.withColumnRenamed("vec_id", "query_id")
        .join(by_vector, "embedding")
        .select("query_id", F.posexplode(others).alias("place", "one"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", "one.score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth row, by ``vec_id``, among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
