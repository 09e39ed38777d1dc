"""An inverted multi-index over vectors, in blocks that Spark joins.

The two halves of a vector are quantised by codebooks of their own.  Their
product is a fine grid of cells from two small codebooks, and the distance of a
query to a cell is the sum of its halves' distances to two centroids.

Vectors travel in packs: all vectors of one task whose first half has the same
centroid.  Packs of one centroid meet in blocks of bounded size, and a search
sends each query to the blocks that hold its cells.  What a block finds for a
query leaves the task as one list.  Codebooks grow with the table, so that
cells hold fewer of its vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.corpus import stage
from crashlens.llm.packing import pack, single_rows, unpack

#: Vectors that a task packs at least, so that packs do not multiply with the number of tasks.
TASK_VECTORS = 4096
#: Vectors and queries that meet in one block, about.
BLOCK_VECTORS = 1 << 16
BLOCK_QUERIES = 1 << 16
#: Scores that a task works out at a time.
SCORES = 1 << 22


@dataclass(frozen=True)
class Codebooks:
    """One matrix of centroids for either half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @property
    def size(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.first.shape[1]], vectors[:, self.first.shape[1] :]

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of either half."""
        first, second = self.halves(vectors)
        return squared_distances(first, self.first).argmin(1), squared_distances(second, self.second).argmin(1)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    products = points @ centroids.T
    return np.maximum((points**2).sum(1)[:, None] - 2 * products + (centroids**2).sum(1), 0)


def usable(vector: str | Column) -> Column:
    """True for vectors that take part: not NULL, not all zero, every component a finite number."""
    column = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(column, lambda x: x != 0), F.lit(False))


def sample_vectors(vectors: DataFrame, most: int) -> np.ndarray:
    """About ``most`` vectors, chosen by hash, of the length that most of them have; all if there are no more.

    Tasks send only what lies below a threshold worked out from the number of
    vectors, so what reaches the driver does not grow with the table.
    """
    count = vectors.count()
    if count > most:
        share = int(most / count * (1 << 62))
        vectors = vectors.where(F.shiftrightunsigned(F.xxhash64("embedding"), 2) < share)
    rows = vectors.select("embedding").orderBy(F.xxhash64("embedding")).collect()
    lengths = [len(row[0]) for row in rows]
    length = max(set(lengths), key=lambda n: (lengths.count(n), n)) if rows else 2
    return np.array([row[0] for row in rows if len(row[0]) == length], dtype=float).reshape(-1, length)


def codebook_size(vectors: int, least: int) -> int:
    """Centroids per half for a table of that many vectors."""
    return max(least, int(2.5 * vectors**0.25))


def fit_codebooks(sample: np.ndarray, codewords: int, rounds: int = 15) -> Codebooks:
    """Cluster the halves of a sample separately with Lloyd's algorithm."""

    def centroids(points: np.ndarray) -> np.ndarray:
        distinct = np.unique(points, axis=0)
        if not len(distinct):
            return np.zeros((1, points.shape[1]))
        chosen = np.random.default_rng(0).choice(len(distinct), min(codewords, len(distinct)), replace=False)
        centres = distinct[chosen].copy()
        for _ in range(rounds):
            nearest = squared_distances(points, centres).argmin(1)
            for k in np.unique(nearest):
                centres[k] = points[nearest == k].mean(0)
        return centres

    middle = sample.shape[1] // 2
    return Codebooks(centroids(sample[:, :middle]), centroids(sample[:, middle:]))


def nearest_cells(
    first: np.ndarray, second: np.ndarray, sizes: np.ndarray | None = None, enough: float = np.inf, farthest: float = np.inf
) -> list[tuple[int, int]]:
    """Cells in the order of the sum of two distances, up to the sum ``farthest``.

    With ``sizes``, the vectors per cell, the walk also ends once its cells
    hold ``enough`` vectors.

    The multi-sequence walk: a heap holds the frontier of the grid whose rows
    and columns are sorted by distance, so no cell is looked at before its turn.
    """
    rows, columns = first.argsort(kind="stable").tolist(), second.argsort(kind="stable").tolist()
    frontier = [(first[rows[0]] + second[columns[0]], 0, 0)]
    visited, held = [], 0.0
    while frontier and held < enough:
        distance, i, j = heapq.heappop(frontier)
        if distance > farthest:
            break
        visited.append((rows[i], columns[j]))
        held += 0 if sizes is None else sizes[rows[i], columns[j]]
        if j + 1 < len(columns):
            heapq.heappush(frontier, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(frontier, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return visited


def stage_vectors(vectors: DataFrame, name: str) -> DataFrame:
    """``vectors`` staged, and read back by tasks that hold enough of them to fill their packs."""
    staged = stage(vectors, name)
    return staged.coalesce(max(1, -(-staged.count() // TASK_VECTORS)))


def matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)


def vector_packs(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Every vector once: ``first`` (centroid of the first half) and a pack sorted by the second.

    ``vectors`` has ``vec_id`` and ``embedding``, all usable and of one length;
    more columns travel along.
    """

    def to_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, second = books.cells(matrix(batch["embedding"], books.size))
                order = np.lexsort((second, first))
                centroids, starts = np.unique(first[order], return_index=True)
                packs = []
                for start, end in zip(starts, [*starts[1:], len(order)]):
                    own = pa.array(order[start:end])
                    packs.append(
                        pack(
                            second=pa.array(second[order[start:end]]),
                            **{name: batch[name].take(own) for name in batch.schema.names},
                        )
                    )
                yield pa.record_batch([pa.array(centroids, pa.int32()), pa.array(packs)], names=["first", "vectors"])

    return vectors.mapInArrow(to_packs, "first int, vectors binary")


def query_packs(
    queries: DataFrame, books: Codebooks, visits: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Each query once for every centroid of the first half that it visits.

    ``visits`` maps a matrix of queries to a boolean array (query, first,
    second) of the cells to search.  More columns travel along.
    """

    def to_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, min(1024, (1 << 26) // (len(books.first) * len(books.second))))
        for batch in (batch.slice(start, step) for batch in batches for start in range(0, batch.num_rows, step)):
            cells = visits(matrix(batch["embedding"], books.size))
            centroids = np.flatnonzero(cells.any(axis=(0, 2)))
            packs = []
            for k in centroids:
                own = np.flatnonzero(cells[:, k].any(1))
                packs.append(
                    pack(
                        seconds=pa.array(list(np.packbits(cells[own, k], axis=1))),
                        **{name: batch[name].take(pa.array(own)) for name in batch.schema.names},
                    )
                )
            yield pa.record_batch([pa.array(centroids, pa.int32()), pa.array(packs, pa.binary())], names=["first", "queries"])

    return queries.mapInArrow(to_packs, "first int, queries binary")


def cell_sizes(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """How many of ``vectors`` lie in each cell of the grid."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = books.cells(matrix(batch["embedding"], books.size))
            cells, counts = np.unique(first * len(books.second) + second, return_counts=True)
            yield pa.record_batch([pa.array(cells), pa.array(counts)], names=["cell", "vectors"])

    sizes = np.zeros(len(books.first) * len(books.second))
    counted = vectors.select("embedding").mapInArrow(count, "cell long, vectors long")
    for row in counted.groupBy("cell").agg(F.sum("vectors").alias("vectors")).collect():
        sizes[row["cell"]] = row["vectors"]
    return sizes.reshape(len(books.first), len(books.second))


def search_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    sizes: np.ndarray,
    n_queries: int,
    search: Callable[[dict[str, pa.Array], dict[str, pa.Array]], Iterator[pa.RecordBatch]],
    returns: str,
) -> DataFrame:
    """Let packs of queries meet all vectors they visit, block by block.

    ``vectors`` and ``queries`` are packs; ``sizes`` has the vectors per cell.
    A centroid with many vectors has several blocks of them, and many queries
    are dealt over several copies of each block.  ``search(queries, vectors)`` gets
    a pack of queries and a whole block, and returns batches of ``returns``.
    """
    parts = F.array(*(F.lit(int(n // BLOCK_VECTORS) + 1) for n in sizes.sum(1)))
    parts, turns = F.get(parts, F.col("first")), F.lit(n_queries // BLOCK_QUERIES + 1)
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    stored = vectors.withColumn("part", F.pmod(F.xxhash64("vectors"), parts).cast("int")).withColumn("turn", every(turns))
    asked = queries.withColumn("turn", F.pmod(F.xxhash64("queries"), turns).cast("int")).withColumn("part", every(parts))
    both = stored.unionByName(asked, allowMissingColumns=True).select("first", "part", "turn", "vectors", "queries")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, packs, block = None, [], None
        for row in single_rows(batches):
            if (own := (row["first"], row["part"], row["turn"])) != key:
                key, packs, block = own, [], None
            if row["vectors"] is not None:
                packs.append(unpack(row["vectors"]))
            elif packs:
                block = block or {name: pa.concat_arrays([pack[name] for pack in packs]) for name in packs[0]}
                yield from search(unpack(row["queries"]), block)

    order = ("first", "part", "turn", F.col("queries").isNotNull())
    return both.repartition("first", "part", "turn").sortWithinPartitions(*order).mapInArrow(meet, returns)


def scored(
    queries: dict[str, pa.Array], vectors: dict[str, pa.Array], books: Codebooks
) -> Iterator[tuple[slice, np.ndarray]]:
    """Some queries at a time, and their inner products with all vectors; -inf in cells not visited."""
    asked, stored = matrix(queries["embedding"], books.size), matrix(vectors["embedding"], books.size)
    wanted = np.unpackbits(np.array(queries["seconds"].to_pylist(), np.uint8), axis=1).astype(bool)
    second = vectors["second"].to_numpy()
    step = max(1, SCORES // max(1, len(stored)))
    for start in range(0, len(asked), step):
        some = slice(start, min(start + step, len(asked)))
        yield some, np.where(wanted[some][:, second], asked[some] @ stored.T, -np.inf)
