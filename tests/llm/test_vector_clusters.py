"""Clusters of whole-number vectors against plain Lloyd rounds in exact arithmetic."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from crashlens.llm.vector_clusters import cluster_vectors, embedding_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def plain_rounds(rows, clusters, rounds):
    vectors = [(vec_id, [math.floor(1024 * float(x)) for x in vector]) for vec_id, vector in rows]
    order = sorted(vectors, key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())
    centroids = [vector for _, vector in order[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        placed = [(nearest(vector)[1], vector) for _, vector in vectors]
        for k in range(len(centroids)):
            own = [vector for cluster, vector in placed if cluster == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((vec_id, *nearest(vector)[::-1]) for vec_id, vector in vectors), centroids


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(size=(60, 6)), np.repeat(rng.normal(size=(2, 6)), 30, axis=0), np.zeros((3, 6)), 1000 * rng.normal(size=(5, 6))])
    rows = [(n, vector.astype(np.float32).tolist()) for n, vector in enumerate(vectors)] + [(3, vectors[3].astype(np.float32).tolist())]
    odd = [(900, None), (901, [None] + [1.0] * 5), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0]), (905, [1e30] * 6)]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows + odd], SCHEMA).repartition(5)
    for clusters, rounds in ((8, 10), (3, 0), (200, 2)):
        placed, centroids = cluster_vectors(table, clusters=clusters, rounds=rounds, size=6)
        expected, expected_centroids = plain_rounds(rows, clusters, rounds)
        assert sorted(tuple(row) for row in placed.collect()) == expected
        assert [list(centroid) for centroid in centroids.values()] == expected_centroids


def test_cluster_totals_and_digests(spark, tmp_path):
    vectors = np.random.default_rng(4).normal(size=(50, 64)).astype(np.float32)
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = embedding_clusters(spark, str(tmp_path)).collect()
    expected, centroids = plain_rounds(rows, 8, 10)
    assert sorted((row["vec_id"], row["cluster"], row["distance"]) for row in found) == expected
    for row in found:
        assert row["inertia"] == sum(distance for *_, distance in expected)
        assert row["cluster_inertia"] == sum(distance for _, cluster, distance in expected if cluster == row["cluster"])
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[row["cluster"]])).encode()).hexdigest()


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert embedding_clusters(spark, str(tmp_path)).count() == 0
