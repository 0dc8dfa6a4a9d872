"""Clusters of vectors, against the same rounds on whole arrays."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.errors import PySparkException

from adega.llm import clusters


def expected(vectors: dict) -> set[tuple]:
    points = {k: [int(np.floor(256 * x)) for x in v] for k, v in vectors.items()}
    order = sorted(points, key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())
    centroids = [points[k] for k in order[:40]]

    def assign():
        found = {}
        for k, p in points.items():
            distances = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids]
            found[k] = (distances.index(min(distances)), min(distances))
        return found

    for _ in range(5):
        found = assign()
        for c in range(len(centroids)):
            mine = [points[k] for k, (near, _) in found.items() if near == c]
            if mine:
                centroids[c] = [sum(column) // len(mine) for column in zip(*mine)]
    found = assign()
    total = sum(d for _, d in found.values())
    return {
        (k, c, d, sum(e for near, e in found.values() if near == c), total,
         hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for k, (c, d) in found.items()
    }


@pytest.mark.parametrize("count", [260, 7, 0])
def test_clusters_equal_brute_force(spark, scratch, count):
    rng = np.random.default_rng(count)
    vectors = {i * 3: v for i, v in enumerate((rng.normal(size=(count, 64)) * 0.3).astype(np.float32).tolist())}
    # Copies of one vector leave clusters empty; one is far from all others.
    vectors |= {k: vectors[3] for k in list(vectors)[20:90]}
    if count > 200:
        vectors[600] = [-4000.25] * 64
    odd = [None, [], [0.5] * 63, [0.5] * 65, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [None] + [0.0] * 63]
    rows = list(vectors.items()) + list(enumerate(odd, 10_000))
    folder = f"{scratch}/clusters{count}"
    schema = "vec_id long, embedding array<float>"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    found = clusters.run(spark, folder).collect()
    assert {tuple(r) for r in found} == expected(vectors) and len(found) == len(vectors)


def test_components_too_large_for_exact_distances_are_an_error(spark):
    rows = spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<float>")
    with pytest.raises(PySparkException, match="component beyond"):
        clusters.scaled(rows, "embedding").select("point").collect()
