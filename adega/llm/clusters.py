"""Clustering vectors around centroids with exact integer arithmetic.

Vectors are scaled to integers, so every distance is exact and a run gives
the same clusters however the rows are spread. Each vector keeps its dot product with every
centroid. When centroids move, a dot product changes only by the components that
did: a round multiplies the vectors by these differences alone, then compares
distances again. In later rounds most components stay as they are.

The sums that place new centroids are added up where the rows are. Only the
centroids themselves, a few rows, reach the driver between rounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adega.llm import tables

SCALE = 256
DIMENSIONS = 64
CENTROIDS = 40
ROUNDS = 5
SEED = 2
# Squared distances of scaled components up to here fit into 64 bits, for up to 64 components.
LARGEST = 1 << 27


def scaled(vectors: DataFrame, column: str, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """Vectors with exactly ``dimensions`` finite components, as integers ``floor(scale * x)`` in ``point``.

    Others are left out. A component so large that distances wouldn't fit into a long is an error.
    """
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    kept = vectors.where((F.size(column) == dimensions) & F.forall(column, usable))
    too_large = F.raise_error(F.lit(f"a vector has a component beyond {LARGEST // scale}"))
    whole = lambda x: F.when(F.abs(scale * x.cast("double")) <= LARGEST, F.floor(scale * x.cast("double"))).otherwise(too_large)
    return kept.withColumn("point", F.transform(column, lambda x: whole(x).cast("int")))


def _matrix(column: pa.ChunkedArray, width: int, kind: type) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def _moved(old: np.ndarray, new: np.ndarray):
    """A function on Arrow batches that brings dot products up to date and finds the nearest centroids.

    ``old`` and ``new`` hold the centroids by row. The batches carry ``point`` and ``dots``.
    """
    change = new - old
    touched = [np.flatnonzero(row) for row in change]
    norms = (new * new).sum(axis=1)

    def update(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            points = _matrix(rows["point"], new.shape[1], np.int64)
            dots = _matrix(rows["dots"], len(new), np.int64)
            for k, components in enumerate(touched):
                if len(components):
                    dots[:, k] += points[:, components] @ change[k, components]
            distances = (points * points).sum(axis=1)[:, None] - 2 * dots + norms
            nearest = distances.argmin(axis=1)  # the first of equal ones
            values = {
                "dots": pa.ListArray.from_arrays(np.arange(len(dots) + 1, dtype=np.int32) * len(new), dots.ravel()),
                "cluster": pa.array(nearest.astype(np.int32)),
                "distance": pa.array(distances[np.arange(len(dots)), nearest]),
            }
            for name, value in values.items():
                rows = rows.set_column(rows.column_names.index(name), name, value)
            yield from rows.to_batches()

    return update


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Component-wise floor of the mean of each cluster; a cluster without vectors keeps its centroid."""
    sums = [F.sum(F.get("point", F.lit(i)).cast("long")).alias(f"s{i}") for i in range(centroids.shape[1])]
    placed = centroids.copy()
    for row in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        placed[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(centroids.shape[1])]
    return placed


def cluster(points: DataFrame, start: Column, count: int = CENTROIDS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Assign rows with an integer ``point`` to clusters; return them and the final centroids.

    The ``count`` rows smallest in ``start`` (equal ones by their points; all rows, if fewer) are the
    first centroids, numbered in that order. Each round assigns every row to the nearest centroid, the
    lower number if equally near, and moves the centroids to the means. Then rows are assigned once more.
    Adds ``cluster`` and ``distance`` (squared); other columns stay, but for ``dots``, which is used up.
    """
    first = points.select(start.alias("start"), "point").orderBy(F.col("start").asc_nulls_last(), "point").limit(count).collect()
    rows = points.drop("dots", "cluster", "distance").withColumns(
        {
            "dots": F.array_repeat(F.lit(0).cast("long"), len(first)),
            "cluster": F.lit(0),
            "distance": F.lit(0).cast("long"),
        }
    )
    if not first:
        return rows.drop("dots"), np.zeros((0, 0), np.int64)
    new = np.array([row["point"] for row in first], np.int64)
    old = np.zeros_like(new)
    rows = tables.stored(rows, "clusters")
    for done in range(rounds + 1):
        # Each state of the dot products is a table of its own, so a lost executor costs one round at most.
        rows = tables.stored(rows.mapInArrow(_moved(old, new), rows.schema), "clusters")
        if done < rounds:
            old, new = new, _means(rows, new)
    return rows.drop("dots"), new


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance and inertia of every usable vector, with a digest of its centroid."""
    points = scaled(tables.embeddings(spark, folder), "embedding").select("vec_id", "point")
    draw = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256)
    assigned, centroids = cluster(points, draw)
    texts = [(k, ",".join(map(str, row))) for k, row in enumerate(centroids.tolist())]
    digests = spark.createDataFrame(texts, "cluster int, centroid string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per centroid.
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    about = F.broadcast(inertia.join(digests, "cluster"))
    return assigned.join(about, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )
