"""Exact nearest vectors by inner product, with a metric tree.

Vectors become whole numbers (``scale`` times each component, rounded down), so
that scores are exact. An inner product is no distance, but it orders vectors as the
Euclidean distance does once every vector has one more component that brings it to the same
length. In that space the vectors hang from routing vectors, each from its
nearest, in pages of bounded size. Each page keeps its covering radius and each
vector the distance to its parent.

A search visits pages from the most promising on. By the triangle inequality
the stored distances bound every score from above: pages, and vectors within a
page, that cannot reach a query's k-th best score so far are passed over
without computing it.

Queries meet vectors in cells of a grid: some queries, some pages. A cell
has a bounded size and returns the best k of its queries, which are then merged.

Vectors so long that floating point would round their scores hang from no routing vector. They
are compared with every query, and as queries with every vector, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adega.llm import tables

SCALE = 64
ROUTES = 64
PAGE = 1024
CELL_ROWS = 16_384
CELL_QUERIES = 4_096
# Floating point gives exact scores for two vectors whose squared lengths are at most this.
LONGEST = 2.0**52
UNROUTED = -1
HIGHEST_SCORE = 2**63 - 1


def _whole(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` (whole numbers) of the vectors that can take part."""
    scaled = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector_column), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    valid = vectors.where(F.col(vector_column).isNotNull()).where(finite)
    return valid.select(F.col(id_column).alias("id"), scaled.alias("vector"))


def _matrix(rows: list[bytes] | pd.Series, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows), dtype="<f8").reshape(len(rows), size)


def _hang(vectors: DataFrame, routes: np.ndarray, longest: float) -> DataFrame:
    """Give every vector its parent (the nearest routing vector) and the distance to it."""
    extra = np.sqrt(np.maximum(0, longest - (routes**2).sum(axis=1)))

    def hung(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            lengths = (rows**2).sum(axis=1)
            routed = lengths <= LONGEST
            own = np.sqrt(np.maximum(0, longest - lengths))
            nearness = rows @ routes.T + own[:, None] * extra
            parent = nearness.argmax(axis=1)
            apart = np.sqrt(np.maximum(0, 2 * longest - 2 * nearness[np.arange(len(rows)), parent]))
            parent, apart = np.where(routed, parent, UNROUTED), np.where(routed, apart, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(parent), pa.array(apart), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["id", "parent", "apart", "vector"],
            )

    return vectors.mapInArrow(hung, "id long, parent long, apart double, vector binary")


def exact_scores(asked: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of two sets of whole-numbered vectors; those beyond a long become the nearest long."""
    long_asked, long_rows = ((side**2).sum(axis=1) > LONGEST for side in (asked, rows))
    if not long_asked.any() and not long_rows.any():
        return (asked @ rows.T).astype(np.int64)

    def in_whole_numbers(some: np.ndarray, others: np.ndarray) -> np.ndarray:
        reach = np.sqrt((some**2).sum(axis=1).max(initial=1) * (others**2).sum(axis=1).max(initial=1))
        if reach < 2**62:
            return some.astype(np.int64) @ others.astype(np.int64).T
        some, others = (np.array([[int(x) for x in row] for row in side.tolist()], dtype=object) for side in (some, others))
        return np.clip(some @ others.T, -HIGHEST_SCORE, HIGHEST_SCORE).astype(np.int64)

    scores = np.zeros((len(asked), len(rows)), dtype=np.int64)
    short_asked, short_rows = np.flatnonzero(~long_asked), np.flatnonzero(~long_rows)
    scores[np.ix_(short_asked, short_rows)] = asked[short_asked] @ rows[short_rows].T
    if long_asked.any():
        scores[long_asked] = in_whole_numbers(asked[long_asked], rows)
    if long_rows.any() and len(short_asked):
        scores[np.ix_(short_asked, np.flatnonzero(long_rows))] = in_whole_numbers(asked[short_asked], rows[long_rows])
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        if len(equal) > k - len(above):
            wanted = k - len(above)
            equal = equal[np.argpartition(ids[equal], wanted - 1)[:wanted]]
        places = np.concatenate([above, equal])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], ~scores[places]))]


def search_cell(
    queries: pd.DataFrame, rows: pd.DataFrame, routes: np.ndarray, longest: float, k: int
) -> pd.DataFrame:
    """Best k rows for each query, among the pages of one cell."""
    size = routes.shape[1]
    asked = _matrix(queries["vector"], size)
    query_ids = queries["id"].to_numpy()
    lengths = (asked**2).sum(axis=1)
    # Distance from each query to each routing vector, in the space with one more component.
    to_route = np.sqrt(np.maximum(0, lengths[:, None] + longest - 2 * asked @ routes.T))
    best_scores = [np.zeros(0, dtype=np.int64)] * len(asked)
    best_ids = [np.zeros(0, dtype=np.int64)] * len(asked)
    least = np.full(len(asked), -HIGHEST_SCORE)
    slack = 1e-3 + 1e-6 * np.sqrt(longest)

    pages = [p.sort_values("apart") for _, p in rows.groupby(["parent", "page"])]
    parents = [int(p["parent"].iloc[0]) for p in pages]
    radii = [float(p["apart"].iloc[-1]) for p in pages]
    nearest = [to_route[:, r].mean() - radius if r != UNROUTED else 0 for r, radius in zip(parents, radii, strict=True)]
    for at in np.argsort(nearest):
        page = pages[at]
        near = to_route[:, parents[at]] if parents[at] != UNROUTED else np.zeros(len(asked))
        # A score s means a squared distance of lengths + longest - 2 s; a little slack covers rounding.
        reach = np.sqrt(np.maximum(0, lengths + longest - 2.0 * least)) * (1 + 1e-9) + slack
        reach[(lengths > LONGEST) | (parents[at] == UNROUTED)] = np.inf
        apart = page["apart"].to_numpy()
        visiting = np.flatnonzero((near - reach <= apart[-1]) & (near + reach >= apart[0]))
        if not len(visiting):
            continue
        first = np.searchsorted(apart, (near - reach)[visiting].min(), "left")
        last = np.searchsorted(apart, (near + reach)[visiting].max(), "right")
        ids = page["id"].to_numpy()[first:last]
        scores = exact_scores(asked[visiting], _matrix(page["vector"].iloc[first:last], size))
        for q, found in zip(visiting, scores, strict=True):
            good = np.flatnonzero((found >= least[q]) & (ids != query_ids[q]))
            if len(good):
                all_scores = np.concatenate([best_scores[q], found[good]])
                all_ids = np.concatenate([best_ids[q], ids[good]])
                places = _best(all_scores, all_ids, k)
                best_scores[q], best_ids[q] = all_scores[places], all_ids[places]
                if len(places) == k:
                    least[q] = best_scores[q][-1]
    counts = [len(b) for b in best_ids]
    return pd.DataFrame(
        {
            "query_id": np.repeat(query_ids, counts),
            "id": np.concatenate([*best_ids, np.zeros(0, dtype=np.int64)]),
            "score": np.concatenate([*best_scores, np.zeros(0, dtype=np.int64)]),
        }
    )


def top_k(
    vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding",
    scale: int = SCALE,
) -> DataFrame:
    """The k vectors of highest inner product for every query, found exactly.

    ``is_query`` marks the rows of ``vectors`` to search for; every row is a
    candidate, except for the query's own id. Result: ``query_id``, ``rank``
    (from 1), the id and ``score``; ties go to the smaller id; fewer than k
    rows if there are fewer candidates. Vectors that are null, empty or of another length than
    most, or hold null or non-finite components, take no part. Scaled components and scores
    beyond a long count as the nearest long.
    """
    spark = vectors.sparkSession
    whole = _whole(vectors.where(F.col(id_column).isNotNull()), id_column, vector_column, scale)
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    found = whole.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.when(norm <= LONGEST, norm)).alias("longest")
    )
    common = found.where("size > 0").orderBy(F.desc("rows"), "size").first()
    if common is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_column} long, score long")
    whole = whole.where(F.size("vector") == common["size"])
    routable = whole.where(norm <= LONGEST).orderBy(F.xxhash64("id"), "id").limit(ROUTES)
    routes = np.array([r["vector"] for r in routable.collect()] or [[0.0] * common["size"]])
    longest = float(common["longest"] or 0)

    flagged = vectors.where(is_query).select(F.col(id_column).alias("id")).distinct().withColumn("asks", F.lit(True))
    tree = tables.stored(_hang(whole, routes, longest), "vector_tree")
    # Vectors that hang from one parent are dealt over pages; their number follows from the parent's count.
    sizes = {r["parent"]: r["count"] for r in tree.groupBy("parent").count().collect()}
    pages = F.create_map(*[F.lit(int(v)) for p, n in sizes.items() for v in (p, -(-n // PAGE))])
    columns = -(-common["rows"] // CELL_ROWS)
    paged = tree.withColumn("page", F.pmod(F.xxhash64("id"), pages[F.col("parent")]))
    paged = paged.withColumn("column", F.pmod(F.xxhash64("parent", "page"), F.lit(columns)))
    asked = tree.join(flagged, "id", "left_semi")
    asked = tables.pin(asked)
    # Every line of cells takes a copy of all vectors, so their number follows from the queries alone.
    lines = max(1, -(-asked.count() // CELL_QUERIES))
    asked = asked.withColumn("line", F.pmod(F.xxhash64("id"), F.lit(lines)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    queries = asked.select("id", "vector", "line", every(columns)).toDF("id", "vector", "line", "column")
    rows = paged.select("id", "parent", "apart", "vector", "page", "column", every(lines).alias("line"))
    cells = queries.groupBy("line", "column").cogroup(rows.groupBy("line", "column")).applyInPandas(
        lambda some, page_rows: search_cell(some, page_rows, routes, longest, k), "query_id long, id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = cells.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth vector, among all vectors."""
    return top_k(tables.embeddings(spark, folder), F.col("vec_id") % 20 == 0, 20)
