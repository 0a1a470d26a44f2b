"""Exact search for the largest inner products through distances to pivots.

Every vector gets one more component that lifts all of them to the same length.
The lifted vector nearest to a query then has the largest inner product with
it, so distance bounds apply. The index groups vectors by their nearest pivot
and sorts each group by distance to it into blocks: rings around the pivot. A
search opens rings from the closest on, and by the triangle inequality skips
those that cannot hold a vector as good as the k-th found so far.

Pivots come from a bounded sample; all vectors are indexed. Vectors that are
null or hold a null or non-finite component take no part. Shorter vectors count
as ending in zeros. Products are exact while they stay below 2^53.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import stored, table

PIVOTS = 32
RING_VECTORS = 1024
QUERIES_AT_ONCE = 4096
NEIGHBOURS = 5


def quantised(vectors: DataFrame, steps: int = 256, more: tuple[str, ...] = ()) -> DataFrame:
    """(vec_id, vector, more columns) with each component x as floor(steps * x), without vectors that cannot take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double"))
    return vectors.where(F.coalesce(finite, F.lit(False))).select("vec_id", whole.alias("vector"), *more)


def matrix(rows, size: int) -> np.ndarray:
    out = np.zeros((len(rows), size))
    for row, values in enumerate(rows):
        out[row, :len(values)] = values
    return out


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (others**2).sum(axis=1) - 2 * points @ others.T
    return np.sqrt(np.maximum(squares, 0))


def lifted(points: np.ndarray, length: float) -> np.ndarray:
    return np.column_stack([points, np.sqrt(np.maximum(length**2 - (points**2).sum(axis=1), 0))])


def ring_index(vectors: DataFrame) -> tuple[DataFrame, np.ndarray, int, float]:
    """Rings (pivot, near, far, ids, points), the pivots, the vectors' size and greatest length."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    size, length = vectors.agg(F.max(F.size("vector")), F.max(norm)).first()
    size, length = size or 0, length or 0.0
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = lifted(matrix([r.vector for r in sample], size), length)

    def measured(batches):
        for batch in batches:
            gaps = distances(lifted(matrix(batch.column(1).to_pylist(), size), length), pivots)
            nearest = gaps.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest, pa.int32()), pa.array(gaps.min(axis=1))], ["vec_id", "vector", "pivot", "gap"]
            )

    def rings(batches):
        for batch in batches:
            pivot, gap = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(pivot)) + 1).tolist(), len(pivot)]
            for start, stop in ((a, min(a + RING_VECTORS, y)) for x, y in zip(edges, edges[1:]) for a in range(x, y, RING_VECTORS)):
                points = matrix(batch.column(1)[start:stop].to_pylist(), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([pivot[start]], pa.int32()), pa.array([gap[start]]), pa.array([gap[stop - 1]]),
                     pa.array([batch.column(0)[start:stop].to_pylist()], pa.list_(pa.int64())), pa.array([points.tobytes()], pa.binary())],
                    ["pivot", "near", "far", "ids", "points"],
                )

    placed = stored(vectors.mapInArrow(measured, "vec_id long, vector array<double>, pivot int, gap double"), "pivot-distances")
    ordered = placed.repartitionByRange("pivot", "gap", "vec_id").sortWithinPartitions("pivot", "gap", "vec_id")
    index = ordered.mapInArrow(rings, "pivot int, near double, far double, ids array<long>, points binary")
    return stored(index, "rings"), pivots, size, length


def best_of(query, ids, scores, k: int):
    """The k best rows of every query: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[kept], scores[kept]


def nearest_products(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query with all other vectors."""
    rings, pivots, size, length = ring_index(vectors)
    blocks = queries.count() // QUERIES_AT_ONCE + 1
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        part = _searched(rings, [r.vec_id for r in rows], matrix([r.vector for r in rows], size), pivots, length, k)
        found = part if found is None else found.unionByName(part)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.less")).alias("score")
    )


def _searched(rings: DataFrame, ids: list[int], queries: np.ndarray, pivots: np.ndarray, length: float, k: int) -> DataFrame:
    sent = rings.sparkSession.sparkContext.broadcast((np.array(ids, np.int64), queries))

    def search(batches):
        own, points = sent.value
        to_pivots = distances(np.column_stack([points, np.zeros(len(points))]), pivots) if len(pivots) else None
        squares = (points**2).sum(axis=1) + length**2
        query, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        reach = np.full(len(own), np.inf)  # distance of the k-th best so far
        for batch in batches:
            pivot, near, far = (batch.column(c).to_numpy() for c in range(3))
            gaps = np.maximum(np.maximum(near - to_pivots[:, pivot], to_pivots[:, pivot] - far), 0)
            for ring in np.argsort(gaps.mean(axis=0), kind="stable"):
                open_ = np.flatnonzero(gaps[:, ring] <= reach * (1 + 1e-9) + 1e-6 * (1 + length))
                if not len(open_):
                    continue
                members = batch.column(3)[ring].values.to_numpy()
                products = points[open_] @ np.frombuffer(batch.column(4)[ring].as_py()).reshape(len(members), -1).T
                products[own[open_][:, None] == members] = -np.inf
                top = np.partition(products, -min(k, len(members)), axis=1)[:, -min(k, len(members))]
                at, member = np.nonzero((products >= top[:, None]) & (products > -np.inf))
                query, found, scores = best_of(
                    np.concatenate([query, open_[at]]), np.concatenate([found, members[member]]), np.concatenate([scores, products[at, member]]), k
                )
                ends = np.flatnonzero(np.bincount(query, minlength=len(own)) == k)
                last = np.searchsorted(query, ends, "right") - 1
                reach[ends] = np.sqrt(np.maximum(squares[ends] - 2 * scores[last], 0))
        yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(found), pa.array(scores.astype(np.int64))], ["query_id", "vec_id", "score"])

    return rings.mapInArrow(search, "query_id long, vec_id long, score long")


def nearest_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    vectors = stored(quantised(table(spark, source_dir, "embeddings")), "whole-vectors")
    return nearest_products(vectors.where("vec_id % 50 = 0"), vectors)
