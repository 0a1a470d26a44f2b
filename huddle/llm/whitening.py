"""Whitens vectors: uncorrelated components of variance one along the directions of greatest variance.

1. Tasks sum up the different vectors, then their centred products; Spark adds
   those sums. Copies of a vector count once, so they don't pull the directions.
2. The covariance matrix, as large as a vector is long, squared, is reduced to
   three diagonals by Householder reflections. Bisection on Sturm counts finds
   its largest eigenvalues, and inverse iteration their eigenvectors; those of
   close eigenvalues are made orthogonal to each other.
3. The eigenvectors are sent to all tasks, which project every vector.

Vectors that are null, or hold a null or non-finite component, are left out;
shorter ones count as ending in zeros. Repeated rows and ids stay. There is no
component without variance: vectors that are all equal give no rows.
Whole-number results are exact while they stay below 2^63.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import column_type, stored, table
from huddle.llm.vector_search import matrix, quantised

COMPONENTS = 4
# Eigenvalues closer than this share of the largest belong to one cluster.
CLUSTER = 1e-3
# Variance below this share of the largest is rounding error.
LEAST_VARIANCE = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, next diagonal, reflections): a symmetric matrix between Householder reflections."""
    a, size = matrix.copy(), len(matrix)
    turned = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        turned[:, k + 1:] -= 2 * np.outer(turned[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), turned


def eigenvalues_below(limits: np.ndarray, diagonal: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each limit: the negative pivots, by Sturm's theorem."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    pivot, below = np.ones(len(limits)), np.zeros(len(limits), int)
    for value, square in zip(diagonal, np.concatenate([[0], beside**2])):
        pivot = value - limits - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, many: int) -> np.ndarray:
    """The largest eigenvalues, greatest first, by bisection of the interval that holds all."""
    reach = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    ranks = len(diagonal) - 1 - np.arange(many)
    low, high = np.full(many, (diagonal - reach).min()), np.full(many, (diagonal + reach).max())
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = eigenvalues_below(middle, diagonal, beside) <= ranks
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def eigenvectors(matrix: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix and their unit eigenvectors, one to a row."""
    diagonal, beside, turned = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, beside, min(many, len(matrix)))
    whole = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale, random, vectors = np.abs(values).max() or 1.0, np.random.default_rng(0), []
    for at, value in enumerate(values):
        close = [v for v, other in zip(vectors, values) if other - value <= CLUSTER * scale]
        vector = random.normal(size=len(matrix))
        # Slightly off the eigenvalue, the system can be solved; copies of one eigenvalue get different shifts.
        shifted = whole - (value + (at + 1) * 4 * np.finfo(float).eps * scale) * np.eye(len(matrix))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                for other in close:
                    vector -= (vector @ other) * other
                vector /= np.linalg.norm(vector)
        vectors.append(vector)
    return values, np.array(vectors) @ turned.T


@dataclass
class Whitening:
    """What whitens vectors of `len(sums)` components that are like the fitted ones."""

    many: int
    sums: np.ndarray  # of the different vectors
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def apply(self, points: np.ndarray) -> np.ndarray:
        return (points - self.sums / self.many) @ self.vectors.T / np.sqrt(self.values)


def covariance(vectors: DataFrame, size: int, transformed) -> np.ndarray:
    """The mean product of each two components of `transformed(points)`, `size` of them. Only sums leave a task."""
    high, wide = np.triu_indices(size)

    def products(batches):
        total, many = np.zeros((size, size)), 0
        for batch in batches:
            points = transformed(batch.column(0).to_pylist())
            total, many = total + points.T @ points, many + len(points)
        yield pa.RecordBatch.from_arrays(
            [pa.array(high, pa.int32()), pa.array(wide, pa.int32()), pa.array(total[high, wide]), pa.array([many] * len(high), pa.int64())], ["i", "j", "total", "many"]
        )

    parts = vectors.select("vector").mapInArrow(products, "i int, j int, total double, many long")
    out = np.zeros((size, size))
    for row in parts.groupBy("i", "j").agg((F.sum("total") / F.sum("many")).alias("mean")).collect():
        out[row.i, row.j] = out[row.j, row.i] = row["mean"]
    return out


def fitted_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of different vectors (vector); None without any."""
    size = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not size:
        return None
    sums = vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("long")).alias("sum"))
    totals, many = np.zeros(size, np.int64), vectors.count()
    for row in sums.collect():
        totals[row.at] = row["sum"]
    mean = totals / many
    spread = covariance(vectors, size, lambda rows: matrix(rows, size) - mean)
    values, directions = eigenvectors(spread, components)
    real = values > LEAST_VARIANCE * max(values.max(), 1)
    return Whitening(many, totals, values[real], directions[real], values[real] / max(np.trace(spread), np.finfo(float).tiny))


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each of the vectors (vec_id, vector) and each component.

    `deviation` is the squared distance to the mean, times the squared number
    of different vectors, as a whole number. `explained` is the component's
    share of all variance, and `identity_error` how far the covariance of all
    whitened vectors is from the identity.
    """
    different = stored(vectors.select("vector").distinct(), "different-vectors")
    model = fitted_whitening(different, components)
    schema = f"vec_id {column_type(vectors, 'vec_id')}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema)
    size, many = len(model.sums), len(model.values)
    error = float(np.abs(covariance(different, many, lambda rows: model.apply(matrix(rows, size))) - np.eye(many)).max())
    sent = vectors.sparkSession.sparkContext.broadcast(model)

    def projected(batches):
        now = sent.value
        for batch in batches:
            points = matrix(batch.column(1).to_pylist(), size)
            deviation = ((now.many * points.astype(np.int64) - now.sums) ** 2).sum(axis=1)
            rows = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(rows), many))), pa.array(np.tile(np.arange(1, many + 1), rows), pa.int32()),
                 pa.array([now.many] * (rows * many), pa.int64()), pa.array(np.repeat(deviation, many)), pa.array(now.apply(points).reshape(-1)),
                 pa.array(np.tile(now.explained, rows)), pa.array([error] * (rows * many))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.select("vec_id", "vector").mapInArrow(projected, schema)


def whitening_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings along the four directions of greatest variance."""
    return whitened(quantised(table(spark, source_dir, "embeddings")))
