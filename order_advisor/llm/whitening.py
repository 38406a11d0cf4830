"""Whitening of embeddings by their leading principal components.

Spark sums up the covariance of all vectors around their mean. It is a matrix of the
vectors' dimensions, however many vectors there are, so its eigenvectors are found in one
place: Householder reflections make it tridiagonal, bisection with Sturm counts finds the
leading eigenvalues, and inverse iteration their vectors. Vectors whose eigenvalues lie close
together are made orthogonal to each other. The components then go to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Eigenvalues below this share of the largest one count as zero.
LEAST_SHARE = 1e-12
#: Eigenvalues that are closer than this share of the largest one form a cluster.
CLUSTER = 1e-3
EPS = np.finfo(float).eps


# ---------------------------------------------------------------- eigenvectors

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal and the one beside it after Householder reflections, and these."""
    a, mirrors = matrix.astype(float), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        beside = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= beside
        v /= np.linalg.norm(v) or 1.0
        rest = a[k + 1 :, k + 1 :]
        w = 2 * rest @ v
        w -= (v @ w) * v
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] = beside
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection.

    The signs of a Sturm sequence tell how many eigenvalues lie below a number.
    """
    reach = np.abs(np.append(beside, 0)) + np.abs(np.insert(beside, 0, 0))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    above, tiny = np.arange(count), EPS * max(np.abs(low).max(), np.abs(high).max(), 1e-300)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= EPS * tiny)):
            return middle
        q, below = np.ones(count), np.zeros(count, dtype=int)
        for d, e in zip(diagonal, np.insert(beside, 0, 0)):
            q = d - middle - e * e / np.where(np.abs(q) < tiny * EPS, tiny * EPS, q)
            below += q < 0
        more = len(diagonal) - below > above
        low, high = np.where(more, middle, low), np.where(more, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve the tridiagonal system less ``shift`` by elimination with row exchanges."""
    n, x = len(diagonal), right.copy()
    main, upper, far = diagonal - shift, np.append(beside, 0.0), np.zeros(n)
    for i in range(n - 1):
        under = beside[i]
        if abs(under) > abs(main[i]):
            main[i], upper[i], far[i], under, main[i + 1], upper[i + 1] = under, main[i + 1], upper[i + 1], main[i], upper[i], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        factor = under / (main[i] if abs(main[i]) > tiny else tiny)
        main[i + 1] -= factor * upper[i]
        upper[i + 1] -= factor * far[i]
        x[i + 1] -= factor * x[i]
    for i in reversed(range(n)):
        rest = x[i] - (upper[i] * x[i + 1] if i + 1 < n else 0) - (far[i] * x[i + 2] if i + 2 < n else 0)
        x[i] = rest / (main[i] if abs(main[i]) > tiny else tiny)
        if abs(x[i]) > 1e200:
            x /= abs(x[i])
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as
    columns. Those that count as zero are left out."""
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, min(count, len(matrix)))
    values = values[values > LEAST_SHARE * max(values[0], 0)] if len(values) else values
    random, vectors = np.random.default_rng(0), np.zeros((len(matrix), len(values)))
    for k, value in enumerate(values):
        close = vectors[:, :k][:, values[:k] - value < CLUSTER * values[0]]
        x = random.standard_normal(len(matrix))
        for _ in range(5):
            x = _solve(diagonal, beside, value, x / np.linalg.norm(x), EPS * values[0])
            for _ in range(2):
                x /= np.linalg.norm(x)
                x -= close @ (close.T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    for k in reversed(range(len(mirrors))):
        vectors[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1 :])
    return values, vectors


# ---------------------------------------------------------------- sums over all vectors

def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def _sum_up(vectors: DataFrame, made: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of the matrices that ``made`` gives for all batches of vectors.

    Each task sends its sum once, row by row. The parts of a row are added in the order of
    the tasks. None without any vector.
    """

    def add_up(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                found = made(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "sums": pa.array(total.tolist(), pa.list_(pa.float64()))})

    def add_parts(batches):
        rows = (row for batch in batches for row in zip(batch["i"].to_pylist(), batch["sums"]))
        for i, parts in groupby(rows, key=lambda row: row[0]):
            total = sum(np.array(part.as_py()) for _, part in parts)
            yield pa.RecordBatch.from_pydict({"i": pa.array([i], pa.int32()), "sums": pa.array([total.tolist()], pa.list_(pa.float64()))})

    schema = "i int, sums array<double>"
    parts = vectors.mapInArrow(add_up, schema).withColumn("task", F.spark_partition_id())
    rows = parts.repartition("i").sortWithinPartitions("i", "task").select("i", "sums").mapInArrow(add_parts, schema).collect()
    return np.array([row.sums for row in sorted(rows)]) if rows else None


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance of a column of vectors around their mean, with divisor ``n``."""

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    return _sum_up(vectors, products) / n


# ---------------------------------------------------------------- whitening

def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is there, isn't empty, and holds finite numbers only.

    When vectors differ in length, those of the most frequent length stay (the longest of
    several).
    """
    entries = F.col(column).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = vectors.where(F.col(column).isNotNull() & finite & (F.size(column) > 0))
    lengths = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(column) == (lengths.length if lengths else 0))


@dataclass(frozen=True)
class Whitening:
    """Components of ``n`` vectors: ``values`` are the eigenvalues, falling, and the columns of
    ``vectors`` the unit vectors. ``variance`` is the sum over all dimensions."""

    n: int
    sums: np.ndarray
    variance: float
    values: np.ndarray
    vectors: np.ndarray

    def project(self, column: str) -> Column:
        """The vector's place on each component, scaled to a variance of 1. The rows must be
        ``usable``."""
        mean, scaled = self.sums / self.n, self.vectors / np.sqrt(self.values)

        @F.arrow_udf("array<double>")
        def projected(vectors: pa.Array) -> pa.Array:
            return pa.array(((_matrix(vectors) - mean) @ scaled).tolist(), pa.list_(pa.float64()))

        return projected(column)

    def identity_error(self, vectors: DataFrame, column: str) -> float:
        """How far the covariance of the whitened vectors is from the identity, at most."""
        k = len(self.values)
        if not k:
            return 0.0
        found = covariance(vectors.select(self.project(column)), np.zeros(k), self.n)
        return float(np.abs(found - np.eye(k)).max())


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Fit up to ``components`` components to a column of ``usable`` vectors.

    There are fewer when the vectors vary in fewer directions, none when all are equal.
    None without vectors. Repeated rows count each time.
    """
    vectors = vectors.select(column)
    sums = _sum_up(vectors, lambda x: np.append(x.sum(axis=0), len(x))[None, :])
    if sums is None:
        return None
    sums, n = sums[0, :-1], int(sums[0, -1])
    spread = covariance(vectors, sums / n, n)
    return Whitening(n, sums, float(np.trace(spread)), *leading_eigenvectors(spread, components))
