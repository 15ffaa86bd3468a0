"""Whitening of embeddings: centred, rotated to their main directions and scaled to unit variance.

Entries are first rounded down to a grid, so that equal vectors are found as equal and sums are exact;
every different vector then counts once, however many rows repeat it. Tasks centre their vectors on
the mean and multiply; only the sums of those products, one small matrix, reach the driver. There the
matrix is brought to tridiagonal form by Householder reflections, its leading eigenvalues are bisected
by Sturm counts, and inverse iteration gives their eigenvectors, orthogonalised again within clusters
of close eigenvalues. The projection is broadcast and applied to every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import tables

#: Steps of the grid per unit, and what makes the usual entries positive.
STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Vectors that a task multiplies at once.
BLOCK = 4096
LARGEST = np.iinfo(np.int64).max


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and reflectors (unit rows or zero) of ``matrix``, which is symmetric.

    Applying the reflectors from the last to the first takes eigenvectors of the tridiagonal matrix
    to those of ``matrix``."""
    a, n = np.array(matrix, dtype=float), len(matrix)
    reflectors = np.zeros((max(0, n - 2), n))
    for k in range(n - 2):
        x = a[k + 1:, k].copy()
        if not np.any(x[1:]):
            continue
        x /= np.abs(x).max()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        v = reflectors[k, k + 1:] = x / np.linalg.norm(x)
        rest = a[k:, k:]
        u = np.concatenate([[0.0], v])
        p = rest @ u
        w = p - (u @ p) * u
        rest -= 2 * (np.outer(u, w) + np.outer(w, u))
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def sturm_counts(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value of ``at``."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    squares, below, q = np.concatenate([[0.0], off ** 2]), np.zeros(len(at), dtype=int), np.ones(len(at))
    for d, s in zip(diagonal, squares):
        q = d - at - s / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each bisected until its bounds are neighbours."""
    n = len(diagonal)
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    spread = max(abs(low[0]), abs(high[0]), 1.0)
    low, high = low - 1e-12 * spread, high + 1e-12 * spread
    below = n - 1 - np.arange(count)  # eigenvalues smaller than the wanted one
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        over = sturm_counts(diagonal, off, middle) > below
        low, high = np.where(over, low, middle), np.where(over, middle, high)


def _solver(diagonal: np.ndarray, off: np.ndarray, value: float, least: float):
    """Solves (T - value) x = b by elimination with row exchanges; pivots are at least ``least``."""
    n = len(diagonal)
    rows, steps = [], []
    d, e, f = diagonal[0] - value, off[0] if n > 1 else 0.0, 0.0  # the row being reduced
    for i in range(n - 1):
        below = (off[i], diagonal[i + 1] - value, off[i + 1] if i + 2 < n else 0.0)
        swap = abs(below[0]) > abs(d)
        top, other = (below, (d, e, f)) if swap else ((d, e, f), below)
        pivot = top[0] if abs(top[0]) >= least else np.copysign(least, top[0])
        factor = other[0] / pivot
        rows.append((pivot, top[1], top[2]))
        steps.append((swap, factor))
        d, e, f = other[1] - factor * top[1], other[2] - factor * top[2], 0.0
    rows.append((d if abs(d) >= least else np.copysign(least, d), 0.0, 0.0))

    def solve(b: np.ndarray) -> np.ndarray:
        x = b.tolist() + [0.0, 0.0]
        for i, (swap, factor) in enumerate(steps):
            if swap:
                x[i], x[i + 1] = x[i + 1], x[i]
            x[i + 1] -= factor * x[i]
        for i in range(n - 1, -1, -1):
            pivot, second, third = rows[i]
            x[i] = (x[i] - second * x[i + 1] - third * x[i + 2]) / pivot
        return np.array(x[:n])

    return solve


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as rows."""
    count = min(count, len(matrix))
    scale = np.abs(matrix).max() if matrix.size else 0.0
    if not count or not scale:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, off, reflectors = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, off, count)
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    least, random, vectors, first = np.finfo(float).eps * size, np.random.default_rng(0), [], 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * size:
            first = i  # a new cluster of close eigenvalues
        solve, x = _solver(diagonal, off, value, least), random.normal(size=len(diagonal))
        for _ in range(5):
            for _ in range(2):
                for other in vectors[first:]:
                    x = x - (other @ x) * other
            x = solve(x / np.linalg.norm(x))
            x /= np.linalg.norm(x)
        for _ in range(2):
            for other in vectors[first:]:
                x = x - (other @ x) * other
            x /= np.linalg.norm(x)
        vectors.append(x)
    found = np.array(vectors)
    for v in reflectors[::-1]:
        found -= 2 * np.outer(found @ v, v)
    return values * scale, found / np.linalg.norm(found, axis=1, keepdims=True)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, count: int) -> np.ndarray:
    """Covariance of the arrays in ``column`` around ``mean``, with divisor ``count``.

    A task returns one row of sums for each dimension, which Spark adds up, so neither the driver nor
    a task holds more than one matrix."""
    size = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                centred = _matrix(batch[column].slice(at, BLOCK)) - mean
                total += centred.T @ centred
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "product"])

    sums = vectors.select(column).mapInArrow(multiply, "i long, j long, product double").groupBy("i", "j").agg(
        F.sum("product").alias("product")).toPandas()
    out = np.zeros((size, size))
    out[sums["i"], sums["j"]] = out[sums["j"], sums["i"]] = sums["product"] / max(count, 1)
    return out


@dataclass
class Whitening:
    """What whitens a vector: the different vectors' count, sums and variance, and their components."""

    count: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components.T / np.sqrt(self.values)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Sum over all dimensions of (count * entry - sum) ** 2, exactly; null beyond 64 bits."""
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        most = max(abs(self.count * int(x) - s) for x, s in [*zip(low, self.sums), *zip(high, self.sums)])
        whole = most * most * len(self.sums) <= LARGEST and max(map(abs, self.sums)) + most <= LARGEST
        kind = np.int64 if whole else object
        apart = vectors.astype(kind) * self.count - np.array(self.sums, dtype=kind)
        return [int(x) if x <= LARGEST else None for x in (apart * apart).sum(axis=1)]


def on_grid(vectors: DataFrame, steps: int = STEPS, shift: int = SHIFT) -> DataFrame:
    """``vectors`` (vec_id, vector) that are whole, their entries as numbers of grid steps in ``cells``.

    Rows go whose vector is null, empty, or holds null, infinite or not-a-number entries, or entries too
    large for 64 bits. Of different lengths only the commonest stays, the longest of equally common ones.
    """
    vector = F.col("vector").cast("array<double>")
    largest = float((LARGEST - 2 * shift) // steps)
    whole = vectors.select("vec_id", vector.alias("vector")).where(
        F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < largest)) & (F.size("vector") > 0))
    length = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return whole.where(F.size("vector") == (length["n"] if length else 0)).select(
        "vec_id", F.transform("vector", lambda c: F.floor(c * steps).cast("long") + shift).alias("cells"))


def learn(cells: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, float]:
    """The whitening of the different vectors in ``cells``, and by how much an entry of the whitened
    vectors' covariance differs from the identity at most. None if there is no vector.

    Directions without variance have no component, so there may be fewer than asked for.
    """
    fit = tables.saved(cells.select("cells").distinct())
    totals = (fit.select(F.posexplode("cells").alias("place", "cell")).groupBy("place")
              .agg(F.count("*").alias("n"), F.sum(F.col("cell").cast("decimal(20,0)")).alias("total")).orderBy("place").collect())
    if not totals:
        return None, 0.0
    model = Whitening(totals[0]["n"], [int(r["total"]) for r in totals], np.zeros(0), np.zeros((0, len(totals))), 0.0)
    spread = covariance(fit, "cells", model.mean, model.count)
    model.variance = float(np.trace(spread))
    values, vectors = leading_components(spread, components)
    real = values > 1e-12 * model.variance
    model.values, model.components = values[real], vectors[real]
    if not real.any():
        return model, 0.0
    whitened = whiten(fit.withColumn("vec_id", F.lit(0)), model)
    got = covariance(whitened, "whitened", np.zeros(real.sum()), model.count)
    return model, float(np.abs(got - np.eye(len(got))).max())


def whiten(cells: DataFrame, model: Whitening) -> DataFrame:
    """Each row of ``cells`` (vec_id, cells) with its ``whitened`` vector, one entry per component, and
    its ``deviation``: the sum over all dimensions of (count * entry - sum) ** 2."""
    shared = cells.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch["cells"])
            found = shared.value.apply(vectors)
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel())),
                 pa.array(shared.value.deviations(vectors), pa.int64())], names=["vec_id", "whitened", "deviation"])

    rows = cells.select(F.col("vec_id").cast("long"), "cells")
    return rows.mapInArrow(project, "vec_id long, whitened array<double>, deviation long")


def whitened_vectors(spark: SparkSession, root: str, components: int = COMPONENTS) -> DataFrame:
    """Every whole embedding, one row per component: its whitened entry, the share of the variance that
    the component explains, and how exact the whitening is. Repeated rows are whitened alike."""
    cells = on_grid(tables.read(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
    model, error = learn(cells, components)
    if model is None:
        model = Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    explained = F.lit((model.values / (model.variance or 1.0)).tolist() or None).cast("array<double>")
    return whiten(cells, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
