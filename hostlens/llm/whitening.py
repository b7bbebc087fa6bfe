"""Whitening of embeddings: their leading components, decorrelated and scaled to unit variance.

Spark sums the covariance of the distinct vectors in two passes, the second one around the exact means.
The covariance has one row per dimension, so its eigenvectors are found on the spot: Householder
reflections make it tridiagonal, bisection on Sturm counts finds the largest eigenvalues, and inverse
iteration their vectors. Every row is then projected where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.storage import read_table, stored

STEPS_PER_UNIT = 256  # vectors are compared and summed on a grid of this many steps per unit
EPSILON = float(np.finfo(float).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, subdiagonal and Householder vectors of the tridiagonal form of a symmetric matrix."""
    rest, below, mirrors = matrix.astype(float).copy(), [], []
    diagonal = []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        mirror = rest[1:, 0].copy()
        length = np.linalg.norm(mirror)
        below.append(-length if mirror[0] > 0 else length)
        mirror[0] -= below[-1]
        size = np.linalg.norm(mirror)
        mirror = mirror / size if size else mirror
        rest = rest[1:, 1:]
        image = rest @ mirror
        image -= (mirror @ image) * mirror
        rest = rest - 2 * np.outer(mirror, image) - 2 * np.outer(image, mirror)
        mirrors.append(mirror)
    diagonal.append(rest[0, 0])
    return np.array(diagonal), np.array(below), mirrors


def largest_eigenvalues(diagonal: np.ndarray, below: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection on Sturm counts."""
    reach = np.abs(np.concatenate((below, [0]))) + np.abs(np.concatenate(([0], below)))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = EPSILON * max(np.abs(low[0]), np.abs(high[0]), 1e-300)
    smaller = len(diagonal) - np.arange(count)  # this many eigenvalues are not above the wanted one
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        pivot = diagonal[0] - middle
        negative = (pivot < 0).astype(int)
        for d, b in zip(diagonal[1:], below):
            pivot = d - middle - b * b / np.where(pivot == 0, tiny, pivot)
            negative += pivot < 0
        above = negative >= smaller
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def solve_tridiagonal(diagonal: np.ndarray, below: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a symmetric tridiagonal system by elimination with row exchanges."""
    size = len(diagonal)
    rows = np.zeros((size, 4))  # from the diagonal on: at most two entries to its right, and the right side
    rows[:, 0], rows[:-1, 1], rows[:, 3] = diagonal, below, right
    for i in range(size - 1):
        lower = np.array([below[i], *rows[i + 1, :2], rows[i + 1, 3]])
        if abs(lower[0]) > abs(rows[i, 0]):
            rows[i], lower = lower, rows[i].copy()
        factor = lower[0] / (rows[i, 0] if rows[i, 0] else tiny)
        rows[i + 1, :2] = lower[1:3] - factor * rows[i, 1:3]
        rows[i + 1, 3] = lower[3] - factor * rows[i, 3]
    found = np.zeros(size + 2)
    for i in range(size - 1, -1, -1):
        found[i] = (rows[i, 3] - rows[i, 1] * found[i + 1] - rows[i, 2] * found[i + 2]) / (rows[i, 0] or tiny)
    return found[:size]


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Directions in which the data do not vary, as far as double precision can tell, are left out.
    """
    diagonal, below, mirrors = tridiagonal(covariance)
    values = largest_eigenvalues(diagonal, below, min(count, len(diagonal)))
    values = values[values > len(diagonal) * EPSILON * max(np.trace(covariance), 0)]
    scale = np.abs(diagonal).max() + np.abs(below).max(initial=0)
    random = np.random.default_rng(1)
    vectors: list[np.ndarray] = []
    for i, value in enumerate(values):
        vector = random.standard_normal(len(diagonal))
        close = [v for v, other in zip(vectors, values) if other - value < 1e-3 * scale]
        for _ in range(4):
            vector = solve_tridiagonal(diagonal - value, below, vector / np.linalg.norm(vector), EPSILON * scale)
            for _ in range(2):  # once more removes what rounding left
                for other in close:
                    vector -= (other @ vector) * other
        vectors.append(vector / np.linalg.norm(vector))
    basis = np.array(vectors).reshape(len(values), len(diagonal)).T
    for i in range(len(mirrors) - 1, -1, -1):
        basis[i + 1:] -= 2 * np.outer(mirrors[i], mirrors[i] @ basis[i + 1:])
    return values, basis


def grid_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, one per row."""
    column = batch.column("x")
    return np.asarray(column.flatten()).reshape(len(column), -1)


def exact_sums(fit: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and their exact sum in every dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, high, low = 0, 0, 0
        for batch in batches:
            x = grid_vectors(batch)  # summed in halves, which cannot overflow
            count, high, low = count + len(x), high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
        if count:
            yield pa.RecordBatch.from_pydict({"dimension": np.arange(len(high)), "n": np.full(len(high), count),
                                              "high": high, "low": low})

    rows = (fit.mapInArrow(add, "dimension long, n long, high long, low long").groupBy("dimension")
            .agg(F.sum("n"), F.sum(F.col("high").cast("decimal(38,0)")), F.sum(F.col("low").cast("decimal(38,0)")))
            .orderBy("dimension").collect())  # one row per dimension
    return (rows[0][1], [(int(r[2]) << 32) + int(r[3]) for r in rows]) if rows else (0, [])


def covariance_of(fit: DataFrame, count: int, mean: np.ndarray, directions: np.ndarray | None = None) -> np.ndarray:
    """Covariance around ``mean`` of the vectors, or of their coordinates along ``directions``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = grid_vectors(batch) - mean
            x = x if directions is None else x @ directions
            total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "total": total.ravel()})

    cells = (fit.mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total"))
             .orderBy("cell").collect())  # one row per pair of dimensions
    size = len(mean) if directions is None else directions.shape[1]
    return np.array([c[1] for c in cells]).reshape(size, size) / count


def deviations(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Sum over dimensions of (count * x - sums) squared, exact; None where a long cannot hold it."""
    widest = max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0)))) * count + max(map(abs, sums))
    if widest * widest * len(sums) < 1 << 63:
        return ((x * count - np.array(sums)) ** 2).sum(axis=1).tolist()
    exact = ((x.astype(object) * count - np.array(sums, dtype=object)) ** 2).sum(axis=1)
    return [int(v) if v < 1 << 63 else None for v in exact]


RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def whiten(rows: DataFrame, components: int = 4) -> DataFrame:
    """Whitened coordinates of every row of ``rows`` (vec_id, embedding) along the leading components.

    One row per vector and component: vec_id, component (from 1, by falling variance), n (distinct
    vectors), deviation (squared distance from the mean, times n squared, in grid steps), whitened,
    explained (share of the whole variance) and identity_error (how far the covariance of the whitened
    distinct vectors is from the identity). Vectors that are null or empty, or hold null or non-finite entries,
    are left out, and so are those of another length than most distinct vectors have. Repeated vectors count
    once in the statistics, and every row gets its result. Components without variance are left out, so
    equal vectors, a single one or none give an empty result. Other columns are ignored.
    """
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT))
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    grid = rows.where("size(embedding) > 0").where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))
    fit = stored(grid.select("x").distinct(), "distinct-vectors")
    length = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = length["length"] if length else 0
    fit = fit.where(F.size("x") == length)
    count, sums = exact_sums(fit)
    if not count:
        return rows.sparkSession.createDataFrame([], RESULT)
    mean = np.array([s / count for s in sums])
    covariance = covariance_of(fit, count, mean)
    values, basis = leading_components(covariance, components)
    if not len(values):
        return rows.sparkSession.createDataFrame([], RESULT)
    scaled = basis / np.sqrt(values)
    error = float(np.abs(covariance_of(fit, count, mean, scaled) - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            if not len(batch):
                continue
            x = grid_vectors(batch)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                "n": np.full(len(each), count),
                "deviation": pa.array(deviations(x, count, sums), pa.int64()).take(pa.array(each)),
                "whitened": ((x - mean) @ scaled).ravel(),
                "explained": np.tile(explained, len(x)),
                "identity_error": np.full(len(each), error)})

    return grid.where(F.size("x") == length).mapInArrow(project, RESULT)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of every row of the embeddings table."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
