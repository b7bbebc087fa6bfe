"""Fitting small models on a bounded sample of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def draw(rows: DataFrame, count: int, seed: int) -> DataFrame:
    """``count`` rows in the order of a seeded hash of their doc_id, the same ones in every run."""
    return rows.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(count)


def held_out(doc_id: Column) -> Column:
    """One document in five, by the CRC of its id, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], object]) -> object:
    """Run ``fit`` on a sample of bounded size inside one task; None if the sample is empty."""
    def run(group: pa.Table) -> pa.Table:
        return pa.table({"model": [pickle.dumps(fit(group.sort_by("doc_id").drop_columns("one")))]})

    row = sample.withColumn("one", F.lit(1)).groupBy("one").applyInArrow(run, "model binary").first()
    return pickle.loads(row[0]) if row else None


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Rows:
    """Sparse feature rows: the features of row i are columns[starts[i]:starts[i + 1]] with their values."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int):
        self.starts, self.columns, self.values, self.width = starts, columns, values, width
        self.row_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row_of, weights[self.columns] * self.values, len(self))

    def summed(self, by_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, by_row[self.row_of] * self.values, self.width)


def logistic(rows: Rows, labels: np.ndarray, importance: np.ndarray, penalty: float = 1e-4,
             steps: int = 80) -> np.ndarray:
    """Weights of a penalised logistic regression, by accelerated gradient steps."""
    total = max(importance.sum(), 1e-9)
    longest = np.bincount(rows.row_of, rows.values ** 2, len(rows)).max(initial=1.0)
    rate = 1 / (longest / 4 + penalty)
    weights = ahead = np.zeros(rows.width)
    for step in range(steps):
        error = (sigmoid(rows.times(ahead)) - labels) * importance / total
        moved = ahead - rate * (rows.summed(error) + penalty * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def line(x: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Intercept and slopes of a logistic regression on a few dense columns, by Newton steps."""
    x = np.column_stack((np.ones(len(labels)), x))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, x.T @ (labels - p) - 1e-2 * weights)
    return weights
