"""Tests and fits against exact sums (math.comb, math.erfc) and NumPy, on rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostlens.operators.statistics import (binomial_test, compare_proportions, fisher_test, fit_diagnostics,
                                           residualize)


def binom_tail(k, n, p):
    return sum(math.comb(n, j) * p ** j * (1 - p) ** (n - j) for j in range(k, n + 1))


def fisher_right(x1, n1, x2, n2):
    big_n, big_k = n1 + n2, x1 + x2
    total = math.comb(big_n, n1)
    return sum(math.comb(big_k, j) * math.comb(big_n - big_k, n1 - j)
               for j in range(x1, min(n1, big_k) + 1) if n1 - j <= big_n - big_k) / total


def test_binomial_tail(spark):
    cases = [(0, 10, 0.1), (3, 10, 0.1), (10, 10, 0.5), (40, 120, 0.25), (5, 50, 0.0), (1, 5, 1.0)]
    df = spark.createDataFrame(cases, "k long, n long, p double")
    got = [r["p_value"] for r in binomial_test(df, "k", "n", "p").collect()]
    for (k, n, p), g in zip(cases, got):
        assert g == pytest.approx(binom_tail(max(k, 1), n, p), rel=1e-9, abs=1e-12)


def test_fisher_right_tail(spark):
    cases = [(3, 10, 20, 200), (0, 5, 7, 90), (10, 12, 100, 1000), (2, 29, 500, 5000)]
    df = spark.createDataFrame(cases, "x1 long, n1 long, x2 long, n2 long")
    got = [r["p_value"] for r in fisher_test(df, "x1", "n1", "x2", "n2").collect()]
    for c, g in zip(cases, got):
        assert g == pytest.approx(fisher_right(*c), rel=1e-9, abs=1e-15)


def test_compare_proportions_switches_test(spark):
    cases = [(3, 10, 20, 200), (60, 100, 400, 1000), (0, 40, 0, 4000)]
    df = spark.createDataFrame(cases, "x1 long, n1 long, x2 long, n2 long")
    rows = compare_proportions(df, "x1", "n1", "x2", "n2").orderBy("n1").collect()
    assert [r["test_used"] for r in rows] == ["fisher", "z", "z"]
    x1, n1, x2, n2 = cases[1]
    rows = [rows[0], rows[2], rows[1]]  # back to the order of the cases
    p = (x1 + x2) / (n1 + n2)
    z = (x1 / n1 - x2 / n2) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
    assert rows[1]["z_stat"] == pytest.approx(z)
    assert rows[1]["p_value"] == pytest.approx(0.5 * math.erfc(z / math.sqrt(2)))
    assert rows[2]["z_stat"] is None and rows[2]["p_value"] == 1.0
    assert rows[0]["z_stat"] is None and rows[0]["p_value"] == pytest.approx(fisher_right(*cases[0]))


def test_fit_and_residuals_match_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(2, 6, 40)
    y = 0.3 * x + rng.normal(0, 0.2, 40)
    rows = [(f"c{i}", float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))] + [("none", None, 1.0)]
    df = spark.createDataFrame(rows, "country string, x double, y double")
    fit = fit_diagnostics(df, "x", "y").collect()[0]
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (intercept + slope * x)
    assert fit["n"] == 40
    assert fit["slope"] == pytest.approx(slope) and fit["intercept"] == pytest.approx(intercept)
    assert fit["r2"] == pytest.approx(1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert fit["rmse"] == pytest.approx(math.sqrt((resid ** 2).mean()))
    assert fit["resid_std"] == pytest.approx(math.sqrt((resid ** 2).sum() / 39))
    out = residualize(df, "x", "y", fit_diagnostics(df, "x", "y"))
    assert out.where(F.col("country") == "none").collect()[0]["residual"] is None
    assert out.agg(F.sum("residual")).collect()[0][0] == pytest.approx(0.0, abs=1e-9)


def test_degenerate_fit_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    fit = fit_diagnostics(df, "x", "y").collect()[0]
    assert fit["slope"] is None and fit["r2"] is None and fit["resid_std"] is None
