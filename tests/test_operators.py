"""Joins, sampling and curves against brute-force versions on rows built here."""

import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hostlens.functions.cpe import is_valid_cpe
from hostlens.operators.joins import pattern_keys, wildcard_join
from hostlens.plans.covariates import density_levels, kde_2d, lowess
from hostlens.plans.exposure import curve_crossing, interpolate_curve, log_grid
from hostlens.plans.ports import nonstandard_ports_from
from hostlens.sources import hosts as host_source

FIELDS = ["a", "b", "*"]


def cpe(parts):
    return "cpe:2.3:o:" + ":".join(parts)


def brute_match(pattern, host):
    p, h = pattern.split(":")[3:], host.split(":")[3:]
    return all(x == "*" or x == y for x, y in zip(p, h))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FIELDS), min_size=10, max_size=10), min_size=1, max_size=12),
       st.lists(st.lists(st.sampled_from(FIELDS), min_size=10, max_size=10), min_size=1, max_size=12))
def test_wildcard_join_equals_theta_join(spark, hosts, patterns):
    host_cpes = sorted({cpe(h) for h in hosts})
    pat_rows = [(f"CVE-{i}", cpe(p)) for i, p in enumerate(patterns)]
    h = spark.createDataFrame([(u,) for u in host_cpes], "uri string").where(is_valid_cpe(F.col("uri")))
    p = spark.createDataFrame(pat_rows, "cve_id string, cpe string").where(is_valid_cpe(F.col("cpe")))
    got = sorted((r["uri"], r["cve_id"]) for r in wildcard_join(h, pattern_keys(p)).collect())

    def valid(c):
        return c.count(":") == 12 and c.split(":")[3:].count("*") <= 7
    want = sorted((u, c) for u in host_cpes for c, pc in pat_rows if valid(u) and valid(pc) and brute_match(pc, u))
    assert got == want


def test_interpolation_and_crossing_match_numpy(spark):
    knots = [("a", 1, 0.2), ("a", 3, 0.5), ("a", 10, 0.95), ("a", 40, 1.0), ("b", 2, 0.7), ("b", 5, 1.0)]
    kdf = spark.createDataFrame(knots, "g string, x long, cdf double")
    bounds = spark.createDataFrame([("a", 1, 40), ("b", 1, 40)], "g string, lo long, hi long")
    grid = log_grid(bounds, ["g"], points=50)
    curve = interpolate_curve(kdf, grid, ["g"], "x", "cdf").orderBy("g", "point_index").collect()
    xs = np.array([1 * (40 / 1) ** (i / 49) for i in range(50)])
    xs[0], xs[-1] = 1, 40
    for g in ("a", "b"):
        kx = np.array([k[1] for k in knots if k[0] == g], dtype=float)
        ky = np.array([k[2] for k in knots if k[0] == g])
        want = np.interp(xs, kx, ky, left=0.0, right=1.0)
        got = np.array([r["cdf"] for r in curve if r["g"] == g])
        assert np.allclose(got, want)
    cross = {r["g"]: r["x_cross"] for r in curve_crossing(spark.createDataFrame(curve), ["g"], 0.9).collect()}
    ga = [(r["x"], r["cdf"]) for r in curve if r["g"] == "a"]
    i = next(i for i in range(49) if ga[i][1] < 0.9 <= ga[i + 1][1])
    x0, y0 = ga[i]
    x1, y1 = ga[i + 1]
    assert cross["a"] == pytest.approx(x0 + (0.9 - y0) * (x1 - x0) / (y1 - y0))


def numpy_lowess(x, y, frac=2 / 3, iterations=3):
    n = len(x)
    k = math.ceil(frac * n)
    robust = np.ones(n)
    fitted = np.zeros(n)
    for it in range(iterations + 1):
        for i in range(n):
            d = np.abs(x - x[i])
            h = np.sort(d)[k - 1]
            w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0) if h > 0 else (d == 0).astype(float)
            w = w * robust
            mx, my = (w * x).sum() / w.sum(), (w * y).sum() / w.sum()
            var = (w * (x - mx) ** 2).sum() / w.sum()
            cov = (w * (x - mx) * (y - my)).sum() / w.sum()
            fitted[i] = my if var <= 1e-12 * (w * x * x).sum() / w.sum() else my + cov / var * (x[i] - mx)
        if it == iterations:
            break
        r = y - fitted
        s = np.median(np.abs(r))
        u = r / (6 * s)
        robust = np.where(np.abs(u) < 1, (1 - u ** 2) ** 2, 0.0)
    return fitted


def test_lowess_matches_numpy_version(spark):
    rng = np.random.default_rng(11)
    x = np.round(rng.uniform(0, 80, 30), 1)
    x[5] = x[6]  # a tied x value
    y = 0.01 * x + rng.normal(0, 0.3, 30)
    y[3] += 4  # an outlier the robust passes down-weight
    df = spark.createDataFrame([(f"c{i}", float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                               "id string, x double, y double")
    got = {r["id"]: r["fitted"] for r in lowess(df, "x", "y", ["id"]).collect()}
    want = numpy_lowess(x, y)
    assert np.allclose([got[f"c{i}"] for i in range(30)], want, rtol=1e-7, atol=1e-9)
    assert got["c5"] == got["c6"]
    small = df.limit(4)
    assert lowess(small, "x", "y", ["id"]).count() == 0


def test_lowess_fits_every_distinct_x(spark):
    x = np.random.default_rng(3).permutation(2_500) / 10
    y = np.sin(x / 20)
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "id int, x double, y double")
    got = {r["id"]: r["fitted"] for r in lowess(df, "x", "y", ["id"], frac=0.1, iterations=0).collect()}
    assert np.allclose([got[i] for i in range(2_500)], numpy_lowess(x, y, 0.1, 0), rtol=1e-7, atol=1e-9)


def test_kde_returns_every_cell_beside_a_distant_outlier(spark):
    pts = np.vstack([np.random.default_rng(5).normal(0, 1, (200, 2)), [[400, 400.5]]])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double")
    rows = kde_2d(df, "x", "y", gridsize=50).collect()
    assert {(r["ix"], r["iy"]) for r in rows} == {(i, j) for i in range(50) for j in range(50)}
    assert min(r["density"] for r in rows) == 0.0


def test_large_port_registry(spark):
    registry = spark.createDataFrame([(i, f"s{i}", i) for i in range(1, 1_002)],
                                     "position long, service_name string, port long")
    hosts = spark.sql("""SELECT named_struct('country', 'Peru') location, named_struct('asn', 5L) autonomous_system,
                         array(named_struct('service_name', 'S1001', 'port', 7L),
                               named_struct('service_name', 's2', 'port', 2L)) services""")
    row = nonstandard_ports_from(hosts, registry).where("side = 'all'").first()
    assert (row["hosts_with_nonstandard_ports"], row["pct_s1001"], row["pct_s2"]) == (1, 1.0, None)


def test_kde_matches_direct_sum_and_integrates(spark):
    rng = np.random.default_rng(5)
    pts = rng.multivariate_normal([10, 1], [[9, 1], [1, 0.5]], 40)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double")
    grid = kde_2d(df, "x", "y", gridsize=60)
    rows = grid.collect()
    cov = np.cov(pts.T) * len(pts) ** (-1 / 3)
    inv, det = np.linalg.inv(cov), np.linalg.det(cov)
    for r in rows[:: max(1, len(rows) // 25)]:
        u = np.array([r["x"], r["y"]]) - pts
        want = np.mean(np.exp(-0.5 * np.einsum("ij,jk,ik->i", u, inv, u))) / (2 * math.pi * math.sqrt(det))
        assert r["density"] == pytest.approx(want, rel=1e-6, abs=1e-12)
    mass = sum(r["density"] * r["_cell"] for r in rows)
    assert mass == pytest.approx(1.0, abs=0.02)
    levels = density_levels(grid).collect()
    assert max(r["mass_below"] for r in levels) < 1.0
    assert {r["level"] for r in levels} - {None} <= {0.05, 0.2875, 0.525, 0.7625, 1.0}


def test_only_records_of_rescanned_addresses_are_ranked(spark, monkeypatch):
    rows = [((f"10.0.0.{i}",), i, [i]) for i in range(20)] + [(("10.0.0.3",), 50, [1]), (("10.0.0.3",), 40, [2]), (("10.0.0.4",), 1, [3])]
    hosts = spark.createDataFrame(rows, "host_identifier struct<ipv4: string>, last_updated_at long, ports_list array<long>")
    rank, ranked = host_source.latest_records, []

    def count_ranked(records):
        ranked.append(records.count())
        return rank(records)

    monkeypatch.setattr(host_source, "latest_records", count_ranked)
    found = {r[0][0]: (r[1], r[2]) for r in host_source.latest_scans(hosts).collect()}
    assert ranked == [5]
    assert found == {f"10.0.0.{i}": (i, [i]) for i in range(20)} | {"10.0.0.3": (50, [1])}
    monkeypatch.setattr(host_source, "MAX_BROADCAST_ADDRESSES", 1)
    assert host_source.latest_scans(hosts).count() == 20 and ranked == [5, 23]
