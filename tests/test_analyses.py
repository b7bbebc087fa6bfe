"""Analyses without a SQL restatement, checked against brute-force computations on small tables."""

import math
from collections import defaultdict

import numpy as np
import pytest

from hostlens.plans import exposure, protocols, snapshot
from sqlcheck import data_dir, duck, rows_of_spark


def fisher_right(x1, n1, x2, n2):
    big_n, big_k = n1 + n2, x1 + x2
    total = math.comb(big_n, n1)
    return sum(math.comb(big_k, j) * math.comb(big_n - big_k, n1 - j)
               for j in range(x1, min(n1, big_k) + 1) if n1 - j <= big_n - big_k) / total


def test_protocol_tests_follow_the_rates(spark):
    folder = data_dir("sf0.001")
    rates = [r for r in protocols.insecure_service_rates(spark, folder).collect()
             if all(v is not None for v in tuple(r))]
    tests = {r["country"]: r for r in protocols.protocol_significance_tests(spark, folder).collect()}
    assert set(tests) == {r["country"] for r in rates}
    for r in rates:
        x1, n1, x2, n2 = r["cohort_insecure"], r["cohort_total"], r["baseline_insecure"], r["baseline_total"]
        got = tests[r["country"]]
        if n1 < 30:
            assert got["test_used"] == "fisher" and got["z_stat"] is None
            assert got["p_value"] == pytest.approx(fisher_right(x1, n1, x2, n2), rel=1e-9, abs=1e-15)
        else:
            p = (x1 + x2) / (n1 + n2)
            se = math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
            assert got["test_used"] == "z"
            if se == 0:
                assert got["z_stat"] is None and got["p_value"] == 1.0
            else:
                z = (x1 / n1 - x2 / n2) / se
                assert got["z_stat"] == pytest.approx(z)
                assert got["p_value"] == pytest.approx(0.5 * math.erfc(z / math.sqrt(2)), rel=1e-9, abs=1e-15)
        assert got["significant"] == (got["p_value"] < 0.05)


def test_pvalue_heights_are_ranks(spark):
    folder = data_dir("sf0.001")
    pvals = sorted(r["p_value"] for r in protocols.protocol_significance_tests(spark, folder).collect()
                   if r["p_value"] is not None)
    rows = protocols.pvalue_ecdf(spark, folder).collect()
    n = len(pvals)
    assert len(rows) == n
    heights = defaultdict(list)
    for i, p in enumerate(pvals, start=1):
        heights[p].append(i / n)
    got = defaultdict(list)
    for r in rows:
        got[r["p_value"]].append(r["ecdf"])
    assert set(got) == set(heights)
    for p, h in heights.items():
        assert sorted(got[p]) == pytest.approx(h)


def test_composition_offsets_stack_the_shares(spark):
    rows = exposure.os_composition(spark, data_dir("sf0.001")).collect()
    assert rows
    groups = defaultdict(list)
    for r in rows:
        groups[(r["side"], r["continent"])].append(r)
    for members in groups.values():
        members.sort(key=lambda r: (-r["percentage_share"], r["os"]))
        running = 0.0
        for r in members:
            assert r["start"] == pytest.approx(running)
            assert r["mid"] == pytest.approx(running + r["percentage_share"] / 2)
            assert r["labelled"] == (r["percentage_share"] > 7.0)
            running += r["percentage_share"]


def test_port_quantiles_are_exact_on_small_groups(spark):
    folder = data_dir("sf0.001")
    freq = exposure.open_port_count_frequency(spark, folder).collect()
    values = defaultdict(list)
    for r in freq:
        values[(r["side"], r["continent"])] += [r["num_open_ports"]] * r["hosts"]
    got = {(r["side"], r["continent"]): r for r in exposure.approx_open_port_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for key, vs in values.items():
        # Fewer values than the sketch's accuracy: the approximate percentile is the exact
        # smallest value whose rank reaches p * n.
        want = np.quantile(np.array(vs), [0.25, 0.5, 0.75, 0.9, 0.99], method="inverted_cdf")
        assert [got[key][c] for c in ("p25", "p50", "p75", "p90", "p99")] == [int(w) for w in want]


def test_approx_distinct_addresses_are_close(spark):
    folder = data_dir("sf0.01")
    exact = dict(duck(folder).sql(
        "SELECT autonomous_system.asn, count(DISTINCT host_identifier.ipv4) FROM hosts GROUP BY 1").fetchall())
    got = {r["asn"]: r["approx_addresses"] for r in snapshot.approx_distinct_hosts_by_asn(spark, folder).collect()}
    assert set(got) == set(exact)
    for asn, n in exact.items():
        assert abs(got[asn] - n) <= max(2, 0.05 * n)


def test_sampled_rates_are_exact_below_the_cap(spark):
    # Every country of the smallest tables has fewer than 10,000 hosts, so the sample is
    # the whole snapshot and the rates must equal the unsampled ones.
    folder = data_dir("sf0.001")
    sampled = protocols.sampled_baseline_insecure_rates(spark, folder)
    full = protocols.insecure_service_rates(spark, folder)
    assert sampled.columns == full.columns
    assert rows_of_spark(sampled) == rows_of_spark(full)


def test_residual_map_covers_every_region(spark):
    from hostlens.plans import covariates

    folder = data_dir("sf0.001")
    residuals = {r["country"]: r["residual"] for r in covariates.wealth_adjusted_residuals(spark, folder).collect()
                 if r["residual"] is not None}
    first_admin = dict(duck(folder).sql(
        "SELECT iso_a2_eh, arg_min(admin, (part_index, shape_id)) FROM region_shapes GROUP BY 1").fetchall())
    rows = covariates.wealth_residual_map(spark, folder).collect()
    assert sorted(r["region_code"] for r in rows) == sorted(first_admin)
    for r in rows:
        assert r["admin"] == first_admin[r["region_code"]]
        want = residuals.get(r["region_code"])
        if want is None:
            assert r["residual"] is None and r["band"] == "no data" and r["intensity"] is None
        else:
            assert r["residual"] == pytest.approx(want)
            assert r["band"] == ("better" if want < 0 else "worse")
            assert r["intensity"] == pytest.approx(min(abs(want) / 0.5, 1.0))
