"""Findings, comparisons, feeds and versions against direct computations on small tables."""

import json
import math
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hostlens.functions.cpe import register_sql_functions
from hostlens.plans import comparisons, findings, versions
from hostlens.plans.covariates import wealth_residual_outliers
from hostlens.plans.feeds import load_feed_documents
from hostlens.plans.protocols import top_insecurity_ratios
from hostlens.plans.vulnerabilities import cve_binomial_significance, cve_prevalence_from
from hostlens.sources.catalog import Tables
from hostlens.sources.hosts import snapshot
from sqlcheck import data_dir


def test_versions_compare_as_numbers(spark):
    rising = ["0", "0.0.1", "1", "1.0.1", "1.2", "1.10", "2", "10.0", "10.0.0.1", "99999999999999999999999999999999999999999999"]
    rows = spark.createDataFrame([(a, b) for a in rising for b in rising], "a string, b string")
    for row in rows.select("a", "b", (findings.version_key(F.col("a")) < findings.version_key(F.col("b"))).alias("less")).collect():
        assert row.less == (rising.index(row.a) < rising.index(row.b))
    same = spark.createDataFrame([("1", "1.0.0"), ("01.2", "1.2"), ("0", "0.0"), ("1.100", "1.0100")], "a string, b string")
    assert all(r[0] for r in same.select(findings.version_key(F.col("a")) == findings.version_key(F.col("b"))).collect())
    odd = spark.createDataFrame([(v,) for v in ("", "*", "-", "1.", ".1", "1..2", "1.2b", "1\n", None)], "a string")
    assert all(r[0] is None for r in odd.select(findings.version_key(F.col("a"))).collect())


def test_labels_have_fixed_decimals(spark):
    values = {0.04149: "0.041", -0.0004: "0.000", -0.0006: "-0.001", 1234.5: "1234.500", 0.0: "0.000"}
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert {r.v: r.label for r in rows.withColumn("label", findings.number_label(F.col("v"), 3)).collect()} == values


def test_headline_findings_list_every_source_row(spark):
    folder = data_dir("sf0.01")
    found = {}
    for r in findings.headline_findings(spark, folder).orderBy("section", "position").collect():
        found.setdefault(r.section, []).append((r.country, r.value))
        assert r.position == len(found[r.section])
    tests = sorted((r.p_value, r.country) for r in cve_binomial_significance(spark, folder).collect())
    assert found.get("cve_test", []) == [(c, p) for p, c in tests]
    assert found["insecurity_ratio"] == [(r.country, r.percent_more) for r in top_insecurity_ratios(spark, folder).orderBy("rank").collect()]
    outliers = wealth_residual_outliers(spark, folder).collect()
    for label in ("worse", "better"):
        rows = sorted((-abs(r.residual), r.country, r.residual) for r in outliers if r.label == label)
        assert found.get(f"wealth_{label}", []) == [(c, pytest.approx(v)) for _, c, v in rows]


def test_rank_test_counts_pairs(spark):
    groups = {"ties": ([3, 3, 5, 0], [3, 1, 0, 0, 5]), "same": ([2, 2], [2]), "apart": ([9, 8], [1, 2, 3]), "alone": ([1], [])}
    rows = [(key, v, a.count(v), b.count(v)) for key, (a, b) in groups.items() for v in {*a, *b}]
    counts = spark.createDataFrame(rows, "key string, v int, a long, b long")
    found = {r.key: r for r in comparisons.rank_test(counts, "key", "v", "a", "b").collect()}
    assert set(found) == {"ties", "same", "apart"}
    for key, row in found.items():
        a, b = groups[key]
        wins = sum((x > y) + (x == y) / 2 for x in a for y in b)
        assert row.superiority == pytest.approx(wins / len(a) / len(b))
        # The variance of the rank sum, from the ranks themselves.
        every = sorted(a + b)
        ranks = [(every.index(v) + 1 + every.index(v) + every.count(v)) / 2 for v in every]
        n = len(every)
        spread = sum((r - (n + 1) / 2) ** 2 for r in ranks) * len(a) * len(b) / n / (n - 1)
        if key == "same":
            assert row.z is None and row.p_value == 1
        else:
            z = (wins - len(a) * len(b) / 2) / math.sqrt(spread)
            assert row.z == pytest.approx(z) and row.p_value == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, abs=1e-9)


def test_open_ports_test_runs_on_hosts(spark):
    rows = comparisons.open_ports_cohort_test(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.significant == (r.p_value < 0.05) and (r.z is None or (r.z > 0) == (r.superiority > 0.5)) for r in rows)


def test_balanced_weights_hold_large_countries_down(spark):
    counts = spark.createDataFrame([("a", 1, 30), ("a", 2, 10), ("b", 1, 5), (None, 1, 20)], "country string, v int, n long")
    weights = {(r.country, r.v): r.weight for r in comparisons.balanced_weights(counts, 10).collect()}
    assert weights == {("a", 1): 7.5, ("a", 2): 2.5, ("b", 1): 5, (None, 1): 10}


def test_session_functions_check_and_compare(spark):
    register_sql_functions(spark)
    host = "cpe:2.3:o:maker:box:1:*:*:*:*:*:*:*"
    cases = {host: (True, True), host.replace(":o:", ":a:"): (True, True), host.replace("maker", "Maker"): (True, False),
             host.replace("box:1", "box:*"): (False, True), host.replace("box", "b\\:ox"): (False, None), host[:-2]: (False, None)}
    for pattern, (valid, matches) in cases.items():
        row = spark.sql("SELECT valid_cpe(:p) valid, valid_cpe(:p, 8) loose, compare_cpe(:p, :h) matches", {"p": pattern, "h": host}).first()
        assert row.valid == valid and row.loose == (valid or "box:*" in pattern)
        assert matches is None or row.matches == matches
    assert spark.sql("SELECT valid_cpe(NULL)").first()[0] is False


def test_hosts_are_counted_without_sorting_and_matches_dealt_anew(spark):
    t = Tables(spark, data_dir("sf0.001"))

    def plan(df) -> str:
        return df._jdf.queryExecution().toString()

    prevalence = plan(cve_prevalence_from(snapshot(t.hosts, "location", "autonomous_system", "operating_system"), t.advisories))
    over_hosts = [line for line in prevalence.splitlines() if "partial_sum(has_cve" in line]
    assert over_hosts and all("HashAggregate" in line for line in over_hosts)
    assert "REPARTITION_BY_COL" in plan(findings.severities_by_uri(t.hosts, t.advisories, t.advisory_scores))
