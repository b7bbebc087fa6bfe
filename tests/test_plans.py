"""Plan shape: no Python in the hot path, pruned reads, no nested-loop CPE join, no explode for counts."""

from hostlens.plans.ports import nonstandard_ports_by_country
from hostlens.plans.protocols import insecure_service_rates
from hostlens.plans.snapshot import cohort_split_counts
from hostlens.plans.vulnerabilities import cve_prevalence_by_country, host_cve_map_from, with_match_stats
from hostlens.sources.catalog import Tables
from hostlens.sources.hosts import snapshot
from sqlcheck import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rates_prune_columns_and_avoid_python(spark):
    text = plan(insecure_service_rates(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text
    # The smaller columns decide which of two tied records counts, so they are read along with the services.
    # The services are never read for them.
    for job in (cve_prevalence_by_country, cohort_split_counts):
        scans = [line for line in plan(job(spark, data_dir("sf0.001"))).splitlines() if "FileScan parquet" in line]
        assert scans and all("services" not in s and "ports_list" not in s for s in scans)
    # Services are counted with array functions, not exploded: the only generator tags
    # each host's already-computed counts with its comparison sides.
    generators = [line for line in text.splitlines() if "Generate" in line]
    assert all("explode(services" not in g and "n_services" in g for g in generators)


def test_cpe_match_is_an_equi_join(spark):
    t = Tables(spark, data_dir("sf0.001"))
    text = plan(host_cve_map_from(snapshot(t.hosts, "operating_system"), t.advisories))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    text = plan(cve_prevalence_by_country(spark, data_dir("sf0.001")))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_mismatch_counts_need_no_explode(spark):
    text = plan(nonstandard_ports_by_country(spark, data_dir("sf0.001")))
    assert "Generate explode(services" not in text and "EvalPython" not in text


def test_measures_before_the_shuffle_keep_the_same_records(spark):
    from sqlcheck import rows_of_spark

    from hostlens.plans.common import host_insecurity, insecurity_measures, measured_snapshot
    from hostlens.sources.hosts import snapshot as snap_of
    from pyspark.sql import functions as F

    # Repeated rows, stale records and ties in the odd tables decide which record wins.
    t = Tables(spark, data_dir("odd"))
    cols = ["host_identifier", "location", "autonomous_system", "n_services", "n_insecure"]
    early = measured_snapshot(t, ("location", "autonomous_system"), insecurity_measures()).select(*cols)
    late = host_insecurity(snap_of(t.hosts, "location", "autonomous_system", "services")).select(*cols)
    assert rows_of_spark(early) == rows_of_spark(late)
    ports = snap_of(t.hosts, "location", "autonomous_system", "ports_list",
                    derive={"n": F.array_size("ports_list")}, carry=("location",))
    plain = snap_of(t.hosts, "location", "autonomous_system", "ports_list").select(
        "host_identifier", "last_updated_at", "location", F.array_size("ports_list").alias("n"))
    assert rows_of_spark(ports) == rows_of_spark(plain)


def test_hosts_are_not_shuffled_by_identifier(spark, capsys):
    hosts = spark.createDataFrame([((None,),)], "operating_system struct<uniform_resource_identifier: string>")
    advisories = spark.createDataFrame([], "cve struct<CVE_data_meta: struct<ID: string>>, configurations struct<nodes: "
                                           "array<struct<cpe_match: array<struct<cpe23Uri: string, vulnerable: boolean>>>>>")
    flagged = with_match_stats(hosts, advisories)
    flagged.explain("extended")
    assert "strategy=broadcast" in capsys.readouterr().out
    assert [r.has_cve for r in flagged.collect()] == [0]
