"""Cross-cutting reports and downloadable exports of the summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens import DEFAULT_COHORT_ASN
from hostlens.functions.labels import safe_ratio
from hostlens.plans.common import insecurity_measures, measured_snapshot, mismatch_names, open_tables
from hostlens.plans.exposure import open_ports_cdf, os_share_by_continent
from hostlens.plans.ports import nonstandard_ports_by_country
from hostlens.plans.protocols import insecure_service_rates
from hostlens.plans.vulnerabilities import cve_prevalence_by_country, with_match_stats
from hostlens.session import new_table
from hostlens.sources.hosts import with_sides
from hostlens.sources.sinks import export_table


def country_exposure_report(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """One row per country code: insecure-service, CVE-match and non-standard-port rates for the
    cohort and for all hosts.

    Every per-host measure is computed on the host row (array functions, and one
    join to per-identifier match facts), so the whole report is one aggregation
    keyed on (side, code) over a single snapshot scan.
    """
    t = open_tables(spark, tables_dir)
    measures = {**insecurity_measures(), "n_mismatches": F.size(mismatch_names(t.port_registry))}
    hosts = measured_snapshot(t, ("location", "autonomous_system", "operating_system"), measures)
    hosts = hosts.where(F.col("location.country_code").isNotNull())
    measured = with_match_stats(hosts, t.advisories, t.hosts)
    rows = measured.select(F.col("location.country_code").alias("country_code"), "autonomous_system",
                           "n_services", "n_insecure", "has_cve",
                           (F.col("n_services") > 0).cast("int").alias("with_service"),
                           (F.col("n_mismatches") > 0).cast("int").alias("with_mismatch"))
    per_side = (with_sides(rows, cohort_asn).groupBy("side", "country_code")
                .agg(F.sum("n_services").alias("services"), F.sum("n_insecure").alias("insecure"),
                     F.count(F.lit(1)).alias("hosts"), F.sum("has_cve").alias("cve_hosts"),
                     F.sum("with_service").alias("service_hosts"), F.sum("with_mismatch").alias("mismatch_hosts")))

    def side_sum(side: str, col: str):
        return F.sum(F.when(F.col("side") == side, F.col(col)))

    wide = per_side.groupBy("country_code").agg(*[
        side_sum(side, col).alias(f"{side}_{col}")
        for side in ("cohort", "all") for col in ("services", "insecure", "hosts", "cve_hosts", "service_hosts",
                                                  "mismatch_hosts")])
    names = t.countries.select("country_code", "country_name")
    out = wide.join(names, "country_code", "left")
    return out.select(
        "country_code", "country_name",
        *[safe_ratio(F.col(f"{side}_insecure"), F.col(f"{side}_services")).alias(f"{side}_insecure_rate")
          for side in ("cohort", "all")],
        *[safe_ratio(F.col(f"{side}_cve_hosts"), F.col(f"{side}_hosts")).alias(f"{side}_cve_rate")
          for side in ("cohort", "all")],
        *[safe_ratio(F.col(f"{side}_mismatch_hosts"), F.col(f"{side}_service_hosts")).alias(f"{side}_mismatch_rate")
          for side in ("cohort", "all")])


# Summary tables written by export_result_tables, by file name.
EXPORTED = {
    "insecure_hosts": insecure_service_rates,
    "os_cve_locations": cve_prevalence_by_country,
    "os_share_by_continent": os_share_by_continent,
    "cdf_open_ports": open_ports_cdf,
    "nonstandard_ports": nonstandard_ports_by_country,
}


def export_result_tables(spark: SparkSession, tables_dir: str, target: str | None = None,
                         cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Write each summary table as header CSV and as JSON Lines under ``target`` and return an index
    of what was written: table, format, path and the row count read back from the files."""
    root = target or new_table(spark, "exports")
    index = []
    for name, job in EXPORTED.items():
        result = job(spark, tables_dir, cohort_asn=cohort_asn)
        # The job runs once: the CSV is written from the JSON files just written.
        export_table(result, f"{root}/{name}.json", "json")
        export_table(spark.read.schema(result.schema).json(f"{root}/{name}.json"), f"{root}/{name}.csv", "csv")
        for fmt in ("csv", "json"):
            path = f"{root}/{name}.{fmt}"
            reader = spark.read.option("header", True).csv(path) if fmt == "csv" else spark.read.json(path)
            index.append(reader.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table"), F.lit(fmt).alias("format"), F.lit(path).alias("path"),
                                 "rows"))
    out = index[0]
    for part in index[1:]:
        out = out.unionByName(part)
    return out
