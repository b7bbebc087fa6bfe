"""What was found, host by host and advisory by advisory, and how serious it is.

Matching happens per operating-system identifier, as in :mod:`hostlens.plans.vulnerabilities`. What the matched
advisories say about an identifier (their severities, their number, which conditions they meet) is
summed up once per identifier, so hosts are never multiplied by advisories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens import DEFAULT_COHORT_ASN
from hostlens.functions.cpe import cpe_parts, is_valid_cpe
from hostlens.functions.services import insecure
from hostlens.operators.joins import pattern_keys, wildcard_join
from hostlens.plans.common import insecurity_measures, mismatch_names, open_tables, pattern_entries, uri_matches
from hostlens.plans.covariates import wealth_residual_outliers
from hostlens.plans.protocols import top_insecurity_ratios
from hostlens.plans.vulnerabilities import URI, cve_binomial_significance
from hostlens.sources.hosts import snapshot, with_sides
from hostlens.sources.sinks import settle

# Severity bands of a CVSS base score, most severe first; an advisory without a score is 'unknown'.
SEVERITIES = ("critical", "high", "medium", "low", "none", "unknown")


def severity_bit(score: Column) -> Column:
    """The band of a base score as one bit: 1 for critical, 2 for high, and so on in the order of SEVERITIES."""
    bands = (score >= 9.0, score >= 7.0, score >= 4.0, score > 0, score == 0, score.isNull())
    return F.coalesce(*[F.when(band, F.lit(1 << i)) for i, band in enumerate(bands)])


def worst_severity(bits: Column) -> Column:
    """Name of the most severe band in a set of bits; NULL for none."""
    name = F.when(F.lit(False), F.lit(None).cast("string"))
    for i, severity in enumerate(SEVERITIES):
        name = name.when(bits.bitwiseAND(1 << i) != 0, F.lit(severity))
    return name


def advisory_severities(scores: DataFrame) -> DataFrame:
    """cve_id and the severity bit of its highest valid base score, whoever gave it."""
    score = F.col("base_score")
    valid = scores.where(score.isNotNull() & ~F.isnan(score) & score.between(0, 10))
    return valid.groupBy("cve_id").agg(severity_bit(F.max("base_score")).alias("severity"))


def severities_by_uri(hosts: DataFrame, advisories: DataFrame, scores: DataFrame) -> DataFrame:
    """Per matched identifier: ``severities`` of all its advisories as bits, ``known_severities`` of those with an id,
    and their number, ``advisories``."""
    # Few short rows meet in the matching and many pairs come out of it, so these are dealt anew before they are compared.
    pairs = uri_matches(hosts, advisories).select("uri", "cve_id").repartition("uri", "cve_id").distinct()
    rated = pairs.join(advisory_severities(scores), "cve_id", "left").withColumn(
        "severity", F.coalesce("severity", severity_bit(F.lit(None).cast("double"))))
    return rated.groupBy("uri").agg(F.bit_or("severity").alias("severities"), F.count("cve_id").alias("advisories"),
                                    F.bit_or(F.when(F.col("cve_id").isNotNull(), F.col("severity"))).alias("known_severities"))


def cve_severity_mix(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per side and country, hosts whose OS matches an advisory, by severity of the advisory and by their worst one."""
    t = open_tables(spark, tables_dir)
    hosts = snapshot(t.hosts, "location", "autonomous_system", "operating_system")
    rated = hosts.join(F.broadcast(severities_by_uri(t.hosts, t.advisories, t.advisory_scores)), F.col(URI) == F.col("uri"))
    # At most 64 sets of severities per side and country; only these are taken apart.
    sets = (with_sides(rated, cohort_asn, ("cohort", "rest"))
            .groupBy("side", F.col("location.country").alias("country"), "severities").agg(F.count(F.lit(1)).alias("n")))
    members = F.array(*[F.when(F.col("severities").bitwiseAND(1 << i) != 0, F.lit(s)) for i, s in enumerate(SEVERITIES)])
    each = sets.withColumn("severity", F.explode(F.array_compact(members)))
    return (each.groupBy("side", "country", "severity")
            .agg(F.sum("n").alias("hosts"),
                 F.sum(F.when(worst_severity(F.col("severities")) == F.col("severity"), F.col("n")).otherwise(0)).alias("worst_hosts")))


def version_key(version: Column) -> Column:
    """A dotted version as an array that sorts by number, part by part, missing parts being 0.

    NULL when a part is not all digits. Parts may be of any length.
    """
    # Trailing zero parts change nothing, so they go; then a shorter array is the smaller one, as Spark compares them.
    parts = F.split(F.regexp_replace(version, r"(\.0+)+\z", ""), r"\.", -1)
    digits = F.transform(parts, lambda p: F.regexp_replace(p, "^0+", ""))
    return F.when(version.rlike(r"\A[0-9]+(\.[0-9]+)*\z"), F.transform(digits, lambda d: F.struct(F.length(d).alias("size"), d.alias("digits"))))


def cve_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advisory: matched hosts, and how many remain when product kind, vulnerable flag and version bounds, which
    the matching ignores, are respected alone and all at once."""
    t = open_tables(spark, tables_dir)
    per_uri = snapshot(t.hosts, "operating_system").groupBy(F.col(URI).alias("uri")).agg(F.count(F.lit(1)).alias("n"))
    entries = pattern_entries(t.advisories).where(F.col("cve_id").isNotNull() & is_valid_cpe(F.col("cpe")))
    uris = t.hosts.select(F.col(URI).alias("uri")).where(is_valid_cpe(F.col("uri"))).distinct()
    matches = wildcard_join(uris, pattern_keys(entries.distinct()), "uri")
    version = version_key(cpe_parts(F.col("uri"))[5])
    in_range = ((F.col("from_version").isNull() | F.coalesce(version >= version_key(F.col("from_version")), F.lit(False)))
                & (F.col("before_version").isNull() | F.coalesce(version < version_key(F.col("before_version")), F.lit(False))))
    checked = matches.select("uri", "cve_id", (cpe_parts(F.col("uri"))[2] == cpe_parts(F.col("cpe"))[2]).alias("same_kind"),
                             F.coalesce("vulnerable", F.lit(False)).alias("vulnerable"), in_range.alias("in_range"))
    met = checked.withColumn("confirmed", F.col("same_kind") & F.col("vulnerable") & F.col("in_range"))
    conditions = ("same_kind", "vulnerable", "in_range", "confirmed")
    met = met.groupBy("uri", "cve_id").agg(*[F.bool_or(c).alias(c) for c in conditions])
    return (met.join(per_uri, "uri").groupBy("cve_id")
            .agg(F.sum("n").alias("hosts"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(f"{c}_hosts") for c in conditions]))


def host_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hosts to notify: every snapshot host with an insecure service, a registered service on another port or a matching
    advisory, with what was found on it."""
    t = open_tables(spark, tables_dir)
    ports = F.transform(F.filter("services", lambda s: s.isNotNull() & insecure(s)), lambda s: s["port"])
    ports = F.array_sort(F.array_distinct(F.filter(ports, lambda p: p.isNotNull())))
    measures = {"insecure_services": insecurity_measures()["n_insecure"],
                "insecure_ports": F.coalesce(ports, F.array().cast("array<bigint>")),
                "misplaced_services": F.size(mismatch_names(t.port_registry)).cast("bigint")}
    carry = ("location", "autonomous_system", "operating_system")
    hosts = snapshot(t.hosts, *carry, "services", derive=measures, carry=carry)
    rated = hosts.join(F.broadcast(severities_by_uri(t.hosts, t.advisories, t.advisory_scores)), F.col(URI) == F.col("uri"), "left")
    found = rated.select(F.col("host_identifier.ipv4").alias("ipv4"), F.col("autonomous_system.asn").alias("asn"),
                         F.col("location.country_code").alias("country_code"), "insecure_services", "insecure_ports", "misplaced_services",
                         F.coalesce("advisories", F.lit(0)).cast("bigint").alias("advisories"),
                         worst_severity(F.col("known_severities")).alias("worst_severity"))
    return found.where("insecure_services + misplaced_services + advisories > 0")


def number_label(value: Column, decimals: int) -> Column:
    """A number with a fixed count of decimals; what rounds to zero has no minus sign."""
    return F.regexp_replace(F.format_string(f"%.{decimals}f", value), r"^-(?=[0.]*$)", "")


def headline_findings(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """The findings as a report prints them, in reading order within each section: p-values of the vulnerability test, how much
    more often services are insecure, and the outliers from the wealth line by size of their residual."""
    def section(rows: DataFrame, name: Column, value: str, order: Column, label: Column) -> DataFrame:
        return rows.select(name.alias("section"), "country", F.col(value).alias("value"), order.alias("order"), label.alias("label"))

    tests = cve_binomial_significance(spark, tables_dir, cohort_asn)
    ratios = top_insecurity_ratios(spark, tables_dir, cohort_asn)
    outliers = wealth_residual_outliers(spark, tables_dir, cohort_asn)
    found = (section(tests, F.lit("cve_test"), "p_value", F.col("p_value"), number_label(F.col("p_value"), 3))
             .unionByName(section(ratios, F.lit("insecurity_ratio"), "percent_more", F.col("rank").cast("double"),
                                  F.concat(number_label(F.col("percent_more"), 0), F.lit("% more"))))
             .unionByName(section(outliers, F.concat(F.lit("wealth_"), F.col("label")), "residual", -F.abs("residual"),
                                  number_label(F.col("residual"), 3))))
    position = F.row_number().over(Window.partitionBy("section").orderBy("order", F.col("country").asc_nulls_last()))
    return settle(found).select("section", position.cast("bigint").alias("position"), "country", "value", "label")
