"""Weak TLS, SMB and SSH settings: per-service flags, per-country rates, tests and ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens import DEFAULT_COHORT_ASN
from hostlens.functions import services as svc
from hostlens.functions.labels import ratio_band, safe_ratio
from hostlens.operators.aggregates import first_non_null
from hostlens.operators.joins import compare_cohorts, cover_regions
from hostlens.operators.statistics import compare_proportions
from hostlens.operators.windows import positional_ecdf, stratified_sample
from hostlens.plans.common import host_insecurity, host_snapshot, insecurity_measures, ipv4, measured_snapshot, open_tables
from hostlens.sources.hosts import cohort_flag, snapshot, with_sides
from hostlens.sources.sinks import settle

RATE_COLUMNS = ["country", "cohort_total", "cohort_insecure", "cohort_insecure_rate",
                "baseline_total", "baseline_insecure", "baseline_insecure_rate"]


def exploded_services(hosts: DataFrame) -> DataFrame:
    """One row per non-NULL service element: ``ipv4``, 1-based ``position`` and ``s`` (the struct)."""
    carried = [c for c in ("location", "autonomous_system") if c in hosts.columns]
    rows = hosts.select(ipv4().alias("ipv4"), *carried, F.posexplode("services").alias("pos", "s"))
    return (rows.where(F.col("s").isNotNull())
            .withColumn("position", (F.col("pos") + 1).cast("bigint")).drop("pos"))


def host_services_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per service of each snapshot host with the fields the weakness and port checks read."""
    t = open_tables(spark, tables_dir)
    s = exploded_services(host_snapshot(t, "services"))
    return s.select("ipv4", "position", F.col("s.port").alias("port"),
                    F.col("s.service_name").alias("service_name"),
                    F.col("s.tls.version_selected").alias("tls_version"),
                    F.col("s.smb.smbv1_support").alias("smbv1_support"),
                    F.col("s.smb.smb_version.major").alias("smb_major"),
                    F.col("s.ssh.kex_init_message.client_to_server_ciphers").alias("client_ciphers"),
                    F.col("s.ssh.kex_init_message.server_to_client_ciphers").alias("server_ciphers"))


def service_weakness_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service of each snapshot host: weak_tls, smbv1, weak_ssh and their union, never NULL.

    The flags are evaluated on the raw record, so only four booleans and a position
    per service cross the per-address shuffle.
    """
    t = open_tables(spark, tables_dir)
    flags = F.transform("services", lambda e, i: F.struct(
        (i + 1).cast("bigint").alias("position"), e.isNull().alias("missing"), svc.weak_tls(e).alias("weak_tls"),
        svc.smbv1(e).alias("smbv1"), svc.weak_ssh(e).alias("weak_ssh"), svc.insecure(e).alias("insecure")))
    hosts = snapshot(t.hosts, "services", derive={"flags": flags})
    rows = hosts.select(ipv4().alias("ipv4"), F.explode("flags").alias("f")).where(~F.col("f.missing"))
    return rows.select("ipv4", "f.position", "f.weak_tls", "f.smbv1", "f.weak_ssh", "f.insecure")


def service_rates(hosts: DataFrame, prefix: str) -> DataFrame:
    """Per country code: services, insecure services and their rate, over hosts with services.

    Services are counted per host with array functions and summed, so the nested
    list is never exploded; hosts without services add nothing (as after an unnest).
    """
    return summed_service_rates(host_insecurity(hosts), prefix)


def summed_service_rates(per_host: DataFrame, prefix: str) -> DataFrame:
    """:func:`service_rates` for rows that already carry ``n_services`` and ``n_insecure``."""
    per_host = per_host.where(F.col("n_services") > 0)
    return (per_host.groupBy(F.col("location.country_code").alias("country"))
            .agg(F.sum("n_services").cast("bigint").alias(f"{prefix}_total"),
                 F.sum("n_insecure").cast("bigint").alias(f"{prefix}_insecure"))
            .withColumn(f"{prefix}_insecure_rate",
                        safe_ratio(F.col(f"{prefix}_insecure"), F.col(f"{prefix}_total"))))


def insecure_rates_side_by_side(cohort_hosts: DataFrame, baseline_hosts: DataFrame) -> DataFrame:
    """Cohort and baseline service rates per code, full-outer joined (NULL codes stay unpaired)."""
    joined = compare_cohorts(service_rates(cohort_hosts, "cohort"), service_rates(baseline_hosts, "baseline"),
                             "country")
    return joined.select(*RATE_COLUMNS)


def insecure_service_rates_from(per_host: DataFrame, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Rates for snapshot hosts with per-host ``n_services`` and ``n_insecure`` (see
    :func:`hostlens.plans.common.insecurity_measures`): hosts need a non-NULL country name;
    baseline = all hosts.

    The cohort is a subset of the baseline, so both sides come from one pass:
    rows are tagged with their sides, summed per (side, code) with map-side
    partial aggregation, and the few resulting rows are pivoted into columns.
    A NULL code stays one row per side, as a join on the code would leave it.
    """
    per_host = per_host.where(F.col("location.country").isNotNull() & (F.col("n_services") > 0))
    sides = {"cohort": "cohort", "all": "baseline"}
    per_side = (with_sides(per_host, cohort_asn, tuple(sides))
                .groupBy("side", F.col("location.country_code").alias("country"))
                .agg(F.sum("n_services").cast("bigint").alias("total"),
                     F.sum("n_insecure").cast("bigint").alias("insecure")))
    unpaired = F.when(F.col("country").isNull(), F.col("side"))
    wide = per_side.groupBy("country", unpaired.alias("_unpaired")).agg(*[
        F.sum(F.when(F.col("side") == side, F.col(measure))).cast("bigint").alias(f"{prefix}_{measure}")
        for side, prefix in sides.items() for measure in ("total", "insecure")])
    for prefix in sides.values():
        wide = wide.withColumn(f"{prefix}_insecure_rate",
                               safe_ratio(F.col(f"{prefix}_insecure"), F.col(f"{prefix}_total")))
    return wide.select(*RATE_COLUMNS)


def insecure_service_rates(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per country code, services and weak-protocol services for the cohort and for all hosts."""
    t = open_tables(spark, tables_dir)
    per_host = measured_snapshot(t, ("location", "autonomous_system"), insecurity_measures())
    return insecure_service_rates_from(per_host, cohort_asn)


def insecure_hosts_by_country(spark: SparkSession, tables_dir: str,
                              cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per side and country code: hosts with an insecure service among hosts with any service."""
    t = open_tables(spark, tables_dir)
    per_host = measured_snapshot(t, ("location", "autonomous_system"), insecurity_measures())
    sided = with_sides(per_host.where(F.col("n_services") > 0), cohort_asn)
    return (sided.groupBy("side", F.col("location.country_code").alias("country_code"))
            .agg(F.count(F.lit(1)).alias("hosts"),
                 F.count_if(F.col("n_insecure") > 0).cast("bigint").alias("insecure_hosts"))
            .withColumn("rate", safe_ratio(F.col("insecure_hosts"), F.col("hosts"))))


def tls_version_mix(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per side and country code, services by negotiated TLS version as reported (NULL is a version).

    Each host's list of reported versions (one per service with TLS details) is
    taken before the per-address shuffle, so only those strings cross the network.
    """
    t = open_tables(spark, tables_dir)
    versions = F.transform(F.filter("services.tls", lambda s: s.isNotNull()), lambda s: s["version_selected"])
    hosts = measured_snapshot(t, ("location", "autonomous_system"), {"tls_versions": versions})
    tls = hosts.select("location", "autonomous_system", F.explode("tls_versions").alias("version"))
    sided = with_sides(tls, cohort_asn)
    counts = (sided.groupBy("side", F.col("location.country_code").alias("country_code"), "version")
              .agg(F.count(F.lit(1)).alias("services")))
    total = F.sum("services").over(Window.partitionBy("side", "country_code"))
    return counts.withColumn("share", safe_ratio(F.col("services"), total))


def smb_version_mix(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per side and country code, SMB services by reported major and minor version and SMBv1
    support (NULL is a value), with each combination's share of the group's SMB services.

    Only each host's SMB details (one small struct per service that has them) are
    taken before the per-address shuffle.
    """
    t = open_tables(spark, tables_dir)
    smb = F.filter("services.smb", lambda s: s.isNotNull())
    hosts = measured_snapshot(t, ("location", "autonomous_system"), {"smb": smb})
    rows = hosts.select("location", "autonomous_system", F.explode("smb").alias("s"))
    counts = (with_sides(rows, cohort_asn)
              .groupBy("side", F.col("location.country_code").alias("country_code"),
                       F.col("s.smb_version.major").alias("major"), F.col("s.smb_version.minor").alias("minor"),
                       F.col("s.smbv1_support").alias("smbv1_support"))
              .agg(F.count(F.lit(1)).alias("services")))
    total = F.sum("services").over(Window.partitionBy("side", "country_code"))
    return counts.withColumn("share", safe_ratio(F.col("services"), total))


def weak_protocol_breakdown(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per side and country code: services, and those with weak TLS, SMB version 1 or weak SSH
    ciphers, each with its share of the services.

    Shows which protocol drives a country's insecure-service rate.  A service
    can count under several protocols; ``insecure`` counts it once.  Counts are
    array filters on the host row summed by one partially aggregated group-by,
    so the services are never exploded.  Rows with no services are left out.
    """
    t = open_tables(spark, tables_dir)
    checks = {"weak_tls": svc.weak_tls, "smbv1": svc.smbv1, "weak_ssh": svc.weak_ssh, "insecure": svc.insecure}

    def counted(check):
        return F.coalesce(F.size(F.filter("services", lambda e: e.isNotNull() & check(e))), F.lit(0))

    measures = {"n_services": F.coalesce(F.array_size("services"), F.lit(0)),
                **{f"n_{name}": counted(check) for name, check in checks.items()}}
    hosts = measured_snapshot(t, ("location", "autonomous_system"), measures)
    per_host = (hosts.where(F.col("location.country_code").isNotNull())
                .select("location", "autonomous_system", F.col("n_services").alias("services"),
                        *[F.col(f"n_{name}").alias(name) for name in checks]))
    grouped = (with_sides(per_host, cohort_asn)
               .groupBy("side", F.col("location.country_code").alias("country_code"))
               .agg(*[F.sum(c).cast("bigint").alias(c) for c in ["services", *checks]])
               .where(F.col("services") > 0))
    return grouped.select("side", "country_code", "services", *checks,
                          *[safe_ratio(F.col(name), F.col("services")).alias(f"{name}_share") for name in checks])


def weak_ssh_cipher_counts(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per side and lower-cased SSH cipher: services offering it in either direction, and whether
    it counts as weak.

    A service counts once per cipher however often it lists it.  The explode is
    followed by partial aggregation on (side, cipher), a small key set, so even
    a cipher every host offers is combined map-side.
    """
    t = open_tables(spark, tables_dir)
    none = F.array().cast("array<string>")

    def service_ciphers(s):
        kex = s["ssh"]["kex_init_message"]
        both = F.concat(F.coalesce(kex["client_to_server_ciphers"], none),
                        F.coalesce(kex["server_to_client_ciphers"], none))
        return F.array_distinct(F.filter(F.transform(both, lambda c: F.lower(c)), lambda c: c.isNotNull()))

    # One entry per (service, cipher), gathered on the raw record before the shuffle.
    offered_by_host = F.flatten(F.transform(F.filter("services", lambda s: s.isNotNull()), service_ciphers))
    hosts = snapshot(t.hosts, "autonomous_system", "services", derive={"ciphers": offered_by_host},
                     carry=("autonomous_system",))
    offered = hosts.select("autonomous_system", F.explode("ciphers").alias("cipher"))
    return (with_sides(offered, cohort_asn).groupBy("side", "cipher")
            .agg(F.count(F.lit(1)).alias("services"))
            .withColumn("weak", svc.weak_cipher(F.col("cipher"))))


def sampled_baseline_insecure_rates(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                                    n: int = 10_000, seed: str | int = 0) -> DataFrame:
    """Cohort rates over all cohort hosts against a baseline of at most n sampled hosts per country."""
    t = open_tables(spark, tables_dir)
    hosts = measured_snapshot(t, ("location", "autonomous_system"), insecurity_measures())
    # Per-host counts are settled as a narrow table, so the cohort side and the sample
    # read the snapshot once and never carry the nested services.
    per_host = settle(hosts.where(F.col("location.country").isNotNull())
                      .select(ipv4().alias("_ipv4"), "location", cohort_flag(cohort_asn).alias("_cohort"),
                              "n_services", "n_insecure"))
    sample = stratified_sample(per_host, ["location.country"], n, "_ipv4", seed)
    joined = compare_cohorts(summed_service_rates(per_host.where(F.col("_cohort")), "cohort"),
                             summed_service_rates(sample, "baseline"), "country")
    return joined.select(*RATE_COLUMNS)


def insecurity_ratios(rates: DataFrame) -> DataFrame:
    """Add ``ratio`` = cohort rate / baseline rate (NULL when either is NULL or the divisor is 0)."""
    return rates.withColumn("ratio", F.try_divide(F.col("cohort_insecure_rate"), F.col("baseline_insecure_rate")))


def protocol_tests_from(rates: DataFrame, exact_below: int = 30, alpha: float = 0.05) -> DataFrame:
    complete = rates.na.drop()
    tested = compare_proportions(complete, "cohort_insecure", "cohort_total", "baseline_insecure",
                                 "baseline_total", exact_below=exact_below, alpha=alpha)
    return tested.select("country", "test_used", "z_stat", "p_value", "significant")


def protocol_significance_tests(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                                exact_below: int = 30, alpha: float = 0.05) -> DataFrame:
    """Per country code: is the cohort's insecure-service share above the all-host share?

    Fisher's exact test for cohorts under ``exact_below`` services, a pooled
    one-sided z test otherwise; no multiple-test correction.
    """
    return protocol_tests_from(insecure_service_rates(spark, tables_dir, cohort_asn), exact_below, alpha)


def pvalue_ecdf(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Empirical distribution of the protocol test p-values, ties getting distinct heights."""
    tests = protocol_significance_tests(spark, tables_dir, cohort_asn)
    return positional_ecdf(tests, "p_value", "country").select("country", "p_value", "ecdf")


def top_insecurity_ratios(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                          k: int = 10) -> DataFrame:
    """The k country codes where the cohort's insecure-service rate most exceeds the all-host rate."""
    t = open_tables(spark, tables_dir)
    r = insecurity_ratios(insecure_service_rates(spark, tables_dir, cohort_asn))
    r = r.where(F.col("ratio").isNotNull() & F.col("country").isNotNull()
                & F.col("cohort_insecure_rate").isNotNull() & F.col("baseline_insecure_rate").isNotNull())
    top = r.orderBy(F.col("ratio").desc(), F.col("country").asc()).limit(k)
    names = t.countries.select(F.col("country_code").alias("country"), "country_name")
    w = Window.orderBy(F.col("ratio").desc(), F.col("country").asc())
    return (top.join(names, "country", "left")
            .withColumn("rank", F.row_number().over(w).cast("bigint"))
            .withColumn("percent_more", (F.col("ratio") - 1.0) * 100.0)
            .select("rank", "country", "country_name", "cohort_insecure_rate", "baseline_insecure_rate",
                    "ratio", "percent_more"))


def region_attributes(shapes: DataFrame) -> DataFrame:
    """One row per region code: ``admin`` of its part with the smallest part_index, then shape_id."""
    order = F.struct("part_index", "shape_id")
    return (shapes.groupBy(F.col("iso_a2_eh").alias("region_code"))
            .agg(first_non_null("admin", order).alias("admin")))


def insecurity_ratio_by_region(spark: SparkSession, tables_dir: str,
                               cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """For every map region: cohort / all-host insecure-service rate ratio, band and intensity."""
    t = open_tables(spark, tables_dir)
    r = (insecurity_ratios(insecure_service_rates(spark, tables_dir, cohort_asn))
         .where(F.col("ratio").isNotNull() & F.col("country").isNotNull()).select("country", "ratio"))
    covered = cover_regions(region_attributes(t.region_shapes), r.withColumnRenamed("country", "code"),
                            "region_code", "code")
    band, intensity = ratio_band(F.col("ratio"))
    return covered.select("region_code", "admin", "ratio", band.alias("band"), intensity.alias("intensity"))
