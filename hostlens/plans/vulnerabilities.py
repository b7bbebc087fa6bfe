"""Advisories, CPE matching of host operating systems, and CVE prevalence.

The wildcard match runs on the distinct valid OS identifiers, never on hosts:
hosts sharing an identifier share its matches, so per-host results come from
one join of hosts to small per-identifier facts.  That keeps a popular
identifier (a third of all hosts) from multiplying the expensive step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens import DEFAULT_COHORT_ASN
from hostlens.functions.cpe import field_count, invalid_reason, is_valid_cpe, register_sql_functions, wildcard_count
from hostlens.functions.labels import os_label, percentage
from hostlens.functions.services import has_insecure_service
from hostlens.operators.joins import attach_baseline, compare_cohorts
from hostlens.operators.statistics import binomial_test
from hostlens.operators.windows import stratified_sample
from hostlens.plans.common import advisory_patterns, ipv4, open_tables, uri_matches
from hostlens.sources.hosts import cohort_flag, latest_records, snapshot, with_sides
from hostlens.sources.sinks import settle, store_table

URI = "operating_system.uniform_resource_identifier"
# Feed times are text like 2021-03-04T12:30Z; X reads the Z as UTC whatever the session zone.
FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mmX"


def feed_time(col: Column) -> Column:
    """Parse a feed time; NULL when the text does not have the feed's form."""
    return F.try_to_timestamp(col, F.lit(FEED_TIME_FORMAT))


# ---- advisory table ----------------------------------------------------------------------

def latest_advisories(advisories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, quarantine)``: one row per vulnerability id (latest modification), and id-less rows."""
    cve_id = F.col("cve.CVE_data_meta.ID")
    kept = latest_records(advisories.where(cve_id.isNotNull())
                          .withColumn("_modified", feed_time(F.col("lastModifiedDate"))),
                          key="cve.CVE_data_meta.ID", order="_modified").drop("_modified")
    return kept, advisories.where(cve_id.isNull())


def advisory_summary(advisories: DataFrame) -> DataFrame:
    """Flat view: id, feed year, parsed times, top-level node count and pattern count."""
    nodes = F.col("configurations.nodes")
    patterns = F.aggregate(nodes, F.lit(0).cast("bigint"),
                           lambda acc, n: acc + F.coalesce(F.array_size(n["cpe_match"]), F.lit(0)).cast("bigint"))
    return advisories.select(
        F.col("cve.CVE_data_meta.ID").alias("cve_id"), "feed_year",
        feed_time(F.col("publishedDate")).alias("published_at"),
        feed_time(F.col("lastModifiedDate")).alias("last_modified_at"),
        F.coalesce(F.array_size(nodes), F.lit(0)).cast("bigint").alias("node_count"),
        F.coalesce(patterns, F.lit(0)).cast("bigint").alias("pattern_count"))


def ingest_advisory_feeds(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load feed rows into one advisory table, one row per id, and return its flat summary.

    Rows without an id are quarantined; the table keeps every nested field. With a ``target``, a rerun replaces
    the table there.
    """
    t = open_tables(spark, tables_dir)
    kept, bad = latest_advisories(t.advisories)
    store_table(bad, "advisories_quarantine", target and f"{target}/quarantine")
    return advisory_summary(store_table(kept, "advisories", target))


def advisory_patterns_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per CPE pattern of each top-level configuration node, repeats kept."""
    return advisory_patterns(open_tables(spark, tables_dir).advisories)


def cpe_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct CPE string of host OS identifiers and advisory patterns, with its validity."""
    t = open_tables(spark, tables_dir)
    host_cpes = t.hosts.select(F.col(URI).alias("cpe"))
    pattern_cpes = advisory_patterns(t.advisories).select("cpe")
    cpes = host_cpes.unionByName(pattern_cpes).where(F.col("cpe").isNotNull()).distinct()
    c = F.col("cpe")
    return cpes.select("cpe", field_count(c).alias("field_count"), wildcard_count(c).alias("wildcards"),
                       is_valid_cpe(c).alias("valid"), invalid_reason(c).alias("reason"))


def register_cpe_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register ``valid_cpe`` and ``compare_cpe`` as session SQL functions and use them.

    Returns, per distinct advisory pattern, its validity by ``valid_cpe`` and
    whether ``compare_cpe`` finds it matching itself (true for every valid one),
    computed by Spark SQL over a temporary view of the patterns.
    """
    register_sql_functions(spark)
    view = f"advisory_patterns_{uuid.uuid4().hex[:8]}"
    advisory_patterns(open_tables(spark, tables_dir).advisories).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT cpe, count(*) AS occurrences, valid_cpe(cpe) AS valid,
               valid_cpe(cpe) AND compare_cpe(cpe, cpe) AS matches_itself
        FROM {view} WHERE cpe IS NOT NULL GROUP BY cpe""")


# ---- host to advisory map -------------------------------------------------------------------

# Largest number of (identifier, pattern) match rows shipped to every task as a broadcast.
MAX_BROADCAST_MATCHES = 500_000


def matches_of_hosts(host_uris: DataFrame, matches: DataFrame) -> DataFrame:
    """(host_ip, cve_id, cpe) for every row of ``host_uris`` (host_ip, uri) and every match of its identifier.

    Each match row fans out to every host carrying its identifier, so the hosts must be
    the streamed side: when the counted matches fit :data:`MAX_BROADCAST_MATCHES` they are
    broadcast and every host partition produces its own rows; otherwise a shuffle join on the
    identifier lets adaptive execution split an identifier shared by many hosts.

    Before the broadcast join the hosts, short rows with up to thousands of matches each, are dealt over a fixed number of
    tasks: where they were read, one file's hosts would all be multiplied by one task.
    """
    matches = settle(matches)
    host_uris = host_uris.where(is_valid_cpe(F.col("uri")))
    if matches.count() <= MAX_BROADCAST_MATCHES:
        tasks = int(host_uris.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        host_uris, matches = host_uris.repartition(tasks, "host_ip"), F.broadcast(matches)
    return host_uris.join(matches, "uri").select("host_ip", "cve_id", "cpe")


def host_cve_map_from(hosts: DataFrame, advisories: DataFrame, scans: DataFrame | None = None) -> DataFrame:
    """(host_ip, cve_id, cpe) for every snapshot host and matching pattern occurrence.

    Matches are found for distinct identifiers, taken from the raw ``scans`` when given, else from ``hosts``.
    """
    return matches_of_hosts(hosts.select(ipv4().alias("host_ip"), F.col(URI).alias("uri")),
                            uri_matches(hosts if scans is None else scans, advisories))


def host_cve_map(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Map each snapshot host to every advisory pattern matching its OS, stored as a table."""
    t = open_tables(spark, tables_dir)
    hosts = snapshot(t.hosts, "operating_system")
    return store_table(host_cve_map_from(hosts, t.advisories, t.hosts), "host_cve_map", target)


def uri_match_stats(hosts: DataFrame, advisories: DataFrame) -> DataFrame:
    """Per matched identifier of ``hosts``: match rows (repeats counted) and distinct advisories."""
    return (uri_matches(hosts, advisories).groupBy("uri")
            .agg(F.count(F.lit(1)).alias("match_count"), F.count_distinct("cve_id").alias("cve_count")))


def with_match_stats(hosts: DataFrame, advisories: DataFrame, scans: DataFrame | None = None) -> DataFrame:
    """Add ``has_cve`` (0/1), ``match_count`` and ``cve_count`` per host without multiplying hosts.

    Identifiers are matched from the raw ``scans`` when given (see
    :func:`hostlens.plans.common.uri_matches`); the left join keeps exactly the
    statistics of the identifiers ``hosts`` carry.

    The statistics, one short row per identifier that an advisory names, go to every
    task. Shuffled by identifier, all hosts with the most popular one, and all
    without any, would meet in one task.
    """
    stats = uri_match_stats(hosts if scans is None else scans, advisories)
    joined = hosts.join(F.broadcast(stats), F.col(URI) == stats["uri"], "left").drop("uri")
    return (joined.withColumn("match_count", F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint"))
            .withColumn("cve_count", F.coalesce(F.col("cve_count"), F.lit(0)).cast("bigint"))
            .withColumn("has_cve", (F.col("match_count") > 0).cast("int")))


def host_cve_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot host with a 0/1 match flag, its match rows and distinct advisories."""
    t = open_tables(spark, tables_dir)
    hosts = snapshot(t.hosts, "operating_system")
    return with_match_stats(hosts, t.advisories, t.hosts).select(ipv4().alias("ipv4"), "has_cve", "match_count",
                                                        "cve_count")


# ---- prevalence -----------------------------------------------------------------------------

def cve_prevalence_from(hosts: DataFrame, advisories: DataFrame,
                        cohort_asn: int = DEFAULT_COHORT_ASN, scans: DataFrame | None = None) -> DataFrame:
    """Per side (cohort, rest) and country: matched hosts, all hosts and the percentage."""
    flagged = with_match_stats(hosts, advisories, scans)
    sided = with_sides(flagged, cohort_asn, ("cohort", "rest"))
    # Hosts are counted per code first: the smallest text of a group can only be found by sorting its rows.
    coded = (sided.groupBy("side", F.col("location.country").alias("country"), F.col("location.country_code").alias("country_code"))
             .agg(F.sum("has_cve").alias("hosts_with_cve"), F.count(F.lit(1)).alias("host_count")))
    grouped = (coded.groupBy("side", "country")
               .agg(F.min("country_code").alias("country_code"), F.sum("hosts_with_cve").cast("bigint").alias("hosts_with_cve"),
                    F.sum("host_count").cast("bigint").alias("host_count")))
    return grouped.withColumn("percentage_with_cve", percentage(F.col("hosts_with_cve"), F.col("host_count")))


def cve_prevalence_by_country(spark: SparkSession, tables_dir: str,
                              cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per side and country, hosts whose OS matches an advisory, all hosts, and the percentage."""
    t = open_tables(spark, tables_dir)
    hosts = snapshot(t.hosts, "location", "autonomous_system", "operating_system")
    return cve_prevalence_from(hosts, t.advisories, cohort_asn, t.hosts)


def sampled_baseline_cve_prevalence(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                                    n: int = 10_000, seed: str | int = 0) -> DataFrame:
    """Per country name: the CVE-match percentage of all cohort hosts beside that of a baseline
    sample of at most ``n`` snapshot hosts per country.

    The sample is drawn as in :func:`hostlens.plans.snapshot.sample_baseline` (same
    seed, same hosts), evening out country sizes the way the baseline table does.
    Match flags are computed once per snapshot host and settled as a narrow table
    that both sides read.
    """
    t = open_tables(spark, tables_dir)
    hosts = snapshot(t.hosts, "location", "autonomous_system", "operating_system")
    flagged = settle(with_match_stats(hosts.where(F.col("location.country").isNotNull()), t.advisories, t.hosts)
                     .select(ipv4().alias("_ipv4"), F.col("location.country").alias("country"),
                             cohort_flag(cohort_asn).alias("_cohort"), "has_cve"))
    sample = stratified_sample(flagged, ["country"], n, "_ipv4", seed)

    def side(rows: DataFrame, prefix: str) -> DataFrame:
        return (rows.groupBy("country")
                .agg(F.count(F.lit(1)).alias(f"{prefix}_hosts"),
                     F.sum("has_cve").cast("bigint").alias(f"{prefix}_with_cve"))
                .withColumn(f"{prefix}_percentage",
                            percentage(F.col(f"{prefix}_with_cve"), F.col(f"{prefix}_hosts"))))

    return compare_cohorts(side(flagged.where(F.col("_cohort")), "cohort"), side(sample, "baseline"),
                           "country").select("country", "cohort_hosts", "cohort_with_cve", "cohort_percentage",
                                             "baseline_hosts", "baseline_with_cve", "baseline_percentage")


def paired_prevalence(prevalence: DataFrame, min_hosts: int, inclusive: bool) -> DataFrame:
    """Cohort rows with enough hosts, each beside the rest row of the same country (NULL = NULL)."""
    hosts = F.col("host_count")
    prevalence = settle(prevalence)
    cohort = prevalence.where((F.col("side") == "cohort") & ((hosts >= min_hosts) if inclusive else (hosts > min_hosts)))
    rest = prevalence.where(F.col("side") == "rest").select("country", "hosts_with_cve", "host_count",
                                                             "percentage_with_cve")
    return attach_baseline(cohort.drop("side"), rest, "country", prefix="rest_")


def cve_disparity_top_countries(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                                k: int = 12, min_hosts: int = 100) -> DataFrame:
    """The k countries with the highest cohort match rate among those with over ``min_hosts``
    cohort hosts, beside the rest's rate."""
    paired = paired_prevalence(cve_prevalence_by_country(spark, tables_dir, cohort_asn), min_hosts, False)
    order = [F.col("percentage_with_cve").desc(), F.col("country").asc_nulls_last()]
    top = paired.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
            .select("rank", "country", "country_code", F.col("percentage_with_cve").alias("cohort_rate"),
                    F.col("rest_percentage_with_cve").alias("baseline_rate"), "host_count"))


def cve_binomial_significance(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                              min_hosts: int = 100) -> DataFrame:
    """Per country with at least ``min_hosts`` cohort hosts: is the cohort's match count above
    what the rest's (rounded) rate predicts?  A count of 0 is tested as 1."""
    paired = paired_prevalence(cve_prevalence_by_country(spark, tables_dir, cohort_asn), min_hosts, True)
    rows = paired.select("country", "hosts_with_cve", "host_count",
                         (F.col("rest_percentage_with_cve") / 100.0).alias("baseline_p"))
    return binomial_test(rows, "hosts_with_cve", "host_count", "baseline_p")


def cve_host_counts(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per advisory id: matching snapshot hosts, split into cohort and rest, and matching patterns.

    A host has one identifier, so hosts per advisory are sums of per-identifier
    host counts over the distinct (identifier, advisory) pairs.
    """
    t = open_tables(spark, tables_dir)
    hosts = snapshot(t.hosts, "autonomous_system", "operating_system")
    is_cohort = cohort_flag(cohort_asn)
    per_uri = settle(hosts.groupBy(F.col(URI).alias("uri"))
                     .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_cohort).alias("n_cohort"),
                          F.count_if(~is_cohort).alias("n_rest")))
    matches = settle(uri_matches(t.hosts, t.advisories).join(per_uri.select("uri"), "uri", "left_semi"))
    pairs = matches.select("uri", "cve_id").distinct().join(per_uri, "uri")
    host_sums = (pairs.groupBy("cve_id")
                 .agg(F.sum("n").cast("bigint").alias("hosts"), F.sum("n_cohort").cast("bigint").alias("cohort_hosts"),
                      F.sum("n_rest").cast("bigint").alias("rest_hosts")))
    patterns = matches.groupBy("cve_id").agg(F.count_distinct("cpe").alias("patterns"))
    return host_sums.join(patterns, "cve_id").select("cve_id", "hosts", "cohort_hosts", "rest_hosts", "patterns")


def cve_matches_by_os(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per side and OS label: hosts, hosts with a match, and distinct advisories matched."""
    t = open_tables(spark, tables_dir)
    hosts = snapshot(t.hosts, "autonomous_system", "operating_system")
    labelled = (hosts.withColumn("os", os_label(F.col("operating_system.vendor"), F.col("operating_system.product")))
                .where(F.col("os").isNotNull()))
    stats = uri_match_stats(t.hosts, t.advisories)
    per_uri = settle(with_sides(labelled, cohort_asn).groupBy("side", "os", F.col(URI).alias("uri"))
                     .agg(F.count(F.lit(1)).alias("n")))
    counted = (per_uri.join(stats, "uri", "left").groupBy("side", "os")
               .agg(F.sum("n").cast("bigint").alias("hosts"),
                    F.sum(F.when(F.col("match_count") > 0, F.col("n")).otherwise(0)).cast("bigint")
                    .alias("hosts_with_cve")))
    pairs = uri_matches(t.hosts, t.advisories).select("uri", "cve_id").distinct()
    cves = (per_uri.select("side", "os", "uri").join(pairs, "uri").groupBy("side", "os")
            .agg(F.count_distinct("cve_id").alias("distinct_cves")))
    return (counted.join(cves, ["side", "os"], "left")
            .withColumn("distinct_cves", F.coalesce(F.col("distinct_cves"), F.lit(0)).cast("bigint")))


def asn_exposure_ranking(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k networks with most snapshot hosts, with insecure-host and CVE-match shares."""
    t = open_tables(spark, tables_dir)
    hosts = snapshot(t.hosts, "autonomous_system", "operating_system", "services",
                     derive={"insecure": has_insecure_service()}, carry=("autonomous_system", "operating_system"))
    flagged = with_match_stats(hosts.where(F.col("autonomous_system.asn").isNotNull()), t.advisories, t.hosts)
    per_asn = (flagged.groupBy(F.col("autonomous_system.asn").alias("asn"))
               .agg(F.count(F.lit(1)).alias("hosts"),
                    F.count_if(F.col("insecure")).cast("bigint").alias("insecure_hosts"),
                    F.sum("has_cve").cast("bigint").alias("cve_hosts")))
    order = [F.col("hosts").desc(), F.col("asn").asc()]
    top = per_asn.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
            .select("rank", "asn", "hosts", "insecure_hosts", "cve_hosts",
                    (F.col("insecure_hosts") / F.col("hosts")).alias("insecure_share"),
                    (F.col("cve_hosts") / F.col("hosts")).alias("cve_share")))

