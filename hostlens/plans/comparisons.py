"""Fair comparisons of the cohort with other hosts: tests, strata, weights and setups.

Everything is computed from counts per country, port count, name or profile. Hosts are aggregated once and never
ranked, sampled or paired with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens import DEFAULT_COHORT_ASN
from hostlens.functions.distributions import normal_upper_tail
from hostlens.functions.labels import os_label, safe_ratio
from hostlens.functions.services import has_insecure_service, service_count
from hostlens.operators.joins import registry_lookup
from hostlens.operators.windows import grouped_cdf
from hostlens.plans.common import measured_snapshot, mismatch_names, open_tables
from hostlens.plans.vulnerabilities import with_match_stats
from hostlens.sources.hosts import cohort_flag, snapshot, with_sides
from hostlens.sources.sinks import settle


def rank_test(counts: DataFrame, key: str, value: str, a: str, b: str) -> DataFrame:
    """One-sided Mann-Whitney test per ``key`` of whether group ``a`` has larger values than group ``b``.

    ``counts`` has one row per key and value with the sizes of both groups. Adds up pairs from running totals: superiority is
    the share of pairs that ``a`` wins, ties counting half. Normal approximation with tie-corrected variance, no
    continuity correction. Equal values only give no z and p = 1. Keys without one of the groups are left out.
    """
    below = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    tied = (F.col(a) + F.col(b)).cast("double")
    rows = counts.select(key, a, b, (F.col(a) * (F.coalesce(F.sum(b).over(below), F.lit(0)) + F.col(b) / 2.0)).alias("wins"),
                         (tied * tied * tied - tied).alias("ties"))
    sums = (rows.groupBy(key).agg(F.sum(a).alias(a), F.sum(b).alias(b), F.sum("wins").alias("wins"), F.sum("ties").alias("ties"),
                                  F.count(F.lit(1)).alias("values")).where((F.col(a) > 0) & (F.col(b) > 0)))
    m, n = F.col(a).cast("double"), F.col(b).cast("double")
    variance = m * n / 12.0 * (m + n + 1.0 - F.col("ties") / ((m + n) * (m + n - 1.0)))
    z = F.when(F.col("values") > 1, (F.col("wins") - m * n / 2.0) / F.sqrt(variance))
    return (sums.select(key, a, b, (F.col("wins") / (m * n)).alias("superiority"), z.alias("z"))
            .withColumn("p_value", F.when(F.col("z").isNull(), F.lit(1.0)).otherwise(normal_upper_tail(F.col("z")))))


def open_ports_cohort_test(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                           alpha: float = 0.05) -> DataFrame:
    """Per continent, whether cohort hosts have more open ports than hosts of other networks."""
    t = open_tables(spark, tables_dir)
    hosts = snapshot(t.hosts, "location", "autonomous_system", "ports_list", derive={"open_ports": F.array_size("ports_list")},
                     carry=("location", "autonomous_system"))
    counts = (hosts.where("location.continent is not null and open_ports is not null and autonomous_system.asn is not null")
              .groupBy(F.col("location.continent").alias("continent"), "open_ports")
              .agg(F.count_if(cohort_flag(cohort_asn)).alias("cohort_hosts"), F.count_if(~cohort_flag(cohort_asn)).alias("rest_hosts")))
    return rank_test(counts, "continent", "open_ports", "cohort_hosts", "rest_hosts").withColumn(
        "significant", F.col("p_value") < alpha)


def cohort_effect_by_country_strata(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Odds ratio of the cohort against other networks for three kinds of weakness, over all hosts as they come and with
    countries as strata (Mantel-Haenszel), so that a cohort in weak countries does not look weak for that."""
    t = open_tables(spark, tables_dir)
    hosts = measured_snapshot(t, ("location", "autonomous_system", "operating_system"), {
        "serves": service_count() > 0, "insecure": has_insecure_service(), "nonstandard_port": F.size(mismatch_names(t.port_registry)) > 0})
    hosts = with_match_stats(hosts.where("location.country is not null and autonomous_system.asn is not null"), t.advisories, t.hosts)
    hosts = hosts.withColumn("cve", F.col("has_cve") == 1)
    considered = {"insecure": F.col("serves"), "nonstandard_port": F.col("serves"), "cve": F.lit(True)}

    def cells(outcome: str) -> list[Column]:
        of = considered[outcome]
        return [F.count_if(of & side & has).cast("double").alias(f"{outcome}_{cell}") for cell, side, has in (
            ("a", cohort_flag(cohort_asn), F.col(outcome)), ("b", cohort_flag(cohort_asn), ~F.col(outcome)),
            ("c", ~cohort_flag(cohort_asn), F.col(outcome)), ("d", ~cohort_flag(cohort_asn), ~F.col(outcome)))]

    countries = hosts.groupBy("location.country").agg(*[c for outcome in considered for c in cells(outcome)])
    each = countries.select(F.inline(F.array(*[F.struct(F.lit(o).alias("outcome"), *[F.col(f"{o}_{c}").alias(c) for c in "abcd"])
                                               for o in considered])))
    a, b, c, d = (F.col(x) for x in "abcd")
    n = a + b + c + d
    sums = each.groupBy("outcome").agg(*[F.sum(x).alias(x) for x in "abcd"], F.sum(F.try_divide(a * d, n)).alias("ad"),
                                       F.sum(F.try_divide(b * c, n)).alias("bc"))
    return sums.select("outcome", (a + b).cast("bigint").alias("cohort_hosts"), a.cast("bigint").alias("cohort_with"),
                       (c + d).cast("bigint").alias("rest_hosts"), c.cast("bigint").alias("rest_with"),
                       safe_ratio(a * d, b * c).alias("crude_odds_ratio"), safe_ratio(F.col("ad"), F.col("bc")).alias("adjusted_odds_ratio"))


def balanced_weights(counts: DataFrame, most: int) -> DataFrame:
    """Add ``weight`` to counts of hosts ``n`` by country and more: no country weighs more than ``most`` hosts.

    The counts must cover all hosts of a country; NULL is a country of its own.
    """
    total = F.sum("n").over(Window.partitionBy("country"))
    return counts.withColumn("weight", F.col("n") * F.least(F.lit(1.0), F.lit(float(most)) / total))


def balanced_open_ports_cdf(spark: SparkSession, tables_dir: str, most: int = 10_000) -> DataFrame:
    """Distribution of open-port counts per continent in which no country weighs more than ``most`` hosts."""
    t = open_tables(spark, tables_dir)
    hosts = snapshot(t.hosts, "location", "ports_list", derive={"num_open_ports": F.array_size("ports_list").cast("bigint")}, carry=("location",))
    counts = hosts.groupBy("location.country", "location.continent", "num_open_ports").agg(F.count(F.lit(1)).alias("n"))
    known = balanced_weights(counts, most).where("continent is not null and num_open_ports is not null")
    weights = known.groupBy("continent", "num_open_ports").agg(F.sum("weight").alias("weight"))
    return grouped_cdf(weights, ["continent"], "num_open_ports", "weight").select("continent", "num_open_ports", "cdf")


def balanced_os_share_by_continent(spark: SparkSession, tables_dir: str, most: int = 10_000, k: int = 9) -> DataFrame:
    """The ``k`` weightiest operating systems per continent and the rest as ``<other>``, no country weighing more than ``most`` hosts."""
    t = open_tables(spark, tables_dir)
    label = os_label(F.col("operating_system.vendor"), F.col("operating_system.product"))
    counts = (snapshot(t.hosts, "location", "operating_system")
              .groupBy("location.country", "location.continent", label.alias("os")).agg(F.count(F.lit(1)).alias("n")))
    known = balanced_weights(counts, most).where("continent is not null and os is not null")
    weights = known.groupBy("continent", "os").agg(F.sum("weight").alias("weight"))
    # Sums that differ by rounding only are ties.
    rank = F.row_number().over(Window.partitionBy("continent").orderBy(F.round("weight", 6).desc(), "os"))
    ranked = weights.withColumn("rank", F.least(rank, F.lit(k + 1)))
    named = ranked.groupBy("continent", "rank").agg(F.when(F.col("rank") > k, F.lit("<other>")).otherwise(F.min("os")).alias("os"),
                                                    F.sum("weight").alias("weight"))
    share = 100.0 * F.col("weight") / F.sum("weight").over(Window.partitionBy("continent"))
    return named.select("continent", "os", "weight", share.alias("percentage_share"))


def plain_name(name: Column) -> Column:
    """A service name in lower case without spaces, tabs and line breaks at its ends."""
    return F.lower(F.btrim(name, F.lit(" \t\r\n")))


def exposure_profiles(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Groups of hosts with exactly the same services on the same ports, and how much more common each is in the cohort."""
    t = open_tables(spark, tables_dir)
    entries = F.transform(F.filter("services", lambda s: s.isNotNull()), lambda s: F.struct(
        s["port"].alias("port"), F.coalesce(plain_name(s["service_name"]), F.lit("")).alias("name")))
    # Sorted by port, then name, with NULL first.
    profile = F.array_join(F.transform(F.sort_array(F.array_distinct(entries)), lambda e: F.concat(
        e["name"], F.lit("/"), F.coalesce(e["port"].cast("string"), F.lit("")))), ",")
    hosts = measured_snapshot(t, ("autonomous_system",), {"profile": F.when(service_count() > 0, profile)})
    profiles = settle(hosts.where("profile is not null").groupBy("profile")
                      .agg(F.count(F.lit(1)).alias("hosts"), F.count_if(cohort_flag(cohort_asn)).alias("cohort_hosts"),
                           F.count_if(~cohort_flag(cohort_asn)).alias("rest_hosts")))
    totals = profiles.agg(F.sum("cohort_hosts"), F.sum("rest_hosts")).first()
    shares = profiles.withColumns({f"{side}_share": safe_ratio(F.col(f"{side}_hosts"), F.lit(total or 0))
                                   for side, total in zip(("cohort", "rest"), totals)})
    return shares.withColumn("lift", safe_ratio(F.col("cohort_share"), F.col("rest_share")))


def service_name_census(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per side, services and hosts by plain service name, with the share on the port registered for that name."""
    t = open_tables(spark, tables_dir)
    registered = registry_lookup(t.port_registry)
    services = F.transform(F.filter("services", lambda s: s.isNotNull()), lambda s: F.struct(
        plain_name(s["service_name"]).alias("name"), s["port"].alias("port")))
    # Each record is summed up by name before it is shuffled.
    named = F.transform(F.array_distinct(F.transform(services, lambda s: s["name"])), lambda name: F.struct(
        name.alias("service_name"), F.size(F.filter(services, lambda s: s["name"].eqNullSafe(name))).alias("services"),
        F.size(F.filter(services, lambda s: (s["name"] == name) & (s["port"] == F.try_element_at(registered, name)))).alias("on_registered_port")))
    hosts = measured_snapshot(t, ("autonomous_system",), {"named": named})
    rows = hosts.select("autonomous_system", F.inline("named"))
    found = (with_sides(rows, cohort_asn).groupBy("side", "service_name")
             .agg(F.sum("services").alias("services"), F.count(F.lit(1)).alias("hosts"), F.sum("on_registered_port").alias("on_port")))
    port = F.try_element_at(registered, F.col("service_name"))
    on_port = F.when(port.isNotNull(), F.col("on_port"))
    return found.select("side", "service_name", "services", "hosts", port.alias("registered_port"), on_port.alias("on_registered_port"),
                        safe_ratio(on_port, F.col("services")).alias("registered_share"))
