"""Registered services running on non-standard ports.

The port registry lists service names and does not grow with the scans.  It is
read once and inlined as a literal map, so each host's mismatching services are
found with array functions on the host row: no explode, no join, no shuffle
before the one per-country aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens import DEFAULT_COHORT_ASN
from hostlens.functions.labels import normalize_country, strip_spaces
from hostlens.operators.joins import cover_regions, registry_lookup
from hostlens.plans.common import host_mismatches, measured_snapshot, mismatch_names, open_tables
from hostlens.sources.hosts import snapshot, with_sides
from hostlens.sources.sinks import settle

# The two countries always shown after the top six in the breakdown.
PINNED_COUNTRIES = ("Peru", "Philippines")


def registry_names(registry: DataFrame) -> list[str]:
    """Registered service names in listing order; each becomes a column of the result."""
    return [r["service_name"] for r in registry.orderBy("position").select("service_name").collect()]


def _equals(value: str):
    return lambda m: m == value


def nonstandard_ports_from(hosts: DataFrame, registry: DataFrame, cohort_asn: int = DEFAULT_COHORT_ASN,
                           sides: tuple[str, ...] = ("cohort", "all")) -> DataFrame:
    """Per side and country: hosts with a mismatching service among hosts with any service,
    their proportion, and each registered service's share of the mismatching services."""
    names = registry_names(registry)
    if "mismatches" not in hosts.columns:
        hosts = host_mismatches(hosts, registry).withColumn("n_services", F.array_size("services"))
    per_host = (hosts.where((F.col("n_services") > 0) & F.col("location.country").isNotNull())
                .select(F.col("location.country").alias("country"), "autonomous_system", "mismatches"))
    counts = [F.sum(F.size(F.filter("mismatches", _equals(v)))).alias(f"_n_{v}") for v in names]
    grouped = (with_sides(per_host, cohort_asn, sides).groupBy("side", "country")
               .agg(F.count_if(F.size("mismatches") > 0).cast("bigint").alias("hosts_with_nonstandard_ports"),
                    F.count(F.lit(1)).alias("total_hosts"),
                    F.sum(F.size("mismatches")).cast("bigint").alias("_n_all"), *counts)
               .where(F.col("hosts_with_nonstandard_ports") > 0))
    shares = [F.when(F.col(f"_n_{v}") > 0, F.col(f"_n_{v}") / F.col("_n_all")).alias(f"pct_{v}") for v in names]
    return grouped.select("side", "country", "hosts_with_nonstandard_ports", "total_hosts",
                          (F.col("hosts_with_nonstandard_ports") / F.col("total_hosts")).alias("proportion_nonstandard"),
                          *shares)


def nonstandard_ports_by_country(spark: SparkSession, tables_dir: str,
                                 cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per side and country, hosts running a registered service on another port, and service shares."""
    t = open_tables(spark, tables_dir)
    measures = {"mismatches": mismatch_names(t.port_registry), "n_services": F.array_size("services")}
    hosts = measured_snapshot(t, ("location", "autonomous_system"), measures)
    return nonstandard_ports_from(hosts, t.port_registry, cohort_asn)


def port_mismatch_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services of snapshot hosts whose registered name runs on another port than the registered one."""
    t = open_tables(spark, tables_dir)
    lookup = registry_lookup(t.port_registry)
    listed = F.transform("services", lambda s, i: F.struct(
        (i + 1).cast("bigint").alias("position"), F.lower(s["service_name"]).alias("service_name"),
        s["port"].alias("port"), F.try_element_at(lookup, F.lower(s["service_name"])).alias("registered_port")))
    # Only the mismatching services of each record cross the per-address shuffle.
    mismatching = F.filter(listed, lambda e: F.coalesce(e["port"] != e["registered_port"], F.lit(False)))
    hosts = snapshot(t.hosts, "location", "services", derive={"m": mismatching}, carry=("location",))
    rows = hosts.select(F.col("host_identifier.ipv4").alias("ipv4"), F.col("location.country").alias("country"),
                        F.explode("m").alias("e"))
    return rows.select("ipv4", "e.position", "country", "e.service_name", "e.port", "e.registered_port")


def share_columns(df: DataFrame, prefix: str = "pct_") -> list[str]:
    return [c for c in df.columns if c.startswith(prefix)]


def nonempty_share_counts(rows: DataFrame, prefix: str = "pct_") -> DataFrame:
    """(service, non_null_rows) for every share column, from one aggregation pass."""
    cols = share_columns(rows, prefix)
    counts = rows.agg(*[F.count(c).alias(c[len(prefix):]) for c in cols])
    return counts.unpivot([], [c[len(prefix):] for c in cols], "service", "non_null_rows")


def nonempty_share_columns(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per registered service, in listing order: cohort rows whose share column has a value."""
    t = open_tables(spark, tables_dir)
    cohort = nonstandard_ports_by_country(spark, tables_dir, cohort_asn).where(F.col("side") == "cohort")
    counts = nonempty_share_counts(cohort.drop("side"))
    reg = t.port_registry.select("position", F.col("service_name").alias("service"))
    return (reg.join(counts, "service", "left")
            .select("position", "service", F.coalesce(F.col("non_null_rows"), F.lit(0)).cast("bigint")
                    .alias("non_null_rows"))
            .withColumn("kept", F.col("non_null_rows") > 0))


def mismatch_breakdown(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN, k: int = 6,
                       pinned: tuple[str, ...] = PINNED_COUNTRIES) -> DataFrame:
    """Service shares for the k countries with most mismatching cohort hosts, then the pinned ones.

    Only services with a value in at least one cohort row are listed; a missing
    share is 0.  A pinned country already in the top k appears twice.
    """
    cohort = settle(nonstandard_ports_by_country(spark, tables_dir, cohort_asn).where(F.col("side") == "cohort")
                    .drop("side").withColumn("country", normalize_country(F.col("country"))))
    order = [F.col("hosts_with_nonstandard_ports").desc(), F.col("country").asc()]
    top = (cohort.orderBy(*order).limit(k)
           .withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint")))
    pins = F.array_position(F.array(*[F.lit(p) for p in pinned]), F.col("country"))
    pinned_rows = cohort.where(pins > 0).withColumn("position", (pins + k).cast("bigint"))
    chosen = top.unionByName(pinned_rows)
    cols = share_columns(chosen)
    long = chosen.unpivot(["position", "country", "total_hosts"], cols, "_col", "_share")
    kept = nonempty_share_counts(cohort).where(F.col("non_null_rows") > 0).select(
        F.concat(F.lit("pct_"), F.col("service")).alias("_col"))
    return (long.join(kept, "_col", "left_semi")
            .select("position", "country",
                    F.concat(F.col("country"), F.lit(" (n="), F.col("total_hosts").cast("string"), F.lit(")"))
                    .alias("label"),
                    F.upper(F.regexp_replace(F.col("_col"), "^pct_", "")).alias("service"),
                    F.coalesce(F.col("_share"), F.lit(0.0)).alias("share")))


def baseline_for_cohort_countries(spark: SparkSession, tables_dir: str,
                                  cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """All-host rows restricted to countries present on the cohort side (names stripped)."""
    rows = settle(nonstandard_ports_by_country(spark, tables_dir, cohort_asn))
    key = strip_spaces(F.col("country"))
    cohort_keys = rows.where(F.col("side") == "cohort").select(key.alias("_k"))
    baseline = rows.where(F.col("side") == "all").withColumn("_k", key)
    return (baseline.join(cohort_keys, "_k", "left_semi")
            .select("country", "hosts_with_nonstandard_ports", "total_hosts", "proportion_nonstandard"))


def two_slope_scale(df: DataFrame, col: str, center: float = 0.0, out: str = "scaled") -> DataFrame:
    """Map the column's minimum, ``center`` and maximum to 0, 0.5 and 1, linearly on each side.

    The minimum and maximum come from a one-row aggregate attached to every row.
    A side without spread maps to 0.5.
    """
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi")).withColumn("_one", F.lit(1))
    joined = df.withColumn("_one", F.lit(1)).join(F.broadcast(bounds), "_one").drop("_one")
    x = F.col(col)
    below = 0.5 * F.try_divide(x - F.col("_lo"), F.lit(center) - F.col("_lo"))
    above = 0.5 + 0.5 * F.try_divide(x - F.lit(center), F.col("_hi") - F.lit(center))
    value = (F.when(x.isNull(), F.lit(None).cast("double"))
             .when(x < center, F.coalesce(below, F.lit(0.5)))
             .otherwise(F.coalesce(above, F.lit(0.5))))
    return joined.withColumn(out, value).drop("_lo", "_hi")


def mismatch_difference_by_region(spark: SparkSession, tables_dir: str,
                                  cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """For every map region: cohort minus all-host share of hosts on non-standard ports, and that
    difference scaled around zero."""
    t = open_tables(spark, tables_dir)
    rows = settle(nonstandard_ports_by_country(spark, tables_dir, cohort_asn).withColumn(
        "name", normalize_country(F.col("country"))))
    cohort = rows.where(F.col("side") == "cohort").select("name", F.col("proportion_nonstandard").alias("_c"))
    everyone = rows.where(F.col("side") == "all").select("name", F.col("proportion_nonstandard").alias("_a"))
    diff = cohort.join(everyone, "name").select("name", (F.col("_c") - F.col("_a")).alias("diff"))
    regions = t.region_shapes.select("admin").distinct()
    # Scaled over all countries, whether the map shows them or not.
    return cover_regions(regions, two_slope_scale(diff, "diff"), "admin", "name").select("admin", "diff", "scaled")

