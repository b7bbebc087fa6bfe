"""The host snapshot and the baseline sample, plus counts over raw scan rows.

The snapshot keeps one row per valid address: the record with the latest
``last_updated_at``.  Every analysis starts from it, projecting only the host
columns it needs before the per-address window, so the one shuffle on the
address moves as few bytes as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens import DEFAULT_COHORT_ASN
from hostlens.operators.windows import stratified_sample
from hostlens.plans.common import ipv4, open_tables
from hostlens.sources.hosts import MAX_BROADCAST_ADDRESSES, latest_records, latest_scans, snapshot, split_valid_addresses
from hostlens.sources.sinks import settle, store_table

SNAPSHOT_COLUMNS = ["ipv4", "asn", "country", "country_code", "continent", "last_updated_at",
                    "service_count", "port_count"]


def snapshot_summary(snap: DataFrame) -> DataFrame:
    """The flat view of snapshot rows: address, network, place, refresh time and list sizes.

    ``service_count`` is 0 for a NULL list; ``port_count`` stays NULL for a NULL list.
    """
    return snap.select(
        ipv4().alias("ipv4"), F.col("autonomous_system.asn").alias("asn"),
        F.col("location.country").alias("country"), F.col("location.country_code").alias("country_code"),
        F.col("location.continent").alias("continent"), "last_updated_at",
        F.coalesce(F.array_size("services"), F.lit(0)).cast("bigint").alias("service_count"),
        F.array_size("ports_list").cast("bigint").alias("port_count"))


def build_snapshot(hosts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(snapshot, quarantine)``: latest record per valid address, and the malformed-address rows."""
    good, bad = split_valid_addresses(hosts)
    return latest_scans(good), bad


def load_host_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Read raw scan records, quarantine malformed addresses, write the snapshot table (all nested host fields) and
    return its flat summary (one row per address).

    With a ``target``, a rerun replaces the table there.
    """
    t = open_tables(spark, tables_dir)
    snap, bad = build_snapshot(t.hosts)
    store_table(bad, "host_snapshot_quarantine", target and f"{target}/quarantine")
    return snapshot_summary(store_table(snap, "host_snapshot", target))


# Largest number of sampled hosts whose keys are broadcast to fetch their full records.
MAX_BROADCAST_SAMPLE = 5_000_000


def sampled_records(hosts: DataFrame, n: int = 10_000, seed: str | int = 0) -> DataFrame:
    """At most ``n`` snapshot records per country name, with ``row_num``. NULL country is one stratum.

    Addresses are drawn on address, refresh time and place alone. The whole records are then fetched for the drawn
    addresses only, which are broadcast when their counted number is within :data:`MAX_BROADCAST_SAMPLE`.
    """
    keys = snapshot(hosts, "location").select(ipv4().alias("_ipv4"), F.col("location.country").alias("_country"),
                                              F.col("last_updated_at").alias("_at"))
    drawn = settle(stratified_sample(keys, ["_country"], n, "_ipv4", seed).select("_ipv4", "_at", "row_num"))
    if drawn.count() <= MAX_BROADCAST_SAMPLE:
        drawn = F.broadcast(drawn)
    candidates = hosts.join(drawn, (ipv4() == F.col("_ipv4")) & (F.col("last_updated_at") == F.col("_at")))
    return latest_records(candidates.select(*hosts.columns, "row_num"))


def sample_baseline(spark: SparkSession, tables_dir: str, n: int = 10_000, seed: str | int = 0,
                    target: str | None = None) -> DataFrame:
    """Uniform sample of at most ``n`` snapshot hosts per country name, stored as the baseline table."""
    t = open_tables(spark, tables_dir)
    stored = store_table(sampled_records(t.hosts, n, seed), "baseline_sample", target)
    return stored.select(ipv4().alias("ipv4"), F.col("location.country").alias("country"),
                         F.col("autonomous_system.asn").alias("asn"), "row_num")


def side_of(cohort_asn: int) -> F.Column:
    """'cohort', 'rest' (another known network) or 'unknown' (no network)."""
    asn = F.col("autonomous_system.asn")
    return (F.when(asn.isNull(), F.lit("unknown")).when(asn == cohort_asn, F.lit("cohort"))
            .otherwise(F.lit("rest")))


def cohort_split_counts(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Snapshot hosts in the cohort, in other networks and with unknown network, with country counts."""
    t = open_tables(spark, tables_dir)
    snap = snapshot(t.hosts, "autonomous_system", "location")
    return (snap.groupBy(side_of(cohort_asn).alias("side"))
            .agg(F.count(F.lit(1)).alias("hosts"),
                 F.count_distinct(F.col("location.country")).alias("countries")))


def distinct_hosts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, raw scan rows with at least one service and the distinct addresses among them.

    Spark plans the exact distinct count as two aggregations, the first keyed on
    (country, address), so a country holding a third of the rows is still spread
    over many tasks.
    """
    t = open_tables(spark, tables_dir)
    rows = t.hosts.where(F.array_size("services") > 0)
    return (rows.groupBy(F.col("location.country").alias("country"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(ipv4()).alias("addresses")))


def rescanned_host_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with two or more distinct scan records: first and last refresh and what changed.

    Exact repeats collapse first.  "Changed" compares the smallest and largest list
    of an address (NULL sorts first and equals NULL), which differ exactly when the
    lists are not all equal.

    Only addresses with two or more raw rows can qualify, so those are found first
    by a narrow count (map-side partial aggregation on the address alone); the
    full-row deduplication then shuffles only their rows, a small share of the
    scan.  The address list is broadcast when its counted size is within
    :data:`MAX_BROADCAST_ADDRESSES`.
    """
    t = open_tables(spark, tables_dir)
    repeated = settle(t.hosts.groupBy(ipv4().alias("_ipv4")).agg(F.count(F.lit(1)).alias("_rows"))
                      .where(F.col("_rows") >= 2).select("_ipv4"))
    if repeated.count() <= MAX_BROADCAST_ADDRESSES:
        repeated = F.broadcast(repeated)
    h, r = t.hosts.alias("h"), repeated.alias("r")
    candidates = h.join(r, F.col("h.host_identifier.ipv4").eqNullSafe(F.col("r._ipv4")), "left_semi")
    records = candidates.dropDuplicates()
    return (records.groupBy(ipv4().alias("ipv4"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("last_updated_at").alias("first_seen"), F.max("last_updated_at").alias("last_seen"),
                 (F.min(F.struct("services")) != F.max(F.struct("services"))).alias("services_changed"),
                 (F.min(F.struct("ports_list")) != F.max(F.struct("ports_list"))).alias("ports_changed"))
            .where(F.col("records") >= 2))


def approx_distinct_hosts_by_asn(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per network (NULL is a group): HyperLogLog++ estimate of distinct addresses, and exact rows.

    The sketch is merged map-side, so the shuffle carries one small sketch per
    network and partition, whatever the skew.
    """
    t = open_tables(spark, tables_dir)
    return (t.hosts.groupBy(F.col("autonomous_system.asn").alias("asn"))
            .agg(F.approx_count_distinct(ipv4(), rsd).cast("bigint").alias("approx_addresses"),
                 F.count(F.lit(1)).alias("rows")))
