"""Building blocks shared by the analyses: per-host measures computed without exploding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens import DEFAULT_COHORT_ASN
from hostlens.functions.cpe import is_valid_cpe
from hostlens.functions.services import insecure_service_count
from hostlens.operators.joins import pattern_keys, registry_lookup, wildcard_join
from hostlens.session import configure
from hostlens.sources.catalog import Tables
from hostlens.sources.hosts import snapshot

__all__ = ["DEFAULT_COHORT_ASN", "Tables", "open_tables", "host_snapshot", "ipv4", "advisory_patterns",
           "valid_patterns", "matched_uris", "uri_matches", "host_insecurity", "host_mismatches",
           "insecurity_measures", "measured_snapshot", "mismatch_names"]


def open_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Handles on the input tables of ``tables_dir``, after applying the job settings."""
    configure(spark)
    return Tables(spark, tables_dir)


def ipv4() -> Column:
    return F.col("host_identifier.ipv4")


def host_snapshot(t: Tables, *columns: str) -> DataFrame:
    """Snapshot (valid address, latest record) carrying only the listed host columns."""
    return snapshot(t.hosts, *columns)


def _listed_patterns(advisories: DataFrame) -> DataFrame:
    """cve_id, the 1-based places and the entry ``m`` of each pattern in the top-level nodes (children ignored)."""
    nodes = advisories.select(F.col("cve.CVE_data_meta.ID").alias("cve_id"),
                              F.posexplode("configurations.nodes").alias("node_pos", "node"))
    matches = nodes.select("cve_id", (F.col("node_pos") + 1).cast("bigint").alias("node_index"),
                           F.posexplode("node.cpe_match").alias("match_pos", "m"))
    return matches.withColumn("match_index", (F.col("match_pos") + 1).cast("bigint"))


def advisory_patterns(advisories: DataFrame) -> DataFrame:
    """One row per pattern listed in the top-level nodes of each advisory row (children ignored).

    Columns: cve_id, node_index and match_index (1-based), cpe (may be NULL), vulnerable.
    Repeated rows and repeated patterns are kept.
    """
    return _listed_patterns(advisories).select("cve_id", "node_index", "match_index", F.col("m.cpe23Uri").alias("cpe"),
                                               F.col("m.vulnerable").alias("vulnerable"))


def pattern_entries(advisories: DataFrame) -> DataFrame:
    """Like :func:`advisory_patterns`, with the conditions that an entry sets: cve_id, cpe, vulnerable, from_version
    and before_version."""
    return _listed_patterns(advisories).select(
        "cve_id", F.col("m.cpe23Uri").alias("cpe"), F.col("m.vulnerable").alias("vulnerable"),
        F.col("m.versionStartIncluding").alias("from_version"), F.col("m.versionEndExcluding").alias("before_version"))


def valid_patterns(advisories: DataFrame) -> DataFrame:
    """(cve_id, cpe) of every valid top-level pattern, with its wildcard mask and join key."""
    flat = advisory_patterns(advisories).select("cve_id", "cpe").where(is_valid_cpe(F.col("cpe")))
    return pattern_keys(flat)


def uri_matches(hosts: DataFrame, advisories: DataFrame) -> DataFrame:
    """(uri, cve_id, cpe) for every distinct valid host OS identifier and every matching
    pattern occurrence.  Working on distinct identifiers keeps the expensive match
    independent of how many hosts share an identifier.

    ``hosts`` may be the raw scan rows rather than the snapshot: their identifiers
    are a superset of the snapshot's, so a later join on ``uri`` against snapshot
    hosts gives the same result, while finding the distinct identifiers costs a
    map-side aggregation instead of a second per-address window shuffle."""
    uris = (hosts.select(F.col("operating_system.uniform_resource_identifier").alias("uri"))
            .where(is_valid_cpe(F.col("uri"))).distinct())
    return wildcard_join(uris, valid_patterns(advisories), "uri")


def matched_uris(hosts: DataFrame, advisories: DataFrame) -> DataFrame:
    """Distinct host OS identifiers that match at least one advisory pattern."""
    return uri_matches(hosts, advisories).select("uri").distinct()


def with_cve_flag(hosts: DataFrame, advisories: DataFrame, flag: str = "has_cve") -> DataFrame:
    """Add 0/1 ``flag``: the host's OS identifier matches some advisory (hosts are not multiplied)."""
    marks = matched_uris(hosts, advisories).withColumn(flag, F.lit(1))
    uri = F.col("operating_system.uniform_resource_identifier")
    joined = hosts.join(marks, uri == marks["uri"], "left").drop("uri")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(0)).cast("int"))


def insecurity_measures() -> dict[str, Column]:
    """``n_services`` (every element of the list) and ``n_insecure`` of a host record, 0 for a
    NULL or empty list."""
    return {"n_services": F.coalesce(F.array_size("services"), F.lit(0)).cast("bigint"),
            "n_insecure": insecure_service_count().cast("bigint")}


def host_insecurity(hosts: DataFrame) -> DataFrame:
    """Add :func:`insecurity_measures` to host rows that carry ``services``."""
    return hosts.withColumns(insecurity_measures())


def measured_snapshot(t: Tables, carry: tuple[str, ...], measures: dict[str, Column]) -> DataFrame:
    """Snapshot rows with ``carry`` columns and per-host ``measures`` over the services, computed
    before the per-address shuffle so the nested services never cross the network."""
    columns = tuple(dict.fromkeys((*carry, "location", "autonomous_system", "services")))
    return snapshot(t.hosts, *columns, derive=measures, carry=carry)


def host_mismatches(hosts: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``mismatches``: the lower-cased names of services whose name is registered but whose
    port differs from the registered one (no trimming; NULL port or name never mismatches)."""
    return hosts.withColumn("mismatches", mismatch_names(registry))


def mismatch_names(registry: DataFrame) -> Column:
    """The ``mismatches`` list of :func:`host_mismatches` as an expression over ``services``."""
    lookup = registry_lookup(registry)
    pairs = F.arrays_zip(F.col("services.service_name").alias("name"), F.col("services.port").alias("port"))

    def mismatch(e: Column) -> Column:
        reg = F.try_element_at(lookup, F.lower(e["name"]))
        return F.coalesce(reg.isNotNull() & e["port"].isNotNull() & (e["port"] != reg), F.lit(False))

    names = F.transform(F.filter(pairs, mismatch), lambda e: F.lower(e["name"]))
    return F.coalesce(names, F.array().cast("array<string>"))
