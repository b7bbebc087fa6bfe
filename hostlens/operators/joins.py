"""Joins: CPE wildcard matching as an equi-join, flags, side-by-side comparison, lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions.cpe import COMPARED_COUNT, compared_fields, masked_fields, wildcard_mask

# A wildcard mask is a 10-bit integer, so there are never more than this many distinct masks.
MAX_MASKS = 1 << COMPARED_COUNT


def pattern_keys(patterns: DataFrame, cpe: str = "cpe") -> DataFrame:
    """Add each valid pattern's wildcard ``mask`` and its compared fields as the join ``key``."""
    return (patterns.withColumn("mask", wildcard_mask(F.col(cpe)))
            .withColumn("key", compared_fields(F.col(cpe))))


def distinct_masks(keyed_patterns: DataFrame) -> list[int]:
    """The distinct wildcard masks in use.  Bounded by :data:`MAX_MASKS`, so collecting is safe."""
    masks = [r["mask"] for r in keyed_patterns.select("mask").distinct().collect()]
    if len(masks) > MAX_MASKS:
        raise ValueError("more distinct wildcard masks than 10-bit values")
    return sorted(masks)


def wildcard_join(targets: DataFrame, keyed_patterns: DataFrame, target_cpe: str = "uri",
                  masks: Sequence[int] | None = None) -> DataFrame:
    """Inner theta join "each compared pattern field is ``*`` or equals the target's", as an equi-join.

    A pattern matches a target exactly when the target's compared fields, starred
    at the pattern's wildcard positions, equal the pattern's compared fields.  So
    each (distinct) target string is expanded once per distinct mask in use and
    joined on ``(mask, masked fields)``.  Joining on the mask too matters: a target
    may carry a literal ``*`` that must not meet a concrete pattern field.
    Duplicate patterns give duplicate rows.  Both inputs must already be valid CPEs.
    Returns the target columns plus every pattern column except ``mask`` and ``key``.
    """
    if masks is None:
        masks = distinct_masks(keyed_patterns)
    if not masks:
        masks = [0]
    expanded = (targets.withColumn("mask", F.explode(F.array(*[F.lit(m) for m in masks])))
                .withColumn("key", masked_fields(F.col(target_cpe), F.col("mask"))))
    return expanded.join(keyed_patterns, ["mask", "key"], "inner").drop("mask", "key")


def flag_matches(rows: DataFrame, matched_keys: DataFrame, key: str, flag: str = "has_match") -> DataFrame:
    """Add a 0/1 ``flag`` telling whether ``key`` occurs in ``matched_keys`` without multiplying rows."""
    marks = matched_keys.select(key).distinct().withColumn(flag, F.lit(1))
    return (rows.join(marks, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(0)).cast("int")))


def compare_cohorts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join of two summaries on ``key`` with one merged key column.

    NULL keys never pair, so a NULL key on both sides gives two unpaired rows.
    """
    l_key, r_key = f"_{key}_l", f"_{key}_r"
    a = left.withColumnRenamed(key, l_key)
    b = right.withColumnRenamed(key, r_key)
    joined = a.join(b, F.col(l_key) == F.col(r_key), "full")
    return joined.withColumn(key, F.coalesce(F.col(l_key), F.col(r_key))).drop(l_key, r_key)


def attach_baseline(cohort: DataFrame, baseline: DataFrame, key: str, prefix: str = "baseline_") -> DataFrame:
    """Pair each cohort row with the baseline row of the same key, NULL matching NULL.

    The baseline must hold one row per key; unpaired cohort rows are dropped.
    """
    renamed = baseline.select(*[F.col(c).alias(c if c == key else prefix + c) for c in baseline.columns])
    renamed = renamed.withColumnRenamed(key, f"_{key}_b")
    joined = cohort.join(renamed, cohort[key].eqNullSafe(renamed[f"_{key}_b"]), "inner")
    return joined.drop(f"_{key}_b")


def cover_regions(regions: DataFrame, metrics: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Keep every region with its metrics, NULL where there are none; metrics without a region are lost."""
    m = metrics.withColumnRenamed(right_on, "_cover_key")
    return regions.join(m, regions[left_on] == m["_cover_key"], "left").drop("_cover_key")


def registry_lookup(registry: DataFrame, name: str = "service_name", port: str = "port") -> Column:
    """The port registry as a literal ``map<name, port>``.

    The registry lists service names and does not grow with the scans; as a literal,
    a per-host lookup needs neither a join nor a shuffle.
    """
    rows = registry.select(name, port).where(F.col(name).isNotNull()).collect()
    pairs = []
    for r in rows:
        pairs += [F.lit(r[name]), F.lit(r[port]).cast("bigint")]
    if not pairs:
        return F.create_map().cast("map<string,bigint>")
    return F.create_map(*pairs)


def port_mismatches(services: DataFrame, registry: DataFrame, name: str = "service_name",
                    port: str = "port") -> DataFrame:
    """Service rows whose lower-cased name is registered but whose port differs.

    Names are matched without trimming; unregistered names and NULL ports or names
    never mismatch.  The registry side is tiny, so Spark broadcasts it after its own
    size check and keeps the service side in place.
    """
    reg = registry.select(F.col("service_name").alias("_reg_name"), F.col("port").alias("registered_port"))
    cond = (F.lower(F.col(name)) == F.col("_reg_name")) & (F.col(port) != F.col("registered_port"))
    return services.join(reg, cond, "inner").drop("_reg_name")
