"""Exposure profiles: operating-system shares and open-port distributions.

Each job aggregates hosts once (partial aggregation, one shuffle on the group
keys); ranking, tail collapsing, shares and curves then run on the aggregated
rows, which number in the thousands whatever the host count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens import DEFAULT_COHORT_ASN
from hostlens.functions.labels import os_label, pretty_label, short_label
from hostlens.operators.aggregates import collapse_tail, share_of_total
from hostlens.operators.windows import grouped_cdf, stack_offsets, top_n_per_group
from hostlens.plans.common import open_tables
from hostlens.sources.hosts import snapshot, with_sides
from hostlens.sources.sinks import settle

# Continents drawn in the composition bars, in display order.
COMPOSITION_CONTINENTS = ("Africa", "Asia", "Europe", "North America", "Oceania", "South America")


def _os(df: DataFrame) -> DataFrame:
    return df.withColumn("os", os_label(F.col("operating_system.vendor"), F.col("operating_system.product")))


# ---- operating systems ------------------------------------------------------------------------

def os_counts(hosts: DataFrame, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Hosts per side, continent and OS label, over hosts with vendor, product and continent."""
    known = (_os(hosts).where(F.col("operating_system.vendor").isNotNull()
                              & F.col("operating_system.product").isNotNull()
                              & F.col("location.continent").isNotNull()))
    return (with_sides(known, cohort_asn).groupBy("side", F.col("location.continent").alias("continent"), "os")
            .agg(F.count(F.lit(1)).alias("count")))


def os_share_from(hosts: DataFrame, cohort_asn: int = DEFAULT_COHORT_ASN, k: int = 9) -> DataFrame:
    """Top-k OS labels per side and continent with counts and shares; the rest as ``<other>``."""
    keys = ["side", "continent"]
    ranked = top_n_per_group(os_counts(hosts, cohort_asn), keys, "count", "os")
    collapsed = collapse_tail(ranked, keys, "os", "count", "rank", k=k)
    return share_of_total(collapsed, keys, "count").select("side", "continent", "os", "count",
                                                            "percentage_share")


def os_share_by_continent(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                          k: int = 9) -> DataFrame:
    """Per side and continent, the k most common OS labels with count and share, the rest as <other>."""
    t = open_tables(spark, tables_dir)
    hosts = snapshot(t.hosts, "location", "autonomous_system", "operating_system")
    return os_share_from(hosts, cohort_asn, k)


def os_composition(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                   continents: tuple[str, ...] = COMPOSITION_CONTINENTS, label_above: float = 7.0) -> DataFrame:
    """Stacked OS share bars: display labels, start and middle offsets, and which get a label."""
    shares = os_share_by_continent(spark, tables_dir, cohort_asn).where(F.col("continent").isin(*continents))
    labelled = shares.withColumn("label", pretty_label(F.col("os"))).where(
        F.col("label").isNotNull() & (F.col("label") != ""))
    stacked = stack_offsets(labelled, ["side", "continent"], "percentage_share",
                            [F.col("percentage_share").desc(), F.col("os").asc()])
    return stacked.select("side", "continent", "os", "label", short_label(F.col("label")).alias("short_label"),
                          "percentage_share", "start", "mid",
                          (F.col("percentage_share") > label_above).alias("labelled"))


def os_label_counts(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Snapshot hosts per OS label and side over all continents, with the label's share of the side."""
    t = open_tables(spark, tables_dir)
    hosts = _os(snapshot(t.hosts, "autonomous_system", "operating_system")).where(F.col("os").isNotNull())
    counts = with_sides(hosts, cohort_asn).groupBy("side", "os").agg(F.count(F.lit(1)).alias("hosts"))
    return counts.withColumn("share", F.col("hosts") / F.sum("hosts").over(Window.partitionBy("side")))


def cohort_os_share_gap(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per continent and OS label: cohort share minus all-host share (no tail collapsing).

    A label absent on a side that has hosts in the continent has share 0; a side
    without hosts there has NULL shares.
    """
    t = open_tables(spark, tables_dir)
    counts = os_counts(snapshot(t.hosts, "location", "autonomous_system", "operating_system"), cohort_asn)
    wide = (counts.groupBy("continent", "os")
            .agg(F.sum(F.when(F.col("side") == "cohort", F.col("count")).otherwise(0)).alias("_c"),
                 F.sum(F.when(F.col("side") == "all", F.col("count")).otherwise(0)).alias("_a")))
    per_continent = Window.partitionBy("continent")
    c_total = F.sum("_c").over(per_continent)
    a_total = F.sum("_a").over(per_continent)
    return (wide.withColumn("cohort_share", F.when(c_total > 0, F.col("_c") / c_total))
            .withColumn("all_share", F.when(a_total > 0, F.col("_a") / a_total))
            .select("continent", "os", "cohort_share", "all_share",
                    (F.col("cohort_share") - F.col("all_share")).alias("gap")))


# ---- open ports ---------------------------------------------------------------------------------

def open_port_frequency_from(hosts: DataFrame, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Hosts per side, continent and open-port count (hosts need a continent and a port list).

    ``hosts`` carries ``num_open_ports`` (see :func:`port_count_snapshot`) or ``ports_list``.
    """
    if "num_open_ports" not in hosts.columns:
        hosts = hosts.withColumn("num_open_ports", F.array_size("ports_list").cast("bigint"))
    rows = (hosts.where(F.col("location.continent").isNotNull() & F.col("num_open_ports").isNotNull())
            .select(F.col("location.continent").alias("continent"), "autonomous_system", "num_open_ports"))
    return (with_sides(rows, cohort_asn).groupBy("side", "continent", "num_open_ports")
            .agg(F.count(F.lit(1)).alias("hosts")))


def port_count_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot hosts with ``num_open_ports`` (NULL for a NULL list), counted before the
    per-address shuffle so port lists of thousands of entries never cross the network."""
    t = open_tables(spark, tables_dir)
    return snapshot(t.hosts, "location", "autonomous_system", "ports_list",
                    derive={"num_open_ports": F.array_size("ports_list").cast("bigint")},
                    carry=("location", "autonomous_system"))


def open_port_count_frequency(spark: SparkSession, tables_dir: str,
                              cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per side and continent, the number of snapshot hosts with each open-port count."""
    return open_port_frequency_from(port_count_snapshot(spark, tables_dir), cohort_asn)


def open_ports_cdf(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per side and continent, the empirical distribution of open-port counts, one point per count."""
    freq = open_port_count_frequency(spark, tables_dir, cohort_asn)
    return grouped_cdf(freq, ["side", "continent"], "num_open_ports", "hosts").select(
        "side", "continent", "num_open_ports", "cdf")


def approx_open_port_quantiles(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles, 90th and 99th percentiles of open-port counts per side and continent.

    ``percentile_approx`` keeps a mergeable sketch per group, so a continent with
    a third of all hosts is summarised map-side like any other; the rank error is
    at most n / ``accuracy``.
    """
    hosts = port_count_snapshot(spark, tables_dir)
    rows = (hosts.where(F.col("location.continent").isNotNull() & F.col("num_open_ports").isNotNull())
            .select(F.col("location.continent").alias("continent"), "autonomous_system",
                    F.col("num_open_ports").alias("v")))
    qs = F.percentile_approx("v", [0.25, 0.5, 0.75, 0.9, 0.99], accuracy)
    return (with_sides(rows, cohort_asn).groupBy("side", "continent").agg(qs.alias("q"))
            .select("side", "continent", *[F.col("q")[i].cast("bigint").alias(name) for i, name in
                                           enumerate(["p25", "p50", "p75", "p90", "p99"])]))


def log_grid(bounds: DataFrame, keys: list[str], lo: str = "lo", hi: str = "hi", points: int = 300) -> DataFrame:
    """Per row of ``bounds``, ``points`` log-spaced values from ``lo`` to ``hi`` (both positive).

    The end points are set to the exact bounds so interpolation never falls just
    outside the knots.
    """
    idx = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index")
    grid = bounds.select(*keys, F.col(lo).cast("double").alias("_a"), F.col(hi).cast("double").alias("_b"), idx)
    last = points - 1
    value = (F.when(F.col("point_index") == 0, F.col("_a"))
             .when(F.col("point_index") == last, F.col("_b"))
             .otherwise(F.col("_a") * F.pow(F.col("_b") / F.col("_a"), F.col("point_index") / float(last))))
    return grid.select(*keys, F.col("point_index").cast("bigint").alias("point_index"), value.alias("x"))


def interpolate_curve(knots: DataFrame, grid: DataFrame, keys: list[str], x: str, y: str,
                      below: float = 0.0, above: float = 1.0) -> DataFrame:
    """Linear interpolation (in x) of each group's knots at the group's grid points.

    Knots and grid points are merged into one ordered sequence per group; the
    nearest knot on each side comes from ``last``/``first`` with ``ignorenulls``
    over running windows.  ``below`` and ``above`` fill outside the knot range,
    and a grid point on a knot takes the knot's value.
    """
    k = knots.select(*keys, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_ky"),
                     F.lit(None).cast("bigint").alias("point_index"), F.lit(0).alias("_kind"))
    g = grid.select(*keys, F.col("x").alias("_x"), F.lit(None).cast("double").alias("_ky"), "point_index",
                    F.lit(1).alias("_kind"))
    merged = k.unionByName(g)
    w = Window.partitionBy(*keys).orderBy("_x", "_kind", "point_index")
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    knot_x = F.when(F.col("_kind") == 0, F.col("_x"))
    with_nb = (merged.withColumn("_x0", F.last(knot_x, True).over(before))
               .withColumn("_y0", F.last("_ky", True).over(before))
               .withColumn("_x1", F.first(knot_x, True).over(after))
               .withColumn("_y1", F.first("_ky", True).over(after)))
    value = (F.when(F.col("_x0").isNull(), F.lit(below)).when(F.col("_x1").isNull(), F.lit(above))
             .when(F.col("_x0") == F.col("_x"), F.col("_y0"))
             .otherwise(F.col("_y0") + (F.col("_x") - F.col("_x0")) * (F.col("_y1") - F.col("_y0"))
                        / (F.col("_x1") - F.col("_x0"))))
    return (with_nb.where(F.col("_kind") == 1)
            .select(*keys, "point_index", F.col("_x").alias("x"), value.alias(y)))


def open_ports_curves_from(cdf: DataFrame, points: int = 300) -> DataFrame:
    """Per side, every continent's distribution resampled on one shared logarithmic grid."""
    knots = settle(cdf.where(F.col("num_open_ports") > 0))
    side_range = Window.partitionBy("side")
    bounds = (knots.groupBy("side", "continent").agg(F.min("num_open_ports").alias("lo"),
                                                    F.max("num_open_ports").alias("hi"))
              .withColumn("lo", F.min("lo").over(side_range)).withColumn("hi", F.max("hi").over(side_range)))
    grid = log_grid(bounds, ["side", "continent"], points=points)
    return interpolate_curve(knots, grid, ["side", "continent"], "num_open_ports", "cdf").select(
        "side", "continent", "point_index", "x", "cdf")


def open_ports_curves(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                      points: int = 300) -> DataFrame:
    """Per side, open-port distributions of all continents on one shared 300-point log grid."""
    return open_ports_curves_from(open_ports_cdf(spark, tables_dir, cohort_asn), points)


def curve_crossing(curve: DataFrame, keys: list[str], level: float = 0.9, x: str = "x", y: str = "cdf",
                   order: str = "point_index", out: str = "x_cross") -> DataFrame:
    """Per group, the x where the curve first rises to ``level`` (linear between grid points);
    NULL when it starts at or above the level or never reaches it."""
    w = Window.partitionBy(*keys).orderBy(order)
    nxt = (curve.withColumn("_x1", F.lead(x).over(w)).withColumn("_y1", F.lead(y).over(w)))
    hit = (F.col(y) < level) & (F.col("_y1") >= level)
    cross = F.col(x) + (F.lit(level) - F.col(y)) * (F.col("_x1") - F.col(x)) / (F.col("_y1") - F.col(y))
    return nxt.groupBy(*keys).agg(F.min_by(F.when(hit, cross), F.when(hit, F.col(order))).alias(out))


def open_ports_crossing(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                        level: float = 0.9) -> DataFrame:
    """Per side and continent, the open-port count where the resampled distribution reaches ``level``."""
    return curve_crossing(open_ports_curves(spark, tables_dir, cohort_asn), ["side", "continent"], level)
