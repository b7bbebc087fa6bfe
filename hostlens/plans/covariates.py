"""Covariates of the cohort-versus-baseline gaps: wealth, rurality and map regions.

The covariate tables are small fixed dimensions; the measures they explain are
per-country aggregates of the host tables.  Fits, residuals and smoothers run
on those per-country rows as Spark aggregations and joins, grouped by optional
keys so the same code serves a few hundred countries or millions of subnets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens import DEFAULT_COHORT_ASN
from hostlens.functions.labels import residual_band
from hostlens.functions.numbers import parse_dirty_number, parse_number
from hostlens.operators.aggregates import column_summary, dissolve_regions
from hostlens.operators.statistics import fit_diagnostics, residual_outliers, residualize
from hostlens.plans.common import open_tables
from hostlens.plans.protocols import insecure_service_rates, insecurity_ratios
from hostlens.plans.vulnerabilities import cve_prevalence_by_country
from hostlens.session import ensure_checkpoint_dir
from hostlens.sources.sinks import settle

# ---- wealth -------------------------------------------------------------------------------------


def wealth_parsed_from(wealth: DataFrame, countries: DataFrame) -> DataFrame:
    """Wealth rows with their text numbers parsed and the code of the exactly-named country."""
    codes = countries.select(F.col("country_name").alias("_name"), "country_code")
    return (wealth.join(codes, wealth["location"] == codes["_name"], "left")
            .select("location", "country_code", parse_dirty_number(F.col("adults")).alias("adults"),
                    parse_dirty_number(F.col("median_wealth")).alias("median_wealth"),
                    parse_dirty_number(F.col("mean_wealth")).alias("mean_wealth"), "gini_pct"))


def wealth_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wealth table with parsed numbers, joined to country codes by exact name."""
    t = open_tables(spark, tables_dir)
    return wealth_parsed_from(t.wealth, t.countries)


def median_wealth_by_code(countries: DataFrame, wealth: DataFrame) -> DataFrame:
    """(code, country_name, median_wealth) for every country; a name listed twice keeps its
    smallest parsed value."""
    medians = (wealth.groupBy("location")
               .agg(F.min(parse_dirty_number(F.col("median_wealth"))).alias("median_wealth")))
    return (countries.join(medians, countries["country_name"] == medians["location"], "left")
            .select(F.col("country_code").alias("_code"), "country_name", "median_wealth"))


def wealth_points(rates: DataFrame, countries: DataFrame, wealth: DataFrame) -> DataFrame:
    """Per code with a ratio: name, parsed median wealth, x = log10(median) (NULL unless positive), ratio."""
    ratios = insecurity_ratios(rates).where(F.col("ratio").isNotNull())
    dim = median_wealth_by_code(countries, wealth)
    joined = ratios.join(dim, ratios["country"] == dim["_code"], "left").drop("_code")
    x = F.when(F.col("median_wealth") > 0, F.log10("median_wealth"))
    return joined.withColumn("x", x)


def _wealth_inputs(spark: SparkSession, tables_dir: str, cohort_asn: int) -> tuple[DataFrame, DataFrame]:
    t = open_tables(spark, tables_dir)
    rates = insecure_service_rates(spark, tables_dir, cohort_asn)
    # The fit and the residuals both read the points: settle them so the hosts are read once.
    return rates, settle(wealth_points(rates, t.countries, t.wealth))


def wealth_insecurity_fit(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Least-squares line of the insecurity ratio on log10 median wealth, with R^2, RMSE and
    residual standard deviation."""
    _, points = _wealth_inputs(spark, tables_dir, cohort_asn)
    return fit_diagnostics(points, "x", "ratio")


def residuals_from(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(residual rows, fit)`` for wealth points."""
    fit = fit_diagnostics(points, "x", "ratio")
    rows = residualize(points, "x", "ratio", fit)
    return rows, fit


def wealth_adjusted_residuals(spark: SparkSession, tables_dir: str,
                              cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per code: the insecurity ratio, the ratio expected from wealth, and the residual."""
    _, points = _wealth_inputs(spark, tables_dir, cohort_asn)
    rows, _ = residuals_from(points)
    return rows.select("country", "country_name", "median_wealth", "x", "ratio", "expected", "residual")


def wealth_residual_map(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """For every map region: the wealth-adjusted residual, a better/worse band and its intensity."""
    t = open_tables(spark, tables_dir)
    rows = wealth_adjusted_residuals(spark, tables_dir, cohort_asn).where(F.col("residual").isNotNull())
    regions = t.region_shapes.groupBy(F.col("iso_a2_eh").alias("region_code")).agg(
        F.min_by("admin", F.struct("part_index", "shape_id")).alias("admin"))
    covered = regions.join(rows.select("country", "residual"), regions["region_code"] == rows["country"], "left")
    band, intensity = residual_band(F.col("residual"))
    return covered.select("region_code", "admin", "residual", band.alias("band"), intensity.alias("intensity"))


def wealth_residual_outliers(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                             sigmas: float = 1.0) -> DataFrame:
    """Countries whose residual lies beyond ``sigmas`` residual standard deviations, with the
    service counts behind the ratio and the rest-of-hosts counts (baseline minus cohort)."""
    rates, points = _wealth_inputs(spark, tables_dir, cohort_asn)
    rows, fit = residuals_from(points)
    out = residual_outliers(rows, "residual", fit, sigmas)
    def secure(side: str) -> Column:
        return F.col(f"{side}_total") - F.col(f"{side}_insecure")

    return out.select("country", "country_name", "ratio", "residual", "label", "cohort_total", "cohort_insecure",
                      "baseline_total", "baseline_insecure",
                      (secure("baseline") - secure("cohort")).alias("rest_secure"),
                      (F.col("baseline_insecure") - F.col("cohort_insecure")).alias("rest_insecure"))


def wealth_residual_lowest(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                           k: int = 5) -> DataFrame:
    """The k countries with the lowest wealth-adjusted residual, outliers included."""
    _, points = _wealth_inputs(spark, tables_dir, cohort_asn)
    rows, _ = residuals_from(points)
    order = [F.col("residual").asc(), F.col("country").asc()]
    top = rows.where(F.col("residual").isNotNull()).orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
            .select("rank", "country", "country_name", "ratio", "residual"))


def residual_summary(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Count, range, sample standard deviation and sign counts of the wealth-adjusted residuals."""
    _, points = _wealth_inputs(spark, tables_dir, cohort_asn)
    rows, _ = residuals_from(points)
    return column_summary(rows, "residual")


# ---- rurality ------------------------------------------------------------------------------------

def indicator_for_year(indicator: DataFrame, key: str, year: int | str = 2023, order: str = "feature_id",
                       out: str = "value") -> DataFrame:
    """One value per key from a wide indicator table: the ``yr_<year>`` text of the key's first
    row (smallest ``order``), read as a number; keys whose value is missing are dropped."""
    col = f"yr_{year}"
    first = (indicator.groupBy(key)
             .agg(F.min_by(F.struct(F.col(col).alias("v")), F.col(order))["v"].alias("_raw")))
    return first.select(key, parse_number(F.col("_raw")).alias(out)).where(F.col(out).isNotNull())


def rurality_2023(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """One rural-population share per region code for ``year``, from the code's first row."""
    t = open_tables(spark, tables_dir)
    return indicator_for_year(t.rurality, "iso_a2", year, out="rural_pct")


def rurality_points_from(prevalence: DataFrame, rurality: DataFrame) -> DataFrame:
    cohort = prevalence.where(F.col("side") == "cohort")
    joined = cohort.join(rurality, cohort["country_code"] == rurality["iso_a2"])
    kept = joined.where(F.col("rural_pct").isNotNull() & (F.col("percentage_with_cve") > 0))
    return kept.select("country_code", "country", "rural_pct", "percentage_with_cve",
                       F.log10("percentage_with_cve").alias("log10_rate"))


def rurality_cve_points(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Per country: the cohort's CVE-match rate beside the 2023 rural share (both present, rate > 0)."""
    t = open_tables(spark, tables_dir)
    rural = indicator_for_year(t.rurality, "iso_a2", 2023, out="rural_pct")
    return settle(rurality_points_from(cve_prevalence_by_country(spark, tables_dir, cohort_asn), rural))


# ---- robust local regression ---------------------------------------------------------------------

def _tricube(u: Column) -> Column:
    return F.when(u < 1, F.pow(1 - F.pow(u, 3), 3)).otherwise(F.lit(0.0))


def _bisquare(u: Column) -> Column:
    return F.when(F.abs(u) < 1, F.pow(1 - u * u, 2)).otherwise(F.lit(0.0))


def lowess(df: DataFrame, x: str, y: str, id_cols: Sequence[str], by: Sequence[str] = (), frac: float = 2 / 3,
           iterations: int = 3, min_points: int = 5) -> DataFrame:
    """Robust locally weighted linear regression (Cleveland 1979) of ``y`` on ``x`` per group.

    Each local fit uses the ceil(frac * n) points nearest in x, tricube weights
    scaled by the farthest of them, and is refitted ``iterations`` times with
    bisquare weights of the residual over six median absolute residuals.  Fits are
    made at every distinct x (anchor), so tied x share a value.  A fit reads ``frac``
    of its group, so the work grows with anchors times points: meant for one point
    per country or region.  Groups with fewer than ``min_points`` rows give no output.  The points, the neighbourhood table
    and each pass's robustness weights are checkpointed to the session's
    checkpoint folder, so a pass never recomputes the ones before it.

    Returns ``id_cols``, ``by``, x and ``fitted``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = list(by) if by else ["_grp"]
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    if not by:
        pts = pts.withColumn("_grp", F.lit(1))
    pts = pts.withColumn("_pid", F.struct(*[F.col(c) for c in id_cols]))
    sizes = Window.partitionBy(*keys)
    pts = (pts.withColumn("_n", F.count(F.lit(1)).over(sizes)).where(F.col("_n") >= min_points)
           .select(*keys, "_pid", F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"), "_n")
           .checkpoint())

    anchors = pts.select(*keys, F.col("x").alias("ax")).distinct()

    # Neighbourhoods: for each anchor, every point of its group with its distance; the radius
    # is the distance of the k-th nearest point.  Points without weight are not stored.
    pairs = anchors.join(pts, keys).withColumn("_dist", F.abs(F.col("x") - F.col("ax")))
    k = F.ceil(F.col("_n") * F.lit(frac))
    near = Window.partitionBy(*keys, "ax").orderBy("_dist", "x")
    pairs = (pairs.withColumn("_rank", F.row_number().over(near))
             .withColumn("_h", F.max(F.when(F.col("_rank") == k, F.col("_dist"))).over(
                 Window.partitionBy(*keys, "ax"))))
    h = F.col("_h")
    local_w = (F.when(h > 0, _tricube(F.col("_dist") / h))
               .otherwise(F.when(F.col("_dist") == 0, F.lit(1.0)).otherwise(F.lit(0.0))))
    pairs = pairs.select(*keys, "ax", "_pid", "x", "y", local_w.alias("_w")).where("_w > 0").checkpoint()

    robust = pts.select(*keys, "_pid", F.lit(1.0).alias("_rw"))
    fitted = None
    for it in range(iterations + 1):
        wp = pairs.join(robust, keys + ["_pid"]).withColumn("_ww", F.col("_w") * F.col("_rw"))
        sums = wp.groupBy(*keys, "ax").agg(
            F.sum("_ww").alias("sw"), F.sum(F.col("_ww") * F.col("x")).alias("sx"),
            F.sum(F.col("_ww") * F.col("y")).alias("sy"),
            F.sum(F.col("_ww") * F.col("x") * F.col("x")).alias("sxx"),
            F.sum(F.col("_ww") * F.col("x") * F.col("y")).alias("sxy"))
        mx = F.col("sx") / F.col("sw")
        my = F.col("sy") / F.col("sw")
        var = F.col("sxx") / F.col("sw") - mx * mx
        cov = F.col("sxy") / F.col("sw") - mx * my
        spread = F.col("sxx") / F.col("sw")
        value = (F.when(F.col("sw") <= 0, F.lit(None).cast("double"))
                 .when(var <= 1e-12 * F.greatest(spread, F.lit(1e-300)), my)
                 .otherwise(my + cov / var * (F.col("ax") - mx)))
        anchor_fit = sums.select(*keys, F.col("ax").alias("x"), value.alias("fitted"))
        fitted = pts.join(anchor_fit, keys + ["x"]).select(*keys, "_pid", "fitted")
        if it == iterations:
            break
        resid = (pts.join(fitted, keys + ["_pid"])
                 .withColumn("_r", F.col("y") - F.col("fitted")))
        scale = resid.groupBy(*keys).agg(F.median(F.abs("_r")).alias("_s"))
        robust = (resid.join(scale, keys)
                  .select(*keys, "_pid",
                          F.when(F.col("_s") > 0, _bisquare(F.col("_r") / (6.0 * F.col("_s"))))
                          .otherwise(F.when(F.col("_r") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).alias("_rw"))
                 .checkpoint())

    out = pts.join(fitted, keys + ["_pid"]).select(*keys, "_pid", "x", "fitted")
    out = out.select(*([c for c in by]), *[F.col("_pid")[c].alias(c) for c in id_cols],
                     F.col("x").alias(x), "fitted")
    return out


def rurality_lowess_trend(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN) -> DataFrame:
    """Robust local linear trend of the log CVE-match rate against rurality, back on the rate scale."""
    points = rurality_cve_points(spark, tables_dir, cohort_asn)
    fit = lowess(points, "rural_pct", "log10_rate", ["country_code", "country"])
    return fit.select("country_code", "rural_pct", "fitted", F.pow(F.lit(10.0), F.col("fitted")).alias("trend_rate"))


# ---- bivariate kernel density ----------------------------------------------------------------------

def kde_2d(df: DataFrame, x: str, y: str, by: Sequence[str] = (), gridsize: int = 200, cut: float = 3.0,
           support: float = 8.0) -> DataFrame:
    """Gaussian kernel density of (x, y) on a ``gridsize`` x ``gridsize`` grid per group.

    The kernel covariance is the sample covariance times n^(-1/3) (Scott's rule
    for two dimensions); the grid spans the data plus ``cut`` bandwidths each way.
    Every point adds its kernel only to the cells within ``support`` standard
    deviations per axis (the tail beyond is below 1e-13 of the peak), generated
    from the point's own index range, so the work grows with points times
    covered cells and no point-by-cell product is formed.  Cells that no kernel
    reaches have density 0.  Groups need two points and a non-singular covariance.  Returns keys, ix, iy, x, y, density.
    """
    keys = list(by) if by else ["_grp"]
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *[F.col(c) for c in by], F.col(x).cast("double").alias("_px"), F.col(y).cast("double").alias("_py"))
    if not by:
        pts = pts.withColumn("_grp", F.lit(1))
    stats = (pts.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.var_samp("_px").alias("_vx"), F.var_samp("_py").alias("_vy"),
                  F.covar_samp("_px", "_py").alias("_cxy"), F.min("_px").alias("_x_lo"),
                  F.max("_px").alias("_x_hi"), F.min("_py").alias("_y_lo"), F.max("_py").alias("_y_hi")))
    factor = F.pow(F.col("_n"), F.lit(-1.0 / 3.0))
    hx, hy, hxy = F.col("_vx") * factor, F.col("_vy") * factor, F.col("_cxy") * factor
    det = hx * hy - hxy * hxy
    last = gridsize - 1
    stats = (stats.where((F.col("_n") >= 2) & (det > 0))
             .select(*keys, hx.alias("_hx"), hy.alias("_hy"), hxy.alias("_hxy"), det.alias("_det"),
                     (F.col("_x_lo") - cut * F.sqrt(hx)).alias("_x0"), (F.col("_y_lo") - cut * F.sqrt(hy)).alias("_y0"),
                     ((F.col("_x_hi") - F.col("_x_lo") + 2 * cut * F.sqrt(hx)) / last).alias("_dx"),
                     ((F.col("_y_hi") - F.col("_y_lo") + 2 * cut * F.sqrt(hy)) / last).alias("_dy"),
                     F.col("_n")))
    joined = pts.join(F.broadcast(stats) if not by else stats, keys)

    def cell_range(p: str, origin: str, step: str, var: str) -> Column:
        reach = support * F.sqrt(F.col(var))
        lo = F.greatest(F.lit(0), F.ceil((F.col(p) - reach - F.col(origin)) / F.col(step)).cast("int"))
        hi = F.least(F.lit(last), F.floor((F.col(p) + reach - F.col(origin)) / F.col(step)).cast("int"))
        return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))

    cells = (joined.withColumn("ix", F.explode(cell_range("_px", "_x0", "_dx", "_hx")))
             .withColumn("iy", F.explode(cell_range("_py", "_y0", "_dy", "_hy"))))
    gx = F.col("_x0") + F.col("ix") * F.col("_dx")
    gy = F.col("_y0") + F.col("iy") * F.col("_dy")
    ux, uy = gx - F.col("_px"), gy - F.col("_py")
    quad = (F.col("_hy") * ux * ux - 2 * F.col("_hxy") * ux * uy + F.col("_hx") * uy * uy) / F.col("_det")
    kernel = F.exp(-0.5 * quad) / (2 * math.pi * F.sqrt(F.col("_det")))
    every = F.sequence(F.lit(0), F.lit(last))
    grid = stats.withColumn("ix", F.explode(every)).withColumn("iy", F.explode(every)).withColumn("_k", F.lit(0.0))
    shared = [*keys, "ix", "iy", "_k", "_n", "_x0", "_y0", "_dx", "_dy"]
    dens = (cells.withColumn("_k", kernel).select(*shared).unionByName(grid.select(*shared)).groupBy(*keys, "ix", "iy")
            .agg((F.sum("_k") / F.first("_n")).alias("density"), F.first(gx).alias("x"), F.first(gy).alias("y"),
                 F.first(F.col("_dx") * F.col("_dy")).alias("_cell")))
    return dens


def density_levels(grid: DataFrame, keys: Sequence[str] = (), levels: int = 5, thresh: float = 0.05,
                   cell: str = "_cell") -> DataFrame:
    """Mark each grid cell with the share of the mass lying at lower densities (``mass_below``) and the
    highest of ``levels`` evenly spaced shares from ``thresh`` to 1 that it reaches (``level``).

    The contour for share p is the boundary of the cells with ``mass_below >= p``.
    """
    ks = list(keys) if keys else ["_grp"]
    mass = F.col("density") * F.col(cell)
    w = Window.partitionBy(*ks).orderBy("density", "ix", "iy")
    total = F.sum(mass).over(Window.partitionBy(*ks))
    below = F.coalesce(F.sum(mass).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) / total
    shares = [thresh + (1 - thresh) * i / (levels - 1) for i in range(levels)] if levels > 1 else [thresh]
    level = F.lit(None).cast("double")
    for s in shares:
        level = F.when(F.col("mass_below") >= s - 1e-12, F.lit(s)).otherwise(level)
    return grid.withColumn("mass_below", below).withColumn("level", level)


def rurality_cve_density(spark: SparkSession, tables_dir: str, cohort_asn: int = DEFAULT_COHORT_ASN,
                         gridsize: int = 200) -> DataFrame:
    """Kernel density of rurality against log10 CVE-match rate on a grid, with mass levels."""
    points = rurality_cve_points(spark, tables_dir, cohort_asn)
    grid = kde_2d(points, "rural_pct", "log10_rate", gridsize=gridsize)
    return density_levels(grid).select("ix", "iy", F.col("x").alias("rural_pct"), F.col("y").alias("log10_rate"),
                                       "density", "mass_below", "level")


# ---- regions ----------------------------------------------------------------------------------------

def region_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per map region code: first non-NULL attributes in part order, parts and geometries."""
    t = open_tables(spark, tables_dir)
    dim = dissolve_regions(t.region_shapes, "iso_a2_eh", ["admin", "continent", "pop_est"],
                           ["part_index", "shape_id"])
    return dim.select(F.col("iso_a2_eh").alias("country"), "admin", "continent", "pop_est",
                      F.col("parts").cast("bigint").alias("parts"), "geometries")
