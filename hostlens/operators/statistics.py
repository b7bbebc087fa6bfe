"""Statistical tests and least-squares fits over tables with one row per group.

Tests are column expressions (see :mod:`hostlens.functions.distributions`), so
they run on the executors next to the data.  Fits take optional ``by`` keys: the
coefficients are one small aggregate per key, joined back to the points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions.distributions import (binomial_upper_tail, hypergeometric_upper_tail,
                                              normal_upper_tail)


def binomial_test(df: DataFrame, k: str, n: str, p: str, out: str = "p_value",
                  clamp_zero: bool = True) -> DataFrame:
    """Upper-tail p-value P(X >= k) for X ~ Binomial(n, p).

    With ``clamp_zero`` a count of 0 is tested as 1 (the one-sided test then asks
    whether at least one success is surprising); pass False for the textbook tail.
    """
    kk = F.greatest(F.col(k), F.lit(1)) if clamp_zero else F.col(k)
    return df.withColumn(out, binomial_upper_tail(kk, F.col(n), F.col(p)))


def fisher_test(df: DataFrame, x1: str, n1: str, x2: str, n2: str, out: str = "p_value") -> DataFrame:
    """Right-tailed Fisher exact test on the 2x2 table (x1, n1 - x1; x2, n2 - x2)."""
    return df.withColumn(out, hypergeometric_upper_tail(F.col(x1), F.col(n1), F.col(x2), F.col(n2)))


def z_statistic(x1: Column, n1: Column, x2: Column, n2: Column) -> tuple[Column, Column]:
    """Pooled two-proportion z statistic and its standard error."""
    x1, n1, x2, n2 = (c.cast("double") for c in (x1, n1, x2, n2))
    pooled = (x1 + x2) / (n1 + n2)
    se = F.sqrt(pooled * (1.0 - pooled) * (1.0 / n1 + 1.0 / n2))
    z = F.when(se > 0, (x1 / n1 - x2 / n2) / se)
    return z, se


def two_proportion_z(df: DataFrame, x1: str, n1: str, x2: str, n2: str) -> DataFrame:
    """One-tailed pooled z test: adds ``z_stat`` and ``p_value``; a zero standard error gives
    no z and p = 1."""
    z, _ = z_statistic(F.col(x1), F.col(n1), F.col(x2), F.col(n2))
    return (df.withColumn("z_stat", z)
            .withColumn("p_value", F.when(F.col("z_stat").isNull(), F.lit(1.0))
                        .otherwise(normal_upper_tail(F.col("z_stat")))))


def compare_proportions(df: DataFrame, x1: str, n1: str, x2: str, n2: str, exact_below: int = 30,
                        alpha: float = 0.05) -> DataFrame:
    """Fisher's exact test when n1 < ``exact_below``, the pooled z test otherwise.

    Adds ``test_used``, ``z_stat`` (NULL for Fisher), ``p_value`` and ``significant``
    (p < alpha).  No multiple-test correction is applied.
    """
    exact = F.col(n1) < exact_below
    z, _ = z_statistic(F.col(x1), F.col(n1), F.col(x2), F.col(n2))
    fisher = hypergeometric_upper_tail(F.col(x1), F.col(n1), F.col(x2), F.col(n2))
    z_p = F.when(z.isNull(), F.lit(1.0)).otherwise(normal_upper_tail(z))
    return (df.withColumn("test_used", F.when(exact, F.lit("fisher")).otherwise(F.lit("z")))
            .withColumn("z_stat", F.when(~exact, z))
            .withColumn("p_value", F.when(exact, fisher).otherwise(z_p))
            .withColumn("significant", F.col("p_value") < alpha))


def fit_linear(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted least squares ``y = intercept + slope * x`` per ``by`` group, over rows with both.

    ``slope`` and ``intercept`` are NULL when there are fewer than 2 points or x has no spread.
    """
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    grouped = pts.groupBy(*by) if by else pts.groupBy()
    return grouped.agg(F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"),
                       F.regr_intercept(y, x).alias("intercept"))


def _attach(df: DataFrame, coefficients: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join per-group coefficients back to the rows; without groups the single
    coefficient row is broadcast and attached by a constant key."""
    if by:
        return df.join(coefficients, list(by), "left")
    one = coefficients.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one", "left").drop("_one")


def residualize(df: DataFrame, x: str, y: str, coefficients: DataFrame, by: Sequence[str] = (),
                expected: str = "expected", residual: str = "residual") -> DataFrame:
    """Add expected value and actual minus expected; rows without x keep NULLs."""
    coefs = coefficients.select(*by, F.col("slope").alias("_slope"), F.col("intercept").alias("_intercept"))
    out = _attach(df, coefs, by)
    return (out.withColumn(expected, F.col("_intercept") + F.col("_slope") * F.col(x))
            .withColumn(residual, F.col(y) - F.col(expected)).drop("_slope", "_intercept"))


def fit_diagnostics(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit plus R^2 (1 - SSR / SST), root mean square residual (divisor n) and residual
    standard deviation (divisor n - 1), in one aggregation pass.

    With an intercept the residuals have mean zero and SSR = n (var_y - cov^2 / var_x),
    so every statistic follows from the population moments.  Undefined statistics
    (n < 2, no spread in x, and R^2 without spread in y) are NULL.
    """
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    grouped = pts.groupBy(*by) if by else pts.groupBy()
    m = grouped.agg(F.count(F.lit(1)).alias("n"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
                    F.covar_pop(x, y).alias("_cxy"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    defined = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(defined, F.col("_cxy") / F.col("_vx"))
    ssr = F.greatest(F.col("n") * (F.col("_vy") - F.col("_cxy") * F.col("_cxy") / F.col("_vx")), F.lit(0.0))
    return (m.withColumn("slope", slope)
            .withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
            .withColumn("_ssr", F.when(defined, ssr))
            .withColumn("r2", F.when(defined & (F.col("_vy") > 0),
                                     1.0 - F.col("_ssr") / (F.col("n") * F.col("_vy"))))
            .withColumn("rmse", F.sqrt(F.col("_ssr") / F.col("n")))
            .withColumn("resid_std", F.sqrt(F.col("_ssr") / (F.col("n") - 1)))
            .select(*by, "n", "slope", "intercept", "r2", "rmse", "resid_std"))


def residual_outliers(df: DataFrame, residual: str, threshold: DataFrame, sigmas: float = 1.0,
                      by: Sequence[str] = (), std: str = "resid_std", label: str = "label") -> DataFrame:
    """Rows whose |residual| strictly exceeds ``sigmas`` residual standard deviations,
    labelled 'worse' (positive) or 'better'."""
    lim = threshold.select(*by, F.col(std).alias("_std"))
    out = _attach(df.where(F.col(residual).isNotNull()), lim, by)
    return (out.where(F.abs(F.col(residual)) > F.lit(sigmas) * F.col("_std"))
            .withColumn(label, F.when(F.col(residual) > 0, F.lit("worse")).otherwise(F.lit("better")))
            .drop("_std"))
