"""Distribution tails as Spark column expressions.

Spark SQL has no erf, lgamma or distribution functions, but the Apache Commons
Math library ships on Spark's classpath; ``reflect`` calls its static special
functions on the executors, so every test stays a JVM-side column expression
applied to one row per group, with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def log_gamma(x: Column) -> Column:
    return _call(_GAMMA, "logGamma", x)


def log_choose(n: Column, k: Column) -> Column:
    """log C(n, k) for 0 <= k <= n."""
    return log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)


def binomial_upper_tail(k: Column, n: Column, p: Column) -> Column:
    """P(X >= k) for X ~ Binomial(n, p), k >= 1: the regularised incomplete beta I_p(k, n - k + 1).

    k > n gives 0; k <= 0 gives 1.
    """
    tail = _call(_BETA, "regularizedBeta", p, k, n - k + 1)
    return (F.when(k <= 0, F.lit(1.0)).when(k > n, F.lit(0.0))
            .when(p <= 0, F.lit(0.0)).when(p >= 1, F.lit(1.0)).otherwise(tail))


def normal_upper_tail(z: Column) -> Column:
    """1 - Phi(z) computed as erfc(z / sqrt 2) / 2, which keeps tiny tails instead of rounding to 0."""
    return _call(_ERF, "erfc", z / F.sqrt(F.lit(2.0))) / 2.0


def hypergeometric_upper_tail(x1: Column, n1: Column, x2: Column, n2: Column) -> Column:
    """Right tail of Fisher's exact test on the 2x2 table (x1, n1 - x1; x2, n2 - x2).

    With N = n1 + n2 and K = x1 + x2, sums C(K, j) C(N - K, n1 - j) / C(N, n1) for j
    from x1 to min(n1, K), each term in log space.  The number of terms is at
    most n1 + 1, so the cost does not grow with a baseline in the millions.
    """
    big_n = n1 + n2
    big_k = x1 + x2
    upper = F.least(n1, big_k)
    log_total = log_choose(big_n, n1)
    terms = F.sequence(x1.cast("bigint"), upper.cast("bigint"))
    tail = F.aggregate(
        terms, F.lit(0.0),
        lambda acc, j: acc + F.when(
            (n1 - j >= 0) & (big_n - big_k - (n1 - j) >= 0),
            F.exp(log_choose(big_k, j) + log_choose(big_n - big_k, n1 - j) - log_total)).otherwise(0.0))
    # sequence(a, b) counts down when a > b; an empty range means a zero tail.
    return F.when(x1 > upper, F.lit(0.0)).otherwise(F.least(tail, F.lit(1.0)))
