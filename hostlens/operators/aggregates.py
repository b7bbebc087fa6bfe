"""Grouped aggregations over host, service and summary tables.

All of these are single ``groupBy(...).agg(...)`` or window passes, so Spark
aggregates partially on the map side before the one shuffle on the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions.labels import percentage, safe_ratio


def conditional_rate(df: DataFrame, keys: Sequence[str], predicate: Column,
                     total: str = "total", hits: str = "hits", rate: str = "rate") -> DataFrame:
    """Per key: row count, rows satisfying ``predicate`` (NULL counts as not), and their ratio."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(total),
                 F.sum(F.coalesce(predicate, F.lit(False)).cast("bigint")).alias(hits))
            .withColumn(rate, safe_ratio(F.col(hits), F.col(total))))


def summed_rate(df: DataFrame, keys: Sequence[str], total_col: Column, hit_col: Column,
                total: str = "total", hits: str = "hits", rate: str = "rate") -> DataFrame:
    """Like :func:`conditional_rate` for rows that already carry per-row totals and hits
    (for example services per host), so the explode of a nested list is never needed."""
    return (df.groupBy(*keys)
            .agg(F.sum(total_col).cast("bigint").alias(total), F.sum(hit_col).cast("bigint").alias(hits))
            .withColumn(rate, safe_ratio(F.col(hits), F.col(total))))


def flag_prevalence(df: DataFrame, key: str, label: str, flag: str,
                    flagged: str = "flagged", rows: str = "rows", pct: str = "percentage") -> DataFrame:
    """Per key: the smallest non-NULL label (a deterministic representative), the flagged
    count, the row count, and the flagged percentage rounded half up to 2 decimals."""
    return (df.groupBy(key)
            .agg(F.min(label).alias(label), F.sum(F.col(flag).cast("bigint")).alias(flagged),
                 F.count(F.lit(1)).alias(rows))
            .withColumn(pct, percentage(F.col(flagged), F.col(rows))))


def pivot_shares(df: DataFrame, keys: Sequence[str], category: str, values: Sequence[str],
                 weight: Column | None = None, prefix: str = "pct_") -> DataFrame:
    """One ``<prefix><value>`` column per listed category: its fraction of the group's total weight,
    NULL when the category is absent from the group.  One aggregation pass, no pivot shuffle."""
    w = F.lit(1) if weight is None else weight
    total = F.sum(w)
    cols = [F.try_divide(F.sum(F.when(F.col(category) == v, w)).cast("double"), total.cast("double"))
            .alias(f"{prefix}{v}") for v in values]
    return df.groupBy(*keys).agg(*cols)


def share_of_total(df: DataFrame, keys: Sequence[str], weight: str, out: str = "percentage_share") -> DataFrame:
    """Each row's weight as a percentage of its group total, rounded half up to 2 decimals."""
    total = F.sum(weight).over(Window.partitionBy(*keys))
    return df.withColumn(out, percentage(F.col(weight), total))


def collapse_tail(ranked: DataFrame, keys: Sequence[str], category: str, weight: str, rank: str,
                  k: int = 9, label: str = "<other>") -> DataFrame:
    """Keep rows ranked 1..k; sum every lower-ranked row of a group into one ``label`` row.

    Groups without a tail get no extra row.  Totals are preserved.  One aggregation
    over the ranked rows does both (the head rows pass through as groups of one),
    so the input is computed once.
    """
    in_tail = F.col(rank) > k
    bucket = F.when(in_tail, F.lit(label)).otherwise(F.col(category))
    return (ranked.groupBy(*keys, in_tail.alias("_in_tail"), bucket.alias("_bucket"))
            .agg(F.sum(weight).cast("bigint").alias(weight))
            .select(*keys, F.col("_bucket").alias(category), weight))


def column_summary(df: DataFrame, col: str) -> DataFrame:
    """One row: n, min, max, sample standard deviation, and counts below and above zero (NULLs ignored)."""
    c = F.col(col)
    return df.agg(F.count(c).alias("n"), F.min(c).alias("min"), F.max(c).alias("max"),
                  F.stddev_samp(c).alias("std"),
                  F.count_if(c < 0).cast("bigint").alias("below_zero"),
                  F.count_if(c > 0).cast("bigint").alias("above_zero"))


def first_non_null(attr: str, order: Column) -> Column:
    """The value of ``attr`` at the smallest ``order`` among rows where it is non-NULL."""
    return F.min_by(F.col(attr), F.when(F.col(attr).isNotNull(), order))


def dissolve_regions(regions: DataFrame, key: str, attrs: Sequence[str], order_cols: Sequence[str],
                     geometry: str = "geometry") -> DataFrame:
    """One row per region key: each attribute's first non-NULL value in part order, the part
    count, and the geometry parts collected in order (geometry is passed through, not unioned)."""
    order = F.struct(*[F.col(c) for c in order_cols])
    parts = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order_cols], F.col(geometry).alias("g"))))
    return (regions.groupBy(key)
            .agg(*[first_non_null(a, order).alias(a) for a in attrs],
                 F.count(F.lit(1)).alias("parts"),
                 F.transform(parts, lambda p: p["g"]).alias("geometries")))
