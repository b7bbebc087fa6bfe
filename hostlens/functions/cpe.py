"""CPE 2.3 strings: splitting, validity for matching, and wildcard comparison.

A CPE 2.3 formatted string has 13 colon-separated fields:
``cpe:2.3:part:vendor:product:version:update:edition:language:sw_edition:
target_sw:target_hw:other``.  Matching compares the ten fields from vendor
(0-based index 3) to other (index 12); part (``o``, ``a``, ``h``) is ignored,
so an application pattern can match an OS identifier.  Every ``:`` splits,
escaped or not, so an escaped colon makes a string invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CPE_FIELDS = 13          # fields of a well-formed CPE 2.3 string
COMPARED_FROM = 3        # 0-based index of the first compared field (vendor)
COMPARED_COUNT = 10      # vendor .. other
MAX_WILDCARDS = 7        # at most this many '*' among the compared fields


def cpe_parts(cpe: Column) -> Column:
    """All colon-separated fields of the string (NULL for NULL)."""
    return F.split(cpe, ":", -1)


def compared_fields(cpe: Column) -> Column:
    """The ten compared fields (vendor .. other)."""
    return F.slice(cpe_parts(cpe), COMPARED_FROM + 1, COMPARED_COUNT)


def field_count(cpe: Column) -> Column:
    return F.size(cpe_parts(cpe)).cast("bigint")


def wildcard_count(cpe: Column) -> Column:
    """Number of ``*`` among the compared fields; NULL if the string has fewer than 13 fields."""
    n = F.size(F.filter(compared_fields(cpe), lambda p: p == "*")).cast("bigint")
    return F.when(F.size(cpe_parts(cpe)) >= CPE_FIELDS, n)


def is_valid_cpe(cpe: Column, max_wildcards: int = MAX_WILDCARDS) -> Column:
    """Non-NULL, exactly 13 fields, at most ``max_wildcards`` wildcards; never NULL itself."""
    return F.coalesce((field_count(cpe) == CPE_FIELDS) & (wildcard_count(cpe) <= max_wildcards), F.lit(False))


def invalid_reason(cpe: Column, max_wildcards: int = MAX_WILDCARDS) -> Column:
    return (F.when(F.size(cpe_parts(cpe)) != CPE_FIELDS, F.lit("field_count"))
            .when(wildcard_count(cpe) > max_wildcards, F.lit("too_many_wildcards"))
            .otherwise(F.lit("ok")))


def wildcard_mask(cpe: Column) -> Column:
    """Bit i (i = 0..9) set when compared field i is ``*``: the pattern's wildcard mask.

    The string is read outside the lambdas: Spark can push a join filter to the wrong side when a
    column occurs inside a lambda only.
    """
    bits = F.transform(compared_fields(cpe), lambda f, i: F.when(f == "*", F.pow(F.lit(2), i).cast("int")).otherwise(0))
    return F.aggregate(bits, F.lit(0), lambda acc, bit: acc + bit)


def masked_fields(cpe: Column, mask: Column) -> Column:
    """The compared fields with every field whose mask bit is set replaced by ``*``."""
    fields = compared_fields(cpe)
    return F.transform(fields, lambda f, i: F.when(F.floor(mask / F.pow(F.lit(2), i)) % 2 == 1,
                                                   F.lit("*")).otherwise(f))


def cpe_matches(pattern: Column, host: Column) -> Column:
    """Row-wise wildcard comparison (both strings assumed valid): each compared
    pattern field is ``*`` or equals the host field exactly.  For joins prefer
    :func:`hostlens.operators.joins.wildcard_join`, which turns this theta
    condition into an equi-join."""
    return F.forall(F.arrays_zip(compared_fields(pattern).alias("p"), compared_fields(host).alias("h")),
                    lambda z: (z["p"] == "*") | (z["p"] == z["h"]))


# SQL bodies of the session functions; they mirror the Column functions above.
VALID_CPE_SQL = (
    "coalesce(size(split(cpe, ':', -1)) = 13 AND "
    "size(filter(slice(split(cpe, ':', -1), 4, 10), p -> p = '*')) <= max_wildcards, false)"
)
COMPARE_CPE_SQL = (
    "forall(arrays_zip(slice(split(pattern, ':', -1), 4, 10), slice(split(host, ':', -1), 4, 10)), "
    "z -> z['0'] = '*' OR z['0'] = z['1'])"
)


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create session functions ``valid_cpe(cpe[, max_wildcards])`` and ``compare_cpe(pattern, host)``.

    They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so they
    inline into the plan and stay inside whole-stage code generation, unlike
    Python UDFs.  Returns the names created.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION valid_cpe(cpe STRING, max_wildcards INT DEFAULT 7) "
              f"RETURNS BOOLEAN RETURN {VALID_CPE_SQL}")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION compare_cpe(pattern STRING, host STRING) "
              f"RETURNS BOOLEAN RETURN coalesce({COMPARE_CPE_SQL}, false)")
    return ["valid_cpe", "compare_cpe"]
