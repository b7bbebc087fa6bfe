"""Column transforms for labels, names, ratios and bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-name country aliases applied after trimming, so scan names meet map names.
COUNTRY_ALIASES = {
    "United States": "United States of America",
    "Czech Republic": "Czechia",
    "Cape Verde": "Cabo Verde",
    "Swaziland": "Eswatini",
    "Macedonia": "North Macedonia",
}

# Substring fixes applied, in this order, to title-cased OS labels.
LABEL_FIXES = (("os", "OS"), ("Os", "OS"), ("bsd", "BSD"), ("MicrOSoft", "Microsoft"))

# Python's str.strip() whitespace (ASCII whitespace and the separators it knows).
_STRIP_CLASS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def os_label(vendor: Column, product: Column) -> Column:
    """``lower(vendor || ' ' || product)``; NULL when either part is NULL, white space kept."""
    return F.lower(F.concat(vendor, F.lit(" "), product))


def strip_spaces(col: Column) -> Column:
    """Remove white space (tabs and newlines too) at both ends."""
    return F.regexp_replace(col, rf"^{_STRIP_CLASS}+|{_STRIP_CLASS}+$", "")


def normalize_country(col: Column, aliases: dict[str, str] | None = None) -> Column:
    """Strip white space, then swap whole names through the alias map; others pass through."""
    table = COUNTRY_ALIASES if aliases is None else aliases
    stripped = strip_spaces(col)
    if not table:
        return stripped
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), stripped), stripped)


def title_case(col: Column) -> Column:
    """Python-style ``str.title()``: a letter after a non-letter is upper-cased, others lower-cased."""
    low = F.lower(col)
    # Split before every letter that follows a non-letter (or starts the string) and
    # upper-case the first character of each piece.
    pieces = F.split(low, r"(?<![\p{L}])(?=[\p{L}])")
    return F.array_join(F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                                F.substring(p, 2, 1 << 30))), "")


def pretty_label(col: Column) -> Column:
    """Display label of an OS: title case, then the fixed substring repairs, in order."""
    out = title_case(col)
    for old, new in LABEL_FIXES:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def short_label(col: Column) -> Column:
    """Drop the first space-separated word, unless it is the only one."""
    return F.when(F.instr(col, " ") > 0, F.regexp_replace(col, r"^[^ ]* ", "")).otherwise(col)


def percentage(k: Column, n: Column) -> Column:
    """``100 * k / n`` rounded half up to 2 decimals, in exact integer arithmetic; NULL when n is 0."""
    k = k.cast("bigint")
    n = n.cast("bigint")
    hundredths = F.floor(F.try_divide(k * 20000 + n, n * 2))
    return F.when(n != 0, hundredths.cast("double") / 100.0)


def safe_ratio(a: Column, b: Column) -> Column:
    """``a / b`` as a double, NULL when b is 0 or either side is NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def percent_uplift(a: Column, b: Column) -> Column:
    """``(a / b - 1) * 100``; NULL when b is 0."""
    return (safe_ratio(a, b) - 1.0) * 100.0


def ratio_band(ratio: Column, worse_scale: float = 2.5) -> tuple[Column, Column]:
    """(band, intensity): 'no data' / 'better' (1 - r) / 'worse' (min(r / scale, 1))."""
    band = (F.when(ratio.isNull(), F.lit("no data"))
            .when(ratio < 1, F.lit("better")).otherwise(F.lit("worse")))
    intensity = (F.when(ratio.isNull(), F.lit(None).cast("double"))
                 .when(ratio < 1, 1.0 - ratio)
                 .otherwise(F.least(ratio / worse_scale, F.lit(1.0))))
    return band, intensity


def residual_band(residual: Column, scale: float = 0.5) -> tuple[Column, Column]:
    """(band, intensity) for a residual: below 0 better, else worse; min(|r| / scale, 1)."""
    band = (F.when(residual.isNull(), F.lit("no data"))
            .when(residual < 0, F.lit("better")).otherwise(F.lit("worse")))
    intensity = F.when(residual.isNotNull(), F.least(F.abs(residual) / scale, F.lit(1.0)))
    return band, intensity
