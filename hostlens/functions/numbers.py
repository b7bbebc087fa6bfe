"""Parsing numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_dirty_number(col: Column) -> Column:
    """Remove double quotes, thousands commas and the text `` (est.)``, strip spaces, then
    read a plain decimal number; anything else ('n/a', '12d', '..', '') is NULL."""
    cleaned = F.trim(F.regexp_replace(F.regexp_replace(col, r'["]|,', ""), r" \(est\.\)", ""))
    return F.when(cleaned.rlike(PLAIN_DECIMAL), cleaned.try_cast("double"))


def parse_number(col: Column) -> Column:
    """Read a plain decimal number after trimming spaces; NULL, empty, '..' or other text is NULL."""
    cleaned = F.trim(col)
    return F.when(cleaned.rlike(PLAIN_DECIMAL), cleaned.try_cast("double"))
