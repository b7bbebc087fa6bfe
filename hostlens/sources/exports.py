"""Reading results exported by other tools: JSON arrays with quoted numbers, and header CSV.

Both readers bind columns by name and cast each named column with ``try_cast``,
so a quoted number becomes a number, text that is not a number becomes NULL,
and a file whose columns come in another order still lands in the right place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _cast_by_name(raw: DataFrame, types: dict[str, str]) -> DataFrame:
    cols = []
    for name in raw.columns:
        cols.append(F.col(f"`{name}`").try_cast(types[name]).alias(name) if name in types else F.col(f"`{name}`"))
    missing = [n for n in types if n not in raw.columns]
    cols += [F.lit(None).cast(types[n]).alias(n) for n in missing]
    return raw.select(*cols)


def read_json_export(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read files holding a JSON array of flat objects (numbers possibly quoted).

    Every field is read as text (``primitivesAsString``), then the fields named in
    ``types`` are cast; other fields stay text.  A missing field is NULL.  Each file
    is parsed whole by one task, as array documents require.
    """
    raw = spark.read.option("multiLine", True).option("primitivesAsString", True).json(path)
    return _cast_by_name(raw, types)


def read_csv_export(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read header CSV (quoted fields may hold commas, quotes and line breaks; empty cells are NULL).

    Columns are bound by the header's names, never by position, then cast by name.
    Text such as ``NA`` stays text.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("mode", "PERMISSIVE").csv(path))
    return _cast_by_name(raw, types)
