"""Open the input tables of one snapshot folder with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hostlens.sources.schemas import TABLE_SCHEMAS


def scan_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read one table, binding the declared schema so unused columns are pruned on read."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


class Tables:
    """Lazy handles on ``<root>/<name>.parquet`` for every input table.

    ``Tables(spark, "/data/scan-2025-03")`` gives ``.hosts``, ``.advisories``, ``.advisory_scores``,
    ``.countries``, ``.port_registry``, ``.wealth``, ``.rurality`` and
    ``.region_shapes``.  Nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.path(name), TABLE_SCHEMAS.get(name), self.fmt)

    @cached_property
    def hosts(self) -> DataFrame:
        return self.table("hosts")

    @cached_property
    def advisories(self) -> DataFrame:
        return self.table("advisories")

    @cached_property
    def advisory_scores(self) -> DataFrame:
        return self.table("advisory_scores")

    @cached_property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @cached_property
    def port_registry(self) -> DataFrame:
        return self.table("port_registry")

    @cached_property
    def wealth(self) -> DataFrame:
        return self.table("wealth")

    @cached_property
    def rurality(self) -> DataFrame:
        return self.table("rurality")

    @cached_property
    def region_shapes(self) -> DataFrame:
        return self.table("region_shapes")
