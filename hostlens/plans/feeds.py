"""Loading yearly vulnerability feeds as users download them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.session import new_table
from hostlens.sources.schemas import ADVISORY, FEED_DOCUMENT
from hostlens.sources.sinks import export_table, store_table


def read_feed_documents(spark: SparkSession, path: str, year_pattern: str = r"(\d+)\.json") -> DataFrame:
    """The items of feed documents (one JSON object with a ``CVE_Items`` array each) as advisory rows.

    ``feed_year`` is taken from the last place in the path that fits ``year_pattern``. A document is parsed by one task, as its
    form demands; the feeds hold one year each.
    """
    documents = spark.read.schema(FEED_DOCUMENT).option("multiLine", True).json(path)
    year = F.element_at(F.regexp_extract_all(F.input_file_name(), F.lit(year_pattern), 1), -1).try_cast("bigint")
    return documents.select(F.inline("CVE_Items"), year.alias("feed_year"))


def load_feed_documents(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load feed documents into one advisory table, one row per listed item, and return its flat view.

    The items are first written as JSON Lines, one per line, which any number of tasks can then read. Nothing is merged
    or dropped, and text comes back as it was. With a ``target``, a rerun replaces the table there.
    """
    lines = new_table(spark, "feed_items")
    export_table(read_feed_documents(spark, path), lines, "json")
    table = store_table(spark.read.schema(ADVISORY).json(lines), "advisories", target)
    nodes = F.col("configurations.nodes")
    patterns = F.flatten(F.transform(nodes, lambda n: F.coalesce(F.transform(n["cpe_match"], lambda m: m["cpe23Uri"]), F.array().cast("array<string>"))))
    return table.select("feed_year", F.col("cve.CVE_data_meta.ID").alias("cve_id"), F.col("publishedDate").alias("published_date"),
                        F.col("lastModifiedDate").alias("last_modified_date"), F.array_size(nodes).cast("bigint").alias("node_count"),
                        F.coalesce(patterns, F.array().cast("array<string>")).alias("patterns"))
