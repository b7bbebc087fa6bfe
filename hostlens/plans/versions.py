"""The host snapshot as a table with versions: one per load of scan records, all of them readable."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.plans.snapshot import build_snapshot
from hostlens.sources.tables import VersionedTable


def publish_load(table: VersionedTable, records: DataFrame, version: str) -> None:
    """Publish a version of the snapshot: the version before it, brought up to date with newly arrived scan records.

    Loads come in the order of their names. A load that is run again starts from the version before its own, and
    replaces its own. A load without a valid address publishes nothing. Only one record per address is read back, not the
    scans of earlier loads.
    """
    earlier = [name for name in table.folders() if name < version]
    arrived, _ = build_snapshot(records)
    if arrived.isEmpty():
        return
    if earlier:
        arrived, _ = build_snapshot(table.read(max(earlier)).unionByName(arrived))
    table.publish(arrived, version)


def version_changes(table: VersionedTable) -> DataFrame:
    """Per version: its hosts, and how many of them are new, renewed or unchanged since the version before.

    Neighbouring versions are compared on addresses and refresh times alone.
    """
    spark, names = table.log.spark, sorted(table.folders())
    schema = "version string, hosts long, added_hosts long, renewed_hosts long, unchanged_hosts long"
    if not names:
        return spark.createDataFrame([], schema)

    def changes(before: str | None, name: str) -> DataFrame:
        def times(version: str, column: str) -> DataFrame:
            return table.read(version).select(F.col("host_identifier.ipv4").alias("ipv4"), F.col("last_updated_at").alias(column))

        now = times(name, "now")
        both = now.withColumn("before", F.lit(None).cast("timestamp")) if before is None else now.join(times(before, "before"), "ipv4", "left")
        return both.agg(F.lit(name).alias("version"), F.count(F.lit(1)).alias("hosts"), F.count_if(F.col("before").isNull()).alias("added_hosts"),
                        F.count_if(F.col("now") > F.col("before")).alias("renewed_hosts"),
                        F.count_if(F.col("now") <= F.col("before")).alias("unchanged_hosts"))

    return reduce(DataFrame.unionByName, map(changes, [None, *names[:-1]], names))
