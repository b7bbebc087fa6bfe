"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it is connected to) for every node in ``links`` (a, b).

    Each round hangs the neighbours of every node on the smallest of them, first the larger ones, then the
    smaller ones, until every component is a star around its smallest node. Long chains shrink by half a round.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.selectExpr("a node", "b component").unionByName(links.selectExpr("b node", "b component").distinct())
        before = state
        both = links.unionByName(links.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").where("b > a").selectExpr("b a", "least b").distinct()
        larger = stored(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = stored(larger.join(least, "a").where("b <> least").selectExpr("b a", "least b")
                       .unionByName(least.selectExpr("a", "least b")).distinct(), "links")
