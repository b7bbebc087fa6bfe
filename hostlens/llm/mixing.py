"""Choosing documents so that domains, languages and sources reach target weights.

A token budget is split from the root of the tree domain > language > source in proportion to the
weights. No node gets more than its documents can supply, and what it cannot supply goes to its
siblings first; only when a whole branch runs short does its share go to the branches beside it.
A leaf then takes its documents in a seeded order, for as many epochs as its share needs, and
stops within the last epoch where the share is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.storage import read_table, stored

LEVELS = ("domain", "lang", "source")
# Target weights by level. Siblings share in proportion; a value not listed weighs 1, and one with weight 0 gets nothing.
WEIGHTS = {
    "domain": {"note": 1.0, "article": 3.0, "long read": 2.0},
    "lang": {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0},
    "source": {},
}


def form_of_writing(tokens: Column) -> Column:
    """The domain of a document by its length in words."""
    return F.when(tokens < 100, "note").when(tokens < 1000, "article").otherwise("long read")


def weight_of(level: str, weights: dict) -> Column:
    """The target weight of a row's value at a level."""
    if not weights:
        return F.lit(1.0)
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.coalesce(F.try_element_at(known, F.col(level)), F.lit(1.0))


def split_budget(children: DataFrame, parents: DataFrame, keys: list[str], level: str, weights: dict) -> DataFrame:
    """Split each parent's ``share`` among its children by weight, none above its ``supply``.

    Children are taken in the order in which a rising common rate (tokens per unit of weight) would
    exhaust them; the first that is not exhausted sets the rate for it and all after it.
    """
    rows = children.withColumn("weight", weight_of(level, weights))
    rows = rows.join(parents.select(*keys, "share"), keys)
    siblings = Window.partitionBy(*keys)
    order = siblings.orderBy(F.col("supply") / F.col("weight"), level)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = (F.col("share") - F.coalesce(F.sum("supply").over(before), F.lit(0))) / F.sum("weight").over(after)
    rows = rows.withColumn("rate", rate)
    rows = rows.withColumn("open_rate", F.when(F.col("rate") * F.col("weight") < F.col("supply"), F.col("rate")))
    rate = F.first("open_rate", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("share", F.coalesce(rate * F.col("weight"), F.col("supply").cast("double")))
            .select(*keys, level, "supply", "share"))


def leaf_shares(leaves: DataFrame, budget: Column, weights: dict, max_epochs: int) -> DataFrame:
    """Tokens that each leaf should give: the LEVELS, tokens and share. Leaves below a weight of 0 are left out."""
    for level in LEVELS:
        leaves = leaves.where(weight_of(level, weights.get(level, {})) > 0)
    supply = leaves.withColumns({"supply": F.col("tokens") * max_epochs, "root": F.lit(0)})
    parents = supply.groupBy("root").agg(F.least(budget, F.sum("supply")).cast("double").alias("share"))
    for depth, level in enumerate(LEVELS):
        keys = ["root", *LEVELS[:depth]]
        children = supply.groupBy(*keys, level).agg(F.sum("supply").alias("supply"))
        parents = split_budget(children, parents, keys, level, weights.get(level, {}))
    return leaves.join(parents.select(*LEVELS, "share"), list(LEVELS))


def mix_sources(docs: DataFrame, budget_fraction: float = 0.5, weights: dict | None = None,
                max_epochs: int = 3, seed: int = 1) -> DataFrame:
    """Choose documents for a budget of ``budget_fraction`` of the corpus tokens (words).

    One row per document and epoch in which it is used: doc_id, domain, lang, source, n_tokens,
    epoch (from 1), position (ascending order within its source and epoch). A leaf exceeds its share
    by less than its last document. Reads the columns doc_id, text, lang and source; others are ignored,
    whatever their names. Null languages and sources count as ''. Null and empty texts hold no
    tokens, and like rows without a doc_id they are never chosen. Repeated rows count one by one.
    An empty table gives an empty result.
    """
    tokens = F.regexp_count("text", F.lit(r"\S+")).cast("long")
    counted = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"), tokens.alias("n_tokens")).where("n_tokens > 0")
    counted = stored(counted.withColumn("domain", form_of_writing(F.col("n_tokens"))), "token-counts")
    leaves = stored(counted.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shares = leaf_shares(leaves, F.lit(budget_fraction * total), weights or WEIGHTS, max_epochs)
    # Whole epochs, and what is left for the last one.
    shares = stored(shares.withColumn("epochs", F.floor((F.col("share") + 1e-6) / F.col("tokens")).cast("int"))
                    .withColumn("rest", F.greatest(F.col("share") - F.col("epochs") * F.col("tokens"), F.lit(0.0)))
                    .drop("tokens", "share"), "shares")

    def position(epoch: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), epoch), 1)

    placed = counted.join(shares, list(LEVELS))
    whole = (placed.where("epochs > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), "epochs")))
             .withColumn("position", position(F.col("epoch"))))
    # The last epoch's order is cut into slices. Sums of slices show in which one the share is reached,
    # so only the documents of that slice need to be ranked.
    last = (placed.where("rest > 1e-6").withColumn("epoch", F.col("epochs") + 1)
            .withColumn("position", position(F.col("epoch")))
            .withColumn("slice", F.shiftright("position", 51)))
    slices = last.groupBy(*LEVELS, "rest", "slice").agg(F.sum("n_tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("slice"))
    reached = (slices.withColumn("before", so_far - F.col("tokens")).where("before < rest")
               .groupBy(*LEVELS).agg(F.max("slice").alias("last_slice"), F.max("before").alias("before")))
    last = last.join(reached, list(LEVELS)).where("slice <= last_slice")
    ranked = Window.partitionBy(*LEVELS).orderBy("position", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    edge = (last.where("slice = last_slice")
            .withColumn("taken", F.col("before") + F.coalesce(F.sum("n_tokens").over(ranked), F.lit(0)))
            .where("taken < rest"))
    columns = ["doc_id", *LEVELS, "n_tokens", "epoch", "position"]
    return (whole.select(*columns).unionByName(last.where("slice < last_slice").select(*columns))
            .unionByName(edge.select(*columns)))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that half of the corpus' tokens should come from, by the target weights."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
