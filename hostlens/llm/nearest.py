"""Nearest neighbours by vantage-point trees, one per shard of the vectors.

A tree node picks a vantage point and halves the other vectors by their distance from it. A search
skips a half when the triangle inequality shows that it holds nothing nearer than what has been
found. ``factor`` scales the distance to beat: below one more is skipped and the result
approximate, at one the search is exact. Shards have about SHARD_ROWS vectors and queries come in
blocks of about BLOCK_ROWS, so a task's memory does not grow with the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.storage import read_table, stored

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
LEAF_ROWS = 128
TREE_COLUMNS = "dim int, shard int, ids binary, vectors binary, nodes binary"
# Inner node: range of rows, row of the vantage point, reach of the near half, start of the far half
# and its rows, indexes of the two halves. A leaf has no vantage point (-1).
NODE = np.dtype([("first", "<i4"), ("end", "<i4"), ("vantage", "<i4"), ("reach", "<f8"), ("gap", "<f8"),
                 ("near", "<i4"), ("far", "<i4")])


def distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision between all rows of two arrays."""
    return np.sqrt(np.square(points[None, :, :] - to[:, None, :]).sum(axis=2))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows in the tree, and its nodes. Halves are equal in size, also among equal vectors."""
    order, nodes, open_ranges = np.arange(len(vectors)), [], [(0, len(vectors), None, None)]
    while open_ranges:
        first, end, parent, side = open_ranges.pop()
        if parent is not None:
            nodes[parent][side] = len(nodes)
        if end - first <= LEAF_ROWS:
            nodes.append([first, end, -1, 0.0, 0.0, -1, -1])
            continue
        # The vantage point keeps the first place of its range; the halves follow it.
        rest = order[first + 1:end]
        away = distances(vectors[rest], vectors[order[first]][None])[0]
        by_distance = np.argsort(away, kind="stable")
        order[first + 1:end], away = rest[by_distance], away[by_distance]
        half = len(rest) // 2
        nodes.append([first, end, first, away[half - 1], away[half], -1, -1])
        open_ranges += [(first + 1, first + 1 + half, len(nodes) - 1, 5), (first + 1 + half, end, len(nodes) - 1, 6)]
    return order, np.array([tuple(n) for n in nodes], NODE)


class TreeSearch:
    """Searches one tree for many queries at once."""

    def __init__(self, ids, vectors, nodes, query_ids, queries, k, factor):
        self.ids, self.vectors, self.nodes = ids, vectors, nodes
        self.query_ids, self.queries, self.factor = query_ids, queries, factor
        self.best = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def offer(self, active: np.ndarray, first: int, end: int, away: np.ndarray) -> None:
        """Take the rows from ``first`` to ``end`` into the results of the active queries."""
        ids = np.broadcast_to(self.ids[first:end], away.shape)
        away = np.where(ids == self.query_ids[active, None], np.inf, away)
        best = np.concatenate((self.best[active], away), axis=1)
        found = np.concatenate((self.found[active], ids), axis=1)
        order = np.lexsort((found, best))[:, :self.best.shape[1]]
        self.best[active] = np.take_along_axis(best, order, 1)
        self.found[active] = np.take_along_axis(found, order, 1)

    def visit(self, node: int, active: np.ndarray) -> None:
        if not len(active):
            return
        first, end, vantage, reach, gap, near, far = self.nodes[node].item()
        if vantage < 0:
            for at in range(0, len(active), 256):
                part = active[at:at + 256]
                self.offer(part, first, end, distances(self.vectors[first:end], self.queries[part]))
            return
        away = distances(self.vectors[vantage:vantage + 1], self.queries[active])
        self.offer(active, vantage, vantage + 1, away)
        away = away[:, 0]
        inside = away * 2 < reach + gap
        # Each query first enters the half that it lies in, then the other one if that can hold a nearer vector.
        self.visit(near, active[inside])
        self.visit(far, active[~inside])
        to_beat = self.factor * self.best[active, -1]
        slack = 1e-9 * (1 + away)  # distances are rounded
        self.visit(far, active[inside & (gap - away <= to_beat + slack)])
        self.visit(near, active[~inside & (away - reach <= to_beat + slack)])


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), np.float64).reshape(rows, -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, factor: float = 1.0) -> DataFrame:
    """The ``k`` rows nearest to each query row, the row itself excepted: query_id, rank, vec_id, score.

    ``vectors`` has the columns vec_id and embedding; others are ignored, whatever their names. Score
    is the Euclidean distance; ties go to the smaller vec_id. Vectors that are null, empty, zero or
    hold null or non-finite components take no part, nor do rows without a vec_id. Only vectors of the same
    length are compared. With fewer than ``k`` candidates all are returned. An empty table gives an
    empty result. Rows with the same vec_id count as one row: of their vectors that can take part the least one
    (by its first component that differs) stands for all, and it is a query if any of them is.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("is_query"),
                                 F.col("embedding").cast("array<double>").alias("vector"))
                  .where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
                  .groupBy("vec_id").agg(F.max("is_query").alias("is_query"), F.min("vector").alias("vector"))
                  .withColumn("dim", F.size("vector")), "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-total // SHARD_ROWS)), max(1, -(-asked // BLOCK_ROWS))

    def plant(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        points = matrix(group["vector"], len(group))
        order, nodes = build_tree(points)
        return pa.table({"dim": group["dim"][:1], "shard": group["part"][:1],
                         "ids": [group["vec_id"].to_numpy()[order].tobytes()],
                         "vectors": [points[order].tobytes()], "nodes": [nodes.tobytes()]})

    def search(tree: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(tree) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        tree = tree.to_pylist()[0]
        ids = np.frombuffer(tree["ids"], np.int64)
        points = np.frombuffer(tree["vectors"], np.float64).reshape(len(ids), -1)
        asked = queries["vec_id"].to_numpy()
        result = TreeSearch(ids, points, np.frombuffer(tree["nodes"], NODE), asked,
                            matrix(queries["vector"], len(asked)), k, factor)
        result.visit(0, np.arange(len(asked)))
        real = np.isfinite(result.best)
        return pa.table({"query_id": np.repeat(asked, real.sum(axis=1)), "vec_id": result.found[real],
                         "score": result.best[real]})

    def part_of(count: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count)).cast("int")

    trees = stored(rows.withColumn("part", part_of(shards, 1)).select("dim", "part", "vec_id", "vector")
                   .groupBy("dim", "part").applyInArrow(plant, TREE_COLUMNS), "trees")
    # Every tree meets every block of queries once.
    trees = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = (rows.where("is_query").withColumn("block", part_of(blocks, 2))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
               .select("dim", "shard", "block", "vec_id", "vector"))
    keys = ["dim", "shard", "block"]
    found = trees.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other rows of every hundredth embedding, by an exact search."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
