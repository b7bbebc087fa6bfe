"""A Merkle tree over a dataset: one root digest for all rows, and a proof for every single row.

Rows are hashed to leaves, and runs of 16 leaves or nodes to the node above, up to one subroot per source
and from there to the root. The tree is stored in blocks of three levels of hashing (4,096 leaves), each a
task's work, and the roots of the blocks are the leaves of the next blocks. Inside a block the nodes lie in
van Emde Boas order: the top half of the levels first, then each subtree below it, cut in half again in the
same way. So nodes near each other in the tree are near each other in storage, whatever the size of a read.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.storage import read_table, stored

RUN = 16            # nodes hashed together
BLOCK_HEIGHT = 3    # levels of hashing in a block
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK = ("tree string, total long, block long, height int, doc_ids array<long>, changed array<binary>, nodes binary, "
         "root binary")
STEPS = "array<struct<place: int, siblings: string>>"


def nodes_in(levels: int) -> int:
    """Nodes of a full tree with that many levels of nodes."""
    return (RUN ** levels - 1) // (RUN - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places, in van Emde Boas order, of the nodes ``index`` at ``depth`` below the root."""
    if levels == 1:
        return np.zeros_like(index)
    top = (levels + 1) // 2
    if depth < top:
        return address(top, depth, index)
    width = RUN ** (depth - top)  # nodes at this depth in each lower subtree
    return (nodes_in(top) + index // width * nodes_in(levels - top)
            + address(levels - top, depth - top, index % width))


def height_of(leaves: int, most: int) -> int:
    """Levels of hashing in the blocks of a tree with that many leaves."""
    height = 0
    while height < most and RUN ** height < leaves:
        height += 1
    return height


def digests(nodes: np.ndarray, height: int, depth: int, index: np.ndarray) -> str:
    """The digests of some nodes as hexadecimal text, one after the other."""
    return nodes[address(height + 1, depth, index)].tobytes().hex()


def build_block(leaves: list[bytes], height: int) -> np.ndarray:
    """All nodes of a block over its leaves, one digest per row."""
    nodes = np.zeros((nodes_in(height + 1), 32), np.uint8)
    count = len(leaves)
    nodes[address(height + 1, height, np.arange(count))] = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, 32)
    for depth in range(height, 0, -1):
        text = digests(nodes, height, depth, np.arange(count))
        above = [sha256(text[i:i + 64 * RUN].encode()).digest() for i in range(0, len(text), 64 * RUN)]
        count = len(above)
        nodes[address(height + 1, depth - 1, np.arange(count))] = np.frombuffer(b"".join(above), np.uint8).reshape(-1, 32)
    return nodes


def block_steps(nodes: np.ndarray, height: int, count: int, above: list[dict]) -> list[list[dict]]:
    """For every leaf of a block, the steps to the root: its place in each run, and the digests beside it."""
    counts = [count]
    for _ in range(height):
        counts.append(-(-counts[-1] // RUN))
    steps = [above]
    for depth, size in enumerate(reversed(counts[:-1]), 1):
        below = []
        for start in range(0, size, RUN):
            run = digests(nodes, height, depth, np.arange(start, min(start + RUN, size)))
            below += [[{"place": i // 64, "siblings": run[:i] + run[i + 64:]}] + steps[start // RUN]
                      for i in range(0, len(run), 64)]
        steps = below
    return steps


def fold(leaf: bytes, steps: list[dict]) -> str:
    """The root that follows from a leaf and the digests beside its way up."""
    node = leaf.hex()
    for step in steps:
        at = 64 * step["place"]
        node = sha256((step["siblings"][:at] + node + step["siblings"][at:]).encode()).hexdigest()
    return node


def leaf_digest(text: Column) -> Column:
    """SHA-256 of a document's fields, each written as its length in bytes, a colon and its value, or - for null."""
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*[field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")], field(text)), 256))


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, the place of a row in its ``tree`` by ``order`` (from 0), and ``total``, the tree's rows.

    Rows are sorted in ranges and numbered within each, so no task sorts a whole tree.
    """
    ranges = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stored(ranges.withColumn("place", F.monotonically_increasing_id()), "sorted-leaves")
    ranges = ranges.withColumn("range", F.shiftright("place", 33))
    runs = ranges.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("total"))
    return (ranges.join(runs, ["tree", "range"]).withColumn("rank", F.col("place") + F.col("shift"))
            .drop("range", "place", "shift"))


def blocks_over(leaves: DataFrame, most: int) -> DataFrame:
    """One row per block of the leaves (tree, total, rank, doc_id, changed, digest)."""
    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        height = height_of(group["total"][0].as_py(), most)
        nodes = build_block(group["digest"].to_pylist(), height)
        return pa.table({"tree": group["tree"][:1], "total": group["total"][:1], "block": group["block"][:1],
                         "height": pa.array([height], pa.int32()), "doc_ids": pa.array([group["doc_id"].to_pylist()], pa.list_(pa.int64())),
                         "changed": pa.array([group["changed"].to_pylist()], pa.list_(pa.binary())),
                         "nodes": [nodes.tobytes()], "root": [nodes[0].tobytes()]})

    parts = leaves.withColumn("block", F.floor(F.col("rank") / RUN ** most))
    return stored(parts.groupBy("tree", "block").applyInArrow(build, BLOCK), "tree-blocks")


def bare(leaves: DataFrame) -> DataFrame:
    """Leaves that are roots of lower trees: tree, total, rank and digest, without documents."""
    return leaves.withColumns({"doc_id": F.lit(None).cast("long"), "changed": F.lit(None).cast("binary")})


def plant(leaves: DataFrame, most: int) -> list[DataFrame]:
    """The blocks, up to ``most`` levels high, of all trees over numbered leaves, the lowest blocks first."""
    levels = [blocks_over(leaves, most)]
    while not (taller := levels[-1].where(F.col("total") > RUN ** most)).isEmpty():
        total = F.ceil(F.col("total") / RUN ** most)
        levels.append(blocks_over(bare(taller.select("tree", total.alias("total"), F.col("block").alias("rank"),
                                                     F.col("root").alias("digest"))), most))
    return levels


def single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches as dictionaries, one at a time."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def ways_down(level: DataFrame, ways: DataFrame, most: int) -> DataFrame:
    """The way to the root of every leaf in a level, from those of its blocks (tree, block, subroot, root, steps)."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            nodes = np.frombuffer(row["nodes"], np.uint8).reshape(-1, 32)
            steps = block_steps(nodes, row["height"], row["leaves"], row["steps"])
            first = row["block"] * RUN ** most
            yield pa.RecordBatch.from_pydict({
                "tree": [row["tree"]] * len(steps), "block": np.arange(first, first + len(steps)),
                "subroot": [row["subroot"]] * len(steps), "root": [row["top"]] * len(steps),
                "steps": pa.array(steps, pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())])))})

    joined = level.join(ways.withColumnRenamed("root", "top"), ["tree", "block"])
    joined = joined.select("tree", "block", "height", "nodes", "subroot", "top", "steps", F.size("doc_ids").alias("leaves"))
    return joined.mapInArrow(follow, f"tree string, block long, subroot binary, root binary, steps {STEPS}")


PROOFS = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean")


def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per leaf of the lowest blocks: its digests, its proof's digest, and the root it folds to."""
    for row in single_rows(batches):
        height, count = row["height"], len(row["doc_ids"])
        nodes = np.frombuffer(row["nodes"], np.uint8).reshape(-1, 32)
        leaves = nodes[address(height + 1, height, np.arange(count))]
        ways = block_steps(nodes, height, count, row["steps"])
        folded = [fold(changed or leaf.tobytes(), way) for leaf, changed, way in zip(leaves, row["changed"], ways)]
        root = row["top"].hex()
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "leaf": [leaf.tobytes().hex() for leaf in leaves],
            "subroot": [row["subroot"].hex()] * count, "root": [root] * count,
            "proof_sha256": [sha256("".join(s["siblings"] for s in way).encode()).hexdigest() for way in ways],
            "folded_root": folded, "verified": [f == root for f in folded]})


def prove_documents(docs: DataFrame, altered: Column | None = None, block_height: int = BLOCK_HEIGHT) -> DataFrame:
    """Build the tree over ``docs`` and check every row against its root.

    ``altered`` says what text a row holds when it is checked (null: the same as when the tree was built),
    to show that the proof of a changed row fails. One row per document: doc_id, leaf, subroot (of its source),
    root, proof_sha256 (over the digests beside its way up), folded_root and verified. Rows ascend by doc_id within
    a source, null first; rows with the same doc_id by their digest. Null fields are told apart from
    empty ones, and null is a source of its own. Reads doc_id, source, lang, n_chars and text only. An empty
    table gives an empty result.
    """
    changed = F.lit(None).cast("binary") if altered is None else F.when(altered.isNotNull(), leaf_digest(altered))
    # Sources sort as text with null before all others, empty text included.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(F.col("text")).alias("digest"),
                         changed.alias("changed"))
    sources = plant(numbered(leaves, ["doc_id", "digest"]), block_height)
    tops = [level.where(F.col("total") <= RUN ** block_height).select("tree", "root") for level in sources]
    subroots = tops[0]
    for top in tops[1:]:
        subroots = subroots.unionByName(top)
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    subroots = stored(numbered(subroots, ["name"]), "subroots")
    trunk = plant(bare(subroots.drop("name")), block_height)

    ways = trunk[-1].select("tree", "block", F.lit(None).cast("binary").alias("subroot"), "root", F.array().cast(STEPS).alias("steps"))
    for level in reversed(trunk):
        ways = ways_down(level, ways, block_height)
    starts = (subroots.select("rank", "name", "digest").join(ways.withColumnRenamed("block", "rank"), "rank")
              .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("digest").alias("subroot"), "root", "steps"))
    starts = stored(starts, "ways-to-root")
    # The way of a source begins at the root of its highest block and meets the lower blocks from there.
    ways = starts.where("false")
    for level, top in zip(reversed(sources), reversed(tops)):
        ways = ways.unionByName(starts.join(top.select("tree"), "tree", "left_semi"))
        if level is not sources[0]:
            ways = ways_down(level, ways, block_height)
    lowest = sources[0].join(ways.withColumnRenamed("root", "top"), ["tree", "block"])
    return lowest.select("height", "doc_ids", "changed", "nodes", "subroot", "top", "steps").mapInArrow(proofs, PROOFS)


def checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs of all documents, a fifth of which have lost their capital letters since the tree was built."""
    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return prove_documents(read_table(spark, tables_dir, "documents"), F.when(lost, F.translate("text", UPPER, LOWER)))
