"""Exact deduplication by a tree merge of sorted digest runs.

Each partition sorts the digests of its texts into a run, cut by digest into buckets. Runs of one
bucket meet in rounds, FAN_IN at a time, until one is left; every merge keeps one entry per text,
with the smallest identifier and the number of copies. So a text with very many copies sends one
entry per run, and no task sees more than a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.storage import read_table, stored

FAN_IN = 16
BUCKET_ROWS = 250_000
RUN_COLUMNS = "bucket int, run int, digests binary, ids binary, copies binary"
# A digest and the text's length: entries are the same text only if both agree.
KEY = np.dtype([("digest", "S32"), ("length", "<i8")])


def merge_runs(keys: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One sorted run from the entries of several: per text the smallest id and the sum of copies.

    The stable sort takes the sorted runs inside its input as they are and merges them.
    """
    order = np.argsort(keys["digest"], kind="stable")
    keys, ids, copies = keys[order], ids[order], copies[order]
    same = keys["digest"][1:] == keys["digest"][:-1]
    if (keys["length"][1:] != keys["length"][:-1])[same].any():
        order = np.lexsort((keys["length"], keys["digest"]))
        keys, ids, copies = keys[order], ids[order], copies[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.minimum.reduceat(ids, first), np.add.reduceat(copies, first)


def run_rows(runs: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = list(zip(*runs))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()),
         *(pa.array([x.tobytes() for x in column], pa.binary()) for column in columns[2:])],
        ["bucket", "run", "digests", "ids", "copies"])


def keepers(digests: DataFrame, largest: bool) -> DataFrame:
    """For each text that occurs more than once: text_sha256, n_bytes, keep_id and group_size."""
    buckets = max(1, -(-digests.count() // BUCKET_ROWS))
    sign = -1 if largest else 1

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId()
        for batch in batches:
            if not len(batch):
                continue
            keys = np.zeros(len(batch), KEY)
            keys["digest"] = np.array([bytes.fromhex(x) for x in batch.column(0).to_pylist()], "S32")
            keys["length"] = batch.column(1).to_numpy()
            keys, ids, copies = merge_runs(keys, sign * batch.column(2).to_numpy(), np.ones(len(batch), np.int64))
            leading = np.frombuffer(keys["digest"].astype("S2").tobytes(), ">u2").astype(np.int64)
            cuts = np.searchsorted(leading * buckets >> 16, np.arange(buckets + 1))
            yield run_rows([(b, run, keys[x:y], ids[x:y], copies[x:y])
                            for b, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x])

    def merge_group(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        merged = merge_runs(np.concatenate([np.frombuffer(r["digests"], KEY) for r in rows]),
                            np.concatenate([np.frombuffer(r["ids"], np.int64) for r in rows]),
                            np.concatenate([np.frombuffer(r["copies"], np.int64) for r in rows]))
        return pa.Table.from_batches([run_rows([(rows[0]["bucket"], rows[0]["run"] // FAN_IN, *merged)])])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, ids, copies = (np.frombuffer(row[c], t) for c, t in (
                    ("digests", KEY), ("ids", np.int64), ("copies", np.int64)))
                many = copies > 1
                raw = keys["digest"][many].tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([raw[at:at + 64] for at in range(0, len(raw), 64)], pa.string()),
                     pa.array(keys["length"][many]), pa.array(sign * ids[many]), pa.array(copies[many])],
                    ["text_sha256", "n_bytes", "keep_id", "group_size"])

    runs = stored(digests.select("text_sha256", "n_bytes", "doc_id").mapInArrow(sort_partition, RUN_COLUMNS), "runs")
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while True:  # at least one round, as a partition can hold several runs
        runs = runs.groupBy("bucket", F.floor(F.col("run") / FAN_IN).alias("group")).applyInArrow(merge_group, RUN_COLUMNS)
        left = -(-left // FAN_IN)
        if left <= 1:
            break
    return runs.mapInArrow(repeated, "text_sha256 string, n_bytes long, keep_id long, group_size long")


def group_copies(docs: DataFrame, largest: bool = False) -> DataFrame:
    """One row per document: doc_id, keep_id (the copy that stays), group_size, kept, text_sha256.

    Texts are copies when they are the same to the byte; of these the smallest doc_id stays, or the
    largest. Reads the columns doc_id and text; others are ignored, whatever their names. A null
    text counts as empty, so null and empty texts are copies. Rows without a doc_id are left out.
    A repeated row counts as a copy, and every row with the staying id is marked kept. An empty
    table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    digests = stored(docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).cast("long").alias("n_bytes")), "digests")
    return (digests.join(keepers(digests, largest), ["text_sha256", "n_bytes"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, keeping the newest (largest id) of each group."""
    return group_copies(read_table(spark, tables_dir, "documents"), largest=True)
