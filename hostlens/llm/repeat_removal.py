"""Removal of repeated passages by a distributed merge sort of suffixes.

Every WINDOW bytes of text hold an anchor: the place whose next ANCHOR bytes have the least
fingerprint. Equal windows have their anchors in the same place, so only suffixes that start at an anchor
found elsewhere too are sorted. Tasks send sorted runs in which each suffix is stored as the length that it
shares with the one before it and the rest. A loser tree merges the runs; it knows how much each head
shares with the last winner and never compares that part again. Equal suffixes with equal text before
them are copies; suffixes that only begin alike are compared window by window.

The runs hold most of the text several times over. They are made and merged in TURNS, each with its share of the anchors,
so that only one share is on the disks at a time. Equal windows have equal anchors and so meet in the same turn.

An anchor found more than FEW times could fill a task on its own. Its windows are dealt out by their own
fingerprints instead, each at most once per chunk of text, and the earliest place of each one stays.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.storage import read_table, stored
from hostlens.llm.textbytes import SpanHash, text_chunks

WINDOW = 100
ANCHOR = 32
BUCKET_BYTES = 8 << 20
RUN_COMPRESSION = 6  # the level for zstd
TURNS = 2
FEW = 4096
FILTER_BITS = 26  # of the tables that tell repeated and frequent anchors; shared places cost work, not results
PIECE_BYTES = 1 << 20  # of text whose anchors are looked up at once
SPAN_COLUMNS = "doc_id long, start long, stop long"
RUN_COLUMNS = f"bucket long, run binary, {SPAN_COLUMNS}"
# A window's two fingerprints, and where it starts.
PLACED = np.dtype([("one", "<u8"), ("two", "<u8"), ("doc_id", "<i8"), ("start", "<i8")])
SHUFFLED = np.random.default_rng(7).permutation(256).astype(np.uint8)  # other byte values for the second fingerprint


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each anchor: its text, its place, the first and the last start of its windows, its fingerprint."""
    none = (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    if len(data) < WINDOW:
        return none
    place = np.arange(len(data) - ANCHOR + 1)
    prints = SpanHash(data)(place, place + ANCHOR)
    least = (prints & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    width, reach = WINDOW - ANCHOR + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(at)]
    starts = np.flatnonzero(np.arange(len(at)) + WINDOW <= offsets[1:][owner])
    if not len(starts):
        return none
    at, owner = at[starts], owner[starts]
    new = np.concatenate(([True], (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])))
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(at)])) - 1
    return owner[first], at[first], starts[first], starts[last], prints[at[first]]


def shared(left: bytes, right: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes at least."""
    end = min(len(left), len(right))
    while known < end:
        step = min(end, known + 16)
        if left[known:step] != right[known:step]:
            while left[known] == right[known]:
                known += 1
            return known
        known = step
    return end


def front_code(rows: list[tuple]) -> bytes:
    """A sorted run of (suffix, doc_id, place, least, most), compressed: each suffix without what it shares with the one before.

    Texts and numbers are kept apart, and the numbers' bytes by their rank, as that compresses better.
    """
    same, tails, before = [], [], b""
    for suffix, *_ in rows:
        same.append(shared(before, suffix, 0))
        tails.append(suffix[same[-1]:])
        before = suffix
    numbers = np.array([row[1:] for row in rows], np.int64).reshape(-1, 4).T.copy()
    plain = pickle.dumps((bytes(same), bytes(map(len, tails)), b"".join(tails), numbers.view(np.uint8).reshape(-1, 8).T.tobytes()))
    return len(plain).to_bytes(8, "little") + pa.Codec("zstd", RUN_COMPRESSION).compress(plain, asbytes=True)


class Run:
    """The head of a front-coded run and how much it shares with the last winner of the merge."""

    def __init__(self, coded: bytes):
        plain = pa.decompress(coded[8:], int.from_bytes(coded[:8], "little"), "zstd")
        self.shares, self.sizes, self.tails, numbers = pickle.loads(plain)
        self.rows = np.frombuffer(numbers, np.uint8).reshape(8, -1).T.copy().view(np.int64).reshape(4, -1).T.tolist()
        self.at, self.read, self.head, self.same, self.rest = 0, 0, b"", 0, ()
        self.next()

    def next(self) -> None:
        if self.at == len(self.rows):
            self.head = None
            return
        self.same, self.rest, end = self.shares[self.at], self.rows[self.at], self.read + self.sizes[self.at]
        self.head = self.head[:self.same] + self.tails[self.read:end]
        self.at, self.read = self.at + 1, end


def wins(left: Run, right: Run) -> bool:
    """Whether ``left`` comes first. The loser then knows what it shares with the winner."""
    if left.head is None or right.head is None:
        return left.head is not None
    if left.same != right.same:  # the one that shares more with the last winner is the nearer one
        return left.same > right.same
    same = shared(left.head, right.head, left.same)
    first = left.head[same:same + 1] <= right.head[same:same + 1]
    (right if first else left).same = same
    return first


def merge(runs: list[Run]) -> Iterator[tuple[int, bytes, tuple]]:
    """All rows of sorted runs in order, each with the length that it shares with the one before."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    empty = Run(front_code([]))
    players, losers = runs + [empty] * (size - len(runs)), [empty] * size

    def play(node: int) -> Run:
        if node >= size:
            return players[node - size]
        left, right = play(2 * node), play(2 * node + 1)
        first = wins(left, right)
        losers[node] = right if first else left
        return left if first else right

    leaf = {id(run): size + at for at, run in enumerate(runs)}
    winner = play(1) if size > 1 else players[0]
    while winner.head is not None:
        yield winner.same, winner.head, tuple(winner.rest)
        node = leaf[id(winner)] >> 1
        winner.next()
        while node:
            if not wins(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node >>= 1


def repeats_of(group: list[tuple]) -> Iterator[tuple[int, int, int]]:
    """Repeated windows, as (doc_id, first byte, end), among different suffixes that share an anchor."""
    seen = set()
    for suffix, document, place, least, most in sorted(group, key=lambda row: row[1:3]):
        size = suffix[-1]
        text, middle = suffix[:-1][size:][::-1] + suffix[:size], len(suffix) - 1 - size
        begun = None
        for before in range(most, least - 1, -1):  # windows from left to right
            window = text[middle - before:middle - before + WINDOW]
            if window in seen:
                begun = place - before if begun is None else begun
                continue
            seen.add(window)
            if begun is not None:
                yield document, begun, place - before - 1 + WINDOW
                begun = None
        if begun is not None:
            yield document, begun, place - least + WINDOW


def placed_windows(data: np.ndarray, begin: np.ndarray, low: np.ndarray, high: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """All windows that start from ``low`` to ``high`` in texts that begin at ``begin``."""
    counts = high - low + 1
    at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
    windows = np.empty(len(at), PLACED)
    windows["one"], windows["two"] = SpanHash(data)(at, at + WINDOW), SpanHash(SHUFFLED[data])(at, at + WINDOW)
    windows["doc_id"], windows["start"] = np.repeat(documents, counts), at - np.repeat(begin, counts)
    return windows


def earliest(windows: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The earliest place of each window, and what the others cover as (doc_id, first byte, end)."""
    windows = windows[np.lexsort((windows["start"], windows["doc_id"], windows["two"], windows["one"]))]
    one, two = windows["one"], windows["two"]
    new = np.concatenate(([True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])))[:len(windows)]
    kept, group = windows[new], np.cumsum(new) - 1
    later = (windows["doc_id"] != kept["doc_id"][group]) | (windows["start"] != kept["start"][group])
    documents, starts = windows["doc_id"][later], windows["start"][later]
    order = np.lexsort((starts, documents))
    documents, starts = documents[order], starts[order]
    # Windows that start side by side make one span.
    apart = (documents[1:] != documents[:-1]) | (starts[1:] > starts[:-1] + 1)
    first = np.flatnonzero(np.concatenate(([True], apart))[:len(starts)])
    last = np.flatnonzero(np.concatenate((apart, [True]))[:len(starts)])
    return kept, list(zip(documents[first].tolist(), starts[first].tolist(), (starts[last] + WINDOW).tolist()))


def united(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans (document, first byte, end) with those of a document that overlap or touch made one."""
    found = []
    for document, start, stop in sorted(spans):
        if found and found[-1][0] == document and start <= found[-1][2]:
            found[-1] = (document, found[-1][1], max(stop, found[-1][2]))
        else:
            found.append((document, start, stop))
    return found


def coded_runs(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, found: np.ndarray,
               spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, bytes]]:
    """The sorted run of each bucket, one after the other, so that only one bucket's suffixes are held at a time.

    ``found`` has the place, the first and the last window, the text number and the bucket of each anchor. Of equal
    suffixes the earliest stays; what the others cover is added to ``spans``.
    """
    found = found[:, np.argsort(found[4], kind="stable")]
    text = data.tobytes()
    cuts = [0, *(np.flatnonzero(found[4][1:] != found[4][:-1]) + 1).tolist(), found.shape[1]]
    for first, end in zip(cuts, cuts[1:]):
        at, low, high, owner, buckets = found[:, first:end]
        run = {}
        for x, a, l, h, d in zip(*(v.tolist() for v in (at, offsets[owner], low, high, ids[owner]))):
            # No more text than the anchor's windows cover.
            right = text[x:h + WINDOW]
            suffix = right + text[l:x][::-1] + bytes([len(right)])
            row = (d, x - a, x - h, x - l)
            other = run.get(suffix)
            if other is None or row < other:
                run[suffix], row = row, other
            if row is not None and row[:2] != run[suffix][:2]:
                spans.append((row[0], row[1] - row[3], row[1] - row[2] + WINDOW))
        if run:
            yield int(buckets[0]), front_code(sorted((s, *row) for s, row in run.items()))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a WINDOW-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before it in the same one; strings are judged on
    the given texts. One row per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256, and kept_text (the remaining bytes). Reads the columns doc_id and text; others are ignored,
    whatever their names. A null text counts as empty. Rows without a doc_id are left out; repeated rows
    count as one document and each give a row. An empty table gives an empty result.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    turns = min(TURNS, buckets)

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                prints, counts = np.unique(anchors(data, offsets)[4], return_counts=True)
                yield pa.RecordBatch.from_pydict({"anchor": prints.view(np.int64), "uses": counts})

    place = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    # Stored, so that the shuffled anchors do not stay on the disks while the runs cross the network.
    bitmaps = (texts.select("text").mapInArrow(list_anchors, "anchor long, uses long").groupBy("anchor").agg(F.sum("uses").alias("uses"))
               .where("uses > 1").select(place.alias("place"), "uses").groupBy(F.expr("place div 32768").alias("part"))
               .agg(F.expr("bitmap_construct_agg(place % 32768)").alias("repeated"),
                    F.expr(f"bitmap_construct_agg(if(uses > {FEW}, place % 32768, null))").alias("frequent")))
    tables = {name: np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8) for name in ("repeated", "frequent")}
    for row in stored(bitmaps, "anchor-filters").toArrow().to_pylist():
        for name, table in tables.items():
            table[row["part"]] = np.frombuffer(row[name], np.uint8)
    known = docs.sparkSession.sparkContext.broadcast({name: table.ravel() for name, table in tables.items()})

    def span_table(spans: list[tuple[int, int, int]]) -> pa.Table:
        columns = np.array(spans, np.int64).reshape(-1, 3).T
        return pa.table(dict(zip(("doc_id", "start", "stop"), columns)))

    def output(runs: list[tuple[int, bytes]], spans: list[tuple[int, int, int]], bucket: int) -> Iterator[pa.RecordBatch]:
        """Runs for their buckets, and spans that need no merging for a bucket of their own."""
        spans = united(spans)
        found = span_table(spans)
        found = found.add_column(0, "bucket", pa.array(np.full(len(spans), bucket))).add_column(1, "run", pa.nulls(len(spans), pa.binary()))
        columns = [pa.array([run[at] for run in runs], kind) for at, kind in enumerate((pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns + [pa.nulls(len(runs), pa.int64())] * 3, found.column_names)
        yield from found.to_batches()

    def sort_runs(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1), 8 << 20):
                ids, found, windows, spans = batch.column(0).to_numpy()[first:end], [], [], []
                # Anchors are looked up in smaller pieces, as that takes many times the memory of the text.
                for part, _, piece, cuts in text_chunks(batch.column(1)[first:end], PIECE_BYTES):
                    owner, at, low, high, prints = anchors(piece, cuts)
                    now = prints % np.uint64(buckets) % np.uint64(turns) == turn
                    owner, at, low, high, prints = (x[now] for x in (owner, at, low, high, prints))
                    spot = (prints >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                    repeated, frequent = (known.value[name][spot >> 3] >> (spot & 7).astype(np.uint8) & 1 for name in ("repeated", "frequent"))
                    chosen = np.flatnonzero(frequent)
                    kept, repeats = earliest(placed_windows(piece, cuts[owner[chosen]], low[chosen], high[chosen], ids[part + owner[chosen]]))
                    windows.append(kept)
                    spans += repeats
                    chosen = np.flatnonzero(repeated & ~frequent)
                    bucket = (prints[chosen] % np.uint64(buckets)).astype(np.int64)
                    found.append(np.stack((at[chosen] + offsets[part], low[chosen] + offsets[part], high[chosen] + offsets[part],
                                           part + owner[chosen], bucket)))
                windows, repeats = earliest(np.concatenate(windows))
                spans += repeats
                # The windows are in the order of their first fingerprint, and so are their buckets.
                bucket = (windows["one"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
                dealt = [(buckets + at, windows[x:y].tobytes()) for at, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x]
                dealt += coded_runs(data, offsets, ids, np.concatenate(found, axis=1), spans)
                yield from output(dealt, spans, 2 * buckets + int(ids[0]) % buckets)

    def merge_runs(group: pa.Table) -> pa.Table:
        bucket = group["bucket"][0].as_py()
        if bucket >= 2 * buckets:
            return group.select(["doc_id", "start", "stop"])
        if bucket >= buckets:
            return span_table(earliest(np.concatenate([np.frombuffer(run, PLACED) for run in group["run"].to_pylist()]))[1])
        spans, alike = [], []
        for same, suffix, row in merge([Run(run) for run in group["run"].to_pylist()]):
            if alike and same == len(suffix) == len(alike[-1][0]):  # a copy: the earlier one stays
                row, (_, *kept) = (min(row, tuple(alike[-1][1:])), (None, *max(row, tuple(alike[-1][1:]))))
                alike[-1] = (suffix, *row)
                if tuple(kept[:2]) != row[:2]:
                    spans.append((kept[0], kept[1] - kept[3], kept[1] - kept[2] + WINDOW))
                continue
            if same < ANCHOR:
                if len(alike) > 1:
                    spans += repeats_of(alike)
                alike = []
            alike.append((suffix, *row))
        if len(alike) > 1:
            spans += repeats_of(alike)
        return span_table(united(spans))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for document, text, spans in zip(*(batch.column(c).to_pylist() for c in range(3))):
                data, kept, at, runs = text.encode(), [], 0, 0
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    if span["start"] > at or not runs:
                        kept.append(data[at:span["start"]])
                        runs += 1
                    at = max(at, span["stop"])
                kept = b"".join([*kept, data[at:]])
                rows.append((document, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))

    def repeats_in(turn: int) -> DataFrame:
        """What repeats among one turn's anchors. The runs cross the network once and are stored nowhere else; only the spans are."""
        runs = texts.mapInArrow(lambda batches: sort_runs(batches, turn), RUN_COLUMNS)
        return stored(runs.groupBy("bucket").applyInArrow(merge_runs, SPAN_COLUMNS), "repeats")

    repeats = reduce(DataFrame.unionByName, [repeats_in(turn) for turn in range(turns)])
    spans = (repeats.groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and the digest of what is left."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept_text")
