"""Near-duplicate documents by a Jaccard join of their word shingles that misses no link.

Two similar sets differ in few shingles. Shingles are hashed into more segments than that, so some
segment of both sets must agree: documents meet where they hold the same segment. The number of
segments follows from a document's size band. A segment can also be matched up to one shingle, by
indexing it with each shingle left out; that covers two differences at once, and a cost estimate
decides for each band how many segments to index that way.

Documents that meet are not compared pair by pair. Each is compared exactly with the first of its
group, the one that meets most others: among edited copies that is the original or close to it. Two
documents that may be linked, but are not both linked to the first, must share some of the shingles by
which they differ from it, so they meet again in a smaller group under such a shingle, until no group
is left. Small groups are settled at once. Sketches, far smaller than the texts, first show which of
their sets cannot be similar; only the texts of the others travel. The links found this way connect
all that similar pairs connect.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.components import connected
from hostlens.llm.storage import read_table, stored
from hostlens.llm.textbytes import SpanHash, mix, runs_of, text_chunks

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SKETCH_SHIFT = np.uint64(43)  # leaves 2 million places
FEW = 256  # sets that one task compares with each other
MANY = 8  # times as many can be compared by their sketches
SKETCHES_A_TASK = 20_000
MAX_BROADCAST_BYTES = 64 << 20  # of texts that are sent to every task
BAND_GROWTH = 1.25
CHANCE_COST = 50.0  # cost, in index entries, of a segment so small that unrelated documents share it


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text number, fingerprint), sorted by both."""
    starts, ends = runs_of(~SPACE[data], offsets)
    owner = np.searchsorted(offsets, starts, "right") - 1
    words = SpanHash(LOWER[data])(starts, ends)
    counts = np.bincount(owner, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    at = np.arange(len(words)) - first[owner]
    # A text with fewer words than a shingle is one shingle, begun at its first word.
    heads = np.flatnonzero((at + size <= counts[owner]) | (at == 0))
    length = np.minimum(size, counts[owner[heads]])
    prints = length.astype(np.uint64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    for step in range(size):
        prints = mix(prints + np.where(step < length, padded[heads + step], np.uint64(0)))
    order = np.lexsort((prints, owner[heads]))
    owner, prints = owner[heads][order], prints[order]
    new = np.concatenate(([True], (owner[1:] != owner[:-1]) | (prints[1:] != prints[:-1])))[:len(owner)]
    return owner[new], prints[new]


def sets_of(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted shingle set of each text."""
    found = []
    for first, end, data, offsets in text_chunks(texts):
        owner, prints = shingle_sets(data, offsets, size)
        found += np.split(prints, np.searchsorted(owner, np.arange(1, end - first)))
    return found


def most_apart(total: int, percent: int) -> int:
    """Most shingles by which two linked sets can differ, if their sizes add up to ``total``."""
    return total * (100 - percent) // (100 + percent)


class Bands:
    """Size bands and how each indexes its sets."""

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent, lows = percent, [1]
        while lows[-1] < largest:
            lows.append(max(lows[-1] + 1, int(lows[-1] * BAND_GROWTH)))
        self.lows = np.array(lows)
        plans = [self.plan(low, high - 1) for low, high in zip(lows, lows[1:])] + [(0, 0, 0)]
        # Segments matched as they are, segments matched up to one shingle, small segments allowed.
        self.plain, self.loose, self.spare = np.array(plans).T

    def plan(self, low: int, high: int) -> tuple[int, int, int]:
        apart = most_apart(2 * high, self.percent)
        if not apart:
            return 0, 0, 0  # only equal sets are linked
        empty = apart * np.exp(-low / (apart + 1))
        spare = int(empty + 2 * np.sqrt(empty))
        need, best = apart + 1 + spare, None
        for loose in {0, need // 4, need // 2, (need + 1) // 2}:
            plain = max(0, need - 2 * loose)
            each = high / (plain + loose)
            cost = plain + loose * (1 + each) + CHANCE_COST * (plain + loose) * np.exp(-each)
            best = min(best or (cost, plain, loose), (cost, plain, loose))
        return best[1], best[2], spare

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lows, sizes, "right") - 1

    def entries(self, owner: np.ndarray, prints: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index entries of the sets as (text number, entry). A set enters its own band and those of
        larger sets that it can be linked to."""
        texts, found = [], []
        own, last = self.of(sizes), self.of(sizes * 100 // self.percent)
        for step in range(int((last - own).max(initial=0)) + 1):
            band = own + step
            segments = np.where((band <= last) & (sizes > 0), self.plain[band] + self.loose[band], 0)
            base = np.cumsum(segments) - segments
            used = segments[owner] > 0
            text, values = owner[used], mix(prints[used] + band[owner[used]].astype(np.uint64))
            if not len(text):
                continue
            place = (values % segments[text].astype(np.uint64)).astype(np.int64)
            at = base[text] + place
            sums, counts = np.zeros(int(segments.sum()), np.uint64), np.bincount(at, minlength=int(segments.sum()))
            np.add.at(sums, at, mix(values))
            of = np.repeat(np.arange(len(sizes)), segments)
            number = np.arange(len(of)) - base[of]
            loose = number >= self.plain[band[of]]
            tag = mix((band[of].astype(np.uint64) << np.uint64(32)) + number.astype(np.uint64))
            # Segments that say little are left out, unless a set has more of them than its band allows for.
            small = np.where(loose, 2 * (counts <= 1), counts == 0)
            sparse = np.bincount(of, small, len(sizes)) > self.spare[band]
            kept = (counts > 0) | sparse[of]
            texts.append(of[kept])
            found.append(mix(sums[kept] + tag[kept]))
            without = loose[at] & ((counts[at] > 1) | sparse[text])
            texts.append(text[without])
            found.append(mix(sums[at[without]] - mix(values[without]) + tag[at[without]]))
        if not texts:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return np.concatenate(texts), np.concatenate(found)


@lru_cache(maxsize=4)
def bands_for(percent: int) -> Bands:
    return Bands(percent)


def set_keys(owner: np.ndarray, prints: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set and a fingerprint of the whole set."""
    sizes, sums = np.bincount(owner, minlength=count), np.zeros(count, np.uint64)
    np.add.at(sums, owner, mix(prints))
    return sizes, mix(sums + sizes.astype(np.uint64)).view(np.int64)


def compare(left: np.ndarray, right: np.ndarray, percent: int, common: np.ndarray) -> tuple[bool, np.ndarray]:
    """Whether two sorted sets are linked, and the shingles under which ``left`` can meet others again."""
    apart = np.setxor1d(left, right, assume_unique=True)
    union = (len(left) + len(right) + len(apart)) // 2
    # A set linked to ``left`` has one of any more than ``reach`` differences in common. The rarest come first.
    reach = most_apart(len(left) + len(left) * 100 // percent, percent)
    order = np.argsort(common[(apart >> SKETCH_SHIFT).astype(np.int64)], kind="stable")
    return 100 * (union - len(apart)) >= percent * union, apart[order[:reach + 1]]


def common_shingles(sets: DataFrame, words: int) -> np.ndarray:
    """About how many sets hold each shingle, in a table of fixed size by the shingle's leading bits.

    It only orders shingles, so shared places cost time but change no result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(0)):
                prints = shingle_sets(data, offsets, words)[1]
                places, counts = np.unique((prints >> SKETCH_SHIFT).astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_pydict({"place": places, "count": counts})

    table = np.zeros(1 << (64 - int(SKETCH_SHIFT)), np.uint32)
    found = stored(sets.select("text").mapInArrow(count, "place long, count long")
                   .groupBy("place").agg(F.sum("count").alias("count")).where("count > 3"), "common-shingles").toArrow()
    table[found["place"].to_numpy()] = np.minimum(found["count"].to_numpy(), np.iinfo(np.uint32).max)
    return table


def sketch(prints: np.ndarray) -> bytes:
    """How many shingles of a set lie in each of equal ranges of fingerprints; a range holds 2 to 4 on average.

    Two sets differ by at least as many shingles as their counts do.
    """
    bits = max(4, len(prints).bit_length() - 2)
    counts = np.bincount((prints >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def link_close(keys: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a small group which may be similar by their sketches. ``sizes`` ascend."""
    lengths = np.array([len(x) for x in sketches])
    last = np.searchsorted(sizes, sizes * 100 // percent, "right")
    joined, links = np.arange(len(keys)), []
    for length in np.unique(lengths):
        low, high = np.searchsorted(lengths, length), np.searchsorted(lengths, length, "right")
        if last[high - 1] - low < 2:
            continue
        # Larger sets have finer sketches, which are summed up to the same ranges.
        table = np.stack([np.frombuffer(x, np.uint8).reshape(length, -1).sum(1, dtype=np.int32) for x in sketches[low:last[high - 1]]])
        for at in range(low, high):
            apart = np.abs(table[at + 1 - low:last[at] - low] - table[at - low]).sum(1)
            for other in (np.flatnonzero(apart <= most_apart(sizes[at] + sizes[at + 1:last[at]], percent)) + at + 1).tolist():
                if joined[other] != joined[at]:
                    joined[joined == joined[other]] = joined[at]
                    links.append((keys[at], keys[other]))
    return links


def link_table(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def link_few(group: pa.Table, words: int, percent: int) -> pa.Table:
    """Links that connect all similar sets of a small group, each compared with all after it."""
    keys = group["key"].to_pylist()
    sets = sets_of(group["text"], words)
    sizes = np.array([len(x) for x in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    held, joined, links = np.zeros(codes.max() + 1, np.int64), np.arange(len(keys)), []
    for at in range(len(keys) - 1):
        own = codes[starts[at]:starts[at] + sizes[at]]
        held[own] = 1
        shared = np.add.reduceat(held[codes[starts[at + 1]:]], starts[at + 1:] - starts[at + 1])
        held[own] = 0
        for other in (np.flatnonzero(100 * shared >= percent * (sizes[at] + sizes[at + 1:] - shared)) + at + 1).tolist():
            if joined[other] != joined[at]:
                joined[joined == joined[other]] = joined[at]
                links.append((keys[at], keys[other]))
    return link_table(links)


def first_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The text of each first in ``pairs``, as (first, others).

    Each stands for a large group, so they are few beside the pairs. While they fit MAX_BROADCAST_BYTES they go to every
    task, so that no pair has to cross the network with a text.
    """
    firsts = stored(texts.join(pairs.select(F.col("first").alias("key")).distinct(), "key")
                    .select(F.col("key").alias("first"), F.col("text").alias("others")), "first-texts")
    size = firsts.agg(F.sum(F.octet_length("others"))).first()[0] or 0
    return F.broadcast(firsts) if size <= MAX_BROADCAST_BYTES else firsts


def with_first(entries: DataFrame) -> DataFrame:
    """Each set of ``entries`` beside the first of every group that it is in: key, rank, first.

    Groups of one set have nothing to compare, and where all are linked to a common first all is said. A window finds the
    first where the group's rows are, so that the entries, many for each set, cross the network once.
    """
    place, group = F.struct("rank", "key"), Window.partitionBy("entry")
    groups = entries.select("key", "rank", F.max(place).over(group).alias("first"), F.min(place).over(group).alias("last"),
                            F.max("far").over(group).alias("far"))
    return groups.where("first > last and far and key <> first.key").select("key", "rank", F.col("first.key").alias("first")).distinct()


def link_sets(entries: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between set keys that connect all similar sets among those that meet in ``entries``.

    ``entries`` has the columns entry, key, rank and far, where a higher rank comes first in a group;
    ``sets`` has the columns key, text, size and sketch: texts take less room than their fingerprints, so tasks make
    those anew.
    """
    common = None

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, under = [], []
            firsts = batch.column(4).dictionary_encode()  # many rows share a first
            first_sets = sets_of(firsts.dictionary, words)
            for own, first in zip(sets_of(batch.column(3), words), firsts.indices.to_pylist()):
                ok, apart = compare(own, first_sets[first], percent, common.value)
                linked.append(ok)
                under.append(apart.view(np.int64))
            yield pa.RecordBatch.from_pydict({"key": batch.column(0), "rank": batch.column(1), "first": batch.column(2),
                                              "linked": linked, "under": pa.array(under, pa.list_(pa.int64()))})

    def settle(group: pa.Table) -> pa.Table:
        return link_few(group, words, percent)

    def sift(groups: pa.Table) -> pa.Table:
        groups = groups.sort_by([("first", "ascending"), ("size", "ascending")])
        first, keys, sizes = (groups[name].to_numpy() for name in ("first", "key", "size"))
        cuts = [0, *(np.flatnonzero(first[1:] != first[:-1]) + 1).tolist(), len(first)]
        sketches = groups["sketch"].to_pylist()
        return link_table([link for a, b in zip(cuts, cuts[1:]) for link in link_close(keys[a:b], sizes[a:b], sketches[a:b], percent)])

    texts, links = sets.select("key", "text"), None
    while True:
        pairs = stored(with_first(entries), "pairs")
        if pairs.isEmpty():
            return links if links is not None else pairs.selectExpr("key a", "first b")
        # A first with few others settles with them at once; the others of a large group meet again.
        sizes = stored(pairs.groupBy("first").agg(F.count("*").alias("others")), "group-sizes")
        few = sizes.where(F.col("others") <= MANY * FEW).select("first")
        members = stored(pairs.join(few, "first").select("first", "key").unionByName(few.select("first", F.col("first").alias("key"))), "members")
        part = F.pmod(F.xxhash64("first"), F.lit(members.count() // SKETCHES_A_TASK + 1))
        close = stored(members.join(sets.select("key", "size", "sketch"), "key").groupBy(part.alias("part"))
                       .applyInArrow(sift, "a long, b long"), "close-sets")
        # Sets that may be similar, directly or through others, form a family; a small one needs one task and each text once.
        families = stored(connected(close), "families")
        family_sizes = families.groupBy("component").agg(F.count("*").alias("size"))
        small = families.join(family_sizes.where(F.col("size") <= FEW), "component").select("component", F.col("node").alias("key"))
        settled = stored(small.join(texts, "key").groupBy("component").applyInArrow(settle, "a long, b long"), "links")
        links = settled if links is None else links.unionByName(settled)
        # The sets of a large family are compared in the groups where they met.
        large = stored(families.join(family_sizes.where(F.col("size") > FEW), "component").select(F.col("node").alias("key")), "large-families")
        if not large.isEmpty():
            settled = members.join(large, "key").join(texts, "key").groupBy("first").applyInArrow(settle, "a long, b long")
            links = links.unionByName(stored(settled, "links"))
        pairs = pairs.join(sizes.where(F.col("others") > MANY * FEW).select("first"), "first")
        if pairs.isEmpty():
            return links
        common = common or sets.sparkSession.sparkContext.broadcast(common_shingles(texts, words))
        both = pairs.join(texts, "key").join(first_texts(pairs, texts), "first").select("key", "rank", "first", "text", "others")
        compared = stored(both.mapInArrow(check, "key long, rank long, first long, linked boolean, under array<long>"), "compared")
        found = compared.where("linked").selectExpr("key a", "first b")
        links = links.unionByName(found)
        entries = compared.select(F.explode("under").alias("under"), "first", "key", "rank", (~F.col("linked")).alias("far")).select(
            F.xxhash64("first", "under").alias("entry"), "key", "rank", "far")


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id it is connected to).

    Words are what white space separates, with A-Z in lower case; a document's set holds its distinct
    shingles of ``words`` words. Documents are linked when their sets' Jaccard similarity is at least
    ``percent`` / 100. A shorter text is one shingle; a null text or one without words has an empty
    set and is linked to nothing. Reads the columns doc_id and text; others are ignored, whatever their
    names. Rows without a doc_id are left out, repeated rows each give a row, and an empty table gives an
    empty result.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                sizes, keys = set_keys(*shingle_sets(data, offsets, words), end - first)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[first:end], "n_shingles": sizes.astype(np.int64), "key": keys})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = bands_for(percent), np.zeros(0, np.int64)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                owner, prints = shingle_sets(data, offsets, words)
                sizes, keys = set_keys(owner, prints, end - first)
                # Equal sets enter the index once per task.
                new = np.zeros(end - first, bool)
                new[np.unique(keys, return_index=True)[1]] = True
                new &= ~np.isin(keys, seen)
                seen = np.concatenate((seen, keys[new]))
                text, entries = bands.entries(owner[new[owner]], prints[new[owner]], np.where(new, sizes, 0))
                yield pa.RecordBatch.from_pydict({"entry": entries.view(np.int64), "key": keys[text]})

    def own_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows that repeat a doc_id may hold another text than the one the key stands for.
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                rows = batch.slice(first, end - first)
                owner, prints = shingle_sets(data, offsets, words)
                sizes, keys = set_keys(owner, prints, end - first)
                sketches = [sketch(x) for x in np.split(prints, np.cumsum(sizes)[:-1])]
                found = pa.RecordBatch.from_arrays([*rows.columns, pa.array(sizes.astype(np.int64)), pa.array(sketches, pa.binary())],
                                                   ["key", "text", "size", "sketch"])
                yield found.filter(pa.array(keys == rows.column(0).to_numpy()))

    measured = stored(texts.mapInArrow(measure, "doc_id long, n_shingles long, key long"), "shingle-counts")
    # Counted and joined in the same partitions, so the index crosses the network once.
    entries = texts.select("doc_id", "text").mapInArrow(index, "entry long, key long").repartition("entry")
    meeting = entries.groupBy("entry").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count("*").alias("met")).where("first < last")
    entries = stored(entries.join(meeting.select("entry", "met"), "entry"), "meeting")
    ranks = entries.groupBy("key").agg(F.sum("met").alias("rank"))
    entries = stored(entries.join(ranks, "key").select("entry", "key", "rank", F.lit(True).alias("far")), "ranked")
    # One text for each set that meets another.
    chosen = (measured.join(entries.select("key").distinct(), "key", "left_semi")
              .groupBy("key").agg(F.min("doc_id").alias("doc_id")))
    sets = stored(texts.join(chosen, "doc_id").distinct().select("key", "text")
                  .mapInArrow(own_text, "key long, text string, size long, sketch binary"), "sets")
    groups = connected(link_sets(entries, sets, words, percent))
    named = (measured.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("smallest"))
             .join(groups.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = stored(named.join(smallest, "component").select("key", "component_id"), "components")
    return (measured.join(named, "key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by at least 90 %."""
    return group_similar(read_table(spark, tables_dir, "documents"), words=3, percent=90)
