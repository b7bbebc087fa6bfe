"""Scoring text by context-tree weighting: how probable each document is, given the rest of the corpus.

Words are spelled byte by byte, with one space after each, and each byte bit by bit. For every bit a
Krichevsky-Trofimov estimate is kept per context, where contexts are the 0 to CONTEXT_BYTES bytes before it. Weighting
mixes the estimates of all depths: a context counts for as much as it told better than its longer contexts did.

Documents are read once, in blocks of bounded size, into numbered words. Past its first bytes a word costs the same
wherever it stands, and the first bytes depend only on how the word before ends, so each distinct word and each
distinct join of two words is worked out once a block. The counts of words and contexts are Spark tables
that grow with the corpus; a block gets back only what its own words need.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.storage import read_table, stored
from hostlens.llm.textbytes import text_chunks

CONTEXT_BYTES = 4        # with the byte that follows, they fit into a long
BLOCK_BYTES = 10 << 20
END = "\n"               # the word that ends a document; no other word holds white space
BLOCKS = ("block long, row int, doc_id long, held_out boolean, n_bytes long, words binary, "
          "number int, word string, spelling long, count long")
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double, bits_per_byte double")


class Spelling:
    """The spelled words of a block of text: its distinct ``words`` (the last one is the end) and ``tokens``, their
    numbers in the order of the text.

    A spelling is a byte with the CONTEXT_BYTES bytes before it in one number, the latest byte lowest.
    """

    def __init__(self, words: pa.Array, tokens: np.ndarray):
        words = words.cast(pa.large_string())
        ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        text = np.frombuffer(words.buffers()[2], np.uint8)[ends[0]:ends[-1]]
        sizes = np.diff(ends) + 1  # with the space after the word
        starts = np.cumsum(sizes) - sizes
        letters = np.full(sizes.sum(), 32, np.int64)
        word_of = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(letters)) - starts[word_of]
        letters[place < sizes[word_of] - 1] = text

        inner = np.flatnonzero(place >= CONTEXT_BYTES)
        self.in_words, self.word_of = letters[inner], word_of[inner]
        for back in range(1, CONTEXT_BYTES + 1):
            self.in_words |= letters[inner - back] << (8 * back)

        head, tail = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for k in range(CONTEXT_BYTES):
            reached = k < sizes
            head |= np.where(reached, letters[starts + np.minimum(k, sizes - 1)], 0) << (8 * k)
            tail |= np.where(reached, letters[starts + np.maximum(sizes - 1 - k, 0)], 32) << (8 * k)
        heads, head_of = np.unique(head, return_inverse=True)
        tails, tail_of = np.unique(tail, return_inverse=True)
        before = np.concatenate(([len(words) - 1], tokens[:-1]))
        joins, self.join_of_token = np.unique(tail_of[before] * len(heads) + head_of[tokens], return_inverse=True)
        context, rest, open_joins = tails[joins // len(heads)], heads[joins % len(heads)], np.arange(len(joins), dtype=np.int32)
        at_joins, join_of = [], []
        for _ in range(CONTEXT_BYTES):
            context = (context << 8 | rest & 255) & ((1 << 8 * (CONTEXT_BYTES + 1)) - 1)
            at_joins.append(context)
            join_of.append(open_joins)
            more = (rest & 255) != 32
            context, rest, open_joins = context[more], rest[more] >> 8, open_joins[more]
        self.at_joins, self.join_of = np.concatenate(at_joins), np.concatenate(join_of)


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers as bytes, all lowest bytes first, so that the mostly empty higher ones compress well."""
    return numbers.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()


def read_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Turn documents into rows of numbered words, and add each block's distinct words and spellings with their
    counts in the documents to learn from."""
    def rows(**columns) -> pa.RecordBatch:
        count = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type) for f in schema], schema=schema)

    schema = pa.schema([("block", pa.int64()), ("row", pa.int32()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_bytes", pa.int64()),
                        ("words", pa.binary()), ("number", pa.int32()), ("word", pa.string()), ("spelling", pa.int64()), ("count", pa.int64())])
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text"), block_bytes):
            part, docs = batch.slice(first, end - first), end - first
            texts = pa.LargeStringArray.from_buffers(docs, pa.py_buffer(offsets), pa.py_buffer(data))
            split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
            words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
            filled = pc.greater(pc.binary_length(words), 0)
            words, owner = words.filter(filled).dictionary_encode(), owner[filled.to_numpy(zero_copy_only=False)]
            distinct = pa.concat_arrays([words.dictionary.cast(pa.string()), pa.array([END])])
            ends = np.cumsum(np.bincount(owner, minlength=docs))
            tokens = np.insert(words.indices.to_numpy().astype(np.int32), ends, len(distinct) - 1)
            ends = ends + np.arange(1, docs + 1)
            packed = [pack(tokens[start:stop]) for start, stop in zip(np.append(0, ends), ends)]
            held_out = part.column("held_out")
            yield rows(block=np.full(docs, block), row=np.arange(docs), doc_id=part.column("doc_id"), held_out=held_out, n_bytes=np.diff(offsets), words=packed)

            del texts, split, words, owner, filled, packed  # the next steps need the memory
            learn = np.repeat(~held_out.to_numpy(zero_copy_only=False), np.diff(ends, prepend=0))
            counts = np.bincount(tokens, learn, len(distinct))
            yield rows(block=np.full(len(counts), block), number=np.arange(len(counts)), word=distinct, count=counts.astype(np.int64))

            spelled = Spelling(distinct, tokens)
            joined = np.bincount(spelled.join_of_token, learn).astype(np.int32)
            counts = np.concatenate((counts.astype(np.int32)[spelled.word_of], joined[spelled.join_of]))
            found = np.concatenate((spelled.in_words, spelled.at_joins))
            del spelled, joined
            order = np.argsort(found)
            found, counts = found[order], counts[order]
            del order
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            yield rows(block=np.full(len(first), block), spelling=found[first], count=np.add.reduceat(counts, first, dtype=np.int64))
            block += 1


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x >= 0.5, by Stirling's series from x + 6 on."""
    x = x.cast("double")
    product, y = x, x + 6
    for i in range(1, 6):
        product = product * (x + i)
    series = 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - F.log(product)


def bits(spelled: DataFrame, *keep: str) -> DataFrame:
    """Eight rows per spelling: its context, the node (the bits of the byte so far, after a one) and the bit that follows."""
    byte = "spelling & 255"
    nodes = f"transform(sequence(0, 7), k -> struct(shiftleft(1L, k) | shiftright({byte}, 8 - k) node, shiftright({byte}, 7 - k) & 1 bit))"
    return spelled.selectExpr(*keep, "shiftright(spelling, 8) context", f"inline({nodes})")


def weighed(level: DataFrame) -> DataFrame:
    """Add to nodes (zeros, ones, and ``longer``: log probability by their longer contexts) the mixed log probability
    and the share of a node's own estimate in it."""
    estimate = (log_gamma(F.col("zeros") + 0.5) + log_gamma(F.col("ones") + 0.5)
                - log_gamma(F.col("zeros") + F.col("ones") + 1) - math.log(math.pi))
    level = level.withColumn("estimate", estimate)
    if "longer" not in level.columns:
        return level.withColumns({"mixed": F.col("estimate"), "own": F.lit(1.0)})
    lead = F.col("longer") - F.col("estimate")
    mixed = F.greatest("estimate", "longer") + F.log1p(F.exp(-F.abs(lead))) - math.log(2)
    return level.withColumns({"mixed": mixed, "own": 1 / (1 + F.exp(F.least(lead, F.lit(700.0))))})


def weigh_contexts(spelled: DataFrame) -> DataFrame:
    """Probability that the next bit is a one at every node (context, node) of the longest contexts.

    ``spelled`` holds each spelling with its count. A context that was never seen leaves the answer to the next shorter one.
    """
    level = bits(spelled, "count").groupBy("context", "node").agg(
        F.sum(F.expr("if(bit = 0, count, 0L)")).alias("zeros"), F.sum(F.expr("if(bit = 1, count, 0L)")).alias("ones"))
    levels = [stored(level, "contexts")]
    for depth in range(CONTEXT_BYTES - 1, -1, -1):
        shorter = F.col("context").bitwiseAND((1 << 8 * depth) - 1)
        level = weighed(levels[-1]).groupBy(shorter.alias("context"), "node").agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("mixed").alias("longer"))
        levels.append(stored(level, "contexts"))

    found = None
    for depth, level in enumerate(reversed(levels)):
        level = weighed(level).select("context", "node", "zeros", "ones", "own")
        if found is None:
            level = level.withColumns({"sum": F.lit(0.0), "open": F.lit(1.0), "last": F.lit(0.5)})
        else:
            found = found.withColumnsRenamed({"context": "shorter", "node": "same_node"})
            shorter = F.col("context").bitwiseAND((1 << 8 * (depth - 1)) - 1)
            level = level.join(found, (shorter == F.col("shorter")) & (F.col("node") == F.col("same_node")))
        n = F.col("zeros") + F.col("ones")
        one = (F.col("ones") + 0.5) / (n + 1)
        found = level.select("context", "node",
                             F.when(n > 0, F.col("sum") + F.col("open") * F.col("own") * one).otherwise(F.col("sum")).alias("sum"),
                             F.when(n > 0, F.col("open") * (1 - F.col("own"))).otherwise(F.col("open")).alias("open"),
                             F.when(n > 0, one).otherwise(F.col("last")).alias("last"))
    return found.select("context", "node", (F.col("sum") + F.col("open") * F.col("last")).alias("one"))


def spelling_scores(spelled: DataFrame) -> DataFrame:
    """log10 probability of each spelling's last byte after the bytes before it: spelling, value."""
    # A context has at most 255 nodes.
    contexts = weigh_contexts(spelled).groupBy("context").agg(F.map_from_entries(F.collect_list(F.struct("node", "one"))).alias("nodes"))
    byte = "cast(spelling & 255 as int)"
    value = f"""aggregate(sequence(0, 7), 0D, (sum, k) -> sum + log10(abs(
        (1 - (shiftright({byte}, 7 - k) & 1)) - nodes[cast(shiftleft(1, k) | shiftright({byte}, 8 - k) as bigint)])))"""
    spelled = spelled.selectExpr("spelling", "shiftright(spelling, 8) context")
    return spelled.join(contexts, "context").selectExpr("spelling", f"{value} value")


def score_corpus(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text of ``docs`` by a model of the texts for which ``held_out`` is not true.

    A text counts as its words (runs without ASCII white space, A-Z lower-cased) and an end. One row per document:
    doc_id, held_out, n_tokens (with the end), n_known (tokens that occur in the texts learned from), train_tokens (all
    tokens learned from), base_score (log10 probability by word counts with one added to each), score (log10
    probability by the context tree) and bits_per_byte (the code length that this gives, over the bytes of the text; null
    without text). Null and empty texts hold only the end. Repeated rows count and are scored one by one, rows
    without a doc_id are learned from. With nothing to learn from, every bit is even. Other columns are ignored.
    An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = stored(texts.mapInArrow(lambda batches: read_blocks(batches, block_bytes), BLOCKS), "word-blocks", "zstd")
    words = blocks.where("word is not null").select("block", "number", "word", "count")
    vocabulary = stored(words.groupBy("word").agg(F.sum("count").alias("known")), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count_if(F.col("known") > 0)).first()

    spelled = blocks.where("spelling is not null").select("block", "spelling", "count")
    spellings = stored(spelled.groupBy("spelling").agg(F.sum("count").alias("count")), "spellings")
    # Stored, so that what was shuffled to find the scores is gone before the blocks get theirs.
    scores = stored(spelling_scores(spellings), "spelling-scores")
    # What a block asked for: the count of each word by its number, and the score of each spelling. Both are stored, as the
    # rows of a word or spelling lie together here and take little room; what was shuffled to find them is gone before they
    # go to their blocks.
    known = stored(words.join(vocabulary, "word").selectExpr("block", "cast(number as bigint) key", "cast(known as double) value", "word"),
                   "word-counts", "zstd")
    asked = stored(spelled.join(scores, "spelling").selectExpr("block", "spelling key", "value", "cast(null as string) word"), "spelling-scores", "zstd")
    facts = known.unionByName(asked)

    def score(docs: pa.Table, facts: pa.Table) -> pa.Table:
        docs = docs.sort_by("row")
        known = facts.filter(pc.is_valid(facts["word"])).sort_by("key")
        letters = facts.filter(pc.is_null(facts["word"])).sort_by("key")
        tokens = np.concatenate([unpack(packed) for packed in docs["words"].to_pylist()])
        sizes = np.asarray(pc.binary_length(docs["words"])).astype(np.int64) // 4
        spelled = Spelling(known["word"].combine_chunks(), tokens)
        keys, values = np.asarray(letters["key"]), np.asarray(letters["value"])
        in_words = np.bincount(spelled.word_of, values[np.searchsorted(keys, spelled.in_words)], len(known))
        at_joins = np.bincount(spelled.join_of, values[np.searchsorted(keys, spelled.at_joins)])
        known = np.asarray(known["value"])
        by_count = np.log10(known + 1) - math.log10(total + distinct + 1)

        def summed(of_token: np.ndarray) -> np.ndarray:
            return np.add.reduceat(of_token, np.cumsum(sizes) - sizes)

        found, n_bytes = summed(in_words[tokens] + at_joins[spelled.join_of_token]), np.asarray(docs["n_bytes"])
        return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": sizes,
                         "n_known": summed((known > 0)[tokens].astype(np.int64)), "train_tokens": np.full(len(sizes), total),
                         "base_score": summed(by_count[tokens]), "score": found,
                         "bits_per_byte": pa.array(-found / math.log10(2) / np.maximum(n_bytes, 1), mask=n_bytes == 0)})

    documents = blocks.where("words is not null").select(F.col("block").alias("of_block"), "row", "doc_id", "held_out", "n_bytes", "words")
    return documents.groupBy("of_block").cogroup(facts.groupBy("block")).applyInArrow(score, SCORES)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_corpus(read_table(spark, tables_dir, "documents"), held_out)
