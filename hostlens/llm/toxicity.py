"""Toxic spans and document scores by a linear-chain conditional random field.

Documents carry one label each. Words found far more often in toxic documents than in others
label the tokens: such a word in a toxic document is a toxic token, every other token is clean.
A two-state chain is fitted to the labelled tokens. Forward and backward messages give each token's
probability of being toxic; their sum over a document, calibrated, is its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.fitting import draw, fit_in_task, held_out, line, sigmoid
from hostlens.llm.storage import read_table
from hostlens.llm.textbytes import SpanHash, mix, runs_of, text_chunks

SAMPLE_DOCUMENTS = 8_000
FIT_TOKENS = 1 << 18
LEAST_SHARE = 0.01  # of toxic documents that hold a word, for it to mark tokens; rarer words are too uncertain
BLOCK = 128
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, fingerprint and text number of each word (letters and digits; case is ignored)."""
    starts, ends = runs_of(LETTERS[data], offsets)
    return starts, ends, SpanHash(LOWER[data])(starts, ends), np.searchsorted(offsets, starts, "right") - 1


def messages(odds: np.ndarray, opens: np.ndarray, moves: np.ndarray, first: np.ndarray):
    """The clean state's share of the forward and backward messages of many chains laid end to end.

    ``odds`` are the tokens' odds of the toxic state, ``opens`` marks the first token of a chain,
    ``moves`` holds the weights between states and ``first`` those of a chain's first state. The
    sequence is cut into blocks that advance together; block products link their ends.
    """
    blocks = -(-len(odds) // BLOCK)
    pad = blocks * BLOCK - len(odds)
    odds = np.concatenate((odds, np.ones(pad))).reshape(blocks, BLOCK).T
    opens = np.concatenate((opens, np.ones(pad, bool))).reshape(blocks, BLOCK).T
    # Weight of each step from clean or toxic (c, t) to clean or toxic.
    cc, tc = np.where(opens, first[0], moves[0, 0]), np.where(opens, first[0], moves[1, 0])
    ct, tt = np.where(opens, first[1], moves[0, 1]) * odds, np.where(opens, first[1], moves[1, 1]) * odds
    one, none = np.ones(blocks), np.zeros(blocks)
    a, b, c, d = one, none, none, one
    for at in range(BLOCK):
        a, b, c, d = (a * cc[at] + b * tc[at], a * ct[at] + b * tt[at], c * cc[at] + d * tc[at], c * ct[at] + d * tt[at])
        total = a + b + c + d
        a, b, c, d = a / total, b / total, c / total, d / total
    links = list(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist()))
    left, x = [], 1.0
    for a, b, c, d in links:
        left.append(x)
        clean, toxic = x * a + (1 - x) * c, x * b + (1 - x) * d
        x = clean / (clean + toxic)
    right, x = [], 0.5
    for a, b, c, d in reversed(links):
        right.append(x)
        clean, toxic = a * x + b * (1 - x), c * x + d * (1 - x)
        x = clean / (clean + toxic)
    forward, backward = np.empty((BLOCK, blocks)), np.empty((BLOCK, blocks))
    x = np.array(left)
    for at in range(BLOCK):
        clean, toxic = x * cc[at] + (1 - x) * tc[at], x * ct[at] + (1 - x) * tt[at]
        forward[at] = x = clean / (clean + toxic)
    x = np.array(right[::-1])
    for at in reversed(range(BLOCK)):
        backward[at] = x
        clean, toxic = cc[at] * x + ct[at] * (1 - x), tc[at] * x + tt[at] * (1 - x)
        x = clean / (clean + toxic)
    return tuple(m.T.ravel()[:blocks * BLOCK - pad] for m in (forward, backward))


class Chain:
    """A fitted chain. ``words`` are fingerprints, sorted; feature 0 stands for all other words."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.weights = np.concatenate(([-3.0], np.full(len(words), 3.0)))
        self.moves, self.first = np.zeros((2, 2)), np.zeros(2)  # logarithms
        self.scale = np.array([-4.0, 4.0])

    def features(self, fingerprints: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(fingerprints), np.int64)
        at = np.minimum(np.searchsorted(self.words, fingerprints), len(self.words) - 1)
        return np.where(self.words[at] == fingerprints, at + 1, 0)

    def probabilities(self, features: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's probability of being toxic, and the messages behind it."""
        forward, backward = messages(np.exp(self.weights[features]), opens, np.exp(self.moves), np.exp(self.first))
        toxic = (1 - forward) * (1 - backward)
        return toxic / (toxic + forward * backward), forward, backward

    def fit(self, features: np.ndarray, opens: np.ndarray, labels: np.ndarray, steps: int = 25) -> None:
        """Raise the likelihood of the labels: observed minus expected counts give the direction."""
        later = np.flatnonzero(~opens)
        seen = np.bincount(labels[later - 1] * 2 + labels[later], minlength=4).reshape(2, 2)
        seen_first = np.bincount(labels[opens], minlength=2)
        seen_words = np.bincount(features, labels, len(self.weights))
        heads = np.flatnonzero(opens)
        cuts = [0, *heads[np.flatnonzero(np.diff(heads // FIT_TOKENS)) + 1].tolist(), len(opens)]
        for _ in range(steps):
            pair, firsts, expected = np.zeros((2, 2)), np.zeros(2), np.zeros(len(self.weights))
            for start, end in zip(cuts, cuts[1:]):  # whole documents, so memory stays small
                part, head = features[start:end], opens[start:end]
                toxic, forward, backward = self.probabilities(part, head)
                expected += np.bincount(part, toxic, len(self.weights))
                firsts += (1 - toxic[head]).sum(), toxic[head].sum()
                after = np.flatnonzero(~head)
                moves, before, odds = np.exp(self.moves), forward[after - 1], np.exp(self.weights[part[after]])
                ways = [before * moves[0, 0] * backward[after], before * moves[0, 1] * odds * (1 - backward[after]),
                        (1 - before) * moves[1, 0] * backward[after], (1 - before) * moves[1, 1] * odds * (1 - backward[after])]
                total = sum(ways)
                pair += np.array([(way / total).sum() for way in ways]).reshape(2, 2)
            self.weights += np.clip((seen_words - expected) / (expected + 1), -1, 1) - 1e-3 * self.weights
            self.moves += np.clip((seen - pair) / (pair.sum(axis=1, keepdims=True) + 1), -1, 1) - 1e-3 * self.moves
            self.first += np.clip((seen_first - firsts) / (firsts.sum() + 1), -1, 1) - 1e-3 * self.first

    def tag(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, list[list[dict]]]]:
        """For each run of texts: sums of token probabilities, and the toxic spans in bytes."""
        for _, _, data, offsets in text_chunks(texts):
            starts, ends, fingerprints, owner = tokens_of(data, offsets)
            spans: list[list[dict]] = [[] for _ in offsets[1:]]
            sums = np.zeros(len(spans))
            if len(starts) and len(self.words):  # without marked words no token is toxic
                opens = np.concatenate(([True], owner[1:] != owner[:-1]))
                toxic = self.probabilities(self.features(fingerprints), opens)[0]
                sums = np.bincount(owner, toxic, len(spans))
                inside = toxic >= 0.5
                begins = inside & (opens | ~np.concatenate(([False], inside[:-1])))
                stops = inside & np.concatenate((opens[1:] | ~inside[1:], [True]))
                for text, start, end in zip(owner[begins].tolist(), starts[begins].tolist(), ends[stops].tolist()):
                    spans[text].append({"start": start - int(offsets[text]), "end": end - int(offsets[text])})
            yield sums, spans

    def score(self, sums: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale[0] + self.scale[1] * np.log1p(sums))


def unique_pairs(words: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((context, words))
    words, context = words[order], context[order]
    new = np.concatenate(([True], (words[1:] != words[:-1]) | (context[1:] != context[:-1])))
    return words[new], context[new]


def learn_chain(sample: pa.Table) -> Chain:
    """Fit a chain to documents with the columns text and toxic."""
    labels = sample["toxic"].to_numpy().astype(bool)
    seen, pieces = [], []
    for first, _, data, offsets in text_chunks(sample["text"]):
        _, _, fingerprints, owner = tokens_of(data, offsets)
        if len(owner):
            pieces.append((fingerprints, owner + first))
            around = np.concatenate((fingerprints[:1], fingerprints, fingerprints[-1:]))
            # The lowest bit tells toxic uses from others.
            toxic = labels[owner + first].astype(np.uint64)
            context = mix(around[:-2] + mix(around[2:])) << np.uint64(1) | toxic
            document = (owner + first).astype(np.uint64) << np.uint64(1) | toxic
            seen.append((*unique_pairs(fingerprints, context), *unique_pairs(fingerprints, document)))
    if not pieces:
        return Chain(np.zeros(0, np.uint64))
    seen = [np.concatenate(x) for x in zip(*seen)]
    words = np.unique(seen[2])
    # How often each word is used in clean and toxic documents: copies share their contexts, and one
    # document may repeat its own words, so the lower of both counts holds.
    having = np.minimum(*(np.column_stack([
        np.bincount(np.searchsorted(words, used[where & np.uint64(1) == side]), minlength=len(words)) for side in (0, 1)])
        for used, where in (unique_pairs(*seen[:2]), seen[2:])))
    totals = having.sum(axis=0) + 1.0
    # Words used in toxic documents far more often than chance allows (a likelihood-ratio test).
    expected = having.sum(axis=1)[:, None] * totals / totals.sum()
    ratio = 2 * (having * np.log(np.maximum(having, 1e-9) / expected)).sum(axis=1)
    rate = (having + 0.5) / totals
    common = having[:, 1] >= LEAST_SHARE * labels.sum()
    chain = Chain(words[common & (ratio > 30) & (rate[:, 1] > 5 * rate[:, 0])])
    fingerprints, owner = (np.concatenate(x) for x in zip(*pieces))
    features, toxic = chain.features(fingerprints), labels[owner]
    chain.fit(features, np.concatenate(([True], owner[1:] != owner[:-1])), ((features > 0) & toxic).astype(np.int64))
    return chain


def learn(sample: pa.Table) -> Chain:
    """Fit a chain to four fifths of the labelled documents and calibrate its scores on the others."""
    rest = np.arange(len(sample)) % 5 == 0
    chain, others = learn_chain(sample.filter(pa.array(~rest))), sample.filter(pa.array(rest))
    sums = np.concatenate([s for s, _ in chain.tag(others["text"])])
    chain.scale = line(np.log1p(sums), others["toxic"].to_numpy().astype(float))
    return chain


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, seed: int = 5) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (score of 0.5 or more), spans.

    Spans are the toxic passages as byte offsets in the UTF-8 text. The model is fitted on at most
    ``sample_documents`` labelled documents, none of them held out, and sees only their texts. Reads doc_id and
    text of ``docs``, doc_id and toxic of ``labels``; other columns are ignored, whatever their names. A
    null text counts as empty and has no spans. Null labels are not learned from; without any label
    every document gets the same low score. Repeated rows each give a row, and an empty table an
    empty result. A null doc_id is not held out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = labels.where("toxic is not null and doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where(~held_out(F.col("doc_id")))
    sample = draw(known, sample_documents, seed).join(texts, "doc_id").select("doc_id", "text", "toxic").limit(sample_documents)
    chain = docs.sparkSession.sparkContext.broadcast(fit_in_task(sample, learn) or Chain(np.zeros(0, np.uint64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            first = 0
            for sums, spans in chain.value.tag(batch.column(2)):
                scores = chain.value.score(sums)
                part = batch.slice(first, len(sums))
                first += len(sums)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(spans, span)],
                    ["doc_id", "held_out", "score", "predicted", "spans"])

    return texts.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "text").mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int, spans array<struct<start: long, end: long>>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and toxic passages of every document."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
