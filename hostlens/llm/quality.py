"""Document quality by co-training two classifiers that look at different things.

One reads the text: which words it holds, how they are written and how often they repeat. The
other sees only what describes the page: language, source, length and layout. Over a few rounds
each labels the unlabelled documents it is surest of for the other to learn from. Both are then
calibrated on labelled documents that neither has learned from, and together score every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.fitting import Rows, draw, fit_in_task, held_out, line, logistic, sigmoid
from hostlens.llm.storage import read_table
from hostlens.llm.textbytes import SpanHash, runs_of, text_chunks

SAMPLE_DOCUMENTS = 4_000  # of labelled and of unlabelled documents each
ROUNDS = 4
BINS = 16
WORD_FEATURES = 1 << 14
STYLE_FEATURES = 1 << 11
NAME_FEATURES = 64
MEASURES = {"text": 3, "page": 6}  # dense measures of each view, cut into BINS
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
UPPER, LETTER = np.zeros(256, bool), np.zeros(256, bool)
UPPER[65:91] = True
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True


class Features:
    """Features of a run of documents, for both views."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: list, sources: list):
        count = len(offsets) - 1
        starts, ends = runs_of(~SPACE[data], offsets)
        owner = np.searchsorted(offsets, starts, "right") - 1
        words = SpanHash(data)(starts, ends)
        self.n_words = np.bincount(owner, minlength=count)
        # How a word is written: its last byte and whether its first two letters are capitals.
        second = np.minimum(starts + 1, np.maximum(ends - 1, 0))
        style = data[ends - 1].astype(np.int64) * 4 + UPPER[data[starts]] * 2 + UPPER[data[second]]
        self.owner, self.words = owner, (words >> np.uint64(50)).astype(np.int64)
        self.style = style % STYLE_FEATURES
        order = np.lexsort((words, owner))
        o, w = owner[order], words[order]
        new = np.concatenate(([True], (o[1:] != o[:-1]) | (w[1:] != w[:-1])))[:len(o)]
        distinct = np.bincount(o[new], minlength=count)
        follows = np.concatenate(([False], (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])))[:len(owner)]
        size = np.diff(offsets)

        def share(member: np.ndarray) -> np.ndarray:
            sums = np.concatenate(([0], np.cumsum(member[data])))
            return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1)

        each = np.maximum(self.n_words, 1)
        lines = np.zeros(256, bool)
        lines[10] = True
        self.text = np.column_stack((distinct / each ** 0.9, np.bincount(owner, follows, count) / each,
                                     np.bincount(owner, ends - starts, count) / each))
        self.page = np.column_stack((np.log1p(size), share(lines), share(UPPER), share(LETTER), share(DIGIT), share(SPACE)))
        self.names = np.array([[zlib.crc32(f"{kind}:{value}".encode()) % NAME_FEATURES for kind, value in zip("ls", pair)]
                               for pair in zip(langs, sources)], np.int64).reshape(count, 2)


def binned(measures: np.ndarray, edges: np.ndarray, first: int) -> np.ndarray:
    """The feature number of each measure's bin."""
    return np.column_stack([first + at * BINS + np.searchsorted(edges[at], measures[:, at])
                            for at in range(measures.shape[1])])


def rows_of(part: Features, view: str, edges: np.ndarray) -> Rows:
    """One view's sparse rows. The last feature is constant."""
    count = len(part.n_words)
    if view == "page":
        width = NAME_FEATURES + MEASURES["page"] * BINS + 1
        columns = np.column_stack((part.names, binned(part.page, edges, NAME_FEATURES), np.full(count, width - 1)))
        return Rows(np.arange(count + 1) * columns.shape[1], columns.ravel(), np.full(columns.size, 0.5), width)
    words = WORD_FEATURES + STYLE_FEATURES
    width = words + MEASURES["text"] * BINS + 1
    columns = np.column_stack((binned(part.text, edges, words), np.full(count, width - 1)))
    weight = 1 / np.maximum(part.n_words, 1)
    owner = np.concatenate((part.owner, part.owner, np.repeat(np.arange(count), columns.shape[1])))
    order = np.argsort(owner, kind="stable")
    values = np.concatenate((weight[part.owner], weight[part.owner] * 2, np.full(columns.size, 0.5)))
    columns = np.concatenate((part.words, WORD_FEATURES + part.style, columns.ravel()))
    starts = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=count))))
    return Rows(starts, columns[order], values[order], width)


def stack(parts: list[Rows]) -> Rows:
    shift = np.cumsum([0, *(p.starts[-1] for p in parts)])
    return Rows(np.concatenate([[0], *(p.starts[1:] + s for p, s in zip(parts, shift))]).astype(np.int64),
                np.concatenate([p.columns for p in parts]), np.concatenate([p.values for p in parts]), parts[0].width)


class Judge:
    """Both fitted views and how they are combined."""

    def __init__(self, sample: pa.Table):
        """Fit to documents whose column quality is 1, 0, or null where it is not known."""
        parts = [Features(data, offsets, sample["lang"][a:b].to_pylist(), sample["source"][a:b].to_pylist())
                 for a, b, data, offsets in text_chunks(sample["text"])]
        quality = np.array([-1 if x is None else int(x > 0) for x in sample["quality"].to_pylist()])
        labelled = np.flatnonzero(quality >= 0)
        check, teach = labelled[::4], np.delete(labelled, np.s_[::4])
        self.edges, rows, self.weights = {}, {}, {}
        for view in MEASURES:
            measures = np.concatenate([getattr(p, view) for p in parts])
            self.edges[view] = np.quantile(measures, np.arange(1, BINS) / BINS, axis=0).T
            rows[view] = stack([rows_of(p, view, self.edges[view]) for p in parts])
        lessons = {view: np.where(np.isin(np.arange(len(quality)), teach), quality, -1) for view in MEASURES}
        good = max(1e-3, (quality[teach] == 1).mean() if len(teach) else 1e-3)
        for turn in range(ROUNDS + 1):
            for view in MEASURES:
                known = lessons[view] >= 0
                # Both classes weigh the same, and a pseudo-label half as much as a label.
                side = np.where(lessons[view] == 1, 0.5 / good, 0.5 / max(1e-3, 1 - good))
                importance = known * side * np.where(quality >= 0, 1.0, 0.5)
                self.weights[view] = logistic(rows[view], lessons[view] == 1, importance)
            if turn == ROUNDS:
                break
            for view, other in (("text", "page"), ("page", "text")):
                sure = rows[view].times(self.weights[view])
                free = np.flatnonzero((quality < 0) & (lessons[other] < 0))
                order = free[np.argsort(sure[free], kind="stable")]
                few = max(1, len(order) // 20)
                worst, best = order[:max(1, int(few * (1 - good)))], order[::-1][:max(1, int(few * good))]
                lessons[other][worst[sure[worst] < -1]] = 0
                lessons[other][best[sure[best] > 1]] = 1
        views = [rows[view].times(self.weights[view])[check] for view in MEASURES]
        truth = (quality[check] == 1).astype(float)
        self.scales = [line(x, truth) for x in views]
        self.joint = line(np.column_stack(views), truth)

    def score(self, part: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Calibrated scores of the text view, the page view, and both."""
        views = [rows_of(part, view, self.edges[view]).times(self.weights[view]) for view in MEASURES]
        single = [sigmoid(scale[0] + scale[1] * x) for scale, x in zip(self.scales, views)]
        return *single, sigmoid(self.joint[0] + np.column_stack(views) @ self.joint[1:])


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, sample_documents: int = SAMPLE_DOCUMENTS,
                  seed: int = 3) -> DataFrame:
    """One row per document: doc_id, held_out, text_score, page_score, score, accepted (score >= ``threshold``).

    Scores are the probability of good quality. The classifiers learn from at most ``sample_documents``
    labelled and as many unlabelled documents, none of them held out. Reads doc_id, text, lang and source
    of ``docs``, doc_id and quality of ``labels``; other columns are ignored, whatever their names. Null
    texts count as empty, and a null language or source is a value of its own. Null labels count as
    missing. Without any label every document is accepted with a score of 1. Repeated rows each give
    a row, and an empty table an empty result. A null doc_id is not held out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), "lang", "source")
    known = labels.where("quality is not null and doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    free = texts.select("doc_id").where("doc_id is not null").join(known, "doc_id", "left_anti").withColumn("quality", F.lit(None).cast("int"))
    chosen = draw(known.where(~held_out(F.col("doc_id"))), sample_documents, seed).unionByName(
        draw(free.where(~held_out(F.col("doc_id"))), sample_documents, seed))
    sample = chosen.join(texts, "doc_id").limit(2 * sample_documents)

    def learn(table: pa.Table) -> Judge | None:
        return Judge(table) if table["quality"].null_count < len(table) else None

    judge = docs.sparkSession.sparkContext.broadcast(fit_in_task(sample, learn))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(2)):
                part = batch.slice(first, end - first)
                if judge.value is None:
                    scores = (np.ones(len(part)),) * 3
                else:
                    scores = judge.value.score(Features(data, offsets, part.column(3).to_pylist(), part.column(4).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *map(pa.array, scores), pa.array(scores[2] >= threshold)],
                    ["doc_id", "held_out", "text_score", "page_score", "score", "accepted"])

    return texts.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "text", "lang", "source").mapInArrow(
        score, "doc_id long, held_out boolean, text_score double, page_score double, score double, accepted boolean")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to train on."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
