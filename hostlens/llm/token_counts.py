"""Token counts of texts under a byte-level BPE vocabulary, without making token ids.

A piece of text starts as one symbol per byte. A heap holds the adjacent pairs that the
vocabulary can merge, lowest rank first, and a linked list holds the symbols; each merge joins
two neighbours. The piece's count is its number of bytes minus its merges.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from hostlens.llm.storage import read_table

# How byte-level BPE vocabularies cut text into pieces before merging.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A space that a piece of white space may hold inside it or at its end.
INNER_SPACE = re.compile(r"\s (?:\s|$)")
REMEMBERED_PIECES = 1_000_000
COLUMNS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes for the characters from 256 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class MergeCounter(dict):
    """Piece of text -> number of tokens. Remembers pieces, within a fixed number of entries."""

    def __init__(self, vocabulary: str):
        super().__init__()
        settings = json.loads(vocabulary)
        ids = settings["model"]["vocab"]
        self.first = [ids[c] for c in byte_symbols()]
        self.ranks, self.joined = {}, []  # a pair is looked up by one integer that holds both ids
        for rank, merge in enumerate(settings["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[ids[left] << 32 | ids[right]] = rank
            self.joined.append(ids[left + right])
        special = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = regex.compile(PIECES).findall
        self.spaced = SpacedWords(self)

    def __missing__(self, piece: str) -> int:
        symbols = [self.first[b] for b in piece.encode()]
        count = self[piece] = len(symbols) - self.merged(symbols)
        return count

    def merged(self, symbols: list[int]) -> int:
        """Number of merges that the vocabulary makes in ``symbols``."""
        rank_of, joined, end = self.ranks.get, self.joined, len(symbols)
        after = list(range(1, end + 1))
        before = list(range(-1, end - 1))
        heap = [rank << 32 | at for at in range(end - 1)
                if (rank := rank_of(symbols[at] << 32 | symbols[at + 1])) is not None]
        heapq.heapify(heap)
        done = 0
        while heap:
            lowest = heapq.heappop(heap)
            at = lowest & 0xFFFFFFFF
            following = after[at]
            if following >= end or rank_of(symbols[at] << 32 | symbols[following]) != lowest >> 32:
                continue  # one of the two symbols has been merged since
            symbols[at], symbols[following] = joined[lowest >> 32], -1
            after[at] = further = after[following]
            done += 1
            if further < end:
                before[further] = at
                if (rank := rank_of(symbols[at] << 32 | symbols[further])) is not None:
                    heapq.heappush(heap, rank << 32 | at)
            previous = before[at]
            if previous >= 0 and (rank := rank_of(symbols[previous] << 32 | symbols[at])) is not None:
                heapq.heappush(heap, rank << 32 | previous)
        return done

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string inside it counts as one token."""
        if self.special is None or not self.special.search(text):
            return self.count_ordinary(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.count_ordinary, parts))

    def count_ordinary(self, text: str) -> int:
        if INNER_SPACE.search(text):
            return sum(map(self.__getitem__, self.pieces(text)))
        # Elsewhere every space starts a piece, so whole words can be remembered.
        first, *words = text.split(" ")
        return sum(map(self.__getitem__, self.pieces(first))) + sum(map(self.spaced.__getitem__, words))


class SpacedWords(dict):
    """Word -> number of tokens of a space and the word."""

    def __init__(self, counter: MergeCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        if len(self.counter) > REMEMBERED_PIECES:
            self.counter.clear()
        count = self[word] = sum(map(self.counter.__getitem__, self.counter.pieces(" " + word)))
        return count


@lru_cache(maxsize=1)
def counter_for(vocabulary: str) -> MergeCounter:
    """The counter of a worker process, kept with its memory from task to task."""
    return MergeCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 1024) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit``).

    Reads the columns doc_id and text; others are ignored, whatever their names. A null text
    counts as empty: 0 bytes and 0 tokens. Repeated rows and null ids each give their own row,
    and an empty table gives an empty result.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(vocabulary.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            tokens = pa.array([counter.count(t.as_py()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), tokens, pc.greater(tokens, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, COLUMNS)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, and which documents exceed a context of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), path)
