"""Encoding and decoding with a SentencePiece BPE model by matching pieces in a suffix array.

The new words of a batch are concatenated and their suffixes sorted. A binary search finds every
occurrence of every piece as one range of suffixes. The occurrences are edges between text
positions; sorted by position they are relaxed from left to right, which leaves at each position
the last token of the best encoding so far. For merge models an edge may follow a token only if
merging would not have joined them otherwise, and exactly one edge into each position does.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hostlens.llm.storage import read_table

SPACE = "▁"  # stands for a space in pieces
BREAK = "\x01"  # between words in the indexed text, and for characters in no piece
LETTERS = re.compile(f"{SPACE}*[^\\W\\d_]+").match
NO_SPACE = "\ufdd0"  # marks a part that follows another without a space; no text character
REMEMBERED_WORDS = 1_000_000
REMEMBERED_LENGTH = 100
INDEXED_CHARACTERS = 1 << 18
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall


class Codec:
    """One model's pieces, with a memory of encoded words that holds a fixed number of entries.

    A word key without a leading SPACE stands for the word after one space.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        self.unknown = pieces.unk_id()
        self.byte_ids = {}
        self.surface: list[bytes] = []  # what each id decodes to
        self.ids: dict[str, int] = {}
        for i in range(size):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.surface.append(bytes([int(piece[1:-1], 16)]))
            elif pieces.is_control(i) or pieces.is_unknown(i):
                self.surface.append(" ⁇ ".encode() if pieces.is_unknown(i) else b"")
            else:
                self.surface.append(piece.replace(SPACE, " ").encode())
                if not pieces.is_unused(i):
                    self.ids[piece] = i
        self.scores = [pieces.get_score(i) for i in range(size)]
        self.text = {i: piece for piece, i in self.ids.items()}
        self.width = max(map(len, self.ids))
        self.patterns = np.array(sorted(self.ids), f"<U{self.width + 1}")
        self.pattern_ids = np.array([self.ids[p] for p in self.patterns.tolist()])
        self.pattern_sizes = np.char.str_len(self.patterns)
        self.pattern_ends = np.char.add(self.patterns, chr(0x10FFFF)).astype(f"<U{self.width + 1}")
        self.alphabet = np.array(sorted({ord(c) for piece in self.ids for c in piece}), np.uint32)
        self.pairs = {piece[at:at + 2] for piece in self.ids for at in range(len(piece) - 1)}
        self.follows: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.long: list[str] = []

    def merged(self, text: str) -> list[int]:
        """Tokens of a short text of known characters by merging: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            joined = [(self.scores[i], -at) for at in range(len(parts) - 1)
                      if (i := self.ids.get(parts[at] + parts[at + 1])) is not None]
            if not joined:
                break
            at = -max(joined)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ids[p] for p in parts]

    def may_follow(self, key: int) -> bool:
        """Whether merging leaves the pair of tokens apart; ``key`` holds both (left + 1, or 0 for none)."""
        left, right = (key >> 32) - 1, key & 0xFFFFFFFF
        before = [left] if left >= 0 else []
        self.follows[key] = found = self.merged("".join(self.text[i] for i in [*before, right])) == [*before, right]
        return found

    def edges(self, text: str) -> tuple[list[int], list[int], list[int]]:
        """Every occurrence of every piece in ``text``: starts, ends and ids, sorted by start."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        codes = np.where(np.isin(codes, self.alphabet), codes, ord(BREAK)).astype(np.uint32)
        padded = np.concatenate((codes, np.zeros(self.width + 1, np.uint32)))
        suffixes = np.ndarray(len(codes), f"<U{self.width}", padded, strides=(4,))
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.patterns)
        counts = np.searchsorted(suffixes, self.pattern_ends) - low
        found = np.flatnonzero(counts)
        counts = counts[found]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = order[np.repeat(low[found], counts) + within]
        sizes, ids = (np.repeat(x[found], counts) for x in (self.pattern_sizes, self.pattern_ids))
        by_start = np.argsort(starts, kind="stable")
        return starts[by_start].tolist(), (starts + sizes)[by_start].tolist(), ids[by_start].tolist()

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Encode distinct words together, through one index of their concatenated text."""
        shown = [word if word[0] == SPACE else word[1:] if word[0] == NO_SPACE else SPACE + word for word in words]
        text = BREAK.join(shown)
        last: list = [None] * (len(text) + 1)  # last token of the encoding up to each position
        came: list = [0] * (len(text) + 1)
        bounds, at = [], 0
        for word in shown:
            last[at] = -1
            bounds.append((at, at + len(word)))
            at += len(word) + 1
        known = set(self.ids)
        for at in [i for i, c in enumerate(text) if c not in known] if not known.issuperset(text) else []:
            last[at + 1], came[at + 1] = -1, at  # merging starts anew after a character in no piece
        follows, check = self.follows.get, self.may_follow
        for start, end, piece in zip(*self.edges(text)):
            before = last[start]
            if before is None or last[end] is not None:
                continue
            key = before + 1 << 32 | piece
            allowed = follows(key)
            if allowed or allowed is None and check(key):
                last[end], came[end] = piece, start
        for word, (first, end) in zip(words, bounds):
            ids = []
            while end > first:
                if last[end] >= 0:
                    ids.append(last[end])
                else:
                    ids += [self.byte_ids.get(b, self.unknown) for b in reversed(text[came[end]:end].encode())]
                end = came[end]
            yield word, array("i", ids[::-1]).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        cut = []
        for text in texts:
            if SPACE in text or NO_SPACE in text or "  " in text or text[:1] == " " or text[-1:] == " ":
                cut.append(WORDS(SPACE + text.replace(" ", SPACE)))
            else:
                cut.append(text.split(" ") if text else [])
        self.learn({word for words in cut for word in words}.difference(self.words))
        ids = [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in cut]
        for word in self.long:
            del self.words[word]
        self.long.clear()
        return ids

    def learn(self, words: set[str]) -> None:
        """Encode and remember new words, about INDEXED_CHARACTERS at a time."""
        parts = {}
        for word in words:
            # No piece reaches across a pair of characters that stands in no piece.
            letters = LETTERS(word)
            at = letters.end() if letters else 0
            whole = not 0 < at < len(word) or word[at - 1:at + 1] in self.pairs
            parts[word] = (word,) if whole else (word[:at], NO_SPACE + word[at:])
            if len(word) > REMEMBERED_LENGTH:
                self.long.append(word)
        new, held = [], 0
        if len(self.parts) > REMEMBERED_WORDS:
            self.parts.clear()
        for part in {part for found in parts.values() for part in found}.difference(self.parts):
            new.append(part)
            held += len(part) + 2
            if held >= INDEXED_CHARACTERS:
                self.parts.update(self.encode_words(new))
                new, held = [], 0
        if new:
            self.parts.update(self.encode_words(new))
        for word, found in parts.items():
            self.words[word] = b"".join(map(self.parts.__getitem__, found))
        for word in self.long:
            for part in parts.get(word, ()):
                self.parts.pop(part, None)

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def codec_for(model: bytes) -> Codec:
    """The codec of a worker process, kept with its memory from task to task."""
    return Codec(model)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per document: doc_id, ids (array), n_tokens, restored (decoding gives the text back).

    Reads the columns doc_id and text; others are ignored, whatever their names. A null text
    counts as empty and has no ids. Repeated rows and null doc_ids each give their own row, and an
    empty table an empty result. A text that itself holds the character U+2581, which the model uses
    for a space, decodes to one with spaces, so ``restored`` is false for it.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(model.value)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                texts = pc.fill_null(part.column(1), "").to_pylist()
                ids = codec.encode(texts)
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(ids)),
                    pa.array(np.diff(ends), pa.int64()),
                    pa.array([codec.decode(x.tolist()) == text for x, text in zip(ids, texts)], pa.bool_()),
                ], ["doc_id", "ids", "n_tokens", "restored"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        encode, "doc_id long, ids array<int>, n_tokens long, restored boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Texts of documents from their ids: doc_id and text. A null list of ids gives an empty text."""
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(model.value)
        for batch in batches:
            texts = [codec.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.selectExpr("cast(doc_id as long) doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, each checked by decoding it again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, tables_dir, "documents"), path)
