"""Token ids in binary files, each id in the fewest bits that the vocabulary needs.

A file holds blocks of BLOCK_IDS ids (the last may be shorter), then an index: document ids, where
each document's ids end, and where each block's bytes start. A reader unpacks any range of ids with
numpy after reading only the blocks that hold it.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.storage import new_folder, read_table, stored
from hostlens.llm.textbytes import text_chunks

MAGIC = b"PACKEDID"
TRAILER = struct.Struct("<IIQQQ8s")  # bits an id, ids a block, documents, ids, blocks, MAGIC
BLOCK_IDS = 1 << 16
REMEMBERED_WORDS = 1_000_000
# A Latin letter or digit before plain punctuation: word vocabularies always cut there. İ is left out, as it gains a mark in lower case.
WORD_END = r"([0-9A-Za-zÀ-ÖØ-öø-įı-ɏ])([.,!*$%#&])"
# Combining marks, which may join a small letter but not its capital, and special tokens: such texts keep their capitals.
KEPT_CAPITALS = r"\pM|<\|"
# White space other than blanks, tabs and line ends.
OTHER_SPACE = r"[\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
ENCODED_BYTES = 8 << 20  # text encoded at once


def bits_for(vocabulary_size: int) -> int:
    """Fewest bits that hold every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` one after the other in ``bits`` bits each, lowest bit first; the last byte is filled up."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    places = np.arange(bits, dtype=np.uint32)
    return np.packbits(((ids.astype(np.uint32)[:, None] >> places) & 1).astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of ``packed`` as unsigned 32-bit integers."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count).astype("<u4")
    at = np.arange(count, dtype=np.int64) * bits
    # The eight bytes from any byte on, as one integer, hold an id that starts in that byte.
    words = np.ndarray(len(packed) + 1, "<u8", packed + bytes(8), strides=(1,))
    return ((words[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype("<u4")


class TokenWriter:
    """Writes one file of packed ids, holding one block in memory."""

    def __init__(self, file, bits: int):
        self.file, self.bits = file, bits
        self.waiting, self.n_waiting, self.n_ids = [], 0, 0
        self.documents, self.ends, self.blocks, self.size = [], [], [], 0

    def add(self, document: int, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        self.documents.append(document)
        self.ends.append(self.n_ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % BLOCK_IDS
            for first in range(0, whole, BLOCK_IDS):
                self._write(ids[first:first + BLOCK_IDS])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        packed = pack(ids, self.bits)
        self.blocks.append(self.size)
        self.size += len(packed)
        self.file.write(packed)

    def close(self) -> None:
        if self.n_waiting:
            self._write(np.concatenate(self.waiting))
        for column in (self.documents, self.ends, [*self.blocks, self.size]):
            self.file.write(np.array(column, "<i8").tobytes())
        self.file.write(TRAILER.pack(self.bits, BLOCK_IDS, len(self.documents), self.n_ids, len(self.blocks), MAGIC))


class TokenFile:
    """Random access to a file of packed ids."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        size = file.size()
        self.bits, self.block_ids, documents, self.n_ids, blocks, magic = TRAILER.unpack(
            file.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a file of packed token ids")
        length = 8 * (2 * documents + blocks + 1)
        index = np.frombuffer(file.read_at(length, size - TRAILER.size - length), "<i8")
        self.documents, self.ends, self.blocks = np.split(index, [documents, 2 * documents])

    def ids(self, first: int, end: int) -> np.ndarray:
        """Ids ``first`` to ``end`` of the file, reading only their blocks."""
        if end <= first:
            return np.zeros(0, "<u4")
        low, high = first // self.block_ids, (end - 1) // self.block_ids
        start, stop = int(self.blocks[low]), int(self.blocks[high + 1])
        packed = self.file.read_at(stop - start, start)
        found = [unpack(packed[int(self.blocks[b]) - start:int(self.blocks[b + 1]) - start],
                        min(self.block_ids, self.n_ids - b * self.block_ids), self.bits) for b in range(low, high + 1)]
        return np.concatenate(found)[first - low * self.block_ids:end - low * self.block_ids]


class WordEncoder(dict):
    """Word -> its ids as bytes, for vocabularies that drop white space and never join words.

    The vocabulary is for text in lower case. The library encodes each distinct word once; a fixed number of words is remembered.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)

    def learn(self, words: list[str]) -> None:
        """Encode those of ``words`` that are not remembered."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        tokenize, others = self.tokenizer.model.tokenize, []
        for word in words:
            if word in self:
                continue
            if word.isascii() and word.isalpha():  # one piece that normalisation only puts in lower case
                self[word] = array("I", [token.id for token in tokenize(word.lower())]).tobytes()
            else:
                others.append(word)
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self[word] = array("I", found.ids).tobytes()

    def encode(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        """The ids of each text. Each distinct word is looked up once."""
        other = pc.match_substring_regex(texts, OTHER_SPACE)  # what counts as white space is then for the library to say
        plain = pc.if_else(pc.match_substring_regex(texts, KEPT_CAPITALS), texts, pc.ascii_lower(texts))
        plain = pc.replace_substring_regex(pc.if_else(other, "", plain), WORD_END, r"\1 \2")
        split = pc.ascii_split_whitespace(plain)
        words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
        filled = pc.greater(pc.binary_length(words), 0)
        words, owner = words.filter(filled).dictionary_encode(), owner[filled.to_numpy(zero_copy_only=False)]
        distinct, numbers = words.dictionary.to_pylist(), words.indices.to_numpy()
        self.learn(distinct)
        known = [self[word] for word in distinct]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts, lengths = np.cumsum(sizes) - sizes, sizes[numbers]
        ends = np.cumsum(lengths)
        at = np.arange(lengths.sum()) + np.repeat(starts[numbers] - ends + lengths, lengths)
        ids = np.frombuffer(b"".join(known), "<u4")[at]
        found = np.split(ids, np.cumsum(np.bincount(owner, lengths, len(texts)).astype(np.int64))[:-1])
        for row in np.flatnonzero(other.to_numpy(zero_copy_only=False)).tolist():
            found[row] = np.array(self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids, "<u4")
        return found


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> WordEncoder:
    """The encoder of a worker process, kept with its memory from task to task."""
    return WordEncoder(vocabulary)


def write_token_files(docs: DataFrame, vocabulary_path: str, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id`` to each, and write files of packed ids in ascending doc_id order.

    Returns a stored table with one row per file: path, first_doc, n_docs, n_ids. Reads the columns
    doc_id and text; others are ignored, whatever their names. A null text counts as empty and
    holds only the end id. Rows without a doc_id have no place in the order and are left out;
    repeated ids keep all their rows. An empty table gives no files.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    folder = new_folder(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary.value)
        bits = bits_for(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        store, root = fs.FileSystem.from_uri(folder)
        end, writer = np.array([end_id], "<u4"), None
        for batch in batches:
            for first, stop, data, offsets in text_chunks(batch.column(1), ENCODED_BYTES):
                texts = pa.LargeStringArray.from_buffers(stop - first, pa.py_buffer(offsets), pa.py_buffer(data))
                if writer is None:
                    store.create_dir(root, recursive=True)
                    # A name of its own for each attempt: files of failed attempts are never read.
                    path = f"{root}/{uuid.uuid4().hex}.ids"
                    writer = TokenWriter(store.open_output_stream(path), bits)
                for document, ids in zip(batch.column(0)[first:stop].to_pylist(), encoder.encode(texts)):
                    writer.add(document, np.concatenate((ids, end)))
        if writer is not None:
            writer.close()
            writer.file.close()
            yield pa.RecordBatch.from_pydict({"path": [os.path.basename(path)], "first_doc": [writer.documents[0]],
                                              "n_docs": [len(writer.documents)], "n_ids": [writer.n_ids]})

    files = (docs.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null")
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(write, "path string, first_doc long, n_docs long, n_ids long"))
    return stored(files, "token-file-list").withColumn("path", F.concat(F.lit(folder + "/"), "path"))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    tokens = TokenFile(file)
                    starts = np.concatenate(([0], tokens.ends[:-1]))
                    first = 0
                    while first < len(starts):  # documents of about a million ids at a time
                        end = max(first + 1, int(np.searchsorted(tokens.ends, starts[first] + (1 << 20), "right")))
                        ids = tokens.ids(int(starts[first]), int(tokens.ends[end - 1]))
                        cuts = tokens.ends[first:end - 1] - starts[first]
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": tokens.documents[first:end], "start": starts[first:end] + row["before"],
                            "n_tokens": tokens.ends[first:end] - starts[first:end],
                            "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in np.split(ids, cuts)], pa.int64())})
                        first = end

    # One row per file: few enough for one ordered pass.
    order = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(order), F.lit(0)))
    return placed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of every document as packed files and list what the files hold per document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(read_table(spark, tables_dir, "documents"), path, end_id=2))
