"""Token counts, packed ids and SentencePiece ids against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from hostlens.llm import token_store
from hostlens.llm.sentencepiece_codec import decode_documents, encode_documents
from hostlens.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["a", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "é", "İ", "ß", "1", "½", "'s", "'S", "!", ".", ",", "<|endoftext|>",
         "</s>", "<0x41>", "🙂", "中", "\x00", "the", " The", "hello", "aaaa", "▁", "﷐", "word.Next", "\U0010ffff"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [None, "", "long " * 30_000, "x" * 20_000] + ["".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(3000)]


def test_counts(documents, texts):
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    rows = {r.doc_id: tuple(r[1:]) for r in count_tokens(documents(texts), f"{FOLDER}/byte_bpe_50k.json").collect()}
    for i, text in enumerate(texts):
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        assert rows[i] == (len((text or "").encode()), count, count > 1024)
    assert count_tokens(documents(texts).where("false"), f"{FOLDER}/byte_bpe_50k.json").count() == 0


def test_packed_files(documents, texts):
    path = f"{FOLDER}/word_bpe_49k.json"
    library, start = Tokenizer.from_file(path), 0
    files = token_store.write_token_files(documents(texts), path, end_id=2)
    for row, (i, text) in zip(token_store.read_token_files(files).orderBy("doc_id").collect(), enumerate(texts), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert row == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_store.read_token_files(token_store.write_token_files(documents(texts).where("false"), path, 2)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31, 32])
def test_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = token_store.pack(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert (token_store.unpack(packed, len(ids), bits) == ids).all()


def test_sentencepiece(documents, texts):
    path = f"{FOLDER}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encode_documents(documents(texts), path)
    for row in encoded.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text)
        assert row.restored == (library.decode(row.ids) == text)
    decoded = {r.doc_id: r.text for r in decode_documents(encoded, path).collect()}
    assert all(decoded[i] == (t or "") for i, t in enumerate(texts) if "▁" not in (t or ""))
