from __future__ import annotations

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from hirescope.llm import encoding
from hirescope.llm.encoding import ChunkEncoder, chunk_ends, decode_documents, encode_documents
from hirescope.llm.vocabulary import NOT_ESTABLISHED, default_vocabulary_path, load_vocabulary


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_vocabulary_path())


def made_text(draw: random.Random, n: int) -> str:
    parts = ["the", " ", " ", " ", "  ", "\n", " \n ", "é", "word", "12", "'s", "...", "<|endoftext|>", "字", "𐐀", "\x1c", "　"]
    return "".join(draw.choices(parts, k=n))


def test_chunks_join_to_the_same_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(encoding, "CHUNK_CHARS", 8)
    monkeypatch.setattr(encoding, "KEPT_CHARS", 2000)
    encoder = ChunkEncoder(load_vocabulary(default_vocabulary_path()))
    draw = random.Random(4)
    passage = made_text(draw, 60)
    for _ in range(400):
        text = made_text(draw, draw.randrange(40)) + passage * draw.randrange(3) + made_text(draw, 9)
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.size == sum(map(len, encoder.kept)) <= 2000


def test_equal_passages_are_cut_alike():
    draw = random.Random(1)
    passage, before = (" ".join(f"w{draw.random()}" for _ in range(2000)) for _ in range(2))
    own = {end for end in chunk_ends(passage) if end < len(passage)}
    later = {end - len(before) for end in chunk_ends(before + passage) if end < len(before + passage)}
    assert len(own) > 10 and own - later == set()


def test_fast_ids_agree_for_every_established_character(tokenizer):
    vocabulary = load_vocabulary(default_vocabulary_path())
    for code in range(0x110000):
        c = chr(code)
        if not 0xD800 <= code < 0xE000 and not NOT_ESTABLISHED.match(c):
            text = f"a{c}a 1{c}1 .{c}. {c} {c}{c}  {c}"
            assert vocabulary.fast.encode_ordinary(text) == tokenizer.encode(text).ids


def test_documents_round_trip(spark, tokenizer):
    texts = [None, "", " ", "Some text.\n" * 9000, "a" * 50_000, "x" + " " * 3000 + "y", "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = encode_documents(docs, default_vocabulary_path())
    rows = {r["doc_id"]: r for r in decode_documents(encoded, default_vocabulary_path()).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_documents(docs.limit(0), default_vocabulary_path()).count() == 0
