from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirescope.llm.packing import pack_pieces, plan_sequences, token_pieces
from hirescope.llm.vocabulary import default_vocabulary_path


def fewest(pieces: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every assignment."""
    best = len(pieces)

    def go(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= pieces[i]:
                rooms[j] -= pieces[i]
                go(i + 1, rooms)
                rooms[j] += pieces[i]
        go(i + 1, [*rooms, capacity - pieces[i]])

    go(0, [])
    return best


def test_plan_holds_every_piece_and_comes_close_to_the_fewest_sequences():
    draw = random.Random(3)
    extra = 0
    for _ in range(150):
        capacity = draw.choice([10, 20, 31])
        pieces = sorted((draw.randint(1, capacity) for _ in range(draw.randint(0, 9))), reverse=True)
        plan = plan_sequences(dict(Counter(pieces)), capacity)
        held = Counter()
        for parts, copies in plan:
            assert sum(length * n for length, n in parts) <= capacity
            for length, n in parts:
                held[length] += n * copies
        assert held == Counter(pieces)
        extra += sum(copies for _, copies in plan) - fewest(pieces, capacity)
    assert extra <= 2


@pytest.mark.parametrize("capacity", [16, 2048])
def test_documents_are_packed_whole(spark, capacity):
    texts = ["", None, "a", "Same text here.", "Same text here.", "naïve café\n\n  x " * 40, "<|endoftext|> z", "𐐀 " * 9]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)] + [(None, "no id", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, offset int")
    pieces = token_pieces(docs, capacity, default_vocabulary_path())
    packed = pack_pieces(pieces, capacity).collect()

    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(by_doc) == {r[0] for r in rows}
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert [r["start"] for r in own] == [0, *itertools.accumulate(r["length"] for r in own)][:-1]
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == capacity for r in own[1:])
        assert all(r["ids_crc32"] == crc32(ids[r["start"] : r["start"] + r["length"]]) for r in own)
    for held in by_sequence.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= capacity


def test_no_documents_give_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(token_pieces(docs, 8, default_vocabulary_path()), 8).count() == 0
