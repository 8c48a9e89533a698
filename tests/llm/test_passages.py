from __future__ import annotations

import random

import numpy as np
import pytest

from hirescope.llm.passages import (
    FUNCTIONS,
    compact_windows,
    passage_windows,
    repeated_passages,
    repeated_stretches,
    without_repeats,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_compact_windows_equal_those_found_by_looking_at_every_range():
    draw = random.Random(5)
    for _ in range(60):
        texts = [[draw.randrange(30) for _ in range(draw.randrange(25))] for _ in range(3)]
        first = np.cumsum([0, *map(len, texts)])
        width = draw.choice([2, 3, 6])
        expected = set()
        for begin, text in zip(first, texts):
            for i in range(len(text)):
                for j in range(i + width, len(text) + 1):
                    at = i + text[i:j].index(min(text[i:j]))
                    left, right = i, j
                    while left and text[left - 1] > text[at]:
                        left -= 1
                    while right < len(text) and text[right] >= text[at]:
                        right += 1
                    expected.add((begin + left, begin + at, begin + right))
        values = np.array([v for text in texts for v in text], dtype=np.uint64)
        assert set(zip(*(a.tolist() for a in compact_windows(values, first, width)))) == expected


def test_a_line_repeated_throughout_a_text_gives_few_windows(spark):
    text, width = "same line " * 300, 46
    docs = spark.createDataFrame([(1, text), (2, text), (3, "few words"), (4, "")], "id long, text string")
    rows = passage_windows(docs, width).collect()
    n_places = 600 - 4 - width + 1
    for doc in (1, 2):
        for key in {r["key"] for r in rows}:
            windows = sorted((r["begin"], r["end"]) for r in rows if (r["id"], r["key"]) == (doc, key))
            assert [at for begin, end in windows for at in range(begin, end + 1)] == list(range(n_places))
            assert len(windows) <= n_places / width + 1
    assert len({r["key"] for r in rows}) == FUNCTIONS
    assert {r["id"] for r in rows} == {1, 2}


def test_stretches_may_hold_a_few_differences():
    flags = np.array([0, 1, 1, 1, 1, 0, 1, 1, 1, 1, 0, 0, 0, 1, 1, 0], dtype=bool)
    assert repeated_stretches(flags, 5, 0.8) == [(1, 10)]
    assert repeated_stretches(flags, 5, 1.0) == []


def words(draw: random.Random, n: int) -> list[str]:
    return [f"w{draw.randrange(5000)}é" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(9)
    exact, edited, short = words(draw, 55), words(draw, 150), words(draw, 45)
    changed = edited[:]
    changed[40], changed[110] = "other", "word"
    docs = {i: words(draw, 200) for i in range(40)}
    for i in (3, 17, 29):
        docs[i][50:50] = exact
    docs[5][100:100], docs[21][10:10] = edited, changed
    docs[8][5:5], docs[9][9:9] = short, short
    docs[12] += docs[12]  # repeats within a document
    docs[35] = docs[30]
    texts = {i: " ".join(d) for i, d in docs.items()} | {50: None, 51: "", 52: "few words"}
    return texts, " ".join(exact), " ".join(changed)


def test_repeated_passages_are_found_and_cut(spark, corpus):
    texts, exact, changed = corpus
    docs = spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in texts.items()], SCHEMA)
    passages = repeated_passages(docs)
    found = {(r["doc_id"], r["first_id"]): r for r in passages.collect()}
    assert set(found) == {(17, 3), (29, 3), (21, 5), (35, 30)}

    def passage(pair):
        r = found[pair]
        text = texts[pair[0]].encode()[r["start_byte"] : r["end_byte"]].decode()
        assert len(text.split()) == r["n_words"]
        return text

    assert passage((17, 3)) == passage((29, 3)) == exact
    assert passage((21, 5)) == changed
    assert passage((35, 30)) == texts[35]

    left = {r["doc_id"]: r for r in without_repeats(docs, passages).collect()}
    assert set(left) == set(texts)
    for i, r in left.items():
        cut = {17: exact, 29: exact, 21: changed, 35: texts[35]}.get(i)
        assert r["text"] == (texts[i].replace(cut, "") if cut else texts[i])
        assert r["n_chars"] == (None if r["text"] is None else len(r["text"]))
        assert (r["lang"], r["source"]) == ("en", "x")


def test_no_documents_and_repeated_ids(spark, corpus):
    text = corpus[1] * 3
    docs = spark.createDataFrame([(1, text, "", "", 1), (1, text, "", "", 1), (None, text, "", "", 1)], SCHEMA)
    assert repeated_passages(docs).count() == 0
    assert repeated_passages(docs.limit(0)).count() == 0


def found_pairs(spark, texts: dict[int, list[str]]) -> set[tuple[int, int]]:
    rows = [(i, " ".join(text), "en", "x", 0) for i, text in texts.items()]
    return {(r["doc_id"], r["first_id"]) for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_short_passages_with_one_word_changed_in_the_middle(spark):
    draw, texts, expected = random.Random(3), {}, set()
    for i in range(0, 60, 2):
        passage = words(draw, 50)
        changed = [*passage[:24], "other", *passage[25:]]
        texts[i] = words(draw, 70) + passage + words(draw, 70)
        texts[i + 1] = words(draw, 40) + changed + words(draw, 90)
        expected.add((i + 1, i))
    assert found_pairs(spark, texts) == expected


def test_passages_that_an_earlier_document_holds_in_part(spark):
    draw, texts, expected = random.Random(4), {}, set()
    for i in range(0, 90, 3):
        passage = words(draw, 55)
        for k, part in enumerate((passage[:49], passage, passage)):
            texts[i + k] = words(draw, 60) + part + words(draw, 60)
        expected.add((i + 2, i + 1))
    assert found_pairs(spark, texts) == expected


def test_equal_passages_are_found_however_many_documents_hold_parts(spark):
    draw, texts, expected = random.Random(6), {}, set()
    for i in range(0, 240, 8):
        passage = words(draw, 60)
        parts = [passage[k : k + 49] for k in (0, 11, 4, 8, 2, 6)]
        for k, part in enumerate([*parts, passage, passage]):
            texts[i + k] = words(draw, 60) + part + words(draw, 60)
        expected.add((i + 7, i + 6))
    assert found_pairs(spark, texts) == expected


def edited(draw: random.Random, passage: list[str]) -> list[str]:
    """The passage with some words replaced, as many as leave a similarity of 0.8."""
    text = passage[:]
    while True:
        changed = text[:]
        changed[draw.randrange(len(text))] = f"new{draw.randrange(10**6)}"
        one, other = ({tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (passage, changed))
        if len(one & other) < 0.8 * len(one | other):
            return text
        text = changed


def test_nearly_all_edited_passages_are_found(spark):
    draw, texts, expected = random.Random(12), {}, set()
    for i in range(0, 800, 2):
        passage = words(draw, draw.randrange(50, 130))
        texts[i] = words(draw, 60) + passage + words(draw, 60)
        texts[i + 1] = words(draw, 60) + edited(draw, passage) + words(draw, 60)
        expected.add((i + 1, i))
    found = found_pairs(spark, texts)
    assert found <= expected
    assert len(found) >= 0.98 * len(expected)


def test_results_grow_with_the_text_and_not_with_pairs(spark):
    draw = random.Random(13)
    text, counts = words(draw, 400), []
    for copies in (40, 160):
        texts = {}
        for i in range(copies):
            texts[i] = text[:]
            for at in draw.sample(range(400), 6):
                texts[i][at] = f"new{i}-{at}"
        rows = [(i, " ".join(t), "en", "x", 0) for i, t in texts.items()]
        found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
        assert {row["doc_id"] for row in found} == set(range(1, copies))
        counts.append(len(found))
    assert counts[1] < 6 * counts[0]
