"""Spelling variants are compared with a search through all pairs."""

import random

import pytest

from hirescope.llm import spelling

WORDS = "word string, n long"


def is_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(words):
    """Form, root, number of near words and count of the form, by comparing all words."""
    forms, near = {}, {}
    for word, n in words.items():
        near[word] = [other for other in words if is_one_edit(word, other)]
        best = min(near[word], key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
    rows = {}
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, words[word], len(near[word]), words.get(forms[word]))
    return rows


@pytest.mark.parametrize("block_words", [2048, 7])
def test_variants_equal_a_search_through_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    draw = random.Random(8)
    words = {"".join(draw.choices("abéÿ×", k=draw.randrange(6, 10))): draw.choice([5, 30, 200, 9000]) for _ in range(400)}
    words["a" * 3000], words["a" * 3001] = 5, 25
    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), WORDS)).collect()
    assert {row.word: tuple(row)[1:] for row in found} == grouped(words)


def test_words_are_counted_in_whole_texts(spark):
    texts = [("Éclair éclair ÉCLAIR Straße2straße",), ("straße " * 3000 + "Short words",), (None,), ("",)]
    found = spelling.word_counts(spark.createDataFrame(texts, "text string"), min_count=1)
    assert {tuple(row) for row in found.collect()} == {("Éclair", 2), ("éclair", 1), ("straße", 3002)}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], WORDS)).count() == 0
