from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hirescope.llm.words import find_words, shingle_sets

TEXTS = st.lists(st.none() | st.text("aAbÀé \t\n\x0b\x1c .", max_size=40), max_size=6)


def word_lists(texts):
    lower = {i: i + 32 for i in range(65, 91)}
    return [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) for t in texts]


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_words_hash_alike_exactly_when_they_are_equal(texts):
    words = find_words(texts)
    expected = word_lists(texts)
    assert [b - a for a, b in zip(words.first, words.first[1:])] == [len(w) for w in expected]
    flat = [w for own in expected for w in own]
    pairs = set(zip(flat, words.hashes.tolist()))
    assert len(pairs) == len(set(flat)) == len({h for _, h in pairs})


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_shingle_sets_have_the_sizes_and_overlaps_of_word_tuples(texts):
    sets = [set(s.tolist()) for s in shingle_sets(texts, 3)]
    expected = [
        {tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set() for w in word_lists(texts)
    ]
    assert [len(s) for s in sets] == [len(s) for s in expected]
    for a, x in zip(sets, expected):
        for b, y in zip(sets, expected):
            assert len(a & b) == len(x & y)
