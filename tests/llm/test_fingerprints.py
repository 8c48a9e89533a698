from __future__ import annotations

import hashlib

import numpy as np
import pytest

from hirescope.llm.fingerprints import fingerprint_versions, likeness, paragraph_digests, peel, sketch


def lines(numbers) -> str:
    return "\n".join(f"line number {i}" for i in numbers)


def test_peeling_recovers_how_many_paragraphs_differ():
    old = [lines(range(40)), lines(range(900)), "", "same", "x\nx\nx"]
    new = [lines(range(3, 41)), lines(range(500, 1400)), lines(range(5)), "same", "x"]
    a, b = paragraph_digests(old), paragraph_digests(new)
    # A last line has no line break, and so differs from the same line further up.
    shared = [36, 399, 0, 1, 1]
    expected = [1 - (x + y - 2 * s) / (x + y) for x, y, s in zip(a.counts, b.counts, shared)]
    assert likeness(a, b) == pytest.approx(expected)
    found, whole = peel(sketch(a, 96) - sketch(b, 96))
    assert whole.tolist() == [True, False, True, True, True]
    assert found[[0, 2, 3]].tolist() == [6, 5, 0]


def test_empty_texts_are_alike_and_have_no_paragraphs():
    digests = paragraph_digests(["", None, " \n "])
    assert digests.counts.tolist() == [0, 0, 1]
    assert likeness(digests, digests).tolist() == [1, 1, 1]
    assert likeness(digests.of(np.array([0])), digests.of(np.array([2]))).tolist() == [0]


@pytest.mark.parametrize("partitions", [1, 7])
def test_documents_are_edited_with_the_next_in_descending_order(spark, partitions):
    texts = {i: lines(range(i, i + i % 50)) + "é" * (i % 4) for i in range(0, 900, 7)}
    texts |= {3: None, 4: "", 10**15: "largest", -5: lines(range(100)), 5000: texts[700], 1 << 60: texts[700]}
    rows = [(i, t, "x", 0.5) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, follows double")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        result = {r["doc_id"]: r for r in fingerprint_versions(docs.repartition(5)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    order = sorted(texts, reverse=True)
    assert sorted(result) == sorted(texts)
    for doc_id, after in zip(order, order[1:] + order[:1]):
        text, r = texts[doc_id] or "", result[doc_id]
        n = len(text) // 3
        edited = text[: len(text) - n] + (texts[after] or "")[:n]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1
        assert (r["near_edited"] == 1) == (r["fingerprint"] == r["edited_fingerprint"]) == (edited == text)
    assert result[700]["fingerprint"] == result[5000]["fingerprint"]
    assert result[1 << 60]["near_next"] < 1


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, None)], "doc_id long, text string")
    assert fingerprint_versions(docs).count() == 4
    assert fingerprint_versions(docs.limit(0)).count() == 0
    assert fingerprint_versions(docs.filter("text = 'a'")).first()["near_next"] == 1
