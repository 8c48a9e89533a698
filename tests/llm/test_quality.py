from __future__ import annotations

import random
from zlib import crc32

import pytest

from hirescope.llm.quality import good_documents, quality_scores


def made_documents(n: int) -> list[tuple]:
    """Plain sentences, and texts of repeated or decorated words. Made up for the test."""
    draw, rows = random.Random(2), []
    for i in range(n):
        words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(draw.randint(5, 90))]
        good = i % 4 != 0
        if good:
            text = ". ".join(" ".join(words[j : j + 9]).capitalize() for j in range(0, len(words), 9))
        else:
            text = draw.choice([" ".join(f"{w} {w} {w}" for w in words), " ".join(f"{w.upper()}!!" for w in words)])
        rows.append((i, text, int(good)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = made_documents(600)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, features string")
    odd = spark.createDataFrame([(1000, None, "x"), (1001, "", "x"), (None, "A b c.", "x")], docs.schema)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (1000, None)], "doc_id long, quality int")
    result = quality_scores(docs.union(odd), labels).collect()
    assert len(result) == len(rows) + 3
    by_id = {r["doc_id"]: r for r in result}
    held = [(i, q) for i, _, q in rows if crc32(str(i).encode()) % 4 == 2]
    assert all(r["held_out"] == (crc32(str(i).encode()) % 4 == 2) for i, r in by_id.items() if i is not None)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in result)
    assert sum(by_id[i]["predicted"] == q for i, q in held) >= 0.97 * len(held)

    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in by_id.items() if i is not None and i < 600 and r["predicted"]}


LABELS = "doc_id long, quality int"


def test_words_of_one_shape_are_told_apart(spark):
    draw = random.Random(4)
    good, bad = ("proof holds prime lemma".split(), "pills money cheap offer".split())
    rows = [(i, " ".join(draw.choices(good if i % 2 else bad, k=8)) + ".") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], LABELS)
    assert all(row.predicted == row.doc_id % 2 for row in quality_scores(docs, labels).collect())


@pytest.mark.parametrize("quality, score", [([], 1.0), ([1, 1], 1.0), ([0, 0], 0.0)])
def test_labels_of_one_kind_tell_nothing_apart(spark, quality, score):
    docs = spark.createDataFrame([(0, "A text."), (1, None)], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(quality)), LABELS)
    assert [row.score for row in quality_scores(docs, labels).collect()] == pytest.approx([score, score])
    assert quality_scores(docs.limit(0), labels).count() == 0
