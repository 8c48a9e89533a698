"""The pipeline's stages on a small corpus with odd rows. All texts are made up for the test."""

import random

import pytest
from test_quality import made_documents

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cuts string"


def sentences(draw, n):
    words = ["".join(draw.choices("abcdeé", k=draw.randint(3, 7))) for _ in range(n)]
    return ". ".join(" ".join(words[j : j + 9]).capitalize() for j in range(0, n, 9)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    draw = random.Random(1)
    labelled = [(i + 1000, text, quality) for i, text, quality in made_documents(400)]
    whole, shared = sentences(draw, 300), sentences(draw, 80)
    texts = [
        (1, whole), (1, whole), (2, whole + " Bad."), (None, whole), (None, sentences(draw, 40)),
        (3, f"{sentences(draw, 90)} {shared}"), (4, f"{shared} {sentences(draw, 90)}"),
        (5, None), (6, "Buy!! " * 50),
    ]
    rows = [(i, text, "en", "web", len(text or ""), "extra") for i, text in texts + [(i, t) for i, t, _ in labelled]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, q) for i, _, q in labelled], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, whole, shared


def test_each_stage_keeps_what_it_should(spark, tables):
    folder, whole, shared = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = "doc_id IS NULL OR doc_id < 1000"
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema, name
        rows = kept.filter(known).collect()
        ids = [row.doc_id for row in rows]
        if name == "quality classifier":
            assert ids.count(1) == 2 and ids.count(None) == 2 and 6 not in ids
        else:
            assert sorted(i for i in ids if i and i < 5) == [1, 3, 4] and ids.count(None) == 2
        path = f"{folder}/{name.replace(' ', '-')}"
        kept.write.parquet(path)
        docs = spark.read.parquet(path)
    texts = {row.doc_id: row for row in docs.filter("doc_id < 1000").collect()}
    assert shared in texts[3].text and shared not in texts[4].text
    assert texts[4].n_chars == len(texts[4].text) and texts[4].cuts == "extra"
    packed = corpus_pipeline.STAGES[3][1](spark, docs, folder)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == {
        row.doc_id for row in docs.select("doc_id").distinct().collect()
    }


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
