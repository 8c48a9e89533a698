"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept. Its result is written under
the session's shared folder and read back as the next one's input. Columns other than
``doc_id`` and ``text`` pass through. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import jaccard, packing, passages, quality
from hirescope.llm.vocabulary import default_vocabulary_path
from hirescope.sources.files import stored
from hirescope.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    Of rows that repeat an id one is kept. Rows without an id belong to no group and all stay.
    """
    groups = stored(jaccard.similar_groups(docs), "groups")
    kept = groups.filter("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents left without words."""
    return passages.without_repeats(docs, passages.repeated_passages(docs)).filter(F.col("text").rlike(r"\S"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    pieces = packing.token_pieces(docs, SEQUENCE_TOKENS, default_vocabulary_path())
    return packing.pack_pieces(stored(pieces, "pieces"), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
