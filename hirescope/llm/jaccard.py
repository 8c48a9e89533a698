"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

Documents meet in tiles: a tile holds documents of similar set size that share a
combination of minimal hashes. In a tile, a bitmap of hashed n-grams bounds from
above what two sets can share; only pairs that may reach the threshold are
compared exactly, by intersecting their sorted sets.

Groups of near copies can be large, so the pairs in a tile are not all compared. A
first pass compares each document with the smallest one of its tiles, a second with
one drawn at random. The last pass goes through all pairs, but only of documents that
are still in different groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.words import blocks, find_words, mix, shingle_hashes, shingle_sets
from hirescope.operators.graph import connected_components
from hirescope.sources.files import stored
from hirescope.sources.tables import read_table

#: Two sets share a tile when all minimal hashes of one of the bands agree. At a
#: similarity of 0.8, 52 bands of 5 miss a pair with a chance of 1 in a billion.
#: Documents that share no more than a passage seldom meet.
BANDS, BAND_ROWS = 52, 5
BITS = 1024  #: of a bitmap signature

SET_SCHEMA = "id long, n_shingles long, digest binary, bands array<long>, bits array<long>"


def describe_sets(texts: list[str | None], size: int) -> Iterator[pa.RecordBatch]:
    """Set size, digest, band hashes and bitmap of each text's n-grams."""
    factors = np.random.default_rng(7).integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)
    for _, block in blocks(texts):
        hashes, first = shingle_hashes(find_words(block), size)
        counts, digests = [], []
        for begin, end in zip(first, first[1:]):
            distinct = np.unique(hashes[begin:end])
            counts.append(len(distinct))
            digests.append(hashlib.blake2b(distinct.tobytes(), digest_size=16).digest())
        owner = np.repeat(np.arange(len(block)), np.diff(first))
        marks = np.zeros((len(block), BITS), dtype=bool)
        marks[owner, hashes % np.uint64(BITS)] = True
        filled = np.flatnonzero(np.diff(first))
        bands = np.zeros((len(block), BANDS), dtype=np.uint64)
        if len(filled):
            for i, factor in enumerate(factors):
                least = np.minimum.reduceat(hashes * factor, first[filled])
                bands[filled, i % BANDS] = mix(bands[filled, i % BANDS] + least, i % BANDS + 1)
        yield pa.record_batch(
            [
                pa.array(counts, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(bands.view(np.int64).tolist(), pa.list_(pa.int64())),
                pa.array(np.packbits(marks, axis=1).view(np.int64).tolist(), pa.list_(pa.int64())),
            ],
            names=["n_shingles", "digest", "bands", "bits"],
        )


def document_sets(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for part in describe_sets(batch.column("text").to_pylist(), size):
                ids = batch.column("id").slice(begin, part.num_rows)
                begin += part.num_rows
                yield pa.record_batch([ids, *part.columns], names=["id", *part.schema.names])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(describe, SET_SCHEMA)


def could_reach(threshold: int) -> Column:
    """Whether the sizes and bitmaps of sets ``a`` and ``b`` leave the threshold possible.

    A bit set for one set only stands for at least one n-gram that the other lacks.
    """

    def only(this: str, other: str) -> Column:
        pairs = [(F.col(f"bits_{this}")[i], F.col(f"bits_{other}")[i]) for i in range(BITS // 64)]
        return reduce(Column.__add__, [F.bit_count(x.bitwiseAND(F.bitwise_not(y))) for x, y in pairs])

    shared = F.least(F.col("n_a") - only("a", "b"), F.col("n_b") - only("b", "a"))
    return shared * (100 + threshold) >= (F.col("n_a") + F.col("n_b")) * threshold


def verified_links(pairs: DataFrame, texts: DataFrame, threshold: int, size: int) -> DataFrame:
    """Keep pairs whose sets have at least ``threshold`` percent of their union in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            lefts = shingle_sets(batch.column("text_a").to_pylist(), size)
            rights = shingle_sets(batch.column("text_b").to_pylist(), size)
            for left, right in zip(lefts, rights):
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= threshold * (len(left) + len(right) - shared))
            mask = pa.array(keep, pa.bool_())
            yield pa.record_batch([batch.column("a").filter(mask), batch.column("b").filter(mask)], names=["a", "b"])

    involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = stored(texts.join(involved, "id", "left_semi"), "compared-texts")
    return (
        pairs.join(needed.toDF("a", "text_a"), "a")
        .join(needed.toDF("b", "text_b"), "b")
        .mapInArrow(compare, "a long, b long")
    )


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: int = 80,
    size: int = 5,
) -> DataFrame:
    """Group documents linked by similar sets of ``size``-word n-grams.

    Two documents link when their sets share at least ``threshold`` percent of their
    union. Columns: the id column, ``n_shingles`` (set size) and ``component_id``,
    the smallest id reachable by links. A text of fewer words has one n-gram of all
    of them. A null text or one without words has none, and links with nothing.
    Rows that repeat an id are kept and share a group if their texts link. A row
    with a null id has a null component.
    """
    sets = stored(document_sets(docs, id_col, text_col, size), "sets")
    # Equal sets are one class, compared once under its smallest id.
    filled = sets.filter("n_shingles > 0 AND id IS NOT NULL")
    classes = stored(filled.groupBy("digest").agg(F.min("id").alias("id")), "classes")
    own = stored(filled.join(classes, ["digest", "id"], "left_semi").dropDuplicates(["digest"]), "class-sets")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    keys = own.select("id", F.explode("bands").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "tiles")
    tiles = stored(keys.join(shared, "key").select("key", "id"), "tile-members")

    # Only documents that share a tile are ever compared; the others' texts are left behind here.
    texts = stored(texts.join(tiles.select("id").distinct(), "id", "left_semi"), "tile-texts")

    links, groups = None, None
    for choose in (pairs_with_smallest, pairs_with_any, pairs_in_bands):
        pairs = choose(open_tiles(tiles, groups), own, threshold)
        near = verified_links(stored(pairs.distinct(), "candidates"), texts, threshold, size)
        links = stored(links.union(near) if links else near, "links")
        groups = connected_components(links, "a", "b")

    component = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "digest", F.coalesce("component", "id").alias("component_id")
    )
    return sets.join(stored(component, "class-groups"), "digest", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def open_tiles(tiles: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Members of the tiles that hold documents of different groups, with their group."""
    if groups is None:
        return tiles.withColumn("component", F.col("id"))
    placed = tiles.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component")
    )
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return stored(placed.join(mixed.filter("low < high").select("key"), "key", "left_semi"), "open-tiles")


def possible(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``a``, ``b`` that may reach the threshold."""
    described = sets.select("id", "n_shingles", "bits")
    return (
        pairs.distinct()
        .join(described.toDF("a", "n_a", "bits_a"), "a")
        .join(described.toDF("b", "n_b", "bits_b"), "b")
        .filter(could_reach(threshold))
        .select("a", "b")
    )


def pairs_with_smallest(members: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Each document with the smallest of each tile, which is mostly the same one."""
    smallest = stored(members.groupBy("key").agg(F.min("id").alias("a")), "smallest")
    pairs = members.join(smallest, "key").filter("id <> a").select("a", F.col("id").alias("b"))
    return possible(pairs, sets, threshold)


def pairs_with_any(members: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Each document with one of another group in each tile, a different one in most tiles."""
    chance = F.xxhash64("key", "id")
    drawn = stored(
        members.groupBy("key").agg(F.min_by("id", chance).alias("a"), F.min_by("component", chance).alias("of")),
        "drawn",
    )
    pairs = members.join(drawn, "key").filter("component <> of")
    return possible(pairs.select(F.least("id", "a").alias("a"), F.greatest("id", "a").alias("b")), sets, threshold)


def pairs_in_bands(members: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """All pairs of a tile that are in different groups and may reach the threshold.

    Tiles are banded by set size: neighbouring bands hold all sizes that can link.
    """
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / threshold))
    banded = stored(
        members.join(sets.select("id", "n_shingles", "bits", band.alias("band")), "id").select(
            "key", "band", "id", "component", "n_shingles", "bits"
        ),
        "banded-tiles",
    )
    larger = banded.toDF("key", "band", "b", "component_b", "n_b", "bits_b")
    smaller = banded.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    smaller = smaller.toDF("key", "band", "a", "component_a", "n_a", "bits_a")
    apart = (F.col("component_a") != F.col("component_b")) & (
        (F.col("n_a") < F.col("n_b")) | (F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b"))
    )
    same_tile = (smaller["key"] == larger["key"]) & (smaller["band"] == larger["band"])
    return smaller.join(larger, same_tile & apart & could_reach(threshold)).select("a", "b")


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the ``documents`` table by links of at least 80 percent over 5-word n-grams."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
