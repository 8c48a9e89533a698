"""Description similarity: near-duplicate job pairs and repost chains.

Both work on *distinct descriptions* first (keyed by a SHA-256 of the text), so
a description reposted by many jobs is processed once; jobs are attached to
descriptions only at the end.

Near duplicates use MinHash with banding (locality-sensitive hashing):

* a description's shingles are its distinct runs of 3 consecutive terms;
* its signature is, for each of ``bands * rows`` hash functions, the minimum
  over its shingle hashes;
* two descriptions become candidates when all ``rows`` minima of a band agree. With
  40 bands of 10, that finds 98.9% of the pairs at similarity 0.8 and nearly all above
  0.85, but only 1 in 4000 at 0.3, so the candidates don't outgrow the table;
* the candidates' Jaccard similarity is computed exactly on their whole sets of
  64-bit shingle hashes, and false candidates are dropped;
* where a job of a found pair has several descriptions, all of them are compared, so
  the similarity is the largest of the two jobs.

Repost chains are connected components of the graph that links jobs with the same
description.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import parsing
from hirescope.functions.text import terms
from hirescope.operators.graph import connected_components
from hirescope.sources.files import stored

SHINGLE = 3  #: terms
#: Texts signed at once, few enough for a processor's cache.
BLOCK_TEXTS = 256


def _job_order(job: str) -> Column:
    """Ordering of job ids: as numbers, then ids that are not all digits, as text."""
    num = parsing.job_number(job)
    return F.struct(num.isNull().alias("not_num"), num.alias("num"), F.col(job).alias("text"))


def description_members(raw: DataFrame, job: str = "job_id", text: str = "job_description") -> DataFrame:
    """Distinct ``(did, job_id)``: which jobs use which exact description text."""
    return (
        raw.where(F.col(text).isNotNull())
        .select(F.sha2(F.col(text), 256).alias("did"), F.col(job).alias("job_id"))
        .distinct()
    )


def shingles_of_terms(t: Column, size: int = 3) -> Column:
    """Sorted distinct runs of ``size`` consecutive terms of the term array ``t``, joined
    by spaces; empty when there are fewer than ``size`` terms. ``t`` should be a column
    of an earlier projection, so the tokenizer is not re-run for each element."""
    n = F.size(t)
    windows = F.transform(
        F.sequence(F.lit(0), n - size),
        lambda i: F.concat_ws(" ", *[F.get(t, i + k) for k in range(size)]),
    )
    return F.when(n >= size, F.array_sort(F.array_distinct(windows))).otherwise(
        F.array().cast("array<string>")
    )


def band_keys(described: DataFrame, bands: int, rows: int) -> DataFrame:
    """``did``, ``job_id`` and ``keys``: one hash per band of the MinHash signature of each text's shingles.

    ``described`` has ``words``, the hashes of each text's terms in order. A band's key stands for
    the smallest shingle under each of ``rows`` hash functions. Texts without shingles are left out.
    """
    odd = np.random.default_rng(5).integers(1, 1 << 63, (bands, rows), dtype=np.uint64) | np.uint64(1)
    a, b, c = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, BLOCK_TEXTS):
                batch = whole.slice(begin, BLOCK_TEXTS)
                batch = batch.filter(pc.greater_equal(pc.list_value_length(batch.column("words")), SHINGLE))
                if not batch.num_rows:
                    continue
                sizes = pc.list_value_length(batch.column("words")).to_numpy()
                words = batch.column("words").flatten().to_numpy().view(np.uint64)
                runs = words[:-2] * a + words[1:-1] * b + words[2:] * c
                runs = (runs ^ (runs >> np.uint64(32))) * a
                # Runs that reach into the next text don't count.
                within = np.ones(len(words), dtype=bool)
                ends = np.cumsum(sizes)
                within[ends - 1] = within[ends - 2] = False
                runs = runs[within[:-2]]
                first = np.concatenate([[0], np.cumsum(sizes - 2)[:-1]])
                keys = np.empty((len(sizes), bands), dtype=np.uint64)
                for band, factors in enumerate(odd):
                    key = np.full(len(sizes), band, dtype=np.uint64)
                    for factor in factors:
                        least = np.minimum.reduceat(runs * factor, first)
                        key = (key ^ (key >> np.uint64(29))) * b + least
                    keys[:, band] = key
                lists = pa.array(keys.view(np.int64).tolist(), pa.list_(pa.int64()))
                yield pa.record_batch([batch.column("did"), batch.column("job_id"), lists], names=["did", "job_id", "keys"])

    return described.select("did", "job_id", "words").mapInArrow(sign, "did string, job_id string, keys array<long>")


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """``(did_a, did_b)``, ``did_a < did_b``, of the texts that have a band's key in common.

    Texts travel as numbers. Most keys belong to a single text and leave before texts are paired.
    """
    number = F.xxhash64("did")
    by_key = Window.partitionBy("key")
    keys = signed.select(number.alias("text"), F.explode("keys").alias("key"))
    several = keys.select("text", "key", (F.min("text").over(by_key) < F.max("text").over(by_key)).alias("several"))
    shared = stored(several.where("several").select("text", "key").distinct(), "shared-keys")
    pairs = shared.toDF("a", "key").join(shared.toDF("b", "key"), "key").where("a < b").select("a", "b").distinct()
    texts = signed.select(number.alias("text"), "did").join(shared.select("text").distinct(), "text", "left_semi").distinct()
    texts = stored(texts, "candidate-texts")
    named = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
    return named.select(F.least("x", "y").alias("did_a"), F.greatest("x", "y").alias("did_b"))


def shingle_sets(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``did`` and ``hs``, the hashed shingles, of the texts in ``pairs`` of ``did_a`` and ``did_b``."""
    needed = pairs.select(F.explode(F.array("did_a", "did_b")).alias("did")).distinct()
    split = texts.join(needed, "did", "left_semi").dropDuplicates(["did"]).select("did", terms("text").alias("terms"))
    shingles = split.select("did", shingles_of_terms(F.col("terms"), SHINGLE).alias("shingles"))
    return stored(shingles.select("did", F.transform("shingles", lambda x: F.xxhash64(x)).alias("hs")), "description-shingles")


def _jaccard(a: str, b: str) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter.cast("double") / (F.size(a) + F.size(b) - inter).cast("double")


def exact_similarity(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``similarity`` of the texts ``did_a`` and ``did_b`` to ``pairs``."""
    sets = shingle_sets(texts, pairs)
    a = sets.select(F.col("did").alias("did_a"), F.col("hs").alias("set_a"))
    b = sets.select(F.col("did").alias("did_b"), F.col("hs").alias("set_b"))
    with_sets = pairs.join(a, "did_a").join(b, "did_b")
    return with_sets.withColumn("similarity", _jaccard("set_a", "set_b")).drop("set_a", "set_b")


def near_duplicate_jobs(
    raw: DataFrame,
    threshold: float = 0.8,
    bands: int = 40,
    rows_per_band: int = 10,
    job: str = "job_id",
    text: str = "job_description",
) -> DataFrame:
    """Pairs of different jobs whose descriptions have Jaccard similarity >= ``threshold``:
    ``(job_a, job_b, similarity)`` with ``job_a`` the numerically smaller id and the
    similarity the largest over the two jobs' descriptions.

    Only the texts of candidate pairs are made into sets of shingles, so what is stored
    and shuffled for each description stays small.
    """
    texts = raw.where(F.col(text).isNotNull()).select(
        F.sha2(F.col(text), 256).alias("did"), F.col(job).alias("job_id"), F.col(text).alias("text")
    )
    words = F.transform(terms("text"), lambda term: F.xxhash64(term)).alias("words")
    signed = stored(band_keys(texts.select("did", "job_id", words), bands, rows_per_band), "description-keys")
    members = signed.select("did", "job_id").distinct()
    candidates = stored(candidate_pairs(signed), "candidate-pairs")
    similar = stored(exact_similarity(candidates, texts).where(F.col("similarity") >= threshold), "similar-descriptions")

    ma = members.select(F.col("did").alias("did_a"), F.col("job_id").alias("j1"))
    mb = members.select(F.col("did").alias("did_b"), F.col("job_id").alias("j2"))
    across = similar.join(ma, "did_a").join(mb, "did_b").select("j1", "j2", "similarity")
    # Jobs sharing one exact description: similarity 1 (its shingle set is non-empty).
    m1 = members.select("did", F.col("job_id").alias("j1"))
    m2 = members.select("did", F.col("job_id").alias("j2"))
    same = m1.join(m2, "did").select("j1", "j2", F.lit(1.0).alias("similarity"))
    in_order = _job_order("j1") < _job_order("j2")
    first, second = (F.when(in_order, F.col(x)).otherwise(F.col(y)) for x, y in [("j1", "j2"), ("j2", "j1")])
    pairs = across.unionByName(same).where("j1 != j2").groupBy(first.alias("job_a"), second.alias("job_b"))
    found = stored(pairs.agg(F.max("similarity").alias("similarity")), "similar-jobs")

    # A pair's best descriptions may have been missed where a weaker pair of them was found.
    several = members.groupBy("job_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("job_id")
    unsure = found.where("similarity < 1").select("job_a", "job_b")
    unsure = unsure.join(several.toDF("job_a"), "job_a", "left_semi").unionByName(
        unsure.join(several.toDF("job_b"), "job_b", "left_semi")
    )
    descriptions = unsure.distinct().join(ma.withColumnRenamed("j1", "job_a"), "job_a")
    descriptions = descriptions.join(mb.withColumnRenamed("j2", "job_b"), "job_b")
    compared = exact_similarity(stored(descriptions, "compared-descriptions"), texts).select("job_a", "job_b", "similarity")
    return found.union(compared).groupBy("job_a", "job_b").agg(F.max("similarity").alias("similarity"))


def repost_chains(raw: DataFrame, job: str = "job_id", text: str = "job_description") -> DataFrame:
    """``(job_id, chain_id, chain_size)`` for every job in a chain of two or more jobs
    linked through identical descriptions; ``chain_id`` is the chain's smallest job id
    (as a number). Each job is linked to the smallest one with the same description, so
    a description used by very many jobs gives no more links than jobs."""
    members = stored(
        description_members(raw, job, text).select("did", _job_order("job_id").alias("own")),
        "description-jobs",
    )
    firsts = stored(members.groupBy("did").agg(F.min("own").alias("first")), "description-firsts")
    chains = connected_components(members.join(firsts, "did"), "own", "first")
    sizes = chains.groupBy("component").agg(F.count(F.lit(1)).alias("chain_size"))
    return chains.join(sizes, "component").select(
        F.col("node.text").alias("job_id"), F.col("component.text").alias("chain_id"), "chain_size"
    )
