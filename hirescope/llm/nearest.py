"""Exact search for the vectors with the largest inner products.

Inner products become distances when each vector gets one more component that brings
all to the same length: the closest vector is then the one with the largest product.
The vectors form an M-tree. Its root parts them into cells around sampled vectors,
large cells are dealt over several parts, and a part holds pages of vectors around
others of its own. Cells and pages know their radius, vectors their distance to the
centre of their page.

A query first visits one part of its closest cell. The worst match found there tells
which cells, pages and vectors can't hold a better one, by the triangle inequality.
Parts are read once for all queries that visit them; queries come in batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.sources.files import stored
from hirescope.sources.tables import read_table

PART_ROWS = 1024
PAGE_ROWS = 32
#: The most cells of the root, which every task knows.
ROOT_CELLS = 256
MOST_TASKS = 4096
QUERY_BATCH = 512


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists of ``width`` numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)


@dataclass(frozen=True)
class Space:
    """Distances between vectors that were brought to the same length."""

    width: int
    square: float  #: that length, squared

    @property
    def slack(self) -> float:
        """Distances are rounded; only vectors further away than this are ruled out."""
        return 1e-6 * self.square**0.5

    def between(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Distances between stored vectors."""
        lift, other_lift = (np.sqrt(np.maximum(self.square - (x**2).sum(1), 0)) for x in (some, others))
        products = some @ others.T + np.outer(lift, other_lift)
        return np.sqrt(np.maximum(2 * (self.square - products), 0))

    def of_products(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Distances of queries to stored vectors, one row of inner products per query."""
        squares = (queries**2).sum(1)[:, None] + self.square - 2 * products
        return np.sqrt(np.maximum(squares, 0))


class Pages:
    """The vectors of one part, in pages around some of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, space: Space):
        self.space = space
        step = max(1, len(ids) // math.ceil(len(ids) / PAGE_ROWS))
        self.centres = vectors[::step]
        distances = space.between(vectors, self.centres)
        page = distances.argmin(1)
        to_centre = distances[np.arange(len(ids)), page]
        order = np.lexsort((to_centre, page))
        self.ids, self.vectors, self.to_centre = ids[order], vectors[order], to_centre[order]
        self.first = np.searchsorted(page[order], np.arange(len(self.centres) + 1))
        self.radius = np.array([self.to_centre[a:b].max(initial=0) for a, b in zip(self.first, self.first[1:])])

    def search(self, own: np.ndarray, queries: np.ndarray, worst: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the ``k`` best matches of each query, at least as good as ``worst``.

        ``own`` holds the queries' ids, which don't match. Free places have the product -inf.
        """
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        products = np.full((len(queries), k), -np.inf)
        worst = worst.copy()
        reach = self.space.of_products(queries, worst[:, None])[:, 0] + self.space.slack
        to_pages = self.space.of_products(queries, queries @ self.centres.T)
        nearest = to_pages - self.radius
        for page in nearest.min(0).argsort():
            asking = np.flatnonzero(nearest[:, page] <= reach)
            if not len(asking):
                continue
            away = to_pages[asking, page]
            begin, end = self.first[page : page + 2]
            inner, outer = (away - reach[asking]).min(), (away + reach[asking]).max()
            end = begin + np.searchsorted(self.to_centre[begin:end], outer, side="right")
            begin += np.searchsorted(self.to_centre[begin:end], inner)
            found = queries[asking] @ self.vectors[begin:end].T
            found[own[asking][:, None] == self.ids[begin:end]] = -np.inf
            better = (found >= worst[asking][:, None]).any(1)
            if not better.any():
                continue
            asking, found = asking[better], found[better]
            all_ids = np.hstack([ids[asking], np.broadcast_to(self.ids[begin:end], found.shape)])
            all_products = np.hstack([products[asking], found])
            best = np.lexsort((all_ids, -all_products))[:, :k]
            ids[asking] = np.take_along_axis(all_ids, best, 1)
            products[asking] = np.take_along_axis(all_products, best, 1)
            worst[asking] = np.maximum(worst[asking], products[asking, -1])
            reach[asking] = self.space.of_products(queries[asking], worst[asking][:, None])[:, 0] + self.space.slack
        return ids, products


def search_parts(entries: DataFrame, visits: DataFrame, space: Space, k: int, tasks: int) -> DataFrame:
    """The best matches in each part for the queries that visit it.

    Columns ``query_id``, ``form`` (tells apart queries with one id), ``vec_id`` and ``score``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, pages = None, [], None
        for batch in batches:
            parts, asks = batch.column("part").to_numpy(), batch.column("worst").is_valid().to_numpy(False)
            cuts = np.flatnonzero((np.diff(parts) != 0) | (np.diff(asks) != 0)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(parts)]):
                if parts[begin] != part:
                    part, held, pages = parts[begin], [], None
                rows = batch.slice(begin, end - begin)
                ids, vectors = rows.column("id").to_numpy(), rows_of(rows.column("vector"), space.width)
                if not asks[begin]:
                    held.append((ids, vectors))
                    continue
                if not held:  # no vector was dealt to this part
                    continue
                pages = pages or Pages(*map(np.concatenate, zip(*held)), space)
                worst, forms = rows.column("worst").to_numpy(), rows.column("form").to_numpy()
                for at in range(0, len(ids), QUERY_BATCH):
                    some = slice(at, at + QUERY_BATCH)
                    found, products = pages.search(ids[some], vectors[some], worst[some], k)
                    query, place = np.nonzero((products > -np.inf) & (products >= worst[some][:, None]))
                    columns = ids[some][query], forms[some][query], found[query, place], products[query, place]
                    yield pa.record_batch(
                        [pa.array(c) for c in columns], names=["query_id", "form", "vec_id", "score"]
                    )

    shared = ["part", "cell", "id", F.xxhash64("vector").alias("form"), "vector"]
    return (
        entries.select(*shared, F.lit(None).cast("double").alias("worst"))
        .union(visits.select(*shared, "worst"))
        .repartition(tasks, "part")
        .sortWithinPartitions("part", F.col("worst").isNotNull(), "cell")
        .mapInArrow(search, "query_id long, form long, vec_id long, score double")
    )


def whole_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Distinct ``id`` and ``vector`` (integers: floor of 256 times each component) of usable rows."""
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & usable)
    return rows.select("id", F.transform("vector", lambda x: F.floor(x * 256)).alias("vector")).distinct()


def best_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Components count
    as the floor of 256 times their value. Equal scores are ranked by id. Rows with the
    query's own id don't match it. Repeated rows count once; an id with several vectors is as many
    rows, or queries. Fewer than ``k`` rows
    come back where there are no more. Rows without id or vector, or with a null or
    non-finite component, take no part. Shorter vectors are filled up with zeros. Scores
    are exact up to 2**53.
    """
    spark = vectors.sparkSession
    plain = stored(whole_vectors(vectors, id_col, vector_col), "whole-vectors")
    asked = stored(whole_vectors(queries, id_col, vector_col), "query-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    sizes = [x.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(square)).first() for x in (plain, asked)]
    count, width = sizes[0][0], max(s[1] or 0 for s in sizes)
    space = Space(width, max(s[2] or 0.0 for s in sizes))
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    plain, asked = (x.withColumn("vector", filled) for x in (plain, asked))

    n_cells = min(ROOT_CELLS, math.ceil(count / PART_ROWS))
    sample = plain.orderBy(F.xxhash64("id", "vector"), "id").limit(n_cells).collect()
    centres = np.array([r["vector"] for r in sample], dtype=np.float64).reshape(len(sample), width)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = space.between(rows_of(batch.column("vector"), width), centres)
            columns = [pa.array(distances.argmin(1).astype(np.int32)), pa.array(distances.min(1))]
            yield pa.record_batch([*batch.columns, *columns], names=["id", "vector", "cell", "to_centre"])

    placed = stored(plain.mapInArrow(place, "id long, vector array<long>, cell int, to_centre double"), "cells")
    cells = stored(
        placed.groupBy("cell").agg(
            F.max("to_centre").alias("radius"), F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("n_parts")
        ),
        "cell-sizes",
    )
    known = cells.orderBy("cell").collect()  # at most ROOT_CELLS rows
    radius = np.full(len(centres), -np.inf)
    radius[[r["cell"] for r in known]] = [r["radius"] for r in known]
    tasks = max(1, min(MOST_TASKS, sum(r["n_parts"] for r in known)))

    def visits(asking: DataFrame, closest_only: bool) -> DataFrame:
        """Queries with the cells that may hold a match as good as ``worst``, or the closest of them."""

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = rows_of(batch.column("vector"), width)
                worst = batch.column("worst").to_numpy()
                distances = space.of_products(rows, rows @ centres.T)
                go = distances - radius <= space.of_products(rows, worst[:, None]) + space.slack
                if closest_only:
                    distances = np.where(radius >= 0, distances, np.inf)
                    go &= np.arange(len(centres)) == distances.argmin(1)[:, None]
                query, cell = np.nonzero(go)
                columns = [*(c.take(pa.array(query)) for c in batch.columns), pa.array(cell.astype(np.int32))]
                yield pa.record_batch(columns, names=["id", "vector", "worst", "cell"])

        routed = asking.select("id", "vector", "worst").mapInArrow(
            route, "id long, vector array<long>, worst double, cell int"
        )
        return routed.join(F.broadcast(cells), "cell")

    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    own_split = F.pmod(F.xxhash64("id", "vector"), F.col("n_parts")).cast("int")
    part = F.xxhash64("cell", "split").alias("part")
    entries = placed.join(F.broadcast(cells), "cell").withColumn("split", own_split).select("*", part)

    unknown = asked.withColumn("worst", F.lit(float("-inf")))
    home = visits(unknown, closest_only=True).withColumn("split", own_split).select("*", part)
    worst = (
        search_parts(entries, home, space, k, tasks)
        .groupBy(F.col("query_id").alias("id"), "form")
        .agg(F.min("score").alias("worst"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == k)
    )
    bounded = (
        asked.withColumn("form", F.xxhash64("vector"))
        .join(worst, ["id", "form"], "left")
        .withColumn("worst", F.coalesce("worst", F.lit(float("-inf"))))
    )
    every_split = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("split")
    others = visits(stored(bounded, "bounded-queries"), closest_only=False).select("*", every_split).select("*", part)
    order = Window.partitionBy("query_id", "form").orderBy(F.desc("score"), "vec_id")
    return (
        search_parts(entries, others, space, k, tasks)
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
    )


def matched_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches in the ``embeddings`` table for each row whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return best_matches(vectors, vectors.filter("vec_id % 50 = 0"))
