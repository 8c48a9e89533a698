from __future__ import annotations

import math

import numpy as np
import pytest

from hirescope.llm import nearest
from hirescope.llm.nearest import best_matches, matched_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, part int"


def expected_matches(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Ranked matches from comparing every query with every row."""
    found = []
    for query, asked in queries:
        products = [
            (-sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(asked, vector)), i)
            for i, vector in rows
            if i != query
        ]
        found += [(query, rank, i, -p) for rank, (p, i) in enumerate(sorted(products)[:k], 1)]
    return sorted(found)


def made_vectors(n: int, seed: int) -> list[tuple[int, list[float]]]:
    """Clusters, vectors of other lengths, and a third of all rows alike."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, 8))
    vectors = centres[draw.integers(0, 6, n)] + draw.normal(size=(n, 8)) * 0.1
    vectors *= draw.choice([0.1, 1, 1, 3], size=(n, 1))
    vectors[::3] = centres[0]
    return list(enumerate(vectors.astype(np.float32).tolist()))


@pytest.mark.parametrize("part_rows", [1024, 60])
def test_matches_equal_those_of_comparing_all(spark, monkeypatch, part_rows):
    monkeypatch.setattr(nearest, "PART_ROWS", part_rows)
    rows = made_vectors(900, 3)
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    found = best_matches(vectors, vectors.filter("vec_id % 20 = 0"))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected_matches(rows, rows[::20], 5)


def test_unusable_and_repeated_rows(spark):
    usable = [(0, [1.0, 0.5]), (1, [1.0]), (2, [-1.0, 0.0]), (3, [])]
    unusable = [(4, None), (5, [1.0, None]), (6, [math.nan, 1.0]), (7, [math.inf, 1.0]), (None, [1.0, 1.0])]
    rows = [(i, v, None, None) for i, v in [*usable, usable[0], usable[1], *unusable]]
    vectors = spark.createDataFrame(rows, SCHEMA)
    filled = [(i, [*v, 0.0, 0.0][:2]) for i, v in usable]
    found = sorted(map(tuple, best_matches(vectors, vectors).collect()))
    assert found == expected_matches(filled, filled, 5)
    assert best_matches(vectors.limit(0), vectors).count() == 0
    assert best_matches(vectors, vectors.limit(0)).count() == 0


def test_whole_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found = sorted(map(tuple, matched_vectors(spark, sf0001).collect()))
    assert found == expected_matches(rows, [r for r in rows if r[0] % 50 == 0], 5)
