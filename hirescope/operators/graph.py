"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.sources.files import stored


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that can be reached.

    Nodes without an edge to another node don't appear. Each pass points every node
    at its smallest neighbour, follows the pointers to their ends by repeated
    doubling and merges each tree into its root. Every tree of two or more nodes
    becomes one, so few passes are needed for most graphs and long chains; it ends
    when no edge joins different trees.
    """
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).filter("a <> b")
    open_edges = stored(pairs.union(pairs.select("b", "a")).distinct(), "edges")
    labels = None
    while labels is None or not open_edges.isEmpty():
        smallest = open_edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        roots = follow_pointers(smallest.select("node", F.least("node", "b").alias("root")))
        if labels is None:
            labels = roots.withColumnRenamed("root", "component")
        else:
            merged = labels.join(roots, labels["component"] == roots["node"], "left")
            labels = stored(
                merged.select(labels["node"], F.coalesce("root", "component").alias("component")),
                "components",
            )
        open_edges = stored(
            open_edges.join(roots.toDF("a", "root_a"), "a")
            .join(roots.toDF("b", "root_b"), "b")
            .filter("root_a <> root_b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
            .distinct(),
            "edges",
        )
    return labels


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Replace each ``root`` by the root's own root until nothing changes."""
    pointers = stored(pointers, "pointers")
    while True:
        above = pointers.toDF("root", "top")
        jumped = stored(
            pointers.join(above, "root").select(
                "node", F.col("top").alias("root"), (F.col("top") != F.col("root")).alias("moved")
            ),
            "pointers",
        )
        pointers = jumped.drop("moved")
        if jumped.filter("moved").isEmpty():
            return pointers
