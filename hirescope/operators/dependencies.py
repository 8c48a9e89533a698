"""Which columns of a table determine which others, and how many rows break each rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import col_of
from hirescope.sources.files import stored

#: Rows whose value pairs one task counts, so that they fit in its memory.
TASK_ROWS = 100_000


def value_keys(df: DataFrame) -> DataFrame:
    """Per row its number ``row`` and ``keys``: for each column its position ``x`` and a hash ``key`` of the value.

    A 64-bit hash stands for a value, so long texts cost 8 bytes. NULL is a value of its own.
    """
    names = [f"key{x}" for x in range(len(df.columns))]
    hashes = [F.xxhash64(col_of(c).isNull(), col_of(c)).alias(name) for c, name in zip(df.columns, names)]
    # A column each, as Parquet stores repeated values of one column in little space.
    rows = stored(df.select(F.monotonically_increasing_id().alias("row"), *hashes), "value-keys")
    return rows.select("row", F.array(*[F.struct(F.lit(x).alias("x"), F.col(name).alias("key")) for x, name in enumerate(names)]).alias("keys"))


def value_counts(rows: DataFrame) -> DataFrame:
    """For each column ``x`` and value ``key``, its number of rows ``n`` and the first ``row`` with it."""
    values = rows.select("row", F.explode("keys").alias("k")).groupBy("k.x", "k.key")
    return values.agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("row"))


def value_pairs(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Per row, each two columns (``one`` < ``other``) with their values ``a`` and ``b``, if both occur in other rows too.

    Two values can meet more than once only then, so the others leave before pairs are made.
    """
    single = values.where("n = 1").groupBy("row").agg(F.collect_list("x").alias("single"))
    tasks = rows.count() // TASK_ROWS + 1
    repeated = F.filter("keys", lambda k: ~F.array_contains(F.coalesce("single", F.array().cast("array<int>")), k["x"]))
    left = rows.join(single, "row", "left").select("row", repeated.alias("keys")).repartition(tasks, "row")
    first = left.select("keys", F.explode("keys").alias("a"))
    both = first.select("a", F.explode("keys").alias("b")).where("a.x < b.x")
    pair = [F.col("a.x").alias("one"), F.col("b.x").alias("other"), F.col("a.key").alias("a"), F.col("b.key").alias("b")]
    return both.select(*pair)


def column_dependencies(df: DataFrame) -> DataFrame:
    """For every ordered pair of different columns, the rows that keep one from determining the other.

    ``error_rows`` are the fewest rows to remove so that equal ``determinant`` values
    always come with equal ``dependent`` values; ``unaided_error_rows`` the fewest that
    leave a single ``dependent`` value. An empty table gives zeros.

    The rows to keep for one determinant value are those of its most frequent dependent
    value. That is one row for each value, plus what the pairs found more than once add.
    """
    rows = value_keys(df)
    values = stored(value_counts(rows), "column-values")

    def way(*fields: str) -> Column:
        return F.struct(*[F.col(field).alias(name) for field, name in zip(fields, ("x", "y", "key"))])

    pairs = value_pairs(rows, values).groupBy("one", "other", "a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ways = F.explode(F.array(way("one", "other", "a"), way("other", "one", "b"))).alias("way")
    most = pairs.select("n", ways).groupBy("way.x", "way.y", "way.key").agg(F.max("n").alias("n"))
    repeats = most.groupBy("x", "y").agg(F.sum(F.col("n") - 1).alias("repeats"))
    names = df.columns
    ordered = [(x, y, names[x], names[y]) for x in range(len(names)) for y in range(len(names)) if x != y]
    grid = df.sparkSession.createDataFrame(ordered, "x int, y int, determinant string, dependent string")
    own = values.groupBy("x").agg(F.count(F.lit(1)).alias("values"), F.sum("n").alias("rows"), F.max("n").alias("largest"))
    known = grid.join(own.drop("largest"), "x", "left").join(own.select(F.col("x").alias("y"), "largest"), "y", "left")
    none = F.lit(0).cast("bigint")
    return known.join(repeats, ["x", "y"], "left").select(
        "determinant",
        "dependent",
        F.coalesce("values", none).alias("determinant_values"),
        F.coalesce(F.col("rows") - F.col("values") - F.coalesce("repeats", none), none).alias("error_rows"),
        F.coalesce(F.col("rows") - F.col("largest"), none).alias("unaided_error_rows"),
    )
