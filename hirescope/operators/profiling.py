"""Profiling of a raw table: shape, missing values, cardinalities and a preview.

Every profile is a DataFrame, computed in one scan. Column names come from the
data, so they are back-quoted and may hold spaces, dots, ``/`` or ``#``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import col_of, text_key


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` (repeats counted) and ``column_count``."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def _missing(c: str):
    """NULL, or empty once cast to string and trimmed of U+0020 spaces."""
    return col_of(c).isNull() | (F.trim(col_of(c).cast("string")) == F.lit(""))


def missing_counts(df: DataFrame) -> DataFrame:
    """``(column_name, missing_count)`` for every column, from one aggregate."""
    names = df.columns
    aliases = [f"c{i}" for i in range(len(names))]
    wide = df.agg(*[F.count_if(_missing(c)).alias(a) for c, a in zip(names, aliases)])
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(a).alias("missing_count"))
                for c, a in zip(names, aliases)
            ]
        )
    )
    return wide.select(stack.alias("s")).select("s.column_name", "s.missing_count")


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, distinct_count)``: exact distinct raw values, NULL counting as one.

    Computed as a cardinality profile (see :func:`column_profile`), so all
    columns share one scan and one shuffle.
    """
    return column_profile(df.select(*[col_of(c) for c in columns])).select(
        "column_name", "distinct_count"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: ``position``, ``row_count``, ``missing_count`` and ``distinct_count``.

    The table is unpivoted into ``(position, value key)`` pairs and aggregated
    by pair, so distinct values are counted with map-side combining (a value
    held by a third of the rows is reduced before the shuffle), then summed per
    column. One scan of the input; two small shuffles.
    """
    names = df.columns
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    col_of(c).cast("string").alias("value"),
                )
                for i, c in enumerate(names)
            ]
        )
    )
    # A cell travels as a short key, so long free text costs ~70 bytes in the
    # shuffle. Missing is decided on the value before hashing.
    v = F.col("cell.value")
    missing_cell = v.isNull() | (F.trim(v) == F.lit(""))
    per_value = (
        df.select(cells.alias("cell"))
        .select("cell.position", text_key(v).alias("key"), missing_cell.alias("missing"))
        .groupBy("position", "key", "missing")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    missing = F.col("missing")
    per_column = per_value.groupBy("position").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(missing, F.col("n")).otherwise(F.lit(0))).alias("missing_count"),
        F.count(F.lit(1)).alias("distinct_count"),
    )
    # One row per input column: schema metadata, bounded by the column count.
    columns = df.sparkSession.createDataFrame(
        [(i + 1, c) for i, c in enumerate(names)], "position int, column_name string"
    )
    return columns.join(F.broadcast(per_column), "position", "left").select(
        "column_name",
        F.col("position").cast("int").alias("position"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.col("missing_count"), F.lit(0)).cast("bigint").alias("missing_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct raw values of one column, NULL included, compared exactly."""
    return df.select(col_of(column).alias(column)).distinct()


def preview_rows(df: DataFrame, columns: list[str], n: int = 5) -> DataFrame:
    """Any ``n`` raw rows of the given columns."""
    return df.select(*[col_of(c) for c in columns]).limit(n)
