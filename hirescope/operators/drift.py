"""Drift of a change feed against the exported table: gaps, values and formats, column by column.

Both tables are first reduced to counts of values. A table's *distance* from another is
half the sum of the differences between the shares of their values: 0 when all shares are
equal, 1 when no value is shared. It equals one less the sum of the smaller shares, so only
values that both tables hold need to meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import blank_to_null, col_of, text_key


def text_form(value: Column) -> Column:
    """A text's form: each run of letters as ``a``, each run of decimal digits as ``9``."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), r"\p{Nd}+", "9")


def value_counts(df: DataFrame, columns: list[str], keys: dict[str, Column] | None = None) -> DataFrame:
    """Rows ``n`` per ``keys``, ``column_name``, ``value`` and ``form``, the last two as short keys.

    All missing values of a column (NULL, empty, only spaces) count together, under empty keys.
    """
    keys = keys or {}
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), col_of(c).alias("text")) for c in columns]))
    text = F.col("cell.text")
    filled = F.when(blank_to_null(text).isNotNull(), text)
    return (
        df.select(*[key.alias(name) for name, key in keys.items()], cells.alias("cell"))
        .select(*keys, "cell.column_name", filled.alias("text"))
        .groupBy(
            *keys,
            "column_name",
            F.coalesce(text_key("text"), F.lit("")).alias("value"),
            F.coalesce(text_key(text_form(F.col("text"))), F.lit("")).alias("form"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _by_kind(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The counts of values and those of forms, one below the other."""
    kinds = F.explode(F.create_map(F.lit("value"), F.col("value"), F.lit("form"), F.col("form")))
    return counts.select(*keys, "column_name", "n", kinds.alias("kind", "key")).groupBy(
        *keys, "column_name", "kind", "key"
    ).agg(F.sum("n").alias("n"))


def drift_report(daily: DataFrame, exported: DataFrame) -> DataFrame:
    """Per day and column: rows, missing shares, and distances of values and forms from the export.

    ``daily`` and ``exported`` are :func:`value_counts`, the first with the key
    ``process_day``, where NULL is a day of its own. Without exported rows, what is
    compared with them is NULL.
    """
    missing = F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0))
    sizes = daily.groupBy("process_day", "column_name").agg(F.sum("n").alias("row_count"), missing.alias("missing"))
    exported_sizes = exported.groupBy("column_name").agg(
        F.sum("n").alias("exported_rows"), missing.alias("exported_missing")
    )
    sizes = sizes.join(exported_sizes, "column_name", "left").withColumnRenamed("process_day", "day")
    known = _by_kind(exported, []).withColumnRenamed("n", "exported_n")
    shared = _by_kind(daily, ["process_day"]).join(known, ["column_name", "kind", "key"], "left")
    same_day = F.col("process_day").eqNullSafe(F.col("day"))
    smaller = F.least(
        F.col("n") / F.col("row_count"), F.coalesce("exported_n", F.lit(0)) / F.col("exported_rows")
    )

    def distance(kind: str) -> Column:
        common = F.sum(F.when(F.col("kind") == kind, smaller))
        return F.when(F.col("exported_rows").isNotNull(), F.greatest(F.lit(0.0), 1 - common))

    per_column = ["day", "column_name", "row_count", "missing", "exported_rows", "exported_missing"]
    return (
        shared.join(sizes.withColumnRenamed("column_name", "name"), same_day & (F.col("column_name") == F.col("name")))
        .groupBy(*per_column)
        .agg(distance("value").alias("value_distance"), distance("form").alias("form_distance"))
        .select(
            F.col("day").alias("process_day"),
            "column_name",
            "row_count",
            (F.col("missing") / F.col("row_count")).alias("missing_share"),
            (F.col("exported_missing") / F.col("exported_rows")).alias("exported_missing_share"),
            "value_distance",
            "form_distance",
        )
    )
