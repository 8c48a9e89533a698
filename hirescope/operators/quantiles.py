"""Percentiles per group: exact nearest-rank, approximate sketches, and IQR outliers.

Exact nearest-rank percentiles need the k-th smallest value of each group,
with k = ceil(p * n / 100). A plain window ordered within each group would sort
a whole category in one task. Instead:

1. values are counted per (group, value), combining repeats map-side;
2. a fixed rule on the value puts them in ordered buckets, each about a percent
   wide;
3. bucket totals (a few hundred rows per group) give each bucket's starting
   rank with a small window;
4. only buckets that hold an answer are looked into: a window per (group, bucket)
   accumulates counts, and the value whose cumulative range covers k is the answer.

Every step is a bounded-memory aggregate or a window over one bucket, so a
category holding a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    percents: dict[str, int],
) -> DataFrame:
    """One row per group: ``n`` (non-NULL values, repeats counted) and one column per
    entry of ``percents`` (name -> integer percent) holding the nearest-rank percentile.

    Results are values that occur in the data; they do not depend on partitioning.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).alias("__v"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    bucket = (F.signum("__v") * F.floor(F.log1p(F.abs("__v")) * 100)).cast("int")
    counts = counts.withColumn("__b", bucket)
    group = Window.partitionBy(*keys)
    up_to = group.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = {name: F.floor((F.lit(int(p)) * F.col("__n") + F.lit(99)) / F.lit(100)) for name, p in percents.items()}

    def covers(rank: Column) -> Column:
        return (F.col("__hi") - F.col("__c") < rank) & (rank <= F.col("__hi"))

    answers = (
        counts.groupBy(*keys, "__b")
        .agg(F.sum("__c").alias("__c"))
        .select(*keys, "__b", "__c", F.sum("__c").over(up_to).alias("__hi"), F.sum("__c").over(group).alias("__n"))
        .where(reduce(Column.__or__, [covers(rank) for rank in ranks.values()]))
        .select(*keys, "__b", "__n", (F.col("__hi") - F.col("__c")).alias("__start"))
    )
    within = Window.partitionBy(*keys, "__b").orderBy("__v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counts.join(answers, keys + ["__b"]).withColumn("__hi", F.col("__start") + F.sum("__c").over(within))
    picks = [F.min(F.when(covers(rank), F.col("__v"))).alias(name) for name, rank in ranks.items()]
    return ranked.groupBy(*keys).agg(F.first("__n").cast("bigint").alias("n"), *picks)


def approx_percentiles(
    df: DataFrame, keys: list[str], value: str, percents: dict[str, int], accuracy: int = 10000
) -> DataFrame:
    """One row per group: exact ``n`` and approximate percentiles from a mergeable
    sketch (rank error about ``n / accuracy``), in one aggregate."""
    names = list(percents)
    qs = F.percentile_approx(value, [percents[k] / 100.0 for k in names], accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), qs.alias("__q")
    )
    return agg.select(*keys, "n", *[F.col("__q")[i].alias(k) for i, k in enumerate(names)])


def iqr_outliers(
    df: DataFrame, key: str, value: str, factor: float = 1.5
) -> DataFrame:
    """Rows whose value lies beyond ``factor`` interquartile ranges outside the
    group's nearest-rank quartiles, with ``q1`` and ``q3`` attached.

    The quartile table has one row per group; the join lets adaptive execution
    broadcast it when its measured size is small and shuffle otherwise.
    """
    quartiles = nearest_rank_percentiles(df, [key], value, {"q1": 25, "q3": 75}).drop("n")
    iqr = F.col("q3") - F.col("q1")
    low = F.col(value) < F.col("q1") - F.lit(factor) * iqr
    high = F.col(value) > F.col("q3") + F.lit(factor) * iqr
    return df.join(quartiles, key).where(low | high)


def pay_dispersion(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per group: ``n``, ``avg_salary``, ``stddev_salary`` (sample), ``cv`` (stddev / average),
    nearest-rank ``q1`` and ``q3`` and their difference ``iqr``.

    Moments come from one aggregate; quartiles from :func:`nearest_rank_percentiles`,
    joined by group (one row per group on each side)."""
    moments = df.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.avg(value).alias("avg_salary"), F.stddev_samp(value).alias("stddev_salary")
    )
    quartiles = nearest_rank_percentiles(df, [key], value, {"q1": 25, "q3": 75})
    return quartiles.join(moments, key).select(
        key,
        "n",
        "avg_salary",
        "stddev_salary",
        (F.col("stddev_salary") / F.col("avg_salary")).alias("cv"),
        "q1",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    )
