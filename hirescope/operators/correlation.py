"""Rank correlation within groups, without sorting a group in one task.

Values are counted first. A fixed rule on the value then puts them in ordered buckets;
the buckets' totals tell how many rows lie below each, and only the values inside a
bucket are sorted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALARY = "salary_mid_annual"


def mean_ranks(counts: DataFrame, keys: list[str], value: str, rank: str) -> DataFrame:
    """``keys``, ``value`` and ``rank``: the mean of the places that equal values take in their group.

    ``counts`` has a number of rows ``n`` for combinations of the keys, the value and others.
    """
    bucket = (F.signum(value) * F.floor(F.log1p(F.abs(value)) * 100)).cast("long").alias("bucket")
    values = counts.groupBy(*keys, bucket, value).agg(F.sum("n").alias("n"))
    buckets = values.groupBy(*keys, "bucket").agg(F.sum("n").alias("total"))
    up_to_bucket = Window.partitionBy(*keys).orderBy("bucket")
    below = buckets.select(*keys, "bucket", (F.sum("total").over(up_to_bucket) - F.col("total")).alias("below"))
    up_to_value = Window.partitionBy(*keys, "bucket").orderBy(value)
    last = F.col("below") + F.sum("n").over(up_to_value)
    return values.join(below, [*keys, "bucket"]).select(*keys, value, (last - (F.col("n") - 1) / 2).alias(rank))


def rank_correlations(counts: DataFrame, keys: list[str], one: str, other: str) -> DataFrame:
    """Spearman's correlation of two columns per group, with the rows ``n`` it rests on.

    It is the correlation of mean ranks, null when all values of a column are equal or
    there are fewer than two rows. Keys must not be null.
    """
    ranked = counts.join(mean_ranks(counts, keys, one, "rank_one"), [*keys, one]).join(
        mean_ranks(counts, keys, other, "rank_other"), [*keys, other]
    )
    sizes = counts.groupBy(*keys).agg(F.sum("n").alias("size"))
    middle = (F.col("size") + 1) / 2
    x, y = F.col("rank_one") - middle, F.col("rank_other") - middle
    sums = (
        ranked.join(sizes, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("n") * x * y).alias("xy"),
            F.sum(F.col("n") * x * x).alias("xx"),
            F.sum(F.col("n") * y * y).alias("yy"),
        )
    )
    spread = F.sqrt("xx") * F.sqrt("yy")
    value = F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / spread)))
    return sums.select(*keys, "n", value.alias("rank_correlation"))


def degree_pay_correlation(salaried: DataFrame, ladder: list[str], unspecified: str) -> DataFrame:
    """Whether higher degrees go with higher pay: per job category, and overall with a null category.

    ``ladder`` lists the degrees from lowest to highest. Rows whose degree is ``unspecified``
    don't count. The overall row is there even when no row counts.
    """
    place = F.array_position(F.lit(ladder), F.col("degree_level")).cast("double")
    counts = (
        salaried.filter(F.col("degree_level") != unspecified)
        .groupBy("job_category", place.alias("degree"), SALARY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The row without postings makes sure that the overall group exists.
    none = salaried.sparkSession.range(1).select(
        F.lit(True).alias("overall"), F.lit("").alias("job_category"), F.lit(0.0).alias("degree"),
        F.lit(0.0).alias(SALARY), F.lit(0).cast("long").alias("n"),
    )
    scopes = F.explode(F.array(F.lit(False), F.lit(True))).alias("overall")
    scoped = counts.select(scopes, "*").withColumn("job_category", F.when(~F.col("overall"), F.col("job_category")).otherwise(""))
    found = rank_correlations(scoped.unionByName(none), ["overall", "job_category"], "degree", SALARY)
    return found.select(
        F.when(~F.col("overall"), F.col("job_category")).alias("job_category"),
        F.col("n").alias("posting_count"),
        "rank_correlation",
    )
