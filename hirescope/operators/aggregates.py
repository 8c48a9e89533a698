"""Grouped reports over the analysis table: volumes, cross-tabs, roll-ups, ranks and gaps.

All of them are hash aggregates with a map-side partial step, so a hot agency
or category is combined before the shuffle. Windows run only over already
aggregated rows (one per group and day or year), never over raw postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import parsing
from hirescope.functions.text import blank_to_null

SALARY = "salary_mid_annual"


def postings_per_month(analysis: DataFrame) -> DataFrame:
    """Rows per (posting_year, posting_month, posting_type); undated rows are left out."""
    return (
        analysis.where(F.col("posting_date").isNotNull())
        .groupBy("posting_year", "posting_month", "posting_type")
        .agg(F.count(F.lit(1)).alias("posting_count"))
    )


def salary_band_by_category(analysis: DataFrame) -> DataFrame:
    """Rows per (job_category, salary_band); counts sum to the input row count."""
    return analysis.groupBy("job_category", "salary_band").agg(
        F.count(F.lit(1)).alias("posting_count")
    )


def agency_category_rollup(salaried: DataFrame) -> DataFrame:
    """Average salary and row count per (agency, category), per agency and in total.

    ``grouping_level`` tells a subtotal's NULL apart from a NULL agency or category.
    """
    rolled = salaried.rollup("agency", "job_category").agg(
        F.avg(SALARY).alias("avg_salary"),
        F.count(F.lit(1)).alias("posting_count"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "agency_category")
        .when(F.col("gid") == 1, "agency")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("grouping_level"), "agency", "job_category", "avg_salary", "posting_count"
    )


def positions_by_agency(raw: DataFrame) -> DataFrame:
    """Rows, total parsed positions and rows with unreadable positions, per cleaned agency."""
    n = parsing.digits_int("num_of_positions")
    return (
        raw.select(blank_to_null("agency").alias("agency"), n.alias("n"))
        .groupBy("agency")
        .agg(
            F.count(F.lit(1)).alias("posting_count"),
            F.coalesce(F.sum(F.col("n").cast("bigint")), F.lit(0)).cast("bigint").alias("total_positions"),
            F.count_if(F.col("n").isNull()).cast("bigint").alias("unknown_positions"),
        )
    )


def full_time_share_by_category(analysis: DataFrame) -> DataFrame:
    """Full-time, part-time and unknown rows per category, and the full-time share."""
    agg = analysis.groupBy("job_category").agg(
        F.count_if(F.col("is_full_time") == 1).cast("bigint").alias("full_time"),
        F.count_if(F.col("is_full_time") == 0).cast("bigint").alias("part_time"),
        F.count_if(F.col("is_full_time").isNull()).cast("bigint").alias("unknown"),
    )
    known = F.col("full_time") + F.col("part_time")
    return agg.withColumn(
        "full_time_share",
        F.when(known > 0, F.col("full_time").cast("double") / known.cast("double")),
    )


def salary_histogram(salaried: DataFrame, width: float = 10000.0) -> DataFrame:
    """Rows per fixed-width pay bin ``[bin_start, bin_start + width)``."""
    start = F.col(SALARY) - F.pmod(F.col(SALARY), F.lit(width))
    return salaried.groupBy(start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("posting_count")
    )


def salary_yoy_by_category(salaried: DataFrame) -> DataFrame:
    """Average salary per (category, year) with the previous calendar year's average
    and the relative change. The window runs over the aggregated rows only."""
    yearly = (
        salaried.where(F.col("posting_year").isNotNull())
        .groupBy("job_category", "posting_year")
        .agg(F.avg(SALARY).alias("avg_salary"), F.count(F.lit(1)).alias("posting_count"))
    )
    prior_year = (
        Window.partitionBy("job_category").orderBy("posting_year").rangeBetween(-1, -1)
    )
    with_prev = yearly.withColumn("prev_avg_salary", F.max("avg_salary").over(prior_year))
    return with_prev.withColumn(
        "yoy_change", F.col("avg_salary") / F.col("prev_avg_salary") - F.lit(1.0)
    )


def agency_pay_rank_in_category(salaried: DataFrame) -> DataFrame:
    """Average salary per (category, agency) and its dense rank within the category."""
    per = salaried.groupBy("job_category", "agency").agg(
        F.avg(SALARY).alias("avg_salary"), F.count(F.lit(1)).alias("posting_count")
    )
    w = Window.partitionBy("job_category").orderBy(F.col("avg_salary").desc())
    return per.withColumn("pay_rank", F.dense_rank().over(w).cast("int"))


def internal_external_pay_gap(salaried: DataFrame) -> DataFrame:
    """Per job with salaried Internal and External rows: both averages and their gap."""
    t = F.col("posting_type")
    per_job = salaried.where(t.isin("Internal", "External")).groupBy("job_id").agg(
        F.avg(F.when(t == "Internal", F.col(SALARY))).alias("internal_avg"),
        F.avg(F.when(t == "External", F.col(SALARY))).alias("external_avg"),
    )
    return per_job.where(
        F.col("internal_avg").isNotNull() & F.col("external_avg").isNotNull()
    ).withColumn("gap", F.col("external_avg") - F.col("internal_avg"))
