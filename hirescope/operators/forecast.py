"""Forecasting monthly postings per agency.

An agency's level is its mean over the two years before the forecast. Growth from one of
these years to the next and the share of each calendar month are taken from all agencies
together, since one agency has too few postings to tell them from chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.operators.lookups import resolve_agency

YEAR = 12
#: Growth and calendar months only move a forecast when they rest on more postings than this.
PRIOR = 1000


def month_number(day: str | Column) -> Column:
    return F.year(day) * YEAR + F.month(day) - 1


def monthly_openings(postings: DataFrame, agencies: DataFrame) -> DataFrame:
    """``agency_id``, ``month`` (a running number) and ``n``, the distinct postings opened.

    Takes ``posting_date`` as a date; rows without one or without a known agency don't count.
    """
    rows = postings.select("job_id", "posting_type", "agency", month_number("posting_date").alias("month"))
    known = resolve_agency(rows.filter("month IS NOT NULL"), agencies).filter("agency_id IS NOT NULL")
    return (
        known.select("agency_id", "month", "job_id", "posting_type").distinct()
        .groupBy("agency_id", "month").agg(F.count(F.lit(1)).alias("n"))
    )


def damped_ratio(seen: Column, expected: Column) -> Column:
    return (seen + PRIOR) / (expected + PRIOR)


def hiring_forecast(openings: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per agency: the last twelve months as a ``holdout`` and the twelve after them as the ``future``.

    Columns ``agency_id``, ``month`` (its first day), ``split``, ``actual`` and ``predicted``.
    Each year is predicted from the months before it alone. Without openings there are no rows.
    """
    last = openings.agg(F.max("month")).scalar()
    years = F.array(
        F.struct(F.lit("holdout").alias("split"), (last - YEAR).alias("cut")),
        F.struct(F.lit("future").alias("split"), last.alias("cut")),
    )
    past = (
        openings.select("*", F.explode(years).alias("year")).select("agency_id", "month", "n", "year.*")
        .withColumn("age", F.col("cut") - F.col("month")).filter(F.col("age").between(0, 2 * YEAR - 1))
    )
    levels = past.groupBy("split", "agency_id").agg((F.sum("n") / (2 * YEAR)).alias("level"))
    recent, earlier = (F.sum(F.when(F.col("age") < YEAR, F.col("n")).otherwise(0)), F.sum(F.when(F.col("age") >= YEAR, F.col("n")).otherwise(0)))
    # The level is that of a year before the cut, and the forecast half a year after it.
    trend = past.groupBy("split").agg(F.sum("n").alias("total"), F.pow(damped_ratio(recent, earlier), F.lit(1.5)).alias("growth"))
    seasons = past.groupBy("split", (F.col("month") % YEAR).alias("season")).agg(F.sum("n").alias("seen"))

    months = F.sequence(F.col("year.cut") + 1, F.col("year.cut") + YEAR)
    grid = (
        agencies.select("agency_id", F.explode(years).alias("year"))
        .select("agency_id", "year.split", F.explode(months).alias("month"))
        .withColumn("season", F.col("month") % YEAR)
    )
    joined = (
        grid.join(openings, ["agency_id", "month"], "left")
        .join(levels, ["split", "agency_id"], "left")
        .join(trend, "split", "left")
        .join(seasons, ["split", "season"], "left")
    )
    season = damped_ratio(F.coalesce("seen", F.lit(0)), F.col("total") / YEAR)
    return joined.select(
        "agency_id",
        F.make_date(F.floor(F.col("month") / YEAR).cast("int"), (F.col("season") + 1).cast("int"), F.lit(1)).alias("month"),
        "split",
        F.when(F.col("split") == "holdout", F.coalesce("n", F.lit(0))).alias("actual"),
        F.coalesce(F.col("level") * F.col("growth") * season, F.lit(0.0)).alias("predicted"),
    )
