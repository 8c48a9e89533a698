"""Day-by-day views: postings open on each day and trailing 90-day posting counts.

Neither explodes a posting into its days. Open postings are counted with +1/-1
events at interval edges and a running sum over the calendar (one row per day,
so the calendar table is bounded by the date range, not by the data volume).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.schema import POSTING_KEY


def open_postings_by_day(dated: DataFrame, start: str = "posting_date", end: str = "post_until") -> DataFrame:
    """Distinct postings open on each day from the first opening to the last closing.

    A posting is open on day d when one of its rows has ``start <= d <= end``.
    Overlapping intervals of the same posting are first merged (a window per
    posting over its distinct intervals, a handful of versions each), so a
    posting is never counted twice on a day. Days with no open posting are
    included with 0.
    """
    intervals = (
        dated.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
        .select(*POSTING_KEY, F.col(start).alias("s"), F.col(end).alias("e"))
        .distinct()
    )
    by_start = Window.partitionBy(*POSTING_KEY).orderBy("s", "e")
    reach = F.max("e").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    islands = (
        intervals.withColumn("new_island", (reach.isNull() | (F.col("s") > F.date_add(reach, 1))).cast("int"))
        .withColumn("island", F.sum("new_island").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*POSTING_KEY, "island")
        .agg(F.min("s").alias("s"), F.max("e").alias("e"))
    )
    deltas = (
        islands.select(F.explode(F.array(
            F.struct(F.col("s").alias("day"), F.lit(1).alias("d")),
            F.struct(F.date_add("e", 1).alias("day"), F.lit(-1).alias("d")),
        )).alias("x"))
        .groupBy(F.col("x.day").alias("day"))
        .agg(F.sum("x.d").alias("delta"))
    )
    bounds = islands.agg(F.min("s").alias("lo"), F.max("e").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(deltas, "day", "left")
        .withColumn("open_postings", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint"))
        .select("day", "open_postings")
    )


def rolling_agency_postings(dated: DataFrame, days: int = 90, agency: str = "agency", date: str = "posting_date") -> DataFrame:
    """Per (agency, posting_day) with rows: rows that day and rows in the trailing
    ``days`` days (that day included). The range window runs over daily counts."""
    daily = (
        dated.where(F.col(date).isNotNull())
        .groupBy(F.col(agency).alias("agency"), F.col(date).alias("posting_day"))
        .agg(F.count(F.lit(1)).alias("postings_on_day"))
    )
    trailing = (
        Window.partitionBy("agency")
        .orderBy(F.unix_date("posting_day"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.withColumn("postings_90d", F.sum("postings_on_day").over(trailing).cast("bigint"))


def posting_lifetime(dated: DataFrame, category: str = "job_category") -> DataFrame:
    """Per category: rows with a posting date and a closing date not before it, the
    average and longest days between the two, and the share of those rows still
    open on their export day (closing date on or after ``process_date``)."""
    valid = dated.where(
        F.col("posting_date").isNotNull()
        & F.col("post_until").isNotNull()
        & (F.col("post_until") >= F.col("posting_date"))
    )
    days = F.datediff("post_until", "posting_date")
    n = F.count(F.lit(1))
    return valid.groupBy(category).agg(
        n.alias("postings"),
        F.avg(days).alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
        (F.count_if(F.col("post_until") >= F.col("process_date")) / n).alias("open_share"),
    )


def agency_posting_churn(dated: DataFrame, agency: str = "agency") -> DataFrame:
    """Per (agency, month): distinct postings opened (posting date in the month) and
    closing (closing date in the month). ``month`` is the month's first day.

    Each row yields up to two events (open, close) in one pass; distinct
    postings are counted per event kind in one aggregate, so versions and
    repeats of a posting count once per month."""
    posting = F.struct(*POSTING_KEY)
    events = dated.select(
        F.col(agency).alias("agency"),
        posting.alias("p"),
        F.explode(
            F.array(
                F.struct(F.trunc("posting_date", "month").alias("month"), F.lit("open").alias("kind")),
                F.struct(F.trunc("post_until", "month").alias("month"), F.lit("close").alias("kind")),
            )
        ).alias("e"),
    ).where(F.col("e.month").isNotNull())
    return events.groupBy("agency", F.col("e.month").alias("month")).agg(
        F.countDistinct(F.when(F.col("e.kind") == "open", F.col("p"))).alias("opened"),
        F.countDistinct(F.when(F.col("e.kind") == "close", F.col("p"))).alias("closing"),
    )
