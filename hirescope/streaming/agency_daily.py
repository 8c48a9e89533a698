"""Streaming counts of feed records per agency and UTC day of event time.

Event time is ``posting_updated`` read as a UTC timestamp; records without one
are dropped. A record is late, and dropped, when it is received more than
``LATENESS`` after the end of its day window. The rule depends only on the
record, so one with a wrong date, far in the future, costs no other record.

Each micro-batch writes its own counts in a folder named after the batch; a
replayed batch writes the same folder again. A window is published once, by the
batch that shows that records now arrive too late for it. Records may come out of
order by up to ``DISORDER``: a window waits that much longer. :func:`all_windows`
takes its totals from the counts of all batches, so it also has what came later still.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirescope.functions import parsing
from hirescope.functions.text import blank_to_null

LATENESS = dt.timedelta(days=3)
DISORDER = dt.timedelta(days=1)
WINDOW = ["agency", "window_start", "window_end"]
COUNT_SCHEMA = "agency string, window_start timestamp, window_end timestamp, updates bigint, batch bigint"


def daily_counts(feed: DataFrame) -> DataFrame:
    """On-time records per agency and UTC day window."""
    events = feed.select(
        blank_to_null("agency").alias("agency"),
        F.window(parsing.utc_timestamp19("posting_updated"), "1 day").alias("w"),
        "received_at",
    ).select("agency", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "received_at")
    on_time = events.where(F.col("received_at") <= F.col("window_end") + F.lit(LATENESS))
    return on_time.groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("updates"))


def all_windows(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all batches so far by window, published or not."""
    counts = spark.read.schema(COUNT_SCHEMA).parquet(f"{root}/counts")
    return counts.groupBy(*WINDOW).agg(F.sum("updates").alias("updates"))


def closed_before(spark: SparkSession, root: str, batch_id: int) -> dt.datetime:
    """The end up to which windows are closed, before the given batch."""
    marks = spark.read.schema("newest timestamp, batch bigint").parquet(f"{root}/marks")
    closed = F.max("newest") - F.lit(LATENESS + DISORDER)
    first = F.lit("1900-01-01").cast("timestamp")
    return marks.where(F.col("batch") < batch_id).agg(F.coalesce(closed, first)).first()[0]


def count_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Add one micro-batch and publish the windows that it closes."""

    def write(rows: DataFrame, table: str) -> None:
        rows.write.mode("overwrite").parquet(f"{root}/{table}/batch={batch_id}")

    write(daily_counts(batch), "counts")
    write(batch.agg(F.max("received_at").alias("newest")), "marks")
    since, until = closed_before(spark, root, batch_id), closed_before(spark, root, batch_id + 1)
    end = F.col("window_end")
    write(all_windows(spark, root).where((end >= F.lit(since)) & (end < F.lit(until))), "windows")


def start_agency_daily(
    spark: SparkSession,
    feed_stream: DataFrame,
    root: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the counting query; :func:`all_windows` reads its results under ``root``."""
    writer = feed_stream.writeStream.foreachBatch(
        lambda batch, batch_id: count_batch(spark, root, batch, batch_id)
    ).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
