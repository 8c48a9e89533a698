"""Writers of the processed posting table.

* ``run_processed_etl``: the daily job. Raw CSV export -> processed Parquet,
  with the written row count checked against the input's.
* ``write_by_year``: the processed table partitioned by posting year.
* ``load_feed_days``: change-feed days loaded into a table partitioned by export
  day, replacing only the days loaded.

Row counts of the input are taken with an ``Observation`` on the write itself,
so checking them costs no second pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirescope.plans.analysis import processed_table
from hirescope.sources.files import count_parquet, read_postings_csv, save_parquet


class RowCountMismatch(RuntimeError):
    """The table read back does not hold as many rows as the job read."""


def _write_observed(df: DataFrame, writer_fn, name: str) -> int:
    observation = Observation(name)
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer_fn(observed)
    return int(observation.get["rows"])


def run_processed_etl(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    multi_line: bool = True,
    n_files: int | None = None,
) -> DataFrame:
    """Read the raw CSV export, build the processed table, overwrite ``output_path`` with
    it as Parquet, read it back and check the row count. Returns the table read back.

    ``n_files`` caps the number of output files (a coalesce of the last stage);
    by default every task writes its own file. A collision of sanitized column
    names raises ``ValueError`` before anything is written.
    """
    raw = read_postings_csv(spark, csv_path, multi_line=multi_line)
    table = processed_table(raw)
    written = _write_observed(
        table, lambda d: save_parquet(d, output_path, n_files=n_files), "processed_rows"
    )
    back = spark.read.parquet(output_path)
    stored = count_parquet(spark, output_path).first()["row_count"]
    if stored != written:
        raise RowCountMismatch(f"read {written} rows but {output_path} holds {stored}")
    return back


def write_by_year(raw: DataFrame, output_path: str) -> DataFrame:
    """Write the processed rows partitioned by ``posting_year`` (NULL years in their own
    partition), replacing the folder; return rows per partition, read back.

    Rows are rebalanced by year, so a small year is one file and a large one is
    split over several tasks.
    """
    table = processed_table(raw)
    table.hint("rebalance", "posting_year").write.mode("overwrite").partitionBy("posting_year").parquet(output_path)
    back = raw.sparkSession.read.parquet(output_path)
    return back.groupBy(F.col("posting_year").cast("int").alias("posting_year")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def load_feed_days(feed: DataFrame, output_path: str, days: list | None = None) -> DataFrame:
    """Process feed records like the export and load them partitioned by ``process_day``.

    Only the partitions of the loaded days are replaced (dynamic partition
    overwrite: the job stages its files and swaps whole partitions at commit),
    so a rerun or a restart of a stopped load leaves each partition complete
    and unduplicated. ``days`` restricts the load to those export days (dates);
    by default every day in the feed is loaded. ``days_since_posted`` counts to
    the latest posting date of the whole feed. Returns, read back from the
    folder, one row per partition with its rows and latest ``received_at``.
    """
    table = processed_table(feed).withColumn("process_day", F.col("process_date"))
    if days is not None:
        table = table.where(F.col("process_day").isin(days))
    (
        table.hint("rebalance", "process_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("process_day")
        .parquet(output_path)
    )
    back = feed.sparkSession.read.parquet(output_path)
    return back.groupBy(F.col("process_day").cast("date").alias("process_day")).agg(
        F.count(F.lit(1)).alias("row_count"), F.max("received_at").alias("last_received_at")
    )
