"""CSV and Parquet sources and sinks for posting tables.

The raw export is CSV with long free text: fields may hold commas, doubled
quotes and line breaks. It is read with an explicit all-string schema (no
inference pass) and RFC-4180 quoting. ``multiLine`` parsing cannot split one
file across tasks, so parallelism comes from the number of files; callers with
a single huge single-line file can turn it off. Exports written here are therefore
cut into files of a bounded number of rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.schema import RAW_COLUMNS, raw_schema

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
#: Rows of one CSV file: some 50 MB of postings, which one task reads back.
CSV_FILE_ROWS = 20_000


def read_postings_csv(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a posting export from CSV with a header, every column a string.

    Empty fields come back as NULL. ``columns`` names the header's columns in
    order (the 30 export columns by default); a file with another header fails.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("multiLine", "true" if multi_line else "false")
        .schema(raw_schema(columns or RAW_COLUMNS))
        .csv(path)
    )


def write_postings_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, quoting where needed and doubling quotes.

    Leading and trailing white space is written as is; NULL becomes an empty field.
    No file holds more than ``CSV_FILE_ROWS`` rows, as each is read back by one task.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .options(**CSV_OPTIONS)
        .option("quoteAll", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("lineSep", "\n")
        .csv(path)
    )


def save_parquet(
    df: DataFrame,
    path: str,
    n_files: int | None = None,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write Parquet, replacing the folder by default.

    ``n_files`` coalesces the final stage only when asked: a single output file
    pulls the whole last stage into one task, which does not scale.
    """
    out = df.coalesce(n_files) if n_files else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def count_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a written Parquet folder back and count its rows (``row_count``)."""
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the session's shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints this library writes.

    It is in ``spark.checkpoint.dir``, which a cluster points at shared storage.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs write intermediate "
            "tables and streaming checkpoints there"
        )
    return f"{base.rstrip('/')}/hirescope"


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's intermediate data, under the shared root."""
    return f"{shared_root(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"


def table_root(spark: SparkSession, name: str) -> str:
    """The stable folder of a table this library maintains across runs."""
    return f"{shared_root(spark)}/tables/{name}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the session's shared folder and read it back.

    What is built on the result neither repeats the work nor depends on the
    executors that did it.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
