"""Readers for the posting tables stored as Parquet under one folder.

A folder holds ``postings``, ``posting_updates``, ``agencies`` and
``title_codes``, each as ``<name>.parquet`` (a file or a folder of files).
Reads are lazy; Catalyst prunes unused columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw posting export: 30 nullable string columns."""
    return read_table(spark, tables_dir, "postings")


def posting_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed: the raw record plus ``received_at``."""
    return read_table(spark, tables_dir, "posting_updates")


def agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency directory: id, code, canonical name and alias spellings."""
    return read_table(spark, tables_dir, "agencies")


def title_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Civil service titles with their official pay floor and ceiling."""
    return read_table(spark, tables_dir, "title_codes")
