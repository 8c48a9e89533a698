"""Readers and writers: Parquet tables, the CSV export, and published snapshots."""

from hirescope.sources import files, tables

__all__ = ["files", "tables"]
