"""The tables every report starts from.

* ``analysis_table``: raw export -> trimmed, typed and feature-enriched rows, one
  per input row.
* ``salaried_table``: its rows with a positive, finite annual midpoint.
* ``processed_table``: the storage form written by the daily job: positions
  parsed, long text dropped, names sanitized.

Each is a lazy chain of projections; the only extra read is the scalar
subquery for the latest posting date, which scans one column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirescope.operators import cleaning, features
from hirescope.schema import ANALYSIS_TEXT_COLUMNS, PROCESSED_TEXT_COLUMNS


def analysis_table(raw: DataFrame) -> DataFrame:
    """Clean five key text columns, type pay and dates, fill the category, add features."""
    return (
        raw.transform(cleaning.clean_strings, ANALYSIS_TEXT_COLUMNS)
        .transform(cleaning.parse_money)
        .transform(cleaning.parse_dates)
        .transform(cleaning.fill_category)
        .transform(features.add_all_features)
    )


def salaried_table(raw: DataFrame) -> DataFrame:
    """Analysis rows with a usable positive annual midpoint; features are computed first,
    so the age anchor still covers all input rows."""
    return analysis_table(raw).transform(cleaning.valid_salary)


def processed_table(raw: DataFrame) -> DataFrame:
    """The processed posting table: every row kept, typed, enriched, trimmed of long
    text and renamed to storage-safe names (a collision raises ``ValueError``)."""
    return (
        raw.transform(cleaning.clean_strings, PROCESSED_TEXT_COLUMNS)
        .transform(cleaning.parse_money)
        .transform(cleaning.parse_dates)
        .transform(cleaning.parse_positions)
        .transform(cleaning.fill_category)
        .transform(features.add_all_features)
        .transform(cleaning.drop_unused_columns)
        .transform(cleaning.sanitize_column_names)
    )
