"""The postings mart: one typed row per current posting, linked to agencies and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.text import blank_to_null, skill_tokens
from hirescope.operators import cleaning, features, lookups, versions
from hirescope.schema import POSTING_KEY, SALARY_COLUMNS
from hirescope.sources import snapshots

# The raw columns that the mart is made from. Only these cross the merge's shuffle.
SOURCE_COLUMNS: list[str] = [
    *POSTING_KEY,
    "agency",
    "title_code_no",
    "business_title",
    "job_category",
    "num_of_positions",
    "posting_date",
    "post_until",
    *SALARY_COLUMNS,
    "salary_frequency",
    "minimum_qual_requirements",
    "full_time_part_time_indicator",
    "preferred_skills",
]


def postings_mart(export: DataFrame, feed: DataFrame, agencies: DataFrame, titles: DataFrame) -> DataFrame:
    """One row per posting of the export and its change feed, made from its current record.

    ``agency_id`` and ``title_code`` are NULL where the directory or the title table has
    no single match, so no posting is lost or doubled. ``skills`` are sorted and distinct.
    """
    current = versions.current_records(versions.tagged_records(export, feed), SOURCE_COLUMNS)
    codes = titles.select("title_code").distinct()
    typed = (
        lookups.resolve_agency(current, agencies)
        .join(codes, F.trim("title_code_no") == F.col("title_code"), "left")
        .withColumns({c: blank_to_null(c) for c in ("business_title", "salary_frequency")})
        .transform(cleaning.parse_money)
        .transform(cleaning.parse_dates, ["posting_date", "post_until"])
        .transform(cleaning.parse_positions)
        .transform(cleaning.fill_category)
        .transform(features.annualize_salary)
        .transform(features.add_degree_level)
        .transform(features.add_full_time_flag)
    )
    return typed.select(
        *POSTING_KEY,
        "agency_id",
        "title_code",
        "business_title",
        "job_category",
        "num_positions",
        "posting_date",
        "post_until",
        "salary_mid_annual",
        "degree_level",
        "is_full_time",
        F.array_sort(F.array_distinct(skill_tokens("preferred_skills"))).alias("skills"),
    )


def publish_mart(spark: SparkSession, mart: DataFrame, root: str) -> DataFrame:
    """Write the mart as the next snapshot of the table at ``root`` and read it back.

    Readers see the earlier snapshot until the new one is whole. A row count that
    differs from the rows written raises ``RuntimeError``.
    """
    written = Observation("mart_rows")
    path = snapshots.publish_snapshot(mart.observe(written, F.count(F.lit(1)).alias("rows")), root)
    published = spark.read.parquet(path)
    expected, found = written.get["rows"], published.count()
    if found != expected:
        raise RuntimeError(f"{path} holds {found} rows, {expected} were written")
    return published
