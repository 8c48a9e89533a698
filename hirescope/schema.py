"""Column names and schemas of the raw posting export and its change feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 columns of the raw export, in export order. Every one is a nullable string.
RAW_COLUMNS: list[str] = [
    "job_id",
    "agency",
    "posting_type",
    "num_of_positions",
    "business_title",
    "civil_service_title",
    "title_classification",
    "title_code_no",
    "level",
    "job_category",
    "full_time_part_time_indicator",
    "career_level",
    "salary_range_from",
    "salary_range_to",
    "salary_frequency",
    "work_location",
    "division_work_unit",
    "job_description",
    "minimum_qual_requirements",
    "preferred_skills",
    "additional_information",
    "to_apply",
    "hours_shift",
    "work_location_1",
    "recruitment_contact",
    "residency_requirement",
    "posting_date",
    "post_until",
    "posting_updated",
    "process_date",
]

# The change feed carries the same record plus the time it reached the lake.
FEED_COLUMNS: list[str] = RAW_COLUMNS + ["received_at"]

# Text columns trimmed by the cleaning step of the analysis table.
ANALYSIS_TEXT_COLUMNS: list[str] = [
    "agency",
    "business_title",
    "job_category",
    "salary_frequency",
    "posting_type",
]

# The processed table also cleans these two.
PROCESSED_TEXT_COLUMNS: list[str] = ANALYSIS_TEXT_COLUMNS + [
    "civil_service_title",
    "work_location",
]

DATE_COLUMNS: list[str] = ["posting_date", "post_until", "posting_updated", "process_date"]

SALARY_COLUMNS: list[str] = ["salary_range_from", "salary_range_to"]

# Long free-text and sparse columns the processed table does not keep.
UNUSED_COLUMNS: list[str] = [
    "minimum_qual_requirements",
    "preferred_skills",
    "job_description",
    "additional_information",
    "to_apply",
    "recruitment_contact",
    "residency_requirement",
    "work_location_1",
    "division_work_unit",
]

# A posting is one (job_id, posting_type) pair.
POSTING_KEY: list[str] = ["job_id", "posting_type"]


def raw_schema(columns: list[str] | None = None) -> T.StructType:
    """All-string schema of the raw export, for reading text files without inference."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in (columns or RAW_COLUMNS)])


def feed_schema() -> T.StructType:
    """Schema of the change feed: the raw record plus ``received_at``."""
    return T.StructType(
        raw_schema().fields + [T.StructField("received_at", T.TimestampType(), True)]
    )
