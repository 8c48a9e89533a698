"""Every job with a SQL statement of its result returns the same rows as that SQL run in DuckDB.

Rows are compared as multisets (order-free); doubles to nine significant digits.
Order is asserted separately in the operator tests where it is part of a result.
"""

from __future__ import annotations

import pytest

from support import assert_same_rows, duck_rows
from hirescope.plans import jobs, jobs_sql

# (job name, SQL constant name); the job and the SQL share the job's name.
PAIRS = [
    (name, name.upper())
    for name in [
        "clean_strings",
        "parse_money",
        "parse_dates",
        "parse_positions",
        "fill_category",
        "drop_unused_columns",
        "annualize_salary",
        "degree_level",
        "temporal_features",
        "salary_band",
        "full_time_flag",
        "analysis_table",
        "salaried_analysis_table",
        "table_shape",
        "distinct_counts",
        "salary_frequency_values",
        "top_categories",
        "category_salary_stats",
        "degree_salary",
        "top_posting_per_agency",
        "recent_agency_salary",
        "top_paid_skills",
        "degree_ladder",
        "top_agencies_by_best_posting",
        "top_agencies_by_recent_salary",
        "postings_per_month",
        "salary_band_by_category",
        "agency_category_rollup",
        "salary_percentiles_by_category",
        "salary_outliers_iqr",
        "positions_by_agency",
        "full_time_share_by_category",
        "salary_histogram",
        "salary_yoy_by_category",
        "agency_pay_rank_in_category",
        "internal_external_pay_gap",
        "skill_mention_counts",
        "skill_pair_counts",
        "skill_salary_premium",
        "description_term_document_frequency",
        "top_terms_per_category",
        "open_postings_by_day",
        "rolling_90day_agency_postings",
        "agency_name_resolution",
        "title_pay_outliers",
        "title_codes_without_postings",
        "duplicate_posting_groups",
        "posting_quarantine",
        "valid_postings",
        "current_postings_merge",
        "stale_updates",
        "late_update_report",
        "missing_counts",
        "sanitized_column_names",
        "postings_quality_profile",
        "posting_version_history",
        "salary_change_events",
        "merge_change_log",
        "agency_resolved_salary",
        "title_pay_position",
        "posting_lifetime_by_category",
        "category_pay_dispersion",
        "posting_record_ties",
        "agency_posting_churn",
        "feed_update_churn",
        "current_postings_mart",
        "feed_drift_report",
        "unlisted_skills",
        "column_dependencies",
    ]
]


@pytest.mark.parametrize("name,const", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, const, folder):
    from support import tables_dir

    where = tables_dir(folder)
    df = getattr(jobs, name)(spark, where)
    expected = duck_rows(where, getattr(jobs_sql, const))
    assert_same_rows(df.collect(), expected, f"{name}@{folder}")
