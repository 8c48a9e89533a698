"""Plan checks: jobs stay inside the JVM and read only the columns they use."""

from __future__ import annotations

import pytest

from hirescope.plans import etl, jobs
from hirescope.sources import files, tables

# Jobs built only from built-in expressions (no writes, no models, no Python).
PURE_JOBS = [
    "clean_strings", "parse_money", "parse_dates", "parse_positions", "fill_category",
    "drop_unused_columns", "annualize_salary", "degree_level", "temporal_features", "salary_band",
    "full_time_flag", "analysis_table", "salaried_analysis_table", "table_shape", "missing_counts",
    "distinct_counts", "salary_frequency_values", "preview_rows", "postings_quality_profile",
    "top_categories", "category_salary_stats", "degree_salary", "top_posting_per_agency",
    "recent_agency_salary", "top_paid_skills", "degree_ladder", "top_agencies_by_best_posting",
    "top_agencies_by_recent_salary", "postings_per_month", "salary_band_by_category",
    "agency_category_rollup", "salary_percentiles_by_category", "approx_salary_quantiles_by_category",
    "salary_outliers_iqr", "positions_by_agency", "full_time_share_by_category", "salary_histogram",
    "salary_yoy_by_category", "agency_pay_rank_in_category", "internal_external_pay_gap",
    "approx_distinct_titles_by_agency", "skill_mention_counts", "skill_pair_counts",
    "skill_salary_premium", "description_term_document_frequency", "top_terms_per_category",
    "open_postings_by_day", "rolling_90day_agency_postings", "posting_lifetime_by_category",
    "agency_name_resolution", "agency_resolved_salary", "title_pay_outliers", "title_pay_position",
    "title_codes_without_postings", "duplicate_posting_groups", "valid_postings",
    "salary_change_events", "merge_change_log", "stale_updates", "late_update_report",
    "stratified_posting_sample", "category_pay_dispersion", "posting_record_ties",
    "agency_posting_churn",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} evaluates Python: {node}"


@pytest.mark.parametrize(
    "name,columns",
    [
        ("top_categories", ["job_category"]),
        ("parse_money", ["job_id", "salary_range_from", "salary_range_to"]),
        ("positions_by_agency", ["agency", "num_of_positions"]),
        ("late_update_report", ["process_date", "received_at"]),
    ],
)
def test_scan_reads_only_needed_columns(spark, sf0001, name, columns):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        read = line.split("ReadSchema: struct<")[1].split(">")[0]
        names = {field.split(":")[0] for field in read.split(",")}
        assert names <= set(columns), f"{name} reads {names}"


def test_group_winners_are_aggregates_not_windows(spark, sf0001):
    """Best posting per agency and current record per posting plan as partial plus
    final aggregates (combined map-side), with no window sorting whole groups."""
    from hirescope.operators import versions
    from hirescope.sources import tables

    best = _plan(jobs.top_posting_per_agency(spark, sf0001))
    merged = _plan(
        versions.merge_current(tables.postings(spark, sf0001), tables.posting_updates(spark, sf0001))
    )
    for plan in (best, merged):
        assert "Window" not in plan
        assert "partial_min" in plan or "partial_max" in plan


def test_processed_etl_reads_an_export_of_many_files(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 20)
    raw = tables.postings(spark, sf0001).coalesce(1)
    files.write_postings_csv(raw, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == -(-raw.count() // 20)
    back = etl.run_processed_etl(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    assert back.count() == raw.count()
