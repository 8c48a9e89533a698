"""Runnable jobs: each takes a session and the folder holding the posting tables.

A job reads the tables it needs, composes the operators, and returns a lazy
DataFrame (writers publish their table first and return it read back). The
functions are named after what they compute; see the README for the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from hirescope.functions import parsing, rules
from hirescope.functions.text import blank_to_null
from hirescope.operators import (
    aggregates,
    calendar,
    cleaning,
    comparables,
    correlation,
    dependencies,
    drift,
    features,
    forecast,
    lookups,
    metrics,
    models,
    pay_index,
    phrases,
    profiling,
    quality,
    quantiles,
    sampling,
    similarity,
    skills,
    terms,
    versions,
)
from hirescope.plans import etl, mart, report
from hirescope.plans.analysis import analysis_table as _analysis_table
from hirescope.plans.analysis import salaried_table as _salaried_table
from hirescope.schema import DATE_COLUMNS, PROCESSED_TEXT_COLUMNS, RAW_COLUMNS, SALARY_COLUMNS
from hirescope.sources import files, snapshots, tables

# ---------------------------------------------------------------- cleaning


def clean_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key text columns trimmed of spaces, blank values as NULL."""
    raw = tables.postings(spark, tables_dir)
    return raw.select("job_id", *PROCESSED_TEXT_COLUMNS).transform(
        cleaning.clean_strings, PROCESSED_TEXT_COLUMNS
    ).select(
        "job_id",
        "agency",
        "business_title",
        "job_category",
        "salary_frequency",
        "posting_type",
        "civil_service_title",
        "work_location",
    )


def parse_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay bounds as doubles; junk and non-finite text as NULL."""
    raw = tables.postings(spark, tables_dir)
    return raw.select("job_id", *SALARY_COLUMNS).transform(cleaning.parse_money)


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four date columns parsed from plain dates or timestamps."""
    raw = tables.postings(spark, tables_dir)
    return raw.select("job_id", *DATE_COLUMNS).transform(cleaning.parse_dates)


def parse_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open positions read from the digits of their text column."""
    raw = tables.postings(spark, tables_dir)
    return raw.select("job_id", "num_of_positions").transform(cleaning.parse_positions)


def fill_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job category trimmed, with missing values as Unspecified."""
    raw = tables.postings(spark, tables_dir)
    return raw.select("job_id", "job_category").transform(cleaning.fill_category)


def drop_unused_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export without its long free-text and sparse columns."""
    return tables.postings(spark, tables_dir).transform(cleaning.drop_unused_columns)


def sanitized_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage-safe names for every raw column; fails on a collision or an empty name."""
    raw = tables.postings(spark, tables_dir)
    return cleaning.sanitized_column_table(spark, raw.columns)


# ---------------------------------------------------------------- features


def annualize_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual pay bounds and midpoint from the bounds and their frequency."""
    raw = tables.postings(spark, tables_dir).select(
        "job_id", "salary_frequency", *SALARY_COLUMNS
    )
    return (
        raw.withColumn("salary_frequency", blank_to_null("salary_frequency"))
        .transform(cleaning.parse_money)
        .transform(features.annualize_salary)
        .select(
            "job_id", "salary_frequency", "salary_annual_from", "salary_annual_to", "salary_mid_annual"
        )
    )


def degree_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest degree mentioned by each posting's minimum qualifications."""
    raw = tables.postings(spark, tables_dir)
    return raw.select("job_id", "minimum_qual_requirements").transform(
        features.add_degree_level
    ).select("job_id", "degree_level")


def temporal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting year, month, quarter and age against the latest posting date."""
    raw = tables.postings(spark, tables_dir).select("job_id", "posting_date")
    return (
        raw.transform(cleaning.parse_dates, ["posting_date"])
        .transform(features.add_temporal_features)
    )


def salary_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay band of each posting's annual midpoint."""
    raw = tables.postings(spark, tables_dir).select(
        "job_id", "salary_frequency", *SALARY_COLUMNS
    )
    return (
        raw.withColumn("salary_frequency", blank_to_null("salary_frequency"))
        .transform(cleaning.parse_money)
        .transform(features.annualize_salary)
        .transform(features.add_salary_band)
        .select("job_id", "salary_mid_annual", "salary_band")
    )


def full_time_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for full-time, 0 for part-time, NULL otherwise."""
    raw = tables.postings(spark, tables_dir)
    return raw.select("job_id", "full_time_part_time_indicator").transform(
        features.add_full_time_flag
    ).select("job_id", "is_full_time")


def analysis_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, typed, feature-enriched posting table, one row per raw row."""
    return _analysis_table(tables.postings(spark, tables_dir))


def salaried_analysis_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis rows with a positive, finite annual pay midpoint."""
    return _salaried_table(tables.postings(spark, tables_dir))


# ---------------------------------------------------------------- profiling


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the raw export."""
    return profiling.table_shape(tables.postings(spark, tables_dir))


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per raw column, in one pass."""
    return profiling.missing_counts(tables.postings(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct raw values of the four columns that drive the cleaning rules."""
    return profiling.distinct_counts(
        tables.postings(spark, tables_dir),
        ["posting_type", "salary_frequency", "full_time_part_time_indicator", "job_category"],
    )


def salary_frequency_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw pay-frequency spellings."""
    return profiling.distinct_values(tables.postings(spark, tables_dir), "salary_frequency")


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five raw rows of the identifying, category, pay and date columns."""
    return profiling.preview_rows(
        tables.postings(spark, tables_dir),
        [
            "job_id",
            "agency",
            "job_category",
            "salary_range_from",
            "salary_range_to",
            "salary_frequency",
            "posting_date",
        ],
    )


def postings_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: position, rows, missing values and exact distinct values."""
    return profiling.column_profile(tables.postings(spark, tables_dir))


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two raw columns, how many rows keep one from determining the other."""
    return dependencies.column_dependencies(tables.postings(spark, tables_dir).select(*RAW_COLUMNS))


# ---------------------------------------------------------------- hiring and pay metrics


def _categorized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.postings(spark, tables_dir).select("job_category").transform(
        cleaning.fill_category
    )


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten job categories with the most postings."""
    return metrics.top_categories(_categorized(spark, tables_dir))


def category_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average, lowest and highest pay in the ten busiest categories."""
    top = metrics.top_categories(_categorized(spark, tables_dir)).select("job_category")
    return metrics.category_salary_stats(salaried_analysis_table(spark, tables_dir), top)


def degree_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average pay and posting count per required degree level."""
    return metrics.degree_salary(salaried_analysis_table(spark, tables_dir))


def degree_pay_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of required degree and pay, overall and within each category."""
    return correlation.degree_pay_correlation(
        salaried_analysis_table(spark, tables_dir),
        [d for d in rules.DEGREE_LADDER if d != rules.DEGREE_DEFAULT],
        rules.DEGREE_DEFAULT,
    )


def top_posting_per_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agency's single best-paid posting."""
    return metrics.top_posting_per_agency(salaried_analysis_table(spark, tables_dir))


def recent_agency_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average pay per agency over the last 730 days of the salaried data."""
    return metrics.recent_agency_salary(salaried_analysis_table(spark, tables_dir))


def top_paid_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best-paid skills among those mentioned at least five times."""
    return metrics.top_paid_skills(salaried_analysis_table(spark, tables_dir))


def degree_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average pay per degree level in ladder order."""
    return metrics.degree_ladder(degree_salary(spark, tables_dir))


def top_agencies_by_best_posting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen agencies with the best-paid single posting."""
    return metrics.top_agencies(top_posting_per_agency(spark, tables_dir), "salary_mid_annual")


def top_agencies_by_recent_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen agencies with the highest average pay over the last 730 days."""
    return metrics.top_agencies(recent_agency_salary(spark, tables_dir), "avg_salary")



# ---------------------------------------------------------------- grouped reports


def postings_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per calendar month and posting type."""
    return aggregates.postings_per_month(analysis_table(spark, tables_dir))


def salary_band_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per job category and pay band."""
    return aggregates.salary_band_by_category(analysis_table(spark, tables_dir))


def agency_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average pay and postings by agency and category, with agency subtotals and a total."""
    return aggregates.agency_category_rollup(salaried_analysis_table(spark, tables_dir))


def salary_percentiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of pay per category."""
    return quantiles.nearest_rank_percentiles(
        salaried_analysis_table(spark, tables_dir),
        ["job_category"],
        "salary_mid_annual",
        {"p50": 50, "p90": 90},
    )


def approx_salary_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile of pay per category, with exact counts."""
    return quantiles.approx_percentiles(
        salaried_analysis_table(spark, tables_dir),
        ["job_category"],
        "salary_mid_annual",
        {"p50": 50, "p90": 90},
    )


def category_pay_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How widely pay spreads within each category: deviation, variation and quartiles."""
    return quantiles.pay_dispersion(
        salaried_analysis_table(spark, tables_dir), "job_category", "salary_mid_annual"
    )


def salary_outliers_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings paid unusually low or high for their category (interquartile-range rule)."""
    rows = salaried_analysis_table(spark, tables_dir).select(
        "job_id", "posting_type", "job_category", "salary_mid_annual"
    )
    return quantiles.iqr_outliers(rows, "job_category", "salary_mid_annual").select(
        "job_id", "posting_type", "job_category", "salary_mid_annual", "q1", "q3"
    )


def positions_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open positions per agency, with the rows whose count is unreadable."""
    return aggregates.positions_by_agency(tables.postings(spark, tables_dir))


def full_time_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-time, part-time and unknown postings per category, and the full-time share."""
    return aggregates.full_time_share_by_category(analysis_table(spark, tables_dir))


def salary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salaried postings per 10,000-wide pay bin."""
    return aggregates.salary_histogram(salaried_analysis_table(spark, tables_dir))


def salary_yoy_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average pay per category and year with the change against the previous year."""
    return aggregates.salary_yoy_by_category(salaried_analysis_table(spark, tables_dir))


def pay_index_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How advertised pay for the same civil service titles moved over the years."""
    return pay_index.pay_index_by_year(salaried_analysis_table(spark, tables_dir))


def agency_pay_rank_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agencies ranked by average pay within each category."""
    return aggregates.agency_pay_rank_in_category(salaried_analysis_table(spark, tables_dir))


def internal_external_pay_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay of a job's internal postings against its external ones."""
    return aggregates.internal_external_pay_gap(salaried_analysis_table(spark, tables_dir))


def approx_distinct_titles_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct business titles per agency (HyperLogLog++)."""
    raw = tables.postings(spark, tables_dir)
    return (
        raw.select(blank_to_null("agency").alias("agency"), blank_to_null("business_title").alias("t"))
        .groupBy("agency")
        .agg(
            F.count(F.lit(1)).alias("posting_count"),
            F.approx_count_distinct("t", 0.01).cast("bigint").alias("distinct_titles"),
        )
    )


# ---------------------------------------------------------------- skills and terms


def skill_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions and mentioning postings per preferred skill."""
    return skills.skill_mention_counts(tables.postings(spark, tables_dir))


def skill_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of skills asked for together in at least five postings."""
    return skills.skill_pair_counts(tables.postings(spark, tables_dir))


def skill_salary_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average pay with and without each common skill."""
    return skills.skill_salary_premium(salaried_analysis_table(spark, tables_dir))


def approx_top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximately the twenty most mentioned skills, with bounded memory."""
    return skills.approx_top_skills(tables.postings(spark, tables_dir))


def unlisted_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known skills that a job's description or requirements name but its skills list omits."""
    raw = tables.postings(spark, tables_dir)
    known = files.stored(skills.known_skills(raw), "known-skills")
    return skills.unlisted_skills(raw, known, ["job_description", "minimum_qual_requirements"])


def description_term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings using each description word, and its total occurrences."""
    text = tables.postings(spark, tables_dir).select("job_description")
    return terms.term_document_frequency(text)


def top_terms_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most characteristic description words of each category, by tf-idf."""
    raw = tables.postings(spark, tables_dir).select("job_category", "job_description")
    return terms.top_terms_per_category(raw.transform(cleaning.fill_category))


# ---------------------------------------------------------------- calendar


def open_postings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings open for applications on each day."""
    raw = tables.postings(spark, tables_dir).select("job_id", "posting_type", "posting_date", "post_until")
    return calendar.open_postings_by_day(raw.transform(cleaning.parse_dates))


def rolling_90day_agency_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 90-day posting counts per agency on each day it posted."""
    return calendar.rolling_agency_postings(analysis_table(spark, tables_dir))


def agency_posting_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings each agency opened and closed per calendar month."""
    return calendar.agency_posting_churn(analysis_table(spark, tables_dir))


def posting_lifetime_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long postings stay open per category, and how many are still open at export."""
    return calendar.posting_lifetime(analysis_table(spark, tables_dir))


def agency_hiring_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings each agency will open in each of the next twelve months, and how well the last twelve were met."""
    agencies = tables.agencies(spark, tables_dir)
    raw = tables.postings(spark, tables_dir).select("job_id", "posting_type", "agency", "posting_date")
    openings = forecast.monthly_openings(raw.transform(cleaning.parse_dates, ["posting_date"]), agencies)
    return forecast.hiring_forecast(files.stored(openings, "monthly-openings"), agencies)


# ---------------------------------------------------------------- lookups


def agency_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw agency spelling mapped to the agency directory, with how it matched."""
    return lookups.agency_name_resolution(
        tables.postings(spark, tables_dir), tables.agencies(spark, tables_dir)
    )


def agency_resolved_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average pay per directory agency, with raw spellings resolved to the directory."""
    return lookups.resolved_agency_salary(
        salaried_analysis_table(spark, tables_dir), tables.agencies(spark, tables_dir)
    )


def title_pay_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where postings' pay sits inside their civil service title's official range."""
    return lookups.title_pay_position(
        salaried_analysis_table(spark, tables_dir), tables.title_codes(spark, tables_dir)
    )


def title_pay_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings paid outside their civil service title's official range."""
    return lookups.title_pay_outliers(
        salaried_analysis_table(spark, tables_dir), tables.title_codes(spark, tables_dir)
    )


def title_codes_without_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Civil service titles no posting uses."""
    return lookups.title_codes_without_postings(
        tables.postings(spark, tables_dir), tables.title_codes(spark, tables_dir)
    )


def job_category_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw job category mapped to the single categories it names."""
    found = phrases.split_combined(tables.postings(spark, tables_dir), "job_category", rules.CATEGORY_DEFAULT)
    return found.toDF("raw_category", "row_count", "categories")


# ---------------------------------------------------------------- quality


def duplicate_posting_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that occur more than once, with their number of copies."""
    return quality.duplicate_groups(tables.postings(spark, tables_dir))


def posting_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing validation, with reasons, written to the quarantine table and read back."""
    bad = quality.quarantined(tables.postings(spark, tables_dir))
    path = snapshots.publish_snapshot(bad, files.table_root(spark, "posting_quarantine"))
    return spark.read.parquet(path)


def valid_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows passing validation, unchanged, for the pay reports."""
    return quality.valid(tables.postings(spark, tables_dir))


# ---------------------------------------------------------------- versions and the change feed


def current_postings_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the change feed into the export; publish and return the current postings."""
    current = versions.merge_current(
        tables.postings(spark, tables_dir), tables.posting_updates(spark, tables_dir)
    )
    path = snapshots.publish_snapshot(current, files.table_root(spark, "current_postings"))
    return spark.read.parquet(path)


def current_postings_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current postings, typed and linked to agencies and titles; published, checked and read back."""
    current = mart.postings_mart(
        tables.postings(spark, tables_dir),
        tables.posting_updates(spark, tables_dir),
        tables.agencies(spark, tables_dir),
        tables.title_codes(spark, tables_dir),
    )
    return mart.publish_mart(spark, current, files.table_root(spark, "current_postings_mart"))


def posting_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct version of every posting with its validity interval; published."""
    history = versions.version_history(
        tables.postings(spark, tables_dir), tables.posting_updates(spark, tables_dir)
    )
    path = snapshots.publish_snapshot(history, files.table_root(spark, "posting_history"))
    return spark.read.parquet(path)


def salary_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of a posting's annual pay midpoint between consecutive versions."""
    history = versions.version_history(
        tables.postings(spark, tables_dir), tables.posting_updates(spark, tables_dir)
    )
    return versions.salary_change_events(history)


def merge_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the feed did to each posting it touched: inserted, updated or unchanged."""
    return versions.merge_change_log(
        tables.postings(spark, tables_dir), tables.posting_updates(spark, tables_dir)
    )


def feed_update_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings the feed inserted, updated or left unchanged, per agency and export day."""
    return versions.feed_churn(
        tables.postings(spark, tables_dir), tables.posting_updates(spark, tables_dir)
    )


def feed_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed day compared with the exported postings, column by column."""
    day = {"process_day": parsing.leading_date("process_date")}
    daily = drift.value_counts(tables.posting_updates(spark, tables_dir), RAW_COLUMNS, day)
    exported = drift.value_counts(tables.postings(spark, tables_dir), RAW_COLUMNS)
    return drift.drift_report(files.stored(daily, "feed-values"), files.stored(exported, "exported-values"))


def posting_record_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose current record is ambiguous: different records tie on every ranking key."""
    return versions.record_ties(
        tables.postings(spark, tables_dir), tables.posting_updates(spark, tables_dir)
    )


def stale_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records older than the version already exported."""
    return versions.stale_updates(
        tables.postings(spark, tables_dir), tables.posting_updates(spark, tables_dir)
    )


def late_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late feed records arrive after their export day."""
    return versions.late_update_report(tables.posting_updates(spark, tables_dir))


# ---------------------------------------------------------------- processed table writers


def processed_postings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed table written partitioned by posting year; rows per partition."""
    out = files.work_dir(spark, "processed-postings-by-year")
    return etl.write_by_year(tables.postings(spark, tables_dir), out)


def daily_feed_partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed day loaded into the processed feed table; rows per day partition."""
    out = files.work_dir(spark, "processed-feed-by-day")
    return etl.load_feed_days(tables.posting_updates(spark, tables_dir), out)


# ---------------------------------------------------------------- report and sample


def hiring_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six hiring and pay metrics as one long table."""
    return report.hiring_kpi_report(tables.postings(spark, tables_dir))


def stratified_posting_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 10% of the raw rows of every job category, for manual review."""
    raw = tables.postings(spark, tables_dir)
    return sampling.stratified_sample(raw, fraction=0.1)


# ---------------------------------------------------------------- description similarity


def near_duplicate_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different jobs whose descriptions are near copies (Jaccard >= 0.8)."""
    raw = tables.postings(spark, tables_dir).select("job_id", "job_description")
    return similarity.near_duplicate_jobs(raw)


def comparable_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten jobs with the most similar duties to each job, with their average pay."""
    raw = tables.postings(spark, tables_dir).select("job_id", "job_description")
    return comparables.comparable_jobs(raw, salaried_analysis_table(spark, tables_dir))


def repost_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs grouped into chains that reuse each other's exact description text."""
    raw = tables.postings(spark, tables_dir).select("job_id", "job_description")
    return similarity.repost_chains(raw)


# ---------------------------------------------------------------- models


def salary_regression_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted annual pay of the holdout postings from a model fit on the others."""
    return models.salary_regression(salaried_analysis_table(spark, tables_dir))


def category_imputation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories predicted from posting text for holdout postings and uncategorized ones."""
    raw = tables.postings(spark, tables_dir).select(
        "job_id", "posting_type", "job_category", "business_title", "civil_service_title", "job_description"
    )
    return models.category_imputation(raw.transform(cleaning.fill_category))


def posting_topic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting's description topic, with the terms that characterize the topic."""
    raw = tables.postings(spark, tables_dir).select("job_id", "posting_type", "business_title", "job_description")
    return models.topic_clusters(raw)
