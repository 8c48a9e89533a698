"""Operator unit tests on small frames built here, including odd values.

All frames use explicit schemas. The session runs with ANSI mode on, so a cast
that would throw on junk fails these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirescope.operators import features, metrics, profiling, quantiles, versions
from hirescope.plans.analysis import processed_table
from hirescope.schema import RAW_COLUMNS


def one_col(spark, name, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"`{name}` {kind}")


def test_annualize_salary(spark):
    rows = [
        (50000.0, 70000.0, "Annual"), (20.0, 30.0, "Hourly"), (100.0, 200.0, "Daily"),
        (10.0, 10.0, "HOURLY"), (100.0, 100.0, "per day"), (1000.0, 1000.0, "Weekly"),
        (1.0, 3.0, None), (None, 3.0, "Annual"),
    ]
    df = spark.createDataFrame(rows, "salary_range_from double, salary_range_to double, salary_frequency string")
    out = [r["salary_mid_annual"] for r in features.annualize_salary(df).collect()]
    assert out == [60000.0, 52000.0, 39000.0, 20800.0, 26000.0, 1000.0, 2.0, None]


@pytest.mark.parametrize(
    "text,label",
    [
        ("1. Ph.D. in hydrology; 2. high school diploma", "PhD"),
        ("Holds a doctoral degree", "PhD"),
        ("Bachelor's or master's degree", "Master"),
        ("baccalaureate degree from a school abroad", "Bachelor"),
        ("an associate degree and a licence", "Associate"),
        ("High school diploma", "High School"),
        ("Two years of driving", "Unspecified"),
        ("", "Unspecified"),
        (None, "Unspecified"),
    ],
)
def test_degree_level(spark, text, label):
    df = one_col(spark, "minimum_qual_requirements", [text])
    assert features.add_degree_level(df).first()["degree_level"] == label


def test_salary_band_edges(spark):
    values = [25000.0, 30000.0, 39999.99, 40000.0, 55000.0, 70000.0, 85000.0, 100000.0,
              125000.0, 150000.0, 200000.0, 0.0, -5.0, None]
    df = one_col(spark, "salary_mid_annual", values, "double")
    out = [r["salary_band"] for r in features.add_salary_band(df).collect()]
    assert out == [
        "Entry Level", "Entry Level", "Entry Level", "Mid Level", "Mid Level", "Senior Level",
        "Senior Level", "Director Level", "Director Level", "Executive Level", "Executive Level",
        "Entry Level", "Entry Level", "Unknown",
    ]


def test_full_time_flag(spark):
    df = one_col(spark, "full_time_part_time_indicator", ["F", "P", "f", " F", "X", "", None])
    out = [r["is_full_time"] for r in features.add_full_time_flag(df).collect()]
    assert out == [1, 0, 1, None, None, None, None]
    absent = spark.createDataFrame([("1",)], "job_id string")
    assert features.add_full_time_flag(absent).first()["is_full_time"] is None


def test_temporal_features_anchor_and_nulls(spark):
    df = one_col(spark, "posting_date", [dt.date(2020, 1, 1), dt.date(2020, 3, 31), None], "date")
    out = features.add_temporal_features(df).collect()
    assert [tuple(r)[1:] for r in out] == [
        (2020, 1, "Q1", 90), (2020, 3, "Q1", 0), (None, None, None, None),
    ]
    empty = one_col(spark, "posting_date", [None, None], "date")
    got = features.add_temporal_features(empty)
    assert dict(got.dtypes)["days_since_posted"] == "int"
    assert all(r["days_since_posted"] is None for r in got.collect())


def test_temporal_features_start_no_job(spark):
    df = one_col(spark, "posting_date", [dt.date(2020, 1, 1)], "date")
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    features.add_temporal_features(df)
    assert set(tracker.getJobIdsForGroup()) == before


def test_top_categories_break_ties_at_the_cut_by_name(spark):
    counts = {"Parks": 4, None: 4, "Water": 2, "Air": 2, "": 2, "Roads": 1}
    df = one_col(spark, "job_category", [name for name, n in counts.items() for _ in range(n)])
    assert [tuple(r) for r in metrics.top_categories(df, k=4).collect()] == [("Parks", 4), (None, 4), ("", 2), ("Air", 2)]


def test_top_posting_per_agency_takes_the_first_title_of_the_best_paid(spark):
    rows = [
        ("FIRE", "surveyor", 71000.5), ("FIRE", "Surveyor", 71000.5), ("FIRE", None, 71000.5),
        ("FIRE", "Aide", 71000.0), (None, None, 1.0), ("", "Clerk", 3.0), ("", "Cook", 2.0),
    ]
    df = spark.createDataFrame(rows, "agency string, business_title string, salary_mid_annual double")
    got = {r["agency"]: r["business_title"] for r in metrics.top_posting_per_agency(df).collect()}
    assert got == {"FIRE": "Surveyor", None: None, "": "Clerk"}


def test_a_long_repost_chain_comes_back_whole(spark):
    from hirescope.operators.similarity import repost_chains

    # Job i shares one description with job i - 1 and another with job i + 1.
    rows = [(str(i), f"text {j}") for i in range(1, 151) for j in (i, i + 1)] + [("900", "alone"), ("901", None)]
    chains = repost_chains(spark.createDataFrame(rows, "job_id string, job_description string")).collect()
    assert {r["job_id"] for r in chains} == {str(i) for i in range(1, 151)}
    assert {(r["chain_id"], r["chain_size"]) for r in chains} == {("1", 150)}


def test_money_is_decimal_text_only(spark):
    from hirescope.functions.parsing import money

    df = one_col(spark, "pay", ["0x1p3", "12d", " $1,200.50\t", "-3", ".5", "1e3", "NaN", "1 2", ""])
    got = [r[0] for r in df.select(money("pay")).collect()]
    assert got == [None, None, 1200.5, -3.0, 0.5, 1000.0, None, None, None]


def test_recent_agency_salary_window_edges(spark):
    anchor = dt.date(2024, 6, 30)
    rows = [
        ("A", anchor, 100.0), ("A", anchor - dt.timedelta(days=730), 200.0),
        ("A", anchor - dt.timedelta(days=731), 999.0), ("B", None, 5.0),
    ]
    df = spark.createDataFrame(rows, "agency string, posting_date date, salary_mid_annual double")
    got = metrics.recent_agency_salary(df).collect()
    assert [tuple(r) for r in got] == [("A", 150.0, 2)]
    none_dated = spark.createDataFrame([("A", None, 1.0)], "agency string, posting_date date, salary_mid_annual double")
    empty = metrics.recent_agency_salary(none_dated)
    assert empty.columns == ["agency", "avg_salary", "posting_count"] and empty.count() == 0


def test_top_paid_skills_tokenizing(spark):
    # Made-up skill lists for the test.
    text = "Excel, sql; Python•R·Statistics\nExcel\r\nexcel;" + "x" * 61 + ";abcd;" + "y" * 60
    rows = [(text, 100.0)] * 5
    df = spark.createDataFrame(rows, "preferred_skills string, salary_mid_annual double")
    got = {r["skill"]: r["count"] for r in metrics.top_paid_skills(df).collect()}
    assert got == {"excel": 15, "python": 5, "statistics": 5, "abcd": 5, "y" * 60: 5}


def test_degree_ladder_order(spark):
    rows = [("PhD", 1.0, 1), ("Unspecified", 1.0, 1), ("High School", 1.0, 1)]
    df = spark.createDataFrame(rows, "degree_level string, avg_salary double, count bigint")
    got = [(r["degree_level"], r["ladder_position"]) for r in metrics.degree_ladder(df).collect()]
    assert got == [("High School", 1), ("PhD", 5), ("Unspecified", 6)]


def test_category_stats_list_and_frame_agree(spark):
    rows = [("A", 10.0), ("A", 20.0), ("B", 5.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "job_category string, salary_mid_annual double")
    by_list = metrics.category_salary_stats(df, ["A", "B"]).collect()
    by_frame = metrics.category_salary_stats(df, one_col(spark, "c", ["A", "B", None])).collect()
    assert by_list == by_frame and len(by_list) == 2
    assert metrics.category_salary_stats(df, []).count() == 0


def test_profiles_handle_odd_names_and_types(spark):
    df = spark.createDataFrame(
        [("a", 1, " "), (None, None, "x"), ("", 2, "x")], "`a.b` string, `n #` int, `c/d` string"
    )
    missing = {r[0]: r[1] for r in profiling.missing_counts(df).collect()}
    assert missing == {"a.b": 2, "n #": 1, "c/d": 1}
    prof = {r["column_name"]: (r["position"], r["row_count"], r["distinct_count"]) for r in profiling.column_profile(df).collect()}
    assert prof == {"a.b": (1, 3, 3), "n #": (2, 3, 3), "c/d": (3, 3, 2)}


def test_processed_table_columns(spark):
    df = spark.createDataFrame([tuple(["1"] + [None] * 29)], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    out = processed_table(df)
    assert len(out.columns) == 32
    assert out.columns[-11:] == [
        "num_positions", "salary_annual_from", "salary_annual_to", "salary_mid_annual", "degree_level",
        "posting_year", "posting_month", "posting_quarter", "days_since_posted", "salary_band", "is_full_time",
    ]
    assert out.count() == 1


def test_analysis_plan_has_no_python_and_prunes_columns(spark, sf0001):
    from hirescope.plans import jobs

    plan = jobs.top_categories(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<job_category:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from hirescope.plans import jobs

    one = sorted(jobs.degree_salary(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(jobs.degree_salary(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [(r[0], r[2]) for r in one] == [(r[0], r[2]) for r in other]
    assert all(abs(a[1] - b[1]) <= 1e-6 * abs(a[1]) for a, b in zip(one, other))


def test_agency_resolution_match_types(spark):
    from hirescope.operators import lookups

    # A made-up directory: two agencies share the initials "DOT".
    agencies = spark.createDataFrame(
        [
            (1, "A001", "DEPT OF TRANSIT", ["Dept Of Transit", "DOT"]),
            (2, "A002", "DEPT OF TOURISM", ["Dept Of Tourism", "DOT"]),
            (3, "A003", "PARKS BOARD", ["Parks Board", "PB"]),
        ],
        "agency_id bigint, agency_code string, agency_name string, aliases array<string>",
    )
    raw = one_col(
        spark,
        "agency",
        ["DEPT OF TRANSIT", " dept  of\ttransit\u00a0", "dot", "pb", "Nowhere", "", None, "PB"],
    )
    got = {r["raw_agency"]: (r["row_count"], r["match_type"], r["agency_id"]) for r in lookups.agency_name_resolution(raw, agencies).collect()}
    assert got["DEPT OF TRANSIT"] == (1, "name", 1)
    assert got["dot"] == (1, "ambiguous", None)
    assert got["pb"] == (1, "alias", 3) and got["PB"] == (1, "alias", 3)
    assert got["Nowhere"] == (1, "none", None)
    assert got[""] == (1, "none", None) and got[None] == (1, "none", None)
    messy = [k for k in got if k and k.startswith(" dept")][0]
    assert got[messy] == (1, "name", 1)


@pytest.mark.parametrize("partitions", [1, 7])
def test_nearest_rank_percentiles_equal_those_of_a_sort(spark, partitions):
    values = {"a": [-5.0, 0.0, 0.004, 3.0, 3.0, 3.01, 1e30], "b": [float(i * i % 997) for i in range(500)], "c": [7.5]}
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("a", None), ("d", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(partitions)
    got = quantiles.nearest_rank_percentiles(df, ["k"], "v", {"p1": 1, "p50": 50, "p90": 90})
    expected = {
        (k, len(vs), *(sorted(vs)[-(-p * len(vs) // 100) - 1] for p in (1, 50, 90))) for k, vs in values.items()
    }
    assert set(map(tuple, got.collect())) == expected


def test_current_version_is_the_merged_record_when_exported_ones_tie(spark):
    def record(pay):
        values = dict.fromkeys(RAW_COLUMNS) | {"job_id": "1", "posting_type": "External", "salary_range_from": pay}
        return tuple((values | {"salary_range_to": pay, "posting_updated": "2024-01-01T00:00:00"}).values())

    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    export = spark.createDataFrame([record("50000"), record("60000")], schema)
    for delivered in ("50000", "60000"):
        feed = spark.createDataFrame([record(delivered)], schema)
        feed = feed.withColumn("received_at", F.lit("2024-01-02").cast("timestamp"))
        current = versions.version_history(export, feed).where("is_current").collect()
        merged = versions.merge_current(export, feed).collect()
        assert [r["salary_mid_annual"] for r in current] == [float(delivered)]
        assert [r["salary_range_from"] for r in merged] == [delivered]
