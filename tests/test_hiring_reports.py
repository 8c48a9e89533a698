"""Degree and pay, combined categories, daily churn and the hiring forecast, on small tables with known results."""

import datetime as dt
import itertools
import math
import random

import pytest

from hirescope.operators import correlation, forecast, phrases, versions
from hirescope.plans import jobs, jobs_sql
from hirescope.schema import FEED_COLUMNS, RAW_COLUMNS, feed_schema, raw_schema
from support import duck_rows, tables_dir

LADDER = ["High School", "Associate", "Bachelor", "Master", "PhD"]
SALARIED = "job_category string, degree_level string, salary_mid_annual double"


def mean_ranks(values):
    return [sum(v < x for v in values) + (values.count(x) + 1) / 2 for x in values]


def spearman(pairs):
    x, y = (mean_ranks([pair[i] for pair in pairs]) for i in (0, 1))
    middle = (len(pairs) + 1) / 2
    xy, xx, yy = (sum((a - middle) * (b - middle) for a, b in zip(p, q)) for p, q in ((x, y), (x, x), (y, y)))
    return xy / math.sqrt(xx * yy) if xx and yy else None


@pytest.mark.parametrize("pay_factor", [1.0, 3.7])
def test_degree_pay_correlation_equals_a_plain_calculation(spark, pay_factor):
    draw = random.Random(2)
    rows = [
        (draw.choice("AB"), draw.choice([*LADDER, "Unspecified"]), draw.choice([31000.0, 31000.5, 40000.0, 9e6]))
        for _ in range(300)
    ]
    rows += [("one row", "PhD", 5.0), ("equal pay", "PhD", 5.0), ("equal pay", "Master", 5.0)]
    frame = spark.createDataFrame([(c, d, pay * pay_factor) for c, d, pay in rows], SALARIED)
    found = {r[0]: r[1:] for r in correlation.degree_pay_correlation(frame, LADDER, "Unspecified").collect()}
    for category in {None, *(row[0] for row in rows)}:
        pairs = [(LADDER.index(d), pay) for c, d, pay in rows if category in (None, c) and d in LADDER]
        assert found.pop(category) == (len(pairs), pytest.approx(spearman(pairs), abs=1e-12))
    assert not found


def test_degree_pay_correlation_without_rows(spark):
    found = correlation.degree_pay_correlation(spark.createDataFrame([], SALARIED), LADDER, "Unspecified")
    assert [tuple(row) for row in found.collect()] == [(None, 0, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_degree_pay_correlation_matches_sql(spark, folder):
    where = tables_dir(folder)
    found = {row[0]: row[1:] for row in jobs.degree_pay_correlation(spark, where).collect()}
    expected = duck_rows(where, jobs_sql.DEGREE_PAY_CORRELATION)
    assert len(found) == len(expected)
    for category, *values in expected:
        assert found[category] == pytest.approx(tuple(values), abs=1e-8)


def splits_of(phrase, known):
    """Every way to write a phrase as two or more known ones."""
    words = phrase.split(" ")
    for cuts in itertools.product([False, True], repeat=len(words) - 1):
        parts = [words[0]]
        for word, cut in zip(words[1:], cuts):
            parts = [*parts, word] if cut else [*parts[:-1], f"{parts[-1]} {word}"]
        if len(parts) > 1 and all(part in known for part in parts):
            yield parts


def test_category_split_equals_trying_every_split(spark):
    draw = random.Random(9)
    known = {" ".join(draw.choices("ABC", k=draw.choice([1, 1, 2, 2, 3, 4, 5, 7]))) for _ in range(60)} - {"A", "C"}
    rows = [(phrase,) for phrase in known] + [(" b \t a",), ("",), ("  ",), (None,), (None,)]
    found = phrases.split_combined(spark.createDataFrame(rows, "c string"), "c", "Unspecified").collect()
    known.add("B A")
    single = {phrase for phrase in known if not list(splits_of(phrase, known))}
    for value, row_count, parts in found:
        phrase = " ".join((value or "").upper().split())
        if not phrase:
            expected = ["Unspecified"]
        elif phrase in single:
            expected = [phrase]
        else:
            expected = min(splits_of(phrase, single), key=lambda parts: (len(parts), [-len(part) for part in parts]))
        assert parts == expected, value
        assert row_count == rows.count((value,))
    assert len(found) == len(set(rows))


def record(job, day, updated, title="Clerk", agency="PARKS", received=None):
    values = dict.fromkeys(FEED_COLUMNS) | {
        "job_id": job, "posting_type": "External", "agency": agency, "business_title": title,
        "posting_updated": f"{updated}T00:00:00.000", "process_date": day, "received_at": received,
    }
    return tuple(values[c] for c in (FEED_COLUMNS if received else RAW_COLUMNS))


def test_feed_churn_follows_the_days(spark):
    noon = dt.datetime(2024, 7, 5, 12, tzinfo=dt.timezone.utc)
    export = [record("1", "2024-07-01", "2024-06-01")]
    feed = [
        record("1", "2024-07-04", "2024-05-01", "Old news", received=noon),  # stale
        record("1", "2024-07-05", "2024-07-05", "Chief", agency=" FIRE ", received=noon),
        record("2", "2024-07-05", "2024-07-05", received=noon),
        record("2", "2024-07-05", "2024-07-05", received=noon),  # repeated
        record("2", "2024-07-06", "2024-07-06", received=noon),
        record("2", "unknown", "2024-07-07", agency=" ", received=noon),
    ]
    found = versions.feed_churn(spark.createDataFrame(export, raw_schema()), spark.createDataFrame(feed, feed_schema()))
    assert {tuple(row) for row in found.collect()} == {
        ("PARKS", dt.date(2024, 7, 4), 0, 0, 1),
        ("FIRE", dt.date(2024, 7, 5), 0, 1, 0),
        ("PARKS", dt.date(2024, 7, 5), 1, 0, 0),
        ("PARKS", dt.date(2024, 7, 6), 0, 1, 0),
        (None, None, 0, 1, 0),
    }


def test_feed_churn_inserts_as_many_as_the_merge(spark, sf001):
    churn = jobs.feed_update_churn(spark, sf001).agg({"inserted": "sum"}).first()[0]
    assert churn == jobs.merge_change_log(spark, sf001).filter("change = 'inserted'").count()


def test_forecast_covers_every_agency_and_month(spark):
    agencies = spark.createDataFrame([(1, "PARKS", ["Parks"]), (2, "FIRE", [])], "agency_id long, agency_name string, aliases array<string>")
    days = [dt.date(2020 + i // 12, i % 12 + 1, 9) for i in range(48)]
    rows = [(str(i), "External", "parks", day) for i, day in enumerate(days)] + [("0", "External", "Parks ", days[0]), ("x", None, "?", days[0])]
    openings = forecast.monthly_openings(spark.createDataFrame(rows, "job_id string, posting_type string, agency string, posting_date date"), agencies)
    assert {tuple(row)[2] for row in openings.collect()} == {1}
    found = {(r.agency_id, r.month): r for r in forecast.hiring_forecast(openings, agencies).collect()}
    assert set(found) == {(a, dt.date(y, m, 1)) for a in (1, 2) for y in (2023, 2024) for m in range(1, 13)}
    for (agency, month), row in found.items():
        assert row.split == ("holdout" if month.year == 2023 else "future")
        assert row.actual == (None if month.year == 2024 else 2 - agency)
        assert row.predicted == pytest.approx(2 - agency, abs=0.01)


def test_forecast_beats_the_same_month_a_year_before(spark):
    rows = jobs.agency_hiring_forecast(spark, tables_dir("sf0.1")).filter("split = 'holdout'").collect()
    openings = {(r[0], r[1]): r[2] for r in duck_rows(tables_dir("sf0.1"), OPENINGS_BY_MONTH)}
    error = sum(abs(row.predicted - row.actual) for row in rows)
    seen = sum(abs(openings.get((row.agency_id, row.month.replace(year=row.month.year - 1)), 0) - row.actual) for row in rows)
    assert error <= 0.9 * seen


#: Distinct postings by agency and month, for agencies written by their directory name.
OPENINGS_BY_MONTH = r"""
SELECT agency_id, date_trunc('month', day)::DATE, count(DISTINCT (job_id, posting_type)) FROM (
  SELECT job_id, posting_type, upper(trim(regexp_replace(agency, '\s+', ' ', 'g'))) AS name,
    TRY_CAST(regexp_extract(posting_date, '^ *(\d{4}-\d{1,2}-\d{1,2})(?:[^0-9]|$)', 1) AS DATE) AS day FROM postings
) JOIN (
  SELECT agency_id, agency_name AS name FROM agencies UNION
  SELECT min(agency_id), upper(alias) FROM (SELECT agency_id, unnest(aliases) AS alias FROM agencies) GROUP BY 2 HAVING count(DISTINCT agency_id) = 1
) USING (name) WHERE day IS NOT NULL GROUP BY ALL
"""
