"""Column dependencies, feed drift, unlisted skills, the pay index and the mart, on small tables with known results.

All postings here are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.operators import dependencies, drift, pay_index, skills, versions
from hirescope.plans import mart
from hirescope.schema import RAW_COLUMNS, feed_schema, raw_schema

DAY = dt.date(2024, 7, 4)


def fewest_errors(rows, determinant, dependent):
    """Rows outside the most frequent dependent value of each determinant value."""
    pairs = Counter((row[determinant], row[dependent]) for row in rows)
    return len(rows) - sum(max(n for (a, _), n in pairs.items() if a == value) for value in {a for a, _ in pairs})


@pytest.mark.parametrize("copies", [1, 2])
def test_column_dependencies_equal_a_plain_count(spark, copies):
    draw = random.Random(4)
    rows = [(str(i), draw.choice(["x", "X", " x", "", None]), draw.choice("ab"), None) for i in range(60)]
    rows = [(*row, row[1] and row[1] + row[2]) for row in rows] * copies
    names = ["id", "a b", "c.d", "nothing", "both"]
    frame = spark.createDataFrame(rows, ", ".join(f"`{name}` string" for name in names)).repartition(3)
    found = {row[:2]: row[2:] for row in map(tuple, dependencies.column_dependencies(frame).collect())}
    assert found == {
        (one, other): (
            len({row[x] for row in rows}),
            fewest_errors(rows, x, y),
            len(rows) - max(Counter(row[y] for row in rows).values()),
        )
        for x, one in enumerate(names)
        for y, other in enumerate(names)
        if x != y
    }


def test_column_dependencies_of_an_empty_table(spark):
    found = dependencies.column_dependencies(spark.createDataFrame([], raw_schema())).collect()
    assert len(found) == 870 and {tuple(row)[2:] for row in found} == {(0, 0, 0)}


def test_values_that_occur_once_make_no_pairs(spark):
    frame = spark.range(50).selectExpr("id", "id + 1 AS next", "id div 25 AS half", "if(id < 2, 0, id) AS mostly")
    rows = dependencies.value_keys(frame)
    pairs = dependencies.value_pairs(rows, dependencies.value_counts(rows)).collect()
    assert [(row["one"], row["other"]) for row in pairs] == [(2, 3)] * 2


def drift_of(spark, days, exported):
    daily = drift.value_counts(spark.createDataFrame(days, "day date, pay string"), ["pay"], {"process_day": F.col("day")})
    export = drift.value_counts(spark.createDataFrame(exported, "pay string"), ["pay"])
    return {row["process_day"]: tuple(row)[1:] for row in drift.drift_report(daily, export).collect()}


def test_drift_of_values_and_formats(spark):
    exported = [("52000",), ("52000",), ("61000",), (None,)]
    days = [(DAY, "52000"), (DAY, "$61,000"), (DAY, "  "), (DAY, ""), (None, "٥٢ Öre")]
    assert drift_of(spark, days, exported) == {
        # Shares of 52000, 61000, $61,000 and missing: 1/4, 0, 1/4, 1/2 against 1/2, 1/4, 0, 1/4.
        DAY: ("pay", 4, 0.5, 0.25, 0.5, 0.5),
        None: ("pay", 1, 0.0, 0.25, 1.0, 1.0),
    }
    assert drift_of(spark, [(DAY, "99999")], exported)[DAY] == ("pay", 1, 0.0, 0.25, 1.0, 0.25)


def test_drift_without_exported_rows(spark):
    assert drift_of(spark, [(DAY, None), (DAY, "1")], []) == {DAY: ("pay", 2, 0.5, None, None, None)}


def test_text_forms(spark):
    texts = spark.createDataFrame([("$52,000.00",), ("Épée-12 ٣٤",), ("",)], "text string")
    assert [row[0] for row in texts.select(drift.text_form(F.col("text"))).collect()] == ["$9,9.9", "a-9 9", ""]


def test_unlisted_skills_follow_words_not_punctuation(spark):
    rows = [
        ("0", None, "Field Inspection, data; grant-writing; 1234"),
        ("1", "Writes FIELD-Inspection reports.", None),
        ("2", "field inspections, or inspection of a field", None),
        ("3", "field\ninspection; data", "Data"),
        ("3", "grant, writing", None),
        ("4", None, None),
        ("5", "data", "Field inspection"),
        ("5", None, "DATA"),
        ("6", "rare skill", "rare skill"),
        ("7", "a rare skill", ""),
    ]
    raw = spark.createDataFrame(rows + rows[:1] * 4, "job_id string, duties string, preferred_skills string")
    known = skills.known_skills(raw, min_mentions=5)
    assert {tuple(row) for row in known.collect()} == {("field inspection", 2), ("data", 1), ("grant writing", 2)}
    found = [tuple(row) for row in skills.unlisted_skills(raw, known, ["duties"]).collect()]
    assert sorted(found) == [("1", "field inspection"), ("3", "field inspection"), ("3", "grant writing")]
    assert skills.unlisted_skills(raw, known.limit(0), ["duties"]).count() == 0


def test_phrases_are_runs_of_terms_in_either_text(spark, capsys):
    raw = spark.createDataFrame([("1", "Plan, roads and", "teach"), ("2", None, "")], "job_id string, duties string, needs string")
    phrases = skills.phrases_of(raw, ["duties", "needs"], [1, 3])
    found = sorted(row["skill"] for row in phrases.dropna().collect())
    assert found == ["and", "plan", "plan roads and", "roads", "teach"]
    # Functions called for each element of an array are far slower than compiled expressions.
    phrases.explain()
    assert "lambda" not in capsys.readouterr().out


def index_of(spark, rows):
    frame = spark.createDataFrame(rows, "title_code_no string, posting_year int, salary_mid_annual double")
    return {row[0]: row[1:] for row in map(tuple, pay_index.pay_index_by_year(frame).collect())}


def test_pay_index_is_the_least_squares_fit(spark):
    draw = random.Random(8)
    rows = [(draw.choice("ABCDE"), draw.choice([2015, 2016, 2018, 2020]), draw.uniform(3e4, 2e5)) for _ in range(80)]
    titles, years = sorted({row[0] for row in rows}), sorted({row[1] for row in rows})
    effects = np.array([[t == row[0] for t in titles] + [y == row[1] for y in years] for row in rows], dtype=float)
    fit = np.linalg.lstsq(effects, np.log([row[2] for row in rows]), rcond=None)[0][len(titles):]
    counts = Counter(row[1] for row in rows)
    base = max(years, key=lambda year: (counts[year], -year))
    expected = {y: (counts[y], pytest.approx(100 * np.exp(e - fit[years.index(base)]))) for y, e in zip(years, fit)}
    assert index_of(spark, rows) == expected
    only_one_year = [("F", 2016, 9e5)]
    found = index_of(spark, [(f" {t} ", y, 7 * pay) for t, y, pay in rows] + only_one_year + [(" ", 2016, 5.0), ("A", None, 5.0)])
    assert found[2018][1] / found[2020][1] == pytest.approx(expected[2018][1].expected / expected[2020][1].expected)
    assert found[2016][0] == counts[2016] + 1


def test_pay_index_of_years_without_a_link(spark):
    rows = [("A", 2015, 100.0), ("A", 2016, 110.0), ("B", 2016, 50.0), ("B", 2017, 60.0), ("C", 2019, 9.0), ("C", 2020, 9.0)]
    assert index_of(spark, rows) == {
        2015: (1, pytest.approx(100 / 1.1)),
        2016: (2, 100.0),
        2017: (1, pytest.approx(120.0)),
        2019: (1, None),
        2020: (1, None),
    }
    assert index_of(spark, []) == {}


def record(**values):
    blank = dict.fromkeys(RAW_COLUMNS) | {"job_id": "1", "process_date": "2024-07-01T00:00:00"}
    return tuple((blank | values).values())


def test_mart_keeps_every_posting_once(spark, tmp_path):
    export = [
        record(agency=" dept  of parks", title_code_no=" 10 ", preferred_skills="Sewing, maps;SEWING, welding"),
        record(job_id="2", posting_type="Internal", agency="DP", title_code_no="99", num_of_positions="2 openings"),
        record(job_id="3"),
    ]
    feed = [record(job_id="2", posting_type="Internal", agency="Nowhere", posting_updated="2024-07-05T00:00:00") + (dt.datetime(2024, 7, 6),)]
    agencies = spark.createDataFrame(
        [(7, "DEPT OF PARKS", ["DP"]), (8, "DEPT OF PIERS", ["DP"])], "agency_id bigint, agency_name string, aliases array<string>"
    )
    titles = spark.createDataFrame([("10",), ("11",)], "title_code string")
    exported = spark.createDataFrame(export, raw_schema())
    updates = spark.createDataFrame(feed, feed_schema())

    def published(changes):
        table = mart.publish_mart(spark, mart.postings_mart(exported, changes, agencies, titles), str(tmp_path / "mart"))
        return sorted(map(tuple, table.select("job_id", "agency_id", "title_code", "num_positions", "skills").collect()))

    assert published(updates.limit(0)) == [
        ("1", 7, "10", None, ["maps", "sewing", "welding"]),
        ("2", None, None, 2, []),
        ("3", None, None, None, []),
    ]
    merged = published(updates)
    assert merged[1] == ("2", None, None, None, []) and len(merged) == 3
    assert published(updates.union(updates)) == merged


def test_delivered_version_ranks_above_an_exported_one(spark):
    low, high = (record(salary_range_from=pay, salary_range_to=pay, posting_updated="2024-01-01T00:00:00") for pay in ("5", "6"))
    export = spark.createDataFrame([low, high], raw_schema())
    for delivered in (low, high):
        feed = spark.createDataFrame([delivered + (dt.datetime(2024, 7, 6),)], feed_schema())
        history = versions.version_history(export, feed).orderBy("version_no").collect()
        assert [row["salary_mid_annual"] for row in history][-1] == float(delivered[RAW_COLUMNS.index("salary_range_from")])
