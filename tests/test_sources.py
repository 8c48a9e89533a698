"""Readers and writers: CSV quoting, Parquet replacement and file counts, snapshots."""

from __future__ import annotations

import os

from hirescope.sources import files


def test_csv_keeps_quoted_commas_quotes_and_newlines(spark, tmp_path):
    # A made-up two-row export with awkward fields.
    path = tmp_path / "export.csv"
    path.write_text(
        'job_id,agency,job_description\n'
        '1,"A, B","Says ""hello""\nand\r\nmore"\n'
        '2,,  padded  \n',
        encoding="utf-8",
    )
    rows = files.read_postings_csv(spark, str(path), ["job_id", "agency", "job_description"]).collect()
    assert [tuple(r) for r in rows] == [
        ("1", "A, B", 'Says "hello"\nand\r\nmore'),
        ("2", None, "  padded  "),
    ]


def test_csv_write_read_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [("1", " x ", 'q"uote'), ("2", None, "line\nbreak"), ("3", "", "é, ü")],
        "job_id string, agency string, job_description string",
    )
    out = str(tmp_path / "csv")
    files.write_postings_csv(df, out)
    back = files.read_postings_csv(spark, out, df.columns).orderBy("job_id").collect()
    assert [tuple(r) for r in back] == [("1", " x ", 'q"uote'), ("2", None, "line\nbreak"), ("3", None, "é, ü")]


def test_csv_files_are_bounded_so_that_tasks_share_the_reading(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 10)
    df = spark.range(95).selectExpr("string(id) AS job_id", "'two\nlines' AS agency").coalesce(1)
    out = str(tmp_path / "csv")
    files.write_postings_csv(df, out)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 10
    back = files.read_postings_csv(spark, out, df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_parquet_sink_replaces_and_respects_file_count(spark, tmp_path):
    out = str(tmp_path / "pq")
    files.save_parquet(spark.range(100).repartition(4), out)
    files.save_parquet(spark.range(10).repartition(4), out, n_files=1)
    assert files.count_parquet(spark, out).first()["row_count"] == 10
    data_files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(data_files) == 1
