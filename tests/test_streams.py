"""Streaming jobs end in the same tables as their batch definitions, whatever the batches."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from support import  tables_dir
from hirescope.operators import versions
from hirescope.schema import FEED_COLUMNS, feed_schema
from hirescope.sources import tables
from hirescope.streaming import agency_daily, current_postings


@pytest.fixture(scope="module")
def split_feed(tmp_path_factory):
    """The sf0.01 feed split into eight files in arrival order, for many micro-batches."""
    src = pq.read_table(os.path.join(tables_dir("sf0.01"), "posting_updates.parquet"))
    src = src.sort_by("received_at")
    out = tmp_path_factory.mktemp("feed")
    n = src.num_rows
    step = (n + 7) // 8
    for i in range(8):
        pq.write_table(src.slice(i * step, step), out / f"part-{i:02d}.parquet")
    return str(out)


def posting_record(**values):
    return tuple((dict.fromkeys(FEED_COLUMNS) | values)[c] for c in FEED_COLUMNS)


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    day = dt.datetime(2024, 7, 5, tzinfo=dt.timezone.utc)
    # Made-up versions: job 1 is updated, job 2 gets a stale record, job 3 is new.
    exported = [
        posting_record(job_id=job, posting_type="Internal", level=level, posting_updated="2024-07-02T00:00:00")
        for job, level in [("1", "old"), ("2", "kept")]
    ]
    updates = [
        posting_record(job_id=job, posting_type="Internal", level=level, posting_updated=updated, received_at=day)
        for job, level, updated in [
            ("1", "new", "2024-07-03T00:00:00"),
            ("2", "stale", "2024-07-01T00:00:00"),
            ("3", "first", None),
        ]
    ]
    root = str(tmp_path / "t")
    current_postings.load_export(spark.createDataFrame(exported, feed_schema()), root)
    batch = versions.tagged_records(None, spark.createDataFrame(updates, feed_schema()))
    for _ in range(2):
        current_postings.write_winners(batch, root, 0)
        got = current_postings.current_table(spark, root).collect()
        assert sorted((r["job_id"], r["level"]) for r in got) == [("1", "new"), ("2", "kept"), ("3", "first")]


def test_swapped_neighbours_in_different_batches_both_count(spark, tmp_path):
    day = dt.datetime(2024, 7, 5, tzinfo=dt.timezone.utc)
    last = day + dt.timedelta(days=3)
    # Made-up arrivals: the second is just in time for its window, but comes after a newer record.
    for i, received in enumerate([last + dt.timedelta(seconds=1), last, last + dt.timedelta(days=9)]):
        updated = "2024-07-04T10:00:00" if i < 2 else "2024-07-16T00:00:00"
        first = posting_record(agency="A", posting_updated="2024-07-04T09:00:00", received_at=day)
        row = posting_record(agency="A", posting_updated=updated, received_at=received)
        batch = spark.createDataFrame([first, row] if i == 0 else [row], feed_schema())
        agency_daily.count_batch(spark, str(tmp_path), batch, i)
    got = agency_daily.all_windows(spark, str(tmp_path)).collect()
    assert sorted((r["window_start"].day, r["updates"]) for r in got) == [(4, 2), (16, 1)]
    published = spark.read.parquet(str(tmp_path / "windows")).collect()
    assert [(r["window_start"].day, r["updates"], r["batch"]) for r in published] == [(4, 2, 2)]
