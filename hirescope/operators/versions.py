"""Posting versions: upsert of the change feed, current records, history and change reports.

A posting is the exact pair (job_id, posting_type); a NULL posting_type is its
own value. Records compete in *winner order*:

1. ``posting_updated`` read as a UTC timestamp from its first 19 characters
   (NULL or unparsable lowest);
2. ``process_date`` read the same way;
3. a feed record over an export record;
4. the later ``received_at``;
5. finally the record's canonical SHA-256 (see :func:`record_hash`), so the
   result never depends on task order.

The current record of a posting is the maximum of one ordering struct: a plain
aggregate with a map-side partial step, so a posting with very many records
(or a hot key) is reduced before the shuffle and never sorted as a group.
Because that maximum is associative and idempotent, upserting the feed in any
batches, in any order, or twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import parsing
from hirescope.functions.text import blank_to_null
from hirescope.operators.features import pay_factor
from hirescope.schema import POSTING_KEY, RAW_COLUMNS


def tagged_records(export: DataFrame | None, feed: DataFrame | None) -> DataFrame:
    """Export and feed records in one frame, with ``__feed`` (0/1) and ``received_at``."""
    parts = []
    if export is not None:
        parts.append(
            export.select(
                *RAW_COLUMNS,
                F.lit(0).alias("__feed"),
                F.lit(None).cast("timestamp").alias("received_at"),
            )
        )
    if feed is not None:
        parts.append(feed.select(*RAW_COLUMNS, F.lit(1).alias("__feed"), F.col("received_at")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def record_hash(columns: list[str] | None = None) -> Column:
    """SHA-256 (hex) of a record's values in a canonical, unambiguous form: each value as
    its UTF-8 byte length, ``:`` and the value, or ``~`` for NULL, joined by ``|``.

    Equal hashes mean equal records (barring a SHA-256 collision), so versions
    can be told apart by a 64-character key instead of the whole record."""
    parts = [
        F.coalesce(F.concat(F.octet_length(F.col(c)).cast("string"), F.lit(":"), F.col(c)), F.lit("~"))
        for c in (columns or RAW_COLUMNS)
    ]
    return F.sha2(F.concat_ws("|", *parts), 256)


def winner_key(
    feed_flag: Column, received_at: Column, with_record: bool = True, columns: list[str] = RAW_COLUMNS
) -> Column:
    """Ordering struct of a record; its maximum is the winning record (with its values
    of ``columns`` in ``rec`` when ``with_record``)."""
    fields = [
        parsing.utc_timestamp19("posting_updated").alias("ts"),
        parsing.utc_timestamp19("process_date").alias("pts"),
        feed_flag.alias("feed"),
        received_at.alias("received_at"),
        record_hash().alias("hash"),
    ]
    if with_record:
        fields.append(F.struct(*columns).alias("rec"))
    return F.struct(*fields)


def current_records(records: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """One row per posting: the raw values of its winning record, or only those of ``columns``."""
    best = records.groupBy(*POSTING_KEY).agg(
        F.max(winner_key(F.col("__feed"), F.col("received_at"), columns=columns)).alias("w")
    )
    return best.select("w.rec.*")


def merge_current(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the export and keep the current record of every posting."""
    return current_records(tagged_records(export, feed))


def merge_change_log(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Per posting the feed touched: its feed records and whether the upsert inserted,
    updated or left it unchanged. Both winners (export-only and merged) come from
    one aggregate."""
    records = tagged_records(export, feed)
    # Only the winners' hashes are compared, so the aggregates carry no record text.
    key = winner_key(F.col("__feed"), F.col("received_at"), with_record=False)
    per = records.groupBy(*POSTING_KEY).agg(
        F.count_if(F.col("__feed") == 1).alias("feed_records"),
        F.max(key).alias("merged"),
        F.max(F.when(F.col("__feed") == 0, key)).alias("exported"),
    )
    change = (
        F.when(F.col("exported").isNull(), "inserted")
        .when(F.col("merged.hash") == F.col("exported.hash"), "unchanged")
        .otherwise("updated")
    )
    return per.where(F.col("feed_records") > 0).select(
        *POSTING_KEY, F.col("feed_records").cast("bigint").alias("feed_records"), change.alias("change")
    )


def feed_churn(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Per agency and export day of the feed: postings inserted, updated or left unchanged.

    Days are merged in order, an unknown day last. A posting counts once for each day
    that has records of it, for the agency of its winner after that day. Records are first
    reduced to the best one of each posting and day; the winner is then a running maximum
    over the days of a posting.
    """
    records = tagged_records(export, feed)
    key = winner_key(F.col("__feed"), F.col("received_at"), with_record=False)
    of_feed = F.col("__feed") == 1
    daily = records.groupBy(
        *POSTING_KEY, of_feed.alias("of_feed"), F.when(of_feed, parsing.leading_date("process_date")).alias("process_day")
    ).agg(F.max(F.struct(key.alias("key"), blank_to_null("agency").alias("agency"))).alias("best"))
    in_order = Window.partitionBy(*POSTING_KEY).orderBy("of_feed", F.col("process_day").asc_nulls_last())
    before = F.max("best").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.max("best").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = daily.select("of_feed", "process_day", before.alias("before"), after.alias("after")).filter("of_feed")
    is_new, is_same = F.col("before").isNull(), F.col("before.key.hash") == F.col("after.key.hash")
    return merged.groupBy(F.col("after.agency").alias("agency"), "process_day").agg(
        F.count_if(is_new).alias("inserted"),
        F.count_if(~is_new & ~is_same).alias("updated"),
        F.count_if(~is_new & is_same).alias("unchanged"),
    )


def mid_salary(df: DataFrame) -> Column:
    """Annual pay midpoint of raw values, by the annualization rules."""
    factor = pay_factor(blank_to_null("salary_frequency"))
    low = parsing.money("salary_range_from") * factor
    high = parsing.money("salary_range_to") * factor
    return (low + high) / 2.0


def version_history(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Every distinct record of a posting as a numbered version with its validity interval.

    A version that the feed delivered ranks as a feed record with its latest
    ``received_at``, also where the export holds it too. Versions are numbered in
    ascending winner order; ``valid_to`` is the next version's ``valid_from``.

    Versions are told apart by their record hash: the aggregate that finds
    them, and the numbering window after it, move only the hash and the few
    columns the history reports, never the long text of whole records.
    """
    kept = ["posting_updated", "process_date", "salary_range_from", "salary_range_to", "salary_frequency"]
    records = tagged_records(export, feed).select(
        *POSTING_KEY, *kept, "__feed", "received_at", record_hash().alias("__hash")
    )
    versions = records.groupBy(*POSTING_KEY, "__hash", *kept).agg(
        F.max("__feed").alias("__feed"), F.max("received_at").alias("received_at")
    )
    key = F.struct(
        parsing.utc_timestamp19("posting_updated").alias("ts"),
        parsing.utc_timestamp19("process_date").alias("pts"),
        F.col("__feed").alias("feed"),
        F.col("received_at"),
        F.col("__hash").alias("hash"),
    )
    keyed = versions.withColumn("__k", key)
    order = Window.partitionBy(*POSTING_KEY).orderBy("__k")
    numbered = keyed.select(
        *POSTING_KEY,
        F.row_number().over(order).cast("int").alias("version_no"),
        F.col("__k.ts").alias("valid_from"),
        F.lead(F.col("__k.ts")).over(order).alias("valid_to"),
        F.lead(F.lit(1)).over(order).isNull().alias("is_current"),
        "process_date",
        mid_salary(keyed).alias("salary_mid_annual"),
    )
    return numbered


def salary_change_events(history: DataFrame) -> DataFrame:
    """Versions whose annual midpoint differs (NULL-safe) from the previous version's."""
    order = Window.partitionBy(*POSTING_KEY).orderBy("version_no")
    prev = F.lag("salary_mid_annual").over(order)
    return (
        history.select(
            *POSTING_KEY,
            "version_no",
            prev.alias("old_salary"),
            F.col("salary_mid_annual").alias("new_salary"),
            F.col("valid_from").alias("changed_at"),
        )
        .where((F.col("version_no") >= 2) & ~F.col("old_salary").eqNullSafe(F.col("new_salary")))
    )


def stale_updates(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed rows older than the latest exported version of the same posting."""
    latest = (
        export.select(*POSTING_KEY, parsing.utc_timestamp19("posting_updated").alias("t"))
        .groupBy(*POSTING_KEY)
        .agg(F.max("t").alias("current_time"))
        .where(F.col("current_time").isNotNull())
    )
    rows = feed.select(
        *POSTING_KEY, parsing.utc_timestamp19("posting_updated").alias("update_time"), "received_at"
    )
    joined = rows.join(
        latest,
        (rows["job_id"] == latest["job_id"]) & rows["posting_type"].eqNullSafe(latest["posting_type"]),
    )
    return joined.where(F.col("update_time") < F.col("current_time")).select(
        rows["job_id"], rows["posting_type"], "update_time", "current_time", "received_at"
    )


def late_update_report(feed: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per parsed export day (NULL included): records, records later than ``late_hours``
    after the day's 00:00 UTC, and the largest delay in hours."""
    day = parsing.leading_date("process_date")
    delay_s = F.unix_micros("received_at").cast("double") / 1e6 - (
        F.unix_date(day).cast("double") * 86400.0
    )
    rows = feed.select(day.alias("process_date"), (delay_s / 3600.0).alias("delay_hours"))
    return rows.groupBy("process_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay_hours") > late_hours).cast("bigint").alias("late_records"),
        F.max("delay_hours").alias("max_delay_hours"),
    )


def record_ties(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Postings whose top records tie on every ranking key of the winner order
    (update time, export day, feed over export, arrival) yet differ in values:
    ``(job_id, posting_type, tied_versions, update_time)``. The current record of
    such a posting is decided only by the final hash tie-break, so the data
    needs a fix upstream. One aggregate finds each posting's top key; records
    are joined back on it by posting."""
    records = tagged_records(export, feed).select(
        *POSTING_KEY,
        parsing.utc_timestamp19("posting_updated").alias("ts"),
        parsing.utc_timestamp19("process_date").alias("pts"),
        F.col("__feed").alias("feed"),
        "received_at",
        record_hash().alias("hash"),
    )
    key_fields = ["ts", "pts", "feed", "received_at"]
    top = records.groupBy(*POSTING_KEY).agg(F.max(F.struct(*key_fields)).alias("top")).select(
        F.col("job_id").alias("t_job"), F.col("posting_type").alias("t_type"), "top"
    )
    cond = (F.col("job_id") == F.col("t_job")) & F.col("posting_type").eqNullSafe(F.col("t_type"))
    for f in key_fields:
        cond = cond & F.col(f).eqNullSafe(F.col("top")[f])
    tied = records.join(top, cond).select("job_id", "posting_type", "ts", "hash")
    return (
        tied.groupBy("job_id", "posting_type")
        .agg(F.countDistinct("hash").alias("tied_versions"), F.max("ts").alias("update_time"))
        .where(F.col("tied_versions") >= 2)
    )
