"""Keep the current postings up to date from the change feed, as a stream.

Export and feed records compete per posting in the winner order of
:mod:`hirescope.operators.versions`. Every micro-batch is reduced to its own
winners, which are written as plain Parquet in a folder named after the batch;
the export's winners are in the folder ``batch=-1``. The current table is the
maximum over all folders. As that maximum is associative and idempotent, it does
not depend on batch boundaries, disorder or repeated deliveries. A batch that is
replayed after a restart writes its folder again, so no record is lost or counted
twice, and no batch touches rows of an earlier one.

Winners keep their feed flag and ``received_at`` next to the 30 raw values, since
both take part in the winner order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirescope.operators import versions
from hirescope.schema import POSTING_KEY, RAW_COLUMNS

EXPORT = -1  #: the export's place among the batches
WINNER_SCHEMA = ", ".join([*(f"{c} string" for c in RAW_COLUMNS), "__feed int", "received_at timestamp", "batch bigint"])


def write_winners(records: DataFrame, root: str, batch_id: int) -> None:
    """Write the best record of each posting among ``records`` as those of one batch."""
    key = versions.winner_key(F.col("__feed"), F.col("received_at"))
    best = records.groupBy(*POSTING_KEY).agg(F.max(key).alias("w"))
    best.select("w.rec.*", F.col("w.feed").alias("__feed"), "w.received_at").write.mode("overwrite").parquet(
        f"{root}/batch={batch_id}"
    )


def load_export(export: DataFrame, root: str) -> None:
    """Make the export the table's initial state. Run it once, before the stream first starts."""
    write_winners(versions.tagged_records(export, None), root, EXPORT)


def start_current_postings(
    spark: SparkSession,
    feed_stream: DataFrame,
    root: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query that adds every feed micro-batch to the table at ``root``."""
    writer = feed_stream.writeStream.foreachBatch(
        lambda batch, batch_id: write_winners(versions.tagged_records(None, batch), root, batch_id)
    ).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The current postings: 30 raw values per posting."""
    return versions.current_records(spark.read.schema(WINNER_SCHEMA).parquet(root))
