"""hirescope: Spark-native analytics for raw job-posting exports.

The library reads raw posting exports (all-string columns, as a city job board
publishes them), cleans and types them, derives pay and posting features,
answers hiring and pay questions, validates and versions postings, and keeps a
current postings table up to date from a change feed, in batch or as a stream.

Every transform is a lazy ``DataFrame -> DataFrame`` function built from Spark
built-in expressions, so Catalyst can prune columns, push filters into the
Parquet scan and plan partial aggregation. Only the functions in
``hirescope.sources`` and the job functions in ``hirescope.plans`` and
``hirescope.streaming`` read or write storage.
"""

from hirescope.schema import FEED_COLUMNS, RAW_COLUMNS

__all__ = ["RAW_COLUMNS", "FEED_COLUMNS"]
