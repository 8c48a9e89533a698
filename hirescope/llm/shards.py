"""Sharding by fixed virtual slots.

A record's slot is a hash of its text, so equal texts share one. Which shard serves a
slot is a small versioned table, built to give shards equal bytes. When the number of
shards or the data change, the newest version is read, edited and appended as the next:
only the slots that must move do.

Equal texts stay together, with one exception: a text that alone outweighs a shard, for
instance when a third of the corpus is one repeated text, is dealt out over all slots.
"""

from __future__ import annotations

import heapq
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.sources.files import stored, work_dir
from hirescope.sources.tables import read_table

SLOTS = 4096
#: Bins in which the records of a slot are numbered.
BINS = 64

MAP_SCHEMA = "version int, slot int, shard int"


def assign_slots(weights: dict[int, int], n_shards: int) -> dict[int, int]:
    """A first map: heaviest slot first, each to the lightest shard."""
    return edit_map({}, weights, n_shards)


def edit_map(current: dict[int, int], weights: dict[int, int], n_shards: int) -> dict[int, int]:
    """The next version of a map for new weights or another number of shards.

    Slots keep their shard unless it is gone or overfull. An overfull shard gives
    away its lightest slots, but never so many that it falls below the mean; a
    further shard thus takes slots only into itself.
    """
    mean = sum(weights.values()) / n_shards
    held: list[list[int]] = [[] for _ in range(n_shards)]
    moving = []
    for slot in weights:
        shard = current.get(slot, n_shards)
        (held[shard] if shard < n_shards else moving).append(slot)
    load = [sum(weights[slot] for slot in slots) for slots in held]
    for shard, slots in enumerate(held):
        slots.sort(key=lambda slot: (-weights[slot], slot))
        while slots and load[shard] - weights[slots[-1]] >= mean:
            load[shard] -= weights[slots[-1]]
            moving.append(slots.pop())
    # Among equally light shards, the one that serves the fewest slots comes first.
    lightest = [(load[shard], len(held[shard]), shard) for shard in range(n_shards)]
    heapq.heapify(lightest)
    for slot in sorted(moving, key=lambda slot: (-weights[slot], slot)):
        weight, _, shard = heapq.heappop(lightest)
        held[shard].append(slot)
        heapq.heappush(lightest, (weight + weights[slot], len(held[shard]), shard))
    return {slot: shard for shard, slots in enumerate(held) for slot in slots}


def with_slots(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored table of the id column with ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``slot`` and ``bin``.

    A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = stored(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "records",
    )
    # Fewer texts than shards can outweigh one.
    total = records.agg(F.sum("size").alias("total")).scalar()
    weights = records.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    heavy = [row.text_hash for row in weights.filter(F.col("bytes") * n_shards > total).select("text_hash").collect()]
    spread = F.when(F.col("text_hash").isin(heavy), F.xxhash64("text_hash", id_col)).otherwise(F.col("text_hash"))
    return records.select(
        id_col,
        "size",
        "text_crc32",
        F.pmod(spread, F.lit(SLOTS)).cast("int").alias("slot"),
        F.pmod(F.xxhash64(id_col), F.lit(BINS)).cast("int").alias("bin"),
    )


def slot_weights(records: DataFrame) -> dict[int, int]:
    """Bytes of each slot, 0 for unused ones; as many entries as there are slots."""
    rows = records.groupBy("slot").agg(F.sum("size")).collect()
    return dict.fromkeys(range(SLOTS), 0) | {slot: size for slot, size in rows}


def map_table(spark: SparkSession, version: int, shards: dict[int, int]) -> DataFrame:
    """A slot-to-shard map as a table."""
    rows = json.dumps([[version, slot, shard] for slot, shard in shards.items()])
    entry = F.explode(F.from_json(F.lit(rows), "array<array<int>>")).alias("e")
    names = [field.split()[0] for field in MAP_SCHEMA.split(", ")]
    return spark.range(1).select(entry).select(*(F.col("e")[i].alias(c) for i, c in enumerate(names)))


def newest_map(spark: SparkSession, folder: str) -> tuple[int, dict[int, int]]:
    """The newest version of the map stored in ``folder`` and its number; 0 and no slots if there is none."""
    try:
        versions = spark.read.schema(MAP_SCHEMA).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    newest = versions.agg(F.max("version")).scalar()
    rows = versions.filter(F.col("version") == newest).collect()
    return (rows[0].version, {row.slot: row.shard for row in rows}) if rows else (0, {})


def rebalance(spark: SparkSession, folder: str, weights: dict[int, int], n_shards: int) -> DataFrame:
    """Edit the newest map in ``folder`` for these weights, append the next version and return it."""
    version, current = newest_map(spark, folder)
    map_table(spark, version + 1, edit_map(current, weights, n_shards)).write.mode("append").parquet(folder)
    return spark.read.schema(MAP_SCHEMA).parquet(folder).filter(F.col("version") == version + 1)


def place_records(records: DataFrame, shard_map: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Give each record its ``shard`` and its ``place`` there, numbered from 0 without gaps.

    ``shard_map`` is one version of the map. Records are numbered in bins, so no
    task handles a whole shard or slot.
    """
    bins = records.groupBy("slot", "bin").agg(F.count(F.lit(1)).alias("_n")).join(shard_map.select("slot", "shard"), "slot")
    before = Window.partitionBy("shard").orderBy("slot", "bin")
    starts = bins.select("slot", "bin", "shard", (F.sum("_n").over(before) - F.col("_n")).alias("_start"))
    in_bin = Window.partitionBy("slot", "bin").orderBy(id_col)
    return (
        records.withColumn("_row", F.row_number().over(in_bin))
        .join(starts, ["slot", "bin"])
        .withColumn("place", F.col("_start") + F.col("_row") - 1)
        .drop("_start", "_row")
    )


def sharded_documents(spark: SparkSession, tables_dir: str, n_shards: int = 8) -> DataFrame:
    """Put the ``documents`` table into shards of nearly equal bytes, equal texts together.

    ``slot`` is the record's place in its shard, ``law`` names what the sharding
    keeps: equal ``bytes``. ``grown_shard`` is null, as a further shard is filled
    by editing the map for the bytes at that time. Only a text that alone outweighs
    a shard is spread over several.
    """
    records = with_slots(read_table(spark, tables_dir, "documents"), n_shards)
    shard_map = rebalance(spark, work_dir(spark, "slot-map"), slot_weights(records), n_shards)
    return place_records(records, shard_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )
