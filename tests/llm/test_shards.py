from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

from hirescope.llm import shards


def test_editing_a_map_moves_only_what_must_move():
    weights = {slot: 50 + slot % 90 for slot in range(1000)}
    first = shards.assign_slots(weights, 8)
    load = Counter()
    for slot, shard in first.items():
        load[shard] += weights[slot]
    assert max(load.values()) - min(load.values()) <= max(weights.values())

    grown = shards.edit_map(first, weights, 9)
    moved = {slot for slot in weights if first[slot] != grown[slot]}
    assert {grown[slot] for slot in moved} == {8}
    assert 0.08 < sum(weights[s] for s in moved) / sum(weights.values()) < 0.14

    shrunk = shards.edit_map(first, weights, 7)
    assert all(shrunk[slot] == first[slot] for slot in weights if first[slot] != 7)
    assert set(shrunk.values()) == set(range(7))


def test_a_stored_map_is_edited_and_its_versions_stay(spark, tmp_path):
    folder, weights = f"{tmp_path}/map", {slot: 100 for slot in range(80)}
    first = {r.slot: r.shard for r in shards.rebalance(spark, folder, weights, 4).collect()}
    again = {r.slot: r.shard for r in shards.rebalance(spark, folder, weights, 4).collect()}
    grown = {r.slot: r.shard for r in shards.rebalance(spark, folder, weights, 5).collect()}
    assert again == first
    moved = [slot for slot in weights if grown[slot] != first[slot]]
    assert len(moved) == 16 and {grown[slot] for slot in moved} == {4}
    assert shards.newest_map(spark, folder) == (3, grown)
    assert spark.read.parquet(folder).count() == 3 * len(weights)


def sharded(spark, rows, n_shards=4):
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int")
    records = shards.with_slots(docs, n_shards)
    slots = shards.assign_slots(shards.slot_weights(records), n_shards)
    return shards.place_records(records, shards.map_table(spark, 1, slots)).collect()


def test_shards_get_equal_bytes_and_gapless_places(spark):
    rows = [(i, f"{i} " + "é" * (i % 37), "x", 1) for i in range(800)] + [(None, None, None, None), (5, "again", "x", 1)]
    placed = sharded(spark, rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in placed) == Counter(
        (i, len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t, *_ in rows
    )
    by_shard = defaultdict(list)
    for r in placed:
        by_shard[r["shard"]].append(r)
    assert set(by_shard) == set(range(4))
    for held in by_shard.values():
        assert sorted(r["place"] for r in held) == list(range(len(held)))
    size = [sum(r["size"] for r in held) for held in by_shard.values()]
    assert max(size) <= 1.1 * min(size)


def test_a_repeated_text_that_outweighs_a_shard_is_split(spark):
    copies = [(i, "the same text again", "x", 1) for i in range(1500)]
    placed = sharded(spark, copies + [(i, f"text {i} stands alone", "x", 1) for i in range(1500, 2000)])
    size = Counter()
    for r in placed:
        size[r["shard"]] += r["size"]
    assert max(size.values()) <= 1.1 * min(size.values())


def test_equal_texts_share_a_shard(spark):
    # The copies of one text fill most of a shard.
    rows = [(i, f"text {i % 300}", "x", 1) for i in range(900)] + [(i, "text 300", "x", 1) for i in range(900, 1100)]
    shard_of = defaultdict(set)
    for r in sharded(spark, rows):
        shard_of[r["text_crc32"]].add(r["shard"])
    assert all(len(s) == 1 for s in shard_of.values())


def test_equal_documents_of_the_table_share_a_shard(spark, sf001):
    placed = shards.sharded_documents(spark, sf001)
    parted = placed.groupBy("text_crc32", "size").agg({"shard": "min", "slot": "count"}).toDF("a", "b", "low", "n")
    highest = placed.groupBy("text_crc32", "size").agg({"shard": "max"}).toDF("a", "b", "high")
    assert parted.join(highest, ["a", "b"]).filter("low <> high").count() == 0


def test_no_records(spark):
    assert sharded(spark, []) == []
