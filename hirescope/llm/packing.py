"""Packing tokenized documents into training sequences of a fixed length.

The packing is worked out on counts per length, of which there are at most as
many as the sequence has tokens, whatever the size of the corpus. Documents then
look up their place by their rank among those of equal length.

First a dominance reduction fixes small sets that some best packing must
contain (Martello and Toth): for the longest open piece, a set of companions is
final when every other choice could be exchanged for it without needing more
sequences. What no rule settles is packed best-fit, longest first.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.sources.files import stored
from hirescope.llm.vocabulary import default_vocabulary_path, load_vocabulary
from hirescope.sources.tables import read_table

#: Pieces of one length are ranked within this many bins.
RANK_BINS = 256

Bin = tuple[tuple[int, int], ...]  #: ((length, pieces of that length), ...)


def token_pieces(
    docs: DataFrame,
    capacity: int,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and cut those over ``capacity``.

    One row per piece: the id column, ``piece``, ``start`` (tokens before it),
    ``length`` and ``ids_crc32`` (of the ids as little-endian 32-bit numbers).
    Only the first piece of a cut document may be shorter than ``capacity``.
    A null text counts as empty and gives one piece holding ``end_id``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_vocabulary(vocabulary).encode
        for batch in batches:
            source, cuts = [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    source.append(row)
                    cuts.append((piece, start, end - start, crc32(ids[start:end])))
            piece, start, length, crc = np.array(cuts, dtype=np.int64).reshape(-1, 4).T
            yield pa.record_batch(
                [
                    batch.column("id").take(pa.array(source, pa.int64())),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(crc),
                ],
                names=[id_col, "piece", "start", "length", "ids_crc32"],
            )

    return rows.mapInArrow(
        pieces, f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long"
    )


class Lengths:
    """Open pieces, counted by length."""

    def __init__(self, counts: dict[int, int]):
        self.count = {length: n for length, n in counts.items() if n}
        self.present = sorted(self.count)

    def take(self, length: int, n: int) -> None:
        self.count[length] -= n
        if not self.count[length]:
            del self.count[length]
            self.present.remove(length)

    def smallest(self, k: int, above: int = 0) -> list[int]:
        """The ``k`` shortest pieces longer than ``above``; fewer if there are fewer."""
        found: list[int] = []
        for length in self.present[bisect_right(self.present, above) :]:
            found += [length] * min(self.count[length], k - len(found))
            if len(found) == k:
                break
        return found

    def largest_within(self, room: int) -> int | None:
        at = bisect_right(self.present, room)
        return self.present[at - 1] if at else None


def dominant_companions(lengths: Lengths, room: int) -> list[int] | None:
    """The companions that a piece leaving ``room`` can be given for good.

    ``lengths`` excludes the piece itself. None when no rule applies.
    """
    best = lengths.largest_within(room)
    if best is None:
        return []  # nothing fits beside it
    short = lengths.smallest(3)
    if best == room or sum(short[:2]) > room or len(short) == 1:
        return [best]  # a full sequence, or only one companion can fit
    if len(short) == 3 and sum(short) <= room:
        return None
    # At most two companions fit. The longest one and the longest beside it win
    # when no other pair has both members longer than the second.
    lengths.take(best, 1)
    second = lengths.largest_within(room - best)
    lengths.count[best] = lengths.count.get(best, 0) + 1
    if best not in lengths.present:
        insort(lengths.present, best)
    if second is None:
        return None
    longer = lengths.smallest(2, above=second)
    return [best, second] if len(longer) < 2 or sum(longer) > room else None


def reduce_by_dominance(lengths: Lengths, capacity: int) -> list[tuple[Bin, int]]:
    """Fix dominant sets, longest piece first, and take them out of ``lengths``."""
    fixed: list[tuple[Bin, int]] = []
    for length in reversed(list(lengths.present)):
        while length in lengths.count:
            lengths.take(length, 1)
            companions = dominant_companions(lengths, capacity - length)
            lengths.count[length] = lengths.count.get(length, 0) + 1
            if length not in lengths.present:
                insort(lengths.present, length)
            if companions is None:
                break
            members = [length, *companions]
            parts = tuple((x, members.count(x)) for x in dict.fromkeys(members))
            # Taking pieces away never makes another choice better, so the set
            # stays dominant for as long as its members last.
            copies = min(lengths.count[x] // n for x, n in parts)
            for x, n in parts:
                lengths.take(x, n * copies)
            fixed.append((parts, copies))
    return fixed


def best_fit(lengths: Lengths, capacity: int) -> list[tuple[Bin, int]]:
    """Pack what is open, longest first, each piece where it leaves the least room."""
    open_bins: dict[int, list[tuple[Bin, int]]] = {capacity: []}
    rooms = [capacity]  # ascending; an endless supply of empty sequences comes last
    for length in reversed(list(lengths.present)):
        left = lengths.count[length]
        while left:
            room = rooms[bisect_left(rooms, length)]
            # The fullest sequence that fits stays the fullest until it no longer fits.
            per_bin = min(room // length, left)
            if room == capacity:
                parts, copies = (), left // per_bin
            else:
                parts, available = open_bins[room].pop()
                copies = min(available, left // per_bin)
                if available > copies:
                    open_bins[room].append((parts, available - copies))
                if not open_bins[room]:
                    del open_bins[room]
                    rooms.remove(room)
            left -= copies * per_bin
            rest = room - per_bin * length
            if rest not in open_bins:
                open_bins[rest] = []
                insort(rooms, rest)
            open_bins[rest].append(((*parts, (length, per_bin)), copies))
    return [group for groups in open_bins.values() for group in groups]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Bin, int]]:
    """Contents of sequences, each with the number of sequences that look like it."""
    lengths = Lengths(counts)
    return reduce_by_dominance(lengths, capacity) + best_fit(lengths, capacity)


def places(plan: list[tuple[Bin, int]]) -> np.ndarray:
    """Where the pieces of each length go, by their rank.

    Rows (length, first rank, first sequence, pieces per sequence, offset),
    sorted by length and rank.
    """
    rows, ranked, sequence = [], {}, 0
    for parts, copies in plan:
        offset = 0
        for length, n in parts:
            rank = ranked.get(length, 0)
            rows.append((length, rank, sequence, n, offset))
            ranked[length] = rank + n * copies
            offset += length * n
        sequence += copies
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` up to ``capacity``.

    ``pieces`` should be a stored table, as it is read twice. Pieces of equal
    length are interchangeable; ties and repeated rows each get their own place.
    """
    extra = [c for c in ("sequence_id", "offset") if c in pieces.columns]
    pieces = pieces.drop(*extra)
    columns = pieces.columns
    binned = pieces.withColumn("_bin", F.pmod(F.xxhash64(*columns), F.lit(RANK_BINS)))
    bins = stored(binned.groupBy("length", "_bin").agg(F.count(F.lit(1)).alias("_n")), "lengths")
    counts = {r["length"]: r["n"] for r in bins.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    table = places(plan_sequences(counts, capacity))

    before = Window.partitionBy("length").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = bins.select(
        "length", "_bin", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")
    )
    in_bin = Window.partitionBy("length", "_bin").orderBy(F.lit(0))
    ranked = (
        binned.withColumn("_row", F.row_number().over(in_bin))
        .join(starts, ["length", "_bin"])
        .select(*columns, (F.col("_first") + F.col("_row") - 1).alias("_rank"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = 1 << 48  # more than the pieces of one length
        keys = table[:, 0] * span + table[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            row = table[np.searchsorted(keys, length * span + rank, side="right") - 1]
            nth = rank - row[:, 1]
            placed = [pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length)]
            yield pa.record_batch(
                [*batch.columns[:-1], *placed], names=[*columns, "sequence_id", "offset"]
            )

    schema = pieces.withColumns({c: F.lit(0).cast("long") for c in ("sequence_id", "offset")}).schema
    return ranked.mapInArrow(place, schema)


def packed_documents(
    spark: SparkSession, tables_dir: str, capacity: int = 2048, vocabulary: str | None = None
) -> DataFrame:
    """Pack the ``documents`` table into sequences of at most ``capacity`` tokens."""
    docs = read_table(spark, tables_dir, "documents")
    vocabulary = vocabulary or default_vocabulary_path()
    return pack_pieces(stored(token_pieces(docs, capacity, vocabulary), "pieces"), capacity)
