"""Passages that repeat, exactly or nearly, across documents.

A hash function gives every stretch of a text a smallest shingle. Stretches with the same
one form a compact window: the node of a Cartesian tree over the hashes, reaching left and
right to the next smaller one. Passages in two documents are similar when the windows
around them have the same smallest shingle under enough of several functions.

A window is looked up in the first document that has its smallest shingle. Where windows
of enough functions overlap and lead to the same document, both texts are compared. Windows
that no passage found so far covers are then looked up in the first document among those
that have them uncovered too. So the work grows with the text, not with the pairs of copies.

Those documents may hold only part of a passage, such as a common line in it. What is still
open is therefore looked up by the hash of the whole stretch, so no equal passage is lost,
however many documents have parts of it. An edited one can be lost that way.

All joins are merge joins: every side grows with the corpus, so none is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.words import blocks, find_words, mix, powers, shingle_hashes
from hirescope.sources.files import stored
from hirescope.sources.tables import read_table

SHINGLE = 5

#: Of so many functions, so many must agree. Passages with a similarity of 0.8 are missed
#: with a chance of 1 in 150, more similar ones more seldom and equal ones never.
FUNCTIONS, AGREEING = 5, 2


def slide(fold: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """``fold``, such as the minimum, over each run of ``length`` values."""
    span = 1
    while 2 * span <= length:
        values, span = fold(values[:-span], values[span:]), 2 * span
    rest = length - span
    return fold(values[: len(values) - rest], values[rest:])


def compact_windows(values: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Windows at least ``width`` wide, as arrays of left end, smallest value and right end.

    ``values`` holds the hashes of several texts, which begin at ``first``. Of equal
    hashes the leftmost counts as the smallest.
    """
    n = len(values)
    if n < width:
        return (np.zeros(0, dtype=np.int64),) * 3
    # least[j][i]: the smallest of the 2**j values from i on.
    least = [values]
    while 2 ** len(least) <= n:
        half = 2 ** (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))

    # A value heads a window when it is the smallest of a run of ``width`` values.
    runs = np.pad(slide(np.minimum, values, width), width - 1)
    at = np.flatnonzero(slide(np.maximum, runs, width) == values)
    own = values[at]

    right, left = at + 1, at  # exclusive right end, inclusive left end
    for j in reversed(range(len(least))):
        fits = right + 2**j <= n
        step = fits & (least[j][np.where(fits, right, 0)] >= own)
        right = right + step * 2**j
        fits = left >= 2**j
        step = fits & (least[j][np.where(fits, left - 2**j, 0)] > own)
        left = left - step * 2**j
    text = np.searchsorted(first, at, side="right") - 1
    left, right = np.maximum(left, first[text]), np.minimum(right, first[text + 1])
    wide = right - left >= width
    return left[wide], at[wide], right[wide]


def first_of_row(values: np.ndarray, text: np.ndarray, begin: np.ndarray, width: int) -> np.ndarray:
    """Flags the windows that don't continue the one before with the same smallest value.

    A line repeated throughout a text heads a window each time. In a row they say no more
    than one window, which stays about as narrow as others: ``width`` places.
    """
    opens = np.ones(len(values), dtype=bool)
    opens[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    place = (begin - begin[opens][np.cumsum(opens) - 1]) // width
    opens[1:] |= place[1:] > place[:-1]
    return opens


def passage_windows(docs: DataFrame, width: int) -> DataFrame:
    """Windows of each document under each function, with columns ``key``, ``id``, ``begin`` and ``end``.

    ``key`` stands for the smallest shingle and the function. Stretches of ``width`` shingles
    that start from ``begin`` to ``end`` have it. Windows in a row with the same key are joined.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for start, block in blocks(batch.column("text").to_pylist()):
                hashes, first = shingle_hashes(find_words(block), SHINGLE)
                for function in range(1, FUNCTIONS + 1):
                    values = mix(hashes, function)
                    left, at, right = compact_windows(values, first, width)
                    text = np.searchsorted(first, at, side="right") - 1
                    begin, end = np.maximum(left, at - width + 1), np.minimum(at, right - width)
                    opens = first_of_row(values[at], text, begin, width)
                    end = end[np.append(opens[1:], True)[: len(opens)]]
                    at, text, begin = at[opens], text[opens], begin[opens]
                    yield pa.record_batch(
                        [
                            pa.array(values[at].view(np.int64)),
                            pa.array(ids[start + text]),
                            pa.array((begin - first[text]).astype(np.int32)),
                            pa.array((end - first[text]).astype(np.int32)),
                        ],
                        names=["key", "id", "begin", "end"],
                    )

    return docs.mapInArrow(windows, "key long, id long, begin int, end int")


def agreeing_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``id`` and ``first_id`` with a place where windows of enough functions overlap."""
    windows = shared.filter("id <> first_id")
    opened = windows.select("id", "first_id", F.col("begin").alias("at"), F.lit(1).alias("change"))
    closed = windows.select("id", "first_id", (F.col("end") + 1).alias("at"), F.lit(-1).alias("change"))
    so_far = Window.partitionBy("id", "first_id").orderBy("at", "change")
    agreeing = F.sum("change").over(so_far)
    return (
        opened.union(closed)
        .select("id", "first_id", agreeing.alias("agreeing"))
        .filter(F.col("agreeing") >= AGREEING)
        .select("id", "first_id")
        .distinct()
    )


def repeated_stretches(shared: np.ndarray, width: int, threshold: float) -> list[tuple[int, int]]:
    """Stretches of at least ``width`` flags of which at least ``threshold`` are set."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], shared.astype(np.int8), [0]])))
    stretches: list[list[int]] = []  # begin, end, flags set
    for begin, end in edges.reshape(-1, 2).tolist():
        if stretches:
            before = stretches[-1]
            if before[2] + end - begin >= threshold * (end - before[0]):
                before[1:] = [end, before[2] + end - begin]
                continue
        stretches.append([begin, end, end - begin])
    return [(begin, end) for begin, end, _ in stretches if end - begin >= width]


def shared_share(similarity: float) -> float:
    """The share of their shingles that passages of equal size with a Jaccard similarity have in common."""
    return 2 * similarity / (1 + similarity)


PASSAGE_SCHEMA = "id long, first_id long, first_word long, start_byte long, end_byte long, n_words long"


def compare_passages(
    pairs: DataFrame, texts: DataFrame, min_words: int, similarity: float
) -> DataFrame:
    """The passages of document ``id`` that document ``first_id`` has too."""
    threshold = shared_share(similarity)
    names = [field.split()[0] for field in PASSAGE_SCHEMA.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, others = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            rows = []
            for doc, other, text, other_text in zip(*(c.to_pylist() for c in batch.columns)):
                if other != known:  # pairs come in order of the other document
                    known, others = other, np.unique(shingle_hashes(find_words([other_text]), SHINGLE)[0])
                words = find_words([text])
                hashes, _ = shingle_hashes(words, SHINGLE)
                shared = np.isin(hashes, others)
                for a, b in repeated_stretches(shared, min_words - SHINGLE + 1, threshold):
                    last = b + SHINGLE - 2
                    rows.append((doc, other, a, words.starts[a], words.ends[last], last - a + 1))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)

    involved = pairs.select(F.explode(F.array("id", "first_id")).alias("id")).distinct()
    needed = stored(texts.join(involved.hint("merge"), "id", "left_semi"), "compared-texts")
    return (
        pairs.join(needed.hint("merge"), "id")
        .join(needed.toDF("first_id", "first_text").hint("merge"), "first_id")
        .select("id", "first_id", "text", "first_text")
        .mapInArrow(compare, PASSAGE_SCHEMA)
    )


def repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    similarity: float = 0.8,
) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document has too.

    One row per passage: the id column, ``first_id`` (the smallest id among the earlier
    documents compared that have it), ``start_byte`` and ``end_byte`` in the UTF-8 text,
    and ``n_words``. Passages may be edited as long as the Jaccard similarity of their 5-word
    shingles stays at ``similarity``. Each passage is given with one document that has it, not
    with all of them. Repeats within a document don't count. Null texts,
    shorter texts and rows with a null id have no passages.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = rows.filter("id IS NOT NULL AND text IS NOT NULL")
    width = min_words - SHINGLE + 1
    windows = passage_windows(texts, width)
    firsts = stored(first_documents(windows), "first-documents")
    shared = stored(windows.join(firsts.hint("merge"), "key"), "shared-windows")
    pairs = stored(agreeing_pairs(shared), "passage-pairs")
    found = stored(compare_passages(pairs, texts, min_words, similarity), "first-passages")
    left = stored(uncovered(shared.filter("id <> first_id").drop("first_id"), found, width), "uncovered-windows")
    again = left.join(first_documents(left).hint("merge"), "key")
    later = compare_passages(stored(agreeing_pairs(again), "later-pairs"), texts, min_words, similarity)
    found = stored(found.union(later), "edited-passages")
    equal = stored(equal_pairs(shared, found, texts, width), "equal-pairs")
    found = found.union(compare_passages(equal, texts, min_words, similarity))
    return (
        found.groupBy("id", "start_byte", "end_byte", "n_words")
        .agg(F.min("first_id").alias("first_id"))
        .select(F.col("id").alias(id_col), "first_id", "start_byte", "end_byte", "n_words")
    )


def first_documents(windows: DataFrame) -> DataFrame:
    """``first_id``, the smallest document of each ``key`` that several have."""
    ends = windows.groupBy("key").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return ends.filter("first_id < last_id").drop("last_id")


def uncovered(windows: DataFrame, found: DataFrame, width: int) -> DataFrame:
    """The windows whose middle lies in none of the passages ``found``."""
    last = F.col("first_word") + F.col("n_words") - SHINGLE
    covers = found.select("id", "first_word", last.alias("last_word")).hint("merge").alias("cover")
    middle = f"(own.begin + own.end + {width}) / 2"
    is_covered = F.expr(f"own.id = cover.id AND {middle} BETWEEN cover.first_word AND cover.last_word")
    return windows.alias("own").join(covers, is_covered, "left_anti")


def outside(windows: DataFrame, found: DataFrame, width: int) -> DataFrame:
    """The windows that reach beyond each of the passages ``found``."""
    last = F.col("first_word") + F.col("n_words") - SHINGLE
    covers = found.select("id", "first_word", last.alias("last_word")).hint("merge").alias("cover")
    inside = f"own.begin >= cover.first_word AND own.end + {width - 1} <= cover.last_word"
    return windows.alias("own").join(covers, F.expr(f"own.id = cover.id AND {inside}"), "left_anti")


def common_places(windows: DataFrame) -> DataFrame:
    """Where windows of all functions overlap, as lists ``places`` of ``begin`` and ``end`` for each ``id``.

    Equal stretches have the same smallest shingle under every function.
    """

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places = [], []
            for doc, begins, ends in zip(*(c.to_pylist() for c in batch.columns)):
                at = np.concatenate([begins, np.add(ends, 1)])
                order = np.argsort(at, kind="stable")
                depth = np.cumsum(np.repeat([1, -1], len(begins))[order])
                at = at[order]
                full = np.flatnonzero((depth[:-1] >= FUNCTIONS) & (at[1:] > at[:-1]))
                if len(full):
                    ids.append(doc)
                    places.append([{"begin": b, "end": e - 1} for b, e in zip(at[full].tolist(), at[full + 1].tolist())])
            place = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(places, place)], names=["id", "places"])

    grouped = windows.groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("w"))
    return (
        grouped.filter(F.size("w") >= FUNCTIONS)
        .select("id", "w.begin", "w.end")
        .mapInArrow(overlap, "id long, places array<struct<begin: int, end: int>>")
    )


def stretch_hashes(places: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``key``, a hash of the ``width`` shingles from ``begin`` on, for all of the places."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = powers(width)
        for batch in batches:
            for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                hashes, _ = shingle_hashes(find_words([text]), SHINGLE)
                at = np.unique(np.concatenate([np.arange(p["begin"], p["end"] + 1) for p in places]))
                at = at[at + width <= len(hashes)]  # another text may have the same id
                total = np.zeros(len(at), dtype=np.uint64)
                for k, factor in enumerate(factors):
                    total += hashes[at + k] * factor
                yield pa.record_batch(
                    [pa.array(mix(total).view(np.int64)), pa.array(np.full(len(at), doc)), pa.array(at.astype(np.int32))],
                    names=["key", "id", "begin"],
                )

    rows = texts.join(places.hint("merge"), "id").select("id", "text", "places")
    return rows.mapInArrow(describe, "key long, id long, begin int")


def equal_pairs(shared: DataFrame, found: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Pairs ``id`` and ``first_id`` with an equal stretch that none of the passages ``found`` holds."""
    own = shared.filter("id <> first_id").select("key", "id", "begin", "end")
    left = stored(outside(own, found, width), "open-windows")
    wanted = stored(common_places(left), "open-places")
    keys = left.join(wanted.select("id").hint("merge"), "id", "left_semi").select("key").distinct()
    places = common_places(shared.join(keys.hint("merge"), "key", "left_semi"))
    stretches = stored(stretch_hashes(places, texts, width), "open-stretches")
    pairs = stretches.join(first_documents(stretches).hint("merge"), "key").filter("id <> first_id")
    return outside(pairs.withColumn("end", F.col("begin")), found, width).select("id", "first_id").distinct()


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the ``documents`` table that repeat across documents."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the given passages, which stay in the document that had them first.

    ``n_chars``, if there is one, follows the new text. White space around a cut is kept,
    and a text that was repeated as a whole becomes empty. Rows and columns stay as they are.
    """
    added = max(docs.columns, key=len) + "_cuts"  # longer than any name, so it is free
    spans = F.collect_set(F.struct("start_byte", "end_byte")).alias(added)
    cuts = stored(passages.groupBy("doc_id").agg(spans), "cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column(added).to_pylist()):
                if spans:
                    data, kept, end = text.encode(), [], 0
                    for span in sorted((s["start_byte"], s["end_byte"]) for s in spans):
                        kept.append(data[end : max(span[0], end)])
                        end = max(end, span[1])
                    text = b"".join([*kept, data[end:]]).decode()
                texts.append(text)
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1 : -1]]
            yield pa.record_batch(columns, names=batch.schema.names[:-1])

    shorter = docs.join(cuts, "doc_id", "left").select(*docs.columns, added).mapInArrow(cut, docs.schema)
    if "n_chars" not in docs.columns:
        return shorter
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
