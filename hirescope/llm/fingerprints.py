"""Document fingerprints: invertible Bloom lookup sketches of paragraph digests.

Each paragraph's digest is added to three cells of a small table. Subtracting the
tables of two versions cancels what they share. Cells left with a single digest
reveal it, and taking it out of its other cells reveals more, until the paragraphs
that differ are known. When more differ than the table can hold, tables of twice
the size are tried.

A paragraph is a line; a line of many words is cut every few words, so that
an edit in a long line changes only what follows it in that line.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.words import blocks, find_words, mix, span_hashes
from hirescope.sources.tables import read_table

CELLS = 24  #: of a fingerprint; a multiple of ``HASHES``
HASHES = 3
PARAGRAPH_WORDS = 8
NEWLINE = 10

CELL = np.dtype([("count", "<i4"), ("key", "<u8"), ("check", "<u4")])


class Digests(NamedTuple):
    """Paragraph digests of several texts; repeats in a text have digests of their own."""

    keys: np.ndarray
    first: np.ndarray  #: index of each text's first digest, and the number of digests

    def of(self, texts: np.ndarray) -> Digests:
        n = np.diff(self.first)[texts]
        first = np.concatenate([[0], np.cumsum(n)])
        return Digests(self.keys[np.arange(first[-1]) + np.repeat(self.first[texts] - first[:-1], n)], first)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def paragraph_digests(texts: list[str | None]) -> Digests:
    """Digests of whole paragraphs, white space included. An empty text has none."""
    words = find_words(texts)
    n_texts = len(texts)
    line = np.concatenate([[0], np.cumsum(words.data == NEWLINE)])[words.starts]
    text_of = np.repeat(np.arange(n_texts), np.diff(words.first))
    at = np.arange(len(words.starts))
    new_line = np.ones(len(at), dtype=bool)
    new_line[1:] = (line[1:] != line[:-1]) | (text_of[1:] != text_of[:-1])
    in_line = at - np.maximum.accumulate(np.where(new_line, at, 0))
    begins = words.starts[in_line % PARAGRAPH_WORDS == 0]
    # White space before the first word is a paragraph too.
    filled = np.diff(words.text_starts) > 1
    begins = np.union1d(begins, words.text_starts[:-1][filled])
    owner = np.searchsorted(words.text_starts, begins, side="right") - 1
    ends = np.minimum(np.append(begins[1:], len(words.data)), words.text_starts[owner + 1] - 1)
    hashes = span_hashes(words.data, begins, ends)
    first = np.searchsorted(owner, np.arange(n_texts + 1))
    for begin, end in zip(first, first[1:]):
        hashes[begin:end].sort()
    # Number equal paragraphs of a text, so that each counts.
    at = np.arange(len(hashes))
    fresh = np.ones(len(at), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    repeat = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return Digests(mix(hashes + repeat.astype(np.uint64)), first)


class Sketch(NamedTuple):
    """Cells of several texts; one row per text."""

    count: np.ndarray
    key: np.ndarray
    check: np.ndarray

    def __sub__(self, other: Sketch) -> Sketch:
        return Sketch(*(mine - theirs for mine, theirs in zip(self, other)))


def cells_of(keys: np.ndarray, n_cells: int) -> np.ndarray:
    """The cells of each digest: one in each third of the table."""
    part = n_cells // HASHES
    return np.stack(
        [(mix(keys, n_cells + i) % np.uint64(part)).astype(np.int64) + i * part for i in range(HASHES)]
    )


def check_of(keys: np.ndarray) -> np.ndarray:
    return mix(keys, 5) & np.uint64(0xFFFFFFFF)


def sketch(digests: Digests, n_cells: int = CELLS) -> Sketch:
    n_texts = len(digests.first) - 1
    row = np.repeat(np.arange(n_texts) * n_cells, digests.counts)
    at = (cells_of(digests.keys, n_cells) + row).ravel()
    result = Sketch(*(np.zeros(n_texts * n_cells, t) for t in (np.int64, np.uint64, np.uint64)))
    np.add.at(result.count, at, 1)
    np.add.at(result.key, at, np.tile(digests.keys, HASHES))
    np.add.at(result.check, at, np.tile(check_of(digests.keys), HASHES))
    return Sketch(*(part.reshape(n_texts, n_cells) for part in result))


def peel(difference: Sketch) -> tuple[np.ndarray, np.ndarray]:
    """Recover the digests in a difference of sketches.

    Returns how many were recovered for each row, and whether they are all.
    """
    n_rows, n_cells = difference.count.shape
    count, key, check = (part.reshape(-1).copy() for part in difference)
    found = np.zeros(n_rows, dtype=np.int64)
    look = np.arange(len(count))
    while True:
        look = look[np.abs(count[look]) == 1]
        one = np.where(count[look] == 1, key[look], np.uint64(0) - key[look])
        seen = np.where(count[look] == 1, check[look], np.uint64(0) - check[look])
        pure = seen == check_of(one)
        if not pure.any():
            break
        rows, keys, signs = look[pure] // n_cells, one[pure], count[look[pure]]
        # A digest may be alone in several of its cells.
        order = np.lexsort((keys, rows))
        rows, keys, signs = rows[order], keys[order], signs[order]
        fresh = np.ones(len(rows), dtype=bool)
        fresh[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
        rows, keys, signs = rows[fresh], keys[fresh], signs[fresh]
        np.add.at(found, rows, 1)
        at = (cells_of(keys, n_cells) + rows * n_cells).ravel()
        sign = np.tile(signs, HASHES)
        np.subtract.at(count, at, sign)
        np.subtract.at(key, at, np.tile(keys, HASHES) * sign.astype(np.uint64))
        np.subtract.at(check, at, np.tile(check_of(keys), HASHES) * sign.astype(np.uint64))
        look = np.unique(at)
    empty = (count == 0) & (key == 0) & (check == 0)
    return found, empty.reshape(n_rows, n_cells).all(axis=1)


def likeness(left: Digests, right: Digests) -> np.ndarray:
    """Share of paragraphs that two versions have in common, row by row, from 0 to 1.

    Two empty texts are alike.
    """
    total = left.counts + right.counts
    differing = np.zeros(len(total), dtype=np.int64)
    open_rows, n_cells = np.arange(len(total)), CELLS
    while len(open_rows):
        found, whole = peel(
            sketch(left.of(open_rows), n_cells) - sketch(right.of(open_rows), n_cells)
        )
        differing[open_rows[whole]] = found[whole]
        open_rows, n_cells = open_rows[~whole], 2 * n_cells
    return 1 - differing / np.maximum(total, 1)


def fingerprint_texts(digests: Digests) -> list[str]:
    """Each text's sketch as text."""
    cells = sketch(digests)
    table = np.zeros(cells.count.shape, dtype=CELL)
    table["count"], table["key"], table["check"] = cells.count, cells.key, cells.check & np.uint64(0xFFFFFFFF)
    return [base64.b64encode(row.tobytes()).decode() for row in table]


def in_order_with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deal documents into blocks by descending id, each sorted and ended by what follows it.

    Columns ``id``, ``text``, ``block`` and ``follows``: true for the copy of the
    next block's first document that ends a block. The last block is followed by
    the first document of all. Blocks are cut at quantiles of the id.
    """
    spark = docs.sparkSession
    n_blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    steps = F.lit([i / n_blocks for i in range(1, n_blocks)] + [1.0])
    found = rows.agg(F.percentile_approx("id", steps, 100 * n_blocks), F.max("id")).first()
    firsts = np.unique([*(found[0] or []), *([] if found[1] is None else [found[1]])])[::-1]
    n_blocks = max(len(firsts), 1)
    follower_of = {int(first): (block - 1) % n_blocks for block, first in enumerate(firsts)}
    ascending = firsts[::-1].astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            # The number of blocks that begin at this id or a larger one, less one.
            block = len(ascending) - np.searchsorted(ascending, ids.fill_null(0).to_numpy()) - 1
            block = np.where(ids.is_null().to_numpy(zero_copy_only=False), n_blocks - 1, block)
            own = pa.array(np.zeros(len(ids), dtype=bool))
            yield pa.record_batch([*batch.columns, pa.array(block.astype(np.int32)), own], names=names)
            ends = [(i, follower_of[x]) for i, x in enumerate(ids.to_pylist()) if x in follower_of]
            if ends:
                at, before = zip(*ends)
                yield pa.record_batch(
                    [*batch.take(pa.array(at)).columns, pa.array(before, pa.int32()), pa.array([True] * len(at))],
                    names=names,
                )

    names = ["id", "text", "block", "follows"]
    dealt = rows.mapInArrow(deal, "id long, text string, block int, follows boolean")
    return dealt.repartitionById(n_blocks, F.col("block")).sortWithinPartitions(
        "follows", F.desc_nulls_last("id"), F.xxhash64("text")
    )


def edit(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``other``."""
    n = len(text) // 3
    return text[: len(text) - n] + other[:n]


def fingerprint_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document and an edited version, and compare it with that and the next.

    The edit replaces the last third of the text by the beginning of the next
    document in descending order of id; the last is followed by the first. Null
    texts count as empty; null ids come last.
    """
    names = [id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(ids: list, texts: list[str]) -> Iterator[pa.RecordBatch]:
        """Rows for all but the last text."""
        for begin, block in blocks(texts[:-1]):
            own = texts[begin : begin + len(block) + 1]
            edited = [edit(text, after) for text, after in zip(own, own[1:])]
            digests, edited_digests = paragraph_digests(own), paragraph_digests(edited)
            rows = np.arange(len(block))
            this = digests.of(rows)
            yield pa.record_batch(
                [
                    pa.array(ids[begin : begin + len(block)], pa.int64()),
                    pa.array([len(text) for text in block], pa.int64()),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
                    pa.array(fingerprint_texts(this)),
                    pa.array(fingerprint_texts(edited_digests)),
                    pa.array(likeness(this, edited_digests)),
                    pa.array(likeness(this, digests.of(rows + 1))),
                ],
                names=names,
            )

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = [], []  # the last document so far, whose next is still to come
        for batch in batches:
            own = batch.column("follows").to_pylist().count(False)
            end = own + (own < batch.num_rows)
            ids += batch.column("id")[:end].to_pylist()
            texts += batch.column("text")[:end].to_pylist()
            yield from compare(ids, texts)
            ids, texts = ids[-1:], texts[-1:]
            if end > own:
                return

    return in_order_with_next(docs, id_col, text_col).mapInArrow(
        fingerprint,
        f"`{id_col}` long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint the ``documents`` table."""
    return fingerprint_versions(read_table(spark, tables_dir, "documents"))
