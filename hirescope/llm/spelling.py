"""Grouping the spelling variants of a corpus' words.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
That changes their letter counts by a squared distance of at most two. Words are put in
blocks of equal length; products of the blocks' letter counts give all squared distances
between two blocks at once, and only the few pairs within two are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.words import mix
from hirescope.operators.graph import follow_pointers
from hirescope.sources.files import stored

#: Words are runs of Latin letters. Each is one byte in Latin-1, so blocks are byte matrices.
WORD = re.compile("[A-Za-zÀ-ÿ]+")

#: Letters are counted in this many classes. Folding letters together never adds to a distance.
CLASSES = 32
BLOCK_WORDS = 2048
BLOCK_BYTES = 1 << 20
#: A word takes the form of a near one that is at least this many times as frequent.
DOMINANCE = 5


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; only A to Z are put in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(WORD.findall((text or "").encode().lower().decode()))
                if len(seen) > 1 << 18:
                    yield counted(seen)
                    seen.clear()
        yield counted(seen)

    def counted(seen: Counter[str]) -> pa.RecordBatch:
        rows = [(word, n) for word, n in seen.items() if len(word) >= min_length]
        words, counts = zip(*rows) if rows else ([], [])
        return pa.record_batch([pa.array(words, pa.string()), pa.array(counts, pa.int64())], names=["word", "n"])

    parts = docs.select(text_col).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def word_blocks(words: DataFrame) -> DataFrame:
    """Stored blocks of words of one length: ``block`` (a name), ``length``, ``words`` and ``counts``.

    The number of blocks follows the words of each length, and a hash deals them out.
    """
    length = F.length("word").alias("length")
    per_block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.lit(BLOCK_BYTES) / F.col("length"))))
    sizes = words.groupBy(length).agg(F.count(F.lit(1)).alias("words"))
    sizes = sizes.select("length", F.ceil(F.col("words") / per_block).alias("blocks"))
    dealt = words.select("word", "n", length).join(sizes, "length")
    # One name for length and number, so that blocks of one length don't meet in a task.
    block = F.concat_ws("-", "length", F.pmod(F.xxhash64("word"), F.col("blocks"))).alias("block")
    lists = [F.min("length").alias("length"), F.collect_list("word").alias("words"), F.collect_list("n").alias("counts")]
    return stored(dealt.groupBy(block).agg(*lists), "word-blocks")


def block_pairs(blocks: DataFrame) -> DataFrame:
    """Each pair of blocks whose lengths differ by at most one, once, dealt out evenly."""
    names = blocks.select("block", "length")
    longer = names.toDF("other", "other_length")
    reach = names.withColumn("other_length", F.explode(F.array("length", F.col("length") + 1)))
    pairs = reach.join(longer, "other_length").filter("length < other_length OR block <= other")
    left = blocks.select("block", "words", "counts")
    return (
        stored(pairs.select("block", "other"), "block-pairs")
        .join(left, "block")
        .join(left.toDF("other", "other_words", "other_counts"), "other")
        .select("words", "counts", "other_words", "other_counts")
    )


def letter_matrix(words: list[str]) -> np.ndarray:
    """The letters of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How many letters of each class a word has, a row each."""
    classes = mix(np.arange(256, dtype=np.uint64)) % np.uint64(CLASSES)
    classes[ord("a") : ord("z") + 1] = np.arange(26)
    cells = np.arange(len(letters))[:, None] * CLASSES + classes[letters].astype(np.int64)
    return np.bincount(cells.ravel(), minlength=len(letters) * CLASSES).reshape(-1, CLASSES).astype(np.float32)


def near_pairs(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two letter matrices that one edit turns into each other; ``other`` is as long or one longer."""
    a, b = letter_counts(one), letter_counts(other)
    # |a - b|^2 <= 2 means that a.b - |a|^2 / 2 is at least |b|^2 / 2 - 1.
    products = np.column_stack([a, (a * a).sum(axis=1) / -2]) @ np.column_stack([b, np.ones_like(b[:, 0])]).T
    at, to = np.divmod(np.flatnonzero(products >= (b * b).sum(axis=1) / 2 - 1), len(b))
    kept = []
    for begin in range(0, len(at), 1 << 16):
        i, j = at[begin : begin + (1 << 16)], to[begin : begin + (1 << 16)]
        if one.shape[1] == other.shape[1]:
            kept.append(np.count_nonzero(one[i] != other[j], axis=1) == 1)
        else:
            before = np.logical_and.accumulate(one[i] == other[j, :-1], axis=1).sum(axis=1)
            behind = np.logical_and.accumulate((one[i] == other[j, 1:])[:, ::-1], axis=1).sum(axis=1)
            kept.append(before + behind >= one.shape[1])
    mask = np.concatenate(kept) if kept else np.zeros(0, dtype=bool)
    return at[mask], to[mask]


def near_words(blocks: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (its near words), ``form`` and ``form_n`` (the most frequent of them).

    Ties go to the first word in code-point order. Each pair of blocks gives one row for
    a word that has near ones there, however many they are.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, others = row["words"], row["other_words"]
                at, to = near_pairs(letter_matrix(words), letter_matrix(others))
                best: dict[str, list] = {}
                note(best, words, at, others, row["other_counts"], to)
                if words != others:
                    note(best, others, to, words, row["counts"], at)
                columns = zip(*((word, *found) for word, found in best.items())) if best else [[]] * 4
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
                arrays = [pa.array(list(c), kind) for c, kind in zip(columns, kinds)]
                yield pa.record_batch(arrays, names=["word", "n_near", "form_n", "form"])

    def note(best: dict[str, list], words: list, at: np.ndarray, others: list, counts: list, to: np.ndarray) -> None:
        for i, j in zip(at.tolist(), to.tolist()):
            found = best.setdefault(words[i], [0, 0, ""])
            found[0] += 1
            if (-counts[j], others[j]) < (-found[1], found[2]):
                found[1:] = counts[j], others[j]

    found = block_pairs(blocks).mapInArrow(compare, "word string, n_near long, form_n long, form string")
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rest"), "form")).alias("best"))
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rest")).alias("form_n"))
    )


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group words under their most frequent spelling.

    Takes distinct words of Latin letters with their number ``n``. Columns: ``word``,
    ``form`` (its most frequent near word, if ``DOMINANCE`` times as frequent, else null),
    ``root`` (the end of the chain of forms), ``n``, ``n_near`` and ``form_n``. No words
    give no rows.
    """
    words = stored(words, "words")
    near = words.join(near_words(word_blocks(words)), "word", "left")
    takes = F.col("form_n") >= DOMINANCE * F.col("n")
    formed = stored(
        near.select(
            "word",
            F.when(takes, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(takes, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = follow_pointers(formed.select(F.col("word").alias("node"), F.coalesce("form", "word").alias("root")))
    return formed.join(roots.withColumnRenamed("node", "word"), "word").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
