"""A linear quality classifier on n-gram indicators scaled by naive Bayes.

The features of a text are its words, pairs of neighbouring words and runs of one to three
word shapes, such as a capital followed by small letters and a comma. Each is counted once
and hashed to a bucket; words and shapes have buckets of their own.

Each bucket is scaled by its log-count ratio: how much more often it occurs in good
texts than in bad ones. A support vector machine is then fitted to the scaled
indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.words import IS_GAP, blocks, find_words, mix, span_hashes
from hirescope.sources.tables import read_table

#: Buckets for words, and after them those for shapes.
WORD_BUCKETS, SHAPE_BUCKETS = 1 << 18, 1 << 16
BUCKETS = WORD_BUCKETS + SHAPE_BUCKETS
RUN = 3
#: The most labelled texts that the classifier is fitted to.
FIT_ROWS = 10_000
#: A bucket in fewer of these texts tells nothing.
LEAST_TEXTS = 5
ACCEPTED = 0.7  #: the least score of a text that is kept

# Small letters and bytes of other scripts, capitals and digits are one class each;
# any other character stands for itself.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = ord("a")
SHAPE[ord("A") : ord("Z") + 1] = ord("A")
SHAPE[ord("0") : ord("9") + 1] = ord("0")


def text_features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct buckets of each text. One without words has the bucket of no words."""
    for _, block in blocks(texts):
        words = find_words(block)
        shape = SHAPE[words.data]
        kept = np.ones(len(shape), dtype=bool)
        kept[1:] = (shape[1:] != shape[:-1]) | IS_GAP[shape[1:]]
        place = np.append(0, np.cumsum(kept))
        tokens = span_hashes(shape[kept], place[words.starts], place[words.ends])
        # The first word of a text is never a repeat.
        repeats = np.append(False, words.hashes[1:] == words.hashes[:-1])[: len(tokens)]
        repeats[words.first[:-1][words.first[:-1] < len(tokens)]] = False
        tokens = np.where(repeats, mix(tokens), tokens)
        pairs = mix(words.hashes[:-1], 1) + words.hashes[1:]
        for begin, end in zip(words.first, words.first[1:]):
            spoken = np.concatenate([words.hashes[begin:end], pairs[begin : max(end - 1, begin)]])
            own, run = tokens[begin:end], np.zeros(0, dtype=np.uint64)
            found = [run] if len(own) else [np.zeros(1, dtype=np.uint64)]
            for n in range(1, min(RUN, len(own)) + 1):
                run = own if n == 1 else mix(run[:-1] + np.uint64(n)) + own[n - 1 :]
                found.append(mix(run, n))
            shapes = np.concatenate(found) % np.uint64(SHAPE_BUCKETS) + np.uint64(WORD_BUCKETS)
            yield np.unique(np.concatenate([mix(spoken) % np.uint64(WORD_BUCKETS), shapes])).astype(np.int32)


class Classifier(NamedTuple):
    ratios: np.ndarray  #: log-count ratio of each bucket
    weights: np.ndarray  #: of the scaled indicators
    slope: float  #: from the margin to the log odds of a good text
    offset: float

    def margin(self, features: np.ndarray) -> float:
        values = self.ratios[features]
        return float(values @ self.weights[features] / (np.linalg.norm(values) or 1))

    def score(self, features: np.ndarray) -> float:
        """How likely a text with these features is good, from 0 to 1."""
        odds = self.slope * self.margin(features) + self.offset
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of each bucket's share among good texts over its share among bad ones."""
    counts = [
        np.bincount(np.concatenate([row for row, g in zip(rows, good) if g == kind]), minlength=BUCKETS)
        for kind in (True, False)
    ]
    shares = [(count + 1) / (count + 1).sum() for count in counts]
    return np.where(counts[0] + counts[1] >= LEAST_TEXTS, np.log(shares[0] / shares[1]), 0.0)


def fit_hinge(rows: list[np.ndarray], ratios: np.ndarray, signs: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Support vector weights, by dual coordinate descent on the hinge loss.

    Each step solves the dual problem for one row exactly. It ends when a pass
    changes no row's multiplier noticeably.
    """
    weights, multipliers = np.zeros(len(ratios)), np.zeros(len(rows))
    scaled = [ratios[row] / (np.linalg.norm(ratios[row]) or 1) for row in rows]
    draw, change = np.random.default_rng(1), 1.0
    while change > 0.01 * cost:
        change = 0.0
        for i in draw.permutation(len(rows)):
            slack = 1 - signs[i] * (scaled[i] @ weights[rows[i]])
            new = min(max(multipliers[i] + slack, 0.0), cost)
            if new != multipliers[i]:
                weights[rows[i]] += (new - multipliers[i]) * signs[i] * scaled[i]
                change = max(change, abs(new - multipliers[i]))
                multipliers[i] = new
    return weights


def fit_odds(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into log odds (logistic regression, slightly damped)."""
    x, values = np.stack([margins, np.ones(len(margins))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ values, -30, 30)))
        gradient = x.T @ (good - p) - 0.01 * values
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient)
        values = values + np.clip(step, -5, 5)
    return float(values[0]), float(values[1])


def train_classifier(rows: list[np.ndarray], good: np.ndarray) -> Classifier:
    """Fit to the features of labelled texts; a fifth of them only turns margins into scores.

    Where all texts are of one kind nothing can be told apart: every text then scores the
    share of good ones, and 1 when there are no labels at all.
    """
    if good.all() or not good.any():
        odds = np.inf if good.all() else -np.inf
        return Classifier(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, odds)
    held = np.arange(len(rows)) % 5 == 4
    if good[held].all() or not good[held].any() or good[~held].all() or not good[~held].any():
        held[:] = True  # too few rows to set any aside
    fitted = ~held if not held.all() else held
    chosen = [row for row, f in zip(rows, fitted) if f]
    ratios = log_count_ratios(chosen, good[fitted])
    weights = fit_hinge(chosen, ratios, np.where(good[fitted], 1.0, -1.0))
    raw = Classifier(ratios, weights, 1.0, 0.0)
    margins = np.array([raw.margin(row) for row, h in zip(rows, held) if h])
    return Classifier(ratios, weights, *fit_odds(margins, good[held]))


def learn_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Classifier:
    """Fit a classifier to up to ``fit_rows`` labelled texts, drawn by a hash of their id.

    Labels of the documents held out are not learned.
    """
    known = labels.filter("quality IS NOT NULL").filter(~is_held_out("doc_id"))
    known = known.select(F.col("doc_id").cast("long").alias("id"), (F.col("quality") == 1).alias("good"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    drawn = texts.select("id").join(known, "id").orderBy(F.xxhash64("id"), "id").limit(fit_rows).distinct()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array(list(text_features(batch.column("text").to_pylist())), pa.list_(pa.int32()))
            yield pa.record_batch([batch.column("id"), batch.column("good"), features], names=["id", "good", "features"])

    # The drawn ids are few, so the texts need not be shuffled to find them.
    found = texts.join(F.broadcast(drawn), "id").select("id", "good", "text")
    table = found.mapInArrow(describe, "id long, good boolean, features array<int>").toArrow().sort_by("id")
    rows = [row.values.to_numpy() for row in table.column("features")]
    return train_classifier(rows, np.array(table.column("good").to_pylist(), dtype=bool))


def is_held_out(id_col: str):
    """Whether a document belongs to the quarter that is kept for measuring."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each document for quality, as ``labels`` mark it.

    Columns ``doc_id``, ``held_out`` (its label was not learned), ``score`` (0 to 1) and
    ``predicted`` (1 if the score reaches ``ACCEPTED``). Only the text is scored; a null
    text counts as empty. Repeated rows are scored alike. No documents give no rows.
    """
    classifier = learn_quality(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [classifier.score(f) for f in text_features(batch.column("text").to_pylist())]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
    return scored.select(
        "doc_id",
        F.coalesce(is_held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text the classifier accepts, with all their columns."""
    classifier = learn_quality(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            good = [classifier.score(f) >= ACCEPTED for f in text_features(texts)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the ``documents`` table by the ``labels`` table."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
