"""Splitting phrases that were run together into the phrases they consist of.

The known phrases are those of the data itself. Each phrase is cut into runs of words as
long as some known phrase; a join tells which runs are known, and dynamic programming over
the few that are chooses the split.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import normal_name


def best_split(n_words: int, runs: list[tuple[int, int]]) -> list[int] | None:
    """Lengths of the fewest runs that cover all words in order; among equals, the longest first run wins.

    ``runs`` holds the begin and length of each run that may be used. None if no split fits.
    """
    # The best split from each word on, as the number of runs and their negative lengths.
    best: dict[int, tuple[int, list[int]]] = {n_words: (0, [])}
    for begin, length in sorted(runs, reverse=True):
        if rest := best.get(begin + length):
            split = (rest[0] + 1, [-length, *rest[1]])
            best[begin] = min(best.get(begin, split), split)
    return [-length for length in best[0][1]] if 0 in best else None


def known_runs(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Per phrase, ``runs`` of its words, other than itself, that ``known`` has as a phrase."""
    words = F.split("phrase", " ")
    # As many numbers as there are different phrase lengths.
    lengths = known.select(F.size(words).alias("n")).agg(F.collect_set("n")).scalar()
    runs = F.flatten(
        F.transform(
            F.filter("lengths", lambda n: n < F.size("words")),
            lambda n: F.transform(
                F.sequence(F.lit(0), F.size("words") - n), lambda i: F.struct(i.alias("begin"), n.alias("length"))
            ),
        )
    )
    run = F.array_join(F.slice("words", F.col("run.begin") + 1, F.col("run.length")), " ")
    found = (
        phrases.select("phrase", words.alias("words"), lengths.alias("lengths"))
        .select("phrase", "words", F.explode(runs).alias("run"))
        .select("phrase", "run", run.alias("text"))
        .join(known.withColumnRenamed("phrase", "text"), "text")
        .groupBy("phrase")
        .agg(F.collect_list("run").alias("runs"))
    )
    return phrases.join(found, "phrase")


def split_phrases(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """``phrase`` and its ``parts``, for the phrases that two or more known ones make up."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, parts = [], []
            for text, runs in zip(batch.column("phrase").to_pylist(), batch.column("runs").to_pylist()):
                words = text.split(" ")
                if lengths := best_split(len(words), [(run["begin"], run["length"]) for run in runs]):
                    ends = [sum(lengths[: i + 1]) for i in range(len(lengths))]
                    texts.append(text)
                    parts.append([" ".join(words[end - n : end]) for end, n in zip(ends, lengths)])
            yield pa.record_batch([pa.array(texts, pa.string()), pa.array(parts, pa.list_(pa.string()))], names=["phrase", "parts"])

    return known_runs(phrases, known).select("phrase", "runs").mapInArrow(split, "phrase string, parts array<string>")


def split_combined(raw: DataFrame, column: str, default: str) -> DataFrame:
    """Per distinct ``value`` of a column: its ``row_count`` and ``parts``, the single phrases that it names.

    Values are compared in normal form (case and white space don't matter). A phrase that
    two or more others make up is combined; the parts given are never combined themselves.
    Null and blank values name only ``default``.
    """
    values = raw.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    named = values.withColumn("phrase", F.nullif(normal_name("value"), F.lit("")))
    phrases = named.select("phrase").dropna().distinct()
    combined = split_phrases(phrases, phrases).select("phrase")
    single = phrases.join(combined, "phrase", "left_anti")
    parts = split_phrases(combined, single)
    return named.join(parts, "phrase", "left").select(
        "value", "row_count", F.coalesce("parts", F.array(F.coalesce("phrase", F.lit(default)))).alias("parts")
    )
