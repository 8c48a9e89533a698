"""Finding secrets by fixed patterns and by formats learned from what these match.

The credentials that the patterns match are labelled by their kind. For each kind, and
for ordinary words and numbers, a probabilistic automaton is inferred: the values form a
prefix tree, whose states are merged when what follows them is distributed alike. A run
of characters that no pattern matches is a secret too when its format is far likelier
as a credential than as ordinary text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.sources.files import stored
from hirescope.sources.tables import read_table

#: Kinds of credentials with their patterns, the group that holds the value and its least length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
LEARNED = "format"  #: the kind of a secret found by its format alone
ORDINARY = "ordinary"

#: Runs that aren't just letters may be secrets from this length on; shorter ones are ordinary text.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
LEAST_LENGTH = 16

#: The most values of each kind that its automaton is inferred from, drawn by their hash.
FIT_VALUES = 1000
#: A kind with fewer distinct values has no automaton.
LEAST_VALUES = 20
#: A format is a secret's when it is at least this many times likelier as a credential.
LEAST_ODDS = 1000.0
#: Probability of a move that no ordinary run made.
UNSEEN = 1e-4

END = "$"
SHAPES = str.maketrans(
    dict.fromkeys("0123456789", "0")
    | dict.fromkeys("abcdef", "a")
    | dict.fromkeys("ghijklmnopqrstuvwxyz", "g")
    | dict.fromkeys("ABCDEF", "A")
    | dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "G")
)


class Automaton(NamedTuple):
    """States with the probability and target of each character class, or of the end."""

    moves: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, shape: str, unseen: float) -> float:
        """Natural logarithm of the probability of a format; ``unseen`` is that of a move never made."""
        state, total = 0, 0.0
        for symbol in shape + END:
            chance, state = self.moves[state].get(symbol, (unseen, 0))
            if not chance:
                return -math.inf
            total += math.log(chance)
        return total


class State:
    """A state of the tree: how often each symbol follows and where it leads."""

    __slots__ = ("counts", "targets")

    def __init__(self) -> None:
        self.counts: dict[str, int] = {}
        self.targets: dict[str, State] = {}


def prefix_tree(shapes: list[str]) -> State:
    root = State()
    for shape in shapes:
        state = root
        for symbol in shape + END:
            state.counts[symbol] = state.counts.get(symbol, 0) + 1
            if symbol != END:
                state = state.targets.setdefault(symbol, State())
    return root


def are_compatible(one: State, other: State, doubt: float) -> bool:
    """Whether what follows two states could come from one distribution (Hoeffding's bound), however deep."""
    pairs = [(one, other)]
    while pairs:
        a, b = pairs.pop()
        n, m = sum(a.counts.values()), sum(b.counts.values())
        if not n or not m:
            continue
        bound = math.sqrt(math.log(2 / doubt) / 2) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        for symbol in a.counts.keys() | b.counts.keys():
            if abs(a.counts.get(symbol, 0) / n - b.counts.get(symbol, 0) / m) > bound:
                return False
        pairs += [(a.targets[s], b.targets[s]) for s in a.targets.keys() & b.targets.keys()]
    return True


def fold(into: State, tree: State) -> None:
    """Add the counts of a tree to the state that it is merged with, and to those below."""
    pairs = [(into, tree)]
    while pairs:
        kept, gone = pairs.pop()
        for symbol, count in gone.counts.items():
            kept.counts[symbol] = kept.counts.get(symbol, 0) + count
        for symbol, below in gone.targets.items():
            if symbol in kept.targets:
                pairs.append((kept.targets[symbol], below))
            else:
                kept.targets[symbol] = below


def infer_automaton(shapes: list[str], doubt: float = 0.05) -> Automaton:
    """Merge each state of a prefix tree, from its root on, with a kept one that is compatible."""
    kept = [prefix_tree(shapes)]
    index = {id(kept[0]): 0}

    def next_open() -> tuple[State, str] | None:
        moves = ((state, symbol) for state in kept for symbol in sorted(state.targets))
        return next(((state, symbol) for state, symbol in moves if id(state.targets[symbol]) not in index), None)

    while found := next_open():
        state, symbol = found
        below = state.targets[symbol]
        twin = next((other for other in kept if are_compatible(other, below, doubt)), None)
        if twin is None:
            index[id(below)] = len(kept)
            kept.append(below)
        else:
            state.targets[symbol] = twin
            fold(twin, below)
    moves = []
    for state in kept:
        total = sum(state.counts.values())
        moves.append({s: (n / total, index.get(id(state.targets.get(s)), 0)) for s, n in state.counts.items()})
    return Automaton(moves)


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, begin, end and value of what the patterns match, by place and then kind."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(value := match[group]) >= least:
                found.append((kind, match.start(), match.end(), value))
    return sorted(found, key=lambda span: span[1])


def other_runs(text: str, taken: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Runs of more than letters that don't touch the spans already found."""
    found, spans = [], iter(sorted(span[1:3] for span in taken))
    span = next(spans, None)
    for match in RUN.finditer(text):
        if (value := match[0]).isalpha():
            continue
        while span and span[1] <= match.start():
            span = next(spans, None)
        if not (span and span[0] < match.end()):
            kind = LEARNED if len(value) >= LEAST_LENGTH else ORDINARY
            found.append((kind, match.start(), match.end(), value))
    return found


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored table of the id column and ``runs``: what the patterns match and all other runs.

    The shape and a hash stand for the value, so no secret is written. A null text counts as empty.
    """
    fields = [("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64()), ("shape", pa.string()), ("mark", pa.int64())]
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("__text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("__text").to_pylist():
                base = base_spans(text)
                runs = base + other_runs(text, base)
                found.append([(k, a, b, v.translate(SHAPES), value_mark(v)) for k, a, b, v in runs])
            lists = pa.array([[dict(zip(dict(fields), run)) for run in runs] for runs in found], pa.list_(pa.struct(fields)))
            yield pa.record_batch([batch.column(id_col), lists], names=[id_col, "runs"])

    runs = "array<struct<kind: string, begin: long, end: long, shape: string, mark: long>>"
    return stored(rows.mapInArrow(scan, f"`{id_col}` {dict(rows.dtypes)[id_col]}, runs {runs}"), "secret-runs")


def value_mark(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)


def learn_formats(scanned: DataFrame, fit_values: int = FIT_VALUES) -> dict[str, Automaton]:
    """An automaton for each kind of credential with enough values, and for ordinary runs.

    Each is inferred from up to ``fit_values`` distinct values, those with the smallest hashes.
    """
    values = (
        scanned.select(F.explode("runs").alias("run")).select("run.*").filter(F.col("kind") != LEARNED)
        .groupBy("kind", "mark").agg(F.min("shape").alias("shape"))
    )
    drawn = values.withColumn("n", F.row_number().over(Window.partitionBy("kind").orderBy("mark")))
    shapes: dict[str, list[str]] = {}
    for kind, shape in drawn.filter(F.col("n") <= fit_values).select("kind", "shape").orderBy("kind", "mark").collect():
        shapes.setdefault(kind, []).append(shape)
    return {kind: infer_automaton(found) for kind, found in shapes.items() if len(found) >= LEAST_VALUES}


def looks_secret(shape: str, formats: dict[str, Automaton]) -> bool:
    """Whether a format is far likelier as a credential than as ordinary text."""
    credentials = [f.log_likelihood(shape, 0) for kind, f in formats.items() if kind != ORDINARY]
    ordinary = formats[ORDINARY].log_likelihood(shape, UNSEEN) if ORDINARY in formats else len(shape) * math.log(UNSEEN)
    return max(credentials, default=-math.inf) - ordinary >= math.log(LEAST_ODDS)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id column and ``secrets``, spans with ``kind``, ``begin`` and ``end``.

    Places are code points, the end exclusive. Spans are in order of place, then in that of
    ``PATTERNS``; those found by their format have the kind ``format``. A text without secrets,
    an empty or a null one has an empty list. Repeated rows are scanned alike.
    """
    scanned = scan_documents(docs, id_col, text_col)
    formats = learn_formats(scanned)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_secret = lru_cache(maxsize=1 << 16)(lambda shape: looks_secret(shape, formats))
        fields = [("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64())]
        for batch in batches:
            kept = [
                sorted(
                    ({c: run[c] for c, _ in fields} for run in runs if run["kind"] in PATTERNS or is_secret(run["shape"])),
                    key=lambda span: span["begin"],
                )
                for runs in batch.column("runs").to_pylist()
            ]
            yield pa.record_batch([batch.column(id_col), pa.array(kept, pa.list_(pa.struct(fields)))], names=[id_col, "secrets"])

    may_be = F.filter("runs", lambda run: run["kind"] != ORDINARY).alias("runs")
    spans = "array<struct<kind: string, begin: long, end: long>>"
    return scanned.select(id_col, may_be).mapInArrow(choose, f"`{id_col}` {dict(docs.dtypes)[id_col]}, secrets {spans}")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of the ``documents`` table: counts by pattern, and spans as ``kind:begin:end`` lists."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != LEARNED)
    return found.select("doc_id", *map(number, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
