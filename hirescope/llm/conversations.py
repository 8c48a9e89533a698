"""Repairing conversations whose turns were lost, emptied, repeated or given a wrong role.

A sound conversation may open with a system turn; then user and assistant take turns,
and the assistant has the last word. The cheapest edits that reach this form are found
by divide and conquer: the costs of the four states a conversation can be in are carried
forward to its middle and backward from its end, and the halves are solved on their own
between the states where both meet. This needs no table of all turns and states.

Turns are sorted over all tasks and stored in segments, so a long conversation is spread
out. Only a few bytes a turn of it come together to choose the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.sources.files import stored

GAPS = " \t\n\x0b\f\r"

#: States of a conversation: nothing yet, then by the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The only role that a rewritten or added turn can have after each state.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
NEVER = 1 << 60

#: A pattern has one character a turn: the initial of its role, in upper case when its
#: text is truncated, ``x`` for a turn that must go, and ``$`` at the end.
END = "$"

Step = list[list[tuple[int, str]]]


@lru_cache(maxsize=None)
def edits_of(turn: str) -> Step:
    """For each state before and after a turn, the least cost and its edits' initials."""
    steps: Step = [[(NEVER, "")] * 4 for _ in range(4)]

    def offer(before: int, after: int, cost: int, edits: str) -> None:
        steps[before][after] = min(steps[before][after], (cost, edits))

    for before in range(4):
        if turn == END:
            missing = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}[before]
            offer(before, START, missing * INSERT, "I" * missing)
            continue
        offer(before, before, DELETE, "D")
        if turn == "x":
            continue
        flaw = TRUNCATED if turn.isupper() else 0
        for added in (0, 1):
            state, cost = (FOLLOWING[before], INSERT) if added else (before, 0)
            kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
            if kept == FOLLOWING[state] or kept == SYSTEM and state == START:
                offer(before, kept, cost + flaw, "I" * added + "K")
            offer(before, FOLLOWING[state], cost + REROLE + flaw, "I" * added + "R")
    return steps


def costs_forward(pattern: str, state: int) -> list[tuple[int, int]]:
    """Least cost of reaching each state from ``state``, and the rank of its edits in text order."""
    reached = [(NEVER, 0)] * 4
    reached[state] = (0, 0)
    for turn in pattern:
        steps = edits_of(turn)
        ways = [
            min((reached[b][0] + steps[b][after][0], reached[b][1], steps[b][after][1]) for b in range(4))
            for after in range(4)
        ]
        order = sorted(way[1:] for way in ways)
        reached = [(min(way[0], NEVER), order.index(way[1:])) for way in ways]
    return reached


def costs_backward(pattern: str, state: int) -> list[int]:
    """Least cost of reaching ``state`` from each state."""
    left = [NEVER] * 4
    left[state] = 0
    for turn in reversed(pattern):
        left = [min(NEVER, *(cost + rest for (cost, _), rest in zip(row, left))) for row in edits_of(turn)]
    return left


def edits_between(pattern: str, first: int, last: int) -> str:
    """The cheapest edits that lead from one state to another, the first in text order among equals."""
    if len(pattern) == 1:
        return edits_of(pattern)[first][last][1]
    middle = len(pattern) // 2
    ahead = costs_forward(pattern[:middle], first)
    behind = costs_backward(pattern[middle:], last)
    crossing = min(range(4), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    return edits_between(pattern[:middle], first, crossing) + edits_between(pattern[middle:], crossing, last)


@lru_cache(maxsize=1 << 14)
def short_audit(pattern: str) -> str:
    return edits_between(pattern + END, START, START)


def audit(pattern: str) -> str:
    """Initials of the cheapest edits (Keep, Rerole, Delete, Insert) that mend a whole conversation."""
    return short_audit(pattern) if len(pattern) < 64 else edits_between(pattern + END, START, START)


def edit_cost(pattern: str, edits: str) -> int:
    """The cost of ``edits``, truncated turns that stay included."""
    on_turns = edits.replace("I", "")
    flaws = sum(turn.isupper() and edit != "D" for turn, edit in zip(pattern, on_turns))
    return DELETE * edits.count("D") + REROLE * edits.count("R") + INSERT * edits.count("I") + TRUNCATED * flaws


def turn_segments(turns: DataFrame) -> DataFrame:
    """The turns in order, as a stored table with arrays of up to some thousand turns of a conversation.

    ``part`` puts the segments of a conversation in order. Equal turns are told apart by
    a row number, so that even a turn repeated very often is spread over tasks. Where the
    tasks begin is found from a sample of keys, which holds only the openings of texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    ending = F.right(F.rtrim(text, F.lit(GAPS)), F.lit(1))
    rows = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.rpad(F.left(role, F.lit(1)), 1, " ").alias("initial"),
        F.when(ending == "", "blank").when(~ending.isin(".", "!", "?"), "truncated").alias("flaw"),
        F.unhex(F.md5(F.concat_ws("\n", role, text))).alias("mark"),
        F.monotonically_increasing_id().alias("row"),
    )
    listed = ["turn", "role", "text", "initial", "flaw", "mark"]
    ordered = (
        rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64)), "row")
        .sortWithinPartitions("conv_id", "turn", "role", "text", "row")
        .select("conv_id", *listed)
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column("conv_id")
            runs = ids.to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])[: len(runs)])
            offsets = pa.array(np.append(starts, len(runs)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, batch.column(c)) for c in listed]
            parts = pa.array(np.arange(part, part + len(starts)), pa.int64())
            part += len(starts)
            yield pa.record_batch([ids.take(pa.array(starts)), parts, *lists], names=["conv_id", "part", *listed])

    kinds = dict(rows.dtypes)
    schema = f"conv_id {kinds['conv_id']}, part long, " + ", ".join(f"{c} array<{kinds[c]}>" for c in listed)
    return stored(ordered.mapInArrow(cut, schema), "turn-segments")


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"


def describe(turns: np.ndarray, initials: str, flaws: list[str | None], marks: list[bytes]) -> tuple[dict, str]:
    """Counts of a conversation's faults, and its pattern."""
    seen, pattern = set(), []
    found = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for initial, flaw, mark in zip(initials, flaws, marks):
        fault = "duplicate" if flaw != "blank" and mark in seen else flaw
        seen.add(mark)
        if fault:
            found[fault] += 1
        letter = initial if initial in "sua" else "o"
        pattern.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    known = np.unique(turns)
    gaps = int(known[-1] - known[0]) + 1 - len(known) if len(known) else 0
    pairs = zip(initials, initials[1:])
    illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in pairs)
    return {"gaps": gaps, **found, "illegal": illegal}, "".join(pattern)


def edit_plans(segments: DataFrame) -> DataFrame:
    """Per conversation: counts of its faults, ``cost``, and ``edits`` for each of its parts.

    Faults count once a turn: ``blank``, else ``duplicate`` (role and text occurred before),
    else ``truncated`` (no mark ends the last sentence). ``gaps`` are missing turn numbers,
    ``illegal`` neighbouring turns whose roles may not follow each other.
    """
    slim = F.struct("part", "turn", "initial", "flaw", "mark")
    whole = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(slim)).alias("parts"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for parts in batch.column("parts").to_pylist():
                joined = {c: [x for p in parts for x in p[c]] for c in ("turn", "initial", "flaw", "mark")}
                turns = np.array([t for t in joined["turn"] if t is not None], dtype=np.int64)
                counts, pattern = describe(turns, "".join(joined["initial"]), joined["flaw"], joined["mark"])
                edits = audit(pattern)
                counts["cost"] = edit_cost(pattern, edits)
                lengths = [len(p["initial"]) for p in parts]
                pieces = [
                    {"part": p["part"], "state": state, "edits": piece}
                    for p, (state, piece) in zip(parts, split_edits(pattern, edits, lengths))
                ]
                rows.append(counts | {"plan": pieces})
            made = pa.array(rows, pa.struct([*((c, pa.int64()) for c in REPORT.replace(" long", "").split(", ")), plans]))
            yield pa.record_batch([batch.column("conv_id"), *made.flatten()], names=["conv_id", *(f.name for f in made.type)])

    plans = ("plan", pa.list_(pa.struct([("part", pa.int64()), ("state", pa.int32()), ("edits", pa.string())])))
    id_type = dict(segments.dtypes)["conv_id"]
    schema = f"conv_id {id_type}, {REPORT}, plan array<struct<part: long, state: int, edits: string>>"
    return stored(whole.mapInArrow(plan, schema), "edit-plans")


def split_edits(pattern: str, edits: str, lengths: list[int]) -> list[tuple[int, str]]:
    """The edits of each segment, with the state before it. Turns added at the end belong to the last."""
    pieces, state, begin, at, turn = [], START, 0, 0, 0
    for length in lengths:
        before = state
        for _ in range(length):
            while edits[at] == "I":
                state, at = FOLLOWING[state], at + 1
            if edits[at] == "K" and pattern[turn] in "sS":
                state = SYSTEM
            elif edits[at] != "D":
                state = FOLLOWING[state]
            at, turn = at + 1, turn + 1
        pieces.append((before, edits[begin:at]))
        begin = at
    pieces[-1] = (pieces[-1][0], pieces[-1][1] + edits[begin:])
    return pieces


def apply_edits(state: int, edits: str, roles: list[str], texts: list[str]) -> list[dict]:
    """The turns that ``edits`` leave, add or rewrite."""
    repaired, given = [], zip(roles, texts)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(given)
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and role.startswith("s") else FOLLOWING[state]
        repaired.append({"edit": edit, "role": role if edit == "K" else ROLES[state], "text": text})
    return repaired


def repaired_segments(segments: DataFrame, plans: DataFrame) -> DataFrame:
    """The mended conversations: ``conv_id``, ``part``, and ``turns`` with ``edit``, ``role`` and ``text``."""
    pieces = plans.select("conv_id", F.explode("plan").alias("p")).select("conv_id", "p.*")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("state", "edits", "role", "text")))
            turns = pa.array([apply_edits(*row) for row in rows], kind)
            yield pa.record_batch([batch.column("conv_id"), batch.column("part"), turns], names=["conv_id", "part", "turns"])

    id_type = dict(segments.dtypes)["conv_id"]
    schema = f"conv_id {id_type}, part long, turns array<struct<edit: string, role: string, text: string>>"
    joined = segments.select("conv_id", "part", "role", "text").join(pieces, ["conv_id", "part"])
    return joined.mapInArrow(repair, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each mended conversation, its turns written as ``role:text`` lines.

    Segments stream through the hash in order, so a long conversation is never held as a whole.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    in_order = (
        repaired.select("conv_id", "part", lines.alias("lines"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hashed, is_empty = None, hashlib.sha256(), True
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conv_id, piece in zip(batch.column("conv_id").to_pylist(), batch.column("lines").to_pylist()):
                if conv_id != current:
                    if current is not None:
                        done.append((current, hashed.hexdigest()))
                    current, hashed, is_empty = conv_id, hashlib.sha256(), True
                if piece:
                    hashed.update(piece.encode() if is_empty else b"\n" + piece.encode())
                    is_empty = False
            yield as_batch(done, kind)
        if current is not None:
            yield as_batch([(current, hashed.hexdigest())], kind)

    def as_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        ids, digests = zip(*rows) if rows else ([], [])
        return pa.record_batch([pa.array(ids, kind), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])

    return in_order.mapInArrow(digest, f"conv_id {dict(repaired.dtypes)['conv_id']}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Mend every conversation and report its faults, the edits and a digest of the result.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored. Turns
    go by ``turn``, null first, and equal ones by role and text. A null role or text counts
    as empty; rows with a null ``conv_id`` belong to no conversation and are left out.
    ``audit`` has the initial of each edit in order.
    """
    segments = turn_segments(turns)
    plans = edit_plans(segments)
    edits = F.array_join(F.transform("plan", lambda p: p["edits"]), "").alias("audit")
    digests = conversation_digests(repaired_segments(segments, plans))
    return plans.select("*", edits).drop("plan").join(digests, "conv_id")
