"""Conversations are mended by the cheapest edits. All turns here are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from hirescope.llm.conversations import audit, edit_cost, repair_report, repaired_segments, edit_plans, turn_segments

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(pattern):
    """Try edit sequences in order of cost and text until one mends the conversation."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(pattern) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        following = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 2, edits + "I", at, following))
        if at < len(pattern):
            turn = pattern[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, last))
            if turn != "x":
                flaw = int(turn.isupper())
                heapq.heappush(queue, (cost + 2 + flaw, edits + "R", at + 1, following))
                if turn.lower() == following or turn.lower() == "s" and not last:
                    heapq.heappush(queue, (cost + flaw, edits + "K", at + 1, turn.lower()))


def test_edits_equal_an_exhaustive_search():
    draw = random.Random(5)
    for _ in range(2000):
        pattern = "".join(draw.choices("suaoSUAOx", [2, 6, 6, 1, 1, 2, 2, 1, 3], k=draw.randrange(14)))
        edits = audit(pattern)
        assert (edit_cost(pattern, edits), edits) == cheapest(pattern), pattern


def test_long_conversations_are_mended_like_short_ones():
    pattern = "".join(random.Random(6).choices("suaSUAx", k=700))
    edits = audit(pattern)
    assert (edit_cost(pattern, edits), edits) == cheapest(pattern)


def test_report_of_each_kind_of_fault(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),  # sound
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", " \n"),  # copy, gap, blank
        (3, 1, "user", "And then"), (3, 2, "user", "Go on."),  # cut off, two users
        (4, None, None, None), (None, 0, "user", "Nobody's."),
        (5, 0, "system", "Be kind."),
    ]
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert found[1][1:] == (0, 0, 0, 0, 0, 0, "KK", hashlib.sha256(b"user:Hello.\nassistant:Hi!").hexdigest())
    assert found[2][1:] == (2, 1, 1, 0, 1, 8, "KDDI", hashlib.sha256(b"user:Why?\nassistant:").hexdigest())
    assert found[3][1:] == (0, 0, 0, 1, 1, 3, "KR", hashlib.sha256(b"user:And then\nassistant:Go on.").hexdigest())
    assert found[4][1:] == (0, 1, 0, 0, 0, 3, "D", hashlib.sha256(b"").hexdigest())
    assert found[5].audit == "D"
    assert set(found) == {1, 2, 3, 4, 5}


def test_a_long_conversation_is_stored_in_segments(spark):
    roles = ["user", "assistant"]
    rows = [(7, i, roles[i % 2], f"Turn {i}.") for i in range(3000) if i != 1500]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    try:
        segments = turn_segments(spark.createDataFrame(rows, TURNS).repartition(4))
        assert segments.count() > 10
        repaired = repaired_segments(segments, edit_plans(segments)).orderBy("part").collect()
        report = repair_report(spark.createDataFrame(rows, TURNS)).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    turns = [turn for segment in repaired for turn in segment.turns]
    assert [t.role for t in turns] == roles * 1500
    assert [(i, t.text) for i, t in enumerate(turns) if t.edit == "I"] == [(1500, "")]
    assert report.gaps == 1 and report.cost == 2
    lines = "\n".join(f"{t.role}:{t.text}" for t in turns)
    assert report.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_no_conversations(spark, rows):
    assert repair_report(spark.createDataFrame(rows, TURNS)).count() == 0
