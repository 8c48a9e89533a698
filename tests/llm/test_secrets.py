"""Secrets are found by patterns and by learned formats. All credentials here are made up for the tests."""

import random

from hirescope.llm.secrets import find_secrets, infer_automaton

DOCS = "doc_id long, text string"


def found_in(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = {row.doc_id: row.secrets for row in find_secrets(docs).collect()}
    return [[(s.kind, texts[i][s.begin : s.end]) for s in found[i]] for i in range(len(texts))]


def test_patterns(spark):
    texts = [
        'é Token : "abcdefghijkl", and API_key=short, passwd=0123456789abcdef0',
        "AKIAAKIA0123456789 AKIA0123456789 AKIA",
        "token=secret:abcdefghijkl",  # the match ends before the colon, and its value is short
        "0123456789abcdeg0123456789abcde",
        "",
        None,
    ]
    assert found_in(spark, texts) == [
        [
            ("assign", 'Token : "abcdefghijkl'),
            ("assign", "passwd=0123456789abcdef0"),
            ("hex", "0123456789abcdef0"),
        ],
        [("access", "AKIAAKIA0123456789")],
        [],
        [],
        [],
        [],
    ]


def test_formats_are_learned_from_labelled_values(spark):
    draw = random.Random(3)

    def key():
        return "pk_" + "".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=24))

    labelled = [f"api_key = {key()} since 2024-07-04, room-{i}" for i in range(200)]
    bare = key()
    texts = [*labelled, f"Use {bare} here.", "See 2024-07-04-2024-08-04 or 1234-5678-9012-3456.", "=" * 40]
    found = found_in(spark, texts)
    assert found[-3:] == [[("format", bare)], [], []]
    assert all([kind for kind, _ in spans] == ["assign"] for spans in found[:-3])


def test_states_merge_into_a_loop():
    draw = random.Random(4)
    shapes = ["".join(draw.choices("0a", k=draw.randrange(5, 30))) for _ in range(500)]
    automaton = infer_automaton([f"g{shape}" for shape in shapes])
    assert len(automaton.moves) < 20
    assert automaton.log_likelihood("g" + "0a" * 10, 0) > automaton.log_likelihood("0a" * 10, 1e-9)
    chances = [sum(chance for chance, _ in moves.values()) for moves in automaton.moves]
    assert all(abs(total - 1) < 1e-9 for total in chances)
