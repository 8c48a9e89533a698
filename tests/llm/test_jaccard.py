from __future__ import annotations

import random

from hirescope.llm.jaccard import similar_groups


def expected_groups(texts: dict[int, str | None], size: int = 5, threshold: int = 80) -> dict[int, tuple]:
    """Set size and component of each text, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j : j + size]) for j in range(max(len(w) - size + 1, 1))} if w else set()
    component = {i: i for i in texts}
    ids = sorted(texts)
    changed = True
    links = [
        (a, b)
        for a in ids
        for b in ids
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {i: (len(sets[i]), component[i]) for i in texts}


def made_texts(seed: int) -> dict[int, str | None]:
    """Unrelated texts, copies with edits, chains of drifting versions and shared passages."""
    draw = random.Random(seed)

    def word() -> str:
        return f"w{draw.randrange(400)}"

    texts: list[str | None] = [None, "", "  \n ", "one two", "One  TWO", "one two three", "one two four"]
    passage = [word() for _ in range(40)]
    for _ in range(25):
        base = [word() for _ in range(draw.choice([3, 5, 8, 30, 120, 400]))]
        texts += [" ".join(base)] * draw.choice([1, 1, 3])
        for _ in range(draw.choice([0, 4, 12])):
            base = base[:]  # each version is edited further, so the ends of a chain differ
            for _ in range(max(1, len(base) // 60)):
                base[draw.randrange(len(base))] = word()
            texts.append(" ".join(base))
        texts.append(" ".join([*(word() for _ in range(20)), *passage, *(word() for _ in range(20))]))
    ids = draw.sample(range(10_000), len(texts))
    return dict(zip(ids, texts))


def test_groups_equal_those_of_comparing_all_pairs(spark):
    for seed in (1, 2):
        texts = made_texts(seed)
        docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, digest int")
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs).collect()}
        assert found == expected_groups(texts)


def test_repeated_and_missing_ids(spark):
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (9, "a b c d e f"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, similar_groups(docs).collect()), key=str)
    assert found == [(4, 0, 4), (4, 2, 4), (4, 2, 4), (9, 2, 4), (None, 2, None)]
    assert similar_groups(docs.limit(0)).count() == 0
