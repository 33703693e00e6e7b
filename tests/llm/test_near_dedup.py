import random

import pytest

from tripmart.llm import near_dedup
from tripmart.llm.components import connected_components
from tripmart.llm.near_dedup import group_near_duplicates

UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def corpus():
    """Made-up texts: a large family of edited copies, small families, exact copies and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    rows = []
    for family, copies in enumerate([120, 30, *[3] * 20, *[1] * 40]):
        words = [word() for _ in range(draw.choice([8, 40, 150]) if family > 1 else 150)]
        for _ in range(copies):
            own = [word() if draw.random() < draw.choice([0, 0.01, 0.03]) else w for w in words]
            rows.append(" ".join(own if draw.random() < 0.8 else own[: len(own) * 9 // 10]))
    rows += [rows[0].upper()] * 3 + [None, None, "", " \n", "one", "ONE", "one two", "two one", "one\ttwo "]
    draw.shuffle(rows)
    return [(i * 3 + 1, text) for i, text in enumerate(rows)]


def shingles(text, size=3):
    words = [w for w in (text or "").translate(UPPER).replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, percent):
    sets = [(doc, shingles(text)) for doc, text in rows]
    parent = {doc: doc for doc, _ in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return sorted((doc, len(s), root(doc), root(doc) == doc) for doc, s in sets)


@pytest.mark.parametrize("block", [512, 7])
def test_matches_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rows = corpus()
    docs = spark.createDataFrame([(*r, r[0]) for r in rows], "doc_id long, text string, n long")
    got = sorted(tuple(r) for r in group_near_duplicates(docs, shingle_words=3, percent=85).collect())
    want = expected(rows, 85)
    assert got == want
    assert len({r[2] for r in want}) < len(want) - 100


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    got = sorted((tuple(r) for r in group_near_duplicates(docs).collect()), key=repr)
    assert got == [(2, 1, 2, True), (4, 1, 2, False), (4, 1, 2, False), (None, 1, None, True), (None, 1, None, True)]
    assert group_near_duplicates(docs.limit(0)).collect() == []


def test_components_of_paths_and_rings(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 102), (102, 100), (7, 7), (300, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, 100: 100, 101: 100, 102: 100, 200: 200, 300: 200}
