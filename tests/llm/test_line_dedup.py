from collections import defaultdict

import pytest

from tripmart.llm import line_dedup
from tripmart.llm.line_dedup import drop_shared_lines

SHARED = "This invented footer stands in many documents"
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

ROWS = [
    (1, f"one\n  {SHARED.upper()}\t\nlast", "a"),
    (2, f"{SHARED}\n{SHARED}\n", "b"),
    (3, f"\n{SHARED}\n\nÉtude number one of the series\n", "c"),
    (3, f"\n{SHARED}\n\nÉtude number one of the series\n", "c"),
    (3, f"another text of the same id\n{SHARED}", "c"),
    (4, "étude number one of the series", "d"),
    (5, "Étude number one of the series", "d"),
    (6, "Étude NUMBER one of the series\nshort line\n" + "long " * 4000, None),
    (7, "short line", None),
    (8, "short line", None),
    (9, None, None),
    (10, "", None),
    (None, f"{SHARED}\nno id here", None),
    (11, "held by two documents only\nx", None),
    (12, "held by two documents only", None),
]


def expected(rows, min_docs=3, min_chars=20):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(UPPER)

    holders = defaultdict(set)
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                holders[key(line)].add(doc)
    out = []
    for doc, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("frequent_keys", [1, 300, 10_000])  # no key counts as frequent, one does, all do
def test_matches_plain_python(spark, monkeypatch, frequent_keys):
    monkeypatch.setattr(line_dedup, "FREQUENT_KEYS", frequent_keys)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, n_lines string")
    got = drop_shared_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    rows = [(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()]
    assert sorted(rows, key=repr) == expected(ROWS)
    assert sum(r[2] for r in rows) > 5


@pytest.mark.parametrize("extra", ["line", "key", "row", "lost", "docs"])
def test_extra_columns_pass_through(spark, extra):
    docs = spark.createDataFrame([(i, SHARED, i * 2) for i in range(4)], f"doc_id long, text string, {extra} long")
    rows = {r.doc_id: (r.text, r[extra]) for r in drop_shared_lines(docs).collect()}
    assert rows == {0: ("", 0), 1: ("", 2), 2: ("", 4), 3: (SHARED, 6)}


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
