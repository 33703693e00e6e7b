import re

import pyarrow as pa

from tripmart.llm import decontaminate
from tripmart.llm.decontaminate import find_benchmark_passages

UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
ITEMS = [
    (1, PASSAGE),
    (2, "Tiny item"),
    (10, PASSAGE.replace("alpha", "omega")),
    (3, None),
    (4, "!!! ..."),
    (None, "nameless item words"),
    (1, "tiny ITEM"),
    (5, "größe"),
]
DOCS = [
    (1, f"before {PASSAGE.upper()}, after", "x"),
    (2, "a tiny, item. tiny item tiny", "x"),
    (3, " ".join(PASSAGE.split()[:9]), "x"),
    (4, None, None),
    (5, "", None),
    (6, "a nameless (item) words here", None),
    (7, "GRößE tiny", None),
    (8, "item", None),
    (9, ("filler words " * 3000) + PASSAGE.replace(" ", " -- ") + " end", None),
    (9, "repeated id tiny item", None),
]


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def expected(n=10):
    out = []
    for doc, text, _ in DOCS:
        words, hit, found = tokens(text), set(), set()
        for item, passage in ITEMS:
            own = tokens(passage)
            size = min(n, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == own[i : i + size]:
                        hit.update(range(j, j + size))
                        found |= {str(item)} if item is not None else set()
        out.append((doc, len(words), sorted(hit), sorted(found)))
    return sorted(out)


def results(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, hits string")
    found = find_benchmark_passages(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    return sorted((r.doc_id, r.n_words, [i for a in r.hits for i in range(a["first"], a["last"] + 1)], r.item_ids) for r in found.collect())


def test_matches_plain_python(spark):
    assert results(spark) == expected()


def test_items_in_several_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 60)
    assert results(spark) == expected()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [r.item_ids for r in find_benchmark_passages(docs, nothing).collect()] == [[]]
    assert find_benchmark_passages(docs.limit(0), docs.select(docs.doc_id.alias("item_id"), "text")).collect() == []


def test_words_never_span_texts():
    words, covered, found = decontaminate.scan(pa.array(["tiny", "item", "tiny item"]), decontaminate.index_windows([("2", "tiny item")], 10))
    assert covered == [(2, 4)] and found == [set(), set(), {"2"}]
    assert len(words.hashes) == 4
