import hashlib
import random
import re

import numpy as np
import pytest

from tripmart.llm import repeats
from tripmart.llm.repeats import collapse_runs, find_runs, run_digests


def expected_runs(words):
    """Every stretch with a period that can't be extended, tried for all periods."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and (i, j + q - i) not in found:
                found[i, j + q - i] = q
            i = j + 1
    return sorted((i, n, q) for (i, n), q in found.items())


def periodic(draw, letters, n):
    out = []
    while len(out) < n:
        root = [draw.choice(letters) for _ in range(draw.randint(1, 6))]
        out += (root * draw.randint(1, 7))[: draw.randint(1, 40)]
    return out[:n]


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_brute_force(seed):
    draw = random.Random(seed)
    words = periodic(draw, range(1, 2 + seed % 5), draw.randint(1, 150))
    assert [tuple(r) for r in find_runs(np.array(words)).tolist()] == expected_runs(words)


@pytest.mark.parametrize("tree_words", [200_000, 30])
def test_documents_equal_brute_force(spark, monkeypatch, tree_words):
    monkeypatch.setattr(repeats, "TREE_WORDS", tree_words)
    draw = random.Random(3)
    texts = [draw.choice([" ", "\n", " \t"]).join(periodic(draw, ["a", "A", "é", "bb", "c", "dd"], draw.randint(1, 90))) for _ in range(150)]
    texts += [None, "", " \n", "a", " a a a a a", "a a a a a a ", "same " * 5000, "\x0bx y x y x y x y", " ".join(map(str, range(3000))) * 5, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int").repartition(3)
    full = {r.doc_id: r for r in collapse_runs(docs).collect()}
    got = {r.doc_id: r for r in run_digests(docs).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = expected_runs(words)
        dropped = {x for a, n, q in runs for x in range(a + q, a + n)}
        kept = " ".join(w for x, w in enumerate(words) if x not in dropped)
        assert [tuple(r) for r in full[i].runs] == runs and full[i].collapsed == kept and full[i].start == 1
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        milli = best[1] and 1000 * best[1] // best[2]
        assert tuple(got[i]) == (i, len(runs), *best, milli, digest("".join(f"{a},{n},{q}\n" for a, n, q in runs)), digest(kept))


def test_no_documents(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
