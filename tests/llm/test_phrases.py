import random
import re
from collections import Counter, defaultdict

import pytest

from tripmart.llm import phrases
from tripmart.llm.phrases import Thresholds, mine_phrases

UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def expected(rows, t):
    """Counts every word sequence of every length, then scores the frequent ones."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, t.max_words + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= t.min_count}
        found = []
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and inside(q) and 100 * b >= t.covered * a for q, b in frequent.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[: t.best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(
    "thresholds, block_bytes, owned",
    [(Thresholds(), 8 << 20, 2 << 20), (Thresholds(3, 3, 50, 40), 500, 100), (Thresholds(4, 5, 80), 2000, 300), (Thresholds(3, 2), 2000, 50)],
)
def test_phrases_equal_brute_force(spark, monkeypatch, thresholds, block_bytes, owned):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(phrases, "OWNED", owned)
    draw = random.Random(7)
    words = ["New", "york", "é", "Été", "a", "b", "c", "of", "the", "-", "x\x00y"]
    rows = []
    for i in range(200):
        text = "".join(draw.choice(words) + draw.choice([" "] * 8 + ["\t", "  ", ". ", ",", "\n", "\r\n"]) for _ in range(draw.randint(0, 40)))
        rows.append((text + draw.choice(["", "new york city", "aa aa aa aa aa"]), draw.choice(["en", "fr", None, "und", ""])))
    rows += [(None, "en"), ("", None), ("of the " * 3000, "en"), ("only once", "de"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, block int, phrase string").repartition(4)
    assert sorted(tuple(r) for r in mine_phrases(docs, thresholds=thresholds).collect()) == expected(rows, thresholds)


def test_counts_whose_products_pass_64_bits(spark):
    big = 3_000_000_000
    row = spark.createDataFrame([(big, [big + 1, big], [big, big + 1])], "a long, firsts array<long>, rests array<long>").select(phrases.weakest_cut().alias("c")).first().c
    assert (row.score, row.cut, row.l) == (1_000_000 * big * big // ((big + 1) * big), 0, big + 1)


def test_no_words(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert mine_phrases(spark.createDataFrame([(None, "en"), (" . ", None)], "text string, lang string")).collect() == []
