import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripmart.llm import language_model
from tripmart.llm.language_model import score_documents

UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def texts():
    """Made-up texts in which some words nearly always follow others."""
    draw = random.Random(4)
    rows = []
    for _ in range(300):
        words = ["w0"]
        for _ in range(draw.randint(1, 60)):
            follow = (int(words[-1][1:]) * 7 + 1) % 50
            words.append(f"w{follow if draw.random() < 0.7 else draw.randrange(50)}")
        rows.append(" ".join(words).replace("w1 ", "W1\n"))
    return [*rows, None, "", " \t", "never seen words", "É é", "long " * 20000]


@pytest.mark.parametrize("part_bytes", [8 << 20, 3000])
def test_counts_and_base_scores(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, score long").repartition(3)
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 7 == 2).collect()}
    tokens = {i: [w for w in (t or "").translate(UPPER).split() if w] + [None] for i, t in rows}
    counts = Counter(w for i, own in tokens.items() if i % 7 != 2 for w in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 7 == 2, len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
    held_out = [r for i, r in got.items() if r.held_out and i < 300]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)  # closer to 0: more likely
    assert all(r.score < 0 and math.isfinite(r.score) for r in got.values())


def test_scores_do_not_depend_on_the_parts(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts()[:300])), "doc_id long, text string")
    scores = []
    for part_bytes, partitions in ((8 << 20, 1), (1000, 3), (1500, 12)):
        monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
        scores.append([r.score for r in sorted(score_documents(docs.repartition(partitions), F.col("doc_id") % 7 == 2).collect())])
    assert all(math.isclose(a, b, rel_tol=1e-9) for other in scores[1:] for a, b in zip(scores[0], other, strict=True))


def test_words_that_follow_are_likelier(spark):
    corpus = [(i, "a b a b a c") for i in range(20)]
    asked = [(100 + i, f"a {w}") for i, w in enumerate(["a", "b", "c", "new"])] + [(200, "a")]
    docs = spark.createDataFrame(corpus + asked, "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_documents(docs, F.col("doc_id") >= 100).collect()}
    assert got[101] > got[103] and got[102] > got[103]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(docs, F.lit(False)).collect() == []


def plain_scores(tokens, held_out):
    """The same mixture from dictionaries, with every training token weighed on its own."""
    words, pairs, starts = Counter(), Counter(), 0
    steps = {i: list(zip([0, *own[:-1]], own, strict=True)) for i, own in tokens.items()}  # 0 comes before a text
    for i, own in steps.items():
        if not held_out(i):
            starts += 1
            pairs.update(own)
            words.update(w for _, w in own)
    total, size = sum(words.values()), len(words)

    def shares(pair, before, word, tokens):
        return int(math.log2(before + 1)), (pair / before if before else 0, word / tokens, 1 / (size + 1))

    seen = []
    for i, own in steps.items():
        if not held_out(i):
            p, w = Counter(own), Counter(w for _, w in own)
            seen += [shares(pairs[v, x] - p[v, x], (words[v] - w[v]) if v != 0 else starts - 1, words[x] - w[x], total - len(own)) for v, x in own]
    weights = defaultdict(lambda: [1 / 3] * 3)
    for _ in range(100):
        found = defaultdict(lambda: [1e-3 / 3] * 3)
        for bucket, s in seen:
            parts = [a * b for a, b in zip(weights[bucket], s, strict=True)]
            found[bucket] = [f + x / sum(parts) for f, x in zip(found[bucket], parts, strict=True)]
        weights.update({b: [x / sum(f) for x in f] for b, f in found.items()})
    out = {}
    for i, own in steps.items():
        each = [shares(pairs[v, x], words[v] if v != 0 else starts, words[x], total) for v, x in own]
        out[i] = sum(math.log10(sum(a * b for a, b in zip(weights[bucket], s, strict=True))) for bucket, s in each)
    return out


def test_scores_equal_plain_expectation_maximisation(spark):
    rows = list(enumerate(texts()[:300]))
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), F.col("doc_id") % 7 == 2).collect()
    want = plain_scores({i: [*t.translate(UPPER).split(), None] for i, t in rows}, lambda i: i % 7 == 2)
    # Learning counts probability ratios in steps of an eighth of a doubling.
    assert all(math.isclose(r.score, want[r.doc_id], rel_tol=0.01) for r in got)
