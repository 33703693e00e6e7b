import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tripmart.llm import exact_dedup
from tripmart.llm.exact_dedup import golomb_coded, golomb_decoded, group_equal_texts


@pytest.mark.parametrize("n, bits", [(1, 12), (1, 40), (7, 3), (5000, 24), (300, 9)])
def test_coded_fingerprints_come_back(n, bits):
    values = np.sort(np.random.default_rng(n).integers(0, 1 << bits, n))
    assert golomb_decoded(golomb_coded(values, bits), n).tolist() == values.tolist()


def expected(rows):
    groups = defaultdict(list)
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    for i, t in plain:
        groups[t].append(i)
    out = []
    for i, t in plain:
        keep = min((x for x in groups[t] if x is not None), default=None)
        out.append((i, keep, len(groups[t]), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_bytes, owned", [(32 << 20, 1 << 20), (200, 16)])
def test_groups_equal_brute_force(spark, monkeypatch, block_bytes, owned):
    monkeypatch.setattr(exact_dedup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(exact_dedup, "OWNED", owned)
    draw = random.Random(2)
    texts = [None, "", " ", "\t\n", " a", "a", "a ", "a  b", "a\r\nb", "a b", "A b", "é\x0bè", "é è", "x" * 300_000]
    rows = [(i, draw.choice(texts)) for i in range(300)]
    rows += [(300 + i, f"text {draw.randrange(400)}") for i in range(400)]
    rows += [rows[3], rows[3], (5, "another text under the same id"), (None, "a"), (None, "only without id")]
    draw.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, keep_id string, block int").repartition(5)
    assert sorted((tuple(r) for r in group_equal_texts(docs).collect()), key=repr) == expected(rows)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert group_equal_texts(empty).collect() == []
    one = spark.createDataFrame([("b", "t"), ("a", "t")], "doc_id string, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in group_equal_texts(one).collect()} == {("a", "a", True), ("b", "a", False)}
