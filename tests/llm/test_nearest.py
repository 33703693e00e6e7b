import numpy as np

from tripmart.llm.nearest import CentroidGraph, nearest_vectors


def exact(ids, vectors, k):
    out = {}
    for i, v in zip(ids, vectors, strict=True):
        if i % 20 == 0:
            scores = sorted((-float(np.dot(v, w)), j) for j, w in zip(ids, vectors, strict=True) if j != i)
            out[i] = [j for _, j in scores[:k]]
    return out


def test_recall_order_and_scores(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 16)) * draw.uniform(0.5, 1.5, (3000, 1))
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, score int")
    rows = nearest_vectors(table, "vec_id % 20 = 0").collect()
    want = exact(range(3000), vectors, 20)
    got = {i: [r for r in rows if r.query_id == i] for i in want}
    assert all([r["rank"] for r in own] == list(range(1, 21)) for own in got.values())
    assert all([(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own) for own in got.values())
    assert all(abs(r.score - np.dot(vectors[r.query_id], vectors[r.vec_id])) < 1e-12 for r in rows)
    assert np.mean([len({r.vec_id for r in got[i]} & set(want[i])) / 20 for i in want]) >= 0.9


def test_odd_rows_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(30, 0, -1)] + [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (40, None), (60, [0.0, 0.0]), (80, [nan, 1.0]), (99, [inf, 1.0]), (98, [None, 1.0]), (None, [1.0, 1.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", k=5).collect()
    by_query = {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in {r.query_id for r in found}}
    assert by_query == {0: [1, 2, 3, 4, 5], 20: [1, 2, 3, 4, 5]}


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_vectors(table, "vec_id % 20 = 0").collect()] == [(0, 1, 1, 2.0)]
    assert nearest_vectors(table.where("vec_id = 0"), "vec_id % 20 = 0").collect() == []
    assert nearest_vectors(table.limit(0), "vec_id % 20 = 0").collect() == []


def test_small_far_groups_get_all_their_rows(spark):
    draw = np.random.default_rng(5)
    vectors = np.vstack([draw.normal(size=(1990, 8)) * 0.1 + np.eye(8)[0] * 5, draw.normal(size=(10, 8)) * 0.01 - np.eye(8)[0] * 5])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, "vec_id >= 1980").groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(1980, 2000), 20)


def test_search_reaches_lists_of_groups_far_apart():
    draw = np.random.default_rng(7)
    groups = draw.normal(size=(6, 8)) * 50
    centroids = (groups[:, None] + draw.normal(size=(6, 40, 8))).reshape(-1, 8)
    graph = CentroidGraph(centroids, groups)
    at, lists = graph.search(draw.normal(size=(5, 8)), 1000.0, starts=len(groups))
    assert [at.tolist(), lists.tolist()] == [np.repeat(range(5), 240).tolist(), list(range(240)) * 5]
    near = groups + draw.normal(size=(6, 8)) * 0.1
    at, lists = graph.search(near, 1.0)
    exact = ((near[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert np.mean(lists[np.searchsorted(at, range(6))] == exact) >= 0.8
