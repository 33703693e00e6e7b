"""The zone score equals the fixed point computed by dense linear algebra."""

import numpy as np

from tripmart.plans.flows import zone_flow_rank


def brute_force(edges, damping=0.85):
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in edges:
        w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    # r = (1-d)/n + d * r M  ->  r (I - d M) = (1-d)/n
    r = np.linalg.solve((np.eye(n) - damping * m).T, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, r / r.sum()))


def test_matches_linear_solve(spark):
    # Made-up trips between five zones; zone 5 only receives trips (no out-edges).
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (2, 5), (1, 5), (4, 5)]
    fact = spark.createDataFrame(edges, "pickup_location_key int, dropoff_location_key int")
    rows = {r.location_id: r for r in zone_flow_rank(fact).collect()}
    expected = brute_force(edges)
    assert set(rows) == set(expected)
    for node, score in expected.items():
        assert abs(rows[node].score - score) < 1e-9
    ranked = sorted(expected, key=lambda k: -expected[k])
    assert rows[ranked[0]].rank_position == 1
    assert abs(sum(r.score for r in rows.values()) - 1.0) < 1e-9
