"""Graph and clustering jobs against brute-force answers on small inputs."""

from __future__ import annotations

import numpy as np

from batchworks.operators.clustering import kmeans_assign
from batchworks.operators.graph import page_rank


def test_page_rank_matches_power_iteration(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("c", "c", 1), ("d", "a", 1), ("b", "e", 1)]
    got = {r.page: r.rank for r in page_rank(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    m = len(nodes)
    w = np.zeros((m, m))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    out = w.sum(axis=1)
    r = np.full(m, 1.0 / m)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = np.zeros(m)
        for i in range(m):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        r = 0.15 / m + 0.85 * (flow + dangling / m)
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) <= 1e-7 * r[idx[n]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_kmeans_reaches_a_fixed_point(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(c, 0.3, size=(40, 3)) for c in (0, 3, 6, 9)])
    df = spark.createDataFrame([(f"c{i}", *map(float, p)) for i, p in enumerate(pts)], "id string, x double, y double, z double")
    got = {r.id: r.cluster for r in kmeans_assign(df, ["x", "y", "z"], 4).collect()}
    labels = np.array([got[f"c{i}"] for i in range(len(pts))])
    centres = {k: pts[labels == k].mean(axis=0) for k in set(labels)}
    assert len(centres) == 4
    for p, k in zip(pts, labels):
        d = {j: ((p - c) ** 2).sum() for j, c in centres.items()}
        assert d[k] <= min(d.values()) * (1 + 1e-6) + 1e-12
