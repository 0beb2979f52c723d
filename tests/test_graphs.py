"""Connected components and PageRank against direct computations on small graphs."""

from __future__ import annotations

import numpy as np
import pytest

from jobmart.operators.graph import connected_components, pagerank

EDGES = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c"), ("h", "i"), ("i", "j"), ("j", "h")]
NODES = list("abcdefghijk")


def test_connected_components(spark):
    v = spark.createDataFrame([(n,) for n in NODES], "id string")
    e = spark.createDataFrame(EDGES, "src string, dst string")
    got = dict(connected_components(v, e).collect())
    parent = {n: n for n in NODES}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in EDGES:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: min(m for m in NODES if find(m) == find(n)) for n in NODES}


def test_pagerank_solves_the_linear_system(spark):
    weighted = [("a", "b", 3.0), ("b", "c", 1.0), ("a", "c", 2.0), ("c", "d", 5.0), ("e", "f", 1.0)]
    e = spark.createDataFrame(weighted, "src string, dst string, weight double")
    got = dict(pagerank(e).collect())
    nodes = sorted({x for s, d, _ in weighted for x in (s, d)})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for s, d, x in weighted:
        w[idx[s], idx[d]] += x
        w[idx[d], idx[s]] += x
    m = w / w.sum(axis=0, keepdims=True)
    n = len(nodes)
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    r = r / r.sum()
    for node, i in idx.items():
        assert abs(got[node] - r[i]) < 1e-8


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1500).selectExpr("(id * 7919) % 1501 as src", "((id + 1) * 7919) % 1501 as dst")
    labels = connected_components(chain.selectExpr("src as id").union(chain.selectExpr("dst as id")), chain)
    assert [tuple(r) for r in labels.groupBy("component").count().collect()] == [(0, 1501)]


def test_pagerank_does_not_return_unfinished_ranks(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 5.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError, match="iterations"):
        pagerank(edges, damping=0.999, max_iterations=4)
