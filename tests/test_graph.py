"""Graph jobs against plain-Python versions on small made-up graphs."""

import pytest

from keyphrase.operators.graph import connected_components, pagerank


def _python_components(edges):
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    words = {w for e in edges for w in e}
    groups = {}
    for w in words:
        groups.setdefault(find(w), []).append(w)
    return {w: min(g) for g in groups.values() for w in g}


def _python_pagerank(edges, d=0.85, rounds=300):
    edges = sorted(set(edges))
    words = sorted({w for e in edges for w in e})
    n = len(words)
    out = {w: 0 for w in words}
    for a, _ in edges:
        out[a] += 1
    r = {w: 1.0 / n for w in words}
    for _ in range(rounds):
        dangling = sum(r[w] for w in words if out[w] == 0)
        new = {w: (1 - d) / n + d * dangling / n for w in words}
        for a, b in edges:
            new[b] += d * r[a] / out[a]
        r = new
    return r


EDGES = [("b", "a"), ("c", "d"), ("d", "e"), ("e", "e"), ("x", "y"), ("y", "z"), ("z", "x"), ("zz", "c"), ("long1", "long2"),
         ("long2", "long3"), ("long3", "long4"), ("long4", "long5"), ("long5", "a"), ("Ä", "é"), ("e", "é")]


def test_components_match_union_find(spark):
    df = spark.createDataFrame(EDGES, "src string, dst string")
    got = {r.word: r.component for r in connected_components(df).collect()}
    assert got == _python_components(EDGES)


def test_pagerank_matches_power_iteration(spark):
    df = spark.createDataFrame(EDGES, "src string, dst string")
    got = {r.word: r.rank for r in pagerank(df).collect()}
    want = _python_pagerank(EDGES)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
    for w, v in want.items():
        assert got[w] == pytest.approx(v, rel=1e-6)


def test_ranks_and_components_broadcast_no_table(spark, no_broadcast):
    df = spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")
    assert pagerank(df).count() == connected_components(df).count() == 2
