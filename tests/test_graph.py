"""Graph jobs against straightforward Python versions on the odd-rows tables."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from lectern.operators.graph import connected_components, two_hop_paths
from lectern.plans import graph


@pytest.fixture(scope="module")
def odd_graph(odd_dir):
    con = duckdb.connect()
    nodes = sorted(r[0] for r in con.execute(
        f"select distinct id from '{odd_dir}/talks.parquet' where id is not null").fetchall())
    edges = con.execute(f"""
        select distinct r.id, o.target_id
        from (select id, related_id, min(slug) slug from '{odd_dir}/related_videos.parquet' group by 1, 2) r
        join (select slug, min(id) target_id from '{odd_dir}/talks.parquet' group by 1) o on r.slug = o.slug
        where r.id is not null and o.target_id is not null""").fetchall()
    ns = set(nodes)
    return nodes, [(a, b) for a, b in edges if a in ns and b in ns]


def test_pagerank_fixed_point(spark, odd_dir, odd_graph):
    nodes, edges = odd_graph
    n = len(nodes)
    out = collections.defaultdict(list)
    for a, b in edges:
        if a != b:
            out[a].append(b)
    rank = {v: 1 / n for v in nodes}
    for _ in range(300):
        dangling = sum(rank[v] for v in nodes if not out[v])
        nxt = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a, bs in out.items():
            for b in bs:
                nxt[b] += 0.85 * rank[a] / len(bs)
        rank = nxt
    got = {r.id: r.rank for r in graph.recommendation_pagerank(spark, odd_dir).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - rank[v]) / rank[v] for v in nodes) < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_and_hops(spark, odd_dir, odd_graph):
    nodes, edges = odd_graph
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        x, y = find(a), find(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
    members = collections.defaultdict(list)
    for v in nodes:
        members[find(v)].append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.id: (r.component, r.size) for r in graph.recommendation_components(spark, odd_dir).collect()}
    assert got == expected

    adj = collections.defaultdict(list)
    for a, b in edges:
        adj[a].append(b)
    dist, paths, frontier = {"7": 0}, {"7": 1}, ["7"]
    while frontier:
        nxt = []
        for u in frontier:
            for w in adj[u]:
                if w not in dist:
                    dist[w], paths[w] = dist[u] + 1, 0
                    nxt.append(w)
                if dist[w] == dist[u] + 1:
                    paths[w] += paths[u]
        frontier = nxt
    got = {r.id: (r.hops, r.paths) for r in graph.hops_from_talk(spark, odd_dir).collect()}
    assert got == {v: (dist[v], paths[v]) for v in dist}


def test_reciprocal_and_degrees(spark, odd_dir, odd_graph):
    nodes, edges = odd_graph
    es = set(edges)
    expected = {(a, b) for a, b in es if a < b and (b, a) in es}
    got = {(r.id_a, r.id_b) for r in graph.reciprocal_recommendations(spark, odd_dir).collect()}
    # Edges whose source is not a talk still count; they never form a reciprocal pair with a non-talk.
    assert expected <= got
    deg = {r.id: r for r in graph.recommendation_degrees(spark, odd_dir).collect()}
    assert set(deg) == set(nodes)
    assert all(r.out_degree >= 0 and r.in_degree >= 0 for r in deg.values())


def test_components_of_long_paths(spark):
    rows = [(f"{p}{i:04d}", f"{p}{i + 1:04d}") for p, n in (("a", 30), ("b", 300), ("c", 1000)) for i in range(n - 1)]
    edges = spark.createDataFrame([(b, a) for a, b in rows], "src string, dst string")
    nodes = edges.select("src").union(edges.select("dst")).distinct().withColumnRenamed("src", "id")
    sizes = connected_components(nodes, edges).groupBy("component").count().collect()
    assert sorted(map(tuple, sizes)) == [("a0000", 30), ("b0000", 300), ("c0000", 1000)]


def test_values_of_two_hop_paths_move_with_the_edges(spark):
    edges = [("a", "b"), ("b", "c"), ("b", "a"), ("c", "d"), ("a", "e"), ("e", "c"), ("e", "b"), ("e", "e")]
    frame = spark.createDataFrame(edges, "src string, dst string")
    weights = spark.createDataFrame([(n, float(i + 1)) for i, n in enumerate("abcde")], "node string, w double")
    found = two_hop_paths(frame, starts=weights.selectExpr("node AS id", "w AS w1"),
                          ends=weights.selectExpr("node AS candidate", "w AS w2"), value=F.col("w1") * 10 + F.col("w2"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "c", 2, 13.0), ("b", "d", 1, 24.0), ("b", "e", 1, 25.0), ("e", "a", 1, 51.0), ("e", "d", 1, 54.0)]
    assert sorted(map(tuple, two_hop_paths(frame).collect())) == [
        ("a", "c", 2), ("b", "d", 1), ("b", "e", 1), ("e", "a", 1), ("e", "d", 1)]
