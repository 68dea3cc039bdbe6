"""Connected components and shortest paths against plain union-find and BFS."""

from __future__ import annotations

import random
from collections import deque

import numpy as np
import pytest

from quarry.core import stored
from quarry.operators import graph


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def bfs(vertices, edges, source):
    out = {v: [] for v in vertices}
    for a, b in edges:
        out[a].append(b)
    dist = {v: graph.UNREACHABLE for v in vertices}
    if source in dist:
        dist[source] = 0
        q = deque([source])
        while q:
            u = q.popleft()
            for v in out[u]:
                if dist[v] == graph.UNREACHABLE:
                    dist[v] = dist[u] + 1
                    q.append(v)
    return dist


def frames(spark, vertices, edges):
    v = spark.createDataFrame([(x,) for x in vertices], "id long")
    e = spark.createDataFrame(edges or [], "src long, dst long")
    return v, e


def random_graph(seed, n=60, m=70):
    rnd = random.Random(seed)
    vertices = list(range(n)) + [1000 + seed]          # one isolated vertex
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
    chain = list(range(n, n + 40))                       # a long chain, written backwards
    vertices += chain
    edges += [(chain[i + 1], chain[i]) for i in range(len(chain) - 1)]
    return vertices, edges


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    vertices, edges = random_graph(seed)
    v, e = frames(spark, vertices, edges)
    got = {r.id: r.component for r in graph.connected_components(v, e).collect()}
    assert got == union_find(vertices, edges)
    sizes = graph.component_sizes(graph.connected_components(v, e)).collect()
    assert sum(r.size for r in sizes) == len(vertices)


def test_components_collect_no_labels_for_a_broadcast(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(graph, "stored", lambda df, name: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or stored(df, name))
    found = graph.connected_components(*frames(spark, *random_graph(1)))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("seed", [1, 4])
def test_shortest_paths_match_bfs(spark, seed):
    vertices, edges = random_graph(seed)
    v, e = frames(spark, vertices, edges)
    got = {r.id: r.distance for r in graph.shortest_paths(v, e, source=1).collect()}
    assert got == bfs(vertices, edges, 1)


def test_shortest_paths_through_chains_and_rings(spark):
    chain = list(range(100, 400))
    edges = [p for a, b in zip([1, *chain], [*chain, 2]) for p in ((a, b), (b, a))]
    edges.remove((250, 251))                             # one way only from here on
    edges += [(2, 3), (3, 2), (1, 3)]                    # a second way in from the far end
    ring = list(range(500, 510))                         # leads nowhere and is not reached
    edges += [p for a, b in zip(ring, ring[1:] + ring[:1]) for p in ((a, b), (b, a))]
    edges += [(600, 601), (601, 1), (1, 600), (600, 600), (1, 600)]
    vertices = sorted({v for e in edges for v in e})
    v, e = frames(spark, vertices, edges)
    for source in (1, 300, 505):
        got = {r.id: r.distance for r in graph.shortest_paths(v, e, source=source).collect()}
        assert got == bfs(vertices, edges, source)


def test_missing_source_is_unreachable_everywhere(spark):
    v, e = frames(spark, [1, 2, 3], [(1, 2), (2, 3)])
    got = {r.id: r.distance for r in graph.shortest_paths(v, e, source=99).collect()}
    assert got == {1: graph.UNREACHABLE, 2: graph.UNREACHABLE, 3: graph.UNREACHABLE}


def test_hub_and_self_loops(spark):
    vertices = list(range(1, 30))
    edges = [(v, 1) for v in range(2, 30)] + [(5, 5), (7, 7)]
    v, e = frames(spark, vertices, edges)
    got = {r.id: r.component for r in graph.connected_components(v, e).collect()}
    assert set(got.values()) == {1}


def test_shortest_paths_past_hubs_need_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "stored", lambda df, name: rounds.append(name) or stored(df, name))
    hub, chain = 5000, list(range(100, 500))
    edges = [p for a, b in zip([1, *chain], chain) for p in ((a, b), (b, a))]
    edges += [(v, hub) for v in chain[5:]] + [(hub, 6000), (6000, 6001), (6001, 6002)]
    tree = [(v // 2 if v > 1 else 1, v) for v in range(2, 64)]     # entered in one way each
    edges += tree + [(v, hub + 1) for v in range(40, 64)] + [(chain[200], chain[300])]
    vertices = sorted({v for e in edges for v in e})
    v, e = frames(spark, vertices, edges)
    for source in (1, 250, 499):
        rounds.clear()
        got = {r.id: r.distance for r in graph.shortest_paths(v, e, source=source).collect()}
        assert got == bfs(vertices, edges, source)
        assert len(rounds) < 30


@pytest.mark.parametrize("seed", range(5, 9))
def test_shortest_paths_of_sparse_graphs_match_bfs(spark, seed):
    rnd = random.Random(seed)
    n = 120
    edges = [(a, b) for a in range(n) for b in {rnd.randrange(n), (a + 1) % n}
             if rnd.random() < 0.75 or b == 0]
    edges += [(b, a) for a, b in edges if rnd.random() < 0.4]
    v, e = frames(spark, range(n), edges)
    got = {r.id: r.distance for r in graph.shortest_paths(v, e, source=3).collect()}
    assert got == bfs(range(n), edges, 3)


def dense_ranks(ids, links, damping=0.85):
    at = {v: i for i, v in enumerate(ids)}
    step = np.zeros((len(ids), len(ids)))
    for a, b in links:
        step[at[b], at[a]] += 1
    out = step.sum(0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / len(ids))
    ranks = np.linalg.solve(np.eye(len(ids)) - damping * step, np.full(len(ids), (1 - damping) / len(ids)))
    return dict(zip(ids, ranks))


@pytest.mark.parametrize("links", [
    [(1, 2), (1, 2), (1, 3), (2, 2), (4, 1), (4, 1), (3, 1)] + [(i, 2) for i in range(10, 60)],
    [(1, 2), (2, 1)], [(i, i + 1) for i in range(30)]])
def test_pagerank_matches_a_dense_solution(spark, links):
    ids = sorted({v for e in links for v in e} | {99})             # one page without any link
    found = {r.id: r["rank"] for r in graph.pagerank(*frames(spark, ids, links)).collect()}
    for page, rank in dense_ranks(ids, links).items():
        assert abs(found[page] - rank) <= 1e-4 * rank
    assert abs(sum(found.values()) - 1) < 1e-9


def test_late_pagerank_rounds_deal_with_few_pages(spark, monkeypatch):
    sizes = []

    def counted(df, name):
        kept = stored(df, name)
        if name == "weights":
            sizes.append(kept.count())
        return kept

    monkeypatch.setattr(graph, "stored", counted)
    links = [(1, 2), (2, 1)] + [(page, 1) for page in range(3, 1000)]
    found = {r.id: r["rank"] for r in graph.pagerank(*frames(spark, range(1, 1000), links)).collect()}
    for page, rank in dense_ranks(range(1, 1000), links).items():
        assert abs(found[page] - rank) <= 1e-4 * rank
    assert min(sizes) == 2


def test_pagerank_without_pages_or_links(spark):
    v, e = frames(spark, [1, 2], [])
    assert {r["rank"] for r in graph.pagerank(v, e).collect()} == {0.5}
    assert graph.pagerank(v.where("id > 2"), e).count() == 0
