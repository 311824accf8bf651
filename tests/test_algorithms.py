from collections import defaultdict, deque

from opsgraph import queries
from opsgraph.operators import graph_algorithms


def brute_components(ids, pairs):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for i in ids:
        groups[find(i)].append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def brute_hops(ids, pairs, source):
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    if source not in ids:
        return {}
    dist, todo = {source: 0}, deque([source])
    while todo:
        v = todo.popleft()
        for w in adj[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                todo.append(w)
    return dist


def small_graph(spark):
    vertices = spark.createDataFrame([(f"V:{c}", "V") for c in "abcdefgh"], "id string, label string")
    edges = spark.createDataFrame([("V:a", "V:b", "T", None), ("V:c", "V:b", "T", None),
                                   ("V:d", "V:c", "T", None), ("V:e", "V:f", "T", None),
                                   ("V:g", "V:g", "T", None)], "src string, dst string, type string, hours double")
    return vertices, edges


def test_components_small(spark):
    vertices, edges = small_graph(spark)
    got = {r.id: (r.component, r.size) for r in graph_algorithms.connected_components(vertices, edges).collect()}
    ids = [r.id for r in vertices.collect()]
    assert got == brute_components(ids, [(r.src, r.dst) for r in edges.collect()])
    assert got["V:h"] == ("V:h", 1)


def test_hops_small(spark):
    vertices, edges = small_graph(spark)
    got = {r.id: r.hops for r in graph_algorithms.hop_distance(vertices, edges, "V:d").collect()}
    assert got == {"V:d": 0, "V:c": 1, "V:b": 2, "V:a": 3}
    assert graph_algorithms.hop_distance(vertices, edges, "V:zz").count() == 0


def test_long_path_is_one_component(spark):
    path = spark.range(306).selectExpr("(id * 7) % 307 AS a", "((id + 1) * 7) % 307 AS b")
    rows = graph_algorithms.component_roots(path).collect()
    assert len(rows) == 306 and {r.root for r in rows} == {0}


def test_star_with_loops_and_no_edges(spark):
    star = spark.range(1, 500).selectExpr("7000 AS a", "id AS b").union(spark.sql("SELECT 9000L, 9000L"))
    rows = graph_algorithms.component_roots(star).collect()
    assert {r.root for r in rows} == {1} and len(rows) == 499
    assert graph_algorithms.component_roots(star.limit(0)).count() == 0
