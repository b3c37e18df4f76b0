"""Route graphs checked against plain-Python traversals."""

from __future__ import annotations

from collections import deque

from pyspark.sql import functions as F

from contrail.operators import graph
from contrail.plans import history


def python_components(vertices, edges):
    adj = {v: set() for v in vertices}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    out = {}
    for v in vertices:
        if v in out:
            continue
        seen, todo = {v}, [v]
        while todo:
            for n in adj[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        label = min(seen)
        for n in seen:
            out[n] = (label, len(seen))
    return out


def python_legs(edges, hub):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    dist, todo = {hub: 0}, deque([hub])
    while todo:
        v = todo.popleft()
        for n in adj.get(v, ()):
            if n not in dist:
                dist[n] = dist[v] + 1
                todo.append(n)
    return dist


def test_components_on_a_chain_and_islands(spark):
    # A long chain needs many propagation rounds; islands and a lone vertex too.
    chain = [(f"C{i:02d}", f"C{i + 1:02d}") for i in range(30)]
    edges = chain + [("X", "Y"), ("Z", "Y")]
    vertices = sorted({v for e in edges for v in e} | {"LONE"})
    e_df = spark.createDataFrame(edges, "src string, dst string")
    v_df = spark.createDataFrame([(v,) for v in vertices], "v string")
    got = {r.airport: (r.component, r.size) for r in graph.connected_components(v_df, e_df).collect()}
    assert got == python_components(vertices, edges)


def test_components_and_legs_on_flights(spark, small_dir):
    staged = history.staged_flights(spark, small_dir)
    edges = [(r.src, r.dst) for r in graph.route_edges(staged).collect()]
    vertices = [r.v for r in graph.airport_vertices(staged).collect()]
    got = {r.airport: (r.component, r.size) for r in graph.connected_components(
        graph.airport_vertices(staged), graph.route_edges(staged)).collect()}
    assert got == python_components(vertices, edges)
    hub = graph.busiest_origin(staged)
    counts = staged.filter(F.col("origin_airport").isNotNull()).groupBy("origin_airport").count().collect()
    best = max(r["count"] for r in counts)
    assert hub == min(r.origin_airport for r in counts if r["count"] == best)
    legs = {r.airport: r.legs for r in graph.reach_legs(graph.route_edges(staged), hub).collect()}
    assert legs == python_legs(edges, hub)


def test_legs_on_a_directed_graph(spark):
    edges = [("H", "A"), ("A", "B"), ("B", "C"), ("C", "H"), ("D", "H"), ("H", "B")]
    e_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.airport: r.legs for r in graph.reach_legs(e_df, "H").collect()}
    assert got == {"H": 0, "A": 1, "B": 1, "C": 2}


def test_graph_jobs_match_reference_sql(spark, medium_dir):
    from contrail.plans import graphs
    from duck import assert_same

    assert_same(graphs.route_components(spark, medium_dir), graph.ROUTE_COMPONENTS_SQL, medium_dir)
    assert_same(graphs.hub_reach_legs(spark, medium_dir), graph.HUB_REACH_LEGS_SQL, medium_dir)
