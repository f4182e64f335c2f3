"""Components of long chains, stars and cliques."""

import random

import shoppulse.operators.graph as graph


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    rounds = []
    inner = graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda links: rounds.append(1) or inner(links))
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    for order in (ids, sorted(ids)):
        rounds.clear()
        edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "src int, dst int")
        nodes = spark.createDataFrame([(i,) for i in range(1001)], "node int")
        got = {r["node"]: (r["component"], r["size"])
               for r in graph.connected_components(nodes, edges).collect()}
        assert got == {**{i: (0, 1000) for i in range(1000)}, 1000: (1000, 1)}
        assert len(rounds) <= 20


def test_no_edges_and_no_nodes(spark):
    none = spark.createDataFrame([], "src int, dst int")
    nodes = spark.createDataFrame([(1,), (2,), (2,)], "node int")
    assert sorted(map(tuple, graph.connected_components(nodes, none).collect())) == \
        [(1, 1, 1), (2, 2, 1)]
    assert graph.connected_components(nodes.limit(0), none).collect() == []
