"""Graph operators against plain-Python brute force on small made-up graphs."""

import pytest

from shoppulse.operators.graph import connected_components, pagerank


def brute_components(nodes, edges):
    adj = {n: set() for n in nodes}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    out, seen = {}, set()
    for n in sorted(nodes):
        if n in seen:
            continue
        comp, stack = set(), [n]
        while stack:
            x = stack.pop()
            if x not in comp:
                comp.add(x)
                stack.extend(adj[x] - comp)
        seen |= comp
        for x in comp:
            out[x] = (min(comp), len(comp))
    return out


def brute_pagerank(edges, d=0.85, rounds=2000):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    n = len(nodes)
    out = {}
    for a, b, w in edges:
        out[a] = out.get(a, 0.0) + w
    r = {x: 1.0 / n for x in nodes}
    for _ in range(rounds):
        spill = sum(r[x] for x in nodes if x not in out)
        new = {x: (1 - d) / n + d * spill / n for x in nodes}
        for a, b, w in edges:
            new[b] += d * r[a] * w / out[a]
        r = new
    return r


def test_components_match_brute_force(spark):
    nodes = ["m:a", "m:b", "m:c", "m:d", "u:1", "u:2", "u:3", "m:z"]
    edges = [("m:a", "u:1"), ("m:b", "u:1"), ("m:b", "u:2"), ("m:c", "u:2"), ("m:d", "u:3")]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r["node"]: (r["component"], r["size"]) for r in got} == brute_components(nodes, edges)


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (4, 1, 1.0), (1, 5, 1.0)]
    got = {r["page"]: r["rank"] for r in pagerank(
        spark.createDataFrame(edges, "src int, dst int, weight double")).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_device_user_links_match_brute_force(spark, small):
    import json

    import duckdb

    from shoppulse.plans import events
    path = f"{small}/app_logs.parquet"
    nodes, edges = set(), set()
    for _, body in duckdb.sql(f"SELECT DISTINCT msg_offset, body FROM '{path}'").fetchall():
        try:
            v = json.loads(body)
        except (TypeError, ValueError):
            continue
        mid = v.get("mid") if isinstance(v, dict) else None
        if not isinstance(mid, str) or mid == "":
            continue
        nodes.add("m:" + mid)
        uid = v.get("uid")
        if isinstance(uid, str) and uid != "":
            nodes.add("u:" + uid)
            edges.add(("m:" + mid, "u:" + uid))
    got = {r["node"]: (r["component"], r["size"])
           for r in events.device_user_links(spark, small).collect()}
    assert got == brute_components(nodes, edges)


def test_page_flow_rank_matches_power_iteration(spark, small):
    from shoppulse.plans import events
    moves = [(r["pgid"], r["npgid"], float(r["moves"]))
             for r in events.page_transitions(spark, small).collect()]
    want = brute_pagerank(moves, rounds=500)
    got = {r["page"]: r["rank"] for r in events.page_flow_rank(spark, small).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9
