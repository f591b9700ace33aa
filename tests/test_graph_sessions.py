"""Connected components and sessionization against plain-Python versions."""

from collections import defaultdict

from pyspark.sql import functions as F

from clickstream.operators.graph import connected_components
from clickstream.operators.sessions import sessionize
from clickstream.plans import analytics
from clickstream.sources import tables


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_of_chains_stars_and_pairs(spark):
    # Made-up graph: a long chain, a star, two pairs, a self loop and a duplicate edge.
    edges = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    edges += [("hub", f"s{i}") for i in range(30)] + [("p1", "p2"), ("q2", "q1"), ("q1", "q2")]
    edges += [("solo", "solo")]
    df = spark.createDataFrame(edges, "src string, dst string")
    expected = union_find_components(edges)
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected
    salted = connected_components(df, hot_share=0.05, min_hot_rows=5)
    assert {r.node: r.component for r in salted.collect()} == expected


def test_user_ip_components_match_union_find(spark, sf001):
    views = tables.page_views(spark, sf001)
    result = analytics.user_ip_components(views)
    pairs = views.where((F.col("user_name") != "") & (F.col("ip_addr") != "")) \
        .select("user_name", "ip_addr").distinct().collect()
    comp = union_find_components([("0" + r.user_name, "1" + r.ip_addr) for r in pairs])
    users = {r.user_name for r in pairs}
    sizes = defaultdict(int)
    for u in users:
        sizes[comp["0" + u]] += 1
    expected = sorted((u, comp["0" + u][1:], sizes[comp["0" + u]]) for u in users)
    assert sorted(tuple(r) for r in result.collect()) == expected


def brute_sessions(events, gap):
    by_key = defaultdict(list)
    for k, t, v in events:
        by_key[k].append((t, v))
    out = []
    for k, rows in by_key.items():
        rows.sort()
        start = prev = rows[0][0]
        n, total = 0, 0.0
        for t, v in rows:
            if t - prev > gap:
                out.append((k, start, prev, n, total))
                start, n, total = t, 0, 0.0
            n, total, prev = n + 1, total + v, t
        out.append((k, start, prev, n, total))
    return sorted(out)


def test_sessionize_gap_boundaries(spark):
    # Made-up events: gaps of exactly the limit, one more, equal times and one key's many copies.
    events = [("a", 0, 1.0), ("a", 1800, 1.0), ("a", 3601, 2.0), ("a", 3601, 2.0),
              ("b", 10, 0.5), ("b", 5000, 0.5)] + [("c", 7, 1.0)] * 500
    df = spark.createDataFrame(events, "k string, t int, v double")
    got = sessionize(df, ["k"], "t", {"total": F.sum("v")}, 1800)
    rows = sorted((r.k, r.session_start, r.session_end, r.events, r.total) for r in got.collect())
    assert rows == brute_sessions(events, 1800)
