"""Graph algorithms and set similarity against brute force on small inputs."""

import itertools
from collections import defaultdict

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import edges_frame
from pipelens.operators.graph import connected_components, pagerank, strongly_connected_components
from pipelens.operators.similarity import jaccard_pairs
from pipelens.operators.sketches import reach_count_sketches
from pyspark.sql import functions as F

NODES = st.sampled_from([f"t{i}" for i in range(9)])
GRAPHS = st.lists(st.tuples(NODES, NODES), min_size=1, max_size=16)


def reach_sets(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    nodes = {x for e in edges for x in e}
    out = {}
    for v in nodes:
        seen, todo = set(), [v]
        while todo:
            for w in adj[todo.pop()]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        out[v] = seen
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=GRAPHS)
def test_components_and_cycles(spark, edges):
    nodes = {x for e in edges for x in e if e[0] != e[1]}
    und = reach_sets([(a, b) for a, b in edges if a != b] + [(b, a) for a, b in edges if a != b])
    want_cc = {v: min(und[v] | {v}) for v in nodes}
    got_cc = {r.vertex: r.component_id for r in connected_components(edges_frame(spark, edges)).collect()}
    assert got_cc == want_cc
    r = reach_sets([(a, b) for a, b in edges if a != b])
    scc = {v: min({v} | {w for w in r[v] if v in r.get(w, set())}) for v in r}
    want_scc = {v: c for v, c in scc.items() if sum(1 for x in scc.values() if x == c) >= 2}
    got_scc = {r.vertex: r.component_id for r in strongly_connected_components(edges_frame(spark, edges)).collect()}
    assert got_scc == want_scc


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "b"), ("d", "b"), ("d", "e"), ("e", "a"), ("f", "f2")]
    nodes = sorted({x for e in edges for x in e})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in edges:
        out[ix[a]] += 1
    p = np.full(n, 1 / n)
    for _ in range(3000):
        s = np.zeros(n)
        for a, b in edges:
            s[ix[b]] += p[ix[a]] / out[ix[a]]
        p = 0.15 / n + 0.85 * (s + p[out == 0].sum() / n)
    got = {r.vertex: r.score for r in pagerank(edges_frame(spark, edges)).collect()}
    assert max(abs(got[v] - p[ix[v]]) for v in nodes) < 1e-12


def test_jaccard_pairs_exact(spark):
    # made-up input sets; "hub" is in every set, like a calendar table
    sets = {1: "abcde", 2: "abcdf", 3: "abcde", 4: "xyz", 5: "abcdefgh", 6: "pqrs", 7: "pqrt"}
    rows = [(k, x) for k, s in sets.items() for x in s + "H"]
    df = spark.createDataFrame(rows, "pipeline_id long, input_name string")
    want = set()
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = set(sets[a] + "H"), set(sets[b] + "H")
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            want.add((a, b, round(j, 12)))
    got = {(r.pipeline_id_a, r.pipeline_id_b, round(r.jaccard, 12)) for r in jaccard_pairs(df, "pipeline_id", "input_name").collect()}
    assert got == want and want


def test_reach_sketches_are_exact_for_small_sets(spark):
    edges = [("r", "a"), ("a", "b"), ("b", "c"), ("c", "a"), ("r", "d")]
    sk = reach_count_sketches(edges_frame(spark, edges), 10)
    got = {r.vertex: r.n for r in sk.select("vertex", F.hll_sketch_estimate("sketch").alias("n")).collect()}
    assert got == {"r": 4, "a": 3, "b": 3, "c": 3}


def test_salted_join_produces_each_pair_once(spark):
    from pipelens.operators.skew import salted_join

    rows = [(f"r{i}", "hub") for i in range(40)] + [("r1", "x"), ("r2", "x")]
    a = spark.createDataFrame(rows, "a string, u string")
    b = spark.createDataFrame(rows, "b string, u string")
    got = salted_join(a, b, "u", hot_rows=10, salts=7).groupBy("a", "b").count()
    counts = {(r.a, r.b): r["count"] for r in got.collect()}
    assert len(counts) == 40 * 40
    assert counts[("r1", "r2")] == 2 and counts[("r3", "r4")] == 1


def test_balanced_join_produces_each_pair_once(spark):
    from pipelens.operators.skew import balanced_join

    rows = [(f"r{i}", "hub") for i in range(40)] + [("r1", "x"), ("r2", "x"), ("r3", None)]
    a = spark.createDataFrame(rows, "a string, u string")
    b = spark.createDataFrame(rows, "b string, u string")
    for pairs in (9, 10_000):
        counts = {(r.a, r.b): r["count"] for r in balanced_join(a, b, "u", pairs=pairs).groupBy("a", "b").count().collect()}
        assert len(counts) == 40 * 40
        assert counts[("r1", "r2")] == 2 and counts[("r3", "r4")] == 1


def test_broadcast_limit_counts_bytes(spark):
    from pipelens.operators.skew import fits_broadcast

    df = spark.createDataFrame([("x" * 100,), (None,)], "a string")
    assert fits_broadcast(df, 2, 100) and not fits_broadcast(df, 1, 100) and not fits_broadcast(df, 2, 99)


def test_vertex_between_two_cycles_is_on_none(spark):
    edges = [("b", "c"), ("c", "b"), ("c", "a"), ("a", "d"), ("d", "e"), ("e", "d")]
    got = {r.vertex: r.component_id for r in strongly_connected_components(edges_frame(spark, edges)).collect()}
    assert got == {"b": "b", "c": "b", "d": "d", "e": "d"}
