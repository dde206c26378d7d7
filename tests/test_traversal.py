"""Lineage walks: golden cases and properties against a brute-force walk enumerator."""

import random
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import edges_frame
from pipelens.operators.traversal import REACH_SCHEMA, expand_walks, extend_reach, reach, report_rows, walk_levels
from pipelens.sources.seeds import seeds_frame


def brute_walks(edges, seeds, max_level):
    adj = defaultdict(list)
    for a, b in edges:
        adj[a].append(b)
    out = Counter()
    for s in seeds:
        ends = [s]
        for level in range(1, max(1, max_level) + 1):
            nxt = []
            for node in ends:
                if node is None:
                    continue
                for b in adj.get(node, []):
                    out[(s, node, b, level)] += 1
                    nxt.append(b)
            ends = nxt
    return out


def spark_walks(spark, edges, seeds, max_level):
    w = walk_levels(edges_frame(spark, edges), seeds_frame(spark, seeds), max_level)
    rows = report_rows(w, seeds_frame(spark, seeds))
    return Counter(tuple(r) for r in rows.select("root_table", "intermediate_table", "upstream_table", "level").collect())


GOLDEN = [
    ("diamond", [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e")], ["a"], 10,
     {("a", "a", "b", 1): 1, ("a", "a", "c", 1): 1, ("a", "b", "d", 2): 1, ("a", "c", "d", 2): 1, ("a", "d", "e", 3): 2}),
    ("cycle depth 4", [("x", "y"), ("y", "x")], ["x"], 4,
     {("x", "x", "y", 1): 1, ("x", "y", "x", 2): 1, ("x", "x", "y", 3): 1, ("x", "y", "x", 4): 1}),
    ("duplicate edge", [("a", "b"), ("a", "b"), ("b", "c")], ["a"], 10, {("a", "a", "b", 1): 2, ("a", "b", "c", 2): 2}),
    ("overlapping roots", [("a", "b"), ("b", "c")], ["a", "b"], 10,
     {("a", "a", "b", 1): 1, ("a", "b", "c", 2): 1, ("b", "b", "c", 1): 1}),
    ("duplicate seed", [("a", "b")], ["a", "a"], 10, {("a", "a", "b", 1): 2}),
    ("depth 0", [("a", "b"), ("b", "c")], ["a"], 0, {("a", "a", "b", 1): 1}),
    ("depth 1", [("a", "b"), ("b", "c")], ["a"], 1, {("a", "a", "b", 1): 1}),
    ("case differs", [("a", "B"), ("b", "c")], ["a"], 10, {("a", "a", "B", 1): 1}),
    ("null upstream", [("a", None), ("None", "c")], ["a"], 10, {("a", "a", None, 1): 1}),
    ("quote in a name", [("o'k", "b")], ["o'k"], 10, {("o'k", "o'k", "b", 1): 1}),
    ("leaf or unknown seed", [("a", "b")], ["b", "z"], 10, {}),
]


def test_golden_cases(spark):
    for name, edges, seeds, depth, want in GOLDEN:
        assert spark_walks(spark, edges, seeds, depth) == Counter(want), name


def test_empty_result_keeps_schema(spark):
    w = walk_levels(edges_frame(spark, [("a", "b")]), seeds_frame(spark, ["z"]), 10)
    assert w.columns == ["root_table", "intermediate_table", "upstream_table", "level", "walks"]
    assert w.count() == 0


NODES = st.sampled_from(list("abcdef"))
GRAPHS = st.lists(st.tuples(NODES, NODES), max_size=12)
SEEDS = st.lists(NODES, min_size=1, max_size=4)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=GRAPHS, seeds=SEEDS, depth=st.integers(0, 5))
def test_walks_match_enumeration(spark, edges, seeds, depth):
    assert spark_walks(spark, edges, seeds, depth) == brute_walks(edges, seeds, depth)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=GRAPHS, seeds=SEEDS)
def test_depth_n_is_sub_bag_of_n_plus_one(spark, edges, seeds):
    shallow = spark_walks(spark, edges, seeds, 3)
    deep = spark_walks(spark, edges, seeds, 4)
    assert not (shallow - deep)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=GRAPHS, seeds=SEEDS)
def test_multi_root_is_sum_of_single_roots(spark, edges, seeds):
    total = Counter()
    for s in seeds:
        total += spark_walks(spark, edges, [s], 4)
    assert spark_walks(spark, edges, seeds, 4) == total


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=GRAPHS, seeds=SEEDS, depth=st.integers(1, 5))
def test_reach_is_min_level_of_walks(spark, edges, seeds, depth):
    walks = brute_walks(edges, seeds, depth)
    want = {}
    for (root, _, up, level) in walks:
        if up is not None:
            want[(root, up)] = min(level, want.get((root, up), level))
    src = spark.createDataFrame([(s,) for s in seeds], "source string")
    got = {(r.source, r.node): r.min_level for r in reach(edges_frame(spark, edges), src, depth).collect()}
    assert got == want


def test_expand_splits_heavy_rows(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5000), ("c", 1)], "k string, walks long")
    out = expand_walks(df, fanout=16).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    assert {r.k: r.n for r in out.collect()} == {"a": 3, "b": 5000, "c": 1}


def test_shuffle_join_path_matches(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("e", "a")]
    w_small = walk_levels(edges_frame(spark, edges), seeds_frame(spark, ["a", "c"]), 6)
    w_large = walk_levels(edges_frame(spark, edges), seeds_frame(spark, ["a", "c"]), 6, broadcast_rows=0)
    assert sorted(map(tuple, w_small.collect())) == sorted(map(tuple, w_large.collect()))
    src = spark.createDataFrame([("a",), ("d",)], "source string")
    r1 = reach(edges_frame(spark, edges), src, 6)
    r2 = reach(edges_frame(spark, edges), src, 6, broadcast_rows=0)
    assert sorted(map(tuple, r1.collect())) == sorted(map(tuple, r2.collect()))


def brute_reach(edges, sources, max_level):
    found = {}
    for s in sources:
        ends = {s}
        for level in range(1, max_level + 1):
            ends = {b for a, b in edges if a in ends}
            for node in ends:
                found.setdefault((s, node), level)
    return found


def test_new_edges_extend_what_is_reached(spark):
    sources = spark.createDataFrame([("a",), ("c",), ("c",), (None,)], "source string")
    for seed, limit in ((1, 1000), (2, 0)):
        draw = random.Random(seed)
        edges = list({(draw.choice("abcdefghij"), draw.choice("abcdefghij")) for _ in range(18)})
        old, new = edges[:9], edges[7:]
        before = brute_reach(old, "ac", 4)
        known = spark.createDataFrame([(*pair, level) for pair, level in before.items()], REACH_SCHEMA)
        added = extend_reach(known, sources, edges_frame(spark, old), edges_frame(spark, new), 4, broadcast_rows=limit).collect()
        after = dict(before)
        for r in added:
            # nothing comes that is known already
            assert r.min_level < before.get((r.source, r.node), 99)
            after[r.source, r.node] = min(r.min_level, after.get((r.source, r.node), 99))
        assert after == brute_reach(edges, "ac", 4)
