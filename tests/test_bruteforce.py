"""Jobs without reference SQL, on small hand-built tables with odd rows, against brute force."""

import json
import random
from collections import Counter, defaultdict

import pytest
from helpers import metadata_rows, ts, write_table
from pipelens.plans import approx, graphs
from pipelens.plans.graphs import closest_sets

EDGE_SPECS = [
    (["m.r1"], ["d.a", "d.b", "d.hub"]),
    (["m.r2"], ["d.a", "d.hub", "d.c"]),
    (["m.r3"], ["d.hub"]),
    (["d.a"], ["s.x", "d.hub"]),
    (["d.b"], ["s.y", "<", "<{\"qualifiedName\":"]),   # made-up broken references
    (["d.c"], ["d.a", "fin_stg.t"]),
    (None, ["d.z"]),
    (["m.r4"], ["m.r4"]),
]
STARTS = [(1, "m.r1"), (2, "m.r2"), (3, "m.r3"), (4, "m.r1"), (5, "unknown.t"), (6, "m.r4")]


def closure(edges, root, depth=10):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    seen, frontier = set(), {root}
    for _ in range(depth):
        frontier = {b for a in frontier for b in adj[a]} - seen
        seen |= frontier
    return seen


def built_edges():
    return {("m.r1", "d.a"), ("m.r1", "d.b"), ("m.r1", "d.hub"), ("m.r2", "d.a"), ("m.r2", "d.hub"), ("m.r2", "d.c"),
            ("m.r3", "d.hub"), ("d.a", "s.x"), ("d.a", "d.hub"), ("d.b", "s.y"), ("d.c", "d.a")}


def setup(spark, folder):
    write_table(spark, folder, "pipeline_metadata", metadata_rows(EDGE_SPECS))
    write_table(spark, folder, "start_tables", STARTS)


def test_closest_roots(spark, tmp_tables):
    setup(spark, tmp_tables)
    edges = built_edges()
    roots = sorted({r for _, r in STARTS})
    u = {r: closure(edges, r) for r in roots}
    want = set()
    for a in roots:
        ranked = sorted((-len(u[a] & u[b]), b) for b in roots if b != a and u[a] & u[b])[:5]
        want |= {(a, i + 1, b, -s) for i, (s, b) in enumerate(ranked)}
    got = {tuple(r) for r in graphs.closest_roots_by_shared_upstreams(spark, str(tmp_tables)).collect()}
    assert got == want and want


def test_reach_estimates_are_exact_on_small_sets(spark, tmp_tables):
    setup(spark, tmp_tables)
    edges = built_edges()
    got = {r.root_table: r.est_upstreams for r in approx.approx_distinct_upstreams_per_root(spark, str(tmp_tables)).collect()}
    want = {r: float(len(closure(edges, r))) for _, r in STARTS if closure(edges, r)}
    assert got == want


def lineage_row(tgt, src):
    return (tgt, src, "hive_table", "hive_table", None, "DIRECT", "2026-07-01 00:00:00", "2026-07-02 00:00:00")


def test_hub_tables_and_namespaces(spark, tmp_tables):
    rows = [lineage_row(f"m.t{i}", "ref.cal") for i in range(30)] + [lineage_row(f"m.t{i}", f"s.x{i}") for i in range(170)]
    rows += [lineage_row("m.t0", None)] * 5 + [lineage_row("m.t1 ", "ref.cal")] * 3 + [lineage_row("m.t2", "s.x2")] * 2
    write_table(spark, tmp_tables, "immediate_lineage", rows)
    write_table(spark, tmp_tables, "pipeline_metadata", metadata_rows([(["m.t0"], ["q.a"])]))
    named = [r[1] for r in rows if r[1] is not None]
    counts = Counter(named)
    got = {r.src: r.est_rows for r in approx.approx_hub_tables(spark, str(tmp_tables)).collect()}
    n = len(named)
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert not {k for k in got if counts[k] < 0.005 * n}
    assert all(abs(v - counts[k]) <= 0.001 * n for k, v in got.items())
    names = {r[0] for r in rows} | set(named) | {"m.t0", "q.a"}
    per_ns = Counter(x.split(".")[0].lower() for x in names)
    est = {r.namespace: r.est_tables for r in approx.approx_tables_per_namespace(spark, str(tmp_tables)).collect()}
    assert set(est) == set(per_ns) and all(abs(est[k] - v) <= 2 for k, v in per_ns.items())


def test_body_size_quantiles(spark, tmp_tables):
    bodies = [json.dumps({"pad": "x" * (i % 97), "u": "é" * (i % 5)}) for i in range(400)]
    rows = [(i, f"p{i % 7}", ts("2026-07-01"), 200, b) for i, b in enumerate(bodies)]
    rows += [rows[0], rows[1]] + [(900 + i, "p1", ts("2026-07-01"), 500, "x" * 5000) for i in range(50)]
    write_table(spark, tmp_tables, "detail_responses", rows)
    sizes = sorted(len(b.encode("utf-8")) for b in bodies)
    for r in approx.approx_body_size_quantiles(spark, str(tmp_tables)).collect():
        rank = sum(1 for s in sizes if s <= r.body_bytes) / len(sizes)
        assert r.body_bytes in sizes and abs(rank - r.q) <= 0.01


@pytest.mark.parametrize("hubs", [1, 3, 10])
def test_closest_sets_for_any_number_of_hubs(spark, hubs):
    rng = random.Random(hubs)
    sets = {f"s{i:02d}": {x for x in range(14) if rng.random() < 1 / (1 + x / 2)} for i in range(40)}
    rows = [(name, f"e{x}") for name, held in sets.items() for x in held]
    found = closest_sets(spark.createDataFrame(rows, "set string, element string"), 5, hubs)
    expected = []
    for a, held in sets.items():
        others = sorted((-len(held & other), b) for b, other in sets.items() if b != a and held & other)
        expected += [(a, rank, b, -n) for rank, (n, b) in enumerate(others[:5], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
