"""Single points of failure and redundant edges against plain versions on random graphs."""

import random

import pytest

from helpers import edges_frame, metadata_rows, write_table
from pipelens.operators.dominators import sources_lost
from pipelens.operators.reduction import redundant_edges
from pipelens.plans import graphs


def reached(edges, start, without=None):
    seen, todo = set(), [start]
    while todo:
        at = todo.pop()
        for a, b in edges:
            if a == at and b not in seen and without not in (a, b):
                seen.add(b)
                todo.append(b)
    return seen


def lost_plainly(edges, roots):
    ends = {b for _, b in edges} - {a for a, _ in edges}
    out = {}
    for root in roots:
        all_reached = reached(edges, root)
        sources = all_reached & ends
        for via in all_reached - {root}:
            if lost := len(sources - {via} - reached(edges, root, via)):
                out[root, via] = (lost, len(sources))
    return out


def random_graph(seed, n, m, acyclic=False):
    rng = random.Random(seed)
    pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    return [(f"t{a}", f"t{b}") for a, b in ((sorted(p) if acyclic else p) for p in pairs)]


@pytest.mark.parametrize("seed, n, m, small", [(1, 14, 16, True), (2, 14, 22, False), (3, 30, 34, True)])
def test_sources_lost_equal_taking_each_table_out(spark, seed, n, m, small):
    # a chain hangs on the graph, so that some paths are long
    pairs = random_graph(seed, n, m) + [(f"t{k}", f"c{k}") for k in range(3)] + [("c1", "d"), ("d", "e"), ("e", "f"), ("f", "d"), ("f", "g")]
    roots = [f"t{k}" for k in range(n)] + ["t0", None, "unknown", "g"]
    frame = spark.createDataFrame([(r,) for r in roots], "root string")
    found = sources_lost(edges_frame(spark, pairs), frame, broadcast_rows=2_000_000 if small else 0).collect()
    plain = [(a, b) for a, b in pairs if a != b]
    assert {(r.root, r.via): (r.lost, r.sources) for r in found} == lost_plainly(plain, {r for r in roots if r})
    assert len(found) == len({(r.root, r.via) for r in found})


def redundant_plainly(edges):
    reach = {v: reached(edges, v) for e in edges for v in e}
    together = lambda a, b: a == b or (b in reach[a] and a in reach[b])
    between = lambda a, b: any(x in reach[a] and b in reach[x] and not together(x, a) and not together(x, b) for x in reach)
    return {(a, b) for a, b in edges if not together(a, b) and between(a, b)}


@pytest.mark.parametrize("seed, n, m, acyclic, small", [(1, 12, 40, True, True), (2, 16, 26, False, True), (3, 12, 30, True, False)])
def test_redundant_edges_equal_the_definition(spark, seed, n, m, acyclic, small):
    pairs = random_graph(seed, n, m, acyclic)
    found = [tuple(r) for r in redundant_edges(edges_frame(spark, pairs), broadcast_rows=2_000_000 if small else 0).collect()]
    plain = {(a, b) for a, b in pairs if a != b}
    assert set(found) == redundant_plainly(plain) and len(found) == len(set(found))
    left = plain - set(found)
    assert all(reached(left, v) == reached(plain, v) for e in plain for v in e)
    if acyclic:
        assert found and all(b not in reached(left - {(a, b)}, a) for a, b in left)


def test_queries_read_the_metadata(spark, tmp_path):
    specs = [(["a"], ["b", "c", "d"]), (["b"], ["d"]), (["c"], ["d"]), (["d"], ["e", "d"]), (["x"], None)]
    write_table(spark, tmp_path, "pipeline_metadata", metadata_rows(specs))
    write_table(spark, tmp_path, "start_tables", [(0, "a"), (1, "x"), (2, "A"), (3, "e")])
    assert [tuple(r) for r in graphs.single_points_of_failure(spark, str(tmp_path)).collect()] == [("a", "d", 1, 1)]
    assert [tuple(r) for r in graphs.redundant_edges(spark, str(tmp_path)).collect()] == [("a", "d")]


def test_graphs_without_edges(spark):
    none = edges_frame(spark, [("a", "a"), ("b", None)])
    assert redundant_edges(none).collect() == []
    assert sources_lost(none, spark.createDataFrame([("a",)], "root string")).collect() == []
