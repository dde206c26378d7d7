"""Edge periods and rebuild stages against plain versions on made-up metadata."""

import datetime as dt
import random

import pytest

from helpers import ref
from pipelens import schemas
from pipelens.plans import graphs, lineage
from pipelens.plans.metadata import current_versions

START = dt.datetime(2026, 7, 1)


def metadata(spark, rows):
    """Frame of ``(pipeline, hour, outputs, inputs)`` rows; a name that starts with '<' is a broken reference."""
    text = lambda names: names and [n if n.startswith("<") else ref(n) for n in names]
    rows = [(p, f"job{p}", text(i), text(o), None, START + dt.timedelta(hours=h)) for p, h, o, i in rows]
    return spark.createDataFrame(rows, schemas.TABLES["pipeline_metadata"])


@pytest.fixture(scope="module")
def versions(spark):
    rng = random.Random(3)
    tables = [f"fin_dm.t{k}" for k in range(6)] + ["fin_stg.x", "FIN_DM.T1", "<broken"]
    rows = []
    for pipeline in range(8):
        for hour in rng.sample(range(40), rng.randrange(1, 9)):
            outs = rng.choice([None, [], [rng.choice(tables[:3])], [tables[pipeline % 3], "fin_dm.side"]])
            rows.append((pipeline, hour, outs, rng.choice([None, [], rng.choices(tables, k=3)])))
    rows += [(99, hour, ["fin_dm.t0"], ["fin_dm.t1"]) for hour in range(0, 60, 2)]
    return metadata(spark, rows + rows[:10]).cache()


def test_edges_at_any_instant_equal_the_versions_current_then(spark, versions):
    periods = lineage.edge_periods(versions).cache()
    rows = periods.collect()
    assert all(r.valid_to is None or r.valid_from < r.valid_to for r in rows)
    later = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        assert r[:2] not in later or later[r[:2]] is not None and later[r[:2]] < r.valid_from
        later[r[:2]] = r.valid_to
    for hour in (-1, 0, 7, 13.5, 22, 31, 39, 100):
        at = START + dt.timedelta(hours=hour)
        current = current_versions(versions.where(versions.exported_at <= at))
        expected = {tuple(r) for r in lineage.edge_ops.extract_edges(current).collect()}
        held = {(r[0], r[1]) for r in rows if r.valid_from <= at and (r.valid_to is None or r.valid_to > at)}
        assert held == expected
        if hour == 13.5:
            found = lineage.edges_at(periods, at.isoformat()).collect()
            assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_versions_that_keep_an_edge_make_one_period(spark):
    rows = [(1, h, ["a.t"], ["a.u"] if h != 5 else []) for h in range(10)] + [(2, 3, ["a.t"], ["a.u"]), (2, 5, ["a.t"], None)]
    found = lineage.edge_periods(metadata(spark, rows)).collect()
    hour = lambda t: t and (t - START).total_seconds() / 3600
    assert sorted((hour(r.valid_from), hour(r.valid_to)) for r in found if r.valid_to) == [(0, 5)]
    assert [hour(r.valid_from) for r in found if not r.valid_to] == [6]
    assert lineage.edge_periods(metadata(spark, rows).where("false")).collect() == []


def stages_plainly(jobs):
    feeds = {a: {b for b in jobs if a != b and jobs[a][0] in jobs[b][1]} for a in jobs}
    reach = {a: set(feeds[a]) for a in jobs}
    for k in jobs:
        for a in jobs:
            if k in reach[a]:
                reach[a] |= reach[k]
    cycle = {a: {a} | {b for b in reach[a] if a in reach[b]} for a in jobs}

    def stage(a):
        outside = {b for c in cycle[a] for b in jobs if c in feeds[b]} - cycle[a]
        return 1 + max((stage(b) for b in outside), default=0)

    return {a: (stage(a), len(cycle[a]) > 1) for a in jobs}


@pytest.mark.parametrize("seed, n, tables", [(1, 12, 12), (2, 14, 8), (3, 20, 30)])
def test_stages_equal_brute_force(spark, seed, n, tables):
    rng = random.Random(seed)
    jobs = {k: (f"t{rng.randrange(tables)}", [f"t{rng.randrange(tables + 3)}" for _ in range(rng.randrange(3))]) for k in range(n)}
    frame = spark.createDataFrame([(k, t, [*i, None]) for k, (t, i) in jobs.items()], "pipeline_id long, table_name string, inputs array<string>")
    found = graphs.stages(frame).collect()
    assert {r.pipeline_id: (r.stage, r.cyclic) for r in found} == stages_plainly(jobs) and len(found) == n


def test_rebuild_order_reads_current_versions(spark, tmp_path):
    rows = [
        (1, 0, ["a"], ["c"]), (1, 1, ["a"], ["src", "a"]), (2, 0, ["b"], ["a", "<broken"]), (3, 0, ["c", "src"], ["b", "B"]),
        (4, 0, None, ["c"]), (5, 0, ["d"], None), (6, 0, ["a"], []),
    ]
    metadata(spark, rows).write.parquet(str(tmp_path / "pipeline_metadata.parquet"))
    found = graphs.rebuild_order(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == [
        (1, "job1", "a", 2, False), (2, "job2", "b", 3, False), (3, "job3", "c", 4, False), (5, "job5", "d", 1, False), (6, "job6", "a", 1, False),
    ]
