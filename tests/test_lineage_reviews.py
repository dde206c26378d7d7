"""Reports over other edges or one table, and the reviews of start tables, on small hand-written tables."""

from collections import Counter

from helpers import bag, ref, ts, write_table
from pipelens.__main__ import main
from pipelens.plans import audits, lineage


def version(i, out, inputs, when="2026-07-01"):
    return (i, f"job{i}", [ref(x) for x in inputs], [ref(out)], None, ts(when))


def test_report_from_csv_edges_keeps_repeated_and_open_edges(spark, tmp_tables, tmp_path):
    # tgt, src and six more columns that the report does not read
    pairs = [("d.a", "d.b"), ("d.a", "d.b"), ("d.b", "d.c"), ("d.b", None), ("D.A", "d.z")]
    names = ["tgt", "src"]
    from pipelens import schemas

    fields = [f.name for f in schemas.TABLES["immediate_lineage"].fields]
    rows = [tuple(dict(zip(names, p)).get(f) for f in fields) for p in pairs]
    write_table(spark, tmp_tables, "immediate_lineage", rows)
    write_table(spark, tmp_tables, "start_tables", [(1, "d.a"), (2, "d.none")])
    want = Counter({("d.a", "d.a", "d.b", 1): 2, ("d.a", "d.b", "d.c", 2): 2, ("d.a", "d.b", None, 2): 2})
    assert bag(lineage.lineage_report_from_csv_edges(spark, str(tmp_tables))) == want
    source = str(tmp_path / "edges")
    spark.createDataFrame(pairs, "tgt string, src string").write.option("header", "true").csv(source)
    out = str(tmp_path / "report")
    main(["write_report", str(tmp_tables), out, "--edges-csv", source, "--table", "d.b", "--levels", "3"])
    back = spark.read.option("header", "true").csv(out)
    assert bag(back) == Counter({("d.b", "d.b", "d.c", "1"): 1, ("d.b", "d.b", None, "1"): 1})


def test_one_table(spark, tmp_tables):
    write_table(spark, tmp_tables, "pipeline_metadata", [version(1, "d.a", ["d.b", "d.c"]), version(2, "d.b", ["d.a"])])
    write_table(spark, tmp_tables, "start_tables", [(1, "d.c"), (2, "d.b"), (3, "d.a"), (4, "d.b")])
    d = str(tmp_tables)
    want = {("d.b", "d.b", "d.a", 1): 1, ("d.b", "d.a", "d.b", 2): 1, ("d.b", "d.a", "d.c", 2): 1}
    assert bag(lineage.upstream_lineage_single_root(spark, d, max_level=2)) == want
    assert bag(lineage.upstream_lineage_single_root(spark, d, "d.a", 0)) == {("d.a", "d.a", "d.b", 1): 1, ("d.a", "d.a", "d.c", 1): 1}


def test_changes_since_a_date(spark, tmp_tables):
    write_table(spark, tmp_tables, "pipeline_metadata", [
        version(1, "d.a", ["d.b", "d.old"]), version(1, "d.a", ["d.b", "d.new"], "2026-08-02"),
        version(2, "d.b", ["d.c"]), version(3, "d.new", ["d.far"], "2026-08-01"),
    ])
    write_table(spark, tmp_tables, "start_tables", [(1, "d.a"), (2, "d.b"), (3, "d.a")])
    got = bag(lineage.start_table_lineage_changes(spark, str(tmp_tables)))
    assert got == {("d.a", "d.old", "lost", 1): 1, ("d.a", "d.new", "gained", 1): 1, ("d.a", "d.far", "gained", 2): 1}


def test_bridges_pass_excluded_tables_only(spark, tmp_tables):
    write_table(spark, tmp_tables, "pipeline_metadata", [
        version(1, "d.a", ["fin_stg.x", "d.b"]), version(2, "fin_stg.x", ["Fin_Stg.y", "d.a"]),
        version(3, "Fin_Stg.y", ["fin_stg.x", "d.c", "d.b"]), version(4, "d.c", ["d.e"]),
    ])
    got = bag(lineage.bridge_excluded_tables(spark, str(tmp_tables)))
    assert got == {("d.a", "d.b", 0): 1, ("d.a", "d.c", 2): 1, ("d.c", "d.e", 0): 1}


def test_risks_name_the_first_problem(spark, tmp_tables):
    write_table(spark, tmp_tables, "pipeline_metadata", [
        version(1, "d.a", ["d.b"]), version(2, "d.b", ["d.a", "d.c"]), version(3, "d.c", ["d.x"]),
    ])
    write_table(spark, tmp_tables, "start_tables", [(1, "d.a"), (2, "d.a")])
    bodies = ['{"archived":true,"health":"UNHEALTHY"}', '{"scheduleSuspended":true}', '{"health":"HEALTHY"}']
    write_table(spark, tmp_tables, "detail_responses", [(i, f"job{i}", ts("2026-07-01"), 200, b) for i, b in enumerate(bodies, 1)])
    got = bag(audits.start_table_risks(spark, str(tmp_tables)))
    assert got == {("d.a", "d.a", "job1", 0, "archived"): 1, ("d.a", "d.b", "job2", 1, "suspended"): 1}
