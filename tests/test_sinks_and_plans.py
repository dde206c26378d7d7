"""The CSV report sink, and the shape of the physical plans."""

import os

import pytest

from pipelens.catalog import jobs
from pipelens.plans import lineage


def test_report_csv_order_header_and_append(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "report")
    lineage.run_lineage_report(spark, d, out, single_file=True)
    parts = [p for p in os.listdir(out) if p.endswith(".csv")]
    assert len(parts) == 1
    lines = open(os.path.join(out, parts[0])).read().splitlines()
    assert lines[0] == "Datamart Table,Intermediate Target,Upstream Dependence,level"
    rows = sorted(
        (r.start_pos, r.level, r.intermediate_table, r.upstream_table, r.root_table)
        for r in lineage.lineage_rows(spark, d).collect()
    )
    assert lines[1:] == [f"{r[4]},{r[2]},{r[3]},{r[1]}" for r in rows]
    lineage.run_lineage_report(spark, d, out)
    back = spark.read.option("header", "true").csv(out)
    assert back.count() == 2 * (len(lines) - 1)


PLAN_JOBS = sorted(n for n in jobs() if not n.startswith("stream_") and n not in ("job_health_classifier", "job_config_clusters"))
PYTHON_ALLOWED = {"config_change_log", "export_configs", "snapshot_upsert", "export_changed_only", "lookup_collection_asset_ids",
                  "export_config_rejects", "config_field_diff"}


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_cartesian_product_and_python_only_where_needed(spark, data_root, name):
    df = jobs()[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_edge_scan_prunes_columns(spark, data_root):
    df = lineage.extract_lineage_edges(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "exported_at" not in plan and "pipeline_name" not in plan


def test_edges_csv_files_read_by_header(spark, tmp_path):
    from pipelens.sources.edges_csv import flag_edges, read_edges_csv_files

    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "part-0.csv").write_text(
        "relation,src,tgt,first_seen\nDIRECT,d.x,m.a,2026-07-01\nDIRECT,,m.b,2026-07-01\nDIRECT,007,m.c,x\n"
    )
    edges = read_edges_csv_files(spark, str(folder))
    assert edges.columns == ["table_name", "upstream_table_name"]
    rows = sorted((r.table_name, r.upstream_table_name, r.issue) for r in flag_edges(edges).collect())
    assert rows == [("m.a", "d.x", None), ("m.b", None, "null_name"), ("m.c", "007", "no_namespace")]
