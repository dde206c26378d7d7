"""Config export: exact document bytes, rejects, upsert and the named-file writer."""

import os

import pytest

from helpers import ts, write_table
from pipelens.functions.jsonfmt import format_document
from pipelens.plans import export as X
from pipelens.sinks.config_files import stored_files, write_documents

EXPECTED = '{\n    "z": 2.0,\n    "a": null,\n    "m": [],\n    "u": "\\u00e9"\n}'


def test_layout_bytes():
    assert format_document('{"z":2.0,"a":null,"m":[],"u":"é"}') == EXPECTED
    assert format_document('{"n": 1.50, "big": 123456789012345678901234, "e": {}, "s": "a/b"}') == (
        '{\n    "n": 1.5,\n    "big": 123456789012345678901234,\n    "e": {},\n    "s": "a/b"\n}'
    )
    assert format_document('"\U0001F600"') == '"\\ud83d\\ude00"'


def test_invalid_documents():
    for text in ['<html>', '{"a": 1, "a": 2}', '{"a": 1} {"b": 2}', 'NaN', '', None]:
        assert format_document(text) is None


PROJECTS = '[{"name":"p1","assetId":"A1","gitOrg":"data-fin"},{"name":"p2","assetId":"A2","gitOrg":"data-fin"},' \
           '{"name":"p3","assetId":"A3","gitOrg":"Data-Fin"}]'


def page(*names):
    items = ",".join('{"pipelineName":"%s"}' % n for n in names)
    return '{"content":[%s],"numberOfElements":%d,"totalElements":%d}' % (items, len(names), len(names))


def setup(spark, folder, details):
    write_table(spark, folder, "project_responses", [(1, 0, ts("2026-07-01"), 200, PROJECTS)])
    write_table(spark, folder, "page_responses", [
        (10, "A1", "PRD", 1500, ts("2026-07-01"), 200, page("shared", "twice", "twice", "bad", "html", "gone", "../x")),
        (11, "A2", "PRD", 1500, ts("2026-07-01"), 200, page("shared")),
        (12, "A3", "PRD", 1500, ts("2026-07-01"), 200, page("other-org")),
    ])
    write_table(spark, folder, "detail_responses", details)


def detail(i, name, when, status=200, body=None):
    return (i, name, ts(when), status, body if body is not None else '{"pipelineName":"%s","v":%d}' % (name, i))


DETAILS = [
    detail(1, "shared", "2026-07-02"),
    detail(2, "twice", "2026-07-02"),
    # made-up error bodies of the config API
    detail(3, "bad", "2026-07-02", 404, '{"error":"not found"}'),
    detail(4, "html", "2026-07-02", 200, "<html>gateway</html>"),
    detail(5, "../x", "2026-07-02"),
    detail(6, "other-org", "2026-07-02"),
]


def test_exports_and_rejects(spark, tmp_tables):
    setup(spark, tmp_tables, DETAILS)
    d = str(tmp_tables)
    docs = {(r.project_name, r.pipeline_name): r for r in X.export_configs(spark, d).collect()}
    assert set(docs) == {("p1", "shared"), ("p2", "shared"), ("p1", "twice")}
    assert docs[("p1", "twice")].object_key == "p1/twice.json"
    assert docs[("p1", "twice")].document == '{\n    "pipelineName": "twice",\n    "v": 2\n}'
    rejects = {(r.pipeline_name, r.reason, r.status_code) for r in X.export_config_rejects(spark, d).collect()}
    assert rejects == {("bad", "bad_status", 404), ("html", "invalid_json", 200), ("gone", "missing_detail", None),
                       ("../x", "unsafe_name", 200)}


def test_upsert_replaces_fetched_and_keeps_the_rest(spark, tmp_tables):
    details = DETAILS + [detail(7, "shared", "2026-08-01"), detail(8, "twice", "2026-08-02", 500, '{"error":"x"}')]
    setup(spark, tmp_tables, details)
    d = str(tmp_tables)
    store = {(r.project_name, r.pipeline_name): r.document for r in X.snapshot_upsert(spark, d).collect()}
    assert '"v": 7' in store[("p1", "shared")] and '"v": 7' in store[("p2", "shared")]
    assert '"v": 2' in store[("p1", "twice")]
    changed = {(r.project_name, r.pipeline_name, r.status) for r in X.export_changed_only(spark, d).collect()}
    assert changed == {("p1", "shared", "changed"), ("p2", "shared", "changed")}


def test_written_files_round_trip(spark, tmp_tables, tmp_path):
    setup(spark, tmp_tables, DETAILS)
    root = tmp_path / "store"
    (root / "p1").mkdir(parents=True)
    (root / "p1" / "keep.json").write_text("old")
    X.run_export(spark, str(tmp_tables), str(root))
    rejects = X.run_export(spark, str(tmp_tables), str(root))
    files = sorted(str(p.relative_to(root)) for p in root.rglob("*.json"))
    assert files == ["p1/keep.json", "p1/shared.json", "p1/twice.json", "p2/shared.json"]
    assert (root / "p1" / "twice.json").read_bytes() == b'{\n    "pipelineName": "twice",\n    "v": 2\n}'
    assert not os.path.exists(tmp_path / "x.json")
    back = {r.path: r.content for r in stored_files(spark, str(root)).collect()}
    assert set(back) == set(files)
    assert back["p2/shared.json"].startswith('{\n    "pipelineName": "shared"')
    assert rejects.count() == 4 and len(list((root / "_rejects").iterdir())) == 2


def test_writer_refuses_keys_outside_root(spark, tmp_path):
    bad = spark.createDataFrame([("../escape.json", "{}")], "object_key string, document string")
    try:
        write_documents(bad, str(tmp_path / "root"))
        raised = False
    except Exception:
        raised = True
    assert raised and not (tmp_path / "escape.json").exists()


def test_writer_accepts_file_uri(spark, tmp_path):
    docs = spark.createDataFrame([("p/a.json", "{}")], "object_key string, document string")
    write_documents(docs, f"file://{tmp_path}/root")
    assert (tmp_path / "root" / "p" / "a.json").read_text() == "{}"


LATER = [detail(7, "shared", "2026-08-01"), detail(8, "twice", "2026-08-02", 500, '{"error":"x"}')]


def tree(root):
    """Bytes and change time of every file but those of the tables of rejects."""
    files = [p for p in root.rglob("*") if p.is_file() and "_rejects" not in p.parts]
    return {str(p.relative_to(root)): (p.read_bytes(), p.stat().st_mtime_ns) for p in files}


def test_a_later_run_touches_only_changed_files_of_its_keys(spark, tmp_tables, tmp_path):
    setup(spark, tmp_tables, DETAILS + LATER)
    root = tmp_path / "store"
    X.run_export(spark, str(tmp_tables), str(root), until=X.RUN_CUTOFF)
    (root / "p9").mkdir()
    (root / "p9" / "other.json").write_text("not of this export")
    before = tree(root)
    rejected = X.run_export(spark, str(tmp_tables), str(root), since=X.RUN_CUTOFF)
    assert {r.pipeline_name: r.reason for r in rejected.collect()}["twice"] == "bad_status"
    after = tree(root)
    assert {k for k in after if after[k] != before.get(k)} == {"p1/shared.json", "p2/shared.json"}
    X.run_export(spark, str(tmp_tables), str(root), since=X.RUN_CUTOFF)
    assert tree(root) == after
    rows = {r.object_key: r.document.encode() for r in X.snapshot_upsert(spark, str(tmp_tables)).collect()}
    assert {k: v for k, (v, _) in after.items() if k != "p9/other.json"} == rows


@pytest.mark.parametrize("run", [None, "night"])
def test_a_stopped_run_started_again_equals_a_whole_one(spark, tmp_tables, tmp_path, run):
    names = [f"job{k}" for k in range(40)]
    setup(spark, tmp_tables, DETAILS + [detail(100 + k, n, "2026-07-02") for k, n in enumerate(names)])
    write_table(spark, tmp_tables, "page_responses", [(10, "A1", "PRD", 1500, ts("2026-07-01"), 200, page("bad", "gone", *names))])
    whole, stopped = tmp_path / "whole", tmp_path / "stopped"
    expected = X.run_export(spark, str(tmp_tables), str(whole))
    # a folder in the place of one file makes the run fail on the way
    obstacle = stopped / "p1" / "job17.json"
    obstacle.mkdir(parents=True)
    with pytest.raises(Exception):
        X.run_export(spark, str(tmp_tables), str(stopped), run=run)
    obstacle.rmdir()
    if run:
        # what a killed process leaves behind
        left = stopped / "_rejects" / run / "_unfinished"
        left.mkdir(parents=True)
        (left / "half").write_text('{"pipe')
    found = X.run_export(spark, str(tmp_tables), str(stopped), run=run)
    assert sorted(found.collect()) == sorted(expected.collect()) and found.count() == 2
    contents = lambda root: {k: v for k, (v, _) in tree(root).items()}
    assert contents(stopped) == contents(whole) and len(contents(whole)) == 40
    assert not list(stopped.rglob("_unfinished"))
    assert sorted(spark.read.parquet(str(stopped / "_rejects" / "*")).collect()) == sorted(expected.collect())
    if run:
        again = X.run_export(spark, str(tmp_tables), str(stopped), run=run)
        assert again.count() == 2 and contents(stopped) == contents(whole)


def test_runs_have_plain_names(spark, tmp_tables, tmp_path):
    setup(spark, tmp_tables, DETAILS)
    for run in ("../x", "a/b", ".hidden", "_hidden"):
        with pytest.raises(ValueError):
            X.run_export(spark, str(tmp_tables), str(tmp_path), run=run)


def test_files_and_rejects_of_two_runs(spark, tmp_tables):
    setup(spark, tmp_tables, DETAILS + LATER)
    found = X.export_files(spark, str(tmp_tables)).collect()
    files = {r.path: (r.project_name, r.pipeline_name, r.content, r.reason) for r in found if r.kind == "file"}
    store = X.snapshot_upsert(spark, str(tmp_tables)).collect()
    assert files == {r.object_key: (r.project_name, r.pipeline_name, r.document, None) for r in store}
    rejected = {(r.project_name, r.pipeline_name, r.path, r.content, r.reason) for r in found if r.kind == "reject"}
    assert rejected == {("p1", n, None, None, why) for n, why in [
        ("twice", "bad_status"), ("bad", "missing_detail"), ("html", "missing_detail"), ("gone", "missing_detail"), ("../x", "unsafe_name"),
    ]}
    assert len(found) == len(files) + len(rejected)


def test_changed_only_writes_only_new_or_changed(spark, tmp_tables, tmp_path):
    details = DETAILS + [detail(7, "shared", "2026-08-01"), detail(8, "twice", "2026-08-02", 500, '{"error":"x"}')]
    setup(spark, tmp_tables, details)
    root = tmp_path / "incremental"
    X.write_changed_only(spark, str(tmp_tables), str(root))
    files = {str(p.relative_to(root)): p.read_text() for p in root.rglob("*.json")}
    rows = {r.object_key: r.document for r in X.export_changed_only(spark, str(tmp_tables)).collect()}
    assert files == rows and set(files) == {"p1/shared.json", "p2/shared.json"}
