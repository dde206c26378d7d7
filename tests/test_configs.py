"""Config views: cron arithmetic, typed reads, change log and field diff."""

import json

from pyspark.sql import functions as F

from helpers import ts, write_table
from pipelens.functions import jsonpath as J
from pipelens.functions.cron import runs_per_day
from pipelens.plans import configs as C
from pipelens.plans.audits import run_label


def test_runs_per_day(spark):
    cases = [
        ("*", "*", 1440), ("0", "*", 24), ("*/15", "*", 96), ("5,35", "0-23/2", 24), ("0", "1-5", 5),
        ("0,0", "3", 1), ("60", "*", None), ("5/2", "*", None), ("*/0", "*", None), ("x", "*", None),
        ("3-1", "*", None), ("", "*", None), ("1,,2", "*", None), ("99999999999", "*", None),
    ]
    rows = [(m, h, "*", "*", "*") for m, h, _ in cases] + [("0", "0", "L", "*", "*"), ("0", "0", "*", "*", "MON")]
    df = spark.createDataFrame(rows, "mi string, h string, dom string, mo string, dow string")
    got = [r[0] for r in df.select(runs_per_day("mi", "h", "dom", "mo", "dow")).collect()]
    assert got == [c[2] for c in cases] + [None, None]


def test_typed_getters_reject_other_json_types(spark):
    df = spark.createDataFrame([('{"s": "x", "b": "true", "n": 2.0, "i": 3, "arr": [1, 2], "nul": null}',)], "body string")
    v = J.parse("body")
    r = df.select(
        J.get_string(v, "$.s"), J.get_boolean(v, "$.b"), J.get_double(v, "$.n"), J.get_long(v, "$.i"),
        J.get_string(v, "$.i"), F.array_size(J.get_array(v, "$.arr")), J.get_string(v, "$.nul"), J.get_long(v, "$.missing"),
    ).first()
    assert tuple(r) == ("x", None, 2.0, 3, None, 2, None, None)


def test_run_label(spark):
    df = spark.createDataFrame([(ts("2024-01-01T20:00:07.5"),)], "t timestamp")
    assert df.select(run_label("t")).first()[0] == "2024_01_02_01_30_07"


def detail(i, name, when, body, status=200):
    return (i, name, ts(when), status, body)


def test_change_log_and_field_diff(spark, tmp_tables):
    rows = [
        detail(1, "j", "2026-07-01T00:00:00", '{"a": 1, "b": {"c": [1, 2]}, "n": 2}'),
        detail(2, "j", "2026-07-01T05:00:00", '{"b": {"c": [1, 2]}, "a": 1, "n": 2.0}'),
        detail(3, "j", "2026-07-02T00:00:00", '{"a": 1, "b": {"c": [1]}, "n": 2, "z": null}'),
        # a made-up failed fetch and a duplicate landing of request 3
        detail(4, "j", "2026-07-03T00:00:00", '{"error": "x"}', 500),
        detail(3, "j", "2026-07-02T00:00:00", '{"a": 1, "b": {"c": [1]}, "n": 2, "z": null}'),
        detail(5, "k", "2026-07-01T00:00:00", '{"a": []}'),
    ]
    write_table(spark, tmp_tables, "detail_responses", rows)
    log = {(r.request_id, r.change) for r in C.config_change_log(spark, str(tmp_tables)).collect()}
    assert log == {(1, "added"), (3, "changed"), (5, "added")}
    diff = {(r.pipeline_name, r.path, r.old_value, r.new_value) for r in C.config_field_diff(spark, str(tmp_tables)).collect()}
    assert diff == {("j", "b.c[1]", "2", None), ("j", "z", None, "null")}


def test_change_log_across_many_hours(spark, tmp_tables):
    bodies = ['{"v": 1}', '{"v": 1}', '{"v": 2}', '{"v": 2}', '{"v": 1}']
    rows = [detail(i, "hot", f"2026-07-0{1 + i}T0{i}:00:00", b) for i, b in enumerate(bodies)]
    write_table(spark, tmp_tables, "detail_responses", rows)
    log = sorted((r.request_id, r.change) for r in C.config_change_log(spark, str(tmp_tables)).collect())
    assert log == [(0, "added"), (2, "changed"), (4, "changed")]


def test_usable_configs_need_an_object(spark, tmp_tables):
    rows = [detail(1, "a", "2026-07-01", "[1, 2]"), detail(2, "b", "2026-07-01", json.dumps({"owner": "o"}))]
    write_table(spark, tmp_tables, "detail_responses", rows)
    assert [r.pipeline_name for r in C.config_typed_view(spark, str(tmp_tables)).collect()] == ["b"]


def test_latest_rows_keep_one_copy_and_move_no_body(spark, tmp_tables):
    from helpers import ts, write_table
    from pipelens.plans.responses import latest_detail
    from pipelens.sources.tables import read_table

    old, new = (1, "a", ts("2026-07-01"), 200, "{}"), (2, "a", ts("2026-07-02"), 200, '{"v":2}')
    write_table(spark, tmp_tables, "detail_responses", [new, old, new, (3, "b", ts("2026-07-01"), 404, None)])
    latest = latest_detail(read_table(spark, str(tmp_tables), "detail_responses"))
    assert sorted((r.pipeline_name, r.request_id, r.body) for r in latest.collect()) == [("a", 2, '{"v":2}'), ("b", 3, None)]
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    moved = [line for line in plan.splitlines() if "Aggregate" in line or "Sort" in line]
    assert "body" in plan and not any("body" in line for line in moved)
