"""Numbers, trailing text, time zones and loop limits."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import ts, write_table
from pipelens import schemas
from pipelens.functions.jsonfmt import format_document
from pipelens.functions.jsonleaves import _canonical, _flatten
from pipelens.functions.jsonpath import parse
from pipelens.operators.graph import NotConverged, connected_components, strongly_connected_components
from pipelens.plans.audits import run_label
from pipelens.plans.configs import config_field_diff, config_field_diff_unicode


def test_only_whole_json_texts_parse(spark):
    texts = ['{"a":1}', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},2', "[]", "null", "", " 5 ", '{"a"', None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.to_json(parse("t"))).collect()
    assert [r[0] for r in rows] == ['{"a":1}', None, None, None, "[]", "null", None, "5", None, None]


def test_numbers_compare_by_exact_value():
    same = lambda a, b: _canonical(f'{{"x":{a}}}') == _canonical(f'{{"x":{b}}}')
    assert same("1e2", "100") and same("-0", "0.0") and same("1.50", "15e-1")
    assert not same("7300000000000000017", "7300000000000000018") and not same("1", '"1"') and not same("1", "true")
    long = "9" * 400
    assert _flatten(f'{{"x":{long}}}')[0]["value"] == long
    assert _flatten('{"x":7300000000000000017}')[0]["cmp"] != _flatten('{"x":7300000000000000018}')[0]["cmp"]


def test_numbers_of_any_size_do_not_stop_a_job():
    same = lambda a, b: _canonical(a) == _canonical(b)
    huge = "1e9999999999999999999"
    assert _flatten(f'{{"x":{huge}}}')[0]["value"] == huge
    assert same(huge, "10e9999999999999999998") and not same(huge, "1e9999999999999999998")
    assert same("1e-9999999999999999999", "0.1e-9999999999999999998") and same("1E+2", "100.0")
    long, exponent = "7" * 5000, "1" * 5000
    assert _flatten(f"[{long}]")[0]["value"] == long and same(long, f"{long}.0") and not same(long, f"{long}1")
    assert same(f"1e{exponent}", f"1.0e+{exponent}")
    assert format_document(f"[{long}]") == f"[\n    {long}\n]"


def test_formatter_keeps_numbers_without_a_double():
    assert format_document('[-0, 1e400, 2.50, "-0"]') == '[\n    -0,\n    1e400,\n    2.5,\n    "-0"\n]'


def test_run_label_does_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            at = spark.sql("select timestamp '2024-01-02 01:00:07.9Z' as t")
            assert at.select(run_label("t")).first()[0] == "2024_01_02_06_30_07"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_loops_raise_at_their_limit(spark):
    ring = spark.createDataFrame([(f"t{k}", f"t{(k + 1) % 8}") for k in range(8)], "table_name string, upstream_table_name string")
    assert strongly_connected_components(ring).count() == 8
    with pytest.raises(NotConverged):
        strongly_connected_components(ring, max_rounds=4)
    with pytest.raises(NotConverged):
        connected_components(ring, max_rounds=1)


def test_changes_in_non_ascii_text_are_escaped_as_in_the_files(spark, tmp_path):
    # Bodies made up for the test; the last one of each job holds the change.
    first = '{"a": "caf\\u00e9", "b": "plain", "é": "x", "gone": "\U0001f600/\\n", "n": 1, "half": "ok", "back": "\\\\ud800"}'
    last = '{"a": "café", "b": "e\u0301", "é": "ü", "n": "ß", "half": "\\ud83d", "back": "\\\\ud801", "new": null}'
    fields = schemas.TABLES["detail_responses"].fieldNames()
    rows = []
    for k, body in enumerate([first, last]):
        row = {"request_id": k, "pipeline_name": "job", "status_code": 200, "body": body, "fetched_at": ts(f"2026-07-0{k + 1}")}
        rows.append(tuple(row.get(name) for name in fields))
    write_table(spark, tmp_path, "detail_responses", rows)
    found = {r.path: (r.old_value, r.new_value) for r in config_field_diff_unicode(spark, str(tmp_path)).collect()}
    assert found == {
        "b": ('"plain"', r'"e\u0301"'), "é": ('"x"', r'"\u00fc"'), "gone": (r'"\ud83d\ude00/\n"', None),
        "n": ("1", r'"\u00df"'), "half": ('"ok"', r'"\ud83d"'),
    }
    assert all(json.loads(v) == json.loads(format_document(v)) and format_document(v) == v for pair in found.values() for v in pair if v)
    assert {r.path for r in config_field_diff(spark, str(tmp_path)).collect()} == {*found, "back", "new"}
