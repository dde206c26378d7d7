"""Edge extraction from pipeline metadata: the golden cases."""

from helpers import metadata_rows, write_table
from pipelens.operators.edges import extract_edges
from pipelens.plans.metadata import read_metadata

TARGETS = [("m.a",)]


def edges_of(spark, tmp_tables, specs, targets=True):
    write_table(spark, tmp_tables, "pipeline_metadata", specs)
    meta = read_metadata(spark, str(tmp_tables))
    t = spark.createDataFrame(TARGETS, "root_table string") if targets else None
    return {tuple(r) for r in extract_edges(meta, targets=t).collect()}


def test_first_output_and_duplicate_inputs(spark, tmp_tables):
    rows = metadata_rows([(["m.a", "m.b"], ["d.x", "d.x", "d.y"]), (["m.b", "m.a"], ["d.x"])])
    assert edges_of(spark, tmp_tables, rows) == {("m.a", "d.x"), ("m.a", "d.y")}


def test_case_folds_only_for_the_target_test(spark, tmp_tables):
    rows = metadata_rows([(["M.A"], ["m.a"])])
    assert edges_of(spark, tmp_tables, rows) == {("M.A", "m.a")}


def test_self_loop_and_broken_references(spark, tmp_tables):
    # "<" marks raw element text: made-up truncated JSON and an object without a name.
    rows = metadata_rows([(["m.a"], ["m.a", "<{\"qualifiedName\":\"d.z", "<{}", "<"])])
    assert edges_of(spark, tmp_tables, rows) == set()


def test_namespace_exclusion_uses_like(spark, tmp_tables):
    rows = metadata_rows([(["m.a"], ["Fin_Stg.x", "fin0stg.x", "fin_sandbox_a.x", "d.fin_stg"])])
    assert edges_of(spark, tmp_tables, rows) == {("m.a", "d.fin_stg")}


def test_output_arrays(spark, tmp_tables):
    rows = metadata_rows([([], ["d.x"]), (None, ["d.x"]), (["m.a"], None), (["m.a"], [])])
    rows.append((9, "job9", ['{"qualifiedName": "d.x"}'], None, ['{"qualifiedName": "m.a"}'], rows[0][5]))
    assert edges_of(spark, tmp_tables, rows) == set()


def test_all_targets_without_seed_filter(spark, tmp_tables):
    rows = metadata_rows([(["m.a"], ["d.x"]), (["q.b"], ["d.y"])])
    assert edges_of(spark, tmp_tables, rows, targets=False) == {("m.a", "d.x"), ("q.b", "d.y")}
