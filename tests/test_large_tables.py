"""Jobs whose tables outgrow what the driver can hand on: joins shuffle, and Python workers hold few documents."""

import pytest
from helpers import metadata_rows, write_table
from pyspark.sql import functions as F

from pipelens.functions.jsonfmt import format_config_json
from pipelens.functions.jsonleaves import json_leaves
from pipelens.operators.dominators import dominators
from pipelens.operators.graph import pagerank
from pipelens.operators.reduction import redundant_edges
from pipelens.operators.skew import BROADCAST_BYTES, shuffled
from pipelens.operators.traversal import reach, walk_levels
from pipelens.plans import audits
from pipelens.sinks.config_files import documents_written

BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture()
def no_broadcast(monkeypatch):
    def refuse(df):
        raise AssertionError("a table of this size must not be broadcast")

    monkeypatch.setattr(F, "broadcast", refuse)


def many_edges(spark):
    """Names too long to be broadcast, beside a -> b -> c with its short cut a -> c."""
    path = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c")], "table_name string, upstream_table_name string")
    name = lambda text: F.concat(F.lit(text), F.col("id").cast("string"), F.repeat(F.lit("-"), F.lit(BROADCAST_BYTES // 20)))
    return path.union(spark.range(11).select(name("t"), name("u")))


def test_walks_over_many_edges(spark, no_broadcast):
    found = walk_levels(many_edges(spark), spark.createDataFrame([("a",)], "root_table string"))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [("a", "b", 1, 1), ("a", "c", 1, 1), ("b", "c", 2, 1)]


def test_reach_over_many_edges(spark, no_broadcast):
    found = reach(many_edges(spark), spark.createDataFrame([("a",)], "source string"))
    assert sorted(map(tuple, found.collect())) == [("a", "b", 1), ("a", "c", 1)]


def test_dominators_over_many_edges(spark, no_broadcast):
    found = dominators(many_edges(spark), spark.createDataFrame([("a",)], "root string"))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [("a", "a"), ("b", "a"), ("b", "b"), ("c", "a"), ("c", "c")]


def test_redundant_edges_among_many(spark, no_broadcast):
    assert [tuple(r) for r in redundant_edges(many_edges(spark)).collect()] == [("a", "c")]


def test_pagerank_of_many_tables(spark, no_broadcast):
    name = lambda text: F.concat(F.lit(text), F.col("id").cast("string"))
    edges = spark.range(20_001).select(name("t").alias("table_name"), name("u").alias("upstream_table_name"))
    count, total = pagerank(edges).agg(F.count("*"), F.sum("score")).first()
    assert count == 40_002 and total == pytest.approx(1)


def test_a_shuffled_side_is_not_broadcast(spark):
    few = spark.range(3)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan(few.join(few.withColumn("x", F.lit(1)), "id"))
    assert "BroadcastHashJoin" not in plan(few.join(shuffled(few.withColumn("x", F.lit(1))), "id"))


@pytest.mark.parametrize("query", [audits.root_upstream_owners, audits.start_table_risks])
def test_upstream_tables_meet_their_jobs_by_a_shuffle(spark, tmp_tables, query):
    write_table(spark, tmp_tables, "pipeline_metadata", metadata_rows([(["d.a"], ["d.b"])]))
    write_table(spark, tmp_tables, "start_tables", [(1, "d.a")])
    write_table(spark, tmp_tables, "detail_responses", [])
    plan = query(spark, str(tmp_tables))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [table_name" in plan and "BroadcastHashJoin [table_name" not in plan


@pytest.mark.parametrize("convert", [format_config_json, json_leaves])
def test_documents_reach_python_in_small_batches(spark, convert):
    plan = spark.createDataFrame([("{}",)], "body string").select(convert("body"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_writers_get_few_documents_at_once(spark, tmp_path):
    docs = spark.createDataFrame([("p/a.json", "{}", 1)], "object_key string, document string, n int")
    before = spark.conf.get(BATCH)
    with documents_written(docs, str(tmp_path / "store"), str(tmp_path / "run")) as rest:
        assert int(spark.conf.get(BATCH)) <= 1000
        assert rest.count() == 0
    assert spark.conf.get(BATCH) == before
