"""Streaming jobs: arbitrary arrival order and batches, restarts, replayed batches."""

import os
import random

import pyarrow.parquet as pq

from compare import rows_of_spark
from pipelens.plans import export, lineage, responses
from pipelens.sinks.config_files import stored_files
from pipelens.streaming import jobs as S


def split_table(src_dir, name, dest_dir, parts, seed=3, only=None):
    """Land ``name`` as ``parts`` files in shuffled row order (late rows come early)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    chunks = [idx[i::parts] for i in range(parts)]
    for i, chunk in enumerate(chunks):
        if only is None or i in only:
            pq.write_table(table.take(chunk), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_latest_configs_with_restart(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    landing = str(tmp_path / "landing")
    split_table(src, "detail_responses", landing, 4, only={0, 1})
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "ck")
    S.run_latest_configs(spark, landing, table, ckpt, max_files_per_trigger=1)
    split_table(src, "detail_responses", landing, 4, only={2, 3})
    got = S.run_latest_configs(spark, landing, table, ckpt, max_files_per_trigger=1)
    want = responses.latest_detail_responses(spark, src)
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(want))


def test_edges_stream_equals_batch(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    landing = str(tmp_path / "landing")
    split_table(src, "pipeline_metadata", landing, 3)
    got = S.run_lineage_edges(spark, landing, str(tmp_path / "t"), str(tmp_path / "ck"), max_files_per_trigger=1)
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(lineage.extract_lineage_edges(spark, src)))


def test_closure_stream_equals_batch_after_each_stop(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    landing, table, ckpt = (str(tmp_path / name) for name in ("landing", "t", "ck"))
    run = lambda: S.run_lineage_closure(spark, src, landing, table, ckpt, max_files_per_trigger=1)
    split_table(src, "pipeline_metadata", landing, 3, only={0, 1})
    os.symlink(os.path.join(src, "start_tables.parquet"), os.path.join(landing, "start_tables.parquet"))
    assert sorted(rows_of_spark(run())) == sorted(rows_of_spark(lineage.lineage_closure(spark, landing)))
    split_table(src, "pipeline_metadata", landing, 3, only={2})
    # the last batch is delivered again: its end was never recorded
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    got = sorted(rows_of_spark(run()))
    assert got == sorted(rows_of_spark(lineage.lineage_closure(spark, src))) and got


def test_hourly_counts_and_first_seen(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    landing = str(tmp_path / "landing")
    split_table(src, "detail_responses", landing, 3)
    hourly = S.run_failure_counts_hourly(spark, landing, str(tmp_path / "h"), str(tmp_path / "hck"), 1)
    d = spark.read.parquet(os.path.join(src, "detail_responses.parquet"))
    assert hourly.agg({"responses": "sum"}).first()[0] == d.select("request_id").distinct().count()
    first = S.run_first_seen_jobs(spark, landing, str(tmp_path / "f"), str(tmp_path / "fck"), 1)
    want = d.groupBy("pipeline_name").agg({"fetched_at": "min"}).collect()
    assert {r[0]: r[1] for r in want} == {r.pipeline_name: r.first_fetched_at for r in first.collect()}


def test_stream_export_equals_batch_export(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    landing, files, state = (str(tmp_path / name) for name in ("landing", "files", "state"))
    run = lambda checkpoint: S.run_export_configs(spark, src, landing, files, state, str(tmp_path / checkpoint), max_files_per_trigger=1)
    split_table(src, "detail_responses", landing, 4, only={0, 1})
    run("first")
    split_table(src, "detail_responses", landing, 4, only={2, 3})
    run("first")
    # with a lost checkpoint all batches are delivered again
    got = run("second")
    docs = got.where("reason is null").select("project_name", "pipeline_name", "object_key", "document")
    exported = sorted(rows_of_spark(export.export_configs(spark, src)))
    assert sorted(rows_of_spark(docs)) == exported
    rejects = got.where("reason is not null").select("project_name", "pipeline_name", "status_code", "reason")
    assert sorted(rows_of_spark(rejects)) == sorted(rows_of_spark(export.export_config_rejects(spark, src)))
    stored = {r.path: r.content for r in stored_files(spark, files).collect()}
    assert {r.object_key: r.document for r in docs.collect()}.items() <= stored.items()


def test_hourly_counts_survive_a_restart(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    landing = str(tmp_path / "landing")
    split_table(src, "detail_responses", landing, 4, only={0, 2})
    table, ckpt = str(tmp_path / "h"), str(tmp_path / "hck")
    S.run_failure_counts_hourly(spark, landing, table, ckpt, 1)
    split_table(src, "detail_responses", landing, 4, only={1, 3})
    # a repeated landing of an already counted file
    split_table(src, "detail_responses", str(tmp_path / "again"), 4, only={0})
    os.replace(str(tmp_path / "again" / "detail_responses.parquet" / "part-000.parquet"),
               os.path.join(landing, "detail_responses.parquet", "part-900.parquet"))
    got = S.run_failure_counts_hourly(spark, landing, table, ckpt, 1)
    once = S.run_failure_counts_hourly(spark, src, str(tmp_path / "h2"), str(tmp_path / "hck2"))
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(once))
