"""Quarantine outputs, lineage suggestions and the quality bar of the health model."""

import os

from pyspark.sql import functions as F

from helpers import metadata_rows, write_table
from pipelens.plans import lineage, metadata, ml


def test_metadata_versions_quarantine(spark, tmp_tables, tmp_path):
    # "<" marks raw element text: a made-up truncated reference
    rows = metadata_rows([(["m.a"], ["d.x", "<{\"qualifiedName\":"]), (["m.b"], ["d.y"])])
    write_table(spark, tmp_tables, "pipeline_metadata", rows + [rows[0]])
    out = str(tmp_path / "out")
    metadata.write_metadata_versions(spark, str(tmp_tables), out)
    versions = spark.read.parquet(f"{out}/versions")
    assert versions.count() == 2
    q = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.pipeline_id, r.n_bad_refs, r.n_inputs) for r in q] == [(0, 1, 2)]


def test_csv_edges_quarantine(spark, tmp_tables, tmp_path):
    rows = [("m.a", "d.x"), ("m.a ", "d.x"), ("m.a", None), ("ma", "d.x"), ("m.a", "m.a"), ("m.a", "d.x")]
    full = [(t, s, "hive_table", "hive_table", "p", "DIRECT", "2026-07-01 00:00:00", "2026-07-02 00:00:00") for t, s in rows]
    write_table(spark, tmp_tables, "immediate_lineage", full)
    issues = [r.issue for r in lineage.read_edges_csv(spark, str(tmp_tables)).collect()]
    assert sorted(issues, key=str) == sorted([None, "padded", "null_name", "no_namespace", "self_loop", None], key=str)
    clean = lineage.clean_csv_edges(spark, str(tmp_tables), str(tmp_path / "q"))
    assert clean.count() == 2 and spark.read.parquet(str(tmp_path / "q")).count() == 4


def test_missing_lineage_suggestions(spark, tmp_tables):
    rows = metadata_rows([(["m.a", "m.side"], ["d.x", "D.Y"]), (["d.y"], ["s.z"])])
    write_table(spark, tmp_tables, "pipeline_metadata", rows)
    csv = [("m.a", "d.w", "hive_table", "hive_table", "p", "DIRECT", "x", "y")]
    write_table(spark, tmp_tables, "immediate_lineage", csv)
    got = {(r.table_name, r.upstream_table_name, r.evidence) for r in lineage.missing_lineage_suggestions(spark, str(tmp_tables)).collect()}
    assert got == {("m.a", "d.w", "lineage_tool"), ("m.a", "d.y", "case_mismatch"),
                   ("m.side", "d.x", "secondary_output"), ("m.side", "D.Y", "secondary_output")}


def test_health_model_meets_its_bar(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    pred = ml.job_health_classifier(spark, d)
    feats = ml.config_features(spark, d).where(F.col("health").isin(*ml.HEALTH_LABELS))
    joined = pred.join(feats.select("pipeline_name", "health"), "pipeline_name")
    acc = joined.select(F.avg((F.col("health") == F.col("predicted_health")).cast("double"))).first()[0]
    train = feats.where(F.col("fetched_at") < F.lit("2026-08-01 00:00:00").cast("timestamp"))
    top = train.groupBy("health").count().orderBy(F.desc("count")).first()[1] / train.count()
    assert joined.count() == pred.count() > 0
    assert acc >= 0.70 and acc >= top + 0.10


def test_clusters_and_anomalies_cover_every_usable_config(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    n = ml.config_features(spark, d).count()
    assert ml.job_config_clusters(spark, d).count() == n
    scores = ml.config_anomaly_scores(spark, d)
    assert scores.count() == n and scores.where(F.col("anomaly_score") < 0).count() == 0
