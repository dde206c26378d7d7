"""Jobs over the pipeline metadata export: versions, validation and current state.

The export holds several versions per pipeline (``exported_at``) and exact
repeated rows; rows equal in ``(pipeline_id, exported_at)`` are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipelens.functions.refs import first_ref_name, is_good_ref, ref_name
from pipelens.operators.edges import has_outputs
from pipelens.operators.latest import latest_by
from pipelens.sources.tables import read_table

ARRAYS = {
    "inputs": "pipelineobservedlineageinputs",
    "observed_outputs": "pipelineobservedlineageoutputs",
    "declared_outputs": "pipelinedeclaredlineageoutputs",
}


def read_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata export, read with its explicit ``array<string>`` schema."""
    return read_table(spark, data_dir, "pipeline_metadata")


def versions(meta: DataFrame) -> DataFrame:
    """One row per stored version ``(pipeline_id, exported_at)``; repeated rows collapse."""
    return meta.dropDuplicates(["pipeline_id", "exported_at"])


def current_versions(meta: DataFrame) -> DataFrame:
    """The latest version of each pipeline, all columns unchanged."""
    return latest_by(meta, "pipeline_id", "exported_at").select(*meta.columns)


def latest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each pipeline: the row with the greatest ``exported_at``."""
    return current_versions(read_metadata(spark, data_dir))


def _bad_count(arr: str):
    return F.coalesce(F.size(F.filter(F.col(arr), lambda x: ~is_good_ref(x))), F.lit(0))


def version_summary(meta: DataFrame) -> DataFrame:
    """Per version: target, number of inputs, number of broken references and the output test."""
    v = versions(meta)
    inputs = F.col(ARRAYS["inputs"])
    return v.select(
        "pipeline_id",
        "exported_at",
        "pipeline_name",
        first_ref_name(ARRAYS["observed_outputs"]).alias("target"),
        F.when(inputs.isNotNull(), F.size(inputs)).cast("int").alias("n_inputs"),
        (_bad_count(ARRAYS["inputs"]) + _bad_count(ARRAYS["observed_outputs"]) + _bad_count(ARRAYS["declared_outputs"]))
        .cast("int").alias("n_bad_refs"),
        (F.col(ARRAYS["observed_outputs"]).isNotNull() | F.col(ARRAYS["declared_outputs"]).isNotNull()).alias("has_outputs"),
    )


def read_metadata_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated summary of every stored metadata version."""
    return version_summary(read_metadata(spark, data_dir))


def write_metadata_versions(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the version summary to ``out_dir/versions`` and versions with broken references to ``out_dir/quarantine``.

    Both folders must not exist yet; nothing is replaced.
    """
    summary = read_metadata_versions(spark, data_dir)
    summary.write.parquet(f"{out_dir}/versions")
    spark.read.parquet(f"{out_dir}/versions").where(F.col("n_bad_refs") > 0).write.parquet(f"{out_dir}/quarantine")


def bad_references(meta: DataFrame) -> DataFrame:
    """Every element of the three reference arrays that is not a usable reference, with its position."""
    v = versions(meta)
    parts = [
        v.select(
            "pipeline_id",
            "exported_at",
            F.lit(label).alias("array_name"),
            F.posexplode(col).alias("position", "element"),
        )
        for label, col in ARRAYS.items()
    ]
    allrefs = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allrefs.where(~is_good_ref("element")).select(
        "pipeline_id", "exported_at", "array_name", F.col("position").cast("int"), "element"
    )


def lineage_ref_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed dataset references (truncated, empty, NULL or without a name) by version and position."""
    return bad_references(read_metadata(spark, data_dir))


def declared_only_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions that pass the output filter but have no observed output, so they yield no lineage."""
    obs = F.col(ARRAYS["observed_outputs"])
    v = has_outputs(versions(read_metadata(spark, data_dir)))
    return v.where(obs.isNull() | (F.size(obs) == 0)).select(
        "pipeline_id", "exported_at", "pipeline_name", first_ref_name(ARRAYS["declared_outputs"]).alias("declared_target")
    )


def multi_writer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that are the target of two or more current pipelines, with the writers' names."""
    cur = current_versions(read_metadata(spark, data_dir))
    targets = cur.select("pipeline_id", "pipeline_name", first_ref_name(ARRAYS["observed_outputs"]).alias("table_name"))
    return (
        targets.where(F.col("table_name").isNotNull())
        .groupBy("table_name")
        .agg(
            F.count_distinct("pipeline_id").alias("writers"),
            F.array_sort(F.collect_set("pipeline_name")).alias("writer_names"),
        )
        .where(F.col("writers") >= 2)
    )


def input_sets(meta: DataFrame) -> DataFrame:
    """``(pipeline_id, input_name)``: distinct non-NULL input names of each current pipeline."""
    cur = current_versions(meta)
    return (
        cur.select("pipeline_id", F.explode(ARRAYS["inputs"]).alias("ref"))
        .select("pipeline_id", ref_name("ref").alias("input_name"))
        .where(F.col("input_name").isNotNull())
        .distinct()
    )
