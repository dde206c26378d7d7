"""Fast estimates: reach counts, heavy hitters, body-size quantiles and catalog sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipelens.functions.refs import namespace
from pipelens.operators.sketches import reach_count_sketches
from pipelens.plans.lineage import MAX_LEVEL, distinct_roots, lineage_edges
from pipelens.sources.tables import read_table

HUB_SHARE = 0.01
QUANTILES = (0.5, 0.9, 0.99)
# Rank error of the quantile sketch: 1 / accuracy.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_distinct_upstreams_per_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct upstream tables of each start table within 10 levels."""
    sk = reach_count_sketches(lineage_edges(spark, data_dir), MAX_LEVEL)
    roots = distinct_roots(spark, data_dir)
    return roots.join(sk, roots.root_table == sk.vertex).select(
        "root_table", F.hll_sketch_estimate("sketch").cast("double").alias("est_upstreams")
    )


def approx_hub_tables(spark: SparkSession, data_dir: str, share: float = HUB_SHARE) -> DataFrame:
    """Upstream tables named by at least ``share`` of the lineage-tool CSV rows that name one, with row counts.

    A hash aggregate with map-side combining: the exchange carries one row per
    distinct name and task, and the counts it gives are exact.
    """
    named = read_table(spark, data_dir, "immediate_lineage").where(F.col("src").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    counts = named.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= total * F.lit(share)).select("src", F.col("n").cast("double").alias("est_rows"))


def approx_body_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful config body sizes in bytes."""
    d = read_table(spark, data_dir, "detail_responses").where(F.col("status_code") < 400)
    sizes = d.select("request_id", F.octet_length("body").cast("bigint").alias("size")).dropDuplicates(["request_id"])
    qs = sizes.agg(F.percentile_approx("size", list(QUANTILES), QUANTILE_ACCURACY).alias("v"))
    return qs.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("body_bytes")))
    ).select(F.col("q").cast("double"), F.col("body_bytes").cast("bigint"))


def approx_tables_per_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct table names per namespace over both lineage sources."""
    e = lineage_edges(spark, data_dir)
    csv = read_table(spark, data_dir, "immediate_lineage")
    names = (
        e.select(F.col("table_name").alias("name"))
        .unionByName(e.select(F.col("upstream_table_name").alias("name")))
        .unionByName(csv.select(F.col("tgt").alias("name")))
        .unionByName(csv.select(F.col("src").alias("name")))
        .where(F.col("name").isNotNull())
    )
    return names.groupBy(namespace("name").alias("namespace")).agg(
        F.approx_count_distinct("name", DISTINCT_RSD).cast("double").alias("est_tables")
    )
