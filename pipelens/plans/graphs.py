"""Graph-wide lineage analyses: islands, cycles, importance and overlap between reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipelens.functions.refs import first_ref_name, ref_name
from pipelens.operators import reduction
from pipelens.operators.dominators import sources_lost
from pipelens.operators.graph import connected_components, longest_paths, pagerank, strongly_connected_components
from pipelens.operators.similarity import jaccard_pairs
from pipelens.operators.skew import balanced_join, shuffled
from pipelens.plans.lineage import lineage_closure, lineage_edges, start_tables
from pipelens.plans.metadata import ARRAYS, current_versions, input_sets, read_metadata
from pipelens.storage import Scratch

DAMPING = 0.85
CLOSEST_K = 5
# Upstream tables whose sharing is told from a bit mask per start table; 10 make at most 1,023 masks.
HUBS = 10


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disconnected lineage islands (edge direction ignored), named by their smallest table."""
    comps = connected_components(lineage_edges(spark, data_dir))
    sizes = comps.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component_id").select(
        F.col("vertex").alias("table_name"), "component_id", F.col("component_size").cast("long")
    )


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables in circular dependencies: strongly connected groups of two or more tables."""
    comps = strongly_connected_components(lineage_edges(spark, data_dir))
    sizes = comps.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return (
        comps.join(sizes, "component_id")
        .where(F.col("component_size") >= 2)
        .select(F.col("vertex").alias("table_name"), "component_id", F.col("component_size").cast("int"))
    )


def table_pagerank(spark: SparkSession, data_dir: str, damping: float = DAMPING) -> DataFrame:
    """PageRank of every table, importance flowing from dependent tables to their upstreams."""
    pr = pagerank(lineage_edges(spark, data_dir), damping=damping)
    return pr.select(F.col("vertex").alias("table_name"), "score")


def closest_sets(sets: DataFrame, k: int = CLOSEST_K, hubs: int = HUBS) -> DataFrame:
    """``(a, rank, b, shared)``: for each set, the ``k`` others with the most elements in common, ties to the smaller name.

    ``sets`` has distinct ``(set, element)``. Almost all sets hold the few
    commonest elements, so pairing sets by those would make nearly all pairs.
    They become the bits of one mask per set instead. Two sets that share
    nothing else are compared by their masks alone, and of all sets with the
    same mask only the first ``k`` by name can be among the closest (``k + 1``
    are kept, since one may be the set itself). Pairs that share a rarer element
    are all made and counted, so the result is exact.
    """
    scratch = Scratch(sets.sparkSession, "closest-sets")
    sets = scratch.table(sets.select("set", "element"), "sets")
    common = sets.groupBy("element").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "element").limit(hubs)
    bit = F.row_number().over(Window.orderBy("element")) - 1
    common = scratch.table(common.withColumn("_at", bit).select("element", F.expr("shiftleft(1L, _at)").alias("bit")), "common")
    masks = scratch.table(sets.join(F.broadcast(common), "element").groupBy("set").agg(F.bit_or("bit").alias("mask")), "masks")

    by_name = Window.partitionBy("mask").orderBy("set")
    first = masks.withColumn("_n", F.row_number().over(by_name)).where(F.col("_n") <= k + 1).select(F.col("set").alias("b"), F.col("mask").alias("other"))
    shared = F.bit_count(F.col("mask").bitwiseAND(F.col("other"))).cast("long")
    bits = F.explode(F.array(*[F.lit(1 << at).cast("long") for at in range(hubs)])).alias("bit")
    split = lambda df, mask: df.select("*", bits).where(F.col(mask).bitwiseAND(F.col("bit")) != 0)
    met = split(masks.select("mask").distinct(), "mask").join(split(first, "other"), "bit")
    # masks meet at each common bit; the lowest one counts
    by_mask = met.where("(mask & other & -(mask & other)) = bit").select("mask", "b", shared.alias("shared"))
    nearest = Window.partitionBy("mask").orderBy(F.desc("shared"), "b")
    by_mask = by_mask.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= k + 1).drop("_n")
    alike = masks.join(by_mask, "mask").select(F.col("set").alias("a"), "b", "shared")

    rare = scratch.table(sets.join(F.broadcast(common), "element", "left_anti"), "rare")
    a, b = (rare.select(F.col("set").alias(name), "element") for name in ("a", "b"))
    pairs = balanced_join(a, shuffled(b), "element").where("a != b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    own, others = masks.select(F.col("set").alias("a"), "mask"), masks.select(F.col("set").alias("b"), F.col("mask").alias("other"))
    pairs = pairs.join(own, "a", "left").join(others, "b", "left").select("a", "b", (F.col("n") + F.coalesce(shared, F.lit(0))).alias("shared"))

    # A pair found both ways has its whole count from the rarer elements' side, which is the larger one.
    found = pairs.unionByName(alike.where("a != b")).groupBy("a", "b").agg(F.max("shared").alias("shared"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("shared"), F.asc("b")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("a", F.col("rank").cast("int"), "b", "shared")


def closest_roots_by_shared_upstreams(spark: SparkSession, data_dir: str, k: int = CLOSEST_K) -> DataFrame:
    """For each start table, the ``k`` other start tables sharing the most upstream tables."""
    upstreams = lineage_closure(spark, data_dir).select(F.col("root_table").alias("set"), F.col("upstream_table").alias("element"))
    return closest_sets(upstreams, k).select(F.col("a").alias("root_table"), "rank", F.col("b").alias("other_root"), "shared")


def similar_jobs_by_inputs(spark: SparkSession, data_dir: str, num: int = 4, den: int = 5, min_inputs: int = 3) -> DataFrame:
    """Pairs of current jobs whose input-table sets have Jaccard similarity of at least ``num/den``."""
    sets = input_sets(read_metadata(spark, data_dir))
    return jaccard_pairs(sets, "pipeline_id", "input_name", num, den, min_inputs)


def stages(jobs: DataFrame) -> DataFrame:
    """``(pipeline_id, stage, cyclic)`` of ``jobs`` (distinct ``pipeline_id``, ``table_name``, array ``inputs``).

    A job runs one stage after the last of the jobs that write its inputs; jobs
    in a cycle share a stage. Jobs and tables are the vertices of one graph, so
    a table with many writers and many readers costs their sum, not their
    product. Its cycles are merged, and the stage is the largest number of
    merged vertices with jobs on a path.
    """
    scratch = Scratch(jobs.sparkSession, "stages")
    job = F.concat(F.lit("job:"), F.col("pipeline_id").cast("string"))
    table = lambda name: F.concat(F.lit("table:"), F.col(name))
    writes = jobs.select(job.alias("a"), table("table_name").alias("b"))
    written = jobs.select(F.col("table_name").alias("input")).distinct()
    read = jobs.select("pipeline_id", F.explode("inputs").alias("input")).join(written, "input", "left_semi")
    edges = scratch.table(writes.union(read.select(table("input"), job)).distinct(), "edges")
    merged = scratch.table(strongly_connected_components(edges, "a", "b"), "merged")

    def group(names: DataFrame, name: str) -> DataFrame:
        found = names.join(merged.withColumnRenamed("vertex", name), name, "left")
        return found.withColumn(name, F.coalesce("component_id", name)).drop("component_id")

    between = group(group(edges, "a"), "b").where("a != b")
    vertices = edges.select("a").union(edges.select("b")).distinct().withColumn("n", F.col("a").startswith("job:").cast("int"))
    vertices = group(vertices, "a").groupBy(F.col("a").alias("v")).agg(F.sum("n").alias("n"))
    vertices = scratch.table(vertices.withColumn("weight", F.least("n", F.lit(1)).cast("int")), "vertices")
    done = longest_paths(between, vertices).join(vertices.select("v", "n"), "v")
    placed = group(jobs.select("pipeline_id", job.alias("v")), "v").join(done, "v")
    return placed.select("pipeline_id", F.col("total").alias("stage"), (F.col("n") > 1).alias("cyclic"))


def rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage of a full rebuild in which each current job can run, after the jobs that write its inputs."""
    current = current_versions(read_metadata(spark, data_dir)).select(
        "pipeline_id", "pipeline_name", first_ref_name(ARRAYS["observed_outputs"]).alias("table_name"),
        F.transform(ARRAYS["inputs"], ref_name).alias("inputs"),
    )
    jobs = Scratch(spark, "rebuild-order").table(current.where("table_name is not null"), "jobs")
    return jobs.join(stages(jobs), "pipeline_id").select("pipeline_id", "pipeline_name", "table_name", "stage", "cyclic")


def single_points_of_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables whose failure cuts a start table off from original sources, because no path leads around them."""
    roots = start_tables(spark, data_dir).select(F.col("root_table").alias("root"))
    lost = sources_lost(lineage_edges(spark, data_dir), roots)
    return lost.select(F.col("root").alias("root_table"), F.col("via").alias("table_name"), F.col("lost").alias("sources_lost"), "sources")


def redundant_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage edges that a diagram can leave out, because a longer path already shows the dependency."""
    return reduction.redundant_edges(lineage_edges(spark, data_dir))
