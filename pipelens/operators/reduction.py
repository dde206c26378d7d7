"""Transitive reduction: the edges whose two ends a longer path links as well."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipelens.operators.graph import NotConverged, longest_paths, strongly_connected_components
from pipelens.operators.skew import BROADCAST_ROWS, balanced_join, fits_broadcast, shuffled
from pipelens.storage import Scratch, is_empty


def bypassed_edges(edges: DataFrame, broadcast_rows: int = BROADCAST_ROWS, max_rounds: int = 1_000_000) -> DataFrame:
    """The ``(a, b)`` of an acyclic edge table for which another path leads from ``a`` to ``b``.

    A vertex lies one layer above the last of its predecessors, so an edge to
    the very next layer has no way around it. Only the starts of longer edges
    are walked from, and no walk passes the layer of the farthest end it looks
    for. Each round expands the pairs of start and vertex that are new.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "bypassed")
    e = scratch.table(edges.select("a", "b").distinct(), "edges")
    vertices = e.select(F.col("a").alias("v")).union(e.select(F.col("b").alias("v"))).distinct()
    layers = longest_paths(e, vertices.withColumn("weight", F.lit(1)))
    at = lambda name: layers.select(F.col("v").alias(name), F.col("total").alias(f"{name}_layer"))
    e = scratch.table(e.join(shuffled(at("a")), "a").join(shuffled(at("b")), "b"), "layers")
    long = e.where("b_layer > a_layer + 1")
    farthest = scratch.table(long.groupBy(F.col("a").alias("start")).agg(F.max("b_layer").alias("farthest")), "starts")
    onward = e.select(F.col("a").alias("node"), F.col("b").alias("next"), "b_layer")
    small = fits_broadcast(onward, broadcast_rows)
    first = e.join(shuffled(farthest), e["a"] == farthest["start"]).where("b_layer < farthest")
    frontier = scratch.table(first.select("start", F.col("b").alias("node"), "farthest"), "frontier")
    paths: list[str] = []
    for _ in range(max_rounds):
        if is_empty(frontier):
            break
        step = frontier.join(F.broadcast(onward), "node") if small else balanced_join(frontier, shuffled(onward), "node")
        new = step.where("b_layer <= farthest").select("start", F.col("next").alias("node"), "farthest").distinct()
        if paths:
            new = new.join(shuffled(spark.read.parquet(*paths).select("start", "node")), ["start", "node"], "left_anti")
        paths.append(scratch.write(new, "reached"))
        frontier = spark.read.parquet(paths[-1])
    else:
        raise NotConverged(f"walks still go on after {max_rounds} rounds")
    if not paths:
        return long.select("a", "b").limit(0)
    reached = spark.read.parquet(*paths).select(F.col("start").alias("a"), F.col("node").alias("b"))
    return long.select("a", "b").join(shuffled(reached), ["a", "b"], "left_semi")


def redundant_edges(edges: DataFrame, src: str = "table_name", dst: str = "upstream_table_name", **options) -> DataFrame:
    """The distinct edges that can all be left out at once without changing which vertex reaches which.

    Every cycle is merged into one vertex first. Edges inside a cycle stay, and
    so do parallel edges between two merged vertices unless another merged
    vertex lies between them. Null names and self-loops are left out.
    """
    scratch = Scratch(edges.sparkSession, "redundant")
    e = edges.select(src, dst).where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
    e = scratch.table(e.distinct(), "edges")
    cycles = scratch.table(strongly_connected_components(e, src, dst), "cycles")
    ends = [(src, "a"), (dst, "b")]
    merged = reduce(lambda df, end: df.join(cycles.toDF(end[0], end[1]), end[0], "left"), ends, e)
    merged = merged.select(src, dst, *[F.coalesce(own, name).alias(own) for name, own in ends]).where("a != b")
    merged = scratch.table(merged, "merged")
    return merged.join(shuffled(bypassed_edges(merged, **options)), ["a", "b"], "left_semi").select(src, dst)
