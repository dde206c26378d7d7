"""Vertices that no path can avoid: the dominators of every vertex, for many roots at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipelens.operators.graph import NotConverged
from pipelens.operators.skew import BROADCAST_ROWS, balanced_join, fits_broadcast, shuffled
from pipelens.storage import Scratch


def dominators(
    edges: DataFrame,
    roots: DataFrame,
    src: str = "table_name",
    dst: str = "upstream_table_name",
    broadcast_rows: int = BROADCAST_ROWS,
    rounds_per_table: int = 3,
    max_rounds: int = 1_000_000,
) -> DataFrame:
    """``(root, node, via)``: ``via`` lies on every path from ``root`` to ``node``, both ends included.

    After round k the table holds what all walks of up to k steps to a vertex
    share: the vertices that every one of its predecessors hands on, and the
    vertex itself. A predecessor always hands on the root, so a vertex is
    shared when it arrives as often as the root does, which a plain count
    tells; no task gathers the predecessors of a vertex. Vertices are only ever
    added and what they share only shrinks, so equal counts after two written
    tables mean that nothing changes any more. That takes about as many rounds
    as the longest path without a repeated vertex has edges, at most.

    ``roots`` has a ``root`` column; null and repeated roots, null names and
    self-loops are left out. A root without edges has one row, for itself.
    """
    scratch = Scratch(edges.sparkSession, "dominators")
    e = edges.select(F.col(src).alias("node"), F.col(dst).alias("next")).where("node is not null and next is not null and node != next")
    e = scratch.table(e.distinct(), "edges")
    small = fits_broadcast(e, broadcast_rows)
    if not small:
        rounds_per_table = 1
    start = roots.select("root").where("root is not null").distinct()
    start = scratch.table(start.select("root", F.col("root").alias("node"), F.col("root").alias("via")), "roots")
    all_of_a_vertex = Window.partitionBy("root", "node")

    def step(now: DataFrame) -> DataFrame:
        onward = now.join(F.broadcast(e), "node") if small else balanced_join(now, shuffled(e), "node")
        handed = onward.where("next != root and next != via").groupBy("root", F.col("next").alias("node"), "via").agg(F.count(F.lit(1)).alias("n"))
        shared = handed.withColumn("most", F.max("n").over(all_of_a_vertex)).where("n = most")
        with_itself = F.when(F.col("via") == F.col("root"), F.array("via", "node")).otherwise(F.array("via"))
        return start.unionByName(shared.select("root", "node", F.explode(with_itself).alias("via")))

    now, size = start, None
    for _ in range(0, max_rounds, rounds_per_table):
        for _ in range(rounds_per_table):
            now = step(now)
        now = scratch.table(now, "shared")
        last, size = size, tuple(now.agg(F.count_if(F.col("via") == F.col("root")), F.count(F.lit(1))).first())
        if size == last:
            return now
    raise NotConverged(f"dominators still change after {max_rounds} rounds")


def sources_lost(edges: DataFrame, roots: DataFrame, src: str = "table_name", dst: str = "upstream_table_name", **options) -> DataFrame:
    """``(root, via, lost, sources)``: how many sources of ``root`` are out of its reach once ``via`` is taken out.

    Sources are the vertices reached from the root that have no outgoing edge.
    ``via`` is neither the root nor the source itself; ``sources`` counts all
    sources of the root. Only vertices that some source depends on are listed.
    """
    reads = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
    ends = reads.select(F.col(dst).alias("node")).distinct().join(reads.select(F.col(src).alias("node")), "node", "left_anti")
    found = dominators(edges, roots, src, dst, **options).where("node != root").join(ends, "node", "left_semi")
    counts = found.where("via != node").groupBy("root", "via").agg(F.count(F.lit(1)).alias("n"))
    # the root itself lies on every path, so its count is that of all sources
    sources = counts.where("via = root").select("root", F.col("n").alias("sources"))
    return counts.where("via != root").join(sources, "root").select("root", "via", F.col("n").alias("lost"), "sources")
