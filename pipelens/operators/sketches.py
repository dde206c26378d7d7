"""Mergeable sketches over the lineage graph.

:func:`reach_count_sketches` estimates, for every table, how many distinct
tables it reaches within ``max_level`` steps without materialising any
``(root, table)`` pair: each table carries one HyperLogLog sketch (Apache
DataSketches, built into Spark), and one round merges the sketches of a
table's direct upstreams into its own. Work per round is one pass over the
edges with fixed-size sketches, whatever the size of the closures. A few
rounds are planned together per written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipelens.storage import Scratch

# Sketch size 2^14 registers: about 0.8% relative standard error; exact for small sets.
LG_CONFIG_K = 14


def reach_count_sketches(
    edges: DataFrame,
    max_level: int = 10,
    src: str = "table_name",
    dst: str = "upstream_table_name",
    lg_k: int = LG_CONFIG_K,
    rounds_per_table: int = 3,
) -> DataFrame:
    """``(vertex, sketch)``: HLL sketch of the tables reachable from ``vertex`` in 1..``max_level`` steps."""
    scratch = Scratch(edges.sparkSession, "reach-sketch")
    e = scratch.table(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
            F.col("a").isNotNull() & F.col("b").isNotNull()
        ).distinct(),
        "edges",
    )
    direct = scratch.table(e.groupBy("a").agg(F.hll_sketch_agg("b", lg_k).alias("s1")), "direct")
    sk = direct.select("a", F.col("s1").alias("s"))
    for level in range(2, max_level + 1):
        deeper = (
            e.join(sk.withColumnRenamed("a", "b"), "b")
            .groupBy("a")
            .agg(F.hll_union_agg("s", True).alias("s2"))
        )
        sk = direct.join(deeper, "a", "left").select(
            "a",
            F.when(F.col("s2").isNull(), F.col("s1")).otherwise(F.hll_union("s1", "s2", True)).alias("s"),
        )
        if (level - 1) % rounds_per_table == 0 or level == max_level:
            sk = scratch.table(sk, f"level{level:02d}")
    return sk.select(F.col("a").alias("vertex"), F.col("s").alias("sketch"))
