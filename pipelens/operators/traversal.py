"""Upstream walks over an edge table, level by level, for many roots at once.

The lineage report is a *bag of walks*: for a root ``r`` and every walk
``r = v0 -> v1 -> ... -> vn`` with ``1 <= n <= max_level`` it holds the row
``(r, v(n-1), vn, n)``. There is no visited set, so diamonds repeat rows
beyond the join point and cycles repeat until the depth limit.

Instead of materialising that bag (which grows exponentially with depth), the
frontier carries a walk count per ``(root, node)``. Each level is one join of
the frontier with the edges plus one hash aggregate, so a level holds at most
``roots x edges`` rows however many walks there are. Spark jobs grow with the
depth only, never with the number of roots or rows.

Each level is written to the shared checkpoint folder and read back
(:class:`pipelens.storage.Scratch`), which cuts the plan lineage between
levels and lets a lost executor cost one level only. The edge table is
broadcast only when its rows and bytes are within limits; beyond them the join
is a shuffle join that splits a hub table, which a third of all walks may pass
through, over several tasks. That join reads the frontier more than once, so
the frontier is then written first and each level is a table of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipelens import schemas
from pipelens.operators.skew import BROADCAST_ROWS, balanced_join, fits_broadcast, shuffled
from pipelens.storage import Scratch, is_empty

REACH_SCHEMA = "source string, node string, min_level int"


def _join_edges(frontier: DataFrame, edges: DataFrame, node: str, edge_from: str, small: bool) -> DataFrame:
    """Frontier joined to its edges: a broadcast join for a small edge table, else a balanced shuffle join."""
    if small:
        return frontier.join(F.broadcast(edges), frontier[node] == edges[edge_from])
    return balanced_join(frontier, shuffled(edges.withColumnRenamed(edge_from, node)), node).withColumn(edge_from, F.col(node))


def walk_levels(
    edges: DataFrame,
    roots: DataFrame,
    max_level: int = 10,
    broadcast_rows: int = BROADCAST_ROWS,
    levels_per_table: int = 3,
) -> DataFrame:
    """Distinct lineage rows with their walk counts, for ONE start of each distinct root.

    ``edges``: ``(table_name, upstream_table_name)``; repeated edges multiply walks.
    ``roots``: a DataFrame whose ``root_table`` column lists the roots.
    Returns ``(root_table, intermediate_table, upstream_table, level, walks)``.
    Level 1 is always computed, even for ``max_level < 1``. Lookups are exact
    text; a NULL upstream is emitted and ends its walk. ``levels_per_table``
    levels are planned together per written table (the later ones reuse the
    earlier ones' shuffles), which cuts the jobs of a deep walk by about half;
    with an edge table too large to broadcast it is one.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "walks")
    e = scratch.table(
        edges.groupBy("table_name", "upstream_table_name").agg(F.count(F.lit(1)).alias("mult")), "edges"
    )
    small = fits_broadcast(e, broadcast_rows)
    if not small:
        levels_per_table = 1
    frontier = (
        roots.select("root_table").where(F.col("root_table").isNotNull()).distinct()
        .select("root_table", F.col("root_table").alias("node"), F.lit(1).cast("long").alias("walks"))
    )
    paths = []
    top = max(1, max_level)
    first = 1
    while first <= top:
        if not small:
            frontier = scratch.table(frontier, "frontier")
        last = min(first + levels_per_table - 1, top)
        group = []
        f = frontier
        for level in range(first, last + 1):
            step = _join_edges(f, e, "node", "table_name", small).select(
                "root_table",
                F.col("node").alias("intermediate_table"),
                F.col("upstream_table_name").alias("upstream_table"),
                F.lit(level).cast("long").alias("level"),
                (F.col("walks") * F.col("mult")).alias("walks"),
            )
            group.append(step)
            f = step.groupBy("root_table", F.col("upstream_table").alias("node")).agg(F.sum("walks").alias("walks"))
        path = scratch.write(reduce(DataFrame.unionByName, group), f"levels{first:02d}")
        paths.append(path)
        tail = spark.read.parquet(path).where(F.col("level") == last)
        if is_empty(tail):
            break
        frontier = tail.groupBy("root_table", F.col("upstream_table").alias("node")).agg(F.sum("walks").alias("walks"))
        first = last + 1
    return spark.read.schema(walk_schema()).parquet(*paths)


def walk_schema():
    return T.StructType(schemas.LINEAGE_ROWS.fields + [T.StructField("walks", T.LongType())])


def expand_walks(df: DataFrame, weight: str = "walks", fanout: int = 1024) -> DataFrame:
    """Repeat each row ``weight`` times and drop the weight column.

    Rows with a weight up to ``fanout`` are repeated in place. Heavier rows are
    first split into at most ``fanout`` pieces per round and re-spread over
    tasks by a hash of the row and piece number, so a row with billions of walks
    is never generated by one task.
    """
    cols = [c for c in df.columns if c != weight]
    w = F.col(weight)
    max_w = df.agg(F.max(w)).first()[0] or 0
    if max_w > fanout:
        light = df.where(w <= fanout)
        heavy = df.where(w > fanout)
        while max_w > fanout:
            size = F.ceil(w / F.lit(fanout)).cast("long")
            last = F.ceil(w / F.col("_size")).cast("long") - 1
            heavy = (
                heavy.withColumn("_size", size)
                .withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
                .withColumn(weight, F.least(F.col("_size"), w - F.col("_piece") * F.col("_size")))
                .repartition(*cols, "_piece")
                .drop("_size", "_piece")
            )
            max_w = -(-max_w // fanout)
        df = light.unionByName(heavy)
    return df.select(*cols, F.explode(F.array_repeat(F.lit(0), w.cast("int"))).alias("_copy")).drop("_copy")


def report_rows(walks: DataFrame, starts: DataFrame) -> DataFrame:
    """The lineage report's bag of rows: every start row repeats its root's walks.

    ``starts``: ``(start_pos, root_table)``. Returns ``start_pos`` plus the
    four lineage columns, one row per walk.
    """
    joined = starts.select("start_pos", "root_table").join(walks, "root_table")
    return expand_walks(joined)


def reach(
    edges: DataFrame,
    sources: DataFrame,
    max_level: int = 10,
    reverse: bool = False,
    broadcast_rows: int = BROADCAST_ROWS,
    levels_per_table: int = 2,
) -> DataFrame:
    """Every node reachable from each source in 1..``max_level`` steps, with the fewest steps.

    Semi-naive breadth-first search: each level only expands pairs not seen
    at an earlier level. ``sources`` has a ``source`` column. With
    ``reverse=True`` edges are followed from upstream to dependent table.
    Returns ``(source, node, min_level)``; a source on a cycle reaches itself.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "reach")
    frm, to = ("upstream_table_name", "table_name") if reverse else ("table_name", "upstream_table_name")
    e = scratch.table(
        edges.select(F.col(frm).alias("_from"), F.col(to).alias("_to"))
        .where(F.col("_from").isNotNull() & F.col("_to").isNotNull()).distinct(),
        "edges",
    )
    small = fits_broadcast(e, broadcast_rows)
    if not small:
        levels_per_table = 1
    frontier = sources.select("source").where(F.col("source").isNotNull()).distinct().withColumn("node", F.col("source"))
    paths = []
    first = 1
    while first <= max_level:
        if not small and first == 1:
            frontier = scratch.table(frontier, "frontier")
        last = min(first + levels_per_table - 1, max_level)
        group = []
        f = frontier
        for level in range(first, last + 1):
            nxt = _join_edges(f, e, "node", "_from", small).select("source", F.col("_to").alias("node")).distinct()
            seen = [g.select("source", "node") for g in group]
            if paths:
                seen.append(spark.read.parquet(*paths).select("source", "node"))
            if seen:
                nxt = nxt.join(shuffled(reduce(DataFrame.unionByName, seen)), ["source", "node"], "left_anti")
            group.append(nxt.withColumn("min_level", F.lit(level)))
            f = group[-1].select("source", "node")
        path = scratch.write(reduce(DataFrame.unionByName, group), f"levels{first:02d}")
        paths.append(path)
        tail = spark.read.parquet(path).where(F.col("min_level") == last)
        if is_empty(tail):
            break
        frontier = tail.select("source", "node")
        first = last + 1
    if not paths:
        return spark.createDataFrame([], REACH_SCHEMA)
    return spark.read.schema(REACH_SCHEMA).parquet(*paths)


def extend_reach(
    known: DataFrame,
    sources: DataFrame,
    edges: DataFrame,
    new_edges: DataFrame,
    max_level: int = 10,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """The rows that ``new_edges`` add to ``known``, or whose ``min_level`` they lower.

    ``known`` is the complete :func:`reach` of ``sources`` over the edges
    before; ``edges`` are those edges and may hold new ones already. Only what
    changes is walked: a new edge is joined to the nodes known to reach it, and
    each further step starts at the rows that the last one added or lowered.
    A row can come more than once; the lowest ``min_level`` holds.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "extend-reach")
    named = lambda df: (
        df.select(F.col("table_name").alias("_from"), F.col("upstream_table_name").alias("_to"))
        .where(F.col("_from").isNotNull() & F.col("_to").isNotNull()).distinct()
    )
    pair = ["source", "node"]
    new = scratch.table(named(new_edges), "new")
    every = scratch.table(named(edges).unionByName(new).distinct(), "edges")
    small = {id(e): fits_broadcast(e, broadcast_rows) for e in (new, every)}
    starts = sources.select("source").where(F.col("source").isNotNull()).distinct()
    frontier = known.select(*pair, "min_level").unionByName(starts.select("source", F.col("source").alias("node"), F.lit(0).alias("min_level")))
    paths = []
    for step in range(max_level):
        e = every if step else new
        found = (
            _join_edges(frontier.where(F.col("min_level") < max_level), e, "node", "_from", small[id(e)])
            .groupBy("source", F.col("_to").alias("node")).agg((F.min("min_level") + 1).alias("min_level"))
        )
        before = known.select(*pair, "min_level")
        if paths:
            before = before.unionByName(spark.read.schema(REACH_SCHEMA).parquet(*paths))
        before = before.groupBy(*pair).agg(F.min("min_level").alias("_before"))
        better = found.join(shuffled(before), pair, "left").where(F.col("_before").isNull() | (F.col("min_level") < F.col("_before")))
        paths.append(scratch.write(better.select(*pair, "min_level"), f"step{step + 1:02d}"))
        frontier = spark.read.schema(REACH_SCHEMA).parquet(paths[-1])
        if is_empty(frontier):
            break
    return spark.read.schema(REACH_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], REACH_SCHEMA)
