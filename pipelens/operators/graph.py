"""Whole-graph algorithms on an edge table: components, strongly connected components, PageRank.

All three are iterative DataFrame programs: every round is a join and a hash
aggregate over the edge table, and every round (or every few rounds) is
written to the shared checkpoint folder so lineage stays short and a lost
executor costs one round. Vertices are exact, case-sensitive names; "smallest"
means binary string order, which is Unicode code point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipelens.operators.skew import shuffled
from pipelens.storage import Scratch, is_empty


class NotConverged(RuntimeError):
    """A loop reached its limit before its result was stable."""


def _undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    a = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    both = a.unionByName(a.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))).distinct()


def _symmetric(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _fingerprint(df: DataFrame):
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, src: str = "table_name", dst: str = "upstream_table_name", max_rounds: int = 200) -> DataFrame:
    """``(vertex, component_id)`` for every vertex of ``edges``, ignoring direction; the id is the smallest vertex.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) until the edge set stops
    changing; each component then is a star around its smallest vertex. The
    number of rounds grows with the logarithm of the component size, not with
    its diameter.
    """
    scratch = Scratch(edges.sparkSession, "components")
    g = scratch.table(_undirected(edges, src, dst), "edges")
    last = _fingerprint(g)
    for _ in range(max_rounds):
        mins = g.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = g.join(shuffled(mins), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        g = _symmetric(large)
        mins = g.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        smaller = g.join(shuffled(mins), "u").where(F.col("v") < F.col("u")).select(F.col("v").alias("u"), "m")
        own = mins.select("u", "m")
        small = smaller.unionByName(own).where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v"))
        g = scratch.table(_symmetric(small), "small")
        now = _fingerprint(g)
        if now == last:
            break
        last = now
    else:
        raise NotConverged(f"components still change after {max_rounds} rounds")
    return g.groupBy(F.col("u").alias("vertex")).agg(F.least(F.col("u"), F.min("v")).alias("component_id"))


def strongly_connected_components(
    edges: DataFrame, src: str = "table_name", dst: str = "upstream_table_name", max_rounds: int = 1_000_000, trim_passes: int = 1
) -> DataFrame:
    """``(vertex, component_id)`` for every vertex on a directed cycle; the id is the component's smallest vertex.

    1. Trim: drop edges from vertices without incoming edges and into vertices
       without outgoing edges, repeatedly (``trim_passes`` lazily per written
       table); such vertices lie on no cycle.
    2. Colour: propagate the smallest vertex forward along edges until stable;
       a vertex whose colour is itself is the smallest vertex of its component.
    3. Close: walk backwards from each such vertex through edges inside its
       colour; the vertices reached form its component.
    4. Remove the resolved vertices and repeat on the rest.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "scc")
    e = scratch.table(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).distinct(),
        "edges",
    )
    found = []
    for _ in range(max_rounds):
        n = e.count()
        while True:
            trimmed = e
            for _ in range(trim_passes):
                has_in = trimmed.select(F.col("b").alias("a")).distinct()
                has_out = trimmed.select(F.col("a").alias("b")).distinct()
                trimmed = trimmed.join(shuffled(has_in), "a", "left_semi").join(shuffled(has_out), "b", "left_semi").select("a", "b")
            e = scratch.table(trimmed, "trim")
            m = e.count()
            if m == n:
                break
            n = m
        if n == 0:
            break
        colour = scratch.table(
            e.select(F.col("a").alias("v")).union(e.select(F.col("b").alias("v"))).distinct().withColumn("c", F.col("v")),
            "colour",
        )
        for _ in range(max_rounds):
            pushed = e.join(shuffled(colour.withColumnRenamed("v", "a")), "a").groupBy(F.col("b").alias("v")).agg(F.min("c").alias("pc"))
            nxt = colour.join(shuffled(pushed), "v", "left").select(
                "v", F.least(F.col("c"), F.coalesce(F.col("pc"), F.col("c"))).alias("c"), (F.col("pc") < F.col("c")).alias("_chg")
            )
            colour = scratch.table(nxt, "colour")
            if is_empty(colour.where(F.col("_chg"))):
                break
        else:
            raise NotConverged(f"colours still change after {max_rounds} rounds")
        colour = colour.select("v", "c")
        inner = scratch.table(
            e.join(shuffled(colour.select(F.col("v").alias("a"), F.col("c").alias("ca"))), "a")
            .join(shuffled(colour.select(F.col("v").alias("b"), F.col("c").alias("cb"))), "b")
            .where(F.col("ca") == F.col("cb"))
            .select("a", "b", F.col("ca").alias("c")),
            "inner",
        )
        comp = scratch.table(colour.where(F.col("v") == F.col("c")), "closed")
        for _ in range(max_rounds):
            back = inner.join(shuffled(comp.select(F.col("v").alias("b"), "c")), ["b", "c"]).select(F.col("a").alias("v"), "c")
            new = back.join(shuffled(comp.select("v")), "v", "left_anti").distinct()
            if is_empty(new):
                break
            comp = scratch.table(comp.unionByName(new), "closed")
        else:
            raise NotConverged(f"components still grow after {max_rounds} rounds")
        # A vertex between two cycles closes alone: resolved, but on no cycle.
        found.append(comp.join(comp.where(F.col("v") != F.col("c")).select("c").distinct(), "c", "left_semi").select("v", "c"))
        resolved = comp.select("v")
        e = scratch.table(
            e.join(shuffled(resolved.withColumnRenamed("v", "a")), "a", "left_anti")
            .join(shuffled(resolved.withColumnRenamed("v", "b")), "b", "left_anti"),
            "rest",
        )
    else:
        raise NotConverged(f"edges are left after {max_rounds} rounds")
    if not found:
        return spark.createDataFrame([], "vertex string, component_id string")
    allc = found[0]
    for f in found[1:]:
        allc = allc.unionByName(f)
    return allc.select(F.col("v").alias("vertex"), F.col("c").alias("component_id"))


def longest_paths(edges: DataFrame, vertices: DataFrame, max_rounds: int = 1_000_000) -> DataFrame:
    """``(v, total)``: the greatest sum of ``weight`` over the vertices of a path that ends in ``v``.

    ``vertices`` has distinct ``(v, weight)``; ``edges`` has ``(a, b)`` and no
    cycle. Each round hands on only the totals that grew in the last one, so
    there are as many rounds as edges on the longest path.
    """
    scratch = Scratch(edges.sparkSession, "longest-paths")
    e = scratch.table(edges.select("a", "b").distinct(), "edges")
    now = scratch.table(vertices.select("v", "weight", F.col("weight").alias("total"), F.lit(True).alias("grown")), "totals")
    for _ in range(max_rounds):
        grown = now.where("grown").select(F.col("v").alias("a"), "total")
        best = e.join(shuffled(grown), "a").groupBy(F.col("b").alias("v")).agg(F.max("total").alias("before"))
        reached = F.col("weight") + F.col("before")
        now = scratch.table(
            now.join(shuffled(best), "v", "left").select(
                "v", "weight", F.greatest("total", reached).alias("total"), F.coalesce(reached > F.col("total"), F.lit(False)).alias("grown")
            ),
            "totals",
        )
        if is_empty(now.where("grown")):
            return now.select("v", "total")
    raise NotConverged(f"paths still grow after {max_rounds} rounds")


def pagerank(
    edges: DataFrame,
    src: str = "table_name",
    dst: str = "upstream_table_name",
    damping: float = 0.85,
    tol: float = 1e-13,
    chunk: int = 10,
    max_iter: int = 100_000,
    broadcast_rows: int = 20_000,
) -> DataFrame:
    """``(vertex, score)``: PageRank with uniform teleport and dangling mass spread over all vertices.

    The fixed point ``s = (1-d)/N + d (S + D/N)`` is ``s = x / sum(x)`` where
    ``x = 1 + d P^T x``, so the loop iterates ``x`` (no global dangling sum per
    round) and normalises once. ``x`` is exactly 1 for a vertex that no edge
    points to, so only vertices with incoming edges are carried. On the acyclic
    part of a lineage graph the iteration is exact after as many rounds as the
    graph is deep; cycles converge geometrically. Rounds run lazily in groups
    of ``chunk`` between written tables, stopping when the largest relative
    change is below ``tol``. The carried vector is broadcast to the edge scan
    only while its row count is within ``broadcast_rows``, since each of the
    rounds sends it through the driver.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "pagerank")
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    ).distinct()
    outdeg = e.groupBy("a").agg(F.count(F.lit(1)).alias("deg"))
    w = scratch.table(e.join(shuffled(outdeg), "a").select("a", "b", (F.lit(1.0) / F.col("deg")).alias("w")), "weights")
    n_vertices = w.select(F.col("a").alias("v")).union(w.select(F.col("b").alias("v"))).distinct().count()
    targets = w.select(F.col("b").alias("v")).distinct()
    n_targets = targets.count()
    small = n_targets <= broadcast_rows
    d = F.lit(float(damping))

    def step(x):
        xs = F.broadcast(x) if small else shuffled(x)
        s = w.join(xs.withColumnRenamed("v", "a"), "a", "left").groupBy(F.col("b").alias("v")).agg(
            F.sum(F.col("w") * F.coalesce(F.col("x"), F.lit(1.0))).alias("s")
        )
        return s.select("v", (F.lit(1.0) + d * F.col("s")).alias("x"))

    x = targets.withColumn("x", F.lit(1.0))
    done = 0
    while done < max_iter:
        prev = x
        for _ in range(chunk):
            prev, x = x, step(x)
        done += chunk
        both = scratch.table(x.join(shuffled(prev.withColumnRenamed("x", "x0")), "v"), "iterate")
        x = both.select("v", "x")
        change = both.agg(F.max(F.abs(F.col("x") - F.col("x0")) / F.col("x"))).first()[0]
        if change is None or change < tol:
            break
    else:
        raise NotConverged(f"scores still change after {max_iter} rounds")
    total = x.agg(F.sum("x")).first()[0] or 0.0
    total += n_vertices - n_targets
    sources = w.select(F.col("a").alias("v")).distinct().join(targets, "v", "left_anti").withColumn("x", F.lit(1.0))
    return x.unionByName(sources).select(F.col("v").alias("vertex"), (F.col("x") / F.lit(total)).alias("score"))
