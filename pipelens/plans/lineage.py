"""Lineage jobs: edge extraction, the multi-root lineage report and graph summaries.

Every job reads the metadata export (and the start list where it needs one)
from ``data_dir`` and returns a lazy DataFrame; traversals write one scratch
table per level under the session's checkpoint folder.
"""

from __future__ import annotations

import sys
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from pipelens import schemas
from pipelens.functions.refs import matches_any, namespace, ref_name
from pipelens.operators import edges as edge_ops
from pipelens.operators.sequence import with_previous
from pipelens.operators.traversal import reach, report_rows, walk_levels
from pipelens.plans.metadata import current_versions, read_metadata
from pipelens.sinks.lineage_csv import write_lineage_csv
from pipelens.sources.edges_csv import flag_edges, read_edges_csv_files, split_clean
from pipelens.sources.seeds import seeds_frame
from pipelens.sources.tables import read_table

MAX_LEVEL = 10
# Shared calendar dimension: the default table of the impact analysis.
IMPACT_TABLE = "ref_dwh.dim_calendar"
# Start of the period that the lineage review covers.
REVIEW_SINCE = "2026-08-01T00:00:00+00:00"

LINEAGE = ("root_table", "intermediate_table", "upstream_table", "level")


def lineage_edges(spark: SparkSession, data_dir: str, excluded=edge_ops.DEFAULT_EXCLUDED_NAMESPACES) -> DataFrame:
    return edge_ops.extract_edges(read_metadata(spark, data_dir), excluded)


def start_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "start_tables")


def distinct_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return start_tables(spark, data_dir).select("root_table").where(F.col("root_table").isNotNull()).distinct()


def extract_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct table -> upstream edges of all metadata versions, without self-loops or staging upstreams."""
    return lineage_edges(spark, data_dir)


def extract_start_target_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose lower-cased target is one of the start tables (the target keeps its case)."""
    targets = start_tables(spark, data_dir).select("root_table")
    return edge_ops.extract_edges(read_metadata(spark, data_dir), targets=targets)


def excluded_edge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate edges removed by the namespace exclusion, i.e. where staging or sandbox tables cut lineage."""
    return edge_ops.excluded_edges(read_metadata(spark, data_dir))


def current_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the current metadata version of each pipeline only."""
    return edge_ops.extract_edges(current_versions(read_metadata(spark, data_dir)))


def edge_periods(meta: DataFrame, excluded_namespaces=edge_ops.DEFAULT_EXCLUDED_NAMESPACES) -> DataFrame:
    """``(table_name, upstream_table_name, valid_from, valid_to)``: when each edge held, ``valid_to`` excluded.

    A metadata version holds until the next one of its pipeline. Each version
    adds one to its edges when it starts and takes it back when it ends, so
    versions that follow each other with the same edge cancel out while they
    are summed up, before any sequence is put in order. What is left of an edge
    are the instants at which its number of versions changes.
    """
    edge, version = ["table_name", "upstream_table_name"], ("pipeline_id", "exported_at")
    instants = meta.select(*version).distinct().withColumn("at", F.col("exported_at"))
    ends = with_previous(instants, "pipeline_id", ["exported_at"], "at", "exported_at").where("previous is not null")
    ends = ends.select("pipeline_id", F.col("previous").alias("exported_at"), F.col("at").alias("until"))
    candidates = edge_ops.candidate_edges(meta, version)
    given = candidates.where(~matches_any(F.col("upstream_namespace"), excluded_namespaces)).select(*version, *edge).distinct()
    change = F.array(F.struct(F.col("exported_at").alias("at"), F.lit(1).alias("by")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("by")))
    changes = given.join(ends, list(version), "left").select(*edge, F.inline(change)).where("at is not null")
    changes = changes.groupBy(*edge, "at").agg(F.sum("by").alias("by")).where("by != 0")
    in_order = Window.partitionBy(*edge).orderBy("at")
    counted = changes.withColumn("held", F.sum("by").over(in_order))
    turns = counted.where("held = 0 or held = by").withColumn("valid_to", F.lead("at").over(in_order))
    return turns.where("held > 0").select(*edge, F.col("at").alias("valid_from"), "valid_to")


def edges_at(periods: DataFrame, instant: str) -> DataFrame:
    """The edges of :func:`edge_periods` that hold at ``instant``, an ISO text; they can feed any report."""
    at = F.lit(datetime.fromisoformat(instant))
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return periods.where(held).select("table_name", "upstream_table_name")


def edge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lineage edge with the periods in which a then current metadata version gave it."""
    return edge_periods(read_metadata(spark, data_dir))


def _walks(spark, data_dir, max_level=MAX_LEVEL):
    return walk_levels(lineage_edges(spark, data_dir), distinct_roots(spark, data_dir), max_level)


def lineage_walk_counts(spark: SparkSession, data_dir: str, max_level: int = MAX_LEVEL) -> DataFrame:
    """Each distinct lineage row once, with the number of walks (over all start rows) that produce it."""
    walks = _walks(spark, data_dir, max_level)
    starts = start_tables(spark, data_dir).groupBy("root_table").agg(F.count(F.lit(1)).alias("_starts"))
    return walks.join(starts, "root_table").select(
        "root_table", "intermediate_table", "upstream_table", "level", (F.col("walks") * F.col("_starts")).alias("walks")
    )


def lineage_rows(spark: SparkSession, data_dir: str, max_level: int = MAX_LEVEL) -> DataFrame:
    """The lineage bag with the start position: one row per walk and start row."""
    walks = _walks(spark, data_dir, max_level)
    return report_rows(walks, start_tables(spark, data_dir))


def report_columns(rows: DataFrame) -> DataFrame:
    """Name the lineage columns as the CSV report shows them."""
    names = schemas.REPORT_COLUMNS
    return rows.select(
        F.col("root_table").alias(names[0]),
        F.col("intermediate_table").alias(names[1]),
        F.col("upstream_table").alias(names[2]),
        F.col("level").cast("long").alias(names[3]),
    )


def lineage_report(spark: SparkSession, data_dir: str, max_level: int = MAX_LEVEL) -> DataFrame:
    """The lineage report: what each start table depends on, up to ``max_level`` levels back."""
    return report_columns(lineage_rows(spark, data_dir, max_level))


def lineage_of(edges: DataFrame, starts, max_level: int = MAX_LEVEL) -> DataFrame:
    """The lineage bag of ``starts`` (a list of table names, or ``start_pos, root_table`` rows) over any edge table."""
    starts = seeds_frame(edges.sparkSession, starts)
    return report_rows(walk_levels(edges, starts, max_level), starts)


def csv_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lineage-tool edges as they are; repeated rows are separate edges."""
    csv = read_table(spark, data_dir, "immediate_lineage")
    return csv.select(F.col("tgt").alias("table_name"), F.col("src").alias("upstream_table_name"))


def lineage_report_from_csv_edges(spark: SparkSession, data_dir: str, max_level: int = MAX_LEVEL) -> DataFrame:
    """The lineage report of the start tables over the lineage tool's edges instead of the metadata's."""
    return lineage_of(csv_edges(spark, data_dir), start_tables(spark, data_dir), max_level).select(*LINEAGE)


def upstream_lineage_single_root(spark: SparkSession, data_dir: str, table: str | None = None, max_level: int = MAX_LEVEL) -> DataFrame:
    """The lineage report of one table; by default the first start table that has lineage."""
    edges = lineage_edges(spark, data_dir)
    if table is not None:
        return lineage_of(edges, [table], max_level).select(*LINEAGE)
    known = edges.select(F.col("table_name").alias("root_table")).distinct()
    first = start_tables(spark, data_dir).join(known, "root_table", "left_semi").orderBy("start_pos").limit(1)
    return lineage_of(edges, first.select("start_pos", "root_table"), max_level).select(*LINEAGE)


def run_lineage_report(
    spark: SparkSession,
    data_dir: str,
    out_path: str,
    max_level: int = MAX_LEVEL,
    mode: str = "append",
    single_file: bool = False,
    edges_csv: str | None = None,
    tables: list[str] | None = None,
) -> None:
    """Write the lineage report as CSV to ``out_path``.

    The edges come from the pipeline metadata, or from the lineage tool's
    headered CSV files at ``edges_csv``. The report covers the start tables,
    or just ``tables``.
    """
    edges = read_edges_csv_files(spark, edges_csv) if edges_csv else lineage_edges(spark, data_dir)
    starts = tables if tables else start_tables(spark, data_dir)
    write_lineage_csv(lineage_of(edges, starts, max_level), out_path, mode, single_file)


def read_edges_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lineage-tool edges, one row per landed row, with the first issue that keeps it from being clean."""
    return flag_edges(csv_edges(spark, data_dir))


def clean_csv_edges(spark: SparkSession, data_dir: str, quarantine_path: str) -> DataFrame:
    """Clean lineage-tool edges; rows with an issue are written to ``quarantine_path``."""
    return split_clean(read_edges_csv(spark, data_dir), quarantine_path)


def _closure(spark, data_dir, max_level=MAX_LEVEL):
    roots = distinct_roots(spark, data_dir).select(F.col("root_table").alias("source"))
    return reach(lineage_edges(spark, data_dir), roots, max_level)


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct upstream tables of each start table within 10 levels, with the shortest distance."""
    return _closure(spark, data_dir).select(
        F.col("source").alias("root_table"), F.col("node").alias("upstream_table"), F.col("min_level").cast("int")
    )


def start_table_lineage_changes(spark: SparkSession, data_dir: str, since: str = REVIEW_SINCE) -> DataFrame:
    """Upstream tables that each start table gained or lost since ``since``, for periodic reviews.

    Compares what the current metadata versions reach with what the versions
    current just before ``since`` reached; ``min_level`` is the distance in
    the state that has the table.
    """
    meta = read_metadata(spark, data_dir)
    roots = distinct_roots(spark, data_dir).select(F.col("root_table").alias("source"))
    before = meta.where(F.col("exported_at") < F.lit(datetime.fromisoformat(since)))

    def reached(rows, level):
        found = reach(edge_ops.extract_edges(current_versions(rows)), roots, MAX_LEVEL)
        return found.select(
            F.col("source").alias("root_table"), F.col("node").alias("upstream_table"), F.col("min_level").cast("int").alias(level)
        )

    both = reached(before, "_old").join(reached(meta, "_new"), ["root_table", "upstream_table"], "full")
    return both.where(F.col("_old").isNull() | F.col("_new").isNull()).select(
        "root_table",
        "upstream_table",
        F.when(F.col("_old").isNull(), "gained").otherwise("lost").alias("change"),
        F.coalesce("_old", "_new").alias("min_level"),
    )


def bridge_excluded_tables(spark: SparkSession, data_dir: str, excluded=edge_ops.DEFAULT_EXCLUDED_NAMESPACES) -> DataFrame:
    """Each table's nearest upstreams outside the excluded namespaces, with the number of excluded tables in between.

    The lineage report stops at staging and sandbox tables; this search passes
    through them, however many there are, and stops at the first other table.
    A marker in front of each name keeps it from going on: only excluded
    tables have the same marker as an upstream and as a table with upstreams.
    """
    def marked(name, otherwise):
        return F.concat(F.when(matches_any(namespace(name), excluded), "-").otherwise(otherwise), F.col(name))

    edges = edge_ops.candidate_edges(read_metadata(spark, data_dir)).select(
        marked("table_name", "<").alias("table_name"), marked("upstream_table_name", ">").alias("upstream_table_name")
    )
    sources = edges.where(F.col("table_name").startswith("<")).select(F.col("table_name").alias("source"))
    found = reach(edges, sources, sys.maxsize).where(F.col("node").startswith(">"))
    return found.select(
        F.expr("substr(source, 2)").alias("table_name"),
        F.expr("substr(node, 2)").alias("upstream_table_name"),
        (F.col("min_level") - 1).cast("int").alias("bridged"),
    ).where(F.col("table_name") != F.col("upstream_table_name"))


def leaf_sources_per_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reachable tables without an upstream of their own: the original sources of each start table."""
    closure = lineage_closure(spark, data_dir)
    targets = lineage_edges(spark, data_dir).select(F.col("table_name").alias("upstream_table")).distinct()
    return closure.join(targets, "upstream_table", "left_anti").select(
        "root_table", F.col("upstream_table").alias("source_table"), "min_level"
    )


def downstream_impact(spark: SparkSession, data_dir: str, table: str = IMPACT_TABLE) -> DataFrame:
    """Every table that depends on ``table`` within 10 levels, its distance and whether it is a start table."""
    src = spark.createDataFrame([(table,)], "source string")
    hits = reach(lineage_edges(spark, data_dir), src, MAX_LEVEL, reverse=True).where(F.col("node") != F.lit(table))
    starts = distinct_roots(spark, data_dir).select(F.col("root_table").alias("node"), F.lit(True).alias("_start"))
    return hits.join(starts, "node", "left").select(
        F.col("node").alias("table_name"),
        F.col("min_level").cast("int").alias("distance"),
        F.coalesce("_start", F.lit(False)).alias("is_start"),
    )


def table_degrees(edges: DataFrame) -> DataFrame:
    """Per table name: number of direct upstreams and number of direct dependents."""
    out = edges.select(F.col("table_name").alias("name"), F.lit(1).alias("u"), F.lit(0).alias("d"))
    inc = edges.select(F.col("upstream_table_name").alias("name"), F.lit(0).alias("u"), F.lit(1).alias("d"))
    return out.unionByName(inc).groupBy("name").agg(
        F.sum("u").cast("long").alias("n_upstreams"), F.sum("d").cast("long").alias("n_dependents")
    )


def table_degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, how many direct upstreams it reads and how many tables read it."""
    return table_degrees(lineage_edges(spark, data_dir)).withColumnRenamed("name", "table_name")


def table_impact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table with its direct and transitive (10 levels) dependent counts."""
    edges = lineage_edges(spark, data_dir)
    degrees = table_degrees(edges)
    sources = degrees.select(F.col("name").alias("source"))
    deps = (
        reach(edges, sources, MAX_LEVEL, reverse=True)
        .where(F.col("node") != F.col("source"))
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("dependents"))
    )
    return degrees.join(deps, degrees.name == deps.source, "left").select(
        F.col("name").alias("table_name"),
        F.col("n_dependents").alias("direct_dependents"),
        F.coalesce("dependents", F.lit(0)).cast("long").alias("dependents"),
    )


def depth_cut_roots(spark: SparkSession, data_dir: str, max_level: int = MAX_LEVEL) -> DataFrame:
    """Start tables with walks of exactly ``max_level`` steps that could continue: the report cuts them."""
    edges = lineage_edges(spark, data_dir)
    walks = walk_levels(edges, distinct_roots(spark, data_dir), max_level)
    last = walks.where(F.col("level") == max_level)
    has_more = edges.select(F.col("table_name").alias("upstream_table")).distinct()
    return (
        last.join(has_more, "upstream_table", "left_semi")
        .groupBy("root_table")
        .agg(F.sum("walks").cast("long").alias("cut_walks"))
        .where(F.col("cut_walks") > 0)
    )


def lineage_depth_per_root(spark: SparkSession, data_dir: str, max_level: int = MAX_LEVEL) -> DataFrame:
    """Per distinct start table: deepest level, number of walks and number of distinct upstream tables."""
    walks = _walks(spark, data_dir, max_level)
    per_root = walks.groupBy("root_table").agg(
        F.max("level").cast("int").alias("max_level"),
        F.sum("walks").cast("long").alias("walks"),
        F.count_distinct("upstream_table").alias("distinct_upstreams"),
    )
    roots = distinct_roots(spark, data_dir)
    return roots.join(per_root, "root_table", "left").select(
        "root_table",
        F.coalesce("max_level", F.lit(0)).alias("max_level"),
        F.coalesce("walks", F.lit(0)).cast("long").alias("walks"),
        F.coalesce("distinct_upstreams", F.lit(0)).cast("long").alias("distinct_upstreams"),
    )


def start_table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every start row: duplicate, has_lineage, leaf, case_only or unknown."""
    edges = lineage_edges(spark, data_dir)
    starts = start_tables(spark, data_dir)
    names = (
        edges.select(F.col("table_name").alias("name"), F.lit(1).alias("t"), F.lit(0).alias("u"))
        .unionByName(edges.select(F.col("upstream_table_name").alias("name"), F.lit(0).alias("t"), F.lit(1).alias("u")))
        .groupBy("name")
        .agg(F.max("t").alias("is_target"), F.max("u").alias("is_upstream"))
    )
    lowered = names.select(F.lower("name").alias("lname")).distinct().withColumn("_any_case", F.lit(True))
    first = starts.groupBy("root_table").agg(F.min("start_pos").alias("_first"))
    s = (
        starts.join(first, "root_table", "left")
        .join(names, starts.root_table == names.name, "left")
        .join(lowered, F.lower(starts.root_table) == lowered.lname, "left")
    )
    status = (
        F.when(F.col("start_pos") > F.col("_first"), "duplicate")
        .when(F.col("is_target") == 1, "has_lineage")
        .when(F.col("is_upstream") == 1, "leaf")
        .when(F.col("_any_case"), "case_only")
        .otherwise("unknown")
    )
    return s.select("start_pos", "root_table", status.alias("status"))


def _folded(name):
    """Each letter's simple lower case; ``F.lower`` alone lengthens one letter and treats a final sigma apart."""
    return F.lower(F.translate(name, "\u0130\u03a3", "i\u03c3"))


def case_mismatch_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream names that match no table name exactly but do when letter case is ignored."""
    edges = lineage_edges(spark, data_dir)
    targets = edges.select(F.col("table_name").alias("matching_table_name")).distinct()
    ups = edges.select("upstream_table_name").distinct()
    orphans = ups.join(targets, ups.upstream_table_name == targets.matching_table_name, "left_anti")
    return orphans.join(targets, _folded(orphans.upstream_table_name) == _folded(targets.matching_table_name)).select(
        "upstream_table_name", "matching_table_name"
    )


def namespace_dependency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct edges between each pair of namespaces."""
    edges = lineage_edges(spark, data_dir)
    return (
        edges.select(
            namespace("table_name").alias("target_namespace"), namespace("upstream_table_name").alias("upstream_namespace")
        )
        .groupBy("target_namespace", "upstream_namespace")
        .agg(F.count(F.lit(1)).alias("edges"))
    )


def hub_tables_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` tables read directly by the most other tables (ties by name)."""
    edges = lineage_edges(spark, data_dir)
    counts = edges.groupBy(F.col("upstream_table_name").alias("table_name")).agg(
        F.count_distinct("table_name").alias("dependents")
    )
    top = counts.orderBy(F.desc("dependents"), F.asc("table_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("dependents"), F.asc("table_name")))
    return top.select(rank.cast("int").alias("rank"), "table_name", "dependents")


def edge_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges found only in the metadata or only in the lineage-tool CSV export."""
    m = lineage_edges(spark, data_dir).select("table_name", "upstream_table_name", F.lit(1).alias("m"), F.lit(0).alias("c"))
    csv = read_table(spark, data_dir, "immediate_lineage")
    c = csv.where(F.col("tgt").isNotNull() & F.col("src").isNotNull()).select(
        F.col("tgt").alias("table_name"), F.col("src").alias("upstream_table_name"), F.lit(0).alias("m"), F.lit(1).alias("c")
    )
    both = m.unionByName(c).groupBy("table_name", "upstream_table_name").agg(F.max("m").alias("m"), F.max("c").alias("c"))
    return both.where(F.col("m") != F.col("c")).select(
        "table_name", "upstream_table_name", F.when(F.col("m") == 1, "metadata_only").otherwise("csv_only").alias("side")
    )


def missing_lineage_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely missing upstream edges of the metadata lineage, with the evidence for each.

    * ``lineage_tool``: the lineage-tool CSV export records the edge for a table
      that the metadata does give lineage for, but the metadata lacks it
      (names compared after trimming trailing spaces); ``support`` counts the
      CSV rows.
    * ``case_mismatch``: a metadata edge names an upstream that matches no table
      exactly but exactly one table when case is ignored; the suggestion points
      to that table.
    * ``secondary_output``: a pipeline writes more outputs than the first, which
      edge extraction ignores; its inputs are suggested as their upstreams.
      ``support`` counts the pipelines.

    Self-loops and excluded staging or sandbox upstreams are never suggested.
    """
    meta = read_metadata(spark, data_dir)
    edges = edge_ops.extract_edges(meta)
    excluded = edge_ops.DEFAULT_EXCLUDED_NAMESPACES
    targets = edges.select("table_name").distinct()

    csv = read_table(spark, data_dir, "immediate_lineage").select(
        F.rtrim("tgt").alias("table_name"), F.rtrim("src").alias("upstream_table_name")
    )
    from_csv = (
        csv.where(F.col("upstream_table_name").isNotNull())
        .join(targets, "table_name", "left_semi")
        .groupBy("table_name", "upstream_table_name")
        .agg(F.count(F.lit(1)).alias("support"))
        .withColumn("evidence", F.lit("lineage_tool"))
    )

    names = targets.select(F.col("table_name").alias("name"))
    lowered = names.groupBy(F.lower("name").alias("lname")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("name").alias("matching")
    ).where(F.col("_n") == 1)
    orphans = edges.join(names, edges.upstream_table_name == names.name, "left_anti")
    from_case = (
        orphans.join(lowered, F.lower(orphans.upstream_table_name) == lowered.lname)
        .select("table_name", F.col("matching").alias("upstream_table_name"))
        .groupBy("table_name", "upstream_table_name")
        .agg(F.count(F.lit(1)).alias("support"))
        .withColumn("evidence", F.lit("case_mismatch"))
    )

    outs = F.col("pipelineobservedlineageoutputs")
    multi = edge_ops.has_outputs(meta).where(F.size(outs) > 1)
    side = multi.select(
        "pipeline_id",
        F.explode(F.slice(outs, 2, F.size(outs))).alias("out_ref"),
        "pipelineobservedlineageinputs",
    ).select(
        "pipeline_id",
        ref_name("out_ref").alias("table_name"),
        F.explode("pipelineobservedlineageinputs").alias("in_ref"),
    ).select("pipeline_id", "table_name", ref_name("in_ref").alias("upstream_table_name"))
    from_side = (
        side.where(F.col("table_name").isNotNull() & F.col("upstream_table_name").isNotNull())
        .groupBy("table_name", "upstream_table_name")
        .agg(F.count_distinct("pipeline_id").alias("support"))
        .withColumn("evidence", F.lit("secondary_output"))
    )

    allsugg = from_csv.unionByName(from_case).unionByName(from_side)
    return (
        allsugg.where(
            (F.col("table_name") != F.col("upstream_table_name"))
            & ~matches_any(namespace("upstream_table_name"), excluded)
        )
        .join(edges, ["table_name", "upstream_table_name"], "left_anti")
        .select("table_name", "upstream_table_name", "evidence", F.col("support").cast("long"))
    )
