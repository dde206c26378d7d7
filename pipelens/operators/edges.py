"""Table-to-upstream edges derived from pipeline metadata.

A metadata row takes part when its observed or declared outputs are not NULL
(an empty array passes). Its target is the name of the *first* observed
output; further outputs and the declared outputs are never read. Every
observed input gives one candidate edge ``target -> input``. Self-loops
(exact text) and edges whose upstream namespace matches an exclusion pattern
are dropped; exclusion cuts the edge without bridging it.

The whole extraction is one lazy plan: scan -> filter -> generate -> filter ->
hash aggregate. The only shuffle is the final DISTINCT, whose partial
aggregation runs before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipelens.functions.refs import first_ref_name, matches_any, namespace, ref_name

# Namespaces of staging and sandbox tables in this catalog, as SQL LIKE patterns.
DEFAULT_EXCLUDED_NAMESPACES = ("fin_sandbox%", "fin_stg%")


def has_outputs(meta: DataFrame) -> DataFrame:
    """Rows whose observed or declared outputs are not NULL; an empty array passes."""
    return meta.where(
        F.col("pipelineobservedlineageoutputs").isNotNull() | F.col("pipelinedeclaredlineageoutputs").isNotNull()
    )


def candidate_edges(meta: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per observed input of each participating row: ``(table_name, upstream_table_name, upstream_namespace)``.

    ``keep`` names columns of the row that each of its candidates carries along.
    Only candidates with a non-NULL target and upstream that differ as exact
    text are returned; the namespace test is left to the caller.
    """
    rows = has_outputs(meta).select(
        *keep, first_ref_name("pipelineobservedlineageoutputs").alias("table_name"),
        F.explode("pipelineobservedlineageinputs").alias("input_ref"),
    )
    cands = rows.select(*keep, "table_name", ref_name("input_ref").alias("upstream_table_name"))
    return cands.where(
        F.col("table_name").isNotNull()
        & F.col("upstream_table_name").isNotNull()
        & (F.col("table_name") != F.col("upstream_table_name"))
    ).withColumn("upstream_namespace", namespace("upstream_table_name"))


def extract_edges(
    meta: DataFrame,
    excluded_namespaces=DEFAULT_EXCLUDED_NAMESPACES,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Distinct ``(table_name, upstream_table_name)`` edges of the metadata.

    ``targets`` (a one-column DataFrame of lower-case names) keeps only edges
    whose lower-cased target is one of them; the target keeps its own case.
    """
    cands = candidate_edges(meta).where(~matches_any(F.col("upstream_namespace"), excluded_namespaces))
    edges = cands.select("table_name", "upstream_table_name")
    if targets is not None:
        names = targets.select(F.col(targets.columns[0]).alias("_target")).distinct()
        edges = edges.join(names, F.lower(edges.table_name) == names._target, "left_semi")
    return edges.distinct()


def excluded_edges(meta: DataFrame, excluded_namespaces=DEFAULT_EXCLUDED_NAMESPACES) -> DataFrame:
    """Distinct candidate edges that the namespace exclusion removes, with the upstream namespace."""
    cands = candidate_edges(meta).where(matches_any(F.col("upstream_namespace"), excluded_namespaces))
    return cands.select("table_name", "upstream_table_name", "upstream_namespace").distinct()
