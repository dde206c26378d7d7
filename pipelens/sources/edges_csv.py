"""The lineage tool's edge export: headered CSV files with ``tgt`` and ``src`` columns.

Columns are selected by header name, every value is read as text (no type
inference), and other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_edges_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """``(table_name, upstream_table_name)`` from headered CSV files at ``path``, one row per CSV row."""
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    return raw.select(F.col("tgt").alias("table_name"), F.col("src").alias("upstream_table_name"))


def edge_issue(tgt: str = "table_name", src: str = "upstream_table_name") -> Column:
    """First problem that keeps a row from being a clean edge, or NULL.

    ``null_name`` (a NULL or empty name), ``padded`` (leading or trailing white
    space), ``no_namespace`` (no '.'), ``self_loop`` (equal names, exact text).
    """
    t, s = F.col(tgt), F.col(src)
    blank = t.isNull() | s.isNull() | (t == "") | (s == "")
    padded = t.rlike(r"^\s|\s$") | s.rlike(r"^\s|\s$")
    no_ns = ~t.contains(".") | ~s.contains(".")
    return (
        F.when(blank, "null_name")
        .when(padded, "padded")
        .when(no_ns, "no_namespace")
        .when(t == s, "self_loop")
    )


def flag_edges(edges: DataFrame) -> DataFrame:
    """Add the ``issue`` column to a ``(table_name, upstream_table_name)`` DataFrame."""
    return edges.select("table_name", "upstream_table_name", edge_issue().alias("issue"))


def split_clean(flagged: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rows with an issue to ``quarantine_path`` (which must not exist yet) and return the clean edges."""
    flagged.where(F.col("issue").isNotNull()).write.parquet(quarantine_path)
    return flagged.where(F.col("issue").isNull()).drop("issue")
