"""Start tables (seeds) of a lineage report, from a list or a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipelens import schemas


def seeds_frame(spark: SparkSession, names) -> DataFrame:
    """``(start_pos, root_table)`` from an ordered list of names; a DataFrame is returned as is."""
    if isinstance(names, DataFrame):
        return names
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], schemas.START_TABLES)
