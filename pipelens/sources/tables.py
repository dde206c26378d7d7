"""Readers for the landed tables, always with their explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipelens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed table ``name`` as a stream of newly arriving Parquet files.

    ``data_dir/name.parquet`` may be a single file or a folder that receives new
    files; the last character is matched as a glob class so that both work with
    Spark's file stream source.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
