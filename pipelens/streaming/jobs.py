"""Streaming jobs over landed tables that keep growing.

Each job reads a landed table as a Structured Streaming file source. Every
micro-batch is reduced to the rows that can still matter (its latest response
per job, its distinct edges) and appended to a plain Parquet folder; reading
reduces the folder by the same rule. The rules (latest, earliest, largest,
distinct) give the same result in any order and for repeated rows, so late
rows and batches that are delivered again after a stop change nothing.

Each ``run_*`` function takes explicit source, table and checkpoint locations
and processes what is available (``availableNow``); the ``stream_*``
functions run one over a table folder into fresh locations under the
session's checkpoint folder and return the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipelens import schemas
from pipelens.operators.edges import extract_edges
from pipelens.operators.latest import earliest_by, latest_by, latest_rows
from pipelens.operators.traversal import REACH_SCHEMA, extend_reach
from pipelens.plans import export as X
from pipelens.plans.lineage import MAX_LEVEL, distinct_roots
from pipelens.sinks.config_files import write_documents
from pipelens.sources.tables import read_table_stream
from pipelens.storage import Scratch

LATEST = ["fetched_at", "request_id"]
DETAIL_COLUMNS = ["pipeline_name", "request_id", "fetched_at", "status_code", "body"]
FIRST_SEEN = "pipeline_name string, first_fetched_at timestamp, first_request_id bigint"
HOURLY = "window_start timestamp, status_class string, responses bigint"
BATCH_REACH = f"{REACH_SCHEMA}, batch bigint"
OUTCOMES = (
    "project_name string, pipeline_name string, fetched_at timestamp, request_id bigint, "
    "object_key string, document string, status_code int, reason string"
)


def _appended(stream: DataFrame, rows: Callable[[DataFrame], DataFrame], table_root: str, schema, checkpoint: str, mode: str = "append") -> DataFrame:
    """Append ``rows(batch)`` of every available batch to the folder ``table_root``; return all its rows."""
    spark = stream.sparkSession
    spark.createDataFrame([], schema).write.mode("append").parquet(table_root)
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(lambda df, _: rows(df).write.mode("append").parquet(table_root))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(table_root)


def run_lineage_edges(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    """Keep the distinct edge table current while metadata versions arrive."""
    stream = read_table_stream(spark, source_dir, "pipeline_metadata", max_files_per_trigger)
    return _appended(stream, extract_edges, table_root, schemas.EDGES, checkpoint).distinct()


def run_lineage_closure(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    table_root: str,
    checkpoint: str,
    max_level: int = MAX_LEVEL,
    max_files_per_trigger=None,
) -> DataFrame:
    """Upstream tables of each start table, kept up to date while metadata versions arrive.

    Start tables are read whole from ``data_dir``; metadata streams from
    ``source_dir``. Each batch walks only from its own edges on, and appends
    the edges and the pairs it adds or shortens under ``table_root``. Pairs
    carry their batch's number: a batch that is delivered again after a stop
    builds on the batches before it, never on its own half-written rows. So
    ``table_root`` and ``checkpoint`` belong together, for one list of start
    tables. Returns :func:`stored_closure`.
    """
    edges_root, reach_root = f"{table_root}/edges", f"{table_root}/reach"
    spark.createDataFrame([], schemas.EDGES).write.mode("append").parquet(edges_root)
    spark.createDataFrame([], BATCH_REACH).write.mode("append").parquet(reach_root)
    scratch = Scratch(spark, "stream-closure")
    roots = scratch.table(distinct_roots(spark, data_dir).select(F.col("root_table").alias("source")), "roots")

    def handle(batch: DataFrame, number: int) -> None:
        new = scratch.table(extract_edges(batch), "edges")
        edges = spark.read.schema(schemas.EDGES).parquet(edges_root)
        known = spark.read.schema(BATCH_REACH).parquet(reach_root).where(F.col("batch") < number)
        added = extend_reach(known, roots, edges, new, max_level)
        added.withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(reach_root)
        new.write.mode("append").parquet(edges_root)

    stream = read_table_stream(spark, source_dir, "pipeline_metadata", max_files_per_trigger)
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return stored_closure(spark, table_root)


def stored_closure(spark: SparkSession, table_root: str) -> DataFrame:
    """The pairs stored by :func:`run_lineage_closure`, each with its fewest steps."""
    rows = spark.read.schema(BATCH_REACH).parquet(f"{table_root}/reach")
    return rows.groupBy(F.col("source").alias("root_table"), F.col("node").alias("upstream_table")).agg(F.min("min_level").alias("min_level"))


def run_latest_configs(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    """Latest config response per job, whatever order the responses arrive in."""
    stream = read_table_stream(spark, source_dir, "detail_responses", max_files_per_trigger)
    latest = lambda df: latest_by(df, "pipeline_name", LATEST, schemas.DETAIL_RESPONSES.fieldNames())
    rows = _appended(stream, latest, table_root, schemas.DETAIL_RESPONSES, checkpoint)
    return latest_rows(rows, "pipeline_name", LATEST, "request_id").select(*DETAIL_COLUMNS)


def run_first_seen_jobs(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    """First fetch of every job name; a late row with an earlier fetch moves it back."""
    first = lambda df: earliest_by(df, "pipeline_name", ["first_fetched_at", "first_request_id"])
    named = lambda df: df.select(
        "pipeline_name", F.col("fetched_at").alias("first_fetched_at"), F.col("request_id").alias("first_request_id")
    )
    stream = read_table_stream(spark, source_dir, "detail_responses", max_files_per_trigger)
    return first(_appended(stream, lambda df: first(named(df)), table_root, FIRST_SEEN, checkpoint))


def status_class(code) -> F.Column:
    return F.concat(F.floor(F.col(code) / 100).cast("int").cast("string"), F.lit("xx"))


def run_failure_counts_hourly(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    """Distinct responses per UTC hour and status class, counting late rows and repeated landings once.

    Deduplication by ``request_id`` and the hourly counts are Structured
    Streaming state (no watermark, since every late row must still count).
    Counts only grow, so the largest stored one is the current one.
    """
    stream = read_table_stream(spark, source_dir, "detail_responses", max_files_per_trigger)
    counts = (
        stream.dropDuplicates(["request_id"])
        .groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), status_class("status_code").alias("status_class"))
        .agg(F.count(F.lit(1)).alias("responses"))
    )
    rows = _appended(counts, lambda df: df, table_root, HOURLY, checkpoint, "update")
    return rows.groupBy("window_start", "status_class").agg(F.max("responses").alias("responses"))


def run_export_configs(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    files_root: str,
    state_root: str,
    checkpoint: str,
    org: str = X.ORG,
    environment: str = X.ENVIRONMENT,
    size: int | None = X.PAGE_SIZE,
    max_files_per_trigger=None,
) -> DataFrame:
    """Continuous export: rewrite a job's file whenever a newer config response of it arrives.

    Projects and listings are read whole from ``data_dir``; config responses
    stream from ``source_dir``. Per batch, the listed jobs with a response newer
    than any before are evaluated again: documents are written to
    ``<files_root>/<object_key>``, and each job's outcome, a document or the
    reason of its reject, is appended to ``state_root``. A job whose latest
    response is rejected keeps its last good file. Jobs without any response are
    recorded before the first batch. Returns :func:`export_outcomes`.
    """
    scratch = Scratch(spark, "stream-export")
    cands = scratch.table(X.candidates(spark, data_dir, org, environment, size), "candidates")
    key = ["project_name", "pipeline_name"]

    def outcomes(responses: DataFrame) -> DataFrame:
        newest = latest_by(responses, "pipeline_name", LATEST, schemas.DETAIL_RESPONSES.fieldNames())
        known = spark.read.schema(OUTCOMES).parquet(state_root).groupBy(*key).agg(F.max(F.struct(*LATEST)).alias("known"))
        listed = cands.join(newest.select("pipeline_name", *LATEST), "pipeline_name").join(known, key, "left")
        newer = listed.where(F.coalesce(F.struct(*LATEST) >= F.col("known"), F.lit(True)))
        done = X.evaluate(newer.select(*key), newest).join(newer.select(*key, *LATEST), key)
        good = F.when(F.col("reason").isNull(), X.object_key("project_name", "pipeline_name"))
        return done.select(*key, *LATEST, good.alias("object_key"), "document", F.col("status_code").cast("int"), "reason")

    def handle(responses: DataFrame) -> DataFrame:
        done = scratch.table(outcomes(responses), "outcomes")
        write_documents(done.where("reason is null"), files_root)
        return done

    stream = read_table_stream(spark, source_dir, "detail_responses", max_files_per_trigger)
    unfetched = X.rejects(X.evaluate(cands, spark.createDataFrame([], schemas.DETAIL_RESPONSES)))
    unfetched.write.mode("append").parquet(state_root)
    _appended(stream, handle, state_root, OUTCOMES, checkpoint)
    return export_outcomes(spark, state_root)


def export_outcomes(spark: SparkSession, state_root: str) -> DataFrame:
    """Per listed job, the outcome of its latest response: ``object_key`` and ``document``, or ``status_code`` and ``reason``."""
    rows = spark.read.schema(OUTCOMES).parquet(state_root)
    return latest_rows(rows, ["project_name", "pipeline_name"], LATEST, "request_id").drop(*LATEST)


def _fresh(spark, job):
    s = Scratch(spark, job)
    return s, f"{s.path}/table", f"{s.path}/checkpoint"


def stream_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge table kept current by streaming the metadata export."""
    _, table, ckpt = _fresh(spark, "stream-edges")
    return run_lineage_edges(spark, data_dir, table, ckpt)


def stream_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream tables of each start table within 10 levels, kept up to date on the stream of metadata."""
    _, table, ckpt = _fresh(spark, "stream-closure")
    return run_lineage_closure(spark, data_dir, data_dir, table, ckpt)


def stream_latest_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest config response per job, maintained on the stream of config responses."""
    _, table, ckpt = _fresh(spark, "stream-latest")
    return run_latest_configs(spark, data_dir, table, ckpt)


def stream_first_seen_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job names with their first fetch, maintained on the stream of config responses."""
    _, table, ckpt = _fresh(spark, "stream-first-seen")
    return run_first_seen_jobs(spark, data_dir, table, ckpt)


def stream_failure_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly response counts per status class, computed on the stream."""
    _, table, ckpt = _fresh(spark, "stream-hourly")
    return run_failure_counts_hourly(spark, data_dir, table, ckpt)


def stream_export_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot store maintained by the continuous export."""
    s, _, ckpt = _fresh(spark, "stream-export")
    done = run_export_configs(spark, data_dir, data_dir, f"{s.path}/files", f"{s.path}/state", ckpt)
    return done.where("reason is null").select(*X.EXPORT_COLUMNS)

