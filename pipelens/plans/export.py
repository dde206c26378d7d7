"""Pipeline config export: one formatted JSON document per kept project and listed job.

The candidates are the pipelines that the latest production page of each kept
project lists (first ``size`` entries). Each takes the latest landed config
response of its pipeline name. A candidate is exported unless a reason
applies, in this order: ``unsafe_name`` (a name that cannot be a path
segment), ``missing_detail`` (never fetched), ``bad_status`` (latest response
failed) and ``invalid_json`` (body is not exactly one JSON value, or repeats a
key). Exports and rejects together cover every candidate exactly once; a bad
response never overwrites a good file.

The whole export is one lazy plan; the only Python is the Arrow-batched
formatter, applied after all JVM-side filters.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipelens.functions.jsonfmt import format_config_json
from pipelens.plans import responses as R
from pipelens.sinks.config_files import REJECTS, documents_written, is_finished, stored_files, write_documents
from pipelens.sources.tables import read_table
from pipelens.storage import Scratch

ORG = "data-fin"
ENVIRONMENT = "PRD"
PAGE_SIZE = 1500
# Split of the landed config responses into a first and a second export run.
RUN_CUTOFF = "2026-07-15T00:00:00+00:00"

EXPORT_COLUMNS = ("project_name", "pipeline_name", "object_key", "document")


def unsafe_name(c) -> F.Column:
    """True for a name that is empty, '.', '..' or contains a path separator."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | c.isin("", ".", "..") | c.contains("/") | c.contains("\\")


def unsafe_name_text(name: str) -> bool:
    """:func:`unsafe_name` for a plain text; hidden names count as unsafe too."""
    return name.startswith((".", "_")) or not name or "/" in name or "\\" in name


def object_key(project, pipeline) -> F.Column:
    """``<project>/<pipeline>.json``, the snapshot file of a pipeline."""
    return F.concat(F.col(project), F.lit("/"), F.col(pipeline), F.lit(".json"))


def candidates(spark: SparkSession, data_dir: str, org=ORG, environment=ENVIRONMENT, size=PAGE_SIZE) -> DataFrame:
    return R.listed_configs(spark, data_dir, org, environment, size)


def evaluate(cands: DataFrame, details: DataFrame, check_status: bool = True) -> DataFrame:
    """Candidates with the latest detail, the reject reason (or NULL) and the formatted document.

    The formatter gets the bodies of candidates that pass every JVM-side check.
    """
    latest = R.latest_detail(details).select(
        "pipeline_name", F.lit(True).alias("_fetched"), "status_code", "body"
    )
    c = cands.join(latest, "pipeline_name", "left")
    early = (
        F.when(unsafe_name("project_name") | unsafe_name("pipeline_name"), "unsafe_name")
        .when(F.col("_fetched").isNull(), "missing_detail")
    )
    if check_status:
        early = early.when(F.col("status_code") >= 400, "bad_status")
    formatted = c.withColumn("_early", early).withColumn("document", format_config_json(F.when(F.col("_early").isNull(), F.col("body"))))
    reason = F.coalesce("_early", F.when(F.col("document").isNull(), "invalid_json"))
    return formatted.select("project_name", "pipeline_name", "status_code", reason.alias("reason"), "document")


def exported(evaluated: DataFrame) -> DataFrame:
    return evaluated.where(F.col("reason").isNull()).select(
        "project_name", "pipeline_name", object_key("project_name", "pipeline_name").alias("object_key"), "document"
    )


def rejects(evaluated: DataFrame) -> DataFrame:
    return evaluated.where(F.col("reason").isNotNull()).select(
        "project_name", "pipeline_name", F.col("status_code").cast("int"), "reason"
    )


def _details(spark, data_dir, since: str | None = None, until: str | None = None):
    """Config responses fetched from ``since`` on and before ``until`` (ISO instants)."""
    details = read_table(spark, data_dir, "detail_responses")
    if since:
        details = details.where(F.col("fetched_at") >= F.lit(datetime.fromisoformat(since)))
    if until:
        details = details.where(F.col("fetched_at") < F.lit(datetime.fromisoformat(until)))
    return details


def export_configs(spark: SparkSession, data_dir: str, org=ORG, environment=ENVIRONMENT, size=PAGE_SIZE) -> DataFrame:
    """One formatted config document per kept project and listed production job."""
    return exported(evaluate(candidates(spark, data_dir, org, environment, size), _details(spark, data_dir)))


def export_config_rejects(spark: SparkSession, data_dir: str, org=ORG, environment=ENVIRONMENT, size=PAGE_SIZE) -> DataFrame:
    """Listed jobs that get no file, with the first reason that applies."""
    return rejects(evaluate(candidates(spark, data_dir, org, environment, size), _details(spark, data_dir)))


def run_export(
    spark: SparkSession,
    data_dir: str,
    root: str,
    org: str = ORG,
    environment: str = ENVIRONMENT,
    size: int | None = PAGE_SIZE,
    check_status: bool = True,
    since: str | None = None,
    until: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Export every config to ``<root>/<project>/<pipeline>.json``; return the rejects, stored beside the files.

    ``since`` and ``until`` limit the config responses that the run sees, so a
    later run over new responses updates the store of earlier ones: it writes
    the files of the keys it exports, unless they hold the same document, and
    touches no other. One job writes the documents and the table of rejects,
    ``<root>/_rejects/<run>``, which becomes visible when all is written.

    A stopped run is restarted by calling it again and ends with the same files
    and rejects as one that was not stopped. Runs get a new name by default;
    called again with the name of a stopped one, a run also cleans up what that
    one left unfinished. A named run that had finished keeps its rejects.
    """
    run = run or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    if unsafe_name_text(run):
        raise ValueError(f"not the name of a run: {run!r}")
    folder = f"{root.rstrip('/')}/{REJECTS}/{run}"
    details = _details(spark, data_dir, since, until)
    ev = evaluate(candidates(spark, data_dir, org, environment, size), details, check_status)
    key = object_key("project_name", "pipeline_name")
    rows = ev.select("project_name", "pipeline_name", F.col("status_code").cast("int"), "reason", key.alias("object_key"), "document")
    finished = is_finished(spark, folder)
    with documents_written(rows, root, folder) as rest:
        if finished:
            rest.write.format("noop").mode("overwrite").save()
        else:
            rest.write.mode("append").parquet(folder)
    # Distinct, since a run stopped while its table became visible leaves rows that its restart writes again.
    return spark.read.schema(rest.schema).parquet(folder).distinct()


def export_files(spark: SparkSession, data_dir: str, cutoff: str = RUN_CUTOFF) -> DataFrame:
    """Export the responses before ``cutoff``, then those from it on, into one new store; list its files and the last rejects."""
    root = f"{Scratch(spark, 'export-files').path}/store"
    run_export(spark, data_dir, root, until=cutoff)
    rejected = run_export(spark, data_dir, root, since=cutoff)
    none = F.lit(None).cast("string")
    files = stored_files(spark, root).select(
        F.lit("file").alias("kind"),
        F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("project_name"),
        F.regexp_extract("path", r"([^/]*?)(\.json)?$", 1).alias("pipeline_name"),
        "path", "content", none.alias("reason"),
    )
    return files.union(
        rejected.select(F.lit("reject"), "project_name", "pipeline_name", none, none, "reason")
    )


def _runs(spark, data_dir, cutoff=RUN_CUTOFF):
    cands = candidates(spark, data_dir)
    old = exported(evaluate(cands, _details(spark, data_dir, until=cutoff)))
    new = exported(evaluate(cands, _details(spark, data_dir, since=cutoff)))
    return old, new


def upsert(old: DataFrame, new: DataFrame, keys=("project_name", "pipeline_name")) -> DataFrame:
    """The store after a new run: every new row, plus old rows whose key the new run did not export."""
    keys = list(keys)
    return new.unionByName(old.join(new.select(*keys), keys, "left_anti"))


def snapshot_upsert(spark: SparkSession, data_dir: str, cutoff: str = RUN_CUTOFF) -> DataFrame:
    """Snapshot store after exporting responses before ``cutoff`` and then those from ``cutoff`` on."""
    old, new = _runs(spark, data_dir, cutoff)
    return upsert(old, new)


def changed_only(old: DataFrame, new: DataFrame) -> DataFrame:
    """New rows whose key is absent from ``old`` ('new') or whose document differs ('changed')."""
    o = old.select("project_name", "pipeline_name", F.col("document").alias("_old"))
    j = new.join(o, ["project_name", "pipeline_name"], "left")
    status = F.when(F.col("_old").isNull(), "new").when(F.col("_old") != F.col("document"), "changed")
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(*EXPORT_COLUMNS, "status")


def export_changed_only(spark: SparkSession, data_dir: str, cutoff: str = RUN_CUTOFF) -> DataFrame:
    """Incremental export: documents of the second run that are new or differ from the first run's."""
    old, new = _runs(spark, data_dir, cutoff)
    return changed_only(old, new)


def write_changed_only(spark: SparkSession, data_dir: str, root: str, cutoff: str = RUN_CUTOFF) -> None:
    """Write only the new or changed documents of the second run to ``<root>/<object_key>``."""
    write_documents(export_changed_only(spark, data_dir, cutoff), root)


def lookup_collection_asset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection name of each exported config and the collection's asset id, when it resolves."""
    docs = export_configs(spark, data_dir).select(
        "project_name",
        "pipeline_name",
        F.try_variant_get(F.try_parse_json("document"), "$.collectionConfiguration.collectionName", "string").alias(
            "collection_name"
        ),
    )
    colls = R.latest_collections(read_table(spark, data_dir, "collection_responses"))
    return docs.join(colls, "collection_name", "left").select(
        "project_name", "pipeline_name", "collection_name", "collection_asset_id"
    )
