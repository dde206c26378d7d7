"""Audits of the landed responses and of the listings, and joins of lineage with config owners."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipelens import schemas
from pipelens.functions import jsonpath as J
from pipelens.functions.refs import first_ref_name
from pipelens.operators.latest import latest_by
from pipelens.operators.skew import shuffled
from pipelens.operators.traversal import reach
from pipelens.plans import responses as R
from pipelens.plans.configs import usable
from pipelens.plans.lineage import MAX_LEVEL, distinct_roots, lineage_closure, lineage_edges
from pipelens.plans.metadata import current_versions, read_metadata
from pipelens.sources.tables import read_table

RUN_LABEL_ZONE = "Asia/Kolkata"


def _with_key(spark, data_dir, source):
    table, keys = schemas.RESPONSE_KEYS[source]
    df = read_table(spark, data_dir, table)
    return df.withColumn("_key", F.to_json(F.struct(*keys)))


def duplicate_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per response table: rows, distinct requests, repeated landings and re-fetched request keys."""
    parts = []
    for source in schemas.RESPONSE_KEYS:
        df = _with_key(spark, data_dir, source)
        per_key = df.groupBy("_key").agg(F.count_distinct("request_id").alias("_n"))
        refetched = per_key.where(F.col("_n") >= 2).select(F.count(F.lit(1))).scalar()
        totals = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("request_id").alias("distinct_requests"))
        parts.append(
            totals.select(
                F.lit(source).alias("source"),
                "rows",
                "distinct_requests",
                (F.col("rows") - F.col("distinct_requests")).alias("repeated_rows"),
                refetched.cast("long").alias("refetched_keys"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def failed_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint and error status: failed responses, and request keys still failing in their latest response."""
    parts = []
    for source in schemas.RESPONSE_KEYS:
        df = _with_key(spark, data_dir, source)
        failed = (
            df.where(F.col("status_code") >= 400)
            .groupBy("status_code")
            .agg(F.count_distinct("request_id").alias("responses"))
        )
        latest = latest_by(df, "_key", R.LATEST, ["status_code"])
        still = latest.where(F.col("status_code") >= 400).groupBy("status_code").agg(
            F.count(F.lit(1)).alias("latest_failing")
        )
        parts.append(
            failed.join(still, "status_code", "left").select(
                F.lit(source).alias("source"),
                F.col("status_code").cast("int"),
                "responses",
                F.coalesce("latest_failing", F.lit(0)).cast("long").alias("latest_failing"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def listing_detail_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs listed but never fetched, and configs fetched for jobs that no latest page lists."""
    listed = R.parse_listing_pages(spark, data_dir).select("pipeline_name").where(F.col("pipeline_name").isNotNull())
    fetched = read_table(spark, data_dir, "detail_responses").select("pipeline_name")
    both = (
        listed.select("pipeline_name", F.lit(1).alias("l"), F.lit(0).alias("f"))
        .unionByName(fetched.select("pipeline_name", F.lit(0).alias("l"), F.lit(1).alias("f")))
        .groupBy("pipeline_name")
        .agg(F.max("l").alias("l"), F.max("f").alias("f"))
    )
    return both.where(F.col("l") != F.col("f")).select(
        "pipeline_name", F.when(F.col("l") == 1, "listed_not_fetched").otherwise("fetched_not_listed").alias("state")
    )


def listing_truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest pages that do not show the project's whole list."""
    pages = R.latest_pages(read_table(spark, data_dir, "page_responses")).select(
        "project_asset_id",
        "environment",
        F.col("page.totalElements").alias("total_elements"),
        F.col("page.numberOfElements").alias("number_of_elements"),
        F.array_size("page.content").cast("int").alias("content_size"),
    )
    cut = (F.col("total_elements") > F.col("number_of_elements")) | (
        F.col("number_of_elements") != F.col("content_size")
    )
    return pages.where(cut).withColumn("missing", (F.col("total_elements") - F.col("content_size")).cast("long"))


def project_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed project: organisation and distinct jobs listed per environment."""
    projects = R.parse_project_listing(spark, data_dir)
    entries = R.parse_listing_pages(spark, data_dir).where(F.col("pipeline_name").isNotNull())
    counts = entries.groupBy("project_asset_id").agg(
        *[
            F.count_distinct(F.when(F.col("environment") == env, F.col("pipeline_name"))).alias(f"n_{env.lower()}")
            for env in ("PRD", "DEV", "QAL")
        ]
    )
    return projects.join(counts, "project_asset_id", "left").select(
        "project_name",
        "project_asset_id",
        "git_org",
        *[F.coalesce(f"n_{e}", F.lit(0)).cast("long").alias(f"n_{e}") for e in ("prd", "dev", "qal")],
    )


def jobs_in_multiple_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job names listed under two or more projects, with the sorted project asset ids."""
    entries = R.parse_listing_pages(spark, data_dir).where(F.col("pipeline_name").isNotNull())
    return (
        entries.select("pipeline_name", "project_asset_id")
        .distinct()
        .groupBy("pipeline_name")
        .agg(F.count(F.lit(1)).alias("n_projects"), F.array_sort(F.collect_list("project_asset_id")).alias("project_asset_ids"))
        .where(F.col("n_projects") >= 2)
    )


def run_label(ts, zone: str = RUN_LABEL_ZONE):
    """File-name label of an instant in ``zone``: ``yyyy_MM_dd_HH_mm_ss``, fractions dropped."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=(micros / F.lit(1_000_000)).cast("decimal(18,6)"))
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc), "yyyy_MM_dd_HH_mm_ss")


def run_timestamp_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run label of every fetch instant, in India Standard Time."""
    d = read_table(spark, data_dir, "detail_responses").dropDuplicates(["request_id"])
    return d.select("request_id", "fetched_at", run_label("fetched_at").alias("run_label"))


def owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(table_name, pipeline_name, owner, owner_email, sox)``: each current job's target with its config's owner."""
    cur = current_versions(read_metadata(spark, data_dir)).select(
        "pipeline_name", first_ref_name("pipelineobservedlineageoutputs").alias("table_name")
    ).where(F.col("table_name").isNotNull() & F.col("pipeline_name").isNotNull())
    cfg = R.usable_configs(read_table(spark, data_dir, "detail_responses")).select(
        "pipeline_name", J.parse("body").alias("v")
    )
    v = F.col("v")
    return cur.join(cfg, "pipeline_name").select(
        "table_name",
        "pipeline_name",
        J.get_string(v, "$.owner").alias("owner"),
        J.get_string(v, "$.ownerEmail").alias("owner_email"),
        J.get_boolean(v, "$.soxPipeline").alias("sox"),
    ).dropDuplicates(["table_name", "pipeline_name"])


def table_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner of each table: the owner in the latest usable config of the job that writes it."""
    return owners(spark, data_dir).drop("sox")


def root_upstream_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start table and owner email: how many of the start table's upstream tables that email owns."""
    closure = lineage_closure(spark, data_dir).select("root_table", F.col("upstream_table").alias("table_name"))
    own = table_owners(spark, data_dir).where(F.col("owner_email").isNotNull()).select("table_name", "owner_email")
    return (
        shuffled(closure).join(own, "table_name")
        .groupBy("root_table", "owner_email")
        .agg(F.count_distinct("table_name").alias("tables"))
    )


def start_table_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start tables that rest on archived, suspended or unhealthy jobs, with the table each such job writes.

    ``level`` is the distance from the start table (0 for itself). A job shows
    the first problem that applies, by its latest usable config; a job without
    one is left out.
    """
    roots = distinct_roots(spark, data_dir)
    own = roots.select("root_table", F.col("root_table").alias("table_name"), F.lit(0).alias("level"))
    upstream = lineage_closure(spark, data_dir).where(F.col("upstream_table") != F.col("root_table"))
    tables = own.unionByName(upstream.select("root_table", F.col("upstream_table").alias("table_name"), F.col("min_level").alias("level")))
    v = F.col("v")
    suspended = [J.get_boolean(v, p) for p in ("$.scheduleSuspended", "$.executionContext.schedulerInfo.scheduleSuspended")]
    problem = (
        F.when(J.get_boolean(v, "$.archived"), "archived")
        .when(F.coalesce(suspended[0], F.lit(False)) | F.coalesce(suspended[1], F.lit(False)), "suspended")
        .when(J.get_string(v, "$.health") == "UNHEALTHY", "unhealthy")
    )
    risky = usable(spark, data_dir).select("pipeline_name", problem.alias("problem")).where(F.col("problem").isNotNull())
    jobs = current_versions(read_metadata(spark, data_dir)).select(
        "pipeline_name", first_ref_name("pipelineobservedlineageoutputs").alias("table_name")
    ).distinct()
    return shuffled(tables).join(jobs.join(risky, "pipeline_name"), "table_name").select(
        "root_table", "table_name", "pipeline_name", "level", "problem"
    )


def sox_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream tables within 10 levels of every table written by a SOX-relevant job."""
    sox = owners(spark, data_dir).where(F.col("sox") == F.lit(True)).select(F.col("table_name").alias("source"))
    hits = reach(lineage_edges(spark, data_dir), sox, MAX_LEVEL)
    return hits.select(
        F.col("source").alias("sox_table"), F.col("node").alias("upstream_table"), F.col("min_level").cast("int")
    )

