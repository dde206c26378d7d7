"""Views and reports over the latest usable config of every job.

A config is usable when the job's latest landed response succeeded and its
body is a JSON object. Documents are parsed once into a VARIANT and read with
type-checked getters, all in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipelens.functions import jsonpath as J
from pipelens.functions.cron import runs_per_day
from pipelens.functions.jsonleaves import json_digest, json_leaves
from pipelens.operators.latest import latest_rows
from pipelens.operators.sequence import with_previous
from pipelens.plans import responses as R
from pipelens.sources.tables import read_table

STALE_AFTER_DAYS = 180


def _details(spark, data_dir):
    return read_table(spark, data_dir, "detail_responses")


def usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable config per job with the parsed document in column ``v``."""
    return R.usable_configs(_details(spark, data_dir)).withColumn("v", J.parse("body"))


def typed_view(cfg: DataFrame) -> DataFrame:
    v = F.col("v")
    return cfg.select(
        "pipeline_name",
        J.get_string(v, "$.pipelineName").alias("config_name"),
        J.get_string(v, "$.owner").alias("owner"),
        J.get_string(v, "$.assetConfiguration.projectName").alias("project_name"),
        J.get_string(v, "$.projectAssetID").alias("project_asset_id"),
        J.get_string(v, "$.clusterName").alias("cluster_name"),
        J.get_string(v, "$.runtimeConfiguration.environment").alias("environment"),
        J.get_string(v, "$.runtimeConfiguration.runtimeEngine").alias("runtime_engine"),
        F.array_size(J.get_array(v, "$.processorsList")).cast("int").alias("n_processors"),
        J.get_boolean(v, "$.soxPipeline").alias("sox"),
        J.get_boolean(v, "$.live").alias("live"),
        J.get_boolean(v, "$.archived").alias("archived"),
        J.get_string(v, "$.health").alias("health"),
        J.get_string(v, "$.priority").alias("priority"),
        J.get_long(v, "$.slaDuration").alias("sla_duration"),
        J.get_boolean(v, "$.scheduleSuspended").alias("schedule_suspended"),
        J.get_instant(v, "$.createdDatetime").alias("created_at"),
        J.get_instant(v, "$.lastUpdatedDatetime").alias("updated_at"),
    )


def config_typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, flat view of the latest usable config of every job."""
    return typed_view(usable(spark, data_dir))


def _processors(cfg: DataFrame) -> DataFrame:
    return cfg.select(
        "pipeline_name", "v", F.posexplode(J.get_array(F.col("v"), "$.processorsList")).alias("pos", "p")
    )


def config_processors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per processor step of every job's latest usable config, with its resource requests."""
    p = F.col("p")
    mem = J.get_string(p, "$.podContext.requestMemory")
    amount = F.regexp_extract(mem, r"^([0-9]+)([MG])$", 1).try_cast("bigint")
    unit = F.regexp_extract(mem, r"^([0-9]+)([MG])$", 2)
    memory_mb = F.when(unit == "M", amount).when(unit == "G", amount * 1024)
    return _processors(usable(spark, data_dir)).select(
        "pipeline_name",
        F.col("pos").cast("int"),
        J.get_long(p, "$.order").alias("step_order"),
        J.get_string(p, "$.processorName").alias("processor_name"),
        J.get_string(p, "$.processorType").alias("processor_type"),
        J.get_string(p, "$.runtimeConfiguration.executionEngine").alias("execution_engine"),
        J.get_double(p, "$.podContext.requestCores").alias("request_cores"),
        mem.alias("request_memory"),
        memory_mb.alias("memory_mb"),
        F.char_length(J.get_string(p, "$.runtimeConfiguration.runtimeArguments")).cast("int").alias("args_length"),
    )


def config_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's cron schedule and how many times a day it fires."""
    v = F.col("v")
    cal = "$.executionContext.schedulerInfo.calendar"
    s = usable(spark, data_dir).select(
        "pipeline_name",
        J.get_string(v, f"{cal}.minute").alias("minute"),
        J.get_string(v, f"{cal}.hour").alias("hour"),
        J.get_string(v, f"{cal}.dayOfMonth").alias("day_of_month"),
        J.get_string(v, f"{cal}.month").alias("month"),
        J.get_string(v, f"{cal}.dayOfWeek").alias("day_of_week"),
        J.get_string(v, "$.executionContext.schedulerInfo.timezone").alias("timezone"),
        J.get_boolean(v, "$.executionContext.schedulerInfo.scheduleSuspended").alias("suspended"),
    )
    return s.withColumn("runs_per_day", runs_per_day("minute", "hour", "day_of_month", "month", "day_of_week"))


def cores_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested CPU cores of live, unarchived jobs per cluster and environment."""
    v = F.col("v")
    procs = J.get_array(v, "$.processorsList")
    cores = F.aggregate(
        F.transform(procs, lambda p: J.get_double(p, "$.podContext.requestCores")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + F.coalesce(x, F.lit(0.0)),
    )
    cfg = usable(spark, data_dir)
    live = (J.get_boolean(v, "$.live") == F.lit(True)) & ~F.coalesce(J.get_boolean(v, "$.archived"), F.lit(False))
    return (
        cfg.where(live)
        .select(
            J.get_string(v, "$.clusterName").alias("cluster_name"),
            J.get_string(v, "$.runtimeConfiguration.environment").alias("environment"),
            F.coalesce(F.array_size(procs), F.lit(0)).alias("_n"),
            F.coalesce(cores, F.lit(0.0)).alias("_cores"),
        )
        .groupBy("cluster_name", "environment")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.sum("_n").cast("long").alias("processors"),
            F.sum("_cores").cast("double").alias("total_cores"),
        )
    )


def stale_configs(spark: SparkSession, data_dir: str, days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Jobs archived yet live, suspended, or not updated for ``days`` before the last fetch."""
    details = _details(spark, data_dir)
    newest = details.select(F.max("fetched_at")).scalar()
    v = F.col("v")
    t = usable(spark, data_dir).select(
        "pipeline_name",
        J.get_instant(v, "$.lastUpdatedDatetime").alias("updated_at"),
        J.get_boolean(v, "$.archived").alias("_archived"),
        J.get_boolean(v, "$.live").alias("_live"),
        J.get_boolean(v, "$.scheduleSuspended").alias("_s1"),
        J.get_boolean(v, "$.executionContext.schedulerInfo.scheduleSuspended").alias("_s2"),
    )
    reason = (
        F.when(F.col("_archived") & F.col("_live"), "archived_live")
        .when(F.coalesce(F.col("_s1"), F.lit(False)) | F.coalesce(F.col("_s2"), F.lit(False)), "suspended")
        .when(F.col("updated_at") < newest - F.make_interval(days=F.lit(days)), "stale")
    )
    return t.select("pipeline_name", "updated_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def runtime_engine_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processor steps and jobs per environment, runtime engine and execution engine."""
    v, p = F.col("v"), F.col("p")
    return (
        _processors(usable(spark, data_dir))
        .select(
            "pipeline_name",
            J.get_string(v, "$.runtimeConfiguration.environment").alias("environment"),
            J.get_string(v, "$.runtimeConfiguration.runtimeEngine").alias("runtime_engine"),
            J.get_string(p, "$.runtimeConfiguration.executionEngine").alias("execution_engine"),
        )
        .groupBy("environment", "runtime_engine", "execution_engine")
        .agg(F.count_distinct("pipeline_name").alias("jobs"), F.count(F.lit(1)).alias("processors"))
    )


def _clean_email(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def notification_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert address of every job's latest usable config, with the notification types."""
    v = F.col("v")
    info = "$.pipelineNotificationInfo"
    types = F.array_sort(F.array_distinct(F.coalesce(
        F.filter(
            F.transform(J.get_array(v, f"{info}.notificationTypes"), lambda x: J.get_string(x, "$")),
            lambda x: x.isNotNull(),
        ),
        F.array().cast("array<string>"),
    )))
    cfg = usable(spark, data_dir).select(
        "pipeline_name",
        F.array(
            F.struct(F.lit("email").alias("kind"), _clean_email(J.get_string(v, f"{info}.email")).alias("recipient")),
            F.struct(F.lit("error").alias("kind"), _clean_email(J.get_string(v, f"{info}.errorEmail")).alias("recipient")),
        ).alias("addrs"),
        types.alias("notification_types"),
    )
    return (
        cfg.select("pipeline_name", F.inline("addrs"), "notification_types")
        .where(F.col("recipient").isNotNull() & (F.col("recipient") != ""))
        .dropDuplicates(["pipeline_name", "kind", "recipient"])
        .select("pipeline_name", "kind", "recipient", "notification_types")
    )


def owner_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner email: jobs owned, SOX-relevant and unhealthy jobs, and their projects."""
    v = F.col("v")
    cfg = usable(spark, data_dir).select(
        _clean_email(J.get_string(v, "$.ownerEmail")).alias("owner_email"),
        J.get_boolean(v, "$.soxPipeline").alias("_sox"),
        J.get_string(v, "$.health").alias("_health"),
        J.get_string(v, "$.assetConfiguration.projectName").alias("_project"),
    )
    return (
        cfg.where(F.col("owner_email").isNotNull() & (F.col("owner_email") != ""))
        .groupBy("owner_email")
        .agg(
            F.count(F.lit(1)).alias("n_jobs"),
            F.count(F.when(F.col("_sox"), 1)).alias("n_sox"),
            F.count(F.when(F.col("_health") == "UNHEALTHY", 1)).alias("n_unhealthy"),
            F.array_sort(F.collect_set("_project")).alias("projects"),
        )
    )


def configs_missing_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose config names no collection, or one that does not resolve to an asset id."""
    v = F.col("v")
    cfg = usable(spark, data_dir).select(
        "pipeline_name", J.get_string(v, "$.collectionConfiguration.collectionName").alias("collection_name")
    )
    colls = R.latest_collections(read_table(spark, data_dir, "collection_responses")).withColumn("_found", F.lit(True))
    j = cfg.join(colls, "collection_name", "left")
    problem = (
        F.when(F.col("collection_name").isNull() | (F.col("collection_name") == ""), "no_name")
        .when(F.col("_found").isNull(), "no_collection")
        .when(F.col("collection_asset_id").isNull(), "no_asset_id")
    )
    return j.select("pipeline_name", "collection_name", problem.alias("problem")).where(F.col("problem").isNotNull())


def usable_responses(details: DataFrame) -> DataFrame:
    """Every successful response whose body is a JSON object (not only the latest); copies not yet removed."""
    return details.where((F.col("status_code") < 400) & R.parses_as_object("body"))


def config_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetched config that differs, as a JSON value, from the job's previous usable config."""
    # The canonical form (keys sorted, numbers normalised) is hashed before copies are removed,
    # so only narrow rows are shuffled.
    resp = usable_responses(_details(spark, data_dir)).select(
        "pipeline_name",
        "request_id",
        "fetched_at",
        json_digest("body").alias("_doc"),
    ).dropDuplicates(["request_id"])
    seq = with_previous(resp, "pipeline_name", ["fetched_at", "request_id"], "_doc", "fetched_at")
    change = F.when(F.col("previous").isNull(), "added").when(F.col("previous") != F.col("_doc"), "changed")
    return seq.select("pipeline_name", "request_id", "fetched_at", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def config_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf-level differences between the first and the latest usable config of each job."""
    resp = usable_responses(_details(spark, data_dir)).select("pipeline_name", "request_id", "fetched_at", "body")
    order = ["fetched_at", "request_id"]
    first = latest_rows(resp, "pipeline_name", order, "request_id", earliest=True).select("pipeline_name", "request_id", "body")
    last = latest_rows(resp, "pipeline_name", order, "request_id").select("pipeline_name", "request_id", "body")
    pair = first.alias("f").join(last.alias("l"), "pipeline_name").where(
        F.col("f.request_id") != F.col("l.request_id")
    )

    def side(prefix, name):
        return pair.select(
            "pipeline_name", F.explode(json_leaves(F.col(f"{prefix}.body"))).alias("leaf")
        ).select("pipeline_name", F.col("leaf.path").alias("path"), F.col("leaf.value").alias(f"{name}_value"),
                 F.col("leaf.cmp").alias(f"{name}_cmp"))

    old, new = side("f", "old"), side("l", "new")
    j = old.join(new, ["pipeline_name", "path"], "full")
    return j.where(~F.col("old_cmp").eqNullSafe(F.col("new_cmp"))).select("pipeline_name", "path", "old_value", "new_value")


def escaped_text(value: Column) -> Column:
    """JSON text with every character above U+007F as lower-case ``\\uXXXX``, as the exported files write it."""
    runs = F.regexp_extract_all(value, F.lit(r"([\x00-\x7F]+|[^\x00-\x7F]+)"))
    codes = lambda run: F.regexp_replace(F.lower(F.hex(F.encode(run, "UTF-16BE"))), "(.{4})", r"\\u$1")
    return F.array_join(F.transform(runs, lambda run: F.when(run.rlike(r"^[\x00-\x7F]"), run).otherwise(codes(run))), "")


def config_field_diff_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The differences of :func:`config_field_diff` in non-ASCII text, escaped as in the exported files to be found there."""
    # half of a surrogate pair is escaped in the leaves already
    wide = lambda value: F.coalesce(value.rlike(r'(?s)^".*([^\x00-\x7F]|(?<!\\)(\\\\)*\\ud[89a-f])'), F.lit(False))
    changed = config_field_diff(spark, data_dir).where(wide(F.col("old_value")) | wide(F.col("new_value")))
    return changed.withColumns({name: escaped_text(F.col(name)) for name in ("old_value", "new_value")})
