"""Landed API responses: latest response per request key and the listing parsers.

The project, page, detail and collection APIs were called by a crawler and
their responses landed as tables (request key, ``status_code``, ``body``).
Re-fetches land as new rows; exact repeated rows share a ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipelens.functions.jsonpath import parse
from pipelens.operators.latest import latest_rows
from pipelens.sources.tables import read_table

LATEST = ("fetched_at", "request_id")

PROJECT_LIST = "array<struct<name: string, assetId: string, gitOrg: string>>"
PAGE = "struct<content: array<struct<pipelineName: string>>, numberOfElements: bigint, totalElements: bigint>"


def ok(df: DataFrame) -> DataFrame:
    """Responses with a non-error status."""
    return df.where(F.col("status_code") < 400)


def parses(body="body"):
    """True when the text is one valid JSON value."""
    return parse(body).isNotNull()


def starts_with(body, char):
    return F.col(body).rlike("^\\s*\\" + char)


def parses_as_object(body="body"):
    """True when the text is one valid JSON object."""
    return F.coalesce(parses(body) & starts_with(body, "{"), F.lit(False))


def latest_detail(details: DataFrame) -> DataFrame:
    """The latest response per pipeline name, whatever its status."""
    return latest_rows(details, "pipeline_name", LATEST, "request_id").select(
        "pipeline_name", "request_id", "fetched_at", "status_code", "body"
    )


def latest_detail_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landed config response per job name, collapsing re-fetches and repeated landings."""
    return latest_detail(read_table(spark, data_dir, "detail_responses"))


def usable_configs(details: DataFrame) -> DataFrame:
    """Latest response per job when it succeeded and its body is a JSON object."""
    latest = latest_detail(details)
    return latest.where((F.col("status_code") < 400) & parses_as_object("body"))


def projects(project_responses: DataFrame) -> DataFrame:
    """One row per distinct listed project ``(project_name, project_asset_id, git_org)``."""
    good = ok(project_responses).where(F.coalesce(parses("body") & starts_with("body", "["), F.lit(False)))
    items = good.select(F.explode(F.from_json("body", PROJECT_LIST)).alias("p"))
    return (
        items.select(
            F.col("p.name").alias("project_name"),
            F.col("p.assetId").alias("project_asset_id"),
            F.col("p.gitOrg").alias("git_org"),
        )
        .where(F.col("project_name").isNotNull() & F.col("project_asset_id").isNotNull())
        .distinct()
    )


def parse_project_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed projects with their organisation, from successful project-listing responses."""
    return projects(read_table(spark, data_dir, "project_responses"))


def kept(project_rows: DataFrame, org: str) -> DataFrame:
    """Projects of organisation ``org`` (exact match)."""
    return project_rows.where(F.col("git_org") == F.lit(org)).select("project_name", "project_asset_id").distinct()


def kept_projects(spark: SparkSession, data_dir: str, org: str = "data-fin") -> DataFrame:
    """Projects of the chosen organisation, whose pipelines the export crawls."""
    return kept(parse_project_listing(spark, data_dir), org)


def latest_pages(page_responses: DataFrame) -> DataFrame:
    """The latest successful, parseable page per ``(project_asset_id, environment)``, parsed."""
    good = ok(page_responses).where(parses("body"))
    latest = latest_rows(good, ["project_asset_id", "environment"], LATEST, "request_id")
    return latest.select("project_asset_id", "environment", F.from_json("body", PAGE).alias("page"))


def listing_entries(page_responses: DataFrame) -> DataFrame:
    """One row per entry of each latest page, with its 0-based position."""
    pages = latest_pages(page_responses)
    return pages.select(
        "project_asset_id",
        "environment",
        F.posexplode("page.content").alias("pos", "entry"),
        F.col("page.numberOfElements").alias("number_of_elements"),
    ).select(
        "project_asset_id",
        "environment",
        F.col("pos").cast("int"),
        F.col("entry.pipelineName").alias("pipeline_name"),
        "number_of_elements",
    )


def parse_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed pipeline entries of the latest page per project and environment, in listing order."""
    return listing_entries(read_table(spark, data_dir, "page_responses"))


def listed(entries: DataFrame, kept_rows: DataFrame, environment: str = "PRD", size: int | None = 1500) -> DataFrame:
    """Each kept project paired with the pipelines its latest page for ``environment`` lists.

    Only the first ``size`` entries of a page count, as a crawl of one page of
    that size would see them (``size=None`` lifts the cut). Pages reporting no
    elements are skipped.
    """
    e = entries.where(
        (F.col("environment") == F.lit(environment))
        & (F.col("number_of_elements") > 0)
        & F.col("pipeline_name").isNotNull()
    )
    if size is not None:
        e = e.where(F.col("pos") < size)
    return (
        e.join(kept_rows, "project_asset_id")
        .groupBy("project_name", "pipeline_name")
        .agg(F.min("project_asset_id").alias("project_asset_id"))
        .select("project_name", "project_asset_id", "pipeline_name")
    )


def listed_configs(spark: SparkSession, data_dir: str, org: str = "data-fin", environment: str = "PRD", size: int | None = 1500) -> DataFrame:
    """Kept projects paired with the production jobs their listing shows, cut to the first ``size``."""
    entries = parse_listing_pages(spark, data_dir)
    return listed(entries, kept_projects(spark, data_dir, org), environment, size)


def latest_collections(collection_responses: DataFrame) -> DataFrame:
    """Latest successful, parseable response per collection name, with the collection's asset id."""
    good = ok(collection_responses).where(parses("body"))
    latest = latest_rows(good, "collection_name", LATEST, "request_id")
    return latest.select(
        "collection_name",
        F.try_variant_get(parse("body"), "$.assetConfiguration.assetId", "string").alias("collection_asset_id"),
    )
