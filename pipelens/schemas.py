"""Explicit schemas of the landed input tables and of the lineage outputs.

Every table is read with one of these schemas instead of inferring one, so a
file with a drifted or partial schema fails fast or reads the declared columns
only, and an empty result still has typed columns.
"""

from pyspark.sql import types as T

_STR = T.StringType()
_STRS = T.ArrayType(T.StringType())

PIPELINE_METADATA = T.StructType([
    T.StructField("pipeline_id", T.LongType()),
    T.StructField("pipeline_name", _STR),
    T.StructField("pipelineobservedlineageinputs", _STRS),
    T.StructField("pipelineobservedlineageoutputs", _STRS),
    T.StructField("pipelinedeclaredlineageoutputs", _STRS),
    T.StructField("exported_at", T.TimestampType()),
])

IMMEDIATE_LINEAGE = T.StructType([
    T.StructField(name, _STR)
    for name in ("tgt", "src", "tgt_type", "src_type", "process_name", "relation", "first_seen", "last_seen")
])

START_TABLES = T.StructType([
    T.StructField("start_pos", T.LongType()),
    T.StructField("root_table", _STR),
])


def _response(*key_fields):
    return T.StructType(
        [T.StructField("request_id", T.LongType())]
        + list(key_fields)
        + [
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("status_code", T.IntegerType()),
            T.StructField("body", _STR),
        ]
    )


PROJECT_RESPONSES = _response(T.StructField("page_number", T.IntegerType()))
PAGE_RESPONSES = _response(
    T.StructField("project_asset_id", _STR),
    T.StructField("environment", _STR),
    T.StructField("page_size", T.IntegerType()),
)
DETAIL_RESPONSES = _response(T.StructField("pipeline_name", _STR))
COLLECTION_RESPONSES = _response(T.StructField("collection_name", _STR))

TABLES = {
    "pipeline_metadata": PIPELINE_METADATA,
    "immediate_lineage": IMMEDIATE_LINEAGE,
    "start_tables": START_TABLES,
    "project_responses": PROJECT_RESPONSES,
    "page_responses": PAGE_RESPONSES,
    "detail_responses": DETAIL_RESPONSES,
    "collection_responses": COLLECTION_RESPONSES,
}

# Request key of each landed response table: the columns that name what was asked for.
RESPONSE_KEYS = {
    "project": ("project_responses", ("page_number",)),
    "page": ("page_responses", ("project_asset_id", "environment")),
    "detail": ("detail_responses", ("pipeline_name",)),
    "collection": ("collection_responses", ("collection_name",)),
}

EDGES = T.StructType([
    T.StructField("table_name", _STR),
    T.StructField("upstream_table_name", _STR),
])

LINEAGE_ROWS = T.StructType([
    T.StructField("root_table", _STR),
    T.StructField("intermediate_table", _STR),
    T.StructField("upstream_table", _STR),
    T.StructField("level", T.LongType()),
])

# Column names of the lineage CSV report, as the report's readers expect them.
REPORT_COLUMNS = ("Datamart Table", "Intermediate Target", "Upstream Dependence", "level")
