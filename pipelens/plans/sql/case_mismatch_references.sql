-- Upstream names that match a table name only when case is ignored.
WITH m AS (
    SELECT * FROM pipeline_metadata
    WHERE pipelineobservedlineageoutputs IS NOT NULL OR pipelinedeclaredlineageoutputs IS NOT NULL
),
c AS (
    SELECT
        CASE WHEN json_valid(pipelineobservedlineageoutputs[1])
             THEN json_extract_string(pipelineobservedlineageoutputs[1], '$.qualifiedName') END AS table_name,
        unnest(pipelineobservedlineageinputs) AS input_ref
    FROM m
),
cand AS (
    SELECT table_name,
           CASE WHEN json_valid(input_ref) THEN json_extract_string(input_ref, '$.qualifiedName') END AS upstream_table_name
    FROM c
),
kept AS (
    SELECT table_name, upstream_table_name, lower(split_part(upstream_table_name, '.', 1)) AS upstream_namespace
    FROM cand
    WHERE table_name IS NOT NULL AND upstream_table_name IS NOT NULL AND table_name <> upstream_table_name
),
e AS (
    SELECT DISTINCT table_name, upstream_table_name FROM kept
    WHERE upstream_namespace NOT LIKE 'fin_sandbox%' AND upstream_namespace NOT LIKE 'fin_stg%'
),
t AS (SELECT DISTINCT table_name FROM e),
u AS (SELECT DISTINCT upstream_table_name FROM e WHERE upstream_table_name NOT IN (SELECT table_name FROM t))
SELECT u.upstream_table_name, t.table_name AS matching_table_name FROM u JOIN t ON lower(t.table_name) = lower(u.upstream_table_name)
