-- Tables that reach ref_dwh.dim_calendar within 10 steps, with the distance.
WITH RECURSIVE m AS (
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
down(table_name, distance) AS (
    SELECT table_name, 1 FROM e WHERE upstream_table_name = 'ref_dwh.dim_calendar'
    UNION
    SELECT e.table_name, d.distance + 1 FROM down d JOIN e ON e.upstream_table_name = d.table_name WHERE d.distance < 10
)
SELECT table_name, CAST(min(distance) AS INTEGER) AS distance,
       table_name IN (SELECT root_table FROM start_tables) AS is_start
FROM down WHERE table_name <> 'ref_dwh.dim_calendar' GROUP BY 1
