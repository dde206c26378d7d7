-- Start tables with 10-step walks whose last table has further upstreams.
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
walks(root_table, intermediate_table, upstream_table, level) AS (
    SELECT r.root_table, e.table_name, e.upstream_table_name, 1
    FROM (SELECT DISTINCT root_table FROM start_tables) r JOIN e ON e.table_name = r.root_table
    UNION ALL
    SELECT w.root_table, e.table_name, e.upstream_table_name, w.level + 1
    FROM walks w JOIN e ON e.table_name = w.upstream_table
    WHERE w.level < 10
)
SELECT root_table, CAST(count(*) AS BIGINT) AS cut_walks FROM walks
WHERE level = 10 AND upstream_table IN (SELECT table_name FROM e)
GROUP BY 1
